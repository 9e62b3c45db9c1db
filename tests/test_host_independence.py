"""Times and numbers are taken as written, whatever the host or the cast would allow."""

import os
import time
from datetime import datetime

import pytest

from pedalspark.functions import text
from pedalspark.functions.timeslots import moment
from pedalspark.sinks import writers


@pytest.mark.parametrize("zone", ["UTC", "Asia/Seoul", "America/New_York"])
def test_moments_do_not_shift_with_the_host(spark, monkeypatch, zone):
    try:
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        shown = spark.range(1).select(moment(datetime(2026, 4, 7, 0, 30)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert shown == "2026-04-07 00:30:00"


@pytest.mark.parametrize("value", ["1.5d", "2f", "NaN", "Infinity"])
def test_decimals_are_plain_numbers(spark, value):
    frame = spark.createDataFrame([(value,)], "v string")
    for cast in (text.strict_cast, text.blank_tolerant_cast):
        with pytest.raises(Exception, match="not a decimal number"):
            frame.select(cast("v", "double")).collect()


def test_empty_batches_and_repeated_quarantine_leave_no_trace(spark, tmp_path):
    rows = spark.createDataFrame([(1, "malformed"), (2, "malformed")], "page_id long, status string")
    writers.append(rows.limit(0), f"{tmp_path}/empty")
    assert not os.path.exists(f"{tmp_path}/empty")
    for _ in range(2):
        writers.quarantine(rows, f"{tmp_path}/aside")
    assert spark.read.parquet(f"{tmp_path}/aside").count() == 2
