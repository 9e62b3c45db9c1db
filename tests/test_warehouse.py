"""Published tables and the history combined from several sources; all rows are made up for the tests."""

import datetime as dt
import os
import re
import tempfile
from pathlib import Path
from urllib.parse import urlparse

import pytest

from pedalspark import jobs
from pedalspark.session import ensure_checkpoint_dir
from pedalspark.sources.tables import read_table

NOON = dt.datetime(2024, 3, 1, 12)
LATER = NOON + dt.timedelta(minutes=10)


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"


LANDED = ("feed string, station_id string, station_name string, rack_cnt string, bike_cnt string, shared string, "
          "latitude string, longitude string, execution_date timestamp_ntz, created_at timestamp_ntz")


def test_rebuild_publishes_marts_and_keeps_its_sources(spark, tiny_dir):
    before = {name: os.stat(os.path.join(tiny_dir, name)).st_mtime for name in os.listdir(tiny_dir)}
    first = sorted(map(tuple, jobs.warehouse_rebuild(spark, tiny_dir).collect()))
    again = sorted(map(tuple, jobs.warehouse_rebuild(spark, tiny_dir).collect()))
    assert [r[0] for r in first] == [r[0] for r in again] and [r[2:] for r in first] == [r[2:] for r in again]
    assert jobs.published_table(spark, "quality_report").count() == 5
    assert jobs.published_table(spark, "dim_station").count() > 0
    history = jobs.published_table(spark, "bike_history")
    assert history.select("month").distinct().count() > 11
    assert spark.table("stg_bike_realtime").count() <= history.count()
    assert {name: os.stat(os.path.join(tiny_dir, name)).st_mtime for name in os.listdir(tiny_dir)} == before


@pytest.mark.parametrize("job", [jobs.bike_mart_refresh, jobs.bike_time_repair])
def test_staged_readings_are_kept_by_columns(spark, tiny_dir, job):
    """A checkpoint of all readings takes many times the room of the raw table."""
    ensure_checkpoint_dir(spark)
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(folder.glob("*"))
    job(spark, tiny_dir).collect()
    assert set(folder.glob("*")) == before
