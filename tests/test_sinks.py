"""Table layouts and replacement rules of the writers."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pedalspark.plans import ingest
from pedalspark.schemas import BIKE_BACKLOG, BIKE_STATUS
from pedalspark.sinks import writers

T = dt.datetime


def _raw(spark, rows):
    return spark.createDataFrame(
        [(r, "S", b, 0, 37.5, 127.0, "ST-1", ts, ts) for r, b, ts in rows], BIKE_STATUS
    )


def test_monthly_compaction_replaces_months_whole(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "monthly")
    first = _raw(spark, [(10, 1, T(2024, 1, 5)), (10, 2, T(2024, 2, 5)), (10, 3, T(2024, 3, 5))])
    ingest.relayout_by_month(ingest.closed_months(first, T(2024, 3, 20)), path)
    assert sorted(d for d in os.listdir(path) if d.startswith("month=")) == ["month=2024-01", "month=2024-02"]
    # February is compacted again with different rows; January stays as it was.
    second = _raw(spark, [(10, 7, T(2024, 2, 6))])
    ingest.relayout_by_month(ingest.closed_months(second, T(2024, 3, 20)), path)
    rows = sorted((r.month, r.bike_cnt) for r in spark.read.parquet(path).collect())
    assert rows == [("2024-01", 1), ("2024-02", 7)]


def test_backlog_relayout_fails_without_partial_output(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "history")
    rows = [(" 5", "S", "", "1", "37.5", "127.0", "ST-1", T(2025, 4, 1)),
            ("12.0", "S", "3", "1", "37.5", "127.0", "ST-1", T(2025, 5, 1))]
    backlog = spark.createDataFrame(rows, BIKE_BACKLOG)
    with pytest.raises(PySparkException):
        ingest.relayout_by_month(ingest.backlog_typed(backlog), path)
    written = os.listdir(path) if os.path.exists(path) else []
    assert not [d for d in written if d.startswith("month=")]


def test_full_overwrite_by_day_drops_old_days(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "fact")
    df1 = spark.createDataFrame([(T(2024, 1, 1, 10), 1), (T(2024, 1, 2, 10), 2)], "created_at timestamp_ntz, v int")
    writers.overwrite_by_day(df1, path, "created_at")
    df2 = spark.createDataFrame([(T(2024, 1, 3, 10), 3)], "created_at timestamp_ntz, v int")
    writers.overwrite_by_day(df2, path, "created_at")
    assert [r.v for r in spark.read.parquet(path).collect()] == [3]


def test_append_creates_and_empty_batch_writes_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "raw")
    empty = spark.createDataFrame([], "v int")
    writers.append(empty.where("v > 0"), path)
    writers.append(spark.createDataFrame([(1,)], "v int"), path)
    writers.append(spark.createDataFrame([(1,)], "v int"), path)
    assert spark.read.parquet(path).count() == 2


def test_replaced_partitions_are_not_split_into_a_file_per_task(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 8).withColumn("day", F.col("id") % 3)
    writers.replace_partitions(rows, str(tmp_path / "t"), ["day"])
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert stored.count() == 4000 and len(stored.inputFiles()) == 3
