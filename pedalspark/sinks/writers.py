"""Writers for the raw tables and marts: append, whole replacement and partition replacement."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def path_exists(spark, path: str) -> bool:
    """Whether a table folder exists, through the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def load_time():
    """The load time stamped on written rows, as a zone-less timestamp."""
    return F.current_timestamp().cast("timestamp_ntz")


def append(df: DataFrame, path: str, partition_by=()) -> None:
    """Append rows, creating the table if absent. An empty batch writes no files."""
    if df.isEmpty():
        return
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite(df: DataFrame, path: str) -> None:
    """Replace a table in full (a mart rebuilt from the whole history)."""
    df.write.mode("overwrite").parquet(path)


def overwrite_by_day(df: DataFrame, path: str, ts_col: str, derived: Mapping[str, Column] | None = None) -> None:
    """Replace a table in full, laid out by the calendar day of ``ts_col``.

    Rows are range-partitioned by time before writing, so each task writes a
    narrow time range (a busy day is split over several tasks) and each file's
    statistics cover few minutes. Old days are removed: the replacement is static.
    Columns in ``derived`` are worked out again after that from the others, so that they aren't moved.
    """
    day = F.to_date(F.col(ts_col)).alias("day")
    (
        df.drop(*(derived or {}))
        .withColumn("day", day)
        .repartitionByRange("day", ts_col)
        .withColumns(derived or {})
        .sortWithinPartitions(ts_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("day")
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched.

    Dynamic partition overwrite makes a reload idempotent: loading the same batch
    twice leaves the same files, and an empty batch changes nothing. ``df`` must
    not read ``path`` itself; materialise it first (for example with
    ``checkpoint``) when it is derived from the table being replaced. Rows of a
    partition are brought together first, which saves small files; adaptive
    execution splits large partitions over several tasks.
    """
    (
        df.hint("rebalance", *(F.col(name) for name in partition_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def quarantine(bad: DataFrame, path: str) -> None:
    """Keep unusable landed bodies aside (page_id and status), each once, for inspection and refetch."""
    if path_exists(bad.sparkSession, path):
        known = bad.sparkSession.read.parquet(path).select("page_id")
        bad = bad.join(known, "page_id", "left_anti")
    append(bad, path)
