"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalspark.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the engine's tables from ``root`` with its fixed schema.

    The explicit schema keeps Parquet from inferring types and lets Catalyst prune
    columns and push filters into the scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))

