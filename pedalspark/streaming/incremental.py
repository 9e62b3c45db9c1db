"""Incremental upkeep of the hourly utilization and rentals after snapshots are replaced.

Replacing a snapshot changes its own readings and, for every station, the fall
measured at the station's next reading, which may lie on any later day. The
days from the earliest replaced snapshot onward are therefore recomputed, and
nothing before them: each station's last bike count before that day comes from the state
carried to the end of the day before. The cost follows how late the replaced data is, not how long
the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalspark.functions.measures import rental_delta, utilization_rate
from pedalspark.functions.timeslots import hour_bucket
from pedalspark.operators.sequence import last_value_per_bucket, with_previous
from pedalspark.plans import staging
from pedalspark.plans.marts import READING_ORDER
from pedalspark.session import checkpointed
from pedalspark.sinks.writers import path_exists, replace_partitions
from pedalspark.streaming.carried import DAY_KEY_FORMAT, CarriedState, day_key

HOURLY_SCHEMA = (
    "datum_hour timestamp_ntz, readings bigint, avg_utilization_rate double, estimated_rentals bigint, day_key string"
)


def changed_days(changed_instants: DataFrame) -> list[str]:
    """The calendar days of the replaced ``execution_date`` values, in order."""
    days = changed_instants.select(F.date_format("execution_date", DAY_KEY_FORMAT).alias("d")).distinct().collect()
    return sorted(r["d"] for r in days if r["d"])


def readings_from(raw_typed: DataFrame, day: str) -> DataFrame:
    """Staged readings from a day on, with their ``day_key``.

    When the raw table carries the ``snapshot`` partition column (``yyyyMMddHHmmssSSSSSS``) only those partitions are read.
    """
    suffix = raw_typed.where(day_key("execution_date") >= day)
    if "snapshot" in raw_typed.columns:
        suffix = suffix.where(F.col("snapshot") >= day)
    return staging.stg_bike_realtime(suffix).withColumn("day_key", day_key("created_at"))


class HourlyRentals:
    """The hourly table by day, and each station's last bike count, kept under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.hourly_path = f"{base}/hourly_rentals"
        self.last_bikes = CarriedState(spark, f"{base}/station_last_bikes", "int")

    def update(self, raw_typed: DataFrame, changed_instants: DataFrame) -> None:
        """Recompute every day from that of the earliest changed instant (``execution_date``) onward."""
        days = changed_days(changed_instants)
        if days:
            self.update_from(checkpointed(readings_from(raw_typed, days[0])), days)

    def update_from(self, readings: DataFrame, days: list[str]) -> None:
        """Recompute the days of ``readings``, which hold all from ``days[0]`` on, and the emptied ones of ``days``."""
        stg = readings.withColumn("datum_hour", hour_bucket("created_at"))
        seed = self.last_bikes.before(days[0]).select(
            "station_id", F.to_timestamp_ntz("day_key", F.lit(DAY_KEY_FORMAT)).alias("datum_hour"), F.col("value").alias("_v")
        )
        seq = with_previous(stg, ["station_id"], "datum_hour", READING_ORDER, "bike_count", "prev", seed=seed)
        hours = (
            seq.withColumn("u", utilization_rate())
            .withColumn("r", rental_delta("prev", "bike_count"))
            .groupBy("day_key", "datum_hour")
            .agg(
                F.count(F.lit(1)).alias("readings"),
                F.avg("u").alias("avg_utilization_rate"),
                F.sum("r").cast("long").alias("estimated_rentals"),
            )
        )
        # Replaced days that lost every reading are written with a marker row, so their old figures go too.
        marks = self.spark.createDataFrame([(d, 0) for d in days], "day_key string, readings bigint")
        replace_partitions(hours.unionByName(marks, allowMissingColumns=True), self.hourly_path, ["day_key"])
        latest = last_value_per_bucket(stg, ["station_id"], "day_key", READING_ORDER, "bike_count")
        present = {r["day_key"] for r in readings.select("day_key").distinct().collect()}
        self.last_bikes.replace_from(latest.withColumnRenamed("_v", "value"), sorted(present | set(days)))

    def table(self) -> DataFrame:
        """Hourly figures: datum_hour, avg_utilization_rate, estimated_rentals."""
        columns = ["datum_hour", "avg_utilization_rate", "estimated_rentals"]
        if not path_exists(self.spark, self.hourly_path):
            return self.spark.createDataFrame([], HOURLY_SCHEMA).select(*columns)
        stored = self.spark.read.schema(HOURLY_SCHEMA).parquet(self.hourly_path)
        return stored.where(F.col("readings") > 0).select(*columns)
