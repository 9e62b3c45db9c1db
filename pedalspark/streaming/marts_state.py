"""Incremental upkeep of the marts and the quality report as snapshots are replaced.

Every mart is kept as a table laid out so that a replaced snapshot touches only
a few partitions:

* the fact table by day: a day's rows depend only on that day's readings;
* the station dimension from the attributes carried to the end of each day, so
  that only the day before the earliest replaced snapshot is read;
* the hourly table from :class:`~pedalspark.streaming.incremental.HourlyRentals`
  (bike figures of the days from the earliest replaced snapshot onward), all of
  whose hours are joined to the forecasts known by then;
* the quality report from per-day counts (and per-instant row counts for the
  future-time check).

Days that lose every reading are written as marker rows, so their old content
is replaced rather than left behind. After every update the tables equal the
marts computed from the whole raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalspark.plans import marts, quality, staging
from pedalspark.sinks import published
from pedalspark.sinks.writers import path_exists, replace_partitions
from pedalspark.streaming.carried import CarriedState, day_key
from pedalspark.streaming.incremental import HourlyRentals, changed_days, readings_from
from pedalspark.session import checkpointed

ATTRIBUTES = "struct<station_name: string, latitude: double, longitude: double>"


class IncrementalMarts:
    """The three marts and the check counts under ``base``, kept current per batch."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.fct_path = f"{base}/fct_bike_status"
        self.attributes = CarriedState(spark, f"{base}/station_attributes", ATTRIBUTES)
        self.dim_path = f"{base}/dim_station"
        self.hourly_path = f"{base}/fct_bike_weather_hourly"
        self.checks_path = f"{base}/check_counts"
        self.report_path = f"{base}/quality_report"
        self.rentals = HourlyRentals(spark, f"{base}/hourly_state")

    # Readers of the maintained tables

    def _read(self, path: str, schema: T.StructType | None = None) -> DataFrame | None:
        if not path_exists(self.spark, path):
            return None
        reader = self.spark.read
        return (reader.schema(schema) if schema is not None else reader).parquet(path)

    def fct_bike_status(self) -> DataFrame:
        stored = self._read(self.fct_path)
        return stored.where(~F.col("empty_day")).select(
            "created_at", "station_id", "rack_count", "bike_count", "load_rate"
        )

    def dim_station(self) -> DataFrame:
        return published.read(self.spark, self.dim_path)

    def fct_bike_weather_hourly(self) -> DataFrame:
        return published.read(self.spark, self.hourly_path).orderBy(F.col("datum_hour").desc())

    def quality_report(self) -> DataFrame:
        return published.read(self.spark, self.report_path)

    # Upkeep

    def update(self, raw_typed: DataFrame, changed_instants: DataFrame, forecast_items: DataFrame) -> None:
        """Bring every table up to date after the readings at ``changed_instants`` were replaced.

        ``raw_typed`` is the whole typed raw table; when it carries the
        ``snapshot`` partition column only the days from the earliest change on are read.
        """
        days = changed_days(changed_instants)
        if not days:
            return
        readings = checkpointed(readings_from(raw_typed, days[0]))
        stg = readings.where(F.col("day_key").isin(days))
        marker_days = self.spark.createDataFrame([(d,) for d in days], "day_key string")
        self._update_fact(stg, marker_days)
        self._update_checks(stg, marker_days)
        self._update_dimension(readings, days)
        self.rentals.update_from(readings, days)
        self._update_hourly(forecast_items)

    def _update_fact(self, stg: DataFrame, marker_days: DataFrame) -> None:
        rows = marts.fct_bike_status(stg).withColumn("day_key", day_key("created_at")).withColumn(
            "empty_day", F.lit(False)
        )
        markers = marker_days.join(rows.select("day_key").distinct(), "day_key", "left_anti").select(
            F.lit(None).cast("timestamp_ntz").alias("created_at"), F.lit(None).cast("string").alias("station_id"),
            F.lit(None).cast("int").alias("rack_count"), F.lit(None).cast("int").alias("bike_count"),
            F.lit(None).cast("double").alias("load_rate"), "day_key", F.lit(True).alias("empty_day"),
        )
        replace_partitions(rows.unionByName(markers), self.fct_path, ["day_key"])

    def _update_dimension(self, readings: DataFrame, days: list[str]) -> None:
        """Carry the attributes read on each day forward; the newest day's state is the dimension."""
        latest = marts.latest_attributes(readings, ["station_id", "day_key"]).select(
            "station_id", "day_key", F.struct("station_name", "latitude", "longitude").alias("value")
        )
        present = {r["day_key"] for r in readings.select("day_key").distinct().collect()}
        self.attributes.replace_from(latest, sorted(present | set(days)))
        published.publish(self.attributes.newest().select("station_id", "value.*"), self.dim_path)

    def _update_checks(self, stg: DataFrame, marker_days: DataFrame) -> None:
        per_key = stg.groupBy("day_key", "bike_status_id").agg(F.count(F.lit(1)).alias("n"))
        per_day = stg.groupBy("day_key").agg(
            F.count_if(F.col("bike_status_id").isNull()).alias("null_id"),
            F.count_if(F.col("station_id").isNull()).alias("null_station"),
            F.count_if(F.col("rack_count") < 0).alias("negative"),
        ).join(
            per_key.groupBy("day_key").agg(
                F.count_if(F.col("bike_status_id").isNotNull() & (F.col("n") > 1)).alias("duplicated")
            ),
            "day_key",
        )
        per_instant = stg.groupBy("day_key", "created_at").agg(F.count(F.lit(1)).alias("rows"))
        counts = per_instant.join(per_day, "day_key").withColumn("empty_day", F.lit(False))
        markers = marker_days.join(counts.select("day_key").distinct(), "day_key", "left_anti").select(
            "day_key", F.lit(None).cast("timestamp_ntz").alias("created_at"), F.lit(0).cast("long").alias("rows"),
            *[F.lit(0).cast("long").alias(c) for c in ("null_id", "null_station", "negative", "duplicated")],
            F.lit(True).alias("empty_day"),
        )
        replace_partitions(counts.unionByName(markers), self.checks_path, ["day_key"])
        stored = self._read(self.checks_path).where(~F.col("empty_day"))
        day_totals = stored.groupBy("day_key").agg(
            *[F.first(c).alias(c) for c in ("null_id", "null_station", "negative", "duplicated")]
        )
        as_of = stored.select(F.max("created_at")).scalar()
        future = stored.where(F.col("created_at") > as_of + F.expr(quality.FUTURE_TOLERANCE)).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("future")
        )
        totals = day_totals.agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("duplicated", "null_id", "null_station", "negative")]
        )
        values = {
            "unique_bike_status_id": totals.select("duplicated").scalar(),
            "not_null_bike_status_id": totals.select("null_id").scalar(),
            "not_null_station_id": totals.select("null_station").scalar(),
            "is_non_negative_rack_count": totals.select("negative").scalar(),
            "assert_valid_dates": future.select("future").scalar(),
        }
        report = self.spark.range(1).select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("pos"), F.lit(n).alias("check_name"), values[n].cast("long").alias("failures"))
            for i, n in enumerate(quality.CHECK_NAMES)
        ])).alias("c")).select("c.pos", "c.check_name", "c.failures")
        report = report.select("check_name", "failures", (F.col("failures") == 0).alias("passed"), "pos")
        published.publish(report.orderBy("pos").drop("pos"), self.report_path)

    def _update_hourly(self, forecast_items: DataFrame) -> None:
        """Join all hours anew: a later forecast can change any hour, and there is one row per hour."""
        wide = marts.weather_wide(staging.stg_weather(forecast_items))
        hours = self.rentals.table().join(wide, "datum_hour", "left").select(
            "datum_hour", "avg_utilization_rate", "estimated_rentals", "temp", "rain_type", "rain_prob", "humidity"
        )
        published.publish(hours, self.hourly_path)
