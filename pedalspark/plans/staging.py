"""Staging relations: typed, keyed and de-duplicated readings, and the freshest forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalspark.functions.measures import surrogate_key
from pedalspark.functions.timeslots import forecast_timestamp, hour_bucket

STG_BIKE_COLUMNS = [
    "bike_status_id", "station_id", "station_name", "rack_count", "bike_count",
    "shared_count", "latitude", "longitude", "created_at",
]


def typed_readings(bike_status: DataFrame, *more: Column) -> DataFrame:
    """Raw readings under their staging names, repeated rows included, and ``more`` columns of the raw table."""
    return bike_status.select(
        F.col("station_id").cast("string"),
        F.col("station_name").cast("string"),
        F.col("rack_cnt").cast("int").alias("rack_count"),
        F.col("bike_cnt").cast("int").alias("bike_count"),
        F.col("shared").cast("int").alias("shared_count"),
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
        F.col("execution_date").cast("timestamp_ntz").alias("created_at"),
        *more,
    )


def dealt_by_hour(readings: DataFrame) -> DataFrame:
    """Add ``datum_hour`` and bring the readings of each station and hour together in one task.

    Removing repeated readings, ordering a station's hour and adding it up then need no further shuffle. Readings of one
    station also lie close together on their way, so that its name and position compress well. Splitting by hour
    keeps the placeholder station from filling one task.
    """
    return readings.withColumn("datum_hour", hour_bucket("created_at")).repartition("station_id", "datum_hour")


def without_repeats(readings: DataFrame) -> DataFrame:
    """One of all equal rows, for the rows of :func:`dealt_by_hour`.

    They are found by sorting each task's rows once. ``distinct`` would keep all of them in two hash tables.
    """
    keys = ["station_id", "datum_hour"]
    alike = Window.partitionBy(*keys, *(c for c in readings.columns if c not in keys)).orderBy(F.lit(1))
    return readings.withColumn("_copy", F.row_number().over(alike)).where("_copy = 1").drop("_copy")


def readings_by_hour(bike_status: DataFrame) -> DataFrame:
    """The staged readings of :func:`stg_bike_realtime` with their ``datum_hour``, each station's hour in one task."""
    distinct = without_repeats(dealt_by_hour(typed_readings(bike_status)))
    return distinct.select(surrogate_key().alias("bike_status_id"), *STG_BIKE_COLUMNS[1:], "datum_hour")


def reading_counts(bike_status: DataFrame) -> DataFrame:
    """The counts of all readings, repeated rows included, for figures that don't show names and positions.

    Such figures need a reading's name and position only to tell different readings of one instant apart. So
    a 64-bit hash, ``attributes``, stands for these three: rows take half of the room on their way and in a task's memory.
    Only rows that agree in station, instant and all counts are told apart by it.
    """
    # The zeros keep a missing value from looking like one that is missing next to it.
    attributes = F.xxhash64("station_name", F.lit(0), "latitude", F.lit(0), "longitude")
    return typed_readings(bike_status).select(
        "created_at", "rack_count", attributes.alias("attributes"), "station_id", "bike_count", "shared_count"
    )


def counts_by_hour(bike_status: DataFrame) -> DataFrame:
    """The rows of :func:`reading_counts` with their ``datum_hour``, each station's hour in one task."""
    return dealt_by_hour(reading_counts(bike_status))


def counts_by_snapshot(bike_status: DataFrame) -> DataFrame:
    """The distinct rows of :func:`reading_counts`, each snapshot in one task."""
    return reading_counts(bike_status).repartition("created_at").distinct()


def stg_bike_realtime(bike_status: DataFrame) -> DataFrame:
    """One row per distinct reading, ignoring the load time ``created_at``.

    Reloads of one reading collapse; rows that share a station and snapshot but
    differ in any value all survive. ``created_at`` becomes the snapshot's logical
    time (``execution_date``) and ``bike_status_id`` is ``station_id-created_at``.
    """
    return readings_by_hour(bike_status).drop("datum_hour")


STG_BIKE_REALTIME_SQL = """
SELECT station_id || '-' || CAST(execution_date AS VARCHAR) AS bike_status_id,
       station_id, station_name, rack_cnt AS rack_count, bike_cnt AS bike_count,
       shared AS shared_count, latitude, longitude, execution_date AS created_at
FROM (SELECT DISTINCT station_id, station_name, rack_cnt, bike_cnt, shared,
                      latitude, longitude, execution_date FROM bike_status)
"""

STG_WEATHER_COLUMNS = [
    "base_date", "base_time", "fcst_date", "fcst_time", "fcst_timestamp",
    "category", "fcst_value", "nx", "ny",
]


def stg_weather(forecast_items: DataFrame, forecast_tz: str | None = None) -> DataFrame:
    """The freshest forecast row per (target date, target time, category, cell).

    Freshest means the greatest issue (base_date, then base_time, as text, a NULL
    ranking above every value), then the latest load, then the greatest value
    (NULL lowest). It is a ``max`` over a struct whose order is exactly that
    ranking, aggregated map-side first, instead of a window that would sort
    every row of a target key in one task.

    Forecast times carry no zone and are used as written by default. When the
    provider writes local time, pass its zone as ``forecast_tz`` (for example
    'Asia/Seoul') to convert target times to UTC, the zone of the bike readings.
    """
    pick = F.max(
        F.struct(
            F.col("base_date").isNull(), F.col("base_date"),
            F.col("base_time").isNull(), F.col("base_time"),
            F.col("created_at"),
            F.col("fcst_value").isNotNull(), F.col("fcst_value"),
        )
    ).alias("_top")
    keys = ["fcst_date", "fcst_time", "category", "nx", "ny"]
    top = forecast_items.groupBy(*keys).agg(pick)
    return top.select(
        F.col("_top.base_date").alias("base_date"),
        F.col("_top.base_time").alias("base_time"),
        "fcst_date",
        "fcst_time",
        _in_utc(forecast_timestamp(), forecast_tz).alias("fcst_timestamp"),
        "category",
        F.col("_top.fcst_value").alias("fcst_value"),
        "nx",
        "ny",
    )


def _in_utc(ts, zone: str | None):
    if zone is None:
        return ts
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)


STG_WEATHER_SQL = """
SELECT base_date, base_time, fcst_date, fcst_time,
       strptime(fcst_date || fcst_time, '%Y%m%d%H%M') AS fcst_timestamp,
       category, fcst_value, nx, ny
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY fcst_date, fcst_time, category, nx, ny
      ORDER BY base_date DESC NULLS FIRST, base_time DESC NULLS FIRST,
               created_at DESC, fcst_value DESC NULLS LAST) AS rn
  FROM forecast_items)
WHERE rn = 1
"""
