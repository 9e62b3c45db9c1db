"""Corrections of the history, and how far hourly figures changed after they were first published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalspark.functions.timeslots import forecast_timestamp, hour_bucket
from pedalspark.plans.marts import (
    FCT_BIKE_WEATHER_HOURLY_SQL,
    READINGS_WITH_PREVIOUS_SQL,
    WEATHER_WIDE_SQL,
    beside_weather,
    hourly_usage,
    station_hours,
)
from pedalspark.plans.staging import STG_BIKE_REALTIME_SQL, STG_WEATHER_SQL, dealt_by_hour, stg_weather, typed_readings

#: How many hours local time runs ahead of UTC.
LEAD_HOURS = 9

#: Minutes after the start of an hour by which a refresh has normally taken in its last snapshot.
DELAY_MINUTES = 70


def _moved(lead_hours: int) -> Column:
    return F.col("execution_date") - F.make_dt_interval(hours=F.lit(lead_hours))


def unexplained_readings(bike_status: DataFrame, lead_hours: int = LEAD_HOURS) -> DataFrame:
    """Raw rows that were loaded before their time even if that was written in local time."""
    return bike_status.where(F.col("created_at") < _moved(lead_hours))


def repaired_readings(bike_status: DataFrame, lead_hours: int = LEAD_HOURS) -> DataFrame:
    """Raw rows with every snapshot in UTC, repeated rows included.

    Nothing is loaded before its time. So a row that seems to be was stamped in local time, and moves back by
    ``lead_hours``; rows which that doesn't explain are left out. Repairing repaired rows changes nothing.
    """
    early = F.col("created_at") < F.col("execution_date")
    explained = F.coalesce(F.col("created_at") >= _moved(lead_hours), F.lit(True))
    return bike_status.where(explained).withColumn(
        "execution_date", F.when(early, _moved(lead_hours)).otherwise(F.col("execution_date"))
    )


def compared_hours(before: DataFrame, after: DataFrame) -> DataFrame:
    """Hourly figures of two versions of the staged readings side by side, for every hour in either."""

    def figures(stg: DataFrame, version: str) -> DataFrame:
        return hourly_usage(station_hours(stg)).select(
            "datum_hour",
            F.col("readings").alias(f"readings_{version}"),
            F.col("estimated_rentals").alias(f"rentals_{version}"),
            F.col("avg_utilization_rate").alias(f"utilization_{version}"),
        )

    both = figures(before, "before").join(figures(after, "after"), "datum_hour", "full")
    return both.select(
        "datum_hour",
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("readings_before", "readings_after")),
        "rentals_before", "rentals_after", "utilization_before", "utilization_after",
    )


_USAGE_SQL = f"""
SELECT datum_hour, count(*) AS readings, CAST(sum(rental) AS BIGINT) AS rentals, avg(utilization) AS utilization
FROM ({READINGS_WITH_PREVIOUS_SQL}) GROUP BY 1
"""

BIKE_TIME_REPAIR_SQL = f"""
WITH repaired AS (
  SELECT * REPLACE (CASE WHEN created_at < execution_date THEN execution_date - to_hours({LEAD_HOURS})
                         ELSE execution_date END AS execution_date)
  FROM bike_status WHERE created_at >= execution_date - to_hours({LEAD_HOURS})),
b AS (WITH stg AS ({STG_BIKE_REALTIME_SQL}) {_USAGE_SQL}),
a AS (WITH stg AS ({STG_BIKE_REALTIME_SQL.replace("FROM bike_status", "FROM repaired")}) {_USAGE_SQL})
SELECT datum_hour, coalesce(b.readings, 0) AS readings_before, coalesce(a.readings, 0) AS readings_after,
       b.rentals AS rentals_before, a.rentals AS rentals_after,
       b.utilization AS utilization_before, a.utilization AS utilization_after
FROM b FULL JOIN a USING (datum_hour)
"""


def hourly_as_published(
    bike_status: DataFrame, forecast_items: DataFrame, delay_minutes: int = DELAY_MINUTES
) -> DataFrame:
    """The hourly mart as each hour looked ``delay_minutes`` after it began.

    An hour's row uses only readings and forecasts that were loaded by then, also for the reading before each
    station's first one of the hour. Hours without a reading by then have no row.
    """
    delay = F.make_dt_interval(mins=F.lit(delay_minutes))
    loaded = F.col("created_at").cast("timestamp_ntz").alias("loaded_at")
    readings = dealt_by_hour(typed_readings(bike_status, loaded))
    readings = readings.groupBy(*(c for c in readings.columns if c != "loaded_at")).agg(F.min("loaded_at").alias("loaded_at"))
    # The first full hour whose refresh came after the load.
    due = hour_bucket(F.col("loaded_at") - delay + F.expr("INTERVAL '0 00:59:59.999999' DAY TO SECOND"))
    known = station_hours(readings.withColumn("known_from", F.greatest("datum_hour", due)), "known_from")
    forecasts = forecast_items.where(F.col("created_at") <= forecast_timestamp() + delay)
    return beside_weather(hourly_usage(known), stg_weather(forecasts))


def both_versions(published: DataFrame, final: DataFrame) -> DataFrame:
    """Hours as published and as they are now, told apart by ``version``."""
    versions = [df.select(F.lit(name).alias("version"), "*") for name, df in (("published", published), ("final", final))]
    return versions[0].unionByName(versions[1])


# Every hour is worked out on its own from the rows known by then.
HOURLY_MART_AS_PUBLISHED_SQL = f"""
WITH s AS (SELECT station_id, station_name, rack_cnt AS rack_count, bike_cnt AS bike_count, shared AS shared_count,
                  latitude, longitude, execution_date AS read_at, min(created_at) AS loaded_at
           FROM bike_status GROUP BY 1, 2, 3, 4, 5, 6, 7, 8),
hours AS (SELECT DISTINCT date_trunc('hour', read_at) AS h FROM s),
known AS (SELECT h, read_at, rack_count, bike_count, lag(bike_count) OVER (
              PARTITION BY h, station_id ORDER BY read_at, bike_count NULLS LAST, rack_count NULLS LAST,
              shared_count NULLS LAST, station_name NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) AS prev
          FROM hours JOIN s ON read_at < h + to_hours(1) AND loaded_at <= h + to_minutes({DELAY_MINUTES})),
usage AS (SELECT h AS datum_hour, avg(CASE WHEN rack_count > 0 THEN bike_count / rack_count * 100 ELSE 0.0 END) AS utilization,
                 CAST(sum(CASE WHEN prev > bike_count THEN prev - bike_count ELSE 0 END) AS BIGINT) AS rentals
          FROM known WHERE read_at >= h GROUP BY 1),
items AS (SELECT * FROM forecast_items
          WHERE created_at <= strptime(fcst_date || fcst_time, '%Y%m%d%H%M') + to_minutes({DELAY_MINUTES})),
stg_w AS ({STG_WEATHER_SQL.replace("FROM forecast_items", "FROM items")}), w AS ({WEATHER_WIDE_SQL})
SELECT 'published' AS version, datum_hour, utilization, rentals, temp, rain_type, rain_prob, humidity
FROM usage LEFT JOIN w USING (datum_hour)
UNION ALL SELECT 'final', * FROM ({FCT_BIKE_WEATHER_HOURLY_SQL})
"""
