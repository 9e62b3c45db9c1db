"""Dashboard queries: freshness, the newest snapshot and issue, maps, rankings and formats.

Each reads the marts or the raw forecast table and returns a small DataFrame. The
newest snapshot and issue are scalar subqueries, so Catalyst can turn them into
partition filters when the tables are laid out by snapshot or issue, and the
top-k queries plan as ``TakeOrderedAndProject`` (a per-task top-k, no full sort).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalspark.functions.timeslots import moment
from pedalspark.functions.text import (
    precipitation_label as label_of,
    round_half_even_text,
    thousands,
)
from pedalspark.plans.marts import DIM_STATION_SQL, FCT_BIKE_STATUS_SQL, FCT_BIKE_WEATHER_HOURLY_SQL

STALE_AFTER_SECONDS = 1200
DEFAULT_TOP_K = 20
DEFAULT_PREVIEW_ROWS = 100


def last_update(fct: DataFrame) -> DataFrame:
    """Exactly one row: the newest ``created_at`` of the fact table (NULL when empty)."""
    return fct.agg(F.max("created_at").alias("last_update"))


LAST_UPDATE_SQL = f"""
WITH fct AS ({FCT_BIKE_STATUS_SQL}) SELECT max(created_at) AS last_update FROM fct
"""


def latest_snapshot(fct: DataFrame) -> DataFrame:
    """All fact rows at the single newest ``created_at``, not each station's newest."""
    newest = fct.select(F.max("created_at")).scalar()
    return fct.where(F.col("created_at") == newest)


LATEST_SNAPSHOT_SQL = f"""
WITH fct AS ({FCT_BIKE_STATUS_SQL})
SELECT * FROM fct WHERE created_at = (SELECT max(created_at) FROM fct)
"""


def snapshot_kpis(fct: DataFrame) -> DataFrame:
    """Readings, mean load rate and total parked bikes of the newest snapshot."""
    return latest_snapshot(fct).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.avg("load_rate").alias("avg_load_rate"),
        F.sum("bike_count").cast("long").alias("total_bikes"),
    )


SNAPSHOT_KPIS_SQL = f"""
WITH s AS ({LATEST_SNAPSHOT_SQL})
SELECT count(*) AS total_rows, avg(load_rate) AS avg_load_rate,
       CAST(sum(bike_count) AS BIGINT) AS total_bikes FROM s
"""


def latest_issue(items: DataFrame) -> DataFrame:
    """The newest (base_date, base_time), NULL ranking above every value; no row when empty."""
    return items.select("base_date", "base_time").orderBy(
        F.col("base_date").desc_nulls_first(), F.col("base_time").desc_nulls_first()
    ).limit(1)


LATEST_ISSUE_SQL = """
SELECT base_date, base_time FROM forecast_items
ORDER BY base_date DESC NULLS FIRST, base_time DESC NULLS FIRST LIMIT 1
"""


def latest_issue_rows(items: DataFrame) -> DataFrame:
    """Every raw forecast row of the newest issue, all cells and targets, repeats kept.

    The issue is one row, so broadcasting it is bounded; equality with NULL never
    holds, so a NULL part of the newest issue gives no rows.
    """
    issue = latest_issue(items)
    return items.join(F.broadcast(issue), ["base_date", "base_time"], "left_semi")


LATEST_ISSUE_ROWS_SQL = f"""
SELECT f.* FROM forecast_items f JOIN ({LATEST_ISSUE_SQL}) i
  ON f.base_date = i.base_date AND f.base_time = i.base_time
"""


def current_weather(items: DataFrame) -> DataFrame:
    """Current temperature and precipitation type of the newest issue, as text.

    The maxima are text maxima by code point over all target hours and cells of
    the issue, so '9' beats '10': the dashboard has always shown it that way.
    """
    rows = latest_issue_rows(items)
    return rows.groupBy("base_date", "base_time").agg(
        F.max(F.when(F.col("category") == "TMP", F.col("fcst_value"))).alias("current_temp"),
        F.max(F.when(F.col("category") == "PTY", F.col("fcst_value"))).alias("precip_type"),
    )


CURRENT_WEATHER_SQL = f"""
SELECT base_date, base_time,
       max(CASE WHEN category = 'TMP' THEN fcst_value END) AS current_temp,
       max(CASE WHEN category = 'PTY' THEN fcst_value END) AS precip_type
FROM ({LATEST_ISSUE_ROWS_SQL}) GROUP BY base_date, base_time
"""


def station_map(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """The newest snapshot's rows with each station's current name and coordinates."""
    snap = latest_snapshot(fct)
    return snap.join(dim, "station_id", "inner").select(
        "station_name", "latitude", "longitude", "bike_count", "load_rate"
    )


STATION_MAP_SQL = f"""
WITH s AS ({LATEST_SNAPSHOT_SQL}), d AS ({DIM_STATION_SQL})
SELECT d.station_name, d.latitude, d.longitude, s.bike_count, s.load_rate
FROM s JOIN d ON s.station_id = d.station_id
"""


def monitored_stations(smap: DataFrame) -> DataFrame:
    """Rows of the station map, repeats counted: the dashboard's monitored count."""
    return smap.agg(F.count(F.lit(1)).alias("monitored"))


MONITORED_STATIONS_SQL = f"SELECT count(*) AS monitored FROM ({STATION_MAP_SQL})"


def _numbered(df: DataFrame, order: list[Column], k: int, name: str) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so one partition is enough.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_congested_stations(smap: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k highest load rates of the newest snapshot, ranked from 1."""
    order = [F.col("load_rate").desc_nulls_last(), F.col("station_name").asc_nulls_last()]
    return _numbered(smap.select("station_name", "load_rate"), order, k, "rank").select(
        "rank", "station_name", "load_rate"
    )


TOP_CONGESTED_STATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY load_rate DESC NULLS LAST, station_name ASC NULLS LAST) AS INTEGER) AS rank,
       station_name, load_rate
FROM ({STATION_MAP_SQL}) QUALIFY rank <= {DEFAULT_TOP_K}
"""


def station_preview(smap: DataFrame, n: int = DEFAULT_PREVIEW_ROWS) -> DataFrame:
    """The first n rows of the station map in a stable order, numbered from 1."""
    cols = ["station_name", "latitude", "longitude", "bike_count", "load_rate"]
    order = [F.col(c).asc_nulls_last() for c in cols]
    return _numbered(smap, order, n, "row_no").select("row_no", *cols)


STATION_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY station_name ASC NULLS LAST, latitude ASC NULLS LAST,
         longitude ASC NULLS LAST, bike_count ASC NULLS LAST, load_rate ASC NULLS LAST) AS INTEGER) AS row_no,
       station_name, latitude, longitude, bike_count, load_rate
FROM ({STATION_MAP_SQL}) QUALIFY row_no <= {DEFAULT_PREVIEW_ROWS}
"""


def trailing_24h(hourly: DataFrame, as_of) -> DataFrame:
    """Mart hours at or after ``as_of`` minus 24 hours (no upper bound), ascending."""
    return (
        hourly.where(F.col("datum_hour") >= moment(as_of) - F.expr("INTERVAL 24 HOURS"))
        .select("datum_hour", "avg_utilization_rate", "temp", "rain_type")
        .orderBy("datum_hour")
    )


TRAILING_24H_SQL = f"""
SELECT datum_hour, avg_utilization_rate, temp, rain_type FROM ({FCT_BIKE_WEATHER_HOURLY_SQL})
WHERE datum_hour >= (SELECT max(execution_date) FROM bike_status) - INTERVAL 24 HOURS
ORDER BY datum_hour
"""


def wet_hours(hourly: DataFrame) -> DataFrame:
    """Each mart hour flagged wet when its precipitation type is above 0 (no forecast is dry)."""
    return hourly.select(
        "datum_hour", "rain_type",
        F.coalesce(F.col("rain_type") > 0, F.lit(False)).alias("is_wet"),
    )


WET_HOURS_SQL = f"""
SELECT datum_hour, rain_type, coalesce(rain_type > 0, false) AS is_wet
FROM ({FCT_BIKE_WEATHER_HOURLY_SQL})
"""


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (negative when end is earlier)."""
    micros = F.unix_micros(moment(end).cast("timestamp")) - F.unix_micros(moment(start).cast("timestamp"))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def freshness_status(last: DataFrame, as_of, stale_after: int = STALE_AFTER_SECONDS) -> DataFrame:
    """Age of the newest snapshot at ``as_of`` in whole minutes, and whether it is stale.

    The age counts full days (it does not wrap at 24 hours); a NULL last update
    gives the 'no_data' status.
    """
    age = seconds_between(F.col("last_update"), as_of)
    stale = age >= stale_after
    return last.select(
        "last_update",
        F.floor(age / 60).cast("long").alias("age_minutes"),
        stale.alias("is_stale"),
        F.when(F.col("last_update").isNull(), "no_data")
        .when(stale, "stale")
        .otherwise("fresh")
        .alias("status"),
    )


FRESHNESS_STATUS_SQL = f"""
WITH l AS ({LAST_UPDATE_SQL}),
a AS (SELECT last_update, floor(epoch_us((SELECT max(execution_date) FROM bike_status))
                   - epoch_us(last_update)) // 1000000 AS age FROM l)
SELECT last_update, CAST(floor(age / 60) AS BIGINT) AS age_minutes, age >= 1200 AS is_stale,
       CASE WHEN last_update IS NULL THEN 'no_data' WHEN age >= 1200 THEN 'stale' ELSE 'fresh' END AS status
FROM a
"""


def precipitation_labels(items: DataFrame) -> DataFrame:
    """Every distinct precipitation-type value in the raw forecasts with its label."""
    return (
        items.where(F.col("category") == "PTY")
        .select("fcst_value")
        .distinct()
        .select("fcst_value", label_of(F.col("fcst_value")).alias("label"))
    )


def kpi_format(kpis: DataFrame, monitored: DataFrame, weather: DataFrame) -> DataFrame:
    """The headline numbers as display text, each NULL when its input is missing.

    Every input holds at most one row; each value enters as a scalar subquery.
    """
    total_bikes = kpis.select("total_bikes").scalar()
    avg_rate = kpis.select("avg_load_rate").scalar()
    count = monitored.select("monitored").scalar()
    temp = weather.select("current_temp").scalar()
    return kpis.sparkSession.range(1).select(
        thousands(total_bikes).alias("total_bikes_text"),
        F.concat(round_half_even_text(avg_rate, 1), F.lit("%")).alias("avg_load_rate_text"),
        thousands(count).alias("monitored_text"),
        F.concat(temp, F.lit(" °C")).alias("current_temp_text"),
    )


@dataclass
class DashboardRefresh:
    """One refresh of the dashboard: the headline row and the three tables."""

    summary: DataFrame
    trend: DataFrame
    top_congested: DataFrame
    preview: DataFrame


def dashboard_refresh(fct: DataFrame, dim: DataFrame, hourly: DataFrame, items: DataFrame, as_of) -> DashboardRefresh:
    """Freshness, current weather and headline figures in one row, plus the tables.

    Every part is planned from the same fact, dimension, hourly and forecast
    inputs; pass inputs read once (or checkpointed) so all parts see one version.
    """
    fresh = freshness_status(last_update(fct), as_of)
    weather = current_weather(items)
    kpis = snapshot_kpis(fct)
    smap = station_map(fct, dim)
    mon = monitored_stations(smap)

    def one(df: DataFrame, col: str) -> Column:
        return df.select(col).scalar()

    summary = fct.sparkSession.range(1).select(
        one(fresh, "last_update").alias("last_update"),
        one(fresh, "age_minutes").alias("age_minutes"),
        one(fresh, "is_stale").alias("is_stale"),
        one(weather, "base_date").alias("base_date"),
        one(weather, "base_time").alias("base_time"),
        one(weather, "current_temp").alias("current_temp"),
        F.when(
            one(weather, "base_date").isNotNull() | one(weather, "base_time").isNotNull(),
            label_of(one(weather, "precip_type")),
        ).alias("precip_label"),
        one(kpis, "total_rows").alias("total_rows"),
        one(kpis, "avg_load_rate").alias("avg_load_rate"),
        one(kpis, "total_bikes").alias("total_bikes"),
        one(mon, "monitored").alias("monitored"),
    )
    return DashboardRefresh(
        summary=summary,
        trend=trailing_24h(hourly, as_of),
        top_congested=top_congested_stations(smap, DEFAULT_TOP_K),
        preview=station_preview(smap, DEFAULT_PREVIEW_ROWS),
    )


PRECIPITATION_LABEL_SQL = """
WITH v AS (SELECT DISTINCT fcst_value FROM forecast_items WHERE category = 'PTY'),
c AS (SELECT fcst_value,
             CASE WHEN fcst_value IS NULL OR fcst_value = '' THEN 0
                  WHEN regexp_matches(trim(fcst_value), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(fcst_value) AS BIGINT)
             END AS code FROM v)
SELECT fcst_value, CASE code WHEN 0 THEN '맑음 ☀️' WHEN 1 THEN '비 🌧' WHEN 2 THEN '비/눈 🌨'
                             WHEN 3 THEN '눈 ❄️' WHEN 4 THEN '소나기 ☔️' ELSE '알 수 없음' END AS label
FROM c
"""

KPI_FORMAT_SQL = f"""
WITH k AS ({SNAPSHOT_KPIS_SQL}), m AS ({MONITORED_STATIONS_SQL}), w AS ({CURRENT_WEATHER_SQL})
SELECT format('{{:,}}', (SELECT total_bikes FROM k)) AS total_bikes_text,
       format('{{:.1f}}', (SELECT avg_load_rate FROM k)) || '%' AS avg_load_rate_text,
       format('{{:,}}', (SELECT monitored FROM m)) AS monitored_text,
       (SELECT current_temp FROM w) || ' °C' AS current_temp_text
"""

DASHBOARD_REFRESH_SQL = f"""
WITH f AS ({FRESHNESS_STATUS_SQL}), w AS ({CURRENT_WEATHER_SQL}), k AS ({SNAPSHOT_KPIS_SQL}),
m AS ({MONITORED_STATIONS_SQL}), lab AS ({PRECIPITATION_LABEL_SQL.replace("FROM forecast_items WHERE category = 'PTY'", "FROM (SELECT precip_type AS fcst_value FROM w)")})
SELECT f.last_update, f.age_minutes, f.is_stale, (SELECT base_date FROM w) AS base_date,
       (SELECT base_time FROM w) AS base_time, (SELECT current_temp FROM w) AS current_temp,
       (SELECT label FROM lab WHERE EXISTS (SELECT 1 FROM w)) AS precip_label,
       k.total_rows, k.avg_load_rate, k.total_bikes, m.monitored
FROM f, k, m
"""
