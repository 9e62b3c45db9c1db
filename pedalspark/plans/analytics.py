"""Analytical tables: per-station and per-cell hourly usage, daily rentals, weather effects,
forecast revisions, station history, availability profiles and empty periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalspark.functions.geo import grid_to_latlon as cell_point
from pedalspark.functions.geo import latlon_to_grid as latlon_to_grid_column
from pedalspark.functions.measures import is_full
from pedalspark.operators.sequence import runs
from pedalspark.plans.marts import (
    DIM_STATION_SQL,
    FCT_BIKE_STATUS_SQL,
    FCT_BIKE_WEATHER_HOURLY_SQL,
    READINGS_WITH_PREVIOUS_SQL,
    station_hours,
    weather_wide,
)
from pedalspark.plans.staging import STG_BIKE_REALTIME_SQL, STG_WEATHER_SQL

WEATHER_COLUMNS = ["temp", "rain_type", "rain_prob", "humidity"]
DEFAULT_BAND_WIDTH = 5.0
DEFAULT_DAILY_TOP_K = 5


def forecast_wide_hourly(stg_w: DataFrame) -> DataFrame:
    """Freshest forecast per cell and target hour in wide form (NULL cells group together)."""
    return weather_wide(stg_w, keys=["nx", "ny"]).select("nx", "ny", "datum_hour", *WEATHER_COLUMNS)


FORECAST_WIDE_HOURLY_SQL = f"""
SELECT nx, ny, fcst_timestamp AS datum_hour,
       max(CASE WHEN category = 'TMP' THEN CAST(fcst_value AS DOUBLE) END) AS temp,
       max(CASE WHEN category = 'PTY' THEN CAST(fcst_value AS DOUBLE) END) AS rain_type,
       max(CASE WHEN category = 'POP' THEN CAST(fcst_value AS DOUBLE) END) AS rain_prob,
       max(CASE WHEN category = 'REH' THEN CAST(fcst_value AS DOUBLE) END) AS humidity
FROM ({STG_WEATHER_SQL}) WHERE fcst_timestamp IS NOT NULL GROUP BY nx, ny, fcst_timestamp
"""


def station_cells(dim: DataFrame) -> DataFrame:
    """Each known station's forecast cell from its current coordinates (NULL without both)."""
    cell = latlon_to_grid_column("latitude", "longitude")
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return dim.where(F.col("station_id").isNotNull()).select(
        "station_id",
        F.when(known, cell["nx"]).alias("nx"),
        F.when(known, cell["ny"]).alias("ny"),
    )


def _station_hours_in_cells(stg: DataFrame, dim: DataFrame) -> DataFrame:
    return station_hours(stg).where("station_id IS NOT NULL").join(station_cells(dim), "station_id", "left")


def _beside_cell_weather(hours: DataFrame, stg_w: DataFrame) -> DataFrame:
    # Cells and hours are few next to readings; the forecast side is small.
    return hours.join(forecast_wide_hourly(stg_w), ["nx", "ny", "datum_hour"], "left")


def station_weather_hourly(stg: DataFrame, dim: DataFrame, stg_w: DataFrame) -> DataFrame:
    """Per station and hour: readings, utilization, rentals and the station cell's forecast."""
    return _beside_cell_weather(_station_hours_in_cells(stg, dim), stg_w).select(
        "station_id", "datum_hour", "readings",
        (F.col("util_sum") / F.col("util_n")).alias("avg_utilization_rate"),
        "estimated_rentals", "nx", "ny", *WEATHER_COLUMNS,
    )


_GRID_SQL = """
  CAST(trunc(({K} / pow(tan(pi() / 4 + radians(latitude) / 2), {N})) * sin({N} * (CASE
      WHEN radians(longitude) - radians(126.0) > pi() THEN radians(longitude) - radians(126.0) - 2 * pi()
      WHEN radians(longitude) - radians(126.0) < -pi() THEN radians(longitude) - radians(126.0) + 2 * pi()
      ELSE radians(longitude) - radians(126.0) END)) + 43.5) AS INTEGER) AS nx,
  CAST(trunc({RHO0} - ({K} / pow(tan(pi() / 4 + radians(latitude) / 2), {N})) * cos({N} * (CASE
      WHEN radians(longitude) - radians(126.0) > pi() THEN radians(longitude) - radians(126.0) - 2 * pi()
      WHEN radians(longitude) - radians(126.0) < -pi() THEN radians(longitude) - radians(126.0) + 2 * pi()
      ELSE radians(longitude) - radians(126.0) END)) + 136.5) AS INTEGER) AS ny
"""


def grid_sql() -> str:
    """The cell projection as DuckDB select items over ``latitude`` and ``longitude``."""
    from pedalspark.functions.geo import K, N, RHO0

    return _GRID_SQL.format(K=repr(K), N=repr(N), RHO0=repr(RHO0))


STATION_WEATHER_HOURLY_SQL = f"""
WITH stg AS ({STG_BIKE_REALTIME_SQL}), r AS ({READINGS_WITH_PREVIOUS_SQL}),
h AS (SELECT station_id, datum_hour, count(*) AS readings, avg(utilization) AS avg_utilization_rate,
             CAST(sum(rental) AS BIGINT) AS estimated_rentals FROM r WHERE station_id IS NOT NULL GROUP BY ALL),
d AS (SELECT station_id, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN nx END AS nx,
             CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN ny END AS ny
      FROM (SELECT station_id, latitude, longitude, {grid_sql()} FROM ({DIM_STATION_SQL}))),
w AS ({FORECAST_WIDE_HOURLY_SQL})
SELECT h.station_id, h.datum_hour, readings, avg_utilization_rate, estimated_rentals, d.nx, d.ny,
       temp, rain_type, rain_prob, humidity
FROM h LEFT JOIN d USING (station_id)
LEFT JOIN w ON w.nx = d.nx AND w.ny = d.ny AND w.datum_hour = h.datum_hour
"""


def cell_hourly_usage(stg: DataFrame, dim: DataFrame, stg_w: DataFrame) -> DataFrame:
    """Per cell and hour: stations, readings, utilization over all readings, rentals, forecast."""
    cells = _station_hours_in_cells(stg, dim).groupBy("nx", "ny", "datum_hour").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("readings").cast("long").alias("readings"),
        (F.sum("util_sum") / F.sum("util_n")).alias("avg_utilization_rate"),
        F.sum("estimated_rentals").cast("long").alias("estimated_rentals"),
    )
    # Stations are added up first, so that only a row for each cell and hour meets the forecasts.
    return _beside_cell_weather(cells, stg_w)


CELL_HOURLY_USAGE_SQL = f"""
WITH stg AS ({STG_BIKE_REALTIME_SQL}), r AS ({READINGS_WITH_PREVIOUS_SQL}),
d AS (SELECT station_id, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN nx END AS nx,
             CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN ny END AS ny
      FROM (SELECT station_id, latitude, longitude, {grid_sql()} FROM ({DIM_STATION_SQL}))),
x AS (SELECT r.*, d.nx, d.ny FROM r LEFT JOIN d USING (station_id) WHERE r.station_id IS NOT NULL),
c AS (SELECT nx, ny, datum_hour, count(DISTINCT station_id) AS stations, count(*) AS readings,
             avg(utilization) AS avg_utilization_rate, CAST(sum(rental) AS BIGINT) AS estimated_rentals
      FROM x GROUP BY ALL),
w AS ({FORECAST_WIDE_HOURLY_SQL})
SELECT c.nx, c.ny, c.datum_hour, stations, readings, avg_utilization_rate, estimated_rentals,
       temp, rain_type, rain_prob, humidity
FROM c LEFT JOIN w ON w.nx = c.nx AND w.ny = c.ny AND w.datum_hour = c.datum_hour
"""


def station_rentals_daily(stg: DataFrame) -> DataFrame:
    """Per known station and day: readings, estimated rentals and mean load rate."""
    hours = station_hours(stg).where("station_id IS NOT NULL")
    return hours.groupBy("station_id", F.to_date("datum_hour").alias("day")).agg(
        F.sum("readings").alias("readings"),
        F.sum("estimated_rentals").alias("estimated_rentals"),
        F.try_divide(F.sum("rate_sum"), F.sum("rate_n")).alias("avg_load_rate"),
    )


STATION_RENTALS_DAILY_SQL = f"""
WITH stg AS ({STG_BIKE_REALTIME_SQL}), r AS ({READINGS_WITH_PREVIOUS_SQL})
SELECT station_id, CAST(created_at AS DATE) AS day, count(*) AS readings,
       CAST(sum(rental) AS BIGINT) AS estimated_rentals,
       avg(CASE WHEN rack_count = 0 THEN 0.0 WHEN rack_count IS NULL OR bike_count IS NULL THEN NULL
                ELSE bike_count / rack_count * 100 END) AS avg_load_rate
FROM r WHERE station_id IS NOT NULL GROUP BY ALL
"""


def rentals_by_rain_type(hourly: DataFrame) -> DataFrame:
    """Hours, mean rentals and mean utilization per forecast precipitation type."""
    return hourly.groupBy("rain_type").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("estimated_rentals").alias("avg_rentals"),
        F.avg("avg_utilization_rate").alias("avg_utilization_rate"),
    )


RENTALS_BY_RAIN_TYPE_SQL = f"""
SELECT rain_type, count(*) AS hours, avg(estimated_rentals) AS avg_rentals,
       avg(avg_utilization_rate) AS avg_utilization_rate
FROM ({FCT_BIKE_WEATHER_HOURLY_SQL}) GROUP BY rain_type
"""


def utilization_by_temperature_band(hourly: DataFrame, width: float = DEFAULT_BAND_WIDTH) -> DataFrame:
    """Hours, mean rentals and utilization per fixed-width temperature band."""
    band = (F.floor(F.col("temp") / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return hourly.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("estimated_rentals").alias("avg_rentals"),
        F.avg("avg_utilization_rate").alias("avg_utilization_rate"),
    )


UTILIZATION_BY_TEMPERATURE_BAND_SQL = f"""
SELECT CAST(floor(temp / 5.0) * 5.0 AS DOUBLE) AS band, count(*) AS hours,
       avg(estimated_rentals) AS avg_rentals, avg(avg_utilization_rate) AS avg_utilization_rate
FROM ({FCT_BIKE_WEATHER_HOURLY_SQL}) GROUP BY 1
"""

TARGET_KEY = ["fcst_date", "fcst_time", "category", "nx", "ny"]


def forecast_revisions(items: DataFrame) -> DataFrame:
    """Per target hour, category and cell: issues, first and last value, and value changes.

    One value per issue (latest load, then greatest value), then a window over a
    target's issues, which are at most a few dozen.
    """
    per_issue = (
        items.where(F.col("base_date").isNotNull() & F.col("base_time").isNotNull())
        .groupBy(*TARGET_KEY, "base_date", "base_time")
        .agg(F.max(F.struct("created_at", F.col("fcst_value").isNotNull(), "fcst_value")).alias("v"))
        .select(*TARGET_KEY, "base_date", "base_time", F.col("v.fcst_value").alias("value"))
    )
    w = Window.partitionBy(*TARGET_KEY).orderBy("base_date", "base_time")
    prev = F.lag("value").over(w)
    first = F.row_number().over(w) == 1
    marked = per_issue.withColumn(
        "changed", F.when(first, 0).when(prev.eqNullSafe(F.col("value")), 0).otherwise(1)
    )
    ordered = F.struct("base_date", "base_time", "value")
    return marked.groupBy(*TARGET_KEY).agg(
        F.count(F.lit(1)).alias("issues"),
        F.min(ordered)["value"].alias("first_value"),
        F.max(ordered)["value"].alias("last_value"),
        F.sum("changed").cast("long").alias("changes"),
    )


FORECAST_REVISIONS_SQL = """
WITH i AS (SELECT fcst_date, fcst_time, category, nx, ny, base_date, base_time, fcst_value AS value
           FROM (SELECT *, row_number() OVER (PARTITION BY fcst_date, fcst_time, category, nx, ny,
                        base_date, base_time ORDER BY created_at DESC, fcst_value DESC NULLS LAST) AS rn
                 FROM forecast_items WHERE base_date IS NOT NULL AND base_time IS NOT NULL) WHERE rn = 1),
o AS (SELECT *, row_number() OVER w AS k, count(*) OVER (PARTITION BY fcst_date, fcst_time, category, nx, ny) AS cnt,
             lag(value) OVER w AS prev
      FROM i WINDOW w AS (PARTITION BY fcst_date, fcst_time, category, nx, ny ORDER BY base_date, base_time))
SELECT fcst_date, fcst_time, category, nx, ny, count(*) AS issues,
       max(CASE WHEN k = 1 THEN value END) AS first_value, max(CASE WHEN k = cnt THEN value END) AS last_value,
       CAST(sum(CASE WHEN k > 1 AND prev IS DISTINCT FROM value THEN 1 ELSE 0 END) AS BIGINT) AS changes
FROM o GROUP BY ALL
"""


def station_history(stg: DataFrame) -> DataFrame:
    """Versions of each station's attributes: periods of one name and position.

    Readings are first reduced to one row per station and instant (choosing
    attributes as the dimension does), then to the versions within each day. Only
    these are put in order over a station's whole history, so no task holds more than
    a few rows for each day of its stations. Repeated readings change nothing.
    """
    day = ["station_id", "day"]
    per_instant = (
        stg.where(F.col("station_id").isNotNull())
        .withColumn("day", F.to_date("created_at"))
        .repartition(*day)
        .groupBy(*day, "created_at")
        .agg(
            F.min(F.struct(
                F.col("station_name").isNull(), F.col("station_name"),
                F.col("latitude").isNull(), F.col("latitude"),
                F.col("longitude").isNull(), F.col("longitude"),
            )).alias("a")
        )
        .select(
            *day, "created_at",
            F.col("a.station_name").alias("station_name"),
            F.col("a.latitude").alias("latitude"),
            F.col("a.longitude").alias("longitude"),
        )
    )
    state = F.struct("station_name", "latitude", "longitude")
    attributes = [F.first(c).alias(c) for c in ("station_name", "latitude", "longitude")]
    daily = runs(per_instant, day, "created_at", state).groupBy(*day, "_run").agg(
        F.min("created_at").alias("created_at"), *attributes, F.count(F.lit(1)).alias("n")
    )
    r = runs(daily.drop("day", "_run"), ["station_id"], "created_at", state)
    return r.groupBy("station_id", "_run").agg(
        F.min("created_at").alias("valid_from"),
        F.max_by("_next", "created_at").alias("valid_to"),
        *attributes,
        F.sum("n").alias("readings"),
    ).select("station_id", "valid_from", "valid_to", "station_name", "latitude", "longitude", "readings")


def station_hourly_profile(fct: DataFrame) -> DataFrame:
    """Per station and hour of day: readings, mean bikes, and how often empty or full."""
    bikes = F.col("bike_count")
    racks = F.col("rack_count")
    has_bikes = bikes.isNotNull()
    full_base = has_bikes & (racks > 0)
    agg = fct.groupBy("station_id", F.hour("created_at").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(bikes).alias("avg_bike_count"),
        F.count_if(has_bikes).alias("n_bikes"),
        F.count_if(has_bikes & (bikes == 0)).alias("n_empty"),
        F.count_if(full_base).alias("n_full_base"),
        F.count_if(full_base & is_full()).alias("n_full"),
    )
    return agg.select(
        "station_id", "hour_of_day", "readings", "avg_bike_count",
        F.when(F.col("n_bikes") > 0, F.col("n_empty") / F.col("n_bikes")).alias("empty_share"),
        F.when(F.col("n_full_base") > 0, F.col("n_full") / F.col("n_full_base")).alias("full_share"),
    )


STATION_HOURLY_PROFILE_SQL = f"""
SELECT station_id, CAST(hour(created_at) AS INTEGER) AS hour_of_day, count(*) AS readings,
       avg(bike_count) AS avg_bike_count,
       count(*) FILTER (WHERE bike_count = 0) / nullif(count(bike_count), 0) AS empty_share,
       count(*) FILTER (WHERE bike_count IS NOT NULL AND rack_count > 0 AND bike_count >= rack_count)
         / nullif(count(*) FILTER (WHERE bike_count IS NOT NULL AND rack_count > 0), 0) AS full_share
FROM ({FCT_BIKE_STATUS_SQL}) GROUP BY ALL
"""


def top_congested_stations_daily(fct: DataFrame, k: int = DEFAULT_DAILY_TOP_K) -> DataFrame:
    """Per day, the k stations with the highest mean load rate, ranked from 1."""
    daily = (
        fct.where(F.col("load_rate").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"), "station_id")
        .agg(F.avg("load_rate").alias("mean_load_rate"))
    )
    w = Window.partitionBy("day").orderBy(F.col("mean_load_rate").desc(), F.col("station_id").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("day", "rank", "station_id", "mean_load_rate")
    )


TOP_CONGESTED_STATIONS_DAILY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, station_id, mean_load_rate FROM (
  SELECT day, station_id, mean_load_rate,
         row_number() OVER (PARTITION BY day ORDER BY mean_load_rate DESC, station_id ASC) AS rank
  FROM (SELECT CAST(created_at AS DATE) AS day, station_id, avg(load_rate) AS mean_load_rate
        FROM ({FCT_BIKE_STATUS_SQL}) WHERE load_rate IS NOT NULL GROUP BY ALL))
WHERE rank <= {DEFAULT_DAILY_TOP_K}
"""


def station_empty_periods(fct: DataFrame) -> DataFrame:
    """Maximal runs of instants at which a station had no bikes, with start, end and length."""
    per_instant = fct.groupBy("station_id", "created_at").agg(F.max("bike_count").alias("b"))
    state = F.when(F.col("b") == 0, "empty").when(F.col("b") > 0, "occupied").otherwise("unknown")
    r = runs(per_instant.withColumn("state", state), ["station_id"], "created_at", F.col("state"))
    return (
        r.where(F.col("state") == "empty")
        .groupBy("station_id", "_run")
        .agg(
            F.min("created_at").alias("started_at"),
            F.max_by("_next", "created_at").alias("ended_at"),
            F.count(F.lit(1)).alias("readings"),
        )
        .select("station_id", "started_at", "ended_at", "readings")
    )


def stations_per_cell(dim: DataFrame, items: DataFrame) -> DataFrame:
    """Stations per forecast cell, and whether any raw forecast covers that cell."""
    cells = station_cells(dim).where(F.col("nx").isNotNull())
    covered = items.select("nx", "ny").distinct().withColumn("has_forecast", F.lit(True))
    per_cell = cells.groupBy("nx", "ny").agg(F.count(F.lit(1)).alias("stations"))
    return per_cell.join(covered, ["nx", "ny"], "left").select(
        "nx", "ny", "stations", F.coalesce("has_forecast", F.lit(False)).alias("has_forecast")
    )


STATIONS_PER_CELL_SQL = f"""
WITH c AS (SELECT {grid_sql()} FROM ({DIM_STATION_SQL})
           WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT nx, ny, count(*) AS stations,
       EXISTS (SELECT 1 FROM forecast_items f WHERE f.nx = c.nx AND f.ny = c.ny) AS has_forecast
FROM c GROUP BY nx, ny
"""


def latlon_to_grid(raw: DataFrame) -> DataFrame:
    """Every distinct non-NULL station coordinate pair with its forecast cell."""
    pairs = raw.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "latitude", "longitude"
    ).distinct()
    cell = latlon_to_grid_column("latitude", "longitude")
    return pairs.select("latitude", "longitude", cell["nx"].alias("nx"), cell["ny"].alias("ny"))


LATLON_TO_GRID_SQL = f"""
SELECT latitude, longitude, {grid_sql()}
FROM (SELECT DISTINCT latitude, longitude FROM bike_status
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
"""


def grid_to_latlon(items: DataFrame) -> DataFrame:
    """Every distinct non-NULL forecast cell with the coordinates of its reference point."""
    cells = items.where(F.col("nx").isNotNull() & F.col("ny").isNotNull()).select("nx", "ny").distinct()
    p = cell_point("nx", "ny")
    return cells.select("nx", "ny", p["latitude"].alias("latitude"), p["longitude"].alias("longitude"))


def _inverse_sql() -> str:
    from pedalspark.functions.geo import K, N, RHO0

    dx = "(nx - 43.0)"
    dy = f"({RHO0!r} - ny + 136.0)"
    return (
        f"degrees(2 * atan(pow({K!r} / sqrt({dx} * {dx} + {dy} * {dy}), 1.0 / {N!r})) - pi() / 2) AS latitude, "
        f"degrees(CASE WHEN {dx} = 0 THEN 0.0 ELSE atan2({dx}, {dy}) END / {N!r} + radians(126.0)) AS longitude"
    )


GRID_TO_LATLON_SQL = f"""
SELECT nx, ny, {_inverse_sql()}
FROM (SELECT DISTINCT nx, ny FROM forecast_items WHERE nx IS NOT NULL AND ny IS NOT NULL)
"""


STATION_HISTORY_SQL = f"""
WITH stg AS ({STG_BIKE_REALTIME_SQL}),
i AS (SELECT station_id, created_at, station_name, latitude, longitude FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, created_at ORDER BY station_name ASC NULLS LAST,
               latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
        FROM stg WHERE station_id IS NOT NULL) WHERE rn = 1),
c AS (SELECT *, CASE WHEN row_number() OVER w > 1
                      AND lag(station_name) OVER w IS NOT DISTINCT FROM station_name
                      AND lag(latitude) OVER w IS NOT DISTINCT FROM latitude
                      AND lag(longitude) OVER w IS NOT DISTINCT FROM longitude THEN 0 ELSE 1 END AS chg,
             lead(created_at) OVER w AS nxt
      FROM i WINDOW w AS (PARTITION BY station_id ORDER BY created_at)),
r AS (SELECT *, sum(chg) OVER (PARTITION BY station_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS run FROM c)
SELECT station_id, min(created_at) AS valid_from, arg_max_null(nxt, created_at) AS valid_to,
       any_value(station_name) AS station_name, any_value(latitude) AS latitude,
       any_value(longitude) AS longitude, count(*) AS readings
FROM r GROUP BY station_id, run
"""

STATION_EMPTY_PERIODS_SQL = f"""
WITH i AS (SELECT station_id, created_at, max(bike_count) AS b FROM ({FCT_BIKE_STATUS_SQL}) GROUP BY ALL),
s AS (SELECT *, CASE WHEN b = 0 THEN 'empty' WHEN b > 0 THEN 'occupied' ELSE 'unknown' END AS state FROM i),
c AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(state) OVER w = state THEN 0 ELSE 1 END AS chg,
             lead(created_at) OVER w AS nxt
      FROM s WINDOW w AS (PARTITION BY station_id ORDER BY created_at)),
r AS (SELECT *, sum(chg) OVER (PARTITION BY station_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS run FROM c)
SELECT station_id, min(created_at) AS started_at, arg_max_null(nxt, created_at) AS ended_at, count(*) AS readings
FROM r WHERE state = 'empty' GROUP BY station_id, run
"""


def station_net_flow_hourly(stg: DataFrame) -> DataFrame:
    """Per known station and hour: bikes arriving and leaving, counted separately.

    A rise since the previous reading counts as arrivals and a fall as departures
    (the fall is the estimated rentals of the hourly mart), with the same
    previous-reading rule; NULL counts contribute nothing. Net falls hide
    rebalancing, so both directions are shown.
    """
    hours = station_hours(stg).where("station_id IS NOT NULL").select(
        "station_id", "datum_hour", "readings", "bikes_in", F.col("estimated_rentals").alias("bikes_out")
    )
    return hours.withColumn("net_flow", F.col("bikes_in") - F.col("bikes_out"))


STATION_NET_FLOW_HOURLY_SQL = f"""
WITH stg AS ({STG_BIKE_REALTIME_SQL}), r AS ({READINGS_WITH_PREVIOUS_SQL})
SELECT station_id, datum_hour, count(*) AS readings,
       CAST(sum(CASE WHEN bike_count > prev_bike_count THEN bike_count - prev_bike_count ELSE 0 END) AS BIGINT) AS bikes_in,
       CAST(sum(rental) AS BIGINT) AS bikes_out,
       CAST(sum(CASE WHEN bike_count > prev_bike_count THEN bike_count - prev_bike_count ELSE 0 END) AS BIGINT)
         - CAST(sum(rental) AS BIGINT) AS net_flow
FROM r WHERE station_id IS NOT NULL GROUP BY ALL
"""


#: Forecast categories whose values are amounts that can be compared numerically.
LEAD_CATEGORIES = ["TMP", "POP", "REH"]


#: What the forecast feed reports where it has no value.
MISSING_VALUE = -999.0


def forecast_lead_accuracy(items: DataFrame) -> DataFrame:
    """How far earlier issues were from the final issue, by category and lead time.

    For each target hour, category and cell, each issue's value (the latest
    load, then the greatest value, as in the revision history) is compared with
    the value of the newest issue for the same target. The lead is the whole
    hours from issue time to target time. One row per category and lead over the
    earlier issues: how many, and the mean absolute and mean signed change that
    was still to come. Non-numeric values, the missing-value marker and the newest
    issue itself are left out.
    """
    per_issue = (
        items.where(F.col("base_date").isNotNull() & F.col("base_time").isNotNull()
                    & F.col("category").isin(*LEAD_CATEGORIES))
        .groupBy(*TARGET_KEY, "base_date", "base_time")
        .agg(F.max(F.struct("created_at", F.col("fcst_value").isNotNull(), "fcst_value")).alias("v"))
        .select(*TARGET_KEY, "base_date", "base_time", F.col("v.fcst_value").alias("value"))
        .withColumn("x", F.nullif(F.trim(F.col("value")).try_cast("double"), F.lit(MISSING_VALUE)))
    )
    final = per_issue.groupBy(*TARGET_KEY).agg(
        F.max(F.struct("base_date", "base_time", "x")).alias("f")
    ).select(*[F.col(k).alias(f"_f_{k}") for k in TARGET_KEY], F.col("f.base_date").alias("final_date"),
             F.col("f.base_time").alias("final_time"), F.col("f.x").alias("final_x"))
    # A join back to one row per target; the target's issues are few, so no key is large.
    joined = per_issue.join(final, [F.col(k).eqNullSafe(F.col(f"_f_{k}")) for k in TARGET_KEY]).drop(
        *[f"_f_{k}" for k in TARGET_KEY]
    )
    issue_ts = F.try_to_timestamp(F.concat("base_date", "base_time"), F.lit("yyyyMMddHHmm"))
    target_ts = F.try_to_timestamp(F.concat("fcst_date", "fcst_time"), F.lit("yyyyMMddHHmm"))
    lead = F.floor((F.unix_seconds(target_ts) - F.unix_seconds(issue_ts)) / 3600).cast("int")
    earlier = joined.where(
        ~((F.col("base_date") == F.col("final_date")) & (F.col("base_time") == F.col("final_time")))
        & F.col("x").isNotNull() & F.col("final_x").isNotNull() & lead.isNotNull()
    ).withColumn("lead_hours", lead).withColumn("change", F.col("final_x") - F.col("x"))
    return earlier.groupBy("category", "lead_hours").agg(
        F.count(F.lit(1)).alias("issues"),
        F.avg(F.abs("change")).alias("mean_abs_change"),
        F.avg("change").alias("mean_change"),
    )


FORECAST_LEAD_ACCURACY_SQL = """
WITH i AS (SELECT fcst_date, fcst_time, category, nx, ny, base_date, base_time,
                  NULLIF(TRY_CAST(trim(fcst_value) AS DOUBLE), -999) AS x
           FROM (SELECT *, row_number() OVER (PARTITION BY fcst_date, fcst_time, category, nx, ny,
                        base_date, base_time ORDER BY created_at DESC, fcst_value DESC NULLS LAST) AS rn
                 FROM forecast_items WHERE base_date IS NOT NULL AND base_time IS NOT NULL
                   AND category IN ('TMP', 'POP', 'REH')) WHERE rn = 1),
f AS (SELECT * FROM (SELECT fcst_date, fcst_time, category, nx, ny, base_date AS fd, base_time AS ft, x AS fx,
                            row_number() OVER (PARTITION BY fcst_date, fcst_time, category, nx, ny
                                               ORDER BY base_date DESC, base_time DESC) AS rn FROM i) WHERE rn = 1),
j AS (SELECT i.*, f.fd, f.ft, f.fx,
             CAST(floor((epoch(try_strptime(i.fcst_date || i.fcst_time, '%Y%m%d%H%M'))
                         - epoch(try_strptime(i.base_date || i.base_time, '%Y%m%d%H%M'))) / 3600) AS INTEGER) AS lead_hours
      FROM i JOIN f ON i.fcst_date IS NOT DISTINCT FROM f.fcst_date AND i.fcst_time IS NOT DISTINCT FROM f.fcst_time
                   AND i.category IS NOT DISTINCT FROM f.category AND i.nx IS NOT DISTINCT FROM f.nx
                   AND i.ny IS NOT DISTINCT FROM f.ny)
SELECT category, lead_hours, count(*) AS issues, avg(abs(fx - x)) AS mean_abs_change, avg(fx - x) AS mean_change
FROM j WHERE NOT (base_date = fd AND base_time = ft) AND x IS NOT NULL AND fx IS NOT NULL AND lead_hours IS NOT NULL
GROUP BY category, lead_hours
"""
