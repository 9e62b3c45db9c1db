"""The marts: station dimension, snapshot fact, forecast in wide form and the hourly table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pedalspark.functions.text import strict_cast
from pedalspark.functions.measures import load_rate, rental_delta, utilization_rate
from pedalspark.functions.timeslots import hour_bucket
from pedalspark.operators.sequence import with_previous
from pedalspark.plans.staging import STG_BIKE_REALTIME_SQL, STG_WEATHER_SQL

#: Order of readings of one station; ties at one instant are broken by the values.
READING_ORDER = [
    "created_at", "bike_count", "rack_count", "shared_count",
    "station_name", "latitude", "longitude",
]

#: Forecast categories of the hourly join and their output columns.
WEATHER_CATEGORIES = {"TMP": "temp", "PTY": "rain_type", "POP": "rain_prob", "REH": "humidity"}


def latest_attributes(stg: DataFrame, keys=("station_id",)) -> DataFrame:
    """Per ``keys``: the newest instant and the name and coordinates read at it.

    Among readings at that instant the smallest name, latitude, longitude win,
    NULLs last. The newest instant is a hash aggregate over all readings; only the
    readings at that instant (about one per key) reach the ordered choice. One row
    per key is broadcast to find them, so the readings themselves aren't moved.
    NULL keys form one group.
    """
    keys = list(keys)
    newest = stg.groupBy(*keys).agg(F.max("created_at").alias("_newest"))
    cond = [stg[k].eqNullSafe(newest[k]) for k in keys] + [stg["created_at"] == newest["_newest"]]
    latest = stg.join(F.broadcast(newest), cond, "left_semi")
    pick = F.min(
        F.struct(
            F.col("station_name").isNull(), F.col("station_name"),
            F.col("latitude").isNull(), F.col("latitude"),
            F.col("longitude").isNull(), F.col("longitude"),
        )
    ).alias("_top")
    return latest.groupBy(*keys).agg(F.max("created_at").alias("newest"), pick).select(
        *keys,
        "newest",
        F.col("_top.station_name").alias("station_name"),
        F.col("_top.latitude").alias("latitude"),
        F.col("_top.longitude").alias("longitude"),
    )


def dim_station(stg: DataFrame) -> DataFrame:
    """Current attributes of every station (a NULL id forms one row), from its newest reading.

    No history is kept: a renamed station shows only its newest name.
    """
    return latest_attributes(stg).drop("newest")


DIM_STATION_SQL = f"""
WITH stg AS ({STG_BIKE_REALTIME_SQL})
SELECT station_id, station_name, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY created_at DESC,
         station_name ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
  FROM stg) WHERE rn = 1
"""


def fct_bike_status(stg: DataFrame) -> DataFrame:
    """Every staged reading of a known station, with its load rate.

    The dimension holds exactly the staged station ids, so belonging to it is the
    same as having a non-NULL id: a filter, not a join, and no shuffle.
    """
    return stg.where(F.col("station_id").isNotNull()).select(
        "created_at", "station_id", "rack_count", "bike_count",
        load_rate().alias("load_rate"),
    )


FCT_BIKE_STATUS_SQL = f"""
WITH stg AS ({STG_BIKE_REALTIME_SQL})
SELECT created_at, station_id, rack_count, bike_count,
       CASE WHEN rack_count = 0 THEN 0.0
            WHEN rack_count IS NULL OR bike_count IS NULL THEN NULL
            ELSE bike_count / rack_count * 100 END AS load_rate
FROM stg WHERE station_id IS NOT NULL
"""


def _weather_value(category: str) -> F.Column:
    # The cast sits inside the branch, so other categories' text is never read as a number.
    return F.max(F.when(F.col("category") == category, strict_cast("fcst_value", "double")))


def weather_wide(stg_w: DataFrame, keys=()) -> DataFrame:
    """Long forecasts to one row per target hour (and ``keys``, such as the cell).

    Each column is the largest numeric value of its category; text that is not a
    number in those four categories fails the job.
    """
    return (
        stg_w.where(F.col("fcst_timestamp").isNotNull())
        .groupBy(*keys, F.col("fcst_timestamp").alias("datum_hour"))
        .agg(*[_weather_value(c).alias(name) for c, name in WEATHER_CATEGORIES.items()])
    )


def readings_with_previous(stg: DataFrame) -> DataFrame:
    """Staged readings with ``datum_hour``, ``prev_bike_count``, utilization and fall.

    The previous reading is the station's reading just before, however far back,
    across hours, days and months; a NULL station id is one station.
    """
    hourly = stg.withColumn("datum_hour", hour_bucket("created_at"))
    seq = with_previous(
        hourly, ["station_id"], "datum_hour", READING_ORDER, "bike_count", "prev_bike_count"
    )
    return measured(seq)


def measured(readings: DataFrame) -> DataFrame:
    """Readings with their ``prev_bike_count``, plus utilization and the bikes that left since."""
    return readings.withColumn("utilization", utilization_rate()).withColumn(
        "rental", rental_delta("prev_bike_count", "bike_count")
    )


def station_hours(stg: DataFrame, known_from: str = "datum_hour") -> DataFrame:
    """What the staged readings of each station and hour add up to; a NULL station id is one station.

    ``estimated_rentals`` and ``bikes_in`` count the bikes that left and came since the reading before, however far
    back that is. Within an hour this needs only the hour's readings. Its first reading is compared with the last
    one before the hour, which is looked up among one row for each station and hour, not among all readings.

    ``known_from`` names a column with the first hour for which a reading was known, its own at the earliest. Readings
    that came too late for their own hour aren't counted, but later hours see them as earlier readings.

    ``stg`` may also hold the rows of :func:`counts_by_hour`. Repeated ones lie next to each other in an hour's order, so they
    are left out there, which takes far less memory than removing them before.
    """
    hourly = stg if "datum_hour" in stg.columns else stg.withColumn("datum_hour", hour_bucket("created_at"))
    late = known_from != "datum_hour"
    group = ["station_id", "datum_hour", *([known_from] if late else [])]
    values = ["rack_count", "shared_count", "attributes"] if "attributes" in stg.columns else []
    within = Window.partitionBy(*group).orderBy("created_at", F.col("bike_count").asc_nulls_last(), *values)
    seq = measured(
        hourly.withColumn("prev_bike_count", F.lag("bike_count").over(within))
        .withColumn("_begins", F.lag(F.lit(1)).over(within).isNull())
        .withColumn("_ends", F.lead(F.lit(1)).over(within).isNull())
        .withColumn("_new", _differs_from_previous(["created_at", "bike_count", *values], within) if values else F.lit(True))
    )
    # Repeated rows have no falls or rises between them, so only counts and means must leave them out.
    utilization, rate = F.when(F.col("_new"), F.col("utilization")), F.when(F.col("_new"), load_rate())
    sums = {
        "readings": F.count_if("_new"), "util_sum": F.sum(utilization), "util_n": F.count(utilization),
        "rate_sum": F.sum(rate), "rate_n": F.count(rate),
        "estimated_rentals": F.sum("rental"), "bikes_in": F.sum(rental_delta("bike_count", "prev_bike_count")),
    }
    # Plain maxima pick the first and last count: a maximum of structs would need a sorting aggregate.
    ends = {"_first": F.max(F.when(F.col("_begins"), F.col("bike_count"))), "_last": F.max(F.when(F.col("_ends"), F.col("bike_count")))}
    if late:
        ends["_at"] = F.max("created_at")
    hours = seq.groupBy(*group).agg(*(value.alias(name) for name, value in {**sums, **ends}.items()))
    if late:
        hours = _hours_as_known(hours, known_from, [*sums, "_first"])
    else:
        hours = hours.withColumn("_before", F.lag("_last").over(Window.partitionBy("station_id").orderBy("datum_hour")))
    first, last = F.col("_first"), F.col("_before")
    return hours.select(
        "station_id", "datum_hour", "readings", "util_sum", "util_n", "rate_sum", "rate_n",
        (F.col("estimated_rentals") + rental_delta(last, first)).alias("estimated_rentals"),
        (F.col("bikes_in") + rental_delta(first, last)).alias("bikes_in"),
    )


def _differs_from_previous(values: list[str], order: WindowSpec) -> Column:
    """Whether a row is the first of its window or differs from the one before in any of the ``values``."""
    same = reduce(and_, (F.lag(v).over(order).eqNullSafe(F.col(v)) for v in values))
    return F.lag(F.lit(1)).over(order).isNull() | ~same


def _hours_as_known(parts: DataFrame, known_from: str, figures: list[str]) -> DataFrame:
    """Hours whose readings were known in time, with the bikes (``_before``) of the newest earlier reading known by then.

    ``parts`` has a row for each station, hour and first hour for which its readings were known.
    """
    in_time = F.col("datum_hour") == F.col(known_from)
    place = F.struct(F.col("_at"), F.col("_last").isNull().alias("unknown"), F.col("_last").alias("bikes"))
    hours = parts.groupBy("station_id", F.col(known_from).alias("_from")).agg(
        *(F.max(F.when(in_time, F.col(name))).alias(name) for name in figures),
        F.max(place).alias("_newest"), F.max(F.when(~in_time, place)).alias("_late"),
    )
    earlier = Window.partitionBy("station_id").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max("_newest").over(earlier), F.col("_late"))
    return hours.withColumn("_before", before["bikes"]).where("readings IS NOT NULL").withColumnRenamed("_from", "datum_hour")


def hourly_usage(hours: DataFrame) -> DataFrame:
    """City-wide readings, occupancy and estimated rentals of each hour, from the hours of all stations."""
    return hours.groupBy("datum_hour").agg(
        F.sum("readings").alias("readings"),
        F.try_divide(F.sum("util_sum"), F.sum("util_n")).alias("avg_utilization_rate"),
        F.sum("estimated_rentals").alias("estimated_rentals"),
    )


def beside_weather(usage: DataFrame, stg_w: DataFrame) -> DataFrame:
    """Hourly usage with the forecast for the same hour, where there is one."""
    return usage.join(weather_wide(stg_w), "datum_hour", "left").select(
        "datum_hour", "avg_utilization_rate", "estimated_rentals",
        "temp", "rain_type", "rain_prob", "humidity",
    )


def fct_bike_weather_hourly(stg: DataFrame, stg_w: DataFrame) -> DataFrame:
    """City-wide occupancy and estimated rentals per hour beside that hour's forecast.

    Both sides are reduced to one row per hour before the left join, so the join
    is between two small relations whatever the history length; adaptive
    execution broadcasts whichever side measures small at run time.
    """
    usage = hourly_usage(station_hours(stg))
    return beside_weather(usage, stg_w).orderBy(F.col("datum_hour").desc())


#: Previous reading per station over the whole history, in DuckDB.
READINGS_WITH_PREVIOUS_SQL = """
SELECT *, date_trunc('hour', created_at) AS datum_hour,
       CASE WHEN rack_count > 0 THEN bike_count / rack_count * 100 ELSE 0.0 END AS utilization,
       CASE WHEN prev_bike_count > bike_count THEN prev_bike_count - bike_count ELSE 0 END AS rental
FROM (SELECT *, lag(bike_count) OVER (PARTITION BY station_id ORDER BY created_at ASC NULLS LAST,
              bike_count ASC NULLS LAST, rack_count ASC NULLS LAST, shared_count ASC NULLS LAST,
              station_name ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST)
              AS prev_bike_count FROM stg)
"""

WEATHER_WIDE_SQL = """
SELECT fcst_timestamp AS datum_hour,
       max(CASE WHEN category = 'TMP' THEN CAST(fcst_value AS DOUBLE) END) AS temp,
       max(CASE WHEN category = 'PTY' THEN CAST(fcst_value AS DOUBLE) END) AS rain_type,
       max(CASE WHEN category = 'POP' THEN CAST(fcst_value AS DOUBLE) END) AS rain_prob,
       max(CASE WHEN category = 'REH' THEN CAST(fcst_value AS DOUBLE) END) AS humidity
FROM stg_w WHERE fcst_timestamp IS NOT NULL GROUP BY 1
"""

FCT_BIKE_WEATHER_HOURLY_SQL = f"""
WITH stg AS ({STG_BIKE_REALTIME_SQL}), stg_w AS ({STG_WEATHER_SQL}), r AS ({READINGS_WITH_PREVIOUS_SQL}),
b AS (SELECT datum_hour, avg(utilization) AS avg_utilization_rate,
             CAST(sum(rental) AS BIGINT) AS estimated_rentals FROM r GROUP BY 1),
w AS ({WEATHER_WIDE_SQL})
SELECT b.datum_hour, avg_utilization_rate, estimated_rentals, temp, rain_type, rain_prob, humidity
FROM b LEFT JOIN w USING (datum_hour) ORDER BY datum_hour DESC
"""
