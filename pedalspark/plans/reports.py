"""Operational reports over the raw bike table: duplicates, late loads, gaps, stale stations.

Every report aggregates in stages (per reading, per station and snapshot, per
snapshot), so the placeholder station listed once per dock is combined map-side
and never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalspark.functions.timeslots import moment
from pedalspark.plans.marts import FCT_BIKE_STATUS_SQL
from pedalspark.plans.serving import seconds_between

RAW_CONTENT = [
    "rack_cnt", "station_name", "bike_cnt", "shared", "latitude", "longitude",
    "station_id", "execution_date",
]
SLOT_MINUTES = 10
LATE_AFTER_SECONDS = 1200

#: Snapshot times are laid out in stretches of so many.
SLOTS_AT_ONCE = 1000


def raw_duplicate_summary(raw: DataFrame) -> DataFrame:
    """Per snapshot: raw rows, distinct rows, repeats and stations with conflicting readings."""
    distinct_rows = raw.groupBy(*RAW_CONTENT).agg(F.count(F.lit(1)).alias("n"))
    per_station = distinct_rows.groupBy("execution_date", "station_id").agg(
        F.sum("n").alias("raw"), F.count(F.lit(1)).alias("distinct")
    )
    return per_station.groupBy("execution_date").agg(
        F.sum("raw").cast("long").alias("raw_rows"),
        F.sum("distinct").cast("long").alias("distinct_rows"),
        (F.sum("raw") - F.sum("distinct")).cast("long").alias("repeated_rows"),
        F.count_if(F.col("station_id").isNotNull() & (F.col("distinct") > 1)).alias("conflicting_stations"),
    )


RAW_DUPLICATE_SUMMARY_SQL = """
WITH d AS (SELECT rack_cnt, station_name, bike_cnt, shared, latitude, longitude, station_id,
                  execution_date, count(*) AS n FROM bike_status GROUP BY ALL),
s AS (SELECT execution_date, station_id, sum(n) AS raw, count(*) AS dist FROM d GROUP BY ALL)
SELECT execution_date, CAST(sum(raw) AS BIGINT) AS raw_rows, CAST(sum(dist) AS BIGINT) AS distinct_rows,
       CAST(sum(raw) - sum(dist) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE station_id IS NOT NULL AND dist > 1) AS conflicting_stations
FROM s GROUP BY execution_date
"""


def late_load_report(raw: DataFrame, threshold: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per snapshot: first and last load, delay after its logical time, late and reloaded flags."""
    loads = raw.groupBy("execution_date").agg(
        F.min("created_at").alias("first_loaded"), F.max("created_at").alias("last_loaded")
    )
    delay = seconds_between(F.col("execution_date"), F.col("first_loaded"))
    return loads.select(
        "execution_date", "first_loaded", "last_loaded",
        delay.alias("delay_seconds"),
        (delay > threshold).alias("late"),
        (F.col("last_loaded") > F.col("first_loaded")).alias("reloaded"),
    )


LATE_LOAD_REPORT_SQL = """
SELECT execution_date, min(created_at) AS first_loaded, max(created_at) AS last_loaded,
       CAST(floor((epoch_us(min(created_at)) - epoch_us(execution_date)) / 1000000) AS BIGINT) AS delay_seconds,
       floor((epoch_us(min(created_at)) - epoch_us(execution_date)) / 1000000) > 1200 AS late,
       max(created_at) > min(created_at) AS reloaded
FROM bike_status GROUP BY execution_date
"""


def _micros(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


def _from_micros(c: Column) -> Column:
    return F.timestamp_micros(c).cast("timestamp_ntz")


def snapshot_gaps(raw: DataFrame, minutes: int = SLOT_MINUTES) -> DataFrame:
    """Ten-minute slots between the first and last snapshot that hold no reading.

    The slot range is generated from two scalars (its size follows the time span,
    not the row count) and compared with the distinct snapshot times by an anti join.
    """
    step = minutes * 60 * 1_000_000
    bounds = raw.agg(
        F.min(_micros(F.col("execution_date"))).alias("lo"),
        F.max(_micros(F.col("execution_date"))).alias("hi"),
    ).select(
        (F.ceil(F.col("lo") / step) * step).cast("long").alias("first"),
        (F.floor(F.col("hi") / step) * step).cast("long").alias("last"),
    )
    # Stretches first and their slots after a new deal, so that no row holds the whole span.
    stretch = SLOTS_AT_ONCE * step
    stretches = bounds.where(F.col("first") <= F.col("last")).select(
        F.explode(F.sequence("first", "last", F.lit(stretch).cast("long"))).alias("start"), "last"
    )
    slots = stretches.repartition("start").select(
        F.explode(
            F.sequence("start", F.least(F.col("start") + (stretch - step), "last"), F.lit(step).cast("long"))
        ).alias("m")
    ).select(_from_micros(F.col("m")).alias("slot"))
    present = raw.select(F.col("execution_date").alias("slot")).distinct()
    return slots.join(present, "slot", "left_anti")


SNAPSHOT_GAPS_SQL = """
WITH b AS (SELECT CAST(ceil(epoch_us(min(execution_date)) / 600000000.0) AS BIGINT) * 600000000 AS lo,
                  CAST(floor(epoch_us(max(execution_date)) / 600000000.0) AS BIGINT) * 600000000 AS hi
           FROM bike_status),
s AS (SELECT make_timestamp(unnest(generate_series(lo, hi, 600000000))) AS slot FROM b WHERE lo <= hi)
SELECT slot FROM s WHERE slot NOT IN (SELECT execution_date FROM bike_status)
"""


def stale_stations(fct: DataFrame, as_of, threshold: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Known stations whose newest reading is at least ``threshold`` seconds before ``as_of``."""
    last = fct.groupBy("station_id").agg(F.max("created_at").alias("last_seen"))
    as_of = moment(as_of)
    age = seconds_between(F.col("last_seen"), as_of)
    return last.where(age >= threshold).select(
        "station_id", "last_seen", F.floor(age / 60).cast("long").alias("age_minutes")
    )


STALE_STATIONS_SQL = f"""
WITH l AS (SELECT station_id, max(created_at) AS last_seen FROM ({FCT_BIKE_STATUS_SQL}) GROUP BY 1),
a AS (SELECT *, floor((epoch_us((SELECT max(execution_date) FROM bike_status)) - epoch_us(last_seen))
                      / 1000000) AS age FROM l)
SELECT station_id, last_seen, CAST(floor(age / 60) AS BIGINT) AS age_minutes FROM a WHERE age >= 1200
"""


def fleet_totals_by_snapshot(fct: DataFrame) -> DataFrame:
    """Per snapshot: stations, readings, parked bikes, racks and mean load rate.

    Aggregates per (snapshot, station) first, so the distinct-station count needs
    no row expansion and each station is combined map-side.
    """
    per_station = fct.groupBy("created_at", "station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("bike_count").alias("bikes"),
        F.sum("rack_count").alias("racks"),
        F.sum("load_rate").alias("rate_sum"),
        F.count("load_rate").alias("rate_n"),
    )
    return per_station.groupBy("created_at").agg(
        F.count("station_id").alias("stations"),
        F.sum("n").cast("long").alias("readings"),
        F.sum("bikes").cast("long").alias("total_bikes"),
        F.sum("racks").cast("long").alias("total_racks"),
        (F.sum("rate_sum") / F.sum("rate_n")).alias("avg_load_rate"),
    )


FLEET_TOTALS_BY_SNAPSHOT_SQL = f"""
SELECT created_at, count(DISTINCT station_id) AS stations, count(*) AS readings,
       CAST(sum(bike_count) AS BIGINT) AS total_bikes, CAST(sum(rack_count) AS BIGINT) AS total_racks,
       avg(load_rate) AS avg_load_rate
FROM ({FCT_BIKE_STATUS_SQL}) GROUP BY created_at
"""

RECONCILE_COLUMNS = [
    "station_id", "station_name", "rack_cnt", "bike_cnt", "shared", "latitude", "longitude",
]


def landing_reconciliation(raw: DataFrame, landed_typed: DataFrame) -> DataFrame:
    """Per snapshot on both sides: multiset differences between raw and landed readings.

    Both sides are tagged and grouped together by their full content (NULLs group
    together), so matching is an aggregation, not a join.
    """
    cols = RECONCILE_COLUMNS + ["execution_date"]
    both = raw.select(*cols, F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        landed_typed.select(*cols, F.lit(0).alias("a"), F.lit(1).alias("b"))
    )
    per_tuple = both.groupBy(*cols).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    matched = F.least("a", "b")
    out = per_tuple.groupBy("execution_date").agg(
        F.sum("a").cast("long").alias("raw_rows"),
        F.sum("b").cast("long").alias("landed_rows"),
        F.sum(F.col("a") - matched).cast("long").alias("only_raw"),
        F.sum(F.col("b") - matched).cast("long").alias("only_landed"),
    )
    return out.where((F.col("raw_rows") > 0) & (F.col("landed_rows") > 0)).withColumn(
        "match", (F.col("only_raw") == 0) & (F.col("only_landed") == 0)
    )


def _landing_reconciliation_sql() -> str:
    from pedalspark.plans.ingest import LANDED_STATUS_SQL

    cols = "station_id, station_name, rack_cnt, bike_cnt, shared, latitude, longitude, execution_date"
    return f"""
WITH u AS (SELECT {cols}, 1 AS a, 0 AS b FROM bike_status UNION ALL
           SELECT {cols}, 0, 1 FROM ({LANDED_STATUS_SQL})),
g AS (SELECT {cols}, sum(a) AS a, sum(b) AS b FROM u GROUP BY ALL),
e AS (SELECT execution_date, CAST(sum(a) AS BIGINT) AS raw_rows, CAST(sum(b) AS BIGINT) AS landed_rows,
             CAST(sum(a - least(a, b)) AS BIGINT) AS only_raw, CAST(sum(b - least(a, b)) AS BIGINT) AS only_landed
      FROM g GROUP BY execution_date)
SELECT *, only_raw = 0 AND only_landed = 0 AS match FROM e WHERE raw_rows > 0 AND landed_rows > 0
"""


LANDING_RECONCILIATION_SQL = _landing_reconciliation_sql()
