"""Ingestion: page ranges, idempotent loads of landed pages, and the backlog migration.

Landed bodies are decoded on executors; loaders keep, per page, the latest usable
delivery and replace whole partitions, so a replay or a late older delivery never
changes the stored result. A small store of kept bodies (one row per page, its
records nested) is what makes that order-independent across batches.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalspark.functions.text import (
    blank_tolerant_cast,
    strict_cast,
    is_decimal_text,
    is_integer_text,
)
from pedalspark.functions.timeslots import issue_slot, moment
from pedalspark.schemas import FORECAST_ITEM, STATION_ROW
from pedalspark.sinks.writers import load_time, path_exists, quarantine, replace_partitions
from pedalspark.session import checkpointed
from pedalspark.sources.pages import (
    FORECAST_PAGE_STATUS_SQL,
    STATION_PAGE_STATUS_SQL,
    FORECAST_FIELDS,
    STATION_FIELDS,
    _integer,
    decode_forecast_pages,
    decode_station_pages,
    explode_decoded,
    forecast_rows,
)

log = logging.getLogger(__name__)

PAGE_SIZE = 1000


# Station pages: required ranges and what is missing


def station_page_ranges(pages: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """The 1-based inclusive row ranges each (feed, snapshot) must be fetched in.

    The total comes from the latest-fetched first page whose envelope was read
    (status 'ok' or 'no_rows'); the first range is always (1, size).
    """
    first = decode_station_pages(
        pages.where(F.col("page_start") == 1).select("page_id", "feed", "snapshot_at", "fetched_at", "body")
    )
    read = F.col("p.status").isin("ok", "no_rows")
    # Conditions on the decoded status stay inside the aggregate: a filter on
    # them would be pushed below the decoding and repeat its parses.
    totals = (
        first.groupBy("feed", "snapshot_at")
        .agg(
            F.count_if(read).alias("n"),
            F.max_by(F.col("p.total"), F.when(read, F.struct("fetched_at", "page_id"))).alias("total"),
        )
        .where(F.col("n") > 0)
        .select("feed", "snapshot_at", F.coalesce("total", F.lit(0)).alias("total"))
    )
    starts = F.sequence(F.lit(1), F.greatest(F.col("total"), F.lit(1)), F.lit(size))
    ranges = totals.select("feed", "snapshot_at", "total", F.posexplode(starts).alias("i", "page_start"))
    return ranges.select(
        "feed",
        "snapshot_at",
        (F.col("i") + 1).cast("int").alias("page_no"),
        F.col("page_start").cast("int"),
        F.when(F.col("i") == 0, F.lit(size))
        .otherwise(F.least(F.col("page_start") + size - 1, F.col("total")))
        .cast("int")
        .alias("page_end"),
        F.col("total").cast("int"),
    )


def missing_station_pages(pages: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Required ranges with no usable ('ok') body of the same feed, snapshot and start."""
    ranges = station_page_ranges(pages, size)
    covered = (
        decode_station_pages(pages.select("feed", "snapshot_at", "page_start", "body"))
        .groupBy("feed", "snapshot_at", "page_start")
        .agg(F.count_if(F.col("p.status") == "ok").alias("n_ok"))
        .where(F.col("n_ok") > 0)
        .select("feed", "snapshot_at", "page_start")
    )
    return ranges.join(covered, ["feed", "snapshot_at", "page_start"], "left_anti").select(
        "feed", "snapshot_at", "page_no", "page_start", "page_end"
    )


# Station pages: loads


def _station_columns(rows_col: str = "r"):
    return [F.col(f"{rows_col}.{src}").alias(dst) for src, dst in STATION_FIELDS]


def station_append_rows(pages: DataFrame) -> DataFrame:
    """Every row of every usable body, re-deliveries included, stamped with the load time."""
    decoded = decode_station_pages(pages.select("page_id", "feed", "snapshot_at", "body"))
    return explode_decoded(decoded, "p.rows", "r", ["page_id", "feed", "snapshot_at"]).select(
        "page_id",
        "feed",
        *_station_columns(),
        F.col("snapshot_at").alias("execution_date"),
        load_time().alias("created_at"),
    )


RAW_STATION_COLUMNS = [
    "feed", "station_id", "station_name", "rack_cnt", "bike_cnt", "shared",
    "latitude", "longitude", "execution_date", "created_at",
]

#: Kept station bodies: one row per (feed, snapshot, page_start), records nested.
KEPT_STATION_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("snapshot_at", T.TimestampNTZType()),
    T.StructField("page_start", T.IntegerType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("rows", T.ArrayType(STATION_ROW)),
    T.StructField("snapshot", T.StringType()),
])

#: Raw table as stored: the raw columns, provenance and a marker for empty snapshots.
RAW_STATION_STORED = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("rack_cnt", T.StringType()),
    T.StructField("bike_cnt", T.StringType()),
    T.StructField("shared", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("execution_date", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("empty_snapshot", T.BooleanType()),
    T.StructField("feed", T.StringType()),
    T.StructField("snapshot", T.StringType()),
])

SNAPSHOT_KEY_FORMAT = "yyyyMMddHHmmssSSSSSS"


def _snapshot_key(col="snapshot_at"):
    return F.date_format(F.col(col), SNAPSHOT_KEY_FORMAT)



def read_raw_station_table(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw station table written by :class:`StationPageLoader` (text values)."""
    if not path_exists(spark, raw_path):
        return spark.createDataFrame([], T.StructType([f for f in RAW_STATION_STORED.fields if f.name in RAW_STATION_COLUMNS])).select(*RAW_STATION_COLUMNS)
    stored = spark.read.schema(RAW_STATION_STORED).parquet(raw_path)
    return stored.where(F.col("empty_snapshot").isNull()).select(*RAW_STATION_COLUMNS)


def raw_station_rows(bodies: DataFrame) -> DataFrame:
    """The nested records of kept bodies as rows of the stored raw table."""
    return bodies.select("feed", "snapshot", "snapshot_at", "page_id", F.explode("rows").alias("r")).select(
        *_station_columns(),
        F.col("snapshot_at").alias("execution_date"),
        load_time().alias("created_at"),
        "page_id",
        F.lit(None).cast("boolean").alias("empty_snapshot"),
        "feed",
        "snapshot",
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage.

    Needed before replacing partitions of a table the plan itself reads.
    """
    return checkpointed(df)


def log_warned(status: DataFrame) -> None:
    """Log a warning for each body whose top-level result code is not a success.

    Rows arrive a partition at a time, so the driver never holds all of them.
    """
    warned = status.where(F.col("warned")).select("page_id", "code", "message")
    for r in warned.toLocalIterator():
        log.warning("station page %s returned result code %s: %s", r["page_id"], r["code"], r["message"])


def latest_deliveries(new: DataFrame, old: DataFrame | None, keys: list[str], at: str) -> DataFrame:
    """The body to keep for each of ``keys``: the latest by ``at``, then by page id, of new and stored ones.

    ``new`` is materialised and numbers its bodies by ``delivery``. Choosing takes a few numbers for each body; the nested rows of
    those not chosen are never moved. What comes from the store is materialised, so that its partitions can be replaced.
    """
    about = [*keys, at, "page_id"]
    bodies = new.select(*about, "delivery")
    if old is not None:
        bodies = bodies.unionByName(old.select(*about, F.lit(None).cast("long").alias("delivery")))
    chosen = _checkpointed(
        bodies.groupBy(*keys).agg(F.max(F.struct(at, "page_id", F.coalesce("delivery", F.lit(-1)).alias("delivery"))).alias("b"))
        .select(*(F.col(k).alias(f"chosen_{k}") for k in keys), "b.delivery")
    )
    kept = new.join(chosen.select("delivery"), "delivery", "left_semi").drop("delivery")
    if old is None:
        return kept
    stay = chosen.where("delivery = -1").drop("delivery")
    same = [F.col(k).eqNullSafe(F.col(f"chosen_{k}")) for k in keys]
    return _checkpointed(kept.unionByName(old.join(stay, same, "left_semi")))


class StationPageLoader:
    """Idempotent loader of landed station pages into the raw bike table.

    Per (feed, snapshot, page_start) the usable body with the latest fetched_at
    (ties to the greatest page_id) is kept in a store of kept bodies. A snapshot
    is loaded once its first page is kept; its rows are the records of all its
    kept bodies, and its raw-table partition is replaced whole.
    """

    def __init__(self, spark: SparkSession, raw_path: str, store_path: str, quarantine_path: str | None = None):
        self.spark = spark
        self.raw_path = raw_path
        self.store_path = store_path
        self.quarantine_path = quarantine_path

    def load(self, pages: DataFrame) -> bool:
        """Load one batch of landed bodies; returns whether any snapshot was (re)written."""
        decoded = decode_station_pages(pages.select("page_id", "feed", "snapshot_at", "page_start", "fetched_at", "body"))
        decoded = _checkpointed(decoded.withColumn("delivery", F.monotonically_increasing_id()))
        self._report(decoded)
        new = decoded.where(F.col("p.status") == "ok").select(
            "feed", "snapshot_at", "page_start", "page_id", "fetched_at",
            F.col("p.rows").alias("rows"), _snapshot_key().alias("snapshot"), "delivery",
        )
        old = None
        if path_exists(self.spark, self.store_path):
            old = self.spark.read.schema(KEPT_STATION_SCHEMA).parquet(self.store_path)
            old = old.join(new.select("feed", "snapshot").distinct(), ["feed", "snapshot"], "left_semi")
        kept = latest_deliveries(new, old, ["feed", "snapshot", "page_start"], "fetched_at")
        if kept.isEmpty():
            return False
        replace_partitions(kept, self.store_path, ["feed", "snapshot"])
        loaded = kept.join(
            kept.where(F.col("page_start") == 1).select("feed", "snapshot"), ["feed", "snapshot"], "left_semi"
        )
        rows = raw_station_rows(loaded)
        # A loaded snapshot without records still replaces its partition, with a marker row.
        empty = (
            loaded.groupBy("feed", "snapshot", "snapshot_at")
            .agg(F.sum(F.size("rows")).alias("n"))
            .where(F.col("n") == 0)
            .select(
                *[F.lit(None).cast("string").alias(dst) for _, dst in STATION_FIELDS],
                F.col("snapshot_at").alias("execution_date"),
                load_time().alias("created_at"),
                F.lit(None).cast("long").alias("page_id"),
                F.lit(True).alias("empty_snapshot"),
                "feed",
                "snapshot",
            )
        )
        replace_partitions(rows.unionByName(empty), self.raw_path, ["feed", "snapshot"])
        return True

    def _report(self, decoded: DataFrame) -> None:
        bad = decoded.where(F.col("p.status") != "ok").select(
            "page_id", "feed", "snapshot_at", "page_start", F.col("p.status").alias("status")
        )
        if self.quarantine_path:
            quarantine(bad, self.quarantine_path)
        log_warned(decoded.select("page_id", "p.warned", "p.code", "p.message"))

    def table(self) -> DataFrame:
        return read_raw_station_table(self.spark, self.raw_path)


# Forecast pages


def forecast_payload_rows(pages: DataFrame) -> DataFrame:
    """Every item of every usable forecast body, with page_id and polled_at."""
    return forecast_rows(pages, ("page_id", "polled_at"))


RAW_FORECAST_COLUMNS = [
    "base_date", "base_time", "fcst_date", "fcst_time", "category", "fcst_value",
    "nx", "ny", "created_at",
]

KEPT_FORECAST_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("items", T.ArrayType(FORECAST_ITEM)),
    T.StructField("issue_date", T.StringType()),
    T.StructField("issue_time", T.StringType()),
    T.StructField("cell_nx", T.IntegerType()),
    T.StructField("cell_ny", T.IntegerType()),
])

RAW_FORECAST_STORED = T.StructType([
    T.StructField("base_date", T.StringType()),
    T.StructField("base_time", T.StringType()),
    T.StructField("fcst_date", T.StringType()),
    T.StructField("fcst_time", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("fcst_value", T.StringType()),
    T.StructField("nx", T.IntegerType()),
    T.StructField("ny", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("issue_date", T.StringType()),
    T.StructField("issue_time", T.StringType()),
    T.StructField("cell_nx", T.IntegerType()),
    T.StructField("cell_ny", T.IntegerType()),
])

ISSUE_KEY = ["issue_date", "issue_time", "cell_nx", "cell_ny"]


def raw_forecast_rows(bodies: DataFrame) -> DataFrame:
    """The nested items of kept bodies as rows of the stored raw table."""
    return bodies.select("page_id", *ISSUE_KEY, F.explode("items").alias("i")).select(
        *[F.col(f"i.{src}").alias(dst) for src, dst in FORECAST_FIELDS],
        _integer(F.col("i.nx")).alias("nx"),
        _integer(F.col("i.ny")).alias("ny"),
        load_time().alias("created_at"),
        "page_id",
        *ISSUE_KEY,
    )


def read_raw_forecast_table(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw forecast table written by :class:`ForecastIssueLoader`."""
    if not path_exists(spark, raw_path):
        return spark.createDataFrame([], T.StructType([f for f in RAW_FORECAST_STORED.fields if f.name in RAW_FORECAST_COLUMNS])).select(*RAW_FORECAST_COLUMNS)
    return spark.read.schema(RAW_FORECAST_STORED).parquet(raw_path).select(*RAW_FORECAST_COLUMNS)


class ForecastIssueLoader:
    """Idempotent loader of landed forecast polls into the raw forecast table.

    A body's issue and cell are those of its first item. Per issue and cell the
    usable body with the latest polled_at (ties to the greatest page_id) is kept,
    and its partition of the raw table is replaced whole. Empty and failed bodies
    never replace anything.
    """

    def __init__(self, spark: SparkSession, raw_path: str, store_path: str, quarantine_path: str | None = None):
        self.spark = spark
        self.raw_path = raw_path
        self.store_path = store_path
        self.quarantine_path = quarantine_path

    def load(self, pages: DataFrame) -> bool:
        decoded = _checkpointed(
            decode_forecast_pages(pages.select("page_id", "polled_at", "body"))
            .withColumn("delivery", F.monotonically_increasing_id())
        )
        if self.quarantine_path:
            bad = decoded.where(F.col("p.status").isin("malformed", "no_items")).select(
                "page_id", F.col("p.status").alias("status")
            )
            quarantine(bad, self.quarantine_path)
        first = F.col("p.items")[0]
        new = decoded.where(F.col("p.status") == "ok").select(
            "page_id", "polled_at", F.col("p.items").alias("items"),
            first["baseDate"].alias("issue_date"), first["baseTime"].alias("issue_time"),
            _integer(first["nx"]).alias("cell_nx"), _integer(first["ny"]).alias("cell_ny"), "delivery",
        )
        old = None
        if path_exists(self.spark, self.store_path):
            old = self.spark.read.schema(KEPT_FORECAST_SCHEMA).parquet(self.store_path)
            keys = new.select(*ISSUE_KEY).distinct()
            old = old.join(keys, [old[k].eqNullSafe(keys[k]) for k in ISSUE_KEY], "left_semi")
        kept = latest_deliveries(new, old, ISSUE_KEY, "polled_at")
        if kept.isEmpty():
            return False
        replace_partitions(kept, self.store_path, ISSUE_KEY)
        rows = raw_forecast_rows(kept)
        replace_partitions(rows, self.raw_path, ISSUE_KEY)
        return True

    def table(self) -> DataFrame:
        return read_raw_forecast_table(self.spark, self.raw_path)


def forecast_issue_slot(pages: DataFrame) -> DataFrame:
    """Per poll, the issue that should have been requested at poll time, and whether it was."""
    slot = issue_slot("polled_at")
    p = pages.select("page_id", "polled_at", "base_date", "base_time", slot.alias("s"))
    return p.select(
        "page_id",
        "polled_at",
        F.col("s.slot_date").alias("slot_date"),
        F.col("s.slot_time").alias("slot_time"),
        F.when(
            F.col("base_date").isNull() | F.col("base_time").isNull(), F.lit(None).cast("boolean")
        ).otherwise((F.col("s.slot_date") == F.col("base_date")) & (F.col("s.slot_time") == F.col("base_time")))
        .alias("matches"),
    )


def forecast_poll_changes(pages: DataFrame) -> DataFrame:
    """Per requested issue and cell: polls, usable polls and whether their contents differed.

    Two usable bodies are equal when their items form the same multiset; the
    items are sorted inside each body, so the comparison is a plain distinct count.
    """
    decoded = decode_forecast_pages(pages.select("nx", "ny", "base_date", "base_time", "polled_at", "body"))
    usable = F.col("p.status") == "ok"
    payload = F.when(usable, F.array_sort(F.transform("p.items", lambda x: F.struct(
        *[x[src].alias(dst) for src, dst in FORECAST_FIELDS],
        _integer(x["nx"]).alias("nx"),
        _integer(x["ny"]).alias("ny"),
    ))))
    return decoded.groupBy("nx", "ny", "base_date", "base_time").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(usable).alias("usable"),
        F.count_distinct(payload).alias("distinct_payloads"),
        F.min(F.when(usable, F.col("polled_at"))).alias("first_polled"),
        F.max(F.when(usable, F.col("polled_at"))).alias("last_polled"),
    ).withColumn("changed", F.col("distinct_payloads") > 1).select(
        "nx", "ny", "base_date", "base_time", "polls", "usable", "distinct_payloads",
        "changed", "first_polled", "last_polled",
    )


# Backlog migration and compaction


INTEGER_COLUMNS = ["rack_cnt", "bike_cnt", "shared"]
DECIMAL_COLUMNS = ["latitude", "longitude"]


def backlog_cast_violations(backlog: DataFrame) -> DataFrame:
    """Every text value a strict numeric cast would reject, per column, with its row count."""
    checks = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_value"),
                 (F.col(c).isNotNull() & ~is_integer_text(c)).alias("bad"))
        for c in INTEGER_COLUMNS
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_value"),
                 (F.col(c).isNotNull() & ~F.coalesce(is_decimal_text(c), F.lit(False))).alias("bad"))
        for c in DECIMAL_COLUMNS
    ]
    long = backlog.select(F.explode(F.array(*checks)).alias("v")).where(F.col("v.bad"))
    return long.groupBy("v.column_name", "v.bad_value").agg(F.count(F.lit(1)).alias("rows"))


def backlog_typed(backlog: DataFrame) -> DataFrame:
    """The backlog with numbers typed ('' becomes NULL, other bad text fails) and its month."""
    return backlog.select(
        blank_tolerant_cast("rack_cnt", "int").alias("rack_cnt"),
        "station_name",
        blank_tolerant_cast("bike_cnt", "int").alias("bike_cnt"),
        blank_tolerant_cast("shared", "int").alias("shared"),
        blank_tolerant_cast("latitude", "double").alias("latitude"),
        blank_tolerant_cast("longitude", "double").alias("longitude"),
        "station_id",
        "execution_date",
        F.date_format("execution_date", "yyyy-MM").alias("month"),
    )


def relayout_by_month(typed: DataFrame, path: str) -> None:
    """Write a typed history as a new table partitioned by calendar month.

    Rows are range-partitioned by time first, so each task writes few months and
    files stay sorted by time (tight Parquet min/max statistics).
    """
    (
        typed.repartitionByRange("month", "execution_date")
        .sortWithinPartitions("execution_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def write_by_month(typed: DataFrame, path: str) -> None:
    """Write a history partitioned by calendar month in the order in which it comes, without moving rows.

    For histories that are read in order of time: each task writes the one or two months of its stretch.
    """
    typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def closed_months(bike_status: DataFrame, as_of) -> DataFrame:
    """Raw rows of months that ended at or before the start of ``as_of``'s month."""
    as_of = moment(as_of)
    start = F.date_trunc("month", as_of).cast("timestamp_ntz")
    return bike_status.where(F.col("execution_date") < start).withColumn(
        "month", F.date_format("execution_date", "yyyy-MM")
    )


def station_snapshot_rows(pages: DataFrame) -> DataFrame:
    """The raw rows that loading every landed body into an empty table produces.

    The same selection as :class:`StationPageLoader`, as one plan without writing:
    per page the latest usable body, and only snapshots whose first page is kept.
    """
    decoded = decode_station_pages(
        pages.select("page_id", "feed", "snapshot_at", "page_start", "fetched_at", "body")
    )
    ok = F.col("p.status") == "ok"
    kept = (
        decoded.groupBy("feed", "snapshot_at", "page_start")
        .agg(
            F.count_if(ok).alias("n_ok"),
            F.max_by(F.col("p.rows"), F.when(ok, F.struct("fetched_at", "page_id"))).alias("rows"),
        )
        .where(F.col("n_ok") > 0)
    )
    loaded = kept.join(
        kept.where(F.col("page_start") == 1).select("feed", "snapshot_at"), ["feed", "snapshot_at"], "left_semi"
    )
    return explode_decoded(loaded, "rows", "r", ["feed", "snapshot_at"]).select(
        "feed", *_station_columns(), F.col("snapshot_at").alias("execution_date")
    )


def typed_station_rows(raw_text: DataFrame) -> DataFrame:
    """Raw station text cast strictly to the typed raw columns (bad text fails the job)."""
    return raw_text.select(
        *[c for c in raw_text.columns if c not in ("rack_cnt", "bike_cnt", "shared", "latitude", "longitude")],
        strict_cast("rack_cnt", "int").alias("rack_cnt"),
        strict_cast("bike_cnt", "int").alias("bike_cnt"),
        strict_cast("shared", "int").alias("shared"),
        strict_cast("latitude", "double").alias("latitude"),
        strict_cast("longitude", "double").alias("longitude"),
    )


#: Decoded row elements of usable station bodies, with page provenance, in DuckDB.
STATION_ROWS_SQL = f"""
WITH s AS ({STATION_PAGE_STATUS_SQL}),
b AS (SELECT p.page_id, p.feed, p.snapshot_at, p.page_start, p.fetched_at, p.body FROM station_pages p
      JOIN s USING (page_id) WHERE s.status = 'ok'),
e AS (SELECT b.*, unnest(json_extract(body, '$.rentBikeStatus.row[*]')) AS r FROM b)
SELECT page_id, feed, snapshot_at, page_start, fetched_at,
       json_extract_string(r, '$.stationId') AS station_id, json_extract_string(r, '$.stationName') AS station_name,
       json_extract_string(r, '$.rackTotCnt') AS rack_cnt, json_extract_string(r, '$.parkingBikeTotCnt') AS bike_cnt,
       json_extract_string(r, '$.shared') AS shared, json_extract_string(r, '$.stationLatitude') AS latitude,
       json_extract_string(r, '$.stationLongitude') AS longitude, snapshot_at AS execution_date
FROM e
"""

STATION_PAGE_RANGES_SQL = f"""
WITH s AS ({STATION_PAGE_STATUS_SQL}),
f AS (SELECT s.feed, s.snapshot_at, coalesce(s.total, 0) AS total,
             row_number() OVER (PARTITION BY s.feed, s.snapshot_at ORDER BY p.fetched_at DESC, s.page_id DESC) AS rn
      FROM s JOIN station_pages p USING (page_id) WHERE s.page_start = 1 AND s.status IN ('ok', 'no_rows')),
t AS (SELECT feed, snapshot_at, total FROM f WHERE rn = 1),
g AS (SELECT feed, snapshot_at, total, unnest(generate_series(1, greatest(total, 1), 1000)) AS page_start FROM t)
SELECT feed, snapshot_at,
       CAST(row_number() OVER (PARTITION BY feed, snapshot_at ORDER BY page_start) AS INTEGER) AS page_no,
       CAST(page_start AS INTEGER) AS page_start,
       CAST(CASE WHEN page_start = 1 THEN 1000 ELSE least(page_start + 999, total) END AS INTEGER) AS page_end,
       CAST(total AS INTEGER) AS total
FROM g
"""

MISSING_STATION_PAGES_SQL = f"""
WITH r AS ({STATION_PAGE_RANGES_SQL}), s AS ({STATION_PAGE_STATUS_SQL})
SELECT feed, snapshot_at, page_no, page_start, page_end FROM r
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.status = 'ok' AND s.feed = r.feed
                  AND s.snapshot_at = r.snapshot_at AND s.page_start = r.page_start)
"""

FORECAST_ITEMS_SQL = f"""
WITH s AS ({FORECAST_PAGE_STATUS_SQL}),
b AS (SELECT p.page_id, p.polled_at, p.body FROM forecast_pages p JOIN s USING (page_id) WHERE s.status = 'ok'),
e AS (SELECT b.page_id, b.polled_at, unnest(json_extract(body, '$.response.body.items.item[*]')) AS i,
             generate_subscripts(json_extract(body, '$.response.body.items.item[*]'), 1) AS pos FROM b)
SELECT page_id, polled_at, pos,
       json_extract_string(i, '$.baseDate') AS base_date, json_extract_string(i, '$.baseTime') AS base_time,
       json_extract_string(i, '$.fcstDate') AS fcst_date, json_extract_string(i, '$.fcstTime') AS fcst_time,
       json_extract_string(i, '$.category') AS category, json_extract_string(i, '$.fcstValue') AS fcst_value,
       TRY_CAST(json_extract_string(i, '$.nx') AS INTEGER) AS nx, TRY_CAST(json_extract_string(i, '$.ny') AS INTEGER) AS ny
FROM e
"""

FORECAST_PAYLOAD_ROWS_SQL = f"""
SELECT page_id, polled_at, base_date, base_time, fcst_date, fcst_time, category, fcst_value, nx, ny
FROM ({FORECAST_ITEMS_SQL})
"""

FORECAST_ISSUE_SLOT_SQL = """
WITH s AS (SELECT *, date_trunc('hour', polled_at)
                 - to_hours(CAST(((hour(polled_at) - 2) % 3 + 3) % 3 AS BIGINT)) AS slot FROM forecast_pages)
SELECT page_id, polled_at, strftime(slot, '%Y%m%d') AS slot_date, strftime(slot, '%H00') AS slot_time,
       CASE WHEN base_date IS NULL OR base_time IS NULL THEN NULL
            ELSE strftime(slot, '%Y%m%d') = base_date AND strftime(slot, '%H00') = base_time END AS matches
FROM s
"""

BACKLOG_CAST_VIOLATIONS_SQL = """
WITH v AS (
  SELECT 'rack_cnt' AS column_name, rack_cnt AS bad_value, 'i' AS k FROM bike_backlog UNION ALL
  SELECT 'bike_cnt', bike_cnt, 'i' FROM bike_backlog UNION ALL
  SELECT 'shared', shared, 'i' FROM bike_backlog UNION ALL
  SELECT 'latitude', latitude, 'd' FROM bike_backlog UNION ALL
  SELECT 'longitude', longitude, 'd' FROM bike_backlog)
SELECT column_name, bad_value, count(*) AS rows FROM v
WHERE bad_value IS NOT NULL AND NOT (CASE WHEN k = 'i'
  THEN regexp_matches(trim(bad_value), '^[+-]?[0-9]+$')
  ELSE regexp_matches(trim(bad_value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') END)
GROUP BY ALL
"""

BACKLOG_RELAYOUT_SQL = """
SELECT CAST(nullif(trim(rack_cnt), '') AS INTEGER) AS rack_cnt, station_name,
       CAST(nullif(trim(bike_cnt), '') AS INTEGER) AS bike_cnt, CAST(nullif(trim(shared), '') AS INTEGER) AS shared,
       CAST(nullif(trim(latitude), '') AS DOUBLE) AS latitude, CAST(nullif(trim(longitude), '') AS DOUBLE) AS longitude,
       station_id, execution_date, strftime(execution_date, '%Y-%m') AS month
FROM bike_backlog
"""

BIKE_STATUS_MONTHLY_COMPACTION_SQL = """
SELECT *, strftime(execution_date, '%Y-%m') AS month FROM bike_status
WHERE execution_date < date_trunc('month', (SELECT max(execution_date) FROM bike_status))
"""

#: The raw rows of loading every landed station body into an empty table, in DuckDB.
STATION_SNAPSHOT_ROWS_SQL = f"""
WITH s AS ({STATION_PAGE_STATUS_SQL}),
b AS (SELECT p.*, row_number() OVER (PARTITION BY p.feed, p.snapshot_at, p.page_start
                                     ORDER BY p.fetched_at DESC, p.page_id DESC) AS rn
      FROM station_pages p JOIN s USING (page_id) WHERE s.status = 'ok'),
k AS (SELECT * FROM b WHERE rn = 1),
l AS (SELECT * FROM k WHERE EXISTS (SELECT 1 FROM k k1 WHERE k1.feed = k.feed
                                    AND k1.snapshot_at = k.snapshot_at AND k1.page_start = 1)),
e AS (SELECT l.feed, l.snapshot_at, unnest(json_extract(body, '$.rentBikeStatus.row[*]')) AS r FROM l)
SELECT feed, json_extract_string(r, '$.stationId') AS station_id,
       json_extract_string(r, '$.stationName') AS station_name, json_extract_string(r, '$.rackTotCnt') AS rack_cnt,
       json_extract_string(r, '$.parkingBikeTotCnt') AS bike_cnt, json_extract_string(r, '$.shared') AS shared,
       json_extract_string(r, '$.stationLatitude') AS latitude, json_extract_string(r, '$.stationLongitude') AS longitude,
       snapshot_at AS execution_date
FROM e
"""

#: The same rows cast strictly to the typed raw bike columns.
LANDED_STATUS_SQL = f"""
SELECT CAST(rack_cnt AS INTEGER) AS rack_cnt, station_name, CAST(bike_cnt AS INTEGER) AS bike_cnt,
       CAST(shared AS INTEGER) AS shared, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
       station_id, execution_date, feed
FROM ({STATION_SNAPSHOT_ROWS_SQL})
"""

FORECAST_POLL_CHANGES_SQL = f"""
WITH s AS ({FORECAST_PAGE_STATUS_SQL}),
i AS ({FORECAST_ITEMS_SQL}),
pl AS (SELECT page_id, list(struct_pack(base_date, base_time, fcst_date, fcst_time, category, fcst_value, nx, ny)
                            ORDER BY base_date, base_time, fcst_date, fcst_time, category, fcst_value, nx, ny) AS payload
       FROM i GROUP BY page_id),
p AS (SELECT f.nx, f.ny, f.base_date, f.base_time, f.polled_at, s.status, pl.payload
      FROM forecast_pages f JOIN s USING (page_id) LEFT JOIN pl USING (page_id))
SELECT nx, ny, base_date, base_time, count(*) AS polls, count(*) FILTER (WHERE status = 'ok') AS usable,
       count(DISTINCT payload) FILTER (WHERE status = 'ok') AS distinct_payloads,
       count(DISTINCT payload) FILTER (WHERE status = 'ok') > 1 AS changed,
       min(polled_at) FILTER (WHERE status = 'ok') AS first_polled,
       max(polled_at) FILTER (WHERE status = 'ok') AS last_polled
FROM p GROUP BY nx, ny, base_date, base_time
"""
