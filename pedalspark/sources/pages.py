"""Decoding landed feed responses: classify each body, then flatten its records.

Bodies are parsed with fixed schemas, never inferred. Each JSON level is first
read as raw text, so a member of an unexpected type (an envelope that is a
number, a row list that is an object) is classified instead of failing the batch
or being coerced. All work is per row, inside Catalyst expressions, so a table of
bodies is decoded in parallel with one task per file split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalspark.schemas import FORECAST_ITEM, STATION_ROW

#: Result code of a successful station-feed response.
STATION_OK_CODE = "INFO-000"

_TOP = "rentBikeStatus STRING, RESULT STRING, _corrupt STRING"
_ENVELOPE = "list_total_count STRING, row STRING"
_RESULT = "CODE STRING, MESSAGE STRING"
_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def _is_object(text: Column) -> Column:
    return F.coalesce(F.ltrim(text).startswith("{"), F.lit(False))


def _is_array(text: Column) -> Column:
    return F.coalesce(F.ltrim(text).startswith("["), F.lit(False))


#: A JSON scalar as a whole document: string, number, true, false or null.
_JSON_SCALAR = r'^\s*("([^"\\]|\\.)*"|-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?|true|false|null)\s*$'


def _document_kind(body: Column, parsed: Column) -> tuple[Column, Column]:
    """(malformed, is_object) for a body parsed as an object with a corrupt-record column.

    The parser stops after the first value, so an object followed by more text
    is caught by counting the documents in the body. A valid array
    or scalar is one JSON document that is simply not an object.
    """
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))
    object_ok = parsed.isNotNull() & parsed["_corrupt"].isNull() & alone
    other_doc = F.json_array_length(body).isNotNull() | body.rlike(_JSON_SCALAR)
    malformed = body.isNull() | (~object_ok & ~F.coalesce(other_doc, F.lit(False)))
    return malformed, F.coalesce(object_ok, F.lit(False))


def _elements(array: Column, kind: T.StructType) -> Column:
    """The elements of a JSON array, each parsed on its own; one that is no object has no values."""
    return F.transform(F.from_json(array, T.ArrayType(T.StringType())), lambda e: F.from_json(e, kind))


def _integer(text: Column, dtype: str = "int") -> Column:
    return F.when(text.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(text).try_cast(dtype))


def decode_station_pages(pages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``p``, the classification and decoded rows of each station-feed body.

    ``p`` is ``struct<status, warned, code, message, total, row_count, rows>``:
    status is 'malformed' (NULL or not one JSON document), 'no_envelope' (no
    object member rentBikeStatus), 'no_rows' (no array member row) or 'ok'. code
    and message come from the top-level RESULT only; warned is true when that
    code exists and is not INFO-000. rows is the decoded row array of 'ok' bodies.

    Each level is parsed once, in its own projection, so no parse is repeated for
    the several fields that read it.
    """
    top = pages.withColumn("_top", F.from_json(F.col(body), _TOP, _PERMISSIVE))
    malformed, is_object = _document_kind(F.col(body), F.col("_top"))
    lvl1 = top.withColumn("_bad", malformed).withColumn("_obj", is_object).withColumn(
        "_has_env", F.col("_obj") & _is_object(F.col("_top.rentBikeStatus"))
    )
    lvl2 = lvl1.withColumn(
        "_env", F.from_json(F.when(F.col("_has_env"), F.col("_top.rentBikeStatus")), _ENVELOPE)
    ).withColumn(
        "_res",
        F.from_json(F.when(F.col("_obj") & _is_object(F.col("_top.RESULT")), F.col("_top.RESULT")), _RESULT),
    )
    lvl3 = lvl2.withColumn("_has_rows", F.col("_has_env") & _is_array(F.col("_env.row"))).withColumn(
        "_rows", _elements(F.when(F.col("_has_env") & _is_array(F.col("_env.row")), F.col("_env.row")), STATION_ROW)
    )
    status = (
        F.when(F.col("_bad"), "malformed")
        .when(~F.col("_has_env"), "no_envelope")
        .when(~F.col("_has_rows"), "no_rows")
        .otherwise("ok")
    )
    code = F.col("_res.CODE")
    out = lvl3.withColumn("p", F.struct(
        status.alias("status"),
        F.coalesce(code != STATION_OK_CODE, F.lit(False)).alias("warned"),
        code.alias("code"),
        F.col("_res.MESSAGE").alias("message"),
        F.when(F.col("_has_env"), _integer(F.col("_env.list_total_count"))).alias("total"),
        F.when(F.col("_has_rows"), F.size("_rows")).cast("int").alias("row_count"),
        F.col("_rows").alias("rows"),
    ))
    return out.drop("_top", "_bad", "_obj", "_has_env", "_env", "_res", "_has_rows", "_rows", body)


def station_page_status(pages: DataFrame) -> DataFrame:
    """One row per landed station body: its status, result code, total and row count."""
    p = decode_station_pages(pages.select("page_id", "feed", "snapshot_at", "page_start", "body"))
    return p.select(
        "page_id", "feed", "snapshot_at", "page_start",
        "p.status", "p.warned", "p.code", "p.message", "p.total", "p.row_count",
    )


#: Source field to raw column, for every station row.
STATION_FIELDS = [
    ("stationId", "station_id"),
    ("stationName", "station_name"),
    ("rackTotCnt", "rack_cnt"),
    ("parkingBikeTotCnt", "bike_cnt"),
    ("shared", "shared"),
    ("stationLatitude", "latitude"),
    ("stationLongitude", "longitude"),
]


def union_pages(frames) -> DataFrame:
    """Bag union of page frames aligned by column name; a column one frame lacks is NULL there.

    Pages fetched or decoded separately (for example rows carrying an extra field
    such as a station group) combine without reordering or dropping rows.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("no frames to union")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def explode_decoded(decoded: DataFrame, array_col: str, alias: str, keep) -> DataFrame:
    """One row per element of a decoded array; bodies without one give no rows.

    The array is NULL unless the body is usable, so no status filter is needed.
    A filter above the decoding would be pushed below it by the optimizer, which
    inlines (and repeats) every parse it references; ``posexplode_outer`` infers
    no such filter, and the position test runs after the generator.
    """
    exploded = decoded.select(*keep, F.posexplode_outer(array_col).alias("_pos", alias))
    return exploded.where(F.col("_pos").isNotNull()).drop("_pos")


def station_rows(pages: DataFrame, provenance=("page_id", "feed", "snapshot_at", "page_start", "fetched_at")) -> DataFrame:
    """Every row element of every 'ok' station body, renamed to the raw columns.

    Values stay text as delivered; missing fields are NULL and unknown fields are
    dropped. ``execution_date`` is the body's snapshot time.
    """
    decoded = decode_station_pages(pages.select(*provenance, "body"))
    exploded = explode_decoded(decoded, "p.rows", "r", provenance)
    return exploded.select(
        *provenance,
        *[F.col(f"r.{src}").alias(dst) for src, dst in STATION_FIELDS],
        F.col("snapshot_at").alias("execution_date"),
    )


_FC_TOP = "response STRING, _corrupt STRING"


def decode_forecast_pages(pages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``p``, the classification and decoded items of each forecast body.

    ``p`` is ``struct<status, result_code, item_count, items>``: status is
    'malformed', 'no_items' (response.body.items.item is not an array), 'empty'
    or 'ok'. The item array is located with one JSON-path lookup and parsed once.
    """
    top = pages.withColumn("_top", F.from_json(F.col(body), _FC_TOP, _PERMISSIVE))
    malformed, is_object = _document_kind(F.col(body), F.col("_top"))
    lvl1 = top.withColumn("_bad", malformed).withColumn("_obj", is_object).withColumn(
        "_item_text", F.when(F.col("_obj"), F.get_json_object(F.col(body), "$.response.body.items.item"))
    ).withColumn(
        "_code", F.when(F.col("_obj"), F.get_json_object(F.col(body), "$.response.header.resultCode"))
    )
    lvl2 = lvl1.withColumn("_is_array", _is_array(F.col("_item_text"))).withColumn(
        "_items", _elements(F.when(_is_array(F.col("_item_text")), F.col("_item_text")), FORECAST_ITEM)
    )
    n = F.size("_items")
    status = (
        F.when(F.col("_bad"), "malformed")
        .when(~F.col("_is_array"), "no_items")
        .when(n == 0, "empty")
        .otherwise("ok")
    )
    out = lvl2.withColumn("p", F.struct(
        status.alias("status"),
        F.col("_code").alias("result_code"),
        F.when(F.col("_is_array"), n).cast("int").alias("item_count"),
        F.col("_items").alias("items"),
    ))
    return out.drop("_top", "_bad", "_obj", "_item_text", "_code", "_is_array", "_items", body)


def forecast_page_status(pages: DataFrame) -> DataFrame:
    """One row per landed forecast body with its status, result code and item count."""
    p = decode_forecast_pages(pages.select("page_id", "nx", "ny", "base_date", "base_time", "body"))
    return p.select(
        "page_id", "nx", "ny", "base_date", "base_time", "p.status", "p.result_code", "p.item_count"
    )


#: Item field to raw forecast column.
FORECAST_FIELDS = [
    ("baseDate", "base_date"),
    ("baseTime", "base_time"),
    ("fcstDate", "fcst_date"),
    ("fcstTime", "fcst_time"),
    ("category", "category"),
    ("fcstValue", "fcst_value"),
]


def forecast_rows(pages: DataFrame, provenance=("page_id", "polled_at")) -> DataFrame:
    """Every item of every 'ok' forecast body as the eight raw forecast columns."""
    decoded = decode_forecast_pages(pages.select(*provenance, "body"))
    exploded = explode_decoded(decoded, "p.items", "i", provenance)
    return exploded.select(
        *provenance,
        *[F.col(f"i.{src}").alias(dst) for src, dst in FORECAST_FIELDS],
        _integer(F.col("i.nx")).alias("nx"),
        _integer(F.col("i.ny")).alias("ny"),
    )


STATION_PAGE_STATUS_SQL = """
WITH p AS (SELECT *, body IS NULL OR NOT json_valid(body) AS bad FROM station_pages),
q AS (SELECT *, CASE WHEN NOT bad THEN json_type(body, '$.rentBikeStatus') END AS env_t,
             CASE WHEN NOT bad THEN json_type(body, '$.rentBikeStatus.row') END AS row_t,
             CASE WHEN NOT bad THEN json_type(body, '$.RESULT') END AS res_t FROM p),
s AS (SELECT *, CASE WHEN bad THEN 'malformed' WHEN env_t IS DISTINCT FROM 'OBJECT' THEN 'no_envelope'
                     WHEN row_t IS DISTINCT FROM 'ARRAY' THEN 'no_rows' ELSE 'ok' END AS status,
             CASE WHEN res_t = 'OBJECT' THEN json_extract_string(body, '$.RESULT.CODE') END AS code,
             CASE WHEN res_t = 'OBJECT' THEN json_extract_string(body, '$.RESULT.MESSAGE') END AS message,
             CASE WHEN env_t = 'OBJECT' THEN json_extract_string(body, '$.rentBikeStatus.list_total_count') END AS tot
      FROM q)
SELECT page_id, feed, snapshot_at, page_start, status,
       coalesce(code <> 'INFO-000', false) AS warned, code, message,
       CASE WHEN regexp_matches(tot, '^\\s*-?[0-9]+\\s*$') THEN TRY_CAST(trim(tot) AS INTEGER) END AS total,
       CASE WHEN status = 'ok' THEN CAST(json_array_length(body, '$.rentBikeStatus.row') AS INTEGER) END AS row_count
FROM s
"""

FORECAST_PAGE_STATUS_SQL = """
WITH p AS (SELECT *, body IS NULL OR NOT json_valid(body) AS bad FROM forecast_pages),
q AS (SELECT *, CASE WHEN NOT bad THEN json_type(body, '$.response.body.items.item') END AS it_t FROM p),
s AS (SELECT *, CASE WHEN it_t = 'ARRAY' THEN json_array_length(body, '$.response.body.items.item') END AS n FROM q)
SELECT page_id, nx, ny, base_date, base_time,
       CASE WHEN bad THEN 'malformed' WHEN it_t IS DISTINCT FROM 'ARRAY' THEN 'no_items'
            WHEN n = 0 THEN 'empty' ELSE 'ok' END AS status,
       CASE WHEN NOT bad THEN json_extract_string(body, '$.response.header.resultCode') END AS result_code,
       CAST(n AS INTEGER) AS item_count
FROM s
"""
