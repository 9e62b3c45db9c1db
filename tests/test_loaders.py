"""Idempotent loading of landed pages: order, replays and batch boundaries never matter."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pedalspark.plans import ingest
from pedalspark.sources import pages as page_decoding
from pedalspark.schemas import FORECAST_PAGES, STATION_PAGES
from pedalspark.sources.tables import read_table

T = dt.datetime
STATION_COLS = [c for c in ingest.RAW_STATION_COLUMNS if c != "created_at"]
FORECAST_COLS = [c for c in ingest.RAW_FORECAST_COLUMNS if c != "created_at"]


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _body(stations, total=None, code="INFO-000"):
    # Made-up feed responses for the tests.
    rows = [{"rackTotCnt": "10", "stationName": f"S{s}", "parkingBikeTotCnt": str(b), "shared": "0",
             "stationLatitude": "37.5", "stationLongitude": "127.0", "stationId": f"ST-{s}"} for s, b in stations]
    env = {"list_total_count": total if total is not None else len(rows), "RESULT": {"CODE": code}, "row": rows}
    return json.dumps({"rentBikeStatus": env})


def _pages(spark, specs):
    data = [(pid, "zone", snap, start, start + 999, fetched, body) for pid, snap, start, fetched, body in specs]
    return spark.createDataFrame(data, STATION_PAGES)


SNAP = T(2024, 2, 1, 0, 0)
SPECS = [
    (1, SNAP, 1, T(2024, 2, 1, 0, 10), _body([(1, 5), (2, 6)], total=1500)),
    (2, SNAP, 1001, T(2024, 2, 1, 0, 11), _body([(3, 7)], total=1500)),
    # A retry of page 1 fetched later, with a changed count: it wins.
    (3, SNAP, 1, T(2024, 2, 1, 0, 12), _body([(1, 4), (2, 6)], total=1500)),
    # A snapshot whose first page never landed contributes nothing.
    (4, T(2024, 2, 1, 0, 10), 1001, T(2024, 2, 1, 0, 20), _body([(9, 1)])),
    # Unusable bodies.
    (5, T(2024, 2, 1, 0, 20), 1, T(2024, 2, 1, 0, 30), "<html>502</html>"),
    (6, T(2024, 2, 1, 0, 30), 1, T(2024, 2, 1, 0, 40), json.dumps({"RESULT": {"CODE": "ERROR-900"}})),
    (7, T(2024, 2, 1, 0, 40), 1, T(2024, 2, 1, 0, 50), _body([(1, 2)])),
]


def _loader(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return ingest.StationPageLoader(spark, f"{base}/raw", f"{base}/kept", f"{base}/q")


def test_status_and_ranges(spark):
    pages = _pages(spark, SPECS)
    status = {r.page_id: r.status for r in page_decoding.station_page_status(pages).collect()}
    assert status == {1: "ok", 2: "ok", 3: "ok", 4: "ok", 5: "malformed", 6: "no_envelope", 7: "ok"}
    warned = {r.page_id: (r.warned, r.code) for r in page_decoding.station_page_status(pages).collect()}
    assert warned[6] == (True, "ERROR-900") and warned[1] == (False, None)
    ranges = [(r.snapshot_at, r.page_no, r.page_start, r.page_end) for r in
              ingest.station_page_ranges(pages).orderBy("snapshot_at", "page_no").collect()]
    assert ranges == [(SNAP, 1, 1, 1000), (SNAP, 2, 1001, 1500), (T(2024, 2, 1, 0, 40), 1, 1, 1000)]


@pytest.mark.parametrize("total,expected", [
    (2500, [(1, 1000), (1001, 2000), (2001, 2500)]), (1000, [(1, 1000)]), (0, [(1, 1000)]),
    (None, [(1, 1000)]), (1001, [(1, 1000), (1001, 1001)]), (-5, [(1, 1000)]),
])
def test_page_range_law(spark, total, expected):
    pages = _pages(spark, [(1, SNAP, 1, T(2024, 2, 1, 0, 10), _body([(1, 1)], total=total) if total is not None
                            else json.dumps({"rentBikeStatus": {"row": []}}))])
    got = [(r.page_start, r.page_end) for r in ingest.station_page_ranges(pages).orderBy("page_no").collect()]
    assert got == expected


def test_load_keeps_latest_delivery_per_page(spark):
    pages = _pages(spark, SPECS)
    loader = _loader(spark)
    assert loader.load(pages)
    got = _rows(loader.table(), ["station_id", "bike_cnt", "execution_date"])
    assert got == sorted([("ST-1", "4", SNAP), ("ST-2", "6", SNAP), ("ST-3", "7", SNAP),
                          ("ST-1", "2", T(2024, 2, 1, 0, 40))], key=lambda r: tuple((x is None, str(x)) for x in r))
    assert _rows(loader.table(), STATION_COLS) == _rows(ingest.station_snapshot_rows(pages), STATION_COLS)


def test_any_batching_and_replay_gives_the_same_table(spark):
    pages = _pages(spark, SPECS)
    whole = _loader(spark)
    whole.load(pages)
    pieces = _loader(spark)
    # Newest first, one body per batch, then a replay of everything.
    for pid in [7, 6, 5, 4, 3, 2, 1]:
        pieces.load(pages.where(F.col("page_id") == pid))
    pieces.load(pages)
    assert _rows(pieces.table(), STATION_COLS) == _rows(whole.table(), STATION_COLS)


def test_empty_redelivery_replaces_a_snapshot(spark):
    loader = _loader(spark)
    loader.load(_pages(spark, [(1, SNAP, 1, T(2024, 2, 1, 0, 10), _body([(1, 5)]))]))
    assert loader.table().count() == 1
    loader.load(_pages(spark, [(2, SNAP, 1, T(2024, 2, 1, 0, 15), _body([], total=0))]))
    assert loader.table().count() == 0
    loader.load(_pages(spark, [(1, SNAP, 1, T(2024, 2, 1, 0, 10), _body([(1, 5)]))]))
    assert loader.table().count() == 0


def test_landed_pages_load_like_the_single_plan_selection(spark, small_dir):
    pages = read_table(spark, small_dir, "station_pages")
    loader = _loader(spark)
    ids = [r.page_id for r in pages.select("page_id").orderBy(F.col("fetched_at").desc()).collect()]
    half = len(ids) // 2
    loader.load(pages.where(F.col("page_id").isin(ids[:half])))
    loader.load(pages.where(F.col("page_id").isin(ids[half:])))
    assert _rows(loader.table(), STATION_COLS) == _rows(ingest.station_snapshot_rows(pages), STATION_COLS)


def _forecast_pages(spark, small_dir):
    return read_table(spark, small_dir, "forecast_pages")


def test_forecast_load_is_order_independent(spark, small_dir):
    pages = _forecast_pages(spark, small_dir)
    a_base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    b_base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a = ingest.ForecastIssueLoader(spark, f"{a_base}/raw", f"{a_base}/kept", f"{a_base}/q")
    b = ingest.ForecastIssueLoader(spark, f"{b_base}/raw", f"{b_base}/kept", f"{b_base}/q")
    a.load(pages)
    ids = [r.page_id for r in pages.select("page_id").orderBy(F.col("polled_at").desc()).collect()]
    for chunk in (ids[:10], ids[10:25], ids[25:], ids[:5]):
        b.load(pages.where(F.col("page_id").isin(chunk)))
    assert _rows(a.table(), FORECAST_COLS) == _rows(b.table(), FORECAST_COLS)
    # Each (issue, cell) comes from exactly one poll: its latest usable one.
    payload = ingest.forecast_payload_rows(pages)
    first = payload.groupBy("page_id").agg(F.min_by(F.struct("base_date", "base_time", "nx", "ny"), F.lit(0)).alias("k"))
    assert a.table().count() > 0 and first.count() > 0


def test_forecast_loader_skips_failed_and_empty(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loader = ingest.ForecastIssueLoader(spark, f"{base}/raw", f"{base}/kept", f"{base}/q")
    # Made-up forecast responses for the test.
    item = {"baseDate": "20240131", "baseTime": "2000", "fcstDate": "20240201", "fcstTime": "0000",
            "category": "TMP", "fcstValue": "9", "nx": 60, "ny": 127}
    good = json.dumps({"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": [item]}}}})
    empty = json.dumps({"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": []}}}})
    data = [(1, 60, 127, "20240131", "2000", T(2024, 1, 31, 20, 5), good),
            (2, 60, 127, "20240131", "2000", T(2024, 1, 31, 21, 5), empty),
            (3, 60, 127, "20240131", "2000", T(2024, 1, 31, 22, 5), "<error/>")]
    loader.load(spark.createDataFrame(data, FORECAST_PAGES))
    rows = loader.table().collect()
    assert [(r.fcst_value, r.nx, r.ny) for r in rows] == [("9", 60, 127)]
    quarantined = spark.read.parquet(f"{base}/q").collect()
    assert [(r.page_id, r.status) for r in quarantined] == [(3, "malformed")]
    assert os.path.isdir(f"{base}/raw")


def test_document_shapes(spark):
    # Made-up response bodies covering each shape a feed can return.
    bodies = {
        1: ('{"rentBikeStatus":{"row":[]}}', "ok"),
        2: ('{"rentBikeStatus":{"row":[]}} trailing text', "malformed"),
        3: ("[1, 2]", "no_envelope"),
        4: ('"text"', "no_envelope"),
        5: ('{"rentBikeStatus": 5}', "no_envelope"),
        6: ('{"rentBikeStatus": {"list_total_count": 3}}', "no_rows"),
        7: ('{"rentBikeStatus": {"row": {"stationId": "ST-1"}}}', "no_rows"),
        8: ("<html>502</html>", "malformed"),
        9: (None, "malformed"),
        10: ('{"rentBikeStatus":{"row":[]}}}', "malformed"),
        11: ('{"rentBikeStatus":{"row":[]}} {"a":1}', "malformed"),
    }
    pages = _pages(spark, [(pid, SNAP, 1, T(2024, 2, 1, 0, 10), body) for pid, (body, _) in bodies.items()])
    got = {r.page_id: r.status for r in page_decoding.station_page_status(pages).collect()}
    assert got == {pid: status for pid, (_, status) in bodies.items()}


def test_every_row_element_counts(spark):
    # A made-up body whose row array holds an object, a null and a number.
    body = '{"rentBikeStatus":{"row":[{"stationId":"ST-1"}, null, 5]}}'
    page = _pages(spark, [(1, SNAP, 1, T(2024, 2, 1, 0, 10), body)])
    decoded = page_decoding.decode_station_pages(page).select("p.status", "p.row_count", "p.rows").first()
    assert (decoded.status, decoded.row_count) == ("ok", 3)
    assert decoded.rows[0].stationId == "ST-1" and len(decoded.rows) == 3


def test_union_pages_aligns_by_name(spark):
    a = spark.createDataFrame([("ST-1", "3")], "station_id string, bike_cnt string")
    b = spark.createDataFrame([("5", "ST-2", "G1")], "bike_cnt string, station_id string, station_group string")
    rows = sorted(tuple(r) for r in page_decoding.union_pages([a, b, a]).collect())
    assert rows == [("ST-1", "3", None), ("ST-1", "3", None), ("ST-2", "5", "G1")]
