"""Loads checked against a direct Python reading of the landed bodies."""

import json

import pyarrow.parquet as pq

from pedalspark import jobs
from pedalspark.sources.tables import table_path

FIELDS = ["stationId", "stationName", "rackTotCnt", "parkingBikeTotCnt", "shared", "stationLatitude", "stationLongitude"]
ITEM_FIELDS = ["baseDate", "baseTime", "fcstDate", "fcstTime", "category", "fcstValue"]


def _text(v):
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def _station_rows(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    env = doc.get("rentBikeStatus") if isinstance(doc, dict) else None
    if not isinstance(env, dict) or not isinstance(env.get("row"), list):
        return None
    return [tuple(_text(r.get(f)) for f in FIELDS) for r in env["row"]]


def test_append_load_matches_python(spark, small_dir):
    pages = pq.read_table(table_path(small_dir, "station_pages")).to_pylist()
    want = []
    for p in pages:
        for row in _station_rows(p["body"]) or []:
            want.append((p["page_id"], p["feed"], *row, p["snapshot_at"]))
    got = jobs.station_append_load(spark, small_dir).drop("created_at").collect()
    assert sorted(map(tuple, got), key=_key) == sorted(want, key=_key)


def test_snapshot_load_matches_python(spark, small_dir):
    pages = pq.read_table(table_path(small_dir, "station_pages")).to_pylist()
    kept = {}
    for p in pages:
        rows = _station_rows(p["body"])
        if rows is None:
            continue
        key = (p["feed"], p["snapshot_at"], p["page_start"])
        if key not in kept or (p["fetched_at"], p["page_id"]) > kept[key][0]:
            kept[key] = ((p["fetched_at"], p["page_id"]), rows)
    loaded = {(f, s) for (f, s, start) in kept if start == 1}
    want = [(f, *row, s) for (f, s, start), (_, rows) in kept.items() if (f, s) in loaded for row in rows]
    got = jobs.station_snapshot_load(spark, small_dir).drop("created_at").collect()
    assert sorted(map(tuple, got), key=_key) == sorted(want, key=_key)


def test_forecast_issue_load_matches_python(spark, small_dir):
    pages = pq.read_table(table_path(small_dir, "forecast_pages")).to_pylist()
    kept = {}
    for p in pages:
        try:
            items = json.loads(p["body"])["response"]["body"]["items"]["item"]
        except (TypeError, ValueError, KeyError):
            continue
        if not isinstance(items, list) or not items:
            continue
        first = items[0]
        key = (first.get("baseDate"), first.get("baseTime"), first.get("nx"), first.get("ny"))
        if key not in kept or (p["polled_at"], p["page_id"]) > kept[key][0]:
            kept[key] = ((p["polled_at"], p["page_id"]), items)
    want = [
        (*[_text(i.get(f)) for f in ITEM_FIELDS], i.get("nx"), i.get("ny"))
        for _, items in kept.values() for i in items
    ]
    got = jobs.forecast_issue_load(spark, small_dir).drop("created_at").collect()
    assert sorted(map(tuple, got), key=_key) == sorted(want, key=_key)
