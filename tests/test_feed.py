"""Fetching feeds through the data sources, from recorded responses and a fake HTTP opener."""

import datetime as dt
import io
import json
import os
import tempfile
import urllib.error

import pytest

from pedalspark.sources import feed
from pedalspark.sources.pages import forecast_rows, station_rows


def _station_body(total, first_id, n):
    # Made-up feed responses for the test.
    rows = [{"rackTotCnt": "10", "stationName": f"S{i}", "parkingBikeTotCnt": "3", "shared": "30",
             "stationLatitude": "37.5", "stationLongitude": "127.0", "stationId": f"ST-{i}"}
            for i in range(first_id, first_id + n)]
    return json.dumps({"rentBikeStatus": {"list_total_count": total, "RESULT": {"CODE": "INFO-000"}, "row": rows}})


def test_page_ranges():
    assert feed.page_ranges(2500) == [(1, 1000), (1001, 2000), (2001, 2500)]
    assert feed.page_ranges(1000) == [(1, 1000)]
    assert feed.page_ranges(None) == [(1, 1000)]
    assert feed.page_ranges(1001, 500) == [(1, 500), (501, 1000), (1001, 1001)]


def test_station_feed_reads_every_page_in_parallel(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for (start, end), n in zip(feed.page_ranges(2500), (1000, 1000, 500)):
        with open(os.path.join(folder, f"bikeList-{start}-{end}.json"), "w") as f:
            f.write(_station_body(2500, start, n))
    feed.register(spark)
    pages = (
        spark.read.format("station_feed")
        .option("transport", "recorded").option("recorded_dir", folder)
        .option("base_url", "http://feed.invalid").option("key", "not-a-real-key")
        .option("service", "bikeList").option("feed", "zone000")
        .option("snapshot_at", "2024-02-01T00:00:00")
        .load()
    )
    assert pages.rdd.getNumPartitions() == 3
    rows = pages.collect()
    assert sorted((r.page_start, r.page_end) for r in rows) == [(1, 1000), (1001, 2000), (2001, 2500)]
    assert all("not-a-real-key" not in str(v) for r in rows for v in r)
    assert station_rows(pages).count() == 2500
    assert {r.snapshot_at for r in rows} == {dt.datetime(2024, 2, 1)}


def test_forecast_feed_one_partition_per_request(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up forecast responses for the test.
    for base_time in ("0200", "0500"):
        item = {"baseDate": "20240201", "baseTime": base_time, "fcstDate": "20240201", "fcstTime": "0600",
                "category": "TMP", "fcstValue": "3", "nx": 60, "ny": 127}
        body = {"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": [item]}}}}
        with open(os.path.join(folder, f"20240201-{base_time}-60-127.json"), "w") as f:
            f.write(json.dumps(body))
    requests = [{"base_date": "20240201", "base_time": t, "nx": 60, "ny": 127} for t in ("0200", "0500")]
    feed.register(spark)
    pages = (
        spark.read.format("forecast_feed")
        .option("transport", "recorded").option("recorded_dir", folder)
        .option("base_url", "http://forecast.invalid").option("key", "not-a-real-key")
        .option("requests", json.dumps(requests))
        .load()
    )
    assert pages.rdd.getNumPartitions() == 2
    assert sorted(r.base_time for r in forecast_rows(pages).collect()) == ["0200", "0500"]


class _Response(io.BytesIO):
    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_retries_on_server_errors():
    calls, sleeps = [], []

    def opener(url, timeout):
        calls.append(timeout)
        if len(calls) < 3:
            raise urllib.error.HTTPError(url, 503, "busy", None, None)
        return _Response(b"ok")

    transport = feed.HttpTransport(opener=opener, sleep=sleeps.append)
    assert transport.get("http://x.invalid/secret/", "page") == "ok"
    assert calls == [10.0, 10.0, 10.0] and sleeps == [1.0, 2.0]


def test_http_gives_up_and_hides_the_url():
    def opener(url, timeout):
        raise urllib.error.HTTPError(url, 404, "missing", None, None)

    transport = feed.HttpTransport(opener=opener, sleep=lambda s: None)
    with pytest.raises(feed.FetchError) as err:
        transport.get("http://x.invalid/secret-key/", "bikeList-1-1000.json")
    assert "secret-key" not in str(err.value)

    attempts = []

    def flaky(url, timeout):
        attempts.append(1)
        raise urllib.error.URLError("down")

    with pytest.raises(feed.FetchError):
        feed.HttpTransport(opener=flaky, sleep=lambda s: None).get("http://x.invalid/", "p")
    assert len(attempts) == 4
