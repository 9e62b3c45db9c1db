"""Fetching feed responses as a Spark data source: one partition per page or request.

``station_feed`` reads one snapshot of the paged station feed
(``{base_url}/{key}/json/{service}/{start}/{end}/``): page 1 is fetched on the
driver to learn the total, then every page range becomes a partition fetched on
an executor. ``forecast_feed`` reads forecast issues, one partition per
(issue, cell) request. Both return landed bodies with the landing table's
schema, so they can be appended to the landing folder and decoded later; the
raw response is what makes every later load replayable.

The transport is pluggable: ``http`` uses the standard library with a 10 s
timeout and three retries with exponential backoff on connection errors and on
429/500/502/503/504; ``recorded`` reads saved responses from a folder (one file
per request), which replays a fetch without the network. The API key is never
logged and never stored in a column.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from pedalspark.schemas import FORECAST_PAGES, STATION_PAGES

RETRY_STATUS = (429, 500, 502, 503, 504)
DEFAULT_TIMEOUT = 10.0
DEFAULT_RETRIES = 3
DEFAULT_BACKOFF = 1.0
DEFAULT_PAGE_SIZE = 1000


class FetchError(RuntimeError):
    """A request that still failed after its retries (the message never holds the key)."""


class HttpTransport:
    """GET with a timeout and retries; ``opener`` is swappable for tests."""

    def __init__(self, timeout: float = DEFAULT_TIMEOUT, retries: int = DEFAULT_RETRIES,
                 backoff: float = DEFAULT_BACKOFF, opener: Callable | None = None,
                 sleep: Callable[[float], None] = time.sleep):
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff
        self.opener = opener or urllib.request.urlopen
        self.sleep = sleep

    def get(self, url: str, label: str) -> str:
        last = None
        for attempt in range(self.retries + 1):
            if attempt:
                self.sleep(self.backoff * (2 ** (attempt - 1)))
            try:
                with self.opener(url, timeout=self.timeout) as response:
                    return response.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                last = f"HTTP {err.code}"
                if err.code not in RETRY_STATUS:
                    break
            except (urllib.error.URLError, TimeoutError, ConnectionError) as err:
                last = type(err).__name__
        raise FetchError(f"{label}: {last}")


class RecordedTransport:
    """Responses saved earlier, one file per request under ``folder``."""

    def __init__(self, folder: str):
        self.folder = folder

    def get(self, url: str, label: str) -> str:
        path = os.path.join(self.folder, label)
        if not os.path.exists(path):
            raise FetchError(f"{label}: no recorded response")
        with open(path, encoding="utf-8") as f:
            return f.read()


def make_transport(options: dict):
    kind = options.get("transport", "http")
    if kind == "recorded":
        return RecordedTransport(options["recorded_dir"])
    if kind == "http":
        return HttpTransport(
            timeout=float(options.get("timeout", DEFAULT_TIMEOUT)),
            retries=int(options.get("retries", DEFAULT_RETRIES)),
            backoff=float(options.get("backoff", DEFAULT_BACKOFF)),
        )
    raise ValueError(f"unknown transport {kind!r}")


def page_ranges(total: int | None, size: int = DEFAULT_PAGE_SIZE) -> list[tuple[int, int]]:
    """1-based inclusive ranges: (1, size) first, then ranges clipped to the total."""
    total = max(int(total or 0), 0)
    out = [(1, size)]
    start = size + 1
    while start <= total:
        out.append((start, min(start + size - 1, total)))
        start += size
    return out


def _page_id(*parts) -> int:
    digest = hashlib.blake2b("|".join(str(p) for p in parts).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") & ((1 << 63) - 1)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _total_of(body: str) -> int | None:
    try:
        env = json.loads(body).get("rentBikeStatus")
        return int(env.get("list_total_count")) if isinstance(env, dict) else None
    except (ValueError, TypeError, AttributeError):
        return None


class StationPage(InputPartition):
    def __init__(self, start: int, end: int, body: str | None = None, fetched_at: dt.datetime | None = None):
        super().__init__((start, end))
        self.start, self.end, self.body, self.fetched_at = start, end, body, fetched_at


class StationFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        for required in ("base_url", "key", "service", "feed", "snapshot_at"):
            if required not in self.options:
                raise ValueError(f"station_feed needs the option {required!r}")
        self.size = int(self.options.get("page_size", DEFAULT_PAGE_SIZE))
        self.snapshot_at = dt.datetime.fromisoformat(self.options["snapshot_at"])

    def _url(self, start: int, end: int) -> str:
        o = self.options
        key = urllib.parse.quote(o["key"], safe="")
        return f"{o['base_url'].rstrip('/')}/{key}/json/{o['service']}/{start}/{end}/"

    def _label(self, start: int, end: int) -> str:
        return f"{self.options['service']}-{start}-{end}.json"

    def _fetch(self, start: int, end: int) -> str:
        return make_transport(self.options).get(self._url(start, end), self._label(start, end))

    def partitions(self):
        # Page 1 gives the total; it travels with its partition instead of being fetched twice.
        first = self._fetch(1, self.size)
        fetched = _now()
        ranges = page_ranges(_total_of(first), self.size)
        return [StationPage(1, self.size, first, fetched)] + [StationPage(s, e) for s, e in ranges[1:]]

    def read(self, partition: StationPage) -> Iterator[tuple]:
        body, fetched = partition.body, partition.fetched_at
        if body is None:
            body, fetched = self._fetch(partition.start, partition.end), _now()
        feed = self.options["feed"]
        yield (
            _page_id(feed, self.snapshot_at, partition.start, fetched), feed, self.snapshot_at,
            partition.start, partition.end, fetched, body,
        )


class StationFeedDataSource(DataSource):
    """``spark.read.format("station_feed")``: one snapshot of the paged station feed."""

    @classmethod
    def name(cls) -> str:
        return "station_feed"

    def schema(self):
        return STATION_PAGES

    def reader(self, schema):
        return StationFeedReader(self.options)


class ForecastRequest(InputPartition):
    def __init__(self, base_date: str, base_time: str, nx: int, ny: int):
        super().__init__((base_date, base_time, nx, ny))
        self.base_date, self.base_time, self.nx, self.ny = base_date, base_time, nx, ny


class ForecastFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        for required in ("base_url", "key", "requests"):
            if required not in self.options:
                raise ValueError(f"forecast_feed needs the option {required!r}")
        self.size = int(self.options.get("page_size", DEFAULT_PAGE_SIZE))

    def partitions(self):
        reqs = json.loads(self.options["requests"])
        return [ForecastRequest(r["base_date"], r["base_time"], int(r["nx"]), int(r["ny"])) for r in reqs]

    def read(self, partition: ForecastRequest) -> Iterator[tuple]:
        o = self.options
        label = f"{partition.base_date}-{partition.base_time}-{partition.nx}-{partition.ny}"

        def fetch(size: int, name: str) -> str:
            query = urllib.parse.urlencode({
                "serviceKey": o["key"], "pageNo": 1, "numOfRows": size, "dataType": "JSON",
                "base_date": partition.base_date, "base_time": partition.base_time,
                "nx": partition.nx, "ny": partition.ny,
            })
            return make_transport(o).get(f"{o['base_url']}?{query}", f"{name}.json")

        body = fetch(self.size, label)
        total = _forecast_total(body)
        if total > self.size:  # an issue with more rows than one page holds is asked for whole
            body = fetch(total, f"{label}-{total}")
        polled = _now()
        yield (
            _page_id(partition.base_date, partition.base_time, partition.nx, partition.ny, polled),
            partition.nx, partition.ny, partition.base_date, partition.base_time, polled, body,
        )


def _forecast_total(body: str) -> int:
    """The number of rows that a forecast response reports, or 0 where it reports none."""
    try:
        return int(json.loads(body)["response"]["body"]["totalCount"])
    except (ValueError, KeyError, TypeError):
        return 0


class ForecastFeedDataSource(DataSource):
    """``spark.read.format("forecast_feed")``: forecast issues, one partition per (issue, cell)."""

    @classmethod
    def name(cls) -> str:
        return "forecast_feed"

    def schema(self):
        return FORECAST_PAGES

    def reader(self, schema):
        return ForecastFeedReader(self.options)


def register(spark) -> None:
    """Make ``station_feed`` and ``forecast_feed`` available to ``spark.read.format``."""
    spark.dataSource.register(StationFeedDataSource)
    spark.dataSource.register(ForecastFeedDataSource)
