"""Runnable jobs: each takes a session and the folder holding the tables, returns a DataFrame.

These are the entry points a scheduler or notebook calls. They read the stored
tables with fixed schemas, compose the plans and return the lazy result; nothing
is collected to the driver. Jobs that write tables place them below the
session's shared folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalspark.plans import (
    analytics,
    availability,
    backtest,
    estimates,
    ingest,
    marts,
    models,
    operations,
    quality,
    refresh,
    reports,
    revisions,
    serving,
    staging,
    warehouse,
)
from pedalspark.sinks import published, writers
from pedalspark.sources import pages
from pedalspark.session import configure, ensure_checkpoint_dir, run_dir, shared_dir, warehouse_dir
from pedalspark.sources.tables import read_table
from pedalspark.streaming import feeds, scans


def _tables(spark: SparkSession, root: str, *names: str):
    configure(spark)
    out = [read_table(spark, root, n) for n in names]
    return out[0] if len(out) == 1 else out


def _writable(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a writing job, below the shared checkpoint folder."""
    ensure_checkpoint_dir(spark)
    return run_dir(spark, name)


def default_as_of(bike_status: DataFrame):
    """The newest snapshot time in the raw table, as a scalar subquery column.

    Jobs that take ``as_of`` use it when none is given, so results never depend on
    the wall clock.
    """
    return bike_status.select(F.max("execution_date")).scalar()


# Staging and marts. The underscored helpers compose plans without writing; the
# public jobs also publish (a temp view for staging, a table for each mart).


def _stg(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_bike_realtime(_tables(spark, root, "bike_status"))


def _raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings under their staging names, for jobs whose results repeated readings don't change."""
    return staging.typed_readings(_tables(spark, root, "bike_status"))


def _stg_hours(spark: SparkSession, root: str) -> DataFrame:
    """The counts of staged readings, for jobs that add up the hours of stations."""
    return staging.counts_by_hour(_tables(spark, root, "bike_status"))


def _stg_w(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_weather(_tables(spark, root, "forecast_items"))


def _dim(spark: SparkSession, root: str) -> DataFrame:
    # Repeated readings don't change a station's attributes.
    return marts.dim_station(_raw_readings(spark, root))


def _fct(spark: SparkSession, root: str) -> DataFrame:
    return marts.fct_bike_status(_stg(spark, root))


def _newest_fct(spark: SparkSession, root: str) -> DataFrame:
    """The facts of the newest snapshot, for jobs that need no others.

    Its time is looked up among the raw readings, so only one snapshot is staged and the history isn't moved.
    """
    newest = marts.fct_bike_status(_raw_readings(spark, root)).select(F.max("created_at")).scalar()
    return marts.fct_bike_status(staging.stg_bike_realtime(_tables(spark, root, "bike_status").where(F.col("execution_date") == newest)))


def _hourly(spark: SparkSession, root: str) -> DataFrame:
    return marts.fct_bike_weather_hourly(_stg_hours(spark, root), _stg_w(spark, root))


def stg_bike_realtime(spark: SparkSession, root: str) -> DataFrame:
    """Staged readings, published as the temp view ``stg_bike_realtime``."""
    stg = _stg(spark, root)
    stg.createOrReplaceTempView("stg_bike_realtime")
    return stg


def stg_weather(spark: SparkSession, root: str) -> DataFrame:
    """Freshest forecasts, published as the temp view ``stg_weather``."""
    stg_w = _stg_w(spark, root)
    stg_w.createOrReplaceTempView("stg_weather")
    return stg_w


def _publish(spark: SparkSession, name: str, df: DataFrame, write=writers.overwrite) -> DataFrame:
    """Replace a table of the warehouse in full and read it back; readers find it by its name."""
    ensure_checkpoint_dir(spark)
    return published.publish(df, f"{warehouse_dir(spark)}/{name}", write)


def published_table(spark: SparkSession, name: str) -> DataFrame:
    """The newest complete version of a warehouse table, such as ``dim_station``."""
    return published.read(configure(spark), f"{warehouse_dir(spark)}/{name}")


def dim_station(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the station dimension in full and return the written table."""
    return _publish(spark, "dim_station", _dim(spark, root))


def fct_bike_status(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the snapshot fact table in full and return the written table."""
    return _publish(spark, "fct_bike_status", _fct(spark, root), refresh.facts_by_day)


def fct_bike_weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the hourly table in full and return it, newest hour first."""
    return _publish(spark, "fct_bike_weather_hourly", _hourly(spark, root)).orderBy(F.col("datum_hour").desc())


# Dashboard


def last_update(spark: SparkSession, root: str) -> DataFrame:
    """Time of the newest snapshot in the fact table (NULL when empty)."""
    return serving.last_update(_newest_fct(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row of the single newest snapshot."""
    return serving.latest_snapshot(_newest_fct(spark, root))


def snapshot_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Readings, mean load rate and parked bikes of the newest snapshot."""
    return serving.snapshot_kpis(_newest_fct(spark, root))


def latest_issue(spark: SparkSession, root: str) -> DataFrame:
    """The newest forecast issue (base date and time) in the raw forecasts."""
    return serving.latest_issue(_tables(spark, root, "forecast_items"))


def latest_issue_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw forecast row of the newest issue."""
    return serving.latest_issue_rows(_tables(spark, root, "forecast_items"))


def current_weather(spark: SparkSession, root: str) -> DataFrame:
    """Text maximum temperature and precipitation type of the newest issue."""
    return serving.current_weather(_tables(spark, root, "forecast_items"))


def station_map(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot rows with each station's current name and position."""
    return serving.station_map(_newest_fct(spark, root), _dim(spark, root))


def monitored_stations(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the station map."""
    return serving.monitored_stations(station_map(spark, root))


def top_congested_stations(spark: SparkSession, root: str, k: int = serving.DEFAULT_TOP_K) -> DataFrame:
    """The k highest load rates of the newest snapshot, ranked."""
    return serving.top_congested_stations(station_map(spark, root), k)


def station_preview(spark: SparkSession, root: str, n: int = serving.DEFAULT_PREVIEW_ROWS) -> DataFrame:
    """The first n station-map rows in a stable order."""
    return serving.station_preview(station_map(spark, root), n)


def _as_of(spark, root, as_of):
    if as_of is not None:
        return as_of
    return default_as_of(_tables(spark, root, "bike_status"))


def trailing_24h(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Hourly mart rows from 24 hours before as_of onward, ascending."""
    return serving.trailing_24h(_hourly(spark, root), _as_of(spark, root, as_of))


def wet_hours(spark: SparkSession, root: str) -> DataFrame:
    """Each hourly mart row flagged wet or dry from its precipitation type."""
    return serving.wet_hours(_hourly(spark, root))


def freshness_status(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Age of the newest snapshot at as_of and whether it is stale."""
    return serving.freshness_status(last_update(spark, root), _as_of(spark, root, as_of))


def precipitation_label(spark: SparkSession, root: str) -> DataFrame:
    """Every precipitation-type value in the raw forecasts with its label."""
    return serving.precipitation_labels(_tables(spark, root, "forecast_items"))


def kpi_format(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures formatted as display text."""
    items = _tables(spark, root, "forecast_items")
    return serving.kpi_format(
        snapshot_kpis(spark, root), monitored_stations(spark, root), serving.current_weather(items)
    )


def dashboard_refresh_parts(spark: SparkSession, root: str, as_of=None) -> serving.DashboardRefresh:
    """One dashboard refresh with its trend, top-congested and preview tables."""
    raw, items = _tables(spark, root, "bike_status", "forecast_items")
    return serving.dashboard_refresh(
        _newest_fct(spark, root),
        _dim(spark, root),
        marts.fct_bike_weather_hourly(staging.counts_by_hour(raw), staging.stg_weather(items)),
        items,
        default_as_of(raw) if as_of is None else as_of,
    )


def dashboard_refresh(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One dashboard refresh: freshness, current weather and headline figures.

    The trend, the most congested stations and the preview are written as tables and published as the temp
    views ``dashboard_trend``, ``dashboard_top_congested`` and ``dashboard_preview``.
    """
    parts = dashboard_refresh_parts(spark, root, as_of)
    for name in ("trend", "top_congested", "preview"):
        _publish(spark, f"dashboard_{name}", getattr(parts, name)).createOrReplaceTempView(f"dashboard_{name}")
    return parts.summary


# Data quality


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys carried by more than one staged reading."""
    return quality.check_unique(_stg(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged readings with a NULL surrogate key or station id."""
    return quality.check_not_null(_stg(spark, root))


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Staged readings with a negative rack count."""
    return quality.check_non_negative(_stg(spark, root))


def check_not_future(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Staged readings stamped more than ten minutes after as_of."""
    return quality.check_not_future(_stg(spark, root), _as_of(spark, root, as_of))


def quality_report(spark: SparkSession, root: str, as_of=None, raise_on_failure: bool = False) -> DataFrame:
    """The five staging checks; failing checks are logged, and raised only when asked."""
    report = quality.quality_report(_stg(spark, root), _as_of(spark, root, as_of))
    return quality.enforce(report, raise_on_failure)


def forecast_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of raw forecast rows that would drop out of or break the hourly join."""
    return quality.forecast_quality_report(_tables(spark, root, "forecast_items"))


# Landed pages and loads


def station_page_status(spark: SparkSession, root: str) -> DataFrame:
    """Classify every landed station body; quarantine unusable ones and log warned ones.

    The classification is written once and both the quarantine and the result
    are read from it, so every body is parsed a single time.
    """
    base = _writable(spark, "station_page_status")
    writers.overwrite(pages.station_page_status(_tables(spark, root, "station_pages")), f"{base}/status")
    status = spark.read.parquet(f"{base}/status")
    writers.quarantine(status.where(F.col("status") != "ok").select("page_id", "status"), f"{base}/quarantine")
    ingest.log_warned(status)
    return status


def station_page_ranges(spark: SparkSession, root: str, size: int = ingest.PAGE_SIZE) -> DataFrame:
    """Row ranges every feed snapshot must be fetched in, from its first page's total."""
    return ingest.station_page_ranges(_tables(spark, root, "station_pages"), size)


def missing_station_pages(spark: SparkSession, root: str, size: int = ingest.PAGE_SIZE) -> DataFrame:
    """Required page ranges with no usable landed body."""
    return ingest.missing_station_pages(_tables(spark, root, "station_pages"), size)


def station_append_load(spark: SparkSession, root: str) -> DataFrame:
    """Append every usable landed row to a new raw table and read it back."""
    target = _writable(spark, "station_append_load") + "/raw"
    rows = ingest.station_append_rows(_tables(spark, root, "station_pages"))
    writers.append(rows, target)
    if not writers.path_exists(spark, target):  # nothing usable has landed
        return spark.createDataFrame([], rows.schema)
    return spark.read.schema(rows.schema).parquet(target)


def station_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed station page idempotently into a new raw table and read it back."""
    base = _writable(spark, "station_snapshot_load")
    loader = ingest.StationPageLoader(spark, f"{base}/raw", f"{base}/kept", f"{base}/quarantine")
    loader.load(_tables(spark, root, "station_pages"))
    return loader.table()


def forecast_page_status(spark: SparkSession, root: str) -> DataFrame:
    """Classify every landed forecast body and quarantine the failed ones."""
    base = _writable(spark, "forecast_page_status")
    writers.overwrite(pages.forecast_page_status(_tables(spark, root, "forecast_pages")), f"{base}/status")
    status = spark.read.parquet(f"{base}/status")
    failed = status.where(F.col("status").isin("malformed", "no_items")).select("page_id", "status")
    writers.quarantine(failed, f"{base}/quarantine")
    return status


def forecast_payload_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every item of every usable forecast body, with its page id and poll time."""
    return ingest.forecast_payload_rows(_tables(spark, root, "forecast_pages"))


def forecast_issue_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed forecast poll idempotently into a new raw table and read it back."""
    base = _writable(spark, "forecast_issue_load")
    loader = ingest.ForecastIssueLoader(spark, f"{base}/raw", f"{base}/kept", f"{base}/quarantine")
    loader.load(_tables(spark, root, "forecast_pages"))
    return loader.table()


def forecast_issue_slot(spark: SparkSession, root: str) -> DataFrame:
    """The issue each poll should have requested, and whether it did."""
    return ingest.forecast_issue_slot(_tables(spark, root, "forecast_pages"))


def forecast_poll_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per requested issue and cell: polls, usable polls and whether contents changed."""
    return ingest.forecast_poll_changes(_tables(spark, root, "forecast_pages"))


def backlog_cast_violations(spark: SparkSession, root: str) -> DataFrame:
    """Backlog text values a strict numeric cast would reject, with row counts."""
    return ingest.backlog_cast_violations(_tables(spark, root, "bike_backlog"))


def backlog_relayout(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the backlog as a typed table partitioned by month and read it back."""
    target = _writable(spark, "backlog_relayout") + "/bike_history"
    typed = ingest.backlog_typed(_tables(spark, root, "bike_backlog"))
    ingest.relayout_by_month(typed, target)
    return spark.read.schema(typed.schema).parquet(target).select(*typed.columns)


def bike_status_monthly_compaction(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Compact closed months of the raw table into a new month-partitioned table and read it back."""
    target = _writable(spark, "bike_status_monthly_compaction") + "/bike_status_monthly"
    raw = _tables(spark, root, "bike_status")
    closed = ingest.closed_months(raw, _as_of(spark, root, as_of))
    ingest.relayout_by_month(closed, target)
    return spark.read.schema(closed.schema).parquet(target).select(*closed.columns)


# Operational reports


def raw_duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: raw rows, distinct rows, repeats and conflicting stations."""
    return reports.raw_duplicate_summary(_tables(spark, root, "bike_status"))


def late_load_report(spark: SparkSession, root: str, threshold: int = reports.LATE_AFTER_SECONDS) -> DataFrame:
    """Per snapshot: first and last load, delay, late and reloaded flags."""
    return reports.late_load_report(_tables(spark, root, "bike_status"), threshold)


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Ten-minute slots between the first and last snapshot with no readings."""
    return reports.snapshot_gaps(_tables(spark, root, "bike_status"))


def stale_stations(spark: SparkSession, root: str, as_of=None, threshold: int = reports.LATE_AFTER_SECONDS) -> DataFrame:
    """Known stations whose newest reading is older than the threshold at as_of."""
    return reports.stale_stations(_fct(spark, root), _as_of(spark, root, as_of), threshold)


def fleet_totals_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: stations, readings, bikes, racks and mean load rate."""
    return reports.fleet_totals_by_snapshot(_fct(spark, root))


def landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot on both sides: differences between raw and landed readings."""
    raw, landing = _tables(spark, root, "bike_status", "station_pages")
    landed = ingest.typed_station_rows(ingest.station_snapshot_rows(landing))
    # Most of the history never landed as pages; only shared snapshots have something to compare,
    # and they are few enough to be found without moving the history.
    snapshots = landing.select("snapshot_at").distinct()
    shared = raw.join(F.broadcast(snapshots), F.col("execution_date").eqNullSafe(F.col("snapshot_at")), "left_semi")
    return reports.landing_reconciliation(shared, landed)


# Analytics


def forecast_wide_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Freshest forecast per cell and target hour in wide form."""
    return analytics.forecast_wide_hourly(_stg_w(spark, root))


def _stg_dim_w(spark, root):
    return _stg_hours(spark, root), _dim(spark, root), _stg_w(spark, root)


def station_weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per station and hour: readings, utilization, rentals and its cell's forecast."""
    return analytics.station_weather_hourly(*_stg_dim_w(spark, root))


def cell_hourly_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per forecast cell and hour: stations, readings, utilization, rentals and forecast."""
    return analytics.cell_hourly_usage(*_stg_dim_w(spark, root))


def station_rentals_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day: readings, estimated rentals and mean load rate."""
    return analytics.station_rentals_daily(_stg_hours(spark, root))


def rentals_by_rain_type(spark: SparkSession, root: str) -> DataFrame:
    """Hours, mean rentals and utilization per precipitation type."""
    return analytics.rentals_by_rain_type(_hourly(spark, root))


def utilization_by_temperature_band(spark: SparkSession, root: str, width: float = analytics.DEFAULT_BAND_WIDTH) -> DataFrame:
    """Hours, mean rentals and utilization per temperature band."""
    return analytics.utilization_by_temperature_band(_hourly(spark, root), width)


def forecast_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Per target hour, category and cell: issues, first and last value, changes."""
    return analytics.forecast_revisions(_tables(spark, root, "forecast_items"))


def station_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each station's name and position with their validity periods."""
    return analytics.station_history(_raw_readings(spark, root))


def station_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per station and hour of day: readings, mean bikes, empty and full shares."""
    return analytics.station_hourly_profile(_fct(spark, root))


def top_congested_stations_daily(spark: SparkSession, root: str, k: int = analytics.DEFAULT_DAILY_TOP_K) -> DataFrame:
    """Per day, the k stations with the highest mean load rate."""
    return analytics.top_congested_stations_daily(_fct(spark, root), k)


def station_empty_periods(spark: SparkSession, root: str) -> DataFrame:
    """Runs of instants at which a station had no bikes."""
    return analytics.station_empty_periods(_fct(spark, root))


def stations_per_cell(spark: SparkSession, root: str) -> DataFrame:
    """Stations per forecast cell and whether forecasts cover the cell."""
    stg = _stg(spark, root)
    return analytics.stations_per_cell(marts.dim_station(stg), _tables(spark, root, "forecast_items"))


def latlon_to_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every station coordinate pair with its forecast grid cell."""
    return analytics.latlon_to_grid(_tables(spark, root, "bike_status"))


def grid_to_latlon(spark: SparkSession, root: str) -> DataFrame:
    """Every forecast cell with the coordinates of its reference point."""
    return analytics.grid_to_latlon(_tables(spark, root, "forecast_items"))


# Streams: each job runs its stream over the landed table until it is drained
# (an available-now trigger) and returns the resulting table. Progress and tables are kept
# in one folder for each job and landed table, so the next run goes on where the last one stopped.


def _landing(root: str, name: str) -> dict:
    """The landed table as a stream source, be it a folder of files or one file.

    The last letter is a pattern, because a stream can't begin at the plain path of one file.
    """
    return {"landing": f"{root.rstrip('/')}/{name}.parque[t]"}


def _stream_state(spark: SparkSession, name: str, root: str, state: str | None) -> str:
    """The folder in which a stream job keeps its progress: ``state``, or one named after the job and its landing folder."""
    ensure_checkpoint_dir(configure(spark))
    place = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return state or f"{shared_dir(spark)}/pedalspark/streams/{name}/{place}"


def stream_station_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream landed station pages into the raw table, rebuilding marts and checks per batch."""
    base = _stream_state(spark, "stream_station_refresh", root, state)
    paths = feeds.StationRefreshPaths(
        raw=f"{base}/raw", kept=f"{base}/kept", quarantine=f"{base}/quarantine",
        marts=f"{base}/marts", checkpoint=f"{base}/_checkpoint",
    )
    feeds.stream_station_refresh(
        spark, read_forecasts=lambda: _tables(spark, root, "forecast_items"), paths=paths,
        **_landing(root, "station_pages"),
    ).awaitTermination()
    return ingest.read_raw_station_table(spark, paths.raw)


def stream_forecast_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream landed forecast polls into the raw forecast table, each issue and cell once."""
    base = _stream_state(spark, "stream_forecast_ingest", root, state)
    feeds.stream_forecast_ingest(
        spark, raw=f"{base}/raw", kept=f"{base}/kept", quarantine_path=f"{base}/quarantine",
        checkpoint=f"{base}/_checkpoint", **_landing(root, "forecast_pages"),
    ).awaitTermination()
    return ingest.read_raw_forecast_table(spark, f"{base}/raw")


def stream_snapshot_kpis(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream per-snapshot fleet figures, replaced when a snapshot is replaced."""
    base = _stream_state(spark, "stream_snapshot_kpis", root, state)
    feeds.stream_snapshot_kpis(
        spark, base=base, checkpoint=f"{base}/_checkpoint", **_landing(root, "station_pages")
    ).awaitTermination()
    return feeds.read_snapshot_kpis(spark, base)


def stream_hourly_rentals(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream hourly utilization and rentals, revising hours after replaced snapshots."""
    base = _stream_state(spark, "stream_hourly_rentals", root, state)
    feeds.stream_hourly_rentals(
        spark, base=base, checkpoint=f"{base}/_checkpoint", **_landing(root, "station_pages")
    ).awaitTermination()
    return feeds.read_hourly_rentals(spark, base)


def stream_late_pages(spark: SparkSession, root: str, state: str | None = None, threshold: int = feeds.LATE_AFTER_SECONDS) -> DataFrame:
    """Stream the landed station pages that arrived late, each once."""
    base = _stream_state(spark, "stream_late_pages", root, state)
    feeds.stream_late_pages(
        spark, output=f"{base}/late_pages", checkpoint=f"{base}/_checkpoint", threshold=threshold,
        **_landing(root, "station_pages"),
    ).awaitTermination()
    return spark.read.parquet(f"{base}/late_pages")


def station_feed_scan(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Follow the station feed through its landed answers; what became of each snapshot."""
    base = _stream_state(spark, "station_feed_scan", root, state)
    scans.stream_station_scan(spark, base=base, checkpoint=f"{base}/_checkpoint", **_landing(root, "station_pages")).awaitTermination()
    return scans.read_station_scan(spark, base)


def forecast_feed_scan(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Follow the forecast service through its landed answers; which hourly polls brought a forecast."""
    base = _stream_state(spark, "forecast_feed_scan", root, state)
    scans.stream_forecast_scan(spark, base=base, checkpoint=f"{base}/_checkpoint", **_landing(root, "forecast_pages")).awaitTermination()
    return scans.read_forecast_scan(spark, base)


# The ten-minute rebuild


def bike_mart_refresh(spark: SparkSession, root: str, as_of=None, raise_on_failure: bool = False) -> DataFrame:
    """Rebuild staging and the three marts of the warehouse and return the check report."""
    raw, items = _tables(spark, root, "bike_status", "forecast_items")
    ensure_checkpoint_dir(spark)
    return refresh.bike_mart_refresh(spark, raw, items, warehouse_dir(spark), as_of, raise_on_failure)


def warehouse_rebuild(spark: SparkSession, root: str, as_of=None, raise_on_failure: bool = False) -> DataFrame:
    """Rebuild the warehouse from the backlog, the raw tables and all landed responses; returns the hourly mart.

    Publishes the combined raw tables as ``bike_history`` (by month) and ``forecast_history``, the three marts and
    the ``quality_report``. Unusable landed bodies are quarantined in ``rejected_station_pages`` and
    ``rejected_forecast_pages``. The source tables are only read.
    """
    raw, items, backlog, station_pages, forecast_pages = _tables(
        spark, root, "bike_status", "forecast_items", "bike_backlog", "station_pages", "forecast_pages"
    )
    base, target = _writable(spark, "warehouse_rebuild"), warehouse_dir(spark)
    stations = ingest.StationPageLoader(spark, f"{base}/stations", f"{base}/kept_stations", f"{target}/rejected_station_pages")
    stations.load(station_pages)
    forecasts = ingest.ForecastIssueLoader(spark, f"{base}/forecasts", f"{base}/kept_forecasts", f"{target}/rejected_forecast_pages")
    forecasts.load(forecast_pages)
    readings = warehouse.combined_readings(raw, backlog, stations.table(), station_pages)
    history = _publish(
        spark, "bike_history", readings.withColumn("month", F.date_format("execution_date", "yyyy-MM")), ingest.write_by_month
    )
    issues = _publish(spark, "forecast_history", warehouse.combined_forecasts(items, forecasts.table()))
    report = refresh.bike_mart_refresh(spark, history.drop("month"), issues, target, as_of, raise_on_failure)
    _publish(spark, "quality_report", report)
    return published_table(spark, "fct_bike_weather_hourly").orderBy(F.col("datum_hour").desc())


def bike_time_repair(spark: SparkSession, root: str, lead_hours: int = revisions.LEAD_HOURS) -> DataFrame:
    """Repair snapshots stamped in local time, rebuild the marts from them and compare the hourly figures.

    Publishes the repaired raw table as ``bike_status_repaired`` (by month), the rows that local time doesn't explain as
    ``bike_status_unexplained``, and the three marts. The raw table is only read.
    """
    raw, items = _tables(spark, root, "bike_status", "forecast_items")
    month = F.date_format("execution_date", "yyyy-MM")
    repaired = revisions.repaired_readings(raw, lead_hours).withColumn("month", month)
    repaired = _publish(spark, "bike_status_repaired", repaired, ingest.write_by_month)
    _publish(spark, "bike_status_unexplained", revisions.unexplained_readings(raw, lead_hours))
    stg = refresh.stored_readings(repaired)
    refresh.publish_marts(stg, staging.stg_weather(items), warehouse_dir(spark))
    return revisions.compared_hours(staging.counts_by_hour(raw), stg)


def hourly_mart_as_published(spark: SparkSession, root: str, delay_minutes: int = revisions.DELAY_MINUTES) -> DataFrame:
    """Each hour of the hourly mart as first published and as it is now, to see what late data changed."""
    raw, items = _tables(spark, root, "bike_status", "forecast_items")
    return revisions.both_versions(revisions.hourly_as_published(raw, items, delay_minutes), _hourly(spark, root))


# Operations


def unmet_demand_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Rentals each station probably lost while it stood empty."""
    return operations.unmet_demand_by_station(_fct(spark, root))


def rain_effect_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Each station's rentals in rain against its own dry hours at the same time of day."""
    return operations.rain_effect_by_station(station_weather_hourly(spark, root))


def station_rebalancing_candidates(spark: SparkSession, root: str, k: int = operations.DEFAULT_PARTNERS) -> DataFrame:
    """Stations about to run empty or full, with the nearest stations that can give or take bikes."""
    stg = _stg(spark, root)
    return operations.station_rebalancing_candidates(marts.fct_bike_status(stg), marts.dim_station(stg), k)


# Estimates and models


def hourly_active_stations_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct stations reporting per hour (HyperLogLog++)."""
    # Repeated readings don't change a distinct count, so the raw table needs no deduplication.
    readings = _tables(spark, root, "bike_status").select("station_id", F.col("execution_date").alias("created_at"))
    return estimates.hourly_active_stations_approx(readings)


def load_rate_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile load rate per snapshot."""
    counts = staging.counts_by_snapshot(_tables(spark, root, "bike_status"))
    return estimates.load_rate_quantiles_approx(marts.fct_bike_status(counts))


def congestion_heavy_hitters_approx(spark: SparkSession, root: str) -> DataFrame:
    """Stations holding at least 1% of all full readings, with their counts."""
    return estimates.congestion_heavy_hitters(_fct(spark, root))


def rentals_weather_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares effect of temperature, rain, rain probability and humidity on rentals."""
    return estimates.rentals_weather_regression(_hourly(spark, root))


def forecast_clock_check(spark: SparkSession, root: str, max_shift: int = estimates.MAX_SHIFT) -> DataFrame:
    """Whether forecasts and bikes use the same clock: how rentals go with rain at each shift."""
    return estimates.forecast_clock_check(_hourly(spark, root), _stg_w(spark, root), max_shift)


def hourly_demand_model(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rentals predicted from forecast weather and hour of day, future hours included."""
    return models.hourly_demand_model(_hourly(spark, root), _stg_w(spark, root))


def demand_model_backtest(spark: SparkSession, root: str, test_from=None) -> DataFrame:
    """Held-out hourly rentals beside predictions that know only the time and ones that know the forecast too."""
    return backtest.demand_model_backtest(_hourly(spark, root), _tables(spark, root, "forecast_items"), test_from)


def station_usage_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Stations grouped by their 24-hour fill profile."""
    return models.station_usage_clusters(_fct(spark, root))


def station_availability_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each station's bike count one hour ahead, with empty or full warnings."""
    return availability.station_availability_forecast(_raw_readings(spark, root), _tables(spark, root, "forecast_items"))


def availability_warning_accuracy(spark: SparkSession, root: str, test_from=None) -> DataFrame:
    """How often the warnings of empty and full stations come true, beside assuming no change."""
    return availability.availability_warning_accuracy(_raw_readings(spark, root), _tables(spark, root, "forecast_items"), test_from)


def station_net_flow_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per station and hour: bikes arriving and leaving, counted separately."""
    return analytics.station_net_flow_hourly(_stg_hours(spark, root))


def forecast_lead_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far earlier forecast issues were from the final issue, by category and lead time."""
    return analytics.forecast_lead_accuracy(_tables(spark, root, "forecast_items"))
