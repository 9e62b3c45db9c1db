"""Physical plans: no Python in the marts, pruned scans, per-task top-k, skew-safe windows."""

import re

import pytest

from pedalspark import jobs
from pedalspark.plans import marts, staging
from pedalspark.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _stg(spark, root):
    return staging.stg_bike_realtime(read_table(spark, root, "bike_status"))


def _hourly(spark, root):
    return marts.fct_bike_weather_hourly(_stg(spark, root), staging.stg_weather(read_table(spark, root, "forecast_items")))


def test_marts_have_no_python(spark, tiny_dir):
    for df in (_hourly(spark, tiny_dir), marts.dim_station(_stg(spark, tiny_dir)), marts.fct_bike_status(_stg(spark, tiny_dir))):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", [
    "quality_report", "station_weather_hourly",
    "station_page_status", "forecast_revisions", "raw_duplicate_summary", "hourly_active_stations_approx",
])
def test_no_python_in_the_plan(spark, tiny_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tiny_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_fact_scan_reads_only_needed_columns(spark, tiny_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = marts.fct_bike_status(_stg(spark, tiny_dir))._jdf.queryExecution().sparkPlan().toString()
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "created_at" not in schema and "shared" in schema


def test_top_k_has_no_global_sort(spark, tiny_dir):
    plan = _plan(jobs.top_congested_stations(spark, tiny_dir))
    assert "TakeOrderedAndProject" in plan


def test_previous_reading_window_is_split_by_hour(spark, tiny_dir):
    plan = _hourly(spark, tiny_dir)._jdf.queryExecution().sparkPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [lag(bike_count" in line]
    assert windows and all("datum_hour" in line.split("], [")[-2] for line in windows)


def test_station_attributes_avoid_a_full_sort(spark, tiny_dir):
    plan = marts.dim_station(_stg(spark, tiny_dir))._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"HashAggregate\(keys=\[station_id#\d+\], functions=\[partial_max\(", plan)


def _moves_of_readings(plan):
    """Shuffles that deal out single readings or station hours of them, by their keys."""
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [k for k in keys if "station_id" in k and ("created_at" in k or "datum_hour" in k)]


@pytest.mark.parametrize("name, times", [
    ("rentals_by_rain_type", 1), ("station_weather_hourly", 1), ("cell_hourly_usage", 1),
    ("station_rentals_daily", 1), ("station_net_flow_hourly", 1), ("hourly_mart_as_published", 2),
])
def test_readings_are_shuffled_once_for_each_version_of_the_hours(spark, tiny_dir, name, times):
    assert len(_moves_of_readings(_plan(getattr(jobs, name)(spark, tiny_dir)))) == times


def test_station_history_orders_readings_within_days(spark, tiny_dir):
    plan = jobs.station_history(spark, tiny_dir)._jdf.queryExecution().sparkPlan().toString()
    windows = [line for line in plan.splitlines() if re.search(r"Window \[", line)]
    assert any(re.search(r"\[station_id#\d+, day#\d+\], ", line) for line in windows)


def test_reconciliation_finds_shared_snapshots_without_moving_the_history(spark, tiny_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.landing_reconciliation(spark, tiny_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"BroadcastHashJoin .*LeftSemi", plan)


def test_hours_are_added_up_without_sorting_aggregates(spark, tiny_dir):
    hours = marts.station_hours(_stg(spark, tiny_dir))
    assert "SortAggregate" not in hours._jdf.queryExecution().sparkPlan().toString()


def test_station_hours_are_added_up_without_names_and_positions(spark, tiny_dir):
    for job in (jobs.cell_hourly_usage, jobs.rentals_by_rain_type, jobs.station_rentals_daily):
        assert not re.search(r"keys=\[[^\]]*station_name", _plan(job(spark, tiny_dir)))


def test_cells_are_added_up_before_they_meet_forecasts(spark, tiny_dir):
    lines = jobs.cell_hourly_usage(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joined = next(i for i, line in enumerate(lines) if re.search(r"Join LeftOuter.*datum_hour", line))
    assert joined < next(i for i, line in enumerate(lines) if "Aggregate [nx" in line)


@pytest.mark.parametrize("name", ["last_update", "snapshot_kpis", "station_map"])
def test_only_the_newest_snapshot_is_moved(spark, tiny_dir, name):
    lines = getattr(jobs, name)(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    moves = [i for i, line in enumerate(lines) if "RepartitionByExpression" in line]
    assert moves and all("scalar-subquery" in "".join(lines[i:i + 4]) for i in moves)


def test_quantiles_need_no_second_shuffle(spark, tiny_dir):
    plan = _plan(jobs.load_rate_quantiles_approx(spark, tiny_dir))
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_percentile" in plan


def test_repeated_readings_are_found_without_hash_tables(spark, tiny_dir):
    plan = _plan(_stg(spark, tiny_dir))
    assert "HashAggregate" not in plan and plan.count("Exchange hashpartitioning") == 1
