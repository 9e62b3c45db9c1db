"""Reports on a few readings and forecasts with known answers; all rows are made up for the tests."""

import datetime as dt

from pedalspark import jobs
from pedalspark.plans import analytics, reports
from pedalspark.schemas import BIKE_STATUS, FORECAST_ITEMS

T = dt.datetime
DAY = T(2024, 3, 1)


def _readings(spark, rows):
    """``rows``: station, bikes and snapshot time, all else fixed."""
    data = [(10, "Gate", bikes, 0, 37.5, 127.0, station, at, DAY) for station, bikes, at in rows]
    return spark.createDataFrame(data, BIKE_STATUS)


def test_snapshot_gaps_over_several_days(spark):
    missing = {DAY + dt.timedelta(minutes=10 * n) for n in (1, 143, 144, 300)}
    slots = [DAY + dt.timedelta(minutes=10 * n) for n in range(433)]
    times = [at for at in slots if at not in missing] + [DAY, DAY + dt.timedelta(minutes=15)]
    gaps = reports.snapshot_gaps(_readings(spark, [("ST-1", 1, at) for at in times]))
    assert sorted(r.slot for r in gaps.collect()) == sorted(missing)
    assert reports.snapshot_gaps(_readings(spark, [])).count() == 0


def test_forecast_lead_accuracy_leaves_the_missing_value_marker_out(spark):
    issues = [
        ("20240301", "0200", "4"), ("20240301", "0500", "-999"), ("20240301", "0800", None),
        ("20240301", "1100", "7"), ("20240301", "1400", "6"),
    ]
    rows = [(d, t, "20240301", "1500", "TMP", v, 60, 127, DAY) for d, t, v in issues]
    found = analytics.forecast_lead_accuracy(spark.createDataFrame(rows, FORECAST_ITEMS)).collect()
    assert {tuple(r) for r in found} == {("TMP", 13, 1, 2.0, 2.0), ("TMP", 4, 1, 1.0, -1.0)}


def test_landing_reconciliation_counts_each_copy(spark):
    later = DAY + dt.timedelta(minutes=10)
    raw = _readings(spark, [("ST-1", 1, DAY), ("ST-1", 1, DAY), ("ST-2", None, DAY), ("ST-1", 5, later)])
    landed = _readings(spark, [("ST-1", 1, DAY), ("ST-2", None, DAY), ("ST-3", 2, DAY)])
    (row,) = reports.landing_reconciliation(raw, landed).collect()
    assert row.asDict() == {
        "execution_date": DAY, "raw_rows": 3, "landed_rows": 3, "only_raw": 1, "only_landed": 1, "match": False,
    }


def test_fleet_totals_and_stale_stations(spark):
    late = DAY + dt.timedelta(minutes=30)
    facts = spark.createDataFrame(
        [(DAY, "ST-1", 4, 10, 40.0), (DAY, "ST-1", 6, 10, 60.0), (DAY, "ST-2", None, 5, None), (late, "ST-2", 1, 5, 20.0)],
        "created_at timestamp_ntz, station_id string, bike_count int, rack_count int, load_rate double",
    )
    totals = sorted(tuple(r) for r in reports.fleet_totals_by_snapshot(facts).collect())
    assert totals == [(DAY, 2, 3, 10, 25, 50.0), (late, 1, 1, 1, 5, 20.0)]
    stale = reports.stale_stations(facts, DAY + dt.timedelta(minutes=31, seconds=30)).collect()
    assert [tuple(r) for r in stale] == [("ST-1", DAY, 31)]


def test_dashboard_refresh_publishes_its_tables(spark, small_dir):
    assert jobs.dashboard_refresh(spark, small_dir).count() == 1
    assert spark.table("dashboard_top_congested").count() == 20
    assert 0 < spark.table("dashboard_preview").count() <= 100
    assert spark.table("dashboard_trend").count() > 0
