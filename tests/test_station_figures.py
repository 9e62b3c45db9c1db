"""Figures of single stations on a few readings with known answers; all rows are made up for the tests."""

import datetime as dt

import pytest

from pedalspark.plans import analytics, marts, staging
from pedalspark.schemas import BIKE_STATUS

DAY = dt.datetime(2024, 3, 1)
NEXT = DAY + dt.timedelta(days=1)


def _at(minutes, day=DAY):
    return day + dt.timedelta(minutes=minutes)


def _staged(spark, rows):
    """``rows``: station, name, bikes and snapshot time; every station has ten racks."""
    data = [(10, name, bikes, 0, 37.5, 127.0, station, at, DAY) for station, name, bikes, at in rows]
    return staging.stg_bike_realtime(spark.createDataFrame(data, BIKE_STATUS))


def _found(frame):
    return sorted((tuple(row) for row in frame.collect()), key=str)


@pytest.fixture(scope="module")
def readings(spark):
    """One station with a repeated and an unknown reading over midnight, and one that is always full."""
    gate = [(5, _at(0)), (0, _at(10)), (0, _at(10)), (0, _at(20)), (None, _at(30)), (4, _at(40))]
    gate += [(3, NEXT), (0, _at(10, NEXT))]
    full = [(10, _at(0)), (12, _at(10))]
    return _staged(spark, [("A", "Gate", *r) for r in gate] + [("B", "Park", *r) for r in full])


def test_empty_periods_end_at_unknown_readings(readings):
    assert _found(analytics.station_empty_periods(marts.fct_bike_status(readings))) == [
        ("A", _at(10), _at(30), 2), ("A", _at(10, NEXT), None, 1),
    ]


def test_daily_rentals_count_falls_over_midnight(readings):
    assert _found(analytics.station_rentals_daily(readings)) == [
        ("A", DAY.date(), 5, 5, 22.5), ("A", NEXT.date(), 2, 4, 15.0), ("B", DAY.date(), 2, 0, 110.0),
    ]


def test_net_flow_separates_rises_and_falls(readings):
    assert _found(analytics.station_net_flow_hourly(readings)) == [
        ("A", DAY, 5, 0, 5, -5), ("A", NEXT, 2, 0, 4, -4), ("B", DAY, 2, 2, 0, 2),
    ]


def test_hourly_profile_leaves_unknown_counts_out_of_shares(readings):
    assert _found(analytics.station_hourly_profile(marts.fct_bike_status(readings))) == [
        ("A", 0, 7, 2.0, 0.5, 0.0), ("B", 0, 2, 11.0, 0.0, 1.0),
    ]


def test_daily_ranks_break_ties_by_station(spark):
    rates = [("Y", 50.0), ("X", 40.0), ("X", 60.0), ("Z", 80.0), ("Z", None), ("W", None)]
    facts = spark.createDataFrame(
        [(DAY, *r) for r in rates] + [(NEXT, "W", 1.0)], "created_at timestamp_ntz, station_id string, load_rate double"
    )
    assert _found(analytics.top_congested_stations_daily(facts, 2)) == [
        (DAY.date(), 1, "Z", 80.0), (DAY.date(), 2, "X", 50.0), (NEXT.date(), 1, "W", 1.0),
    ]


def test_history_of_a_renamed_station(spark):
    names = [("Gate", 0), ("Gate", 10), ("New gate", 20), ("New gate", 30), ("Gate", 30), (None, 40)]
    staged = _staged(spark, [("A", name, 1, _at(at)) for name, at in names] + [(None, "Lost", 1, _at(0))])
    versions = analytics.station_history(staged).select("valid_from", "valid_to", "station_name", "readings")
    assert _found(versions) == [
        (_at(0), _at(20), "Gate", 2), (_at(20), _at(30), "New gate", 1),
        (_at(30), _at(40), "Gate", 1), (_at(40), None, None, 1),
    ]


def test_hours_count_repeated_rows_once_and_different_docks_apart(spark):
    same = (10, "Dock", 4, 40, 37.5, 127.0, "A", _at(0), DAY)
    rows = [same, same, (*same[:8], NEXT)]
    rows += [(*same[:4], *place, *same[6:]) for place in ((None, 127.0), (127.0, None), (None, None), (37.5, 127.1))]
    rows += [(10, None, *same[2:]), (10, "Dock", 4, None, *same[4:]), (None, *same[1:]), (10, "Dock", None, *same[3:])]
    rows += [(10, "Dock", None, *same[3:]), (10, "Dock", 1, 10, 37.5, 127.0, "A", _at(70), DAY), (10, "Lost", 1, 10, 1.0, 1.0, None, _at(0), DAY)]
    raw = spark.createDataFrame(rows, BIKE_STATUS)
    found = _found(marts.station_hours(staging.counts_by_hour(raw)))
    assert found == _found(marts.station_hours(staging.readings_by_hour(raw)))
    assert [(row[0], row[1], row[2], row[7]) for row in found] == [("A", DAY, 9, 0), ("A", _at(60), 1, 0), (None, DAY, 1, 0)]
