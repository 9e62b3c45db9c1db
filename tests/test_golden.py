"""Small hand-built readings and forecasts with known results.

The rows below are made up for the tests: four stations around a month edge,
with a duplicate, a rename, zero and NULL racks, and two overlapping issues.
"""

import datetime as dt

import pytest

from pedalspark.plans import marts, serving, staging
from pedalspark.schemas import BIKE_STATUS, FORECAST_ITEMS

T = dt.datetime


def _bike(spark, rows):
    data = [
        (rack, name, bike, 0, 37.5665, 126.978, sid, ts, ts + dt.timedelta(minutes=10))
        for sid, name, rack, bike, ts in rows
    ]
    return spark.createDataFrame(data, BIKE_STATUS)


BIKE_ROWS = [
    ("ST-1", "Old", 10, 8, T(2024, 1, 31, 23, 40)),
    ("ST-1", "Old", 10, 8, T(2024, 1, 31, 23, 40)),
    ("ST-1", "Old", 10, 5, T(2024, 1, 31, 23, 50)),
    ("ST-1", "New", 10, 1, T(2024, 2, 1, 0, 0)),
    ("ST-2", "Zero", 0, 3, T(2024, 1, 31, 23, 50)),
    ("ST-2", "Zero", 0, 4, T(2024, 2, 1, 0, 0)),
    ("ST-3", "Full", 10, 15, T(2024, 1, 31, 23, 50)),
    ("ST-3", "Full", 10, None, T(2024, 2, 1, 0, 0)),
    ("ST-4", "Blank", None, 2, T(2024, 2, 1, 0, 0)),
]

WEATHER_ROWS = [
    ("20240131", "1700", "20240201", "0000", "TMP", "7"),
    ("20240131", "1700", "20240201", "0000", "POP", "60"),
    ("20240131", "2000", "20240201", "0000", "TMP", "9"),
    ("20240131", "2000", "20240201", "0000", "PTY", "1"),
    ("20240131", "2000", "20240201", "0000", "REH", "85"),
    ("20240131", "2000", "20240201", "0000", "PCP", "none"),
    ("20240131", "2000", "20240201", "0100", "TMP", "10"),
    ("20240131", "2000", "20240201", "0100", "PTY", "0"),
]


@pytest.fixture
def golden(spark):
    bike = _bike(spark, BIKE_ROWS)
    items = spark.createDataFrame(
        [(*r, 60, 127, T(2024, 1, 31, 21, 0)) for r in WEATHER_ROWS], FORECAST_ITEMS
    )
    stg = staging.stg_bike_realtime(bike)
    stg_w = staging.stg_weather(items)
    return bike, items, stg, stg_w


def test_staging(golden):
    _, _, stg, stg_w = golden
    assert stg.count() == 8
    keys = sorted(r.bike_status_id for r in stg.collect())
    assert keys[0] == "ST-1-2024-01-31 23:40:00"
    assert stg_w.count() == 7


def test_dimension_and_fact(golden):
    _, _, stg, _ = golden
    dim = {r.station_id: r.station_name for r in marts.dim_station(stg).collect()}
    assert len(dim) == 4 and dim["ST-1"] == "New"
    fct = marts.fct_bike_status(stg).orderBy("station_id", "created_at")
    assert [r.load_rate for r in fct.collect()] == [80.0, 50.0, 10.0, 0.0, 0.0, 150.0, None, None]


def test_dashboard_figures(golden):
    _, items, stg, _ = golden
    fct = marts.fct_bike_status(stg)
    assert serving.last_update(fct).first()[0] == T(2024, 2, 1)
    assert tuple(serving.snapshot_kpis(fct).first()) == (4, 5.0, 7)
    assert tuple(serving.current_weather(items).first()) == ("20240131", "2000", "9", "1")
    smap = serving.station_map(fct, marts.dim_station(stg))
    top = [(r.station_name, r.load_rate) for r in serving.top_congested_stations(smap, 2).collect()]
    assert top == [("New", 10.0), ("Zero", 0.0)]


def test_hourly_mart(golden):
    _, _, stg, stg_w = golden
    rows = marts.fct_bike_weather_hourly(stg, stg_w).collect()
    assert [r.datum_hour for r in rows] == [T(2024, 2, 1, 0), T(2024, 1, 31, 23)]
    first, second = rows
    assert round(first.avg_utilization_rate, 6) == 3.333333
    assert (first.estimated_rentals, first.temp, first.rain_type, first.rain_prob, first.humidity) == (
        4, 9.0, 1.0, 60.0, 85.0,
    )
    assert second.avg_utilization_rate == 70.0 and second.estimated_rentals == 3
    assert (second.temp, second.rain_type, second.rain_prob, second.humidity) == (None,) * 4


def test_forecast_zone_shift(spark):
    items = spark.createDataFrame(
        [("20240131", "2000", "20240201", "0900", "TMP", "9", 60, 127, T(2024, 1, 31, 21))], FORECAST_ITEMS
    )
    assert staging.stg_weather(items).first().fcst_timestamp == T(2024, 2, 1, 9)
    assert staging.stg_weather(items, forecast_tz="Asia/Seoul").first().fcst_timestamp == T(2024, 2, 1, 0)


def test_dashboard_refresh_delivers_all_parts(golden):
    _, items, stg, stg_w = golden
    parts = serving.dashboard_refresh(
        marts.fct_bike_status(stg), marts.dim_station(stg), marts.fct_bike_weather_hourly(stg, stg_w),
        items, T(2024, 2, 1),
    )
    summary = parts.summary.first()
    assert (summary.total_rows, summary.total_bikes, summary.monitored) == (4, 7, 4)
    assert (summary.base_date, summary.base_time, summary.current_temp) == ("20240131", "2000", "9")
    assert summary.precip_label == "비 \U0001F327" and summary.is_stale is False
    assert [r.datum_hour for r in parts.trend.collect()] == [T(2024, 1, 31, 23), T(2024, 2, 1)]
    assert [r.rank for r in parts.top_congested.collect()] == [1, 2, 3, 4]
    assert [r.row_no for r in parts.preview.collect()] == [1, 2, 3, 4]
