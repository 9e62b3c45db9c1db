"""Backtest of the demand models on made-up hours in which rain halves the rentals."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pedalspark import jobs
from pedalspark.plans import backtest
from pedalspark.schemas import FORECAST_ITEMS

MONDAY = dt.datetime(2024, 3, 4)


def _hour(i):
    return MONDAY + dt.timedelta(hours=i)


def _rain(i):
    return i % 7 < 2


def _hourly(spark, n, rentals=None):
    rentals = rentals or (lambda i: (200 + 100 * (7 <= i % 24 < 20)) // (2 if _rain(i) else 1))
    return spark.createDataFrame([(_hour(i), rentals(i)) for i in range(n)], "datum_hour timestamp_ntz, estimated_rentals long")


def _items(spark, n, issued=-3, rain=_rain):
    """One forecast for each hour, issued ``issued`` hours from it."""
    rows = []
    for i in range(n):
        base, target = _hour(i + issued), _hour(i)
        for category, value in (("PTY", "1" if rain(i) else "0"), ("TMP", "-999" if i % 5 == 0 else "10")):
            rows.append((f"{base:%Y%m%d}", f"{base:%H%M}", f"{target:%Y%m%d}", f"{target:%H%M}", category, value, 1, 1, target))
    return spark.createDataFrame(rows, FORECAST_ITEMS)


def _errors(found):
    names = ("hour_mean", "time_model", "weather_model")
    return found.agg(*(F.avg(F.abs(F.col(n) - F.col("estimated_rentals"))) for n in names)).first()


def test_the_forecast_helps_where_rain_matters(spark):
    hourly = _hourly(spark, 240, lambda i: 5000 if i == 50 else (200 + 100 * (7 <= i % 24 < 20)) // (2 if _rain(i) else 1))
    found = backtest.demand_model_backtest(hourly, _items(spark, 240))
    assert found.agg(F.min("datum_hour"), F.count("*")).first() == (_hour(192), 48)
    mean, time, weather = _errors(found)
    assert weather < 10 < time and weather < mean


def test_later_issues_and_later_readings_change_no_prediction(spark):
    names = ["datum_hour", "hour_mean", "time_model", "weather_model"]

    def predictions(hourly, items):
        found = backtest.demand_model_backtest(hourly, items, _hour(100)).select(*names)
        return {r[0]: pytest.approx(tuple(r[1:]), rel=1e-6) for r in found.collect()}

    items = _items(spark, 120)
    late = items.unionByName(_items(spark, 120, issued=0, rain=lambda i: not _rain(i)))
    changed = _hourly(spark, 120).withColumn("estimated_rentals", F.expr(f"IF(datum_hour >= '{_hour(100)}', 9999, estimated_rentals)"))
    first = backtest.demand_model_backtest(_hourly(spark, 120), items, _hour(100)).select(*names)
    assert {r[0]: tuple(r[1:]) for r in first.collect()} == predictions(changed, late)


@pytest.mark.parametrize("hours, rentals", [(2, lambda i: 5), (30, lambda i: 0), (120, lambda i: 7)])
def test_short_and_constant_histories(spark, hours, rentals):
    """One training hour, no rentals at all, and rentals that never change; none has a forecast."""
    rows = backtest.demand_model_backtest(_hourly(spark, hours, rentals), _items(spark, 0), _hour(hours - 1)).collect()
    assert [tuple(r[1:]) for r in rows] == [pytest.approx((rentals(0),) * 4, abs=0.01)]


def test_without_training_hours(spark):
    rows = backtest.demand_model_backtest(_hourly(spark, 1), _items(spark, 1)).collect()
    assert [tuple(r) for r in rows] == [(_hour(0), 100, None, None, None)]
    assert backtest.demand_model_backtest(_hourly(spark, 1).limit(0), _items(spark, 1)).count() == 0


def test_stored_tables(spark, small_dir):
    found = jobs.demand_model_backtest(spark, small_dir)
    assert found.where("time_model IS NULL OR weather_model IS NULL OR least(time_model, weather_model) < 0").isEmpty()
    mean, _, weather = _errors(found)
    assert weather < 1.1 * mean
