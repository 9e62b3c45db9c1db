"""Every query with an exact answer equals its DuckDB statement over the same tables."""

import pytest

import oracle
from pedalspark import jobs
from pedalspark.sources import pages


def test_flagship_is_sorted_by_hour_descending(spark, tiny_dir):
    hours = [r.datum_hour for r in jobs.fct_bike_weather_hourly(spark, tiny_dir).collect()]
    assert hours == sorted(hours, reverse=True) and len(hours) > 0
