"""Sketch-based estimates stay within their stated bounds; the regression equals least squares."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from pedalspark import jobs
from pedalspark.plans import estimates, models


def test_distinct_stations_within_five_percent(spark, small_dir):
    est = jobs.hourly_active_stations_approx(spark, small_dir)
    stg = jobs.stg_bike_realtime(spark, small_dir)
    exact = stg.groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("datum_hour")).agg(
        F.count_distinct("station_id").alias("n")
    )
    rows = est.join(exact, "datum_hour").collect()
    assert rows and len(rows) == exact.count()
    for r in rows:
        assert abs(r.est_stations - r.n) <= 0.05 * r.n
        if r.n == 1:
            assert r.est_stations == 1


def test_quantiles_within_rank_bound(spark, tiny_dir):
    got = {r.created_at: r for r in jobs.load_rate_quantiles_approx(spark, tiny_dir).collect()}
    values = {}
    for r in jobs.fct_bike_status(spark, tiny_dir).where(F.col("load_rate").isNotNull()).collect():
        values.setdefault(r.created_at, []).append(r.load_rate)
    assert set(got) == set(values)
    for ts, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, est in ((0.5, got[ts].p50), (0.9, got[ts].p90)):
            exact = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert positions and min(abs(p - exact) for p in positions) <= math.ceil(0.01 * n)


def test_heavy_hitters_bounds(spark, small_dir):
    fct = jobs.fct_bike_status(spark, small_dir)
    full = fct.where((F.col("rack_count") > 0) & (F.col("bike_count") >= F.col("rack_count")))
    n = full.count()
    exact = {r.station_id: r["count"] for r in full.groupBy("station_id").count().collect()}
    got = {r.station_id: r.est_full for r in estimates.congestion_heavy_hitters(fct).collect()}
    for s, f in exact.items():
        if f >= 0.01 * n:
            assert s in got
        if f < 0.005 * n:
            assert s not in got
    for s, e in got.items():
        assert abs(e - exact[s]) <= 0.005 * n


def test_regression_equals_least_squares(spark, small_dir):
    hourly = jobs.fct_bike_weather_hourly(spark, small_dir)
    got = {r.term: (r.coefficient, r.n_hours) for r in estimates.rentals_weather_regression(hourly).collect()}
    rows = hourly.where(
        F.col("temp").isNotNull() & F.col("rain_type").isNotNull() & F.col("rain_prob").isNotNull()
        & F.col("humidity").isNotNull()
    ).collect()
    x = np.array([[1.0, r.temp, 1.0 if r.rain_type > 0 else 0.0, r.rain_prob, r.humidity] for r in rows])
    y = np.array([float(r.estimated_rentals) for r in rows])
    want, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert list(got) == estimates.REGRESSION_TERMS
    for term, w in zip(estimates.REGRESSION_TERMS, want):
        assert math.isclose(got[term][0], w, rel_tol=1e-6, abs_tol=1e-6)
        assert got[term][1] == len(rows)


def test_regression_minimum_norm_when_collinear(spark):
    # Constant humidity is collinear with the intercept: the smallest-norm solution splits it.
    data = [(float(t), 0.0, 10.0, 50.0, int(3 * t + 7)) for t in range(10)]
    hourly = spark.createDataFrame(data, "temp double, rain_type double, rain_prob double, humidity double, estimated_rentals long")
    got = {r.term: r.coefficient for r in estimates.rentals_weather_regression(hourly).collect()}
    x = np.array([[1.0, t, 0.0, 10.0, 50.0] for t, *_ in data])
    y = np.array([float(r[-1]) for r in data])
    want = np.linalg.pinv(x) @ y
    for term, w in zip(estimates.REGRESSION_TERMS, want):
        assert math.isclose(got[term], w, rel_tol=1e-6, abs_tol=1e-6)


def test_empty_regression(spark):
    hourly = spark.createDataFrame([], "temp double, rain_type double, rain_prob double, humidity double, estimated_rentals long")
    assert estimates.rentals_weather_regression(hourly).count() == 0


def test_models_train_and_score(spark, small_dir):
    demand = jobs.hourly_demand_model(spark, small_dir)
    assert demand.where(~F.col("is_future")).count() > 0
    assert demand.where(F.col("predicted_rentals") < 0).count() == 0
    clusters = jobs.station_usage_clusters(spark, small_dir)
    assert clusters.select("cluster").distinct().count() <= models.DEFAULT_CLUSTERS
    stations = jobs.fct_bike_status(spark, small_dir).select("station_id").distinct().count()
    forecast = jobs.station_availability_forecast(spark, small_dir)
    assert forecast.count() == forecast.select("station_id").distinct().count() <= stations
    assert set(r.warning for r in forecast.collect()) <= {"empty", "full", "ok"}


def test_held_out_accuracy(spark, small_dir):
    from pedalspark.plans import marts, staging
    from pedalspark.sources.tables import read_table

    stg = staging.stg_bike_realtime(read_table(spark, small_dir, "bike_status"))
    stg_w = staging.stg_weather(read_table(spark, small_dir, "forecast_items"))
    demand = models.evaluate_hourly_demand(marts.fct_bike_weather_hourly(stg, stg_w)).first()
    assert demand.test_hours > 0 and demand.mae_model < demand.mae_mean


def test_clusters_explain_the_profiles(spark, small_dir):
    out = jobs.station_usage_clusters(spark, small_dir)
    fct = jobs.fct_bike_status(spark, small_dir)
    fill = F.when(F.col("rack_count") > 0, F.least(F.col("bike_count") / F.col("rack_count"), F.lit(2.0)))
    per_hour = fct.groupBy("station_id", F.hour("created_at").alias("h")).agg(F.avg(fill).alias("f")).collect()
    profiles = {}
    for r in per_hour:
        profiles.setdefault(r.station_id, {})[r.h] = r.f
    labels = {r.station_id: r.cluster for r in out.collect()}
    ids = sorted(labels)
    vecs = []
    for s in ids:
        p = {h: v for h, v in profiles[s].items() if v is not None}
        mean = sum(p.values()) / len(p)
        vecs.append([p.get(h, mean) for h in range(24)])
    x = np.array(vecs)
    total = ((x - x.mean(axis=0)) ** 2).sum()
    within = sum(((x[[i for i, s in enumerate(ids) if labels[s] == c]] -
                   x[[i for i, s in enumerate(ids) if labels[s] == c]].mean(axis=0)) ** 2).sum()
                 for c in set(labels.values()))
    assert within < total


def test_a_shifted_clock_shows_at_its_shift(spark):
    """Made-up hours in which rain, forecast three hours ahead of the bikes' clock, halves the rentals."""
    start = dt.datetime(2024, 3, 1)
    wet = [h % 7 == 0 or h % 11 == 0 for h in range(200)]
    hours = [(start + dt.timedelta(hours=h), 50 if wet[h] else 100) for h in range(200)]
    rain = [(start + dt.timedelta(hours=h + 3), "PTY", str(int(wet[h]))) for h in range(200)]
    found = estimates.forecast_clock_check(
        spark.createDataFrame(hours, "datum_hour timestamp_ntz, estimated_rentals long"),
        spark.createDataFrame(rain, "fcst_timestamp timestamp_ntz, category string, fcst_value string"),
    ).collect()
    assert len(found) == 25 and min(found, key=lambda r: r["correlation"])["shift_hours"] == 3
