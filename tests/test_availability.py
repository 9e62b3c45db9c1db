"""Predictions an hour ahead: what they may know, and how they compare with assuming no change."""

import datetime as dt

import oracle
import pytest

from pedalspark import jobs

NOON = dt.datetime(2024, 3, 1, 12)


def _at(minutes):
    return NOON + dt.timedelta(minutes=minutes)


NO_CHANGE = """
WITH c AS (SELECT station_id, execution_date AS t, max(bike_cnt) AS b, max(rack_cnt) AS r
           FROM bike_status WHERE station_id IS NOT NULL GROUP BY ALL),
s AS (SELECT min(t) + to_microseconds(CAST((epoch_us(max(t)) - epoch_us(min(t))) * 4 / 5 AS BIGINT)) AS start FROM c),
p AS (SELECT x.b, x.r, y.b AS later FROM s, c x JOIN c y ON y.station_id = x.station_id AND y.t = x.t + INTERVAL 1 HOUR
      WHERE x.t >= s.start AND x.b IS NOT NULL AND y.b IS NOT NULL AND x.r > 0),
w AS (SELECT 'empty' AS risk, b < 0.5 AS warned, later < 0.5 AS happened, abs(b - later) AS miss FROM p UNION ALL
      SELECT 'full', b >= r - 0.5, later >= r - 0.5, abs(b - later) FROM p)
SELECT 'no_change', risk, count(*), count(*) FILTER (WHERE warned), count(*) FILTER (WHERE happened),
       count(*) FILTER (WHERE warned AND happened),
       count(*) FILTER (WHERE warned AND happened) / count(*) FILTER (WHERE warned),
       count(*) FILTER (WHERE warned AND happened) / count(*) FILTER (WHERE happened), avg(miss)
FROM w GROUP BY risk
"""


def test_predictions_miss_by_less_than_no_change(spark, small_dir):
    found = jobs.availability_warning_accuracy(spark, small_dir).collect()
    assert len(found) == 4
    plain = [r for r in found if r["method"] == "no_change"]
    assert oracle.normalise(map(tuple, plain)) == oracle.normalise(oracle.duck_rows(oracle.duck(small_dir), NO_CHANGE))
    model = next(r for r in found if r["method"] == "model")
    assert model["mean_abs_error"] < plain[0]["mean_abs_error"]
    assert {r["cases"] for r in found} == {plain[0]["cases"]}
