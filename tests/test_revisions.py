"""Repaired snapshot times and hours as first published, on a few readings with known answers; all rows are made up."""

import datetime as dt
import random

from pedalspark import jobs
from pedalspark.operators.sequence import with_previous, with_previous_known
from pedalspark.plans import revisions, staging
from pedalspark.schemas import BIKE_STATUS, FORECAST_ITEMS

NINE = dt.datetime(2024, 3, 1, 9)


def _at(minutes):
    return NINE + dt.timedelta(minutes=minutes)


def _raw(spark, rows):
    """``rows``: station, minutes after nine, bikes, minutes from the reading to its load."""
    return spark.createDataFrame(
        [(10, "n", bikes, 0, 1.0, 1.0, station, _at(m), _at(m + load)) for station, m, bikes, load in rows], BIKE_STATUS
    )


def _found(frame):
    return sorted((tuple(row) for row in frame.collect()), key=lambda row: tuple(map(str, row)))


def test_local_times_move_back_and_unexplained_ones_are_left_out(spark):
    local = 9 * 60
    rows = [("A", 0, 5, 10), ("A", 0, 5, 10), ("A", local + 10, 3, 10 - local), ("A", local + 20, 1, -1),
            ("A", 30, 2, -local - 1), ("A", 40, 2, 0), (None, 50, None, -local)]
    repaired = revisions.repaired_readings(_raw(spark, rows))
    times = sorted((r["execution_date"] - NINE).total_seconds() / 60 for r in repaired.collect())
    assert times == [50 - local, 0, 0, 10, 20, 40]
    assert _found(revisions.repaired_readings(repaired)) == _found(repaired)
    assert [r["execution_date"] for r in revisions.unexplained_readings(_raw(spark, rows)).collect()] == [_at(30)]


def test_figures_before_and_after_a_repair(spark):
    local = 9 * 60
    raw = _raw(spark, [("A", 0, 5, 10), ("A", local + 10, 3, 10 - local), ("A", 20, 4, 10), ("A", 20, 4, 10)])
    stg = staging.stg_bike_realtime
    # In its right place the reading of 3 lies between 5 and 4: two bikes left, one came.
    assert _found(revisions.compared_hours(stg(raw), stg(revisions.repaired_readings(raw)))) == [
        (NINE, 2, 3, 1, 2, 45.0, 40.0), (_at(local), 1, 0, 1, None, 30.0, None),
    ]


def test_the_repair_publishes_its_tables_and_keeps_every_row(spark, tiny_dir):
    jobs.bike_time_repair(spark, tiny_dir).collect()
    raw = spark.read.parquet(f"{tiny_dir}/bike_status.parquet")
    repaired, left_out = (jobs.published_table(spark, f"bike_status_{n}") for n in ("repaired", "unexplained"))
    assert repaired.count() + left_out.count() == raw.count()
    assert repaired.where("created_at < execution_date").isEmpty()
    stations = repaired.select("station_id").distinct().count()
    assert jobs.published_table(spark, "dim_station").count() == stations


def _forecasts(spark, rows):
    """``rows``: issue hour, value, minutes after nine of the load; all for the temperature at ten."""
    return spark.createDataFrame(
        [("20240301", f"{hour:02}00", "20240301", "1000", "TMP", value, 1, 1, _at(load)) for hour, value, load in rows],
        FORECAST_ITEMS,
    )


def test_an_hour_as_published_knows_nothing_that_came_later(spark):
    rows = [
        ("A", 0, 9, 10), ("A", 50, 6, 25),  # loaded at 10:15, too late for nine but in time for ten
        ("A", 60, 4, 10), ("A", 70, 5, 60),  # the limit for ten is 11:10, which the second one meets exactly
        ("A", 80, 1, 51), ("A", 120, 3, 10),
        ("B", 60, 8, 600), ("B", 120, 2, 10),
    ]
    items = _forecasts(spark, [(2, "7", 0), (5, "8", 130), (8, "9", 131)])
    found = revisions.hourly_as_published(_raw(spark, rows), items)
    assert _found(found.select("datum_hour", "avg_utilization_rate", "estimated_rentals", "temp")) == [
        (NINE, 90.0, 0, None), (_at(60), 45.0, 2, 8.0), (_at(120), 25.0, 0, None),
    ]
    again = _raw(spark, rows + [(s, m, b, load + 5000) for s, m, b, load in rows])
    assert _found(revisions.hourly_as_published(again, items)) == _found(found)


def test_with_a_long_delay_hours_are_published_as_they_are(spark, tiny_dir):
    found = {"published": [], "final": []}
    for version, *row in jobs.hourly_mart_as_published(spark, tiny_dir, delay_minutes=10**6).collect():
        found[version].append((row[0], round(row[1], 6), *row[2:]))
    assert sorted(found["published"], key=str) == sorted(found["final"], key=str) and found["final"]


def test_previous_known_reading_equals_a_search(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice("AB") if i % 9 else None, _at(draw.randrange(600)), draw.choice([None, 1, 2, 3]), draw.choice([0, 0, 0, 1, 4]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id int, k string, t timestamp_ntz, v int, late int").selectExpr(
        "*", "date_trunc('hour', t)::timestamp_ntz AS h", "date_trunc('hour', t)::timestamp_ntz + make_dt_interval(0, late) AS known"
    )
    order = ["t", "v", "id"]
    got = {r["id"]: r["before"] for r in with_previous_known(df, ["k"], "h", "known", order, "v", "before").collect()}
    hour = {i: t.replace(minute=0) for i, _, t, _, _ in rows}
    want = {}
    for i, k, t, v, late in rows:
        if late == 0:
            def place(row):
                return (row[2], row[3] is None, row[3] or 0, row[0])

            seen = [r for r in rows if r[1] == k and hour[r[0]] + dt.timedelta(hours=r[4]) <= hour[i] and place(r) < place((i, k, t, v))]
            want[i] = max(seen, key=place)[3] if seen else None
    assert got == want
    in_time = df.where("late = 0")
    plain = with_previous(in_time, ["k"], "h", order, "v", "before").select("id", "before")
    known = with_previous_known(in_time, ["k"], "h", "known", order, "v", "before").select("id", "before")
    assert _found(plain) == _found(known)
