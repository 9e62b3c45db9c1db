"""The skew-safe previous-reading operator against a plain whole-history lag."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pedalspark.functions.timeslots import hour_bucket
from pedalspark.operators.sequence import runs, with_previous

ORDER = ["created_at", "bike_count", "rack_count"]


def _readings(spark, n=4000, seed=11):
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 31, 20)
    rows = []
    for _ in range(n):
        # One hot key holds about a third of the rows, several per instant.
        sid = "HOT" if rng.random() < 0.35 else rng.choice([None, "A", "B", "C", "D"])
        ts = start + dt.timedelta(minutes=10 * rng.randrange(0, 72))
        bikes = None if rng.random() < 0.05 else rng.randrange(0, 20)
        racks = None if rng.random() < 0.05 else rng.randrange(0, 20)
        rows.append((sid, ts, bikes, racks))
    return spark.createDataFrame(rows, "station_id string, created_at timestamp_ntz, bike_count int, rack_count int")


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


def test_with_previous_equals_whole_history_lag(spark):
    df = _readings(spark).withColumn("datum_hour", hour_bucket("created_at")).withColumn("rid", F.monotonically_increasing_id())
    got = with_previous(df, ["station_id"], "datum_hour", ORDER, "bike_count", "prev")
    w = Window.partitionBy("station_id").orderBy(*[F.col(c).asc_nulls_last() for c in ORDER])
    want = df.withColumn("prev", F.lag("bike_count").over(w))
    # Rows tied on every order column may swap, but then their values are equal.
    key = ["station_id", *ORDER]
    a = [tuple(r) for r in got.select(*key, "prev").collect()]
    b = [tuple(r) for r in want.select(*key, "prev").collect()]
    assert len(a) == df.count()
    assert _sorted(a) == _sorted(b)


def test_first_row_of_each_key_has_no_previous(spark):
    df = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 1, 0, 0), 5), ("A", dt.datetime(2024, 1, 1, 5, 0), 3),
         ("B", dt.datetime(2024, 1, 1, 5, 0), 7)],
        "station_id string, created_at timestamp_ntz, bike_count int",
    ).withColumn("h", hour_bucket("created_at"))
    got = {(r.station_id, r.created_at.hour): r.prev for r in
           with_previous(df, ["station_id"], "h", ["created_at"], "bike_count", "prev").collect()}
    assert got == {("A", 0): None, ("A", 5): 5, ("B", 5): None}


def test_runs_numbers_changes(spark):
    df = spark.createDataFrame(
        [("A", 1, "x"), ("A", 2, "x"), ("A", 3, None), ("A", 4, None), ("A", 5, "x"), ("B", 1, "y")],
        "k string, t int, s string",
    )
    r = runs(df, ["k"], "t", F.col("s")).orderBy("k", "t").collect()
    assert [x._run for x in r] == [1, 1, 2, 2, 3, 1]
    assert [x._next for x in r] == [2, 3, 4, 5, None, None]


def test_results_do_not_depend_on_partitioning(spark, tiny_dir):
    from pedalspark.plans import marts, staging
    from pedalspark.sources.tables import read_table

    def hourly(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        raw = read_table(spark, tiny_dir, "bike_status").repartition(parts)
        items = read_table(spark, tiny_dir, "forecast_items")
        rows = marts.fct_bike_weather_hourly(staging.stg_bike_realtime(raw), staging.stg_weather(items)).collect()
        return [(r.datum_hour, round(r.avg_utilization_rate, 9), r.estimated_rentals, r.temp) for r in rows]

    try:
        base = hourly(8)
        assert hourly(1) == base and hourly(3) == base and hourly(17) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
