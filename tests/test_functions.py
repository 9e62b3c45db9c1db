"""Column functions: grid projection, issue slots, freshness, labels, rounding, casts."""

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalspark.functions import text, timeslots
from pedalspark.plans import serving


@pytest.mark.parametrize(
    "ts,expected",
    [
        (dt.datetime(2024, 1, 1, 1, 59), ("20231231", "2300")),
        (dt.datetime(2024, 1, 1, 2, 0), ("20240101", "0200")),
        (dt.datetime(2024, 1, 1, 4, 59), ("20240101", "0200")),
        (dt.datetime(2024, 1, 1, 23, 0), ("20240101", "2300")),
    ],
)
def test_issue_slot(spark, ts, expected):
    df = spark.createDataFrame([(ts,)], T.StructType([T.StructField("t", T.TimestampNTZType())]))
    assert tuple(df.select(timeslots.issue_slot("t").alias("s")).first().s) == expected


def test_issue_slot_every_hour(spark):
    hours = spark.range(24).select(
        (F.lit(dt.datetime(2024, 3, 1)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("t")
    )
    for r in hours.select("t", timeslots.issue_slot("t").alias("s")).collect():
        start = max((h for h in timeslots.ISSUE_HOURS if h <= r.t.hour), default=None)
        day = r.t if start is not None else r.t - dt.timedelta(days=1)
        assert r.s.slot_date == day.strftime("%Y%m%d")
        assert r.s.slot_time == f"{start if start is not None else 23:02d}00"


@pytest.mark.parametrize("age,stale", [(1199, False), (1200, True), (86700, True), (-60, False)])
def test_freshness(spark, age, stale):
    last = dt.datetime(2024, 2, 1)
    df = spark.createDataFrame([(last,)], T.StructType([T.StructField("last_update", T.TimestampNTZType())]))
    row = serving.freshness_status(df, last + dt.timedelta(seconds=age)).first()
    assert row.is_stale is stale and row.status == ("stale" if stale else "fresh")
    assert row.age_minutes == age // 60


def test_precipitation_labels(spark):
    values = [None, "", "0", "1", " 3", "3", "4", "7", "1.0", "x", "-0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.label for r in df.select("v", text.precipitation_label("v").alias("label")).collect()}
    labels = text.PRECIPITATION_LABELS
    assert got[None] == labels[0] and got[""] == labels[0] and got["-0"] == labels[0]
    assert got[" 3"] == labels[3] and got["4"] == labels[4]
    assert got["7"] == got["1.0"] == got["x"] == text.UNKNOWN_LABEL


def test_half_even_rounding_matches_python(spark):
    rng = random.Random(3)
    values = [0.25, 0.35, 0.05, 0.15, -0.25, -0.04, 54.25, 54.35, 1e-9, 99.95, 0.0, -0.0, 12.5]
    values += [rng.uniform(-200, 200) for _ in range(300)] + [round(rng.uniform(0, 100), 2) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(text.round_half_even_text("x", 1).alias("t")).collect()]
    assert got == [f"{v:.1f}" for v in values]


def test_thousands(spark):
    df = spark.createDataFrame([(12345,), (-1234,), (7,), (None,)], "n long")
    assert [r.t for r in df.select(text.thousands("n").alias("t")).collect()] == ["12,345", "-1,234", "7", None]


def test_blank_tolerant_and_strict_casts(spark):
    df = spark.createDataFrame([("",), (" 12 ",), (None,)], "v string")
    assert [r.n for r in df.select(text.blank_tolerant_cast("v", "int").alias("n")).collect()] == [None, 12, None]
    bad = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(PySparkException):
        bad.select(text.blank_tolerant_cast("v", "int")).collect()
    with pytest.raises(PySparkException):
        spark.createDataFrame([("",)], "v string").select(text.strict_cast("v", "int")).collect()
    with pytest.raises(PySparkException):
        spark.createDataFrame([("12.0",)], "v string").select(text.blank_tolerant_cast("v", "int")).collect()


def test_numeric_text(spark):
    cases = {"12": (True, True), "-3": (True, True), "+7": (True, True), "1.5": (False, True),
             "1e3": (False, True), ".5": (False, True), "": (False, False), "abc": (False, False),
             " 4 ": (True, True), "1e999": (False, False)}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    rows = df.select("v", text.is_integer_text("v").alias("i"), text.is_decimal_text("v").alias("d")).collect()
    assert {r.v: (r.i, r.d) for r in rows} == cases
