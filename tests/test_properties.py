"""Property checks with generated inputs."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from pedalspark.functions import text
from pedalspark.sources import feed


@given(total=st.one_of(st.none(), st.integers(min_value=-10, max_value=20_000)),
       size=st.integers(min_value=1, max_value=3000))
def test_page_range_laws(total, size):
    ranges = feed.page_ranges(total, size)
    assert ranges[0] == (1, size)
    for (s1, e1), (s2, e2) in zip(ranges, ranges[1:]):
        assert e1 < s2 and s2 == e1 + 1
    t = total or 0
    if t > size:
        assert ranges[-1][1] == t
        assert sum(e - s + 1 for s, e in ranges) == t
    else:
        assert ranges == [(1, size)]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(values=st.lists(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False), min_size=1, max_size=200
))
def test_half_even_rounding_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(text.round_half_even_text("x", 1).alias("t")).collect()]
    assert got == [f"{v:.1f}" for v in values]


@given(st.integers(min_value=1, max_value=10**6))
def test_page_count_formula(total):
    assert len(feed.page_ranges(total, 1000)) == max(1, math.ceil(total / 1000))
