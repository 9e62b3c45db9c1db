"""Nearest neighbours against distances to all vectors, on small made-up vectors."""

import numpy as np
import pytest

from pedalspark.llm import neighbours

VECTOR = "vec_id long, vector array<double>, part int, bound string"


def nearest(rows, k=10) -> dict:
    """All distances, for every fifth id."""
    usable = [(i, v) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    found = {}
    for query, own in usable:
        if query % 5 == 0:
            others = [(float(np.sqrt(((np.array(v) - own) ** 2).sum())), i) for i, v in usable if i != query and len(v) == len(own)]
            found[query] = sorted(others)[:k]
    return found


def search(spark, rows, **settings) -> dict:
    frame = spark.createDataFrame(rows, VECTOR).repartition(4)
    found = {}
    result = neighbours.nearest_neighbours(frame, "vec_id % 5 = 0", **settings)
    assert result.columns == ["query_id", "rank", "vec_id", "score"]
    for r in sorted(result.collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


@pytest.fixture
def small_parts(monkeypatch):
    for name, value in {"SMALL_PART": 100, "LARGE_PART": 300, "LEAF": 20, "TOGETHER": 50, "QUERIES": 60}.items():
        monkeypatch.setattr(neighbours, name, value)


def made_up(seed: int, count: int, length: int = 24) -> list:
    """Groups of vectors; the last two columns clash with names that the search uses."""
    random = np.random.default_rng(seed)
    middles = random.standard_normal((12, length)) * 2
    return [(i, (middles[i % 12] + random.standard_normal(length)).tolist(), 1, "x") for i in range(count)]


def agree(found: dict, expected: dict) -> None:
    assert found.keys() == {q for q, near in expected.items() if near}
    for query, near in found.items():
        assert [i for _, i in near] == [i for _, i in expected[query]]
        assert [s for s, _ in near] == pytest.approx([s for s, _ in expected[query]], rel=1e-12)


def test_a_full_share_finds_all(spark, small_parts):
    rows = made_up(1, 1200)
    agree(search(spark, rows, share=1.0), nearest(rows))


def test_recall(spark, small_parts):
    rows = made_up(2, 1500)
    expected, found = nearest(rows), search(spark, rows)
    hits = sum(len({i for _, i in near} & {i for _, i in found[query]}) for query, near in expected.items())
    assert hits / sum(map(len, expected.values())) >= 0.95


def test_copies_are_ordered_by_id(spark, small_parts):
    rows = [(i, [1.0, 2.0, 3.0], 1, "x") for i in range(700)] + [(i, [1.0, 2.0, 3.0 + i], 1, "x") for i in range(700, 720)]
    agree(search(spark, rows), nearest(rows))


def test_odd_vectors(spark):
    rows = [
        (0, [1.0, 0.0], 1, "x"), (1, [1.0, 1.0], 1, "x"), (2, None, 1, "x"), (3, [0.0, 0.0], 1, "x"), (4, [1.0, None], 1, "x"),
        (5, [1.0, 2.0, 3.0], 1, "x"), (6, [float("nan"), 1.0], 1, "x"), (7, [float("inf"), 1.0], 1, "x"), (8, [], 1, "x"),
        (10, [1.0, 5.0], None, None), (11, [1e200, 1.0], 1, "x"),
    ]
    agree(search(spark, rows), nearest(rows))
    assert search(spark, []) == {}


def test_chi_square_limit():
    draws = (np.random.default_rng(3).standard_normal((200_000, neighbours.DIMENSIONS)) ** 2).sum(1)
    assert (draws < neighbours.chi_square_limit(0.9)).mean() == pytest.approx(0.9, abs=0.005)
