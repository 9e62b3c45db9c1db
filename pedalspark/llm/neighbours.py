"""Nearest neighbours of vectors, found in few dimensions and verified in all.

Random normal numbers project each vector to a few dimensions, where a kd-tree indexes it. The squared distance of two
projections, divided by that of their vectors, follows a chi-square distribution. So a query takes its neighbours
in the order in which the projections come near, measures their true distances, and stops where the next projection
lies so far out that a vector nearer than the ones it holds would hardly land there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalspark.session import run_dir

DIMENSIONS = 8  # of the projections; even
SEED = 13
SAMPLE = 65_536  # projections, about, that place the cuts of the tree's upper part
LEAF = 512  # vectors in a leaf of a part's own tree
SMALL_PART, LARGE_PART = 4_096, 131_072  # vectors: parts are small while there are fewer than 64 of them
QUERIES = 65_536  # that meet a part at once
TOGETHER = 256  # queries that go through a part's tree together

FOUND = "query_id bigint, vec_id bigint, score double"


def chi_square_limit(share: float, dimensions: int = DIMENSIONS) -> float:
    """The value that a chi-square variable stays below with probability ``share``; ``dimensions`` is even."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        half = (low + high) / 4
        above = math.exp(-half) * sum(half**i / math.factorial(i) for i in range(dimensions // 2))
        low, high = ((low + high) / 2, high) if 1 - above < share else (low, (low + high) / 2)
    return low


def project(vectors: np.ndarray) -> np.ndarray:
    """Projections of the rows; vectors of one length share their random directions."""
    length = vectors.shape[1]
    directions = np.random.default_rng([SEED, length]).standard_normal((length, DIMENSIONS))
    return vectors.astype(np.float64) @ directions


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows' places and the matrix of their vectors, for each length of vectors."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), length)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel())
    )


def _add_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = np.zeros((len(batch), DIMENSIONS))
        for at, vectors in _by_length(batch.column(1)):
            points[at] = project(vectors)
        yield pa.RecordBatch.from_arrays([*batch.columns, _lists(points)], ["vec_id", "vector", "point"])


def cut_space(points: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The cuts of a kd-tree, level by level: the dimension and the value at which each of its cells is halved."""
    cells, levels = [points], []
    for _ in range(depth):
        axes = [int(np.argmax(np.ptp(c, axis=0))) if len(c) else 0 for c in cells]
        values = [float(np.median(c[:, a])) if len(c) else 0.0 for c, a in zip(cells, axes, strict=True)]
        levels.append((np.array(axes), np.array(values)))
        cells = [
            half for c, a, v in zip(cells, axes, values, strict=True) for half in (c[c[:, a] < v], c[c[:, a] >= v])
        ]
    return levels


def cell_of(points: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The cell of each point below all cuts."""
    cell = np.zeros(len(points), np.int64)
    for axes, values in levels:
        cell = 2 * cell + (points[np.arange(len(points)), axes[cell]] >= values[cell])
    return cell


def _gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point from each box."""
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        own = points[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - own, own - high[:, axis]), 0) ** 2
    return total


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """The points' places in leaves of a kd-tree, halved at the median of the widest dimension."""
    open_cells, leaves = [np.arange(len(points))], []
    while open_cells:
        cell = open_cells.pop()
        if len(cell) <= LEAF:
            leaves.append(cell)
            continue
        own = points[cell]
        order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(cell) // 2)
        open_cells += [cell[order[: len(cell) // 2]], cell[order[len(cell) // 2 :]]]
    return leaves


def _verified(vectors, ids, queries, query_ids, bounds, k) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates that may be among the nearest ``k`` of each query: query's place, vector's place, true distance.

    Single precision rules out the clear misses; what is left is measured in double precision.
    """
    ours, theirs = vectors.astype(np.float32), queries.astype(np.float32)
    sizes = (ours**2).sum(1) + (theirs**2).sum(1)[:, None]
    rough = sizes - 2 * (theirs @ ours.T)
    rough[query_ids[:, None] == ids] = np.inf
    most = bounds**2
    if len(ids) > k:
        most = np.minimum(most, np.partition(rough, k - 1, axis=1)[:, k - 1])
    # Numbers beyond single precision can't be ruled out by it.
    one, other = np.nonzero(~(rough > most[:, None] + 1e-4 * sizes) & (query_ids[:, None] != ids))
    distances = np.empty(len(one))
    for at in range(0, len(one), 1 << 16):
        part = slice(at, at + (1 << 16))
        distances[part] = np.sqrt(((vectors[other[part]].astype(np.float64) - queries[one[part]]) ** 2).sum(1))
    return one, other, distances


def _nearest(query, ids, scores, k) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` of each query by distance, then id, with their ranks from 0."""
    order = np.lexsort([ids, scores, query])
    query, ids, scores = query[order], ids[order], scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    kept = rank < k
    return query[kept], ids[kept], scores[kept], rank[kept]


def search_part(vectors, points, ids, queries, query_points, query_ids, bounds, k, limit):
    """The nearest vectors of each query within one part: the query's place, vector ids and distances.

    A query goes through the leaves as they come near it: the nearest leaf, the next two, the next four and so on. Before each step
    it leaves out those that the stopping test rules out at the distance of its k-th neighbour so far.
    """
    leaves = _leaves(points)
    low = np.array([points[leaf].min(0) for leaf in leaves])
    high = np.array([points[leaf].max(0) for leaf in leaves])
    gaps = _gaps(query_points, low, high)
    order = np.argsort(gaps, axis=1)
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    bounds, begin, width = bounds.copy(), 0, 1
    while begin < len(leaves):
        turn = order[:, begin : begin + width]
        wanted = np.take_along_axis(gaps, turn, 1) <= limit * bounds[:, None] ** 2
        if not wanted.any():
            break
        found = [best]
        for leaf in np.unique(turn[wanted]):
            rows = np.flatnonzero(((turn == leaf) & wanted).any(1))
            own = leaves[leaf]
            one, other, scores = _verified(vectors[own], ids[own], queries[rows], query_ids[rows], bounds[rows], k)
            found.append((rows[one], ids[own][other], scores))
        query, near, scores, rank = _nearest(*(np.concatenate(c) for c in zip(*found, strict=True)), k)
        best, last = (query, near, scores), rank == k - 1
        bounds[query[last]] = np.minimum(bounds[query[last]], scores[last])
        begin, width = begin + width, width * 2
    return best


def _search(index: DataFrame, visits: DataFrame, parts: DataFrame, chunks: int, k: int, limit: float) -> DataFrame:
    """Let each visit of a query to a part search it; large parts are searched in slices."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        theirs = dict((v.shape[1], (at, v)) for at, v in _by_length(right["vector"])) if len(right) else {}
        for at, vectors in _by_length(left["vector"]) if theirs and len(left) else ():
            if vectors.shape[1] not in theirs:
                continue
            ids, points = left["vec_id"].to_numpy()[at], project(vectors)
            rows, queries = theirs[vectors.shape[1]]
            query_ids = right["vec_id"].to_numpy()[rows]
            bounds = right["bound"].to_numpy()[rows]
            for start in range(0, len(rows), TOGETHER):
                some = slice(start, start + TOGETHER)
                own = queries[some].astype(np.float64)
                query, near, scores = search_part(
                    vectors, points, ids, own, project(own), query_ids[some], bounds[some], k, limit
                )
                out.append(pa.table({"query_id": query_ids[some][query], "vec_id": near, "score": scores}))
        empty = {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}
        return pa.concat_tables([pa.table(empty), *out])

    chunk = F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int")
    where = ["part", "slice", "chunk"]
    ours = (
        index.join(parts, "part")
        .withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices").cast("int"))
        .select("vec_id", "vector", "part", "slice", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    )
    theirs = visits.join(parts, "part").select(
        "vec_id", "vector", "bound", "part", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), chunk.alias("chunk")
    )
    return _ranked(ours.groupBy(*where).cogroup(theirs.groupBy(*where)).applyInArrow(search, FOUND), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.select("query_id", "vec_id", "score", F.row_number().over(nearest).alias("rank")).filter(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, share: float = 0.97) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector`` (an array of numbers), ``is_query`` is a condition on its rows. Each query is
    compared with all rows but those of its own id. Equal distances are ordered by id; ``score`` is the distance in
    double precision. A true neighbour is missed with probability ``1 - share`` at most; 1 finds all.

    Null and zero vectors and those with null or non-finite numbers take no part, and only vectors of equal length are
    compared. Rows that repeat an id each count. Fewer than ``k`` others give fewer rows, none give none.

    A kd-tree's upper part, cut at the medians of a sample of about 65,536 projections, deals all vectors to parts, which are
    searched with trees of their own. A query first searches its own part and then those that the
    stopping test leaves at the distance found there. A part with more than 131,072 vectors, such as copies of one,
    is searched in slices. The driver holds a box for each part.
    """
    spark = vectors.sparkSession
    path = run_dir(spark, "vectors")
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    plain = vectors.filter(usable & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    kind = plain.schema["vector"].dataType.simpleString()
    plain.mapInArrow(_add_points, f"vec_id bigint, vector {kind}, point array<double>").write.parquet(f"{path}/points")
    stored = spark.read.parquet(f"{path}/points")
    total = stored.count()
    depth = max(0, math.ceil(math.log2(max(1, min(total / SMALL_PART, 64), total / LARGE_PART))))
    if depth:
        chance = int(min(1.0, SAMPLE / total) * (1 << 32))
        drawn = stored.filter(F.pmod(F.xxhash64("vec_id", F.lit(SEED)), F.lit(1 << 32)) < chance).select("point")
        sample = np.array([r[0] for r in drawn.collect()]).reshape(-1, DIMENSIONS)
    else:
        sample = np.zeros((0, DIMENSIONS))
    levels = cut_space(sample, depth)

    @F.arrow_udf("int")
    def part_of(points: pa.Array) -> pa.Array:
        rows = points.flatten().to_numpy().reshape(len(points), DIMENSIONS)
        return pa.array(cell_of(rows, levels).astype(np.int32))

    stored.withColumn("part", part_of("point")).write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    sides = [f(F.get("point", F.lit(i))).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i in range(DIMENSIONS)]
    boxes = index.groupBy("part").agg(F.count("*").alias("n"), *sides).collect()
    slices = [(b["part"], -(-b["n"] // LARGE_PART)) for b in boxes]
    parts = spark.createDataFrame(slices, "part int, slices int")
    low = np.array([[b[f"min{i}"] for i in range(DIMENSIONS)] for b in boxes]).reshape(-1, DIMENSIONS)
    high = np.array([[b[f"max{i}"] for i in range(DIMENSIONS)] for b in boxes]).reshape(-1, DIMENSIONS)
    numbers = np.array([b["part"] for b in boxes], np.int32)
    limit = chi_square_limit(share) if share < 1 else float("inf")

    queries = spark.read.parquet(f"{path}/index").filter(is_query)
    chunks = max(1, -(-queries.count() // QUERIES))
    home = queries.withColumn("bound", F.lit(float("inf")))
    _search(index, home, parts, chunks, k, limit).write.parquet(f"{path}/home")
    first = spark.read.parquet(f"{path}/home")

    @F.arrow_udf("array<int>")
    def other_parts(points: pa.Array, own: pa.Array, bounds: pa.Array) -> pa.Array:
        rows = points.flatten().to_numpy().reshape(len(points), DIMENSIONS)
        gaps = _gaps(rows, low, high)
        near = (gaps <= limit * bounds.to_numpy()[:, None] ** 2) & (numbers != own.to_numpy()[:, None])
        return pa.array([numbers[row] for row in near], pa.list_(pa.int32()))

    reached = first.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    away = (
        queries.join(reached, "vec_id", "left")
        .withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
        .withColumn("part", F.explode(other_parts("point", "part", "bound")))
    )
    found = first.select("query_id", "vec_id", "score").unionByName(
        _search(index, away, parts, chunks, k, limit).select("query_id", "vec_id", "score")
    )
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
