"""Ordered-sequence operators that stay balanced when one key holds a large share of rows.

A plain ``lag`` over ``Window.partitionBy(station_id)`` sends every reading of a
station to one task. The placeholder id for unassigned docks alone holds about a
tenth of all readings, so that task would grow with the whole history. Here the
window is split by a time bucket as well: each bucket is ordered on its own, and
the first reading of a bucket takes its predecessor from a small per-bucket
summary (the last reading of every earlier bucket), carried forward by a second
window over the summary. The result equals a lag over the station's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _asc_nulls_last_key(cols: Sequence[str]) -> list[Column]:
    """Struct fields whose natural order is ascending with NULLs last."""
    out = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


#: Packing of (instant, value) into one decimal: micros * 10**10 + value slot.
_VALUE_SLOTS = 10**10
_VALUE_OFFSET = 2**31
_NULL_SLOT = _VALUE_SLOTS - 1


def _packed(instant: str, value: str) -> Column:
    """One decimal that sorts like (instant, value), a NULL value last."""
    micros = F.unix_micros(F.col(instant).cast("timestamp")).cast("decimal(38,0)")
    slot = F.coalesce(F.col(value).cast("long") + F.lit(_VALUE_OFFSET), F.lit(_NULL_SLOT)).cast("decimal(38,0)")
    return micros * F.lit(_VALUE_SLOTS).cast("decimal(38,0)") + slot


def _unpacked(packed: str) -> Column:
    """The value in a packed decimal."""
    v = F.pmod(F.col(packed), F.lit(_VALUE_SLOTS).cast("decimal(38,0)")).cast("long")
    return F.when(v != _NULL_SLOT, v - F.lit(_VALUE_OFFSET))


def last_value_per_bucket(df: DataFrame, keys: list[str], bucket: str, order: list[str], value: str) -> DataFrame:
    """The value (``_v``) of the last row per (key, bucket) via one hash-aggregatable maximum.

    Valid when ``order`` starts with (timestamp, value): the last row is then the
    one with the latest instant and, among those, the largest value (NULL last),
    whatever the later order columns say. Both are packed into one decimal, so
    the aggregate is a hash aggregate with a map-side partial step and no sort.
    """
    top = df.groupBy(*keys, bucket).agg(F.max(_packed(order[0], value)).alias("_k"))
    return top.select(*keys, bucket, _unpacked("_k").cast(df.schema[value].dataType).alias("_v"))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    value: str,
    out: str,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the ``value`` of the row just before each row within its key.

    Rows are ordered by ``order`` (ascending, NULLs last); NULL keys form one group.
    ``bucket`` must be a function of ``order[0]`` that never decreases with it (such
    as the hour of the first order column), so that whole buckets are ordered.
    The first row of a key gets NULL, or the key's value in ``seed`` when given:
    ``seed`` holds (keys..., bucket, ``_v``), the last value of each key in some
    bucket before every bucket of ``df``, so a suffix of the history can be
    recomputed without reading the rows before it.
    """
    keys, order = list(keys), list(order)
    packable = (
        len(order) >= 2
        and order[1] == value
        and isinstance(df.schema[order[0]].dataType, (T.TimestampType, T.TimestampNTZType))
        and isinstance(df.schema[value].dataType, (T.ByteType, T.ShortType, T.IntegerType))
    )
    if packable:
        last = last_value_per_bucket(df, keys, bucket, order, value)
    else:
        # The last row of every (key, bucket), as a struct that sorts like the rows.
        last = (
            df.groupBy(*keys, bucket)
            .agg(F.max(F.struct(*_asc_nulls_last_key(order), F.col(value).alias("_v"))).alias("_last"))
            .select(*keys, bucket, F.col("_last._v").alias("_v"))
        )
    if seed is not None:
        last = last.unionByName(seed.select(*keys, bucket, F.col("_v").cast(last.schema["_v"].dataType)))
    # Carry each bucket's last value to the key's next bucket: one row per
    # (key, bucket), so even the largest key holds only one row per bucket here.
    carried = last.withColumn(
        "_v", F.lag("_v").over(Window.partitionBy(*keys).orderBy(bucket))
    ).where(F.col("_v").isNotNull())
    return _lag_after(carried, df, keys, bucket, order, value, out)


def with_previous_known(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    known_from: str,
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """As :func:`with_previous`, but every bucket sees only the rows that were known in time for it.

    ``known_from`` holds the first bucket for which a row was known, its own at the earliest. Only rows known
    in time for their own bucket are returned. Their ``out`` comes from the row just before among
    all rows known by then, so a late row counts for later buckets and changes nothing in earlier ones.
    ``order`` starts with an instant and ``value``, an integer.

    A bucket's predecessor is the newest of all rows that became known for earlier buckets and of the late ones that
    became known for this one. So one running maximum over a row for each key and bucket finds all of them.
    """
    keys, order = list(keys), list(order)
    packed = _packed(order[0], value)
    newest = df.groupBy(*keys, F.col(known_from).alias("_from")).agg(
        F.max(packed).alias("_any"), F.max(F.when(F.col(bucket) < F.col(known_from), packed)).alias("_late")
    )
    earlier = Window.partitionBy(*keys).orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        newest.withColumn("_k", F.greatest(F.max("_any").over(earlier), F.col("_late")))
        .select(*keys, F.col("_from").alias(bucket), _unpacked("_k").cast(df.schema[value].dataType).alias("_v"))
        .where(F.col("_v").isNotNull())
    )
    in_time = df.where(F.col(bucket) == F.col(known_from)).drop(known_from)
    return _lag_after(carried, in_time, keys, bucket, order, value, out)


def _lag_after(
    carried: DataFrame, df: DataFrame, keys: list[str], bucket: str, order: list[str], value: str, out: str
) -> DataFrame:
    """A lag within each (key, bucket), whose first row takes the value carried to the bucket."""
    headers = carried.select(
        *keys, bucket, F.col("_v").alias(value), F.lit(0).alias("_hdr")
    )
    body = df.withColumn("_hdr", F.lit(1))
    both = body.unionByName(headers, allowMissingColumns=True)
    w = Window.partitionBy(*keys, bucket).orderBy(
        F.col("_hdr"), *[F.col(c).asc_nulls_last() for c in order]
    )
    return (
        both.withColumn(out, F.lag(value).over(w))
        .where(F.col("_hdr") == 1)
        .drop("_hdr")
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    state: Column,
) -> DataFrame:
    """Number the maximal runs of equal ``state`` within each key, in ``order``.

    Adds ``_run`` (a run id, increasing along the order) and ``_next`` (the
    ``order`` value of the following row, NULL at the end). ``state`` is compared
    NULL-safely. The input is expected to hold one row per (key, order) instant,
    so no key dominates a task.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    prev_state = F.lag(state).over(w)
    first = F.row_number().over(w) == 1
    change = F.when(first | ~prev_state.eqNullSafe(state), 1).otherwise(0)
    return (
        df.withColumn("_change", change)
        .withColumn("_run", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_next", F.lead(order).over(w))
        .drop("_change")
    )
