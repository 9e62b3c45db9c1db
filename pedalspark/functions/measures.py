"""Column expressions for the station measures: keys, ratios and falls in bike count.

All of them are native Catalyst expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(station_id="station_id", created_at="created_at") -> Column:
    """``station_id-yyyy-MM-dd HH:mm:ss[.fraction]``; NULL when either part is NULL.

    Casting a timestamp to text writes the fraction only when it is non-zero and
    without trailing zeros. ``concat`` (not ``concat_ws``) keeps NULL ids NULL, so
    the not-null check still sees them.
    """
    return F.concat(_c(station_id), F.lit("-"), _c(created_at).cast("string"))


def load_rate(bikes="bike_count", racks="rack_count") -> Column:
    """Dashboard load rate: 0 for zero racks, NULL when a count is NULL, else bikes/racks*100.

    It is not capped at 100, and a negative rack count gives a negative rate.
    """
    b, r = _c(bikes), _c(racks)
    return (
        F.when(r == 0, F.lit(0.0))
        .when(r.isNull() | b.isNull(), F.lit(None).cast("double"))
        .otherwise(b.cast("double") / r * 100.0)
    )


def utilization_rate(bikes="bike_count", racks="rack_count") -> Column:
    """Hourly-mart utilization: bikes/racks*100 when racks > 0, else 0 (NULL racks too).

    A NULL bike count with positive racks gives NULL, which averages skip.
    """
    b, r = _c(bikes), _c(racks)
    return F.when(r > 0, b.cast("double") / r * 100.0).otherwise(F.lit(0.0))


def rental_delta(previous="prev_bike_count", current="bike_count") -> Column:
    """Estimated rentals between two readings: the fall in bikes, 0 on a rise, tie or NULL."""
    p, c = _c(previous), _c(current)
    return F.when(p > c, p - c).otherwise(F.lit(0)).cast("long")


def is_full(bikes="bike_count", racks="rack_count") -> Column:
    """A full reading: positive racks and at least as many bikes parked."""
    b, r = _c(bikes), _c(racks)
    return F.coalesce((r > 0) & (b >= r), F.lit(False))
