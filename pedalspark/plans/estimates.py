"""Estimates over the whole history: distinct stations per hour, load-rate quantiles,
stations dominating full readings, and the least-squares weather effect on rentals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalspark.functions.measures import is_full
from pedalspark.functions.timeslots import hour_bucket
from pedalspark.plans.marts import FCT_BIKE_STATUS_SQL, FCT_BIKE_WEATHER_HOURLY_SQL, WEATHER_WIDE_SQL, weather_wide
from pedalspark.plans.staging import STG_WEATHER_SQL

#: Relative standard error of the distinct-station sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
#: Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
#: Share of all full readings from which a station counts as a heavy hitter.
HEAVY_SHARE = 0.01
#: Hours by which the forecast clock may run ahead of or behind that of the bikes.
MAX_SHIFT = 12


def hourly_active_stations_approx(stg: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL station ids per hour, from a HyperLogLog++ sketch.

    The sketch is built map-side and merged, so its memory per task is fixed by
    ``rsd`` whatever the number of readings; small counts are exact.
    """
    return stg.groupBy(hour_bucket("created_at").alias("datum_hour")).agg(
        F.approx_count_distinct("station_id", rsd).cast("double").alias("est_stations")
    )


def load_rate_quantiles_approx(fct: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of load rate per snapshot.

    ``percentile_approx`` keeps a mergeable quantile summary per group and returns
    one of the group's own values, within n / accuracy positions of the exact rank.
    """
    q = F.percentile_approx("load_rate", [0.5, 0.9], accuracy)
    return (
        fct.where(F.col("load_rate").isNotNull())
        .groupBy("created_at")
        .agg(q.alias("q"))
        .select("created_at", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def congestion_heavy_hitters(fct: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Stations holding at least ``share`` of all full readings, with their counts.

    Counting per station is a hash aggregate with a map-side partial step: each
    task keeps one counter per station it sees, so memory is bounded by the number
    of stations, not readings, and only those counters are shuffled. The counts
    are exact, so the estimate equals the true count.
    """
    full = fct.where(is_full())
    counts = full.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    total = full.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n") >= total * F.lit(share)).select(
        "station_id", F.col("n").cast("double").alias("est_full")
    )


#: Terms of the weather regression, in output order.
REGRESSION_TERMS = ["intercept", "temp", "wet", "rain_prob", "humidity"]


def rentals_weather_regression(hourly: DataFrame) -> DataFrame:
    """Least-squares fit of hourly rentals on temperature, wetness, rain probability, humidity.

    The normal equations need only the 5x5 cross-product matrix and a 5-vector,
    which one aggregation over the hours computes on the executors; the driver
    solves that fixed-size system. The pseudo-inverse gives the solution with the
    smallest sum of squared coefficients when several fit equally well.
    """
    cols = [
        F.lit(1.0).alias("x0"),
        F.col("temp").cast("double").alias("x1"),
        F.when(F.col("rain_type") > 0, 1.0).otherwise(0.0).alias("x2"),
        F.col("rain_prob").cast("double").alias("x3"),
        F.col("humidity").cast("double").alias("x4"),
        F.col("estimated_rentals").cast("double").alias("y"),
    ]
    usable = hourly.where(
        F.col("temp").isNotNull() & F.col("rain_type").isNotNull()
        & F.col("rain_prob").isNotNull() & F.col("humidity").isNotNull()
    ).select(*cols)
    xs = ["x0", "x1", "x2", "x3", "x4"]
    pairs = [(a, b) for i, a in enumerate(xs) for b in xs[i:]]
    sums = usable.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs],
        *[F.sum(F.col(a) * F.col("y")).alias(f"{a}_y") for a in xs],
    ).first()
    schema = T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("n_hours", T.LongType()),
    ])
    spark = hourly.sparkSession
    n = int(sums["n"])
    if n == 0:
        return spark.createDataFrame([], schema)
    coefs = solve_normal_equations(
        {(a, b): sums[f"{a}_{b}"] for a, b in pairs}, [sums[f"{a}_y"] for a in xs], xs
    )
    return spark.createDataFrame([(t, float(c), n) for t, c in zip(REGRESSION_TERMS, coefs)], schema)


def solve_normal_equations(xtx_sums: dict, xty: list, names: list[str]) -> np.ndarray:
    """Minimum-norm least-squares coefficients from the cross-product sums."""
    k = len(names)
    xtx = np.zeros((k, k))
    for (a, b), v in xtx_sums.items():
        i, j = names.index(a), names.index(b)
        xtx[i, j] = xtx[j, i] = v or 0.0
    return np.linalg.pinv(xtx, rcond=1e-10, hermitian=True) @ np.array([v or 0.0 for v in xty])


CONGESTION_HEAVY_HITTERS_APPROX_SQL = f"""
WITH f AS (SELECT station_id FROM ({FCT_BIKE_STATUS_SQL})
           WHERE rack_count > 0 AND bike_count >= rack_count),
c AS (SELECT station_id, count(*) AS n FROM f GROUP BY 1)
SELECT station_id, CAST(n AS DOUBLE) AS est_full FROM c
WHERE n >= (SELECT count(*) FROM f) * {HEAVY_SHARE}
"""


def forecast_clock_check(hourly: DataFrame, stg_w: DataFrame, max_shift: int = MAX_SHIFT) -> DataFrame:
    """How rentals go with the rain forecast for earlier and later hours, to find clocks that differ.

    Rain keeps people off bikes in the hour in which it falls. So if forecasts were written in another time zone, the lowest
    correlation wouldn't lie at a shift of 0 but at the difference of the clocks. Rentals are taken as the excess
    over the mean of their hour of the day. One row per shift; the correlation is NULL where either side doesn't vary.
    """
    usual = hourly.groupBy(F.hour("datum_hour").alias("hour")).agg(F.avg("estimated_rentals").alias("usual"))
    excess = hourly.withColumn("hour", F.hour("datum_hour")).join(usual, "hour").select(
        "datum_hour", (F.col("estimated_rentals") - F.col("usual")).alias("excess")
    )
    shifts = hourly.sparkSession.range(-max_shift, max_shift + 1).select(F.col("id").cast("int").alias("shift_hours"))
    every = F.sequence(F.lit(-max_shift), F.lit(max_shift))
    shifted = excess.withColumn("shift_hours", F.explode(every)).withColumn(
        "datum_hour", F.col("datum_hour") + F.make_dt_interval(hours=F.col("shift_hours"))
    )
    rain = weather_wide(stg_w).where("rain_type IS NOT NULL").select(
        "datum_hour", F.when(F.col("rain_type") > 0, 1.0).otherwise(0.0).alias("rain")
    )
    varies = (F.min("excess") < F.max("excess")) & (F.min("rain") < F.max("rain"))
    # The built-in correlation fails for constant values in ANSI mode.
    correlation = F.try_divide(F.covar_pop("excess", "rain"), F.stddev_pop("excess") * F.stddev_pop("rain"))
    found = shifted.join(rain, "datum_hour").groupBy("shift_hours").agg(
        F.count("*").alias("hours"), F.when(varies, correlation).alias("correlation")
    )
    return shifts.join(found, "shift_hours", "left").select(
        "shift_hours", F.coalesce("hours", F.lit(0)).cast("long").alias("hours"), "correlation"
    )


FORECAST_CLOCK_CHECK_SQL = f"""
WITH h AS ({FCT_BIKE_WEATHER_HOURLY_SQL}), stg_w AS ({STG_WEATHER_SQL}), w AS ({WEATHER_WIDE_SQL}),
e AS (SELECT datum_hour, estimated_rentals - avg(estimated_rentals) OVER (PARTITION BY hour(datum_hour)) AS excess FROM h),
s AS (SELECT CAST(unnest(generate_series(-{MAX_SHIFT}, {MAX_SHIFT})) AS INTEGER) AS shift_hours),
p AS (SELECT shift_hours, excess, CASE WHEN rain_type > 0 THEN 1.0 ELSE 0.0 END AS rain
      FROM s, e JOIN w ON w.datum_hour = e.datum_hour + to_hours(shift_hours) WHERE rain_type IS NOT NULL)
SELECT shift_hours, count(rain) AS hours,
       CASE WHEN min(excess) < max(excess) AND min(rain) < max(rain) THEN corr(excess, rain) END AS correlation
FROM s LEFT JOIN p USING (shift_hours) GROUP BY shift_hours
"""
