"""Learned models on the marts: hourly demand from weather, and station usage clusters.

Features are built with DataFrame operations and the models are Spark ML
estimators, so training data never passes through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalspark.plans.analytics import MISSING_VALUE
from pedalspark.plans.marts import weather_wide
from pedalspark.session import checkpointed

WEATHER = ["temp", "rain_type", "rain_prob", "humidity"]
DEFAULT_CLUSTERS = 4
SEED = 7


def _wet(c="rain_type"):
    return F.when(F.col(c) > 0, 1.0).otherwise(0.0)


def _known(weather: DataFrame) -> DataFrame:
    """Weather with NULL where the feed had no value."""
    return weather.withColumns({name: F.nullif(F.col(name), F.lit(MISSING_VALUE)) for name in WEATHER})


def _materialised(df: DataFrame) -> DataFrame:
    """Write a training frame once to the shared checkpoint folder.

    Estimators pass over their input several times; reading a checkpoint avoids
    recomputing the feature plan on every pass and survives lost executors.
    """
    return checkpointed(df)


def hourly_demand_model(hourly: DataFrame, stg_w: DataFrame) -> DataFrame:
    """Fit hourly rentals on forecast weather and hour of day, then score every forecast hour.

    Training uses the mart hours with a complete forecast. Scoring covers those
    hours (in-sample, beside the observed value) and the forecast hours after the
    last observed hour (``is_future``), which is what planners look at.
    """
    hourly = _materialised(_known(hourly))
    train = hourly.where(
        F.col("temp").isNotNull() & F.col("rain_prob").isNotNull() & F.col("humidity").isNotNull()
    ).select(
        "datum_hour", *WEATHER, F.col("estimated_rentals").cast("double").alias("label")
    )
    last_hour = hourly.select(F.max("datum_hour")).scalar()
    future = (
        _known(weather_wide(stg_w))
        .where((F.col("datum_hour") > last_hour) & F.col("temp").isNotNull()
               & F.col("rain_prob").isNotNull() & F.col("humidity").isNotNull())
        .select("datum_hour", *WEATHER, F.lit(None).cast("double").alias("label"))
    )
    stages = [
        OneHotEncoder(inputCols=["hour_of_day"], outputCols=["hour_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["temp", "wet", "rain_prob", "humidity", "hour_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
    ]

    def prepared(df: DataFrame) -> DataFrame:
        return df.withColumn("hour_of_day", F.hour("datum_hour").cast("double")).withColumn("wet", _wet())

    if train.isEmpty():
        return prepared(future.limit(0)).select(
            "datum_hour", F.col("hour_of_day").cast("int").alias("hour_of_day"), *WEATHER,
            F.col("label").cast("long").alias("estimated_rentals"),
            F.lit(None).cast("double").alias("predicted_rentals"), F.lit(True).alias("is_future"),
        )
    model = Pipeline(stages=stages).fit(prepared(train))
    scored = model.transform(prepared(train.unionByName(future)))
    return scored.select(
        "datum_hour",
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        *WEATHER,
        F.col("label").cast("long").alias("estimated_rentals"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_rentals"),
        F.col("label").isNull().alias("is_future"),
    )


def station_usage_clusters(fct: DataFrame, k: int = DEFAULT_CLUSTERS) -> DataFrame:
    """Cluster stations by their mean fill (bikes per rack) at each hour of the day.

    Morning-emptying commuter origins, morning-filling destinations and
    weekend-busy leisure spots separate on this 24-hour profile. Readings are
    reduced to station x hour-of-day first, so the model trains on one row per
    station.
    """
    fill = F.when(F.col("rack_count") > 0, F.least(F.col("bike_count") / F.col("rack_count"), F.lit(2.0)))
    per_hour = fct.groupBy("station_id", F.hour("created_at").alias("h")).agg(F.avg(fill).alias("fill"))
    overall = per_hour.groupBy("station_id").agg(F.avg("fill").alias("mean_fill"))
    profile = per_hour.groupBy("station_id").pivot("h", list(range(24))).agg(F.first("fill"))
    hours = [str(h) for h in range(24)]
    profile = profile.join(overall, "station_id").where(F.col("mean_fill").isNotNull())
    filled = _materialised(profile.select(
        "station_id", "mean_fill",
        *[F.coalesce(F.col(h), F.col("mean_fill")).alias(f"h{h}") for h in hours],
    ))
    if filled.isEmpty():
        return filled.select(
            "station_id", F.lit(None).cast("int").alias("cluster"), "mean_fill",
            F.lit(None).cast("double").alias("morning_fill"), F.lit(None).cast("double").alias("evening_fill"),
        )
    assembler = VectorAssembler(inputCols=[f"h{h}" for h in hours], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=False)
    kmeans = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(filled)
    out = model.transform(filled)
    return out.select(
        "station_id",
        F.col("cluster").cast("int").alias("cluster"),
        "mean_fill",
        ((F.col("h7") + F.col("h8") + F.col("h9")) / 3).alias("morning_fill"),
        ((F.col("h17") + F.col("h18") + F.col("h19")) / 3).alias("evening_fill"),
    )


def _time_split(df: DataFrame, col: str, holdout: float):
    cutoff = df.select(
        F.percentile_approx(F.unix_micros(F.col(col).cast("timestamp")), 1.0 - holdout, 10_000)
    ).first()[0]
    micros = F.unix_micros(F.col(col).cast("timestamp"))
    return df.where(micros <= cutoff), df.where(micros > cutoff)


def evaluate_hourly_demand(hourly: DataFrame, holdout: float = 0.25) -> DataFrame:
    """Held-out accuracy of the demand model against the training mean, on the latest hours."""
    usable = _materialised(_known(hourly).where(
        F.col("temp").isNotNull() & F.col("rain_prob").isNotNull() & F.col("humidity").isNotNull()
    ).select("datum_hour", *WEATHER, F.col("estimated_rentals").cast("double").alias("label")))
    fit_part, test_part = _time_split(usable, "datum_hour", holdout)
    prepared = [
        d.withColumn("hour_of_day", F.hour("datum_hour").cast("double")).withColumn("wet", _wet())
        for d in (fit_part, test_part)
    ]
    model = Pipeline(stages=[
        OneHotEncoder(inputCols=["hour_of_day"], outputCols=["hour_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["temp", "wet", "rain_prob", "humidity", "hour_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ]).fit(prepared[0])
    mean = fit_part.agg(F.avg("label")).first()[0]
    return model.transform(prepared[1]).agg(
        F.count(F.lit(1)).alias("test_hours"),
        F.avg(F.abs(F.greatest("prediction", F.lit(0.0)) - F.col("label"))).alias("mae_model"),
        F.avg(F.abs(F.lit(mean) - F.col("label"))).alias("mae_mean"),
    )
