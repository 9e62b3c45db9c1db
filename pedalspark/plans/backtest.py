"""Whether knowing the weather forecast improves predictions of hourly rentals, tried on held-out hours.

Rentals follow a daily rhythm that rain or cold scales up or down, so the models are linear in their logarithm. Some
hours of the mart are badly off, for example where a snapshot has a wrong time; the fit bounds the weight of such hours.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalspark.functions.timeslots import forecast_timestamp, moment
from pedalspark.plans.analytics import MISSING_VALUE
from pedalspark.plans.marts import weather_wide
from pedalspark.plans.staging import stg_weather
from pedalspark.session import checkpointed

TIME = ["weekend", *(f"{wave}_{turns}" for turns in (1, 2) for wave in ("sin", "cos")), "hour_vec"]
WEATHER = ["wet", "temp", "rain_prob", "humidity"]

#: With fewer training hours than this, a fit could go through most of them exactly.
LEAST_ROBUST_HOURS = 72


def forecasts_before(forecast_items: DataFrame) -> DataFrame:
    """The weather of each hour as the newest issue before that hour foresaw it; unknown values are NULL."""
    before = forecast_timestamp("base_date", "base_time") < forecast_timestamp()
    weather = weather_wide(stg_weather(forecast_items.where(before)))
    known = {c: F.nullif(F.col(c), F.lit(MISSING_VALUE)) for c in ("temp", "rain_type", "rain_prob", "humidity")}
    wet = F.when(F.col("rain_type") > 0, 1.0).when(F.col("rain_type").isNotNull(), 0.0)
    return weather.withColumns(known).select("datum_hour", wet.alias("wet"), "temp", "rain_prob", "humidity")


def default_test_from(hourly: DataFrame) -> dt.datetime | None:
    """The full hour that leaves the last fifth of the time for testing; None without hours."""
    first, last = hourly.agg(F.min("datum_hour"), F.max("datum_hour")).first()
    if first is None:
        return None
    return first + dt.timedelta(hours=math.ceil((last - first) / dt.timedelta(hours=1) * 4 / 5))


def _with_time(hours: DataFrame) -> DataFrame:
    hour, turn = F.hour("datum_hour").cast("double"), 2 * math.pi / 24
    waves = {f"{name}_{n}": wave(hour * n * turn) for n in (1, 2) for name, wave in (("sin", F.sin), ("cos", F.cos))}
    weekend = (F.weekday("datum_hour") >= 5).cast("double")
    return hours.withColumns({"hour": hour, "weekend": weekend, "label": F.log1p(F.col("estimated_rentals").cast("double")), **waves})


def _within_training(hours: DataFrame, train: DataFrame) -> DataFrame:
    """Weather kept inside the range seen in training, so that no trend is drawn out; unknown values take the mean."""
    seen = train.agg(*(f(c).alias(f"{c}_{f.__name__}") for c in WEATHER for f in (F.min, F.max, F.avg))).first()

    def bounded(name):
        low, high, mean = (seen[f"{name}_{end}"] for end in ("min", "max", "avg"))
        if mean is None:
            return F.lit(0.0)
        return F.coalesce(F.when(F.col(name).isNotNull(), F.least(F.greatest(name, F.lit(low)), F.lit(high))), F.lit(mean))

    return hours.withColumns({name: bounded(name) for name in WEATHER})


def _predicted(train: DataFrame, test: DataFrame, features: list[str], loss: str, name: str) -> DataFrame:
    model = Pipeline(stages=[
        OneHotEncoder(inputCols=["hour"], outputCols=["hour_vec"], handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=features, outputCol="features"),
        LinearRegression(labelCol="label", predictionCol="_log", loss=loss, regParam=0.01),
    ]).fit(train)
    predicted = F.greatest(F.expm1("_log"), F.lit(0.0))
    return model.transform(test).withColumn(name, predicted).drop("hour_vec", "features", "_log")


def demand_model_backtest(hourly: DataFrame, forecast_items: DataFrame, test_from=None) -> DataFrame:
    """Rentals of every hour from ``test_from`` on, beside three predictions made from the hours before.

    ``hour_mean`` is the mean at the same hour of day (of all training hours if there are none), ``time_model`` knows the
    calendar and time of day, and ``weather_model`` also the newest forecast issued before the hour. Hours without a
    forecast are predicted with average weather. Without training hours the predictions are NULL.
    """
    hours = checkpointed(hourly.select("datum_hour", "estimated_rentals").join(forecasts_before(forecast_items), "datum_hour", "left"))
    start = moment(default_test_from(hours) if test_from is None else test_from)
    hours = _with_time(hours)
    train, test = hours.where(F.col("datum_hour") < start), hours.where(F.col("datum_hour") >= start)
    usual = train.groupBy("hour").agg(F.avg("estimated_rentals").alias("_usual"))
    overall, count = train.agg(F.avg("estimated_rentals"), F.count("*")).first()
    test = test.join(usual, "hour", "left").withColumn("hour_mean", F.coalesce("_usual", F.lit(overall).cast("double")))
    if count:
        train, test = _within_training(train, train), _within_training(test, train)
        loss = "huber" if count >= LEAST_ROBUST_HOURS else "squaredError"
        test = _predicted(train, test, TIME, loss, "time_model")
        test = _predicted(train, test, TIME + WEATHER, loss, "weather_model")
    else:
        test = test.withColumns({name: F.lit(None).cast("double") for name in ("time_model", "weather_model")})
    return test.select("datum_hour", "estimated_rentals", "hour_mean", "time_model", "weather_model")
