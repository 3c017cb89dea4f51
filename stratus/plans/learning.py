"""Learned models over the hourly series: clear-sky classification and
next-hour temperature forecasting, trained and scored with Spark ML.

Both build their features with joins and built-in expressions only (lags
are equi-joins on shifted hour keys, not per-row Python), train a linear
model on the executors and score hours the model never saw.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.parsing import within_limits
from stratus.functions.timefns import utc_to_local
from stratus.plans.geo import nearby_stations
from stratus.plans.series import bound_panel
from stratus.plans.unified import unified_hourly_observations
from stratus.session import materialise

# Share of hours held out for scoring, the split seed, and the last share of the
# time covered that forecasts are scored on.
HOLDOUT_SHARE = 0.2
SPLIT_SEED = 17
FORECAST_TEST_SHARE = 0.1
FORECAST_LAGS = (1, 2)


def _cyclic(col, period: float, name: str) -> list:
    angle = F.col(col) * (2 * math.pi / period)
    return [F.sin(angle).alias(f"{name}_sin"), F.cos(angle).alias(f"{name}_cos")]


def clear_sky_features(spark: SparkSession, base_dir: str) -> DataFrame:
    plausible = [within_limits(F.col(m), F.lit(m)) for m in ("temperature", "pressure", "humidity")]
    panel = bound_panel(spark, base_dir, tz=True, clear=True).where(
        F.col("tz").isNotNull() & F.col("clear").isNotNull()
        & plausible[0] & plausible[1] & plausible[2])
    local = utc_to_local("ts_utc", "tz")
    base = panel.select("station_id", "ts_utc", "temperature", "pressure", "humidity",
                        F.hour(local).alias("local_hour"), F.month(local).alias("month"),
                        F.col("clear").cast("double").alias("label"))
    return base.select("*", *_cyclic("local_hour", 24.0, "hour"), *_cyclic("month", 12.0, "month"))


def clear_sky_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out hours scored by a logistic model of clear sky: label, probability, prediction."""
    # Features are materialised once in the shared checkpoint folder: the
    # scaler and every optimiser iteration then read them instead of
    # re-deriving them from the raw archive.
    data = materialise(clear_sky_features(spark, base_dir))
    inputs = ["temperature", "pressure", "humidity", "hour_sin", "hour_cos",
              "month_sin", "month_cos"]
    assembled = VectorAssembler(inputCols=inputs, outputCol="raw").transform(data)
    train, test = assembled.randomSplit([1 - HOLDOUT_SHARE, HOLDOUT_SHARE], SPLIT_SEED)
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(train)
    model = LogisticRegression(maxIter=50, regParam=0.001).fit(scaler.transform(train))
    scored = model.transform(scaler.transform(test))
    return scored.select(
        "station_id", "ts_utc", "local_hour", "month", "label",
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").alias("prediction"))


def forecast_features(spark: SparkSession, base_dir: str) -> DataFrame:
    # The hourly series feeds four joins below; it is computed once.
    # Raw archive cells include junk and lost decimal points; the model only
    # sees plausible temperatures.
    temps = materialise(unified_hourly_observations(spark, base_dir, ["temperature"]).where(
        within_limits("value", "measure")).select(
        "station_id", "hour_start", "value"))
    target = temps.select("station_id", F.timestamp_add("HOUR", F.lit(-1), F.col("hour_start"))
                          .alias("hour_start"), F.col("value").alias("label"),
                          F.col("hour_start").alias("target_hour"))
    rows = temps.withColumnRenamed("value", "now").join(target, ["station_id", "hour_start"])
    for lag in FORECAST_LAGS:
        shifted = temps.select("station_id", F.timestamp_add("HOUR", F.lit(lag), F.col("hour_start"))
                               .alias("hour_start"), F.col("value").alias(f"lag{lag}"))
        rows = rows.join(shifted, ["station_id", "hour_start"])
    nbrs = nearby_stations(spark, base_dir).select("station_id", "neighbour_id")
    nbr_vals = temps.withColumnRenamed("station_id", "neighbour_id").join(nbrs, "neighbour_id")
    nbr_mean = nbr_vals.groupBy("station_id", "hour_start").agg(
        F.avg("value").alias("neighbours_now"))
    rows = rows.join(nbr_mean, ["station_id", "hour_start"], "left").withColumn(
        "neighbours_now", F.coalesce("neighbours_now", F.col("now")))
    rows = rows.withColumn("hour", F.hour("target_hour"))
    return rows.select("*", *_cyclic("hour", 24.0, "hour"))


def next_hour_temperature_forecast(spark: SparkSession, base_dir: str,
                                   test_share: float = FORECAST_TEST_SHARE) -> DataFrame:
    """Next-hour temperature forecasts for hours after the training period, with errors."""
    data = materialise(forecast_features(spark, base_dir))
    inputs = ["now", *[f"lag{lag}" for lag in FORECAST_LAGS], "neighbours_now",
              "hour_sin", "hour_cos"]
    assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(data)
    first, last = data.agg(F.min("target_hour"), F.max("target_hour")).first()
    cut = F.lit(last - (last - first) * test_share).cast("timestamp_ntz")
    train = assembled.where(F.col("target_hour") < cut)
    test = assembled.where(F.col("target_hour") >= cut)
    model = LinearRegression(maxIter=50, regParam=0.0).fit(train)
    scored = model.transform(test)
    return scored.select("station_id", F.col("target_hour").alias("hour_start"),
                         F.col("label").alias("actual"), F.col("prediction").alias("forecast"),
                         (F.col("prediction") - F.col("label")).alias("error"))
