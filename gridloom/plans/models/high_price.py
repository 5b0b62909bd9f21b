"""High-price classification with a single logistic regression pooled across all zones.

High prices are too rare to train a model per zone. Instead, features are centred on their zone's
baseline, and missing features are imputed with zero (no deviation from the baseline).
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.calendar import is_holiday, is_weekend
from gridloom.functions.energy import FORECAST, PRICE
from gridloom.functions.times import timestamp_literal
from gridloom.functions.values import clamp, or_else, ratio
from gridloom.functions.weather import heating_degrees
from gridloom.operators.ridge import linear_prediction
from gridloom.plans.models.features import (
    compute_hourly_baselines,
    with_previous_day,
    with_hourly_baselines,
)
from gridloom.plans.models.scores import TRAINING_CUTOFF, report_scores
from gridloom.plans.series import get_latest_feed_readings, with_country_weather
from gridloom.sources.inputs import Inputs
from gridloom.sources.literals import literal_table
from gridloom.sources.scratch import materialize
from gridloom.sources.warehouse import Output, Table, Warehouse

MARKET_BASELINES = Table(
    "model_price_usual",
    """
    zone_code string, hour int, usual_price double, mean_price double, usual_forecast double,
    mean_wind double, mean_clouds double, mean_heating double
    """,
)
RISK_WEIGHTS = Table("model_price_weights", "intercept double, weights array<double>")
PRICE_RISKS = Table(
    "predicted_high_prices",
    "zone_code string, ts timestamp_ntz, is_high boolean, probability double",
)

ZONE_KEY = ["zone_code"]
HIGH_PRICE_THRESHOLD = 120.0
# Turbine output plateaus above this speed (km/h), so stronger wind does not lower prices further.
RATED_WIND_SPEED = 30.0
REG_PARAM = 0.005
PROBABILITY_DECIMALS = 8


def build_price_history(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return deduplicated prices with the load forecast, weather, and 24-hour lags of price and wind."""
    forecasts = get_latest_feed_readings(readings, FORECAST).selectExpr(
        "zone_code", "ts", "quantity AS forecast"
    )
    prices = with_country_weather(
        get_latest_feed_readings(readings, PRICE),
        weather,
        "temperature_avg",
        "wind_speed",
        "cloud_cover",
    ).select(
        "zone_code",
        "ts",
        (F.col("quantity") > HIGH_PRICE_THRESHOLD).alias("is_high"),
        clamp(F.col("quantity") / HIGH_PRICE_THRESHOLD, -1.0, 2.0).alias("price"),
        clamp(F.col("wind_speed") / RATED_WIND_SPEED, 0.0, 1.0).alias("wind"),
        clamp(F.col("cloud_cover") / 100, 0.0, 1.0).alias("clouds"),
        heating_degrees(F.col("temperature_avg")).alias("heating"),
    )
    return with_previous_day(prices, ZONE_KEY, ["price", "wind"]).join(
        forecasts, ["zone_code", "ts"], "left"
    )


def train_price_model(warehouse: Warehouse, history: DataFrame) -> None:
    """Fit and store the per-zone baselines and the pooled regression weights."""
    measures = ["price", "forecast", "wind", "clouds", "heating"]
    with warehouse.atomic():
        warehouse.replace(
            MARKET_BASELINES, compute_hourly_baselines(history, ZONE_KEY, measures)
        )
        model = _fit_classifier(
            with_hourly_baselines(history, warehouse.read(MARKET_BASELINES), ZONE_KEY),
            _count_rows_by_class(history),
        )
        warehouse.replace(
            RISK_WEIGHTS, literal_table(warehouse.spark, RISK_WEIGHTS.schema, [model])
        )


def predict_price_risk(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Add the high-price ``probability`` using the stored model, including for zones not seen in training."""
    intercept, weights = warehouse.read(RISK_WEIGHTS).first()
    log_odds = intercept + linear_prediction(_build_features(), F.lit(weights))
    return with_hourly_baselines(
        history, warehouse.read(MARKET_BASELINES), ZONE_KEY, "left"
    ).withColumn(
        "probability", F.round(1 / (1 + F.exp(-log_odds)), PROBABILITY_DECIMALS)
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC, or None if either class is absent."""
    if not all(_count_rows_by_class(predictions)):
        return None
    labelled = predictions.withColumn("label", F.col("is_high").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )


def high_price_classifier(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    train_before: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a classifier for prices above 120 on forecast load and weather, and score later prices.

    The model is trained on the prices before ``train_before``, stored, and reloaded for scoring. Price
    features are lagged by 24 hours. The model's ROC AUC is reported.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    history = materialize(
        build_price_history(
            inputs.read("energy_readings"), inputs.read("weather_hourly")
        )
    )
    is_training = F.col("ts") < timestamp_literal(train_before)
    train_price_model(warehouse, history.filter(is_training))
    warehouse.replace(
        PRICE_RISKS, predict_price_risk(warehouse, history.filter(~is_training))
    )
    predictions = warehouse.read(PRICE_RISKS)
    report_scores(
        warehouse, PRICE_RISKS.name, {"area_under_roc": area_under_roc(predictions)}
    )
    return predictions


def _count_rows_by_class(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(F.count_if("is_high"), F.count_if(~F.col("is_high"))).first())


def _fit_classifier(
    train_df: DataFrame, class_counts: tuple[int, int]
) -> tuple[float, list[float]]:
    """Return the fitted intercept and weights, falling back to a smoothed base rate if a class is absent."""
    high_count, normal_count = class_counts
    features = _build_features()
    if not (high_count and normal_count):
        return math.log((high_count + 1) / (normal_count + 1)), [0.0] * len(features)
    labelled = train_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("is_high").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REG_PARAM).fit(labelled)
    return model.intercept, model.coefficients.toArray().tolist()


def _build_features() -> list[Column]:
    mean_price = F.col("mean_price")
    previous_day = F.col("day_before")
    features = [
        mean_price,
        F.col("usual_price") - mean_price,
        previous_day["price"] - F.col("usual_price"),
        clamp(ratio(F.col("forecast"), F.col("usual_forecast")) - 1, -0.5, 0.5),
        F.col("wind") - F.col("mean_wind"),
        previous_day["wind"] - F.col("mean_wind"),
        F.col("clouds") - F.col("mean_clouds"),
        F.col("heating") - F.col("mean_heating"),
        (is_weekend("ts") | is_holiday("ts")).cast("double"),
    ]
    return [or_else(feature, 0.0) for feature in features]
