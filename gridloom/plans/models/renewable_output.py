"""Wind and solar output prediction from weather, with one linear model per zone and generation type.

Wind follows a piecewise-linear power curve. Solar is the hourly baseline adjusted for cloud cover
and seasonality. Both targets are normalised by the series mean, so one ridge penalty works for
plants of all sizes.
"""

from __future__ import annotations

import math
from datetime import datetime
from itertools import pairwise, zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.energy import SOLAR_TYPE, WIND_TYPES, is_generation_of
from gridloom.functions.times import timestamp_literal
from gridloom.functions.values import clamp, or_else, ratio
from gridloom.operators.ridge import fit_ridge, linear_prediction
from gridloom.plans.models.features import (
    compute_hourly_baselines,
    with_hourly_baselines,
)
from gridloom.plans.models.scores import (
    PREDICTION_DECIMALS,
    TRAINING_CUTOFF,
    store_predictions,
)
from gridloom.plans.series import current_readings, with_country_weather
from gridloom.sources.inputs import Inputs
from gridloom.sources.scratch import materialize
from gridloom.sources.warehouse import Output, Table, Warehouse

OUTPUT_BASELINES = Table(
    "model_output_usual",
    "zone_code string, generation_type string, hour int, usual_output double, mean_output double",
)
OUTPUT_WEIGHTS = Table(
    "model_output_weights",
    "zone_code string, generation_type string, weights array<double>",
)
OUTPUT_PREDICTIONS = Table(
    "predicted_generation",
    """
    zone_code string, generation_type string, ts timestamp_ntz, actual_generation double,
    predicted_generation double
    """,
)

PLANT_KEY = ["zone_code", "generation_type"]
# Breakpoints (km/h) of the piecewise-linear power curve, which is flat beyond the last one.
WIND_KNOTS = (0, 5, 10, 15, 20, 25, 30, 45)
MIDSUMMER_DAY = 172
RIDGE_PENALTY = 0.05


def build_output_history(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Join deduplicated wind and solar readings to weather by country and hour, dropping unmatched rows."""
    latest = current_readings(
        readings.filter(is_generation_of(SOLAR_TYPE, *WIND_TYPES))
    )
    return (
        with_country_weather(
            latest, weather, "weather_rows", "wind_speed", "cloud_cover"
        )
        .filter(F.col("weather_rows") > 0)
        .select(
            *PLANT_KEY,
            "ts",
            F.col("quantity").alias("output"),
            "wind_speed",
            "cloud_cover",
        )
    )


def train_output_model(warehouse: Warehouse, history: DataFrame) -> None:
    """Fit and store the hourly baselines and ridge weights for each zone and generation type."""
    with warehouse.atomic():
        warehouse.replace(
            OUTPUT_BASELINES, compute_hourly_baselines(history, PLANT_KEY, ["output"])
        )
        target = ratio(F.col("output"), F.col("mean_output"))
        train_df = with_hourly_baselines(
            history, warehouse.read(OUTPUT_BASELINES), PLANT_KEY
        ).filter(target.isNotNull())
        warehouse.replace(
            OUTPUT_WEIGHTS,
            fit_ridge(train_df, PLANT_KEY, _build_features(), target, RIDGE_PENALTY),
        )


def predict_output(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Add ``predicted_generation`` using the stored model, dropping series not seen in training."""
    prediction = F.col("mean_output") * linear_prediction(
        _build_features(), F.col("weights")
    )
    return (
        with_hourly_baselines(history, warehouse.read(OUTPUT_BASELINES), PLANT_KEY)
        .join(warehouse.read(OUTPUT_WEIGHTS), PLANT_KEY, "left")
        .withColumn(
            "predicted_generation",
            F.round(F.greatest(prediction, F.lit(0.0)), PREDICTION_DECIMALS),
        )
    )


def renewable_output_model(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    train_before: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a wind and solar output model on weather features, and score later readings.

    The model is trained on the readings before ``train_before``, stored, and reloaded for scoring, which
    does not use actual output. Its MAE is reported alongside that of a baseline, each series' mean.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    history = materialize(
        build_output_history(
            inputs.read("energy_readings"), inputs.read("weather_hourly")
        )
    )
    is_training = F.col("ts") < timestamp_literal(train_before)
    train_output_model(warehouse, history.filter(is_training))
    scored = predict_output(warehouse, history.filter(~is_training))
    store_predictions(
        warehouse,
        OUTPUT_PREDICTIONS,
        scored.withColumnRenamed("output", "actual_generation"),
        "actual_generation",
        "predicted_generation",
        baseline=F.col("mean_output"),
    )
    return warehouse.read(OUTPUT_PREDICTIONS)


def _build_features() -> list[Column]:
    is_solar = F.col("generation_type") == SOLAR_TYPE
    feature_pairs = zip_longest(
        _build_solar_features(), _build_wind_features(), fillvalue=F.lit(0.0)
    )
    return [
        or_else(F.when(is_solar, solar).otherwise(wind), 0.0)
        for solar, wind in feature_pairs
    ]


def _build_wind_features() -> list[Column]:
    speed = F.col("wind_speed")
    ramps = [
        clamp((speed - low) / (high - low), 0.0, 1.0)
        for low, high in pairwise(WIND_KNOTS)
    ]
    return [speed.isNull().cast("double"), F.lit(1.0), *ramps]


def _build_solar_features() -> list[Column]:
    daily_profile = F.greatest(
        ratio(F.col("usual_output"), F.col("mean_output")), F.lit(0.0)
    )
    cloud_cover = or_else(clamp(F.col("cloud_cover") / 100, 0.0, 1.0) - 0.5, 0.0)
    seasonality = F.cos((F.dayofyear("ts") - MIDSUMMER_DAY) * (2 * math.pi / 365))
    # The square root gives a wider profile, which lets the seasonal terms also model day length.
    profiles = [daily_profile, F.sqrt(daily_profile)]
    return [
        profile * factor
        for profile in profiles
        for factor in (1.0, cloud_cover, seasonality, cloud_cover * seasonality)
    ]
