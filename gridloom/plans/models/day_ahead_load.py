"""Day-ahead load forecasting per zone.

The baseline is the zone's mean load for the hour of day. A linear model per zone predicts the
relative deviation from it, using the day type, the temperature, and 24-hour lags of both the
deviation and those features.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.calendar import is_holiday, is_weekend
from gridloom.functions.energy import ACTUAL_LOAD
from gridloom.functions.times import timestamp_literal
from gridloom.functions.values import or_else, ratio
from gridloom.functions.weather import cooling_degrees, heating_degrees
from gridloom.operators.ridge import fit_ridge, linear_prediction
from gridloom.plans.models.features import (
    compute_hourly_baselines,
    with_previous_day,
    with_hourly_baselines,
)
from gridloom.plans.models.scores import (
    PREDICTION_DECIMALS,
    TRAINING_CUTOFF,
    store_predictions,
)
from gridloom.plans.series import get_latest_feed_readings, with_country_weather
from gridloom.sources.inputs import Inputs
from gridloom.sources.scratch import materialize
from gridloom.sources.warehouse import Output, Table, Warehouse

LOAD_BASELINES = Table(
    "model_load_usual",
    "zone_code string, hour int, usual_load double, usual_heating double, usual_cooling double",
)
LOAD_WEIGHTS = Table("model_load_weights", "zone_code string, weights array<double>")
LOAD_PREDICTIONS = Table(
    "predicted_load",
    "zone_code string, ts timestamp_ntz, actual_load double, predicted_load double",
)

ZONE_KEY = ["zone_code"]
# Loads that deviate from the baseline by more than this fraction are excluded from training as bad data.
MAX_RELATIVE_DEVIATION = 0.5
DEGREES_PER_UNIT = 10
RIDGE_PENALTY = 0.1


def build_load_history(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return deduplicated loads with heating and cooling degrees, plus 24-hour lags of all three."""
    temperature = F.col("temperature_avg")
    loads = with_country_weather(
        get_latest_feed_readings(readings, ACTUAL_LOAD), weather, "temperature_avg"
    ).select(
        "zone_code",
        "ts",
        F.col("quantity").alias("load"),
        heating_degrees(temperature).alias("heating"),
        cooling_degrees(temperature).alias("cooling"),
    )
    return with_previous_day(loads, ZONE_KEY, ["load", "heating", "cooling"])


def train_load_model(warehouse: Warehouse, history: DataFrame) -> None:
    """Fit and store each zone's hourly baselines and the ridge weights for deviations from them."""
    with warehouse.atomic():
        warehouse.replace(
            LOAD_BASELINES,
            compute_hourly_baselines(history, ZONE_KEY, ["load", "heating", "cooling"]),
        )
        target = _relative_deviation(F.col("load"))
        train_df = with_hourly_baselines(
            history, warehouse.read(LOAD_BASELINES), ZONE_KEY
        ).filter(target.isNotNull())
        warehouse.replace(
            LOAD_WEIGHTS,
            fit_ridge(train_df, ZONE_KEY, _build_features(), target, RIDGE_PENALTY),
        )


def predict_load(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Add ``predicted_load`` using the stored model, dropping zones not seen in training."""
    prediction = F.col("usual_load") * (
        1 + linear_prediction(_build_features(), F.col("weights"))
    )
    return (
        with_hourly_baselines(history, warehouse.read(LOAD_BASELINES), ZONE_KEY)
        .join(warehouse.read(LOAD_WEIGHTS), ZONE_KEY, "left")
        .withColumn("predicted_load", F.round(prediction, PREDICTION_DECIMALS))
    )


def day_ahead_load_model(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    train_before: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a load model on calendar, weather and lagged load features, and score later readings.

    The model is trained on the readings before ``train_before``, stored, and reloaded for scoring. Load
    features are lagged by 24 hours. Its MAE is reported alongside that of a baseline, the zone's mean for
    the hour of day.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    history = materialize(
        build_load_history(
            inputs.read("energy_readings"), inputs.read("weather_hourly")
        )
    )
    is_training = F.col("ts") < timestamp_literal(train_before)
    train_load_model(warehouse, history.filter(is_training))
    scored = predict_load(warehouse, history.filter(~is_training)).withColumnRenamed(
        "load", "actual_load"
    )
    store_predictions(
        warehouse,
        LOAD_PREDICTIONS,
        scored,
        "actual_load",
        "predicted_load",
        baseline=F.col("usual_load"),
    )
    return warehouse.read(LOAD_PREDICTIONS)


def _relative_deviation(load: Column) -> Column:
    deviation = ratio(load, F.col("usual_load")) - 1
    return F.when(F.abs(deviation) <= MAX_RELATIVE_DEVIATION, deviation)


def _build_features() -> list[Column]:
    def build_exogenous_features(
        ts: Column, heating: Column, cooling: Column
    ) -> list[Column]:
        return [
            F.lit(1.0),
            (is_weekend(ts) | is_holiday(ts)).cast("double"),
            or_else((heating - F.col("usual_heating")) / DEGREES_PER_UNIT, 0.0),
            or_else((cooling - F.col("usual_cooling")) / DEGREES_PER_UNIT, 0.0),
        ]

    previous_day = F.col("day_before")
    lag_deviation = _relative_deviation(previous_day["load"])
    lag_features = build_exogenous_features(
        F.col("ts") - F.lit(timedelta(days=1)),
        previous_day["heating"],
        previous_day["cooling"],
    )
    return [
        *build_exogenous_features(F.col("ts"), F.col("heating"), F.col("cooling")),
        *(
            F.when(lag_deviation.isNotNull(), value).otherwise(0.0)
            for value in [lag_deviation, *lag_features]
        ),
    ]
