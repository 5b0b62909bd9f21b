"""Model evaluation metrics on held-out readings."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gridloom.sources.literals import literal_table
from gridloom.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

MODEL_SCORES = Table("model_scores", "model string, metric string, value double")

TRAINING_CUTOFF = datetime(2024, 1, 1)
# Floating-point sums vary slightly with task order, so predictions are rounded well above that noise.
PREDICTION_DECIMALS = 4


def report_scores(
    warehouse: Warehouse, model_name: str, scores: Mapping[str, float | None]
) -> None:
    """Append a model's metrics to the scores table and log them."""
    rows = [(model_name, metric, value) for metric, value in scores.items()]
    warehouse.append(
        MODEL_SCORES, literal_table(warehouse.spark, MODEL_SCORES.schema, rows)
    )
    logger.info("%s: %s", model_name, dict(scores))


def store_predictions(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    actual_column: str,
    predicted_column: str,
    baseline: Column,
) -> None:
    """Store predictions and report the mean absolute error (MAE) of the model and a baseline."""
    observation = Observation()
    observed = df.observe(
        observation,
        F.avg(F.abs(F.col(predicted_column) - F.col(actual_column))).alias("model_mae"),
        F.avg(F.abs(baseline - F.col(actual_column))).alias("baseline_mae"),
    )
    warehouse.replace(table, observed)
    report_scores(warehouse, table.name, observation.get)
