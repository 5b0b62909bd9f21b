"""Per-group ridge regression, fitted in a single aggregation.

Spark aggregates the terms of the normal equations, so groups can be of any size. Only a few dozen sums
per group are passed to the solver task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.values import or_else, sum_of


def fit_ridge(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[Column],
    target: Column,
    l2_penalty: float,
) -> DataFrame:
    """Fit ``weights`` per key, minimising squared error plus ``l2_penalty`` times the squared L2 norm.

    Features and target must not be null. A positive penalty guarantees a solution for every group.
    """
    n_features = len(features)
    feature_cols = [f"_x{i}" for i in range(n_features)]
    pairs = [
        *combinations_with_replacement(feature_cols, 2),
        *((name, "_y") for name in feature_cols),
    ]

    @F.pandas_udf("array<double>")
    def solve(sums: pd.Series) -> pd.Series:
        stacked = np.stack(sums.to_numpy())
        triu_idx = np.triu_indices(n_features)
        gram = np.zeros((len(stacked), n_features, n_features))
        gram[:, triu_idx[0], triu_idx[1]] = gram[:, triu_idx[1], triu_idx[0]] = stacked[
            :, :-n_features
        ]
        weights = np.linalg.solve(
            gram + l2_penalty * np.eye(n_features), stacked[:, -n_features:, None]
        )
        return pd.Series(list(weights[:, :, 0]))

    return (
        df.withColumns({**dict(zip(feature_cols, features)), "_y": target})
        .groupBy(*key)
        .agg(
            solve(
                F.array(*(F.sum(F.col(left) * F.col(right)) for left, right in pairs))
            ).alias("weights")
        )
    )


def linear_prediction(features: Sequence[Column], weights: Column) -> Column:
    """Return the dot product of features and weights, or 0 if the group has no weights."""
    return or_else(
        sum_of(feature * weights[i] for i, feature in enumerate(features)), 0.0
    )
