"""Linear regression per group with Huber loss, using iteratively reweighted least squares (IRLS).

Convergence is determined by the duality gap rather than by slow progress. The weighted residuals
of a reweighting step, scaled into [-delta, delta], are feasible for the dual problem, and so give
a lower bound on the optimal loss. Every step should reduce the loss, so a fit also stops when
rounding error prevents that. Each step is one aggregation over all unconverged groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.values import clamp
from gridloom.operators.joins import null_safe_join, union_all
from gridloom.sources.scratch import materialize


def fit_huber_lines(
    points: DataFrame, key: Sequence[str], tolerance: float
) -> DataFrame:
    """Regress ``y`` on ``x`` per key and ``delta``, returning ``intercept``, ``slope`` and ``mean_loss``.

    ``delta`` must be positive and ``x`` must vary within each group. The loss is within a relative
    ``tolerance`` of the optimum.
    """
    group_key = [*key, "delta"]
    return union_all(
        _iter_converged_lines(
            materialize(points.select(*group_key, "x", "y")), group_key, tolerance
        )
    )


def _iter_converged_lines(
    points: DataFrame, group_key: Sequence[str], tolerance: float
) -> Iterator[DataFrame]:
    """Yield the fits that converge in each pass. The same pass computes the next step for the others.

    A line is stored as its ``level`` at the group's mean x, and each step is fitted to its residuals, so
    sums are only taken over centred values.
    """
    delta = F.col("delta")
    x = F.col("x") - F.col("centre")

    def residual(line_column: str) -> Column:
        return (
            F.col("y") - F.col(line_column)["level"] - F.col(line_column)["slope"] * x
        )

    def huber_weight(line_column: str) -> Column:
        """Return each point's weight. A null line gives weight 1, matching the initial unweighted fit."""
        return delta / F.greatest(delta, F.abs(residual(line_column)))

    def wmean(value: Column) -> Column:
        return F.sum(huber_weight("line") * value) / F.sum(huber_weight("line"))

    resid = residual("line")
    slope_step = F.try_divide(
        wmean(x * resid) - wmean(x) * wmean(resid), wmean(x * x) - wmean(x) * wmean(x)
    )
    slope_step = F.coalesce(slope_step, F.lit(0.0))
    next_line = _line_struct(
        F.col("line.level") + wmean(resid) - slope_step * wmean(x),
        F.col("line.slope") + slope_step,
    )

    clipped = clamp(resid, -delta, delta)
    dual = huber_weight("last_line") * resid
    scale = delta / F.greatest(delta, F.max(F.abs(dual)))
    lower_bound = scale * F.avg(dual * resid) - scale * scale * F.avg(dual * dual) / 2
    loss = F.avg(clipped * (resid - clipped / 2))
    is_active = (loss > (1 + tolerance) * lower_bound) & (loss < F.col("last_loss"))

    initial_line = _line_struct(F.avg("y"), F.regr_slope("y", "x"))
    lines_df = points.groupBy(*group_key).agg(
        F.avg("x").alias("centre"),
        initial_line.alias("line"),
        F.when(F.lit(False), initial_line).alias("last_line"),
        F.lit(math.inf).alias("last_loss"),
    )
    while True:
        state_df = materialize(
            null_safe_join(points, lines_df, group_key, "inner")
            .groupBy(*group_key, "centre", "line", "last_loss")
            .agg(
                loss.alias("mean_loss"),
                is_active.alias("is_open"),
                next_line.alias("next_line"),
            )
        )
        intercept = F.col("line.level") - F.col("line.slope") * F.col("centre")
        yield state_df.filter("NOT is_open").select(
            *group_key, intercept.alias("intercept"), "line.slope", "mean_loss"
        )
        lines_df = state_df.filter("is_open").select(
            *group_key,
            "centre",
            F.col("next_line").alias("line"),
            F.col("line").alias("last_line"),
            F.col("mean_loss").alias("last_loss"),
        )
        if lines_df.isEmpty():
            return


def _line_struct(level: Column, slope: Column) -> Column:
    return F.struct(level.alias("level"), slope.alias("slope"))
