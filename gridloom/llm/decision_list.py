"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

Fürnkranz and Widmer, "Incremental Reduced Error Pruning" (1994), and Cohen, "Fast Effective Rule
Induction" (1995).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Sample = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Sample | Column) -> np.ndarray | Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """Rejects the rows that meet all its conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics: Sample | Column) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: list[Rule], statistics: Column) -> Column:
    """Build a CASE expression over a struct of statistics that returns the first matching rule's text, or null."""
    case = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case = case.when(rule.holds(statistics), str(rule))
    return case


def learn_rules(
    sample: Sample, is_bad: np.ndarray, min_precision: float = 0.75
) -> list[Rule]:
    """Learn rules that cover the bad rows of a sample. The sample must be in random order.

    Each rule is grown on two thirds of the remaining rows and pruned on the held-out third. Learning
    stops at the first rule that is mostly wrong on the holdout, falls below ``min_precision`` over all
    the rows it covers, or covers too few rows to be distinguished from chance.
    """
    rules: list[Rule] = []
    remaining = np.ones(len(is_bad), bool)
    holdout = np.arange(len(is_bad)) % 3 == 2
    while conditions := tuple(_grow_rule(sample, is_bad, remaining & ~holdout)):
        rule = _prune_rule(conditions, sample, is_bad, remaining & holdout)
        covered = remaining & rule.holds(sample)
        true_pos, false_pos = _count_covered(is_bad, covered)
        holdout_true_pos, holdout_false_pos = _count_covered(is_bad, covered & holdout)
        is_insignificant = true_pos - false_pos < 1.5 * math.sqrt(true_pos + false_pos)
        if (
            holdout_false_pos > holdout_true_pos
            or true_pos < min_precision * (true_pos + false_pos)
            or is_insignificant
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _count_covered(is_bad: np.ndarray, covered: np.ndarray) -> tuple[int, int]:
    return int((covered & is_bad).sum()), int((covered & ~is_bad).sum())


def _grow_rule(
    sample: Sample, is_bad: np.ndarray, covered: np.ndarray
) -> Iterator[Condition]:
    """Greedily yield the highest-gain condition until no good row is covered or no gain is positive."""
    while all(_count_covered(is_bad, covered)):
        splits = [
            split
            for name, values in sample.items()
            for split in _find_best_splits(name, values[covered], is_bad[covered])
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0.0, None))
        if gain <= 0:
            return
        yield condition
        covered = covered & condition.holds(sample)


def _find_best_splits(
    name: str, values: np.ndarray, is_bad: np.ndarray
) -> Iterator[tuple[float, Condition]]:
    """For each direction, yield the split between two observed values with the highest FOIL gain."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return
    rows_below = np.cumsum(np.bincount(value_indices))[:-1]
    bad_below = np.cumsum(np.bincount(value_indices, is_bad))[:-1]
    sides = {
        True: (is_bad.sum() - bad_below, len(values) - rows_below),
        False: (bad_below, rows_below),
    }
    for above, (bad_counts, row_counts) in sides.items():
        gains = bad_counts * np.log2(
            np.maximum(bad_counts, 1) / row_counts / is_bad.mean()
        )
        best = int(gains.argmax())
        low, high = unique_values[best : best + 2]
        threshold = min((low + high) / 2, np.nextafter(high, low))
        yield float(gains[best]), Condition(name, above, float(threshold))


def _prune_rule(
    conditions: tuple[Condition, ...],
    sample: Sample,
    is_bad: np.ndarray,
    holdout: np.ndarray,
) -> Rule:
    """Return the shortest prefix of a rule that achieves the best score on the holdout rows.

    Rejecting a good document costs twice as much as keeping a bad one.
    """

    def score_rule(rule: Rule) -> int:
        true_pos, false_pos = _count_covered(is_bad, holdout & rule.holds(sample))
        return true_pos - 2 * false_pos

    return max(
        (Rule(conditions[:length]) for length in range(1, len(conditions) + 1)),
        key=score_rule,
    )
