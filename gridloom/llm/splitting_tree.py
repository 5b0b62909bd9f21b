"""Split exact block quotas across shards using a binary tree of multivariate hypergeometric draws."""

from __future__ import annotations

import math

import numpy as np

# NumPy's hypergeometric sampler requires a population smaller than this.
MAX_BLOCKS = 10**9


def shard_draw_ranges(
    quotas: np.ndarray, num_shards: int, shard_id: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's starting draw index and draw count for each source.

    Each tree node halves its shard range and splits its blocks between the halves as a uniform shuffle
    would. Each node seeds its own RNG, so shards can traverse the tree independently and their counts
    still sum exactly to the quotas. Shard sizes differ by at most one block.
    """
    total = int(quotas.sum())
    low = 0
    high = num_shards
    starts = np.zeros_like(quotas)
    counts = quotas
    while high - low > 1:
        mid = (low + high) // 2
        left_size = total * mid // num_shards - total * low // num_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_size)
        if shard_id < mid:
            high, counts = mid, left_counts
        else:
            low = mid
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def permute_draws(
    draws: np.ndarray, quota: int, seed: int, source_id: int
) -> np.ndarray:
    """Map draw indices to block indices using a per-source affine permutation of ``range(quota)``."""
    rng = np.random.default_rng([seed, source_id])
    multiplier, offset = rng.integers(quota, size=2).tolist()
    while math.gcd(multiplier, quota) != 1:
        multiplier += 1
    return (draws * multiplier + offset) % quota
