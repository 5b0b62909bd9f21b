"""Exact Jaccard similarity join over a bounded number of sets within a single task.

Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from gridloom.llm.batches import lengths_to_offsets, concat_ranges
from gridloom.llm.shingles import (
    distinct,
    is_similar,
    min_candidate_size,
    prefix_length,
    max_candidate_size,
)

# Deriving results needs a second, wider index probe, which only pays off with at least this many followers.
MIN_FOLLOWERS = 3


def find_similar_sets(
    sets: list[np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index and the indices of all similar sets, including itself. Sets must be non-empty.

    Only leaders probe the index. A leader's followers are the unprocessed sets within a small Jaccard
    distance of it. By the triangle inequality, their matches are among the leader's matches at a
    threshold lowered by that distance, and their overlaps can be derived from the leader's.
    """
    radius = min(1 - threshold, threshold / 4)
    index = BlockIndex(sets, threshold - radius)
    sizes = index.sizes
    is_pending = np.ones(len(sets), bool)
    for leader in range(len(sets)):
        if not is_pending[leader]:
            continue
        is_pending[leader] = False
        matches, overlaps = index.search(leader, threshold)
        yield leader, matches

        followers = matches[
            is_pending[matches]
            & is_similar(overlaps, sizes[leader], sizes[matches], 1 - radius)
        ]
        if len(followers) >= MIN_FOLLOWERS:
            is_pending[followers] = False
            candidates, overlaps = index.search(leader, threshold - radius)
            for follower, derived in zip(
                followers,
                _derive_follower_overlaps(
                    index, leader, candidates, overlaps, followers
                ),
            ):
                yield follower, candidates[
                    is_similar(derived, sizes[follower], sizes[candidates], threshold)
                ]


class BlockIndex:
    """Inverted index of each set's rarest tokens, with postings blocked by set size and sorted by position.

    Supports searches at ``min_threshold`` or above.
    """

    def __init__(self, sets: list[np.ndarray], min_threshold: Fraction) -> None:
        self.sizes = np.array([len(tokens) for tokens in sets])
        self.bounds = lengths_to_offsets(self.sizes)
        _, codes, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        ranks = np.argsort(np.argsort(frequencies, kind="stable"))
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        self.tokens = np.sort(set_ids * len(ranks) + ranks[codes]) % len(ranks)
        self.marks = np.zeros(len(ranks), bool)

        entries = concat_ranges(
            self.bounds[:-1],
            self.bounds[:-1] + prefix_length(self.sizes, min_threshold),
        )
        set_ids = set_ids[entries]
        self.stride = int(self.sizes.max()) + 1
        # Block keys (token, size) and entry keys (block, position) are each packed into a single integer.
        self.blocks, block_ids = np.unique(
            self.tokens[entries] * self.stride + self.sizes[set_ids],
            return_inverse=True,
        )
        keys = block_ids * self.stride + entries - self.bounds[set_ids]
        order = np.argsort(keys)
        self.entries = keys[order]
        self.owners = set_ids[order]

    def search(
        self, probe_id: int, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted ids of sets similar to the indexed set ``probe_id``, and their overlaps with it."""
        candidates = self.candidates(probe_id, threshold)
        _, is_shared = self.compare(probe_id, candidates)
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
        is_match = is_similar(
            overlaps, self.sizes[probe_id], self.sizes[candidates], threshold
        )
        return candidates[is_match], overlaps[is_match]

    def candidates(self, probe_id: int, threshold: Fraction) -> np.ndarray:
        """Return the ids of sets that pass the size and position filters, without reading other postings.

        The token's position in the probe set determines which blocks can match. All sets in a block need
        the same overlap, so entries past the last position that can still reach it are skipped.
        """
        size = self.sizes[probe_id]
        positions = np.arange(prefix_length(size, threshold))
        token_keys = self.members(probe_id)[positions] * self.stride
        max_sizes = np.minimum(
            max_candidate_size(size, positions, threshold), self.stride - 1
        )
        blocks = concat_ranges(
            np.searchsorted(
                self.blocks, token_keys + min_candidate_size(size, threshold)
            ),
            np.searchsorted(self.blocks, token_keys + max_sizes, side="right"),
        )
        block_sizes = self.blocks[blocks] % self.stride
        last_position = block_sizes - min_candidate_size(
            size + block_sizes, threshold / (1 + threshold)
        )
        entries = concat_ranges(
            np.searchsorted(self.entries, blocks * self.stride),
            np.searchsorted(
                self.entries, blocks * self.stride + last_position, side="right"
            ),
        )
        return distinct(self.owners[entries])

    def members(self, set_id: int) -> np.ndarray:
        return self.tokens[self.bounds[set_id] : self.bounds[set_id + 1]]

    def compare(
        self, probe_id: int, set_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens of ``set_ids`` and a mask of those also in the probe set."""
        tokens = self.tokens[
            concat_ranges(self.bounds[set_ids], self.bounds[set_ids + 1])
        ]
        self.marks[self.members(probe_id)] = True
        is_shared = self.marks[tokens]
        self.marks[self.members(probe_id)] = False
        return tokens, is_shared


def _derive_follower_overlaps(
    index: BlockIndex,
    leader: int,
    candidates: np.ndarray,
    overlaps: np.ndarray,
    followers: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield each follower's overlaps with ``candidates``, derived from the leader's overlaps.

    Let d(x) be the symmetric difference between x and the leader r. For a follower f,
    ``|f & x| = |r & x| - |r - f| + |d(f) & d(x)|``, so only postings for the few tokens in d(f) are read.
    """
    leader_tokens = index.members(leader)
    differences = [
        np.setxor1d(leader_tokens, index.members(set_id), assume_unique=True)
        for set_id in candidates
    ]
    tokens = np.concatenate(differences)
    order = np.argsort(tokens)
    tokens = tokens[order]
    postings = np.repeat(np.arange(len(candidates)), list(map(len, differences)))[order]
    for position in np.searchsorted(candidates, followers):
        follower_diff = differences[position]
        hits = postings[
            concat_ranges(
                np.searchsorted(tokens, follower_diff),
                np.searchsorted(tokens, follower_diff, side="right"),
            )
        ]
        yield overlaps - (len(leader_tokens) - overlaps[position]) + np.bincount(
            hits, minlength=len(candidates)
        )
