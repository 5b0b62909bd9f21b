"""Word shingling, plus size, prefix and position filters for Jaccard similarity on ordered sets."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridloom.llm.batches import lengths_to_offsets
from gridloom.llm.words import split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LENGTH_BITS = 6


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct, ASCII-lowercased ``width``-word shingles as sorted 64-bit tokens.

    A shorter text produces one shingle, and a text with no words produces none. A token's high bits encode
    the shingle length and the rest hold its hash, so long shingles, which tend to be rare, sort first.
    """
    words = split_words(pc.ascii_lower(texts))
    # Pad after each text so its shingles do not extend into the next one.
    starts = lengths_to_offsets(words.counts + width - 1)
    positions = np.arange(len(words.codes)) + np.repeat(
        np.arange(len(texts)) * (width - 1), words.counts
    )
    hashes = np.zeros(starts[-1] + width, np.uint64)
    word_lengths = np.zeros(starts[-1] + width, np.int32)
    hashes[positions] = words.hashes()[words.codes]
    word_lengths[positions] = pc.binary_length(words.spellings).to_numpy()[words.codes]

    tokens, shingle_lengths = np.zeros(starts[-1], np.uint64), np.zeros(
        starts[-1], np.int32
    )
    for shift in range(width):
        tokens += hashes[shift : shift - width]
        tokens *= _HASH_MULTIPLIER
        tokens ^= tokens >> 29
        shingle_lengths += word_lengths[shift : shift - width]
    length_keys = (
        2 ** (_LENGTH_BITS - 1) - 1 - np.minimum(shingle_lengths, 2**_LENGTH_BITS - 1)
    )
    tokens = (tokens >> _LENGTH_BITS).view(np.int64) | length_keys.astype(np.int64) << (
        64 - _LENGTH_BITS
    )

    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return [
        distinct(tokens[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def min_candidate_size(size, threshold: Fraction):
    """Return the minimum size of a set that can meet ``threshold`` against a set of ``size``."""
    return -(-size * threshold.numerator // threshold.denominator)


def prefix_length(size, threshold: Fraction):
    """Return the prefix length within which similar sets must share a token, given a common token order."""
    return size - min_candidate_size(size, threshold) + 1


def max_candidate_size(size, position, threshold: Fraction):
    """Return the maximum size of a similar set whose first shared token is at ``position`` in the probe set."""
    return (size - position) * (
        threshold.numerator + threshold.denominator
    ) // threshold.numerator - size


def is_similar(overlap, size, other_size, threshold: Fraction):
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )
