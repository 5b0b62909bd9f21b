"""Word tokenization for the operators. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridloom.llm.batches import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The most common function words of each supported language.
FUNCTION_WORDS = {
    "en": """a an and are as at be been but by can for from had has have he her his if in is it its not of
        on or she that the their they this to was we were which will with you""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich
        im in ist mit nach nicht oder sich sie sind um und von war wie wird zu""",
    "fr": """à au aux avec ce cette dans de des du elle en est et il la le les mais ne nous ou par pas plus
        pour que qui sa se son sont sur un une vous""",
    "es": """a al como con de del el en es esta este ha la las lo los más no o para pero por que se sin son
        su sus un una y""",
}
STOP_WORDS = frozenset(
    word for words in FUNCTION_WORDS.values() for word in words.split()
)


class Words(NamedTuple):
    """The flattened, dictionary-encoded words of several texts. ``codes`` index into ``spellings``."""

    counts: np.ndarray
    codes: np.ndarray
    spellings: pa.Array

    def hashes(self) -> np.ndarray:
        return hash_words(self.spellings)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_words(texts: pa.Array) -> Words:
    """Tokenize and dictionary-encode texts, so downstream work runs once per distinct word.

    ``texts`` must not contain nulls.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    counts = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
    )
    encoded = tokens.filter(pa.array(is_word)).dictionary_encode()
    return Words(
        counts, encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string())
    )
