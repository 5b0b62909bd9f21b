"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import cached_property
from itertools import batched
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridloom.llm.batches import binary_array, lengths_to_offsets
from gridloom.llm.words import hash_words, split_words

ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 28 << 20
WORDS_PER_CALL = 64
# Latin letters with an optional trailing period or comma.
PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"


def tokenizer_path(name: str) -> str:
    """Return the path to ``name`` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as token ids, stored as little-endian unsigned 32-bit integers.

    The tokenizer file is read at construction, so executors do not need access to it. If a word's ids
    are context-independent, the encoder caches them, up to a fixed byte limit.
    """

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text("utf-8")
        # Word-to-ids cache, sorted by hash. The empty word is a sentinel that keeps searches in bounds.
        self.known = pa.record_batch(
            {"hash": pa.array([2**64 - 1], pa.uint64()), "word": [""], "ids": [b""]}
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def drops_white_space(self) -> bool:
        """Whether whitespace only separates words, making each word's ids context-independent."""
        sample = " It's\ta  new\nline,\r\n12\x0b3\x0c. "
        return self._ids(sample) == b"".join(map(self._ids, sample.split()))

    @cached_property
    def folds_words(self) -> bool:
        """Whether a plain word's ids are unaffected by case and by a trailing period or comma."""
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if any(re.fullmatch(r"[\w.,]+", token.content) for token in added_tokens):
            return False
        return self._ids("The, CAFé. QzxJ.") == self._ids("the , café . qzxj .")

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self.drops_white_space:
            return pa.array(
                [self._ids(text) for text in texts.to_pylist()], pa.binary()
            )
        words = split_words(texts)
        lookup = self._look_up_folded if self.folds_words else self._look_up
        ids = lookup(words.spellings).take(words.codes)
        ids_by_text = pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(words.counts), pa.int32()), ids
        )
        return pc.binary_join(ids_by_text, b"")

    def _ids(self, text: str) -> bytes:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _look_up_folded(self, words: pa.Array) -> pa.Array:
        """Look up normalized words ("Word," as "word" plus ","), leaving far fewer distinct words to encode."""
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
        normalized = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(words, ".,")), words
        )
        has_punctuation = pc.less(pc.binary_length(normalized), pc.binary_length(words))
        punctuation = pc.if_else(
            has_punctuation, pc.utf8_slice_codeunits(words, -1), ""
        )
        parts = pa.concat_arrays([normalized, punctuation]).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(
            ids[: len(normalized)], ids[len(normalized) :], b""
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing only cache misses."""
        cache, hashes = self.known, hash_words(words)
        indices = np.searchsorted(cache["hash"].to_numpy(), hashes)
        is_miss = pc.not_equal(cache["word"].take(indices), words)
        new_entries = pa.record_batch({"hash": hashes, "word": words}).filter(is_miss)
        new_entries = new_entries.append_column(
            "ids", self._encode_words(new_entries["word"])
        )
        if cache.nbytes < REMEMBERED_BYTES:
            self.known = pa.concat_batches([cache, new_entries]).sort_by("hash")
        return pc.replace_with_mask(
            cache["ids"].take(indices), is_miss, new_entries["ids"]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in space-joined batches and map each token to a word by its start offset."""
        ids, token_starts, token_counts = [], [], []
        for batch in batched(words.to_numpy(zero_copy_only=False), WORDS_PER_CALL):
            encoding = self.tokenizer.encode(" ".join(batch), add_special_tokens=False)
            ids += encoding.ids
            token_starts += map(itemgetter(0), encoding.offsets)
            token_counts.append(len(encoding))
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        batch_offsets = np.repeat(
            word_offsets[:-1:WORDS_PER_CALL], np.array(token_counts, np.int64)
        )
        id_offsets = np.searchsorted(
            batch_offsets + np.array(token_starts, np.int64), word_offsets
        )
        return binary_array(
            pa.py_buffer(np.array(ids, ID_TYPE).tobytes()),
            id_offsets * ID_TYPE.itemsize,
        )
