import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridloom.llm import tokenizing
from gridloom.llm.frames import read_table
from gridloom.llm.packing import assemble_sequences, pack_pieces
from gridloom.llm.queries import PACKING_TOKENIZER, packed_pieces
from gridloom.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_PATH = tokenizer_path(PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = Encoder(TOKENIZER_PATH)


def ids_of(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def decoded(packed):
    return np.frombuffer(packed, "<u4").tolist()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([" ", "\n", "'s", "Σ", "́", "<|endoftext|>"]) | st.text()
        ).map("".join)
    )
)
def test_word_level_encoding_matches_full_text_encoding(texts):
    assert list(
        map(decoded, ENCODER.encode(pa.array(texts, pa.string())).to_pylist())
    ) == list(map(ids_of, texts))


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoding_handles_full_cache_and_whitespace_preserving_tokenizer(
    monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 100)
    encoder = Encoder(tokenizer_path(name))
    for text in (generate_text(seed, 900) for seed in range(3)):
        assert decoded(encoder.encode(pa.array([text]))[0].as_py()) == ids_of(
            text, encoder.tokenizer
        )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 20_000),
                *(generate_text(seed, seed) for seed in range(60)),
            ]
        )
    )
    rows += [rows[20], (None, "no id")]
    pieces_df = pack_pieces(
        with_conflicting_columns(documents(spark, rows, 5), "offset"),
        TOKENIZER_PATH,
        end_id=2,
        window=100,
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=7, window=100)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {100}

    recovered = []
    for sequence in sequences:
        for piece in sequence.boundaries:
            if piece.start == 0:
                recovered.append([piece.doc_id])
            assert (piece.doc_id, piece.start) == (
                recovered[-1][0],
                len(recovered[-1]) - 1,
            )
            recovered[-1] += decoded(sequence.ids)[
                piece.offset : piece.offset + piece.length
            ]
    assert Counter(map(tuple, recovered)) == Counter(
        (doc_id, *ids_of(text), 2) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "count, expected",
    [(0, []), (3, [[2, 2, 2, 7, 7, 7]]), (4, [[2] * 4]), (6, [[2] * 6])],
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, count, expected):
    pieces_df = pack_pieces(
        documents(spark, [(n, None) for n in range(count)]),
        TOKENIZER_PATH,
        end_id=2,
        window=6,
    )
    assert [
        decoded(row.ids) for row in assemble_sequences(pieces_df, 7, 6).collect()
    ] == expected


def test_sample_piece_checksums_match_token_ids(spark, sample):
    expected = {
        row.doc_id: [*ids_of(row.text), 2]
        for row in read_table(spark, sample.path, "documents").collect()
    }
    tokens_seen, position = defaultdict(int), 0
    for piece in (
        packed_pieces(spark, sample.path).orderBy("sequence_id", "offset").collect()
    ):
        ids = expected[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, 4096)
        assert (piece.start, piece.doc_tokens) == (tokens_seen[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start :][: piece.length], "<u4")
        )
        tokens_seen[piece.doc_id] += piece.length
        position += piece.length
    assert tokens_seen == {doc_id: len(ids) for doc_id, ids in expected.items()}
