import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridloom.llm.queries import PACKING_TOKENIZER
from gridloom.llm.tokenizing import ID_TYPE, Encoder, tokenizer_path

ENCODER = Encoder(tokenizer_path(PACKING_TOKENIZER))
REFERENCE_TOKENIZER = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
TEXT_FRAGMENTS = [
    *"aIsÉéßÿ×İΣ.,' \n\xa01",
    "\u0301",
    "Word",
    "'S",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def assert_ids_match_reference(texts):
    actual = [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in ENCODER.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_word_normalization_preserves_token_ids(texts):
    assert_ids_match_reference(texts)


def test_sample_token_ids_match_reference_tokenizer(sample):
    assert_ids_match_reference(
        pq.read_table(f"{sample.path}/documents.parquet")["text"]
        .fill_null("")
        .to_pylist()
    )


def test_word_normalization_requires_case_insensitive_tokenizer():
    assert ENCODER.folds_words
    assert not Encoder(tokenizer_path("byte_bpe_50k.json")).folds_words
