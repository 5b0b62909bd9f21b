from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm.batches import lengths_to_offsets
from gridloom.llm.varints import pack_lists, unpack_lists

numbers = st.sampled_from(
    [0, 127, 128, 16_383, 16_384, 2**56, 2**63 - 1]
) | st.integers(0, 2**63 - 1)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(numbers), min_size=1), st.integers(0, 3))
def test_lists_round_trip_through_sliced_arrays(lists, split_index):
    packed = pack_lists(
        np.array(list(chain(*lists)), np.int64),
        lengths_to_offsets(list(map(len, lists))),
    )
    values, offsets = unpack_lists(
        pa.chunked_array([packed[split_index:], packed[:split_index]])
    )
    assert [values[start:end].tolist() for start, end in pairwise(offsets)] == lists[
        split_index:
    ] + lists[:split_index]


def test_small_numbers_take_one_byte():
    assert pack_lists(np.array([5, 127, 300]), np.array([0, 2, 3])).to_pylist() == [
        b"\x05\x7f",
        b"\xac\x02",
    ]
