"""Test that data exchanged between a host's shards is encoded losslessly and compactly."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.arrays import lengths_to_offsets
from tablewright.llm.host_repeats import compress_blocks, decompress_blocks
from tablewright.llm.markup import extract_text_blocks
from tablewright.llm.shared_slots import SLOT_BITS, encode_distinct_slots, decode_slots
from tablewright.llm.sorted_lists import decode_sorted_lists, encode_sorted_lists


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 9) | st.integers(0, 2**62), min_size=1).map(sorted)
    )
)
def test_sorted_list_encoding_round_trips(lists):
    numbers = [number for sublist in lists for number in sublist]
    lengths = [len(sublist) for sublist in lists]
    encoded = encode_sorted_lists(
        np.array(numbers, np.int64),
        lengths_to_offsets(np.array(lengths, np.int64))[:-1],
    )
    decoded = decode_sorted_lists(pa.chunked_array([encoded[:1], encoded[1:]]))
    assert [array.tolist() for array in decoded] == [numbers, lengths]


def test_large_host_encodes_in_under_13_bits_per_slot():
    slots = np.unique(np.random.default_rng(0).integers(0, 50 << SLOT_BITS, 90_000))
    encoded = encode_distinct_slots(3, slots)
    assert 8 * sum(map(len, encoded["slots"].to_pylist())) < 13 * len(slots)
    assert decode_slots(encoded)[1].tolist() == slots.tolist()


@pytest.mark.parametrize(
    "source", ["", "<h1>a&#10;b</h1><pre>c\n\nd</pre><nav><a href=/>é</a></nav>"]
)
def test_block_compression_round_trips(source):
    assert decompress_blocks(compress_blocks(extract_text_blocks(source))) == list(
        extract_text_blocks(source)
    )
