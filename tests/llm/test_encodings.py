"""The array encodings that tasks use, against plain Python."""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.arrays import (
    factorize,
    lengths_to_offsets,
    encode_varint_lists,
    slices_by_weight,
    decode_varint_lists,
)
from orderloom.llm.elias_fano import EliasFano
from orderloom.llm.expressions import ALNUM_TOKEN_PATTERN, WHITESPACE_TOKEN_PATTERN
from orderloom.llm.words import split_words
from tests.llm.corpora import bare_words, ascii_lower, split_on_whitespace

NUMBERS = st.integers(0, 300) | st.integers(0, 2**62)


@settings(deadline=None)
@given(st.lists(st.lists(NUMBERS)))
def test_varint_lists_round_trip(lists):
    values = np.array([value for one in lists for value in one], np.int64)
    offsets = lengths_to_offsets(np.array([len(one) for one in lists], np.int64))
    unpacked, unpacked_offsets = decode_varint_lists(
        encode_varint_lists(values, offsets)
    )
    assert (unpacked.tolist(), unpacked_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@settings(deadline=None)
@given(st.lists(NUMBERS, min_size=1, max_size=300).map(sorted), st.lists(NUMBERS))
def test_elias_fano_gives_back_its_values_and_their_successors(values, others):
    sequence = EliasFano.encode(np.array(values))
    targets = values + others
    assert sequence[np.arange(len(sequence))].tolist() == values
    found, is_equal = sequence.successor(np.array(targets))
    assert found.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]


def test_elias_fano_takes_about_two_bits_more_than_the_mean_step():
    values = np.cumsum(np.random.default_rng(1).integers(0, 2048, 100_000))
    sequence = EliasFano.encode(values)
    assert 8 * sequence.words.nbytes / len(values) < 10 + 2.1
    assert (sequence[np.arange(len(values))] == values).all()


@settings(deadline=None)
@given(st.lists(st.text("aZ9é \t\n,\x00\u00a0İ😀") | st.text()))
def test_splitting_bytes_agrees_with_the_word_patterns(texts):
    for pattern, expected in (
        (WHITESPACE_TOKEN_PATTERN, lambda text: split_on_whitespace(ascii_lower(text))),
        (ALNUM_TOKEN_PATTERN, bare_words),
    ):
        words = split_words(pa.array(texts, pa.string()), pattern)
        distinct, codes = words.encode()
        found = [distinct[code].as_py().decode() for code in codes]
        borders = words.text_offsets
        assert [found[start:stop] for start, stop in zip(borders, borders[1:])] == list(
            map(expected, texts)
        )


def test_an_item_over_the_limit_is_a_slice_of_its_own():
    slices = slices_by_weight(np.array([2, 3, 9, 0, 5, 1]), limit=5)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]


@settings(deadline=None)
@given(st.lists(NUMBERS))
def test_distinct_keys_and_their_codes_are_those_of_numpy(keys):
    keys = np.array(keys, np.int64)
    for ours, theirs in zip(factorize(keys), np.unique(keys, return_inverse=True)):
        assert ours.tolist() == theirs.tolist()
