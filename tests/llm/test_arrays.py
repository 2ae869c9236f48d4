"""Tests for the shared array utilities: word hashing, lines, shingles, slicing and packing."""

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from tillroll.llm import packing
from tillroll.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    iter_text_slices,
    rebatch_by_key,
)
from tillroll.llm.text import hash_lowercase_words, shingle_sets, split_lines

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
text_lists = st.lists(st.none() | st.text("aAbÉé\0 \n\v\x1c\u00a0🪁", max_size=40))


@hypothesis_settings
@given(text_lists)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = hash_lowercase_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [words_of(text) for text in texts]
    assert np.diff(words.offsets).tolist() == [len(doc_words) for doc_words in expected]
    pairs = set(zip(words.hashes.tolist(), chain(*expected)))
    assert len(pairs) == len(set(words.hashes.tolist())) == len(set(chain(*expected)))


@hypothesis_settings
@given(text_lists, st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_word_ngrams(texts, width):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), width)
    actual = [hashes[start:stop].tolist() for start, stop in pairwise(offsets)]
    expected = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        - {()}
        for words in map(words_of, texts)
    ]
    assert [len(shingles) for shingles in actual] == [
        len(shingles) for shingles in expected
    ]
    overlaps = [len({*a} & {*b}) for a, b in pairwise(actual)]
    assert overlaps == [len(a & b) for a, b in pairwise(expected)]


def test_split_lines_keeps_newlines_and_returns_one_line_for_empty_text():
    data, offsets = to_byte_buffers(pa.array(["a\n\nb", None, "c\n", ""]))
    line_offsets, first_lines = split_lines(data, offsets)
    lines = [bytes(data[start:stop]) for start, stop in pairwise(line_offsets)]
    assert lines == [b"a\n", b"\n", b"b", b"", b"c\n", b""]
    assert first_lines.tolist() == [0, 3, 4, 5, 6]


def test_slices_respect_limits_without_splitting_a_text():
    column = pa.array(["ab", "cd", "x" * 9, None, "", "", "e"])
    bounds = [
        (rows.start, rows.stop)
        for rows in iter_text_slices(column, max_bytes=4, max_rows=3)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 6), (6, 7)]


def test_rebatch_by_key_merges_groups_spanning_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3])]
    groups = [group["key"].to_pylist() for group in rebatch_by_key(batches, "key")]
    assert groups == [[1], [2, 2, 2], [3]]


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 2**63 - 1), min_size=1).map(sorted)))
def test_packed_lists_round_trip(lists):
    values = np.array([*chain(*lists)], np.int64)
    offsets = lengths_to_offsets([len(numbers) for numbers in lists])
    for unpacked in (
        packing.unpack_numbers(packing.pack_numbers(values, offsets)),
        packing.unpack_ascending(*packing.pack_ascending(values, offsets)),
    ):
        assert [part.tolist() for part in unpacked] == [
            values.tolist(),
            offsets.tolist(),
        ]
