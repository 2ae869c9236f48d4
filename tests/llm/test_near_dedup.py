"""Tests for SetSketch, and for near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.frames import frame
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    random_words,
    with_extra_columns,
    words_of,
)
from tillroll.llm.arrays import mix64, lengths_to_offsets
from tillroll.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tillroll.llm.set_sketch import JointEstimate, merge_sketches, sketch_sets
from tillroll.llm.tile_links import link_tiles


def build_sketches(*sets, registers=256):
    elements = mix64(np.concatenate([np.array(members, np.uint64) for members in sets]))
    return sketch_sets(
        elements, lengths_to_offsets([len(members) for members in sets]), registers
    )


def brute_force_duplicate_groups(texts, width, threshold_percent):
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        - {()}
        for words in map(words_of, texts)
    ]
    groups = list(range(len(shingle_sets)))
    for (id_a, a), (id_b, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            low, high = sorted([groups[id_a], groups[id_b]])
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def test_merged_sketches_equal_sketch_of_union():
    *subset_sketches, union_sketch = build_sketches(
        range(3), [], range(2, 5000), range(5000)
    )
    assert merge_sketches(np.array(subset_sketches)).tolist() == union_sketch.tolist()


@pytest.mark.parametrize("size", [10, 20_000])
def test_register_match_rate_and_estimate_approximate_jaccard_similarity(size):
    sets = [range(size), range(size // 10, size)]
    sets += [range(size // 2, size * 2), range(size, size * 2)]
    expected = [1, 0.9, 0.25, 0]
    sketches = build_sketches(*sets, registers=4096)
    estimate = JointEstimate(
        sketches[0], size, sketches, np.array([len(members) for members in sets])
    )
    assert (sketches == sketches[0]).mean(axis=1) == pytest.approx(expected, abs=0.025)
    assert estimate.similarity() == pytest.approx(expected, abs=0.025)
    assert estimate.may_reach(0.9, 1e-8).tolist() == [True, True, False, False]
    max_log_likelihood = estimate.log_likelihood(estimate.similarity())[2]
    assert all(
        estimate.log_likelihood(nearby)[2] < max_log_likelihood
        for nearby in (0.24, 0.26)
    )


def test_pairs_at_threshold_share_a_band_and_are_never_pruned():
    config = SimilarityConfig(threshold=0.85)
    for start in range(0, 20_000, 20):
        pair = range(start, start + 18), range(start + 1, start + 20)
        sketches = build_sketches(*pair, registers=config.bands * config.band_registers)
        assert (sketches[0] == sketches[1]).reshape(config.bands, -1).all(axis=1).any()
        assert JointEstimate(sketches[0], 18, sketches[1:], np.array([19])).may_reach(
            0.85, 1e-8
        )


@pytest.mark.parametrize("block_documents", [7, 400])
def test_duplicate_groups_match_brute_force(as_if_large, block_documents):
    rng = random.Random(1)

    def mutate_words(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = random_words(rng, 1)[0]
        return words

    original = random_words(rng, 100)
    variants = [mutate_words(original, rng.randint(0, 6)) for _ in range(120)]
    variants += [mutate_words(words, 1) for words in variants[:40]]
    edit_chain = [random_words(rng, 100)]
    for _ in range(30):
        edit_chain.append(mutate_words(edit_chain[-1], 2))
    boundary_cases = [
        original[:22],
        original[:19],
        original[:18][::-1],
        original[:21][::-1],
    ]
    texts = [" ".join(words) for words in variants + edit_chain + boundary_cases]
    texts += [None, "", " \n", "One  two", "one\ttwo", "one", "É", "é"]
    rng.shuffle(texts)
    actual = near_duplicates(
        documents(texts), SimilarityConfig(3, 0.85, block_documents=block_documents)
    )
    assert_rows_equal(actual, brute_force_duplicate_groups(texts, 3, 85))


def test_templated_pages_avoid_all_pairs_comparison_without_missing_matches(
    monkeypatch,
):
    tile_row_counts = []

    def link_tiles_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return link_tiles(tiles, *args)

    monkeypatch.setattr("tillroll.llm.near_dedup.link_tiles", link_tiles_spy)
    rng = random.Random(1)
    template = random_words(rng, 104)
    # Two pages with 9 unique words each share 102 of 120 shingles: exactly the threshold.
    pages = [
        template + random_words(rng, num_unique)
        for num_unique in [9, 9, *[12, 25] * 150]
    ]
    pages += [page + ["more"] for page in pages[2:4]]
    texts = [" ".join(page) for page in pages]
    actual = near_duplicates(
        documents(texts), SimilarityConfig(3, 0.85, block_documents=8)
    )
    assert_rows_equal(actual, brute_force_duplicate_groups(texts, 3, 85))
    assert sum(tile_row_counts) < 6 * len(texts)


def test_deduplicates_edge_case_rows_and_long_texts_preserving_schema():
    words = random_words(random.Random(1), 150_000)
    long_text, similar_text, truncated_text = (
        " ".join(part) for part in (words, words[9:], words[:100_000])
    )
    expected = [
        (1, long_text),
        (3, truncated_text),
        (4, "x"),
        (4, "x"),
        (None, "x"),
        (6, None),
        (7, None),
    ]
    input_df = frame(
        DOCUMENT_SCHEMA, [*expected, (2, similar_text), (5, "X"), (5, "X")]
    )
    docs = with_extra_columns(input_df, "row", "kept", "digest", "leader")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_rows_sharing_an_id_are_deduplicated_independently(any_size):
    rng = random.Random(1)
    first, second, third = (" ".join(random_words(rng, 60)) for _ in range(3))
    expected = [(1, first), (2, second), (5, third), (5, None)]
    docs = frame(
        DOCUMENT_SCHEMA, [*expected, (5, f"{first} more"), (5, f"{second} more")]
    )
    deduped_df = drop_near_duplicates(with_extra_columns(docs, "text_hash", "set_id"))
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows():
    assert collect_rows(drop_near_duplicates(documents([]))) == []
