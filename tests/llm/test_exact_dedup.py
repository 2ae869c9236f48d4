"""Tests for counting quotient filters and the exact deduplication built on them."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.frames import frame
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, with_extra_columns
from tillroll.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tillroll.llm.quotient_filter import QuotientFilter


def build_quotient_filter(fingerprints, bits):
    distinct, counts = np.unique(np.array(fingerprints, np.uint64), return_counts=True)
    return QuotientFilter.of(distinct, counts, bits)


@pytest.mark.parametrize("bits", [1, 6, 40, 63])
def test_serialized_filters_of_any_size_merge_losslessly(bits):
    rng = random.Random(bits)
    pool = [0, 2**bits - 1, *(rng.getrandbits(bits) for _ in range(900))]
    samples = [rng.choices(pool, k=size) for size in (1, 30, 2000)] + [
        [pool[1]] * 70_000
    ]
    filters = [
        QuotientFilter.from_row(build_quotient_filter(sample, bits).to_row())
        for sample in samples
    ]
    fingerprints, counts = QuotientFilter.merged(filters).entries()
    assert list(zip(fingerprints, counts)) == sorted(Counter(sum(samples, [])).items())


def test_run_is_shifted_past_previous_run():
    quotient_filter = build_quotient_filter([0b0100, 0b0101, 0b0101, 0b1011], bits=4)
    assert quotient_filter.occupied.tolist() == [False, True, True, False]
    assert quotient_filter.remainders.tolist() == [0, 0b00, 0b01, 0b11]
    assert quotient_filter.counts.tolist() == [0, 1, 2, 1]
    assert quotient_filter.run_ends.tolist() == [False, False, True, True]


@pytest.mark.parametrize("fingerprint_bits", [2, 64])
def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(
    any_size, fingerprint_bits
):
    long_text = "é" * 1_000_000
    texts = ["ab", "a\t\v b", " a\r\nb", "a\u00a0b", "AB", None, "", "\f"]
    texts += [long_text, f"{long_text} ", f"{long_text}x"]
    normalized_texts = (
        ["ab"] * 3 + ["a\u00a0b", "AB"] + [""] * 3 + [long_text] * 2 + [f"{long_text}x"]
    )
    keep_ids = [1, 1, 1, 3, 4, 7, 7, 7, 9, 9, 10]
    expected = [
        (
            doc_id,
            keep_id,
            keep_ids.count(keep_id),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, (keep_id, text) in enumerate(zip(keep_ids, normalized_texts))
    ]
    docs = with_extra_columns(documents(texts), "keep_id", "fingerprint", "size")
    assert_rows_equal(exact_duplicates(docs, fingerprint_bits), expected)


def test_deduplicates_identical_rows_and_ranks_null_ids_last(any_size):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "b"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (3, "d"),
    ]
    docs = with_extra_columns(
        frame(DOCUMENT_SCHEMA, rows), "row", "content", "fingerprint"
    )
    assert_rows_equal(
        exact_duplicates(docs).drop("text_sha256"),
        [(1, 1, 2, True), (None, None, 2, True)] * 2
        + [(None, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(1, "a"), (2, "b"), (None, "c"), (3, "d")]
    )


def test_counts_skewed_duplicate_group_across_partitions(spark, as_if_large):
    ids_df = spark.range(30_000, numPartitions=6)
    docs = ids_df.selectExpr("id AS doc_id", "string(id * (id % 3)) AS text")
    hot_key_counts = (
        exact_duplicates(docs)
        .filter("keep_id = 0")
        .groupBy("group_size", "kept")
        .count()
    )
    assert_rows_equal(hot_key_counts, [(10_000, True, 1), (10_000, False, 9999)])


def test_empty_input_returns_no_rows():
    assert collect_rows(drop_exact_duplicates(documents([]))) == []
