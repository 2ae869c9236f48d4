"""Tests for per-section token counts against offsets from the ``tokenizers`` library."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.frames import frame
from tests.llm.corpus import DOCUMENT_SCHEMA, with_extra_columns
from tillroll.llm.queries import line_token_counts
from tillroll.llm.token_counts import count_field_tokens, count_section_tokens
from tillroll.llm.vocabularies import resolve_vocabulary_path

SECTIONED_SCHEMA = (
    f"{DOCUMENT_SCHEMA}, parts array<struct<name: string, start: int, end: int>>"
)


@pytest.fixture(scope="module")
def spans_of():
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text, add_special_tokens=False).offsets


def test_line_token_counts_sum_to_document_total(spark, data_dir, spans_of):
    counts_df = (
        line_token_counts(spark, data_dir)
        .groupBy("doc_id", "document_tokens")
        .sum("n_tokens")
    )
    texts = fetch_sql_rows("SELECT doc_id, text FROM documents", data_dir)
    assert_rows_equal(
        counts_df, [(doc_id, *[len(spans_of(text))] * 2) for doc_id, text in texts]
    )


@pytest.mark.parametrize(("rule", "halves"), [("first", 0), ("middle", 1), ("last", 2)])
def test_assigns_tokens_to_arbitrary_sections_by_rule(spans_of, rule, halves):
    rng, rows, expected = random.Random(1), [], []
    snippets = [" understanding", "\n\n", "é", "🪁", "漢", "<|endoftext|>"]
    for doc_id in range(60):
        text = "".join(rng.choices(snippets, k=9))
        sections = [
            (str(n), *sorted(rng.sample(range(len(text) + 1), 2))) for n in range(5)
        ]
        rows.append((doc_id, text, sections))
        for name, start, end in sections:
            spans = [(a, b) for a, b in spans_of(text) if a < end and b > start]
            n_tokens = sum(
                start <= a + (b - 1 - a) * halves // 2 < end for a, b in spans
            )
            expected.append(
                (doc_id, name, n_tokens, sum(a < start or b > end for a, b in spans))
            )
    counts_df = count_section_tokens(
        frame(SECTIONED_SCHEMA, rows), F.col("parts"), rule
    )
    assert_rows_equal(
        counts_df.select("doc_id", "name", "n_tokens", "crossing_tokens"), expected
    )


def test_token_spanning_two_fields_is_counted_once():
    rows = [(1, "under", "stand"), (2, None, "a"), (3, "hel", "lo")]
    docs_df = frame("doc_id long, title string, text string", rows)
    counts_df = count_field_tokens(
        docs_df, ["title", "text"], separator="", rule="last"
    )
    assert_rows_equal(
        counts_df.groupBy("doc_id")
        .pivot("name", ["title", "text"])
        .sum("n_tokens", "crossing_tokens"),
        [(1, 1, 0, 1, 0), (2, 0, 0, 1, 0), (3, 0, 1, 1, 1)],
    )


def test_null_and_invalid_section_bounds_are_clamped():
    sections = [("all", None, None), ("beyond", 2, 99), ("backwards", 2, -1), None]
    docs_df = frame(
        SECTIONED_SCHEMA, [(1, "a b", sections), (2, "a b", []), (3, None, None)]
    )
    assert_rows_equal(
        count_section_tokens(docs_df, F.col("parts")),
        [
            (1, 0, "all", 0, 3, 2, 0, 2),
            (1, 1, "beyond", 2, 3, 0, 1, 2),
            (1, 2, "backwards", 2, 2, 0, 0, 2),
            (1, 3, None, 0, 3, 2, 0, 2),
            (2, 0, None, 0, 0, 0, 0, 2),
            (3, 0, None, 0, 0, 0, 0, 0),
        ],
    )


def test_counts_tokens_per_line_for_edge_case_rows_and_long_texts():
    rows = [(None, "a\nb"), (1, None), (2, ""), (2, ""), (3, " " * 1_200_000 + "x")]
    docs_df = with_extra_columns(frame(DOCUMENT_SCHEMA, rows), "sections", "n_tokens")
    assert_rows_equal(
        count_section_tokens(docs_df).select("doc_id", "section", "end", "n_tokens"),
        [(None, 0, 2, 2), (None, 1, 3, 1), (1, 0, 0, 0), (3, 0, 1_200_001, 1_200_000)]
        + [(2, 0, 0, 0)] * 2,
    )
