"""Tests for Stupid Backoff scoring against a pure-Python reference implementation."""

import math
import random
from collections import Counter

import pytest

from tests.compare import assert_rows_equal
from tests.frames import frame
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, with_extra_columns, words_of
from tillroll.llm.language_model import backoff_scores


def reference_log_score(text, corpus, order):
    counts = Counter()
    for words in map(words_of, corpus):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*[words[offset:] for offset in range(n)]))

    def score(ngram):
        if len(ngram) == 1:
            return max(counts[ngram], 0.4) / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = words_of(text)
    ngrams = [
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    ]
    return math.fsum(math.log10(score(ngram)) for ngram in ngrams)


def random_texts(seed, count):
    rng = random.Random(seed)
    words = ["the"] * 20 + ["The", "é", "É", *map(str, range(40))]
    return [
        " ".join(rng.choices(words, k=rng.choice([0, 1, 2, 9, 200])))
        for _ in range(count)
    ]


def test_applies_backoff_factor_at_each_backoff_step():
    actual = backoff_scores(documents(["a b d x"]), documents(["a b c", "b d"]))
    score = 1 / 5 * 1 * (0.4 * 1 / 2) * (0.4 * 0.4 * 0.4 / 5)
    assert_rows_equal(actual, [(0, 4, math.log10(score), 1, 0, score**-0.25)])


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 900), (3, 900), (3, 10**6), (5, 900)]
)
def test_leave_one_out_scores_match_reference(as_if_large, order, block_bytes):
    texts = random_texts(1, 60)
    actual = backoff_scores(documents(texts), order=order, block_bytes=block_bytes)
    expected = [
        reference_log_score(texts[n], texts[:n] + texts[n + 1 :], order)
        for n in range(len(texts))
    ]
    assert_rows_equal(actual.select("doc_id", "log10_score"), enumerate(expected))


@pytest.mark.parametrize("corpus", [random_texts(2, 40), []])
def test_separate_corpus_counts_exclude_scored_documents(corpus):
    texts = random_texts(1, 20)
    actual = backoff_scores(documents(texts), documents(corpus), block_bytes=900)
    expected = [reference_log_score(text, corpus, 3) for text in texts]
    assert_rows_equal(actual.select("doc_id", "log10_score"), enumerate(expected))


def test_scores_edge_case_rows_and_very_long_texts():
    long_text = "x " * 1_000_000
    rows = [(1, None), (2, " \n"), (None, long_text), (None, long_text)]
    docs = with_extra_columns(
        frame(DOCUMENT_SCHEMA, rows), "block", "words", "perplexity"
    )
    log_score = math.log10(999_999 / 10**6) + 999_998 * math.log10(999_998 / 999_999)
    assert_rows_equal(
        backoff_scores(docs, block_bytes=1000),
        [(1, 0, 0.0, 0, 0, None), (2, 0, 0.0, 0, 0, None)]
        + [(None, 10**6, log_score, 0, 999_998, 10 ** (-log_score / 10**6))] * 2,
    )
