"""Tests for the line-labelling CRF and quality scoring, using synthetic prose and junk text."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, fetch_sql_rows, collect_values
from tests.frames import frame
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    random_words,
    with_extra_columns,
)
from tillroll.llm.chain_crf import ChainCrf, fit_chain_crf
from tillroll.llm.quality import drop_low_quality, train_quality_model
from tillroll.llm.queries import quality_scores

LABEL_SCHEMA = "doc_id bigint, quality int"


def prose(draw, words=30):
    return " ".join(random_words(draw, words)).capitalize() + ".\n"


def junk(draw, words=30):
    return "!! ".join(random_words(draw, words)).upper() + "\n"


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    generators = [junk, prose] * 40
    docs_df = documents(
        "".join(gen(rng, rng.randint(3, 90)) for _ in range(4)) for gen in generators
    )
    return docs_df, frame(
        LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(len(generators))]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(13, 3))
    offsets = np.array([0, 1, 8, 13])
    expected = []
    for start, stop in pairwise(offsets):
        labellings = np.array(list(product([0, 1], repeat=stop - start)))
        transition_scores = crf.transitions[labellings[:, :-1], labellings[:, 1:]].sum(
            axis=1
        )
        weights = np.exp(
            labellings @ features[start:stop] @ crf.weights + transition_scores
        )
        expected += list(weights @ labellings / weights.sum())
    assert crf.marginals(features, offsets) == pytest.approx(expected)


def test_fitted_crf_outperforms_per_item_threshold_on_noisy_sequence():
    rng = np.random.default_rng(1)
    labels = np.cumsum(rng.random(4000) < 0.03) % 2
    features = (2 * labels - 1 + rng.normal(scale=1.5, size=4000))[:, None]
    offsets = np.array([0, 2000])
    crf = fit_chain_crf(features[:2000], labels[:2000], offsets, penalty=0.1)
    marginals = crf.marginals(features[2000:], offsets)
    assert np.mean((features[:, 0] > 0) == labels) < 0.8
    assert np.mean((marginals > 0.5) == labels[2000:]) > 0.9


def test_held_out_predictions_meet_per_class_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = quality_scores(spark, data_dir).toPandas().set_index("doc_id")
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.index
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    for label, min_recall in [(0, 0.9), (1, 0.99)]:
        doc_ids = [
            n
            for (n,) in fetch_sql_rows(
                f"SELECT doc_id FROM labels WHERE quality = {label}", data_dir
            )
        ]
        assert (
            np.mean(scores.loc[doc_ids].query("held_out").predicted == label)
            >= min_recall
        )


def test_score_is_length_weighted_mean_of_line_probabilities(model):
    rng = random.Random(2)
    lines = [
        prose(rng, 80),
        prose(rng, 80),
        prose(rng, 80),
        junk(rng),
        junk(rng),
        junk(rng),
    ]
    docs_df = documents(["".join(lines)])
    text_col = F.col("text")
    [line_probs] = collect_values(docs_df, model.label_lines(text_col))
    assert [prob > 0.5 for prob in line_probs] == [True] * 3 + [False] * 3
    lengths = [len(line.encode()) for line in lines]
    assert collect_values(docs_df, model.score(text_col)) == [
        pytest.approx(np.average(line_probs, weights=lengths))
    ]


def test_training_sample_is_bounded_and_ignores_partitioning_duplicates_and_invalid_labels(
    examples,
):
    docs_df, labels_df = examples
    invalid_df = frame(LABEL_SCHEMA, [(None, 1), (0, None), (1, 7), (999, 0)])
    baseline_crf = train_quality_model(docs_df, labels_df, max_documents=20).crf
    shuffled_df = with_extra_columns(
        docs_df.union(docs_df).repartition(5), "quality", "lines"
    )
    noisy_crf = train_quality_model(
        shuffled_df, labels_df.union(labels_df).union(invalid_df), max_documents=20
    ).crf
    line_capped_crf = train_quality_model(docs_df, labels_df, max_lines=80).crf
    assert (
        baseline_crf.weights.tolist()
        == noisy_crf.weights.tolist()
        == line_capped_crf.weights.tolist()
    )


def test_oversized_documents_do_not_affect_training_sample(examples, model):
    docs_df, labels_df = examples
    oversized_ids = range(100, 120)
    docs_df = docs_df.union(
        frame(DOCUMENT_SCHEMA, [(doc_id, "a line\n" * 900) for doc_id in oversized_ids])
    )
    labels_df = labels_df.union(
        frame(LABEL_SCHEMA, [(doc_id, 1) for doc_id in oversized_ids])
    )
    fitted = train_quality_model(docs_df, labels_df, max_lines=1000)
    assert fitted.crf.weights.tolist() == model.crf.weights.tolist()


def test_edge_case_texts_are_scored_and_filter_preserves_schema(model):
    texts = [None, "", "\n" * 200_000, "x" * 2_000_000]
    scores = collect_values(documents(texts), model.score(F.col("text")))
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)

    rng = random.Random(3)
    prose_rows = [(None, prose(rng))] * 2
    docs_df = with_extra_columns(
        frame(DOCUMENT_SCHEMA, [*prose_rows, (1, junk(rng))]), "score"
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text"), prose_rows)


def test_score_is_one_half_without_training_labels():
    docs_df = documents(["anything\nat all"])
    untrained = train_quality_model(docs_df, frame(LABEL_SCHEMA, []))
    assert collect_values(docs_df, untrained.score(F.col("text"))) == [
        pytest.approx(0.5)
    ]
