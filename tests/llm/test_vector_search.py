"""Tests for single M-tree and multi-tree index search against a brute-force baseline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_values
from tests.frames import INF, NAN, single_column_df, frame
from tests.llm.corpus import with_extra_columns
from tillroll.llm.m_tree import LEAF_ENTRIES, MTree, build_tree
from tillroll.llm.vector_search import build_index, quantize_embedding, search_index
from tillroll.runtime.checkpoints import checkpoint

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def measure_scored_fraction(vectors, k=10):
    query_ids = np.arange(0, len(vectors), 100)
    tree = MTree(build_tree(vectors), vectors, np.arange(len(vectors)))
    result = tree.search(vectors[query_ids], query_ids, k)
    expected = [row[2:] for row in brute_force_top_k(vectors, query_ids, k)]
    assert list(zip(result.ids.ravel(), result.scores.ravel())) == expected
    return result.computed / (len(query_ids) * len(vectors))


@pytest.mark.parametrize(
    ("width", "spread"), [(2, 3), (3, 1000), (64, 200), (3, 10**9)]
)
def test_tree_search_is_exact_with_ties_high_dimensions_or_large_components(
    width, spread
):
    measure_scored_fraction(
        np.random.default_rng(1).integers(-spread, spread, (4000, width))
    )


def test_search_prunes_most_dot_products_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 32))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids[rng.integers(40, size=10_000)] + rng.normal(
        scale=10, size=(10_000, 32)
    )
    assert measure_scored_fraction(vectors.astype(np.int64)) < 0.15


def test_duplicate_vectors_do_not_exceed_page_capacity():
    vectors = np.ones((3000, 4), np.int64)
    assert np.bincount(build_tree(vectors).page).max() <= LEAF_ENTRIES
    measure_scored_fraction(vectors)


def test_batched_search_of_saved_index_matches_brute_force(spark, as_if_large, output):
    vectors = np.random.default_rng(1).integers(-4, 5, (3000, 6))
    vectors[::3] = vectors[0]
    vectors_df = frame(SCHEMA, enumerate(vectors.tolist()))
    build_index(vectors_df, components_per_tree=1500).write.parquet(output)
    result_df = search_index(
        spark.read.parquet(output), vectors_df.filter("vec_id % 20 = 0"), 7, 300
    )
    assert_rows_equal(result_df, brute_force_top_k(vectors, range(0, 3000, 20), 7))


def test_quantization_floors_components_and_nulls_unrepresentable_values():
    invalid_values = [NAN, INF, -INF, 1e30, None]
    embeddings_df = single_column_df(
        "array<float>", [[0.5, -0.0001, 0.9999], invalid_values, None]
    )
    assert collect_values(embeddings_df, quantize_embedding(F.col("x"))) == [
        [512, -1, 1023],
        [None] * 5,
        None,
    ]


def test_excludes_invalid_vectors_and_pads_short_vectors():
    valid_rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [3]),
        (1, [3]),
        (2, []),
        (3, [-1, 1, 9]),
    ]
    invalid_rows = [(4, None), (5, [9, None]), (None, [9, 9]), (6, [2**40, 0])]
    vectors_df = with_extra_columns(
        frame(SCHEMA, valid_rows + invalid_rows), "tree", "block", "score"
    )
    result_df = search_index(
        checkpoint(build_index(vectors_df)),
        vectors_df.filter("vec_id IN (0, 4, 5, 6)"),
        10,
    )
    assert_rows_equal(
        result_df, [(0, 1, 1, 3), (0, 2, 1, 3), (0, 3, 3, 1), (0, 4, 2, 0)]
    )
