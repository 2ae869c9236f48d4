"""Exact maximum inner product search over integer vectors, using a forest of M-trees.

Vectors are partitioned into trees and queries into blocks, both of bounded size. Each (tree, block)
pair is searched independently, and the per-tree results are merged.

A row is ignored if its id, its vector or any component is null, or if its norm is so large that an
inner product could overflow 64 bits. Vectors with fewer dimensions are zero-padded. Duplicate rows
remain separate candidates; queries are deduplicated by id, keeping the lexicographically smallest
vector.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import lengths_to_offsets, list_parent_indices, list_positions
from tillroll.llm.m_tree import NO_SCORE, TreeEntries, MTree, build_tree
from tillroll.runtime.checkpoints import measure, materialize
from tillroll.runtime.session import get_shuffle_partitions

# Approximate maximum number of vector components per tree or query block.
COMPONENTS_PER_TASK = 4_000_000

_QUERIES_PER_TRAVERSAL = 1024
_ENTRY_SCHEMA = "page bigint, child bigint, radius double, parent_distance double"


def quantize_embedding(embedding: Column, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if that does not fit a bigint."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize)


def build_index(
    vectors: DataFrame, components_per_tree: int = COMPONENTS_PER_TASK
) -> DataFrame:
    """Index ``vectors(vec_id, vector)`` as a table of M-tree entries that can be saved."""
    # Hashing the row id spreads even duplicate rows across trees; the checkpoint keeps ids stable.
    with_row_ids = _filter_valid_vectors(vectors).withColumn(
        "turn", F.monotonically_increasing_id()
    )
    valid_vectors = materialize(with_row_ids, width=F.max(F.size("vector")))
    min_trees = _partition_count(
        valid_vectors.rows, valid_vectors.metrics["width"], components_per_tree
    )
    num_trees = max(min_trees, get_shuffle_partitions(vectors.sparkSession))

    def build_entries(group: pa.Table) -> pa.Table:
        columns = build_tree(_to_matrix(group["vector"]))._asdict()
        entry_rows = group.take(columns.pop("row"))
        return pa.table(
            dict(zip(entry_rows.column_names, entry_rows.columns)) | columns
        )

    tree_id = F.pmod(F.xxhash64("turn"), F.lit(num_trees)).alias("tree")
    schema = f"tree bigint, vec_id bigint, vector array<bigint>, {_ENTRY_SCHEMA}"
    return (
        valid_vectors.frame.select(tree_id, "vec_id", "vector")
        .groupBy("tree")
        .applyInArrow(build_entries, schema)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    components_per_block: int = COMPONENTS_PER_TASK,
) -> DataFrame:
    """Return up to ``k`` top matches from a saved index for each of ``queries(vec_id, vector)``.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the
    smaller id, and vectors with the same id as the query are excluded.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    max_tree_id = measure(index.select("tree"), last=F.max("tree")).metrics["last"] or 0
    deduplicated = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    valid_queries = materialize(deduplicated, width=F.max(F.size("vector")))
    num_blocks = _partition_count(
        valid_queries.rows, valid_queries.metrics["width"], components_per_block
    )

    def explode_ids(max_id: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max_id).cast("bigint")))

    def search(entries: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tree(entries, block, k)

    block_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).alias("block")
    replicated_queries = valid_queries.frame.select(
        "*", block_id, explode_ids(max_tree_id).alias("tree")
    )
    candidates = (
        index.withColumn("block", explode_ids(num_blocks - 1))
        .groupBy("tree", "block")
        .cogroup(replicated_queries.groupBy("tree", "block"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed.filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**62))


def _partition_count(
    num_rows: int, width: int | None, components_per_partition: int
) -> int:
    return max(math.ceil(num_rows * (width or 1) / components_per_partition), 1)


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack the vectors into a zero-padded matrix with at least ``min_width`` columns."""
    lists = vectors.combine_chunks()
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    matrix = np.zeros((len(lists), np.diff(offsets).max(initial=min_width)), np.int64)
    matrix[list_parent_indices(offsets), list_positions(offsets)] = (
        lists.flatten().to_numpy()
    )
    return matrix


def _search_tree(entries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    results = [(np.zeros(0, np.int64),) * 3]
    if entries.num_rows and block.num_rows:
        entries = entries.sort_by("page")
        vectors = _to_matrix(entries["vector"])
        ids = entries["vec_id"].to_numpy()
        entry_columns = [entries[name].to_numpy() for name in TreeEntries._fields[:-1]]
        tree = MTree(TreeEntries(*entry_columns, row=np.arange(len(ids))), vectors, ids)
        # Dimensions beyond those of the tree's vectors contribute nothing to the inner product.
        queries = _to_matrix(block["vector"], vectors.shape[1])[:, : vectors.shape[1]]
        query_ids = block["vec_id"].to_numpy()
        for start in range(0, len(queries), _QUERIES_PER_TRAVERSAL):
            batch = slice(start, start + _QUERIES_PER_TRAVERSAL)
            matches = tree.search(queries[batch], query_ids[batch], k)
            has_score = matches.scores != NO_SCORE
            matched_query_ids = np.repeat(query_ids[batch], has_score.sum(axis=1))
            results.append(
                (matched_query_ids, matches.ids[has_score], matches.scores[has_score])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
