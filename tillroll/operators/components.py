"""Connected components by iterative graph contraction.

Each task merges the nodes connected by its local edges into the node with the lowest random
priority. Edges are then relabelled with the merged nodes, and the remaining edges feed the next
iteration. Random priorities shrink any graph by a constant factor per iteration, so a path of n
edges takes about log n iterations (Boegeholz, Brand and Todor, "In-database connected component
analysis", 2020). No task ever needs all the edges of one node or component.

The first iteration keeps the input partitioning, since adjacent edges tend to be produced
together. Later iterations coalesce to about one chunk per task, so a growing share of the edges
is co-located as the graph shrinks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.runtime.checkpoints import MeasuredFrame, checkpoint, materialize

# Number of edges a task contracts at a time, which bounds its memory usage.
EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> MeasuredFrame:
    """Map each ``node`` linked by ``edges(a, b)`` to the ``root`` of its connected component."""
    root_mappings = []
    active_edges = checkpoint(edges.select("a", "b").filter(F.col("a") != F.col("b")))
    while True:
        roots = materialize(
            _contract_edges(active_edges, len(root_mappings), edges_per_chunk)
        )
        root_mappings.append(roots)
        remaining = _materialize_edges(
            _map_nodes_to_roots(
                _map_nodes_to_roots(active_edges, "a", roots), "b", roots, active_edges
            )
        )
        if not remaining.rows:
            break
        active_edges = remaining.frame.coalesce(
            math.ceil(remaining.rows / edges_per_chunk)
        )

    final_roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        final_roots = materialize(
            _map_nodes_to_roots(mapping.frame, "root", final_roots)
        )
    return final_roots


def _map_nodes_to_roots(
    df: DataFrame,
    column: str,
    roots: MeasuredFrame,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, leaving unmapped nodes unchanged."""
    lookup = roots.select(**{column: "node", "_root": "root"})
    joined = join_lookup(df, lookup, [column], "left", key_source=key_source)
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def _materialize_edges(edges: DataFrame) -> MeasuredFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(normalized.filter(F.col("a") != F.col("b")).distinct())


def _contract_edges(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, buffered_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= edges_per_chunk:
                yield _find_chunk_roots(pa.concat_batches(chunk))
                chunk, buffered_rows = [], 0
        if buffered_rows:
            yield _find_chunk_roots(pa.concat_batches(chunk))

    priorities = [
        F.xxhash64(F.lit(seed), name).alias(f"{name}_priority") for name in ("a", "b")
    ]
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.select("a", "b", *priorities)
        .mapInArrow(
            contract_partition, f"node {node_type}, root {node_type}, priority bigint"
        )
        .groupBy("node")
        .agg(F.min(F.struct("priority", "root"))["root"].alias("root"))
    )


def _find_chunk_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-priority node reachable from it within the chunk."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate([edges["a_priority"], edges["b_priority"]])

    by_priority = np.argsort(priority)
    a, b = np.split(np.argsort(by_priority)[codes], 2)
    parent = np.arange(len(priority))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]

    roots = by_priority[parent]
    nodes = endpoints.dictionary
    return pa.record_batch(
        {
            "node": nodes.take(by_priority),
            "root": nodes.take(roots),
            "priority": priority[roots],
        }
    )
