"""Find similar documents within tiles, which are candidate groups small enough for one task.

Sketches are compared first, so a text is only shuffled to tiles where it has a candidate match.
Each tile then emits one edge per linked member instead of every matching pair.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    to_byte_buffers,
    list_parent_indices,
    run_start_mask,
    rebatch_by_key,
)
from tillroll.llm.set_sketch import REGISTER, JointEstimate
from tillroll.llm.text import shingle_sets

# Prune a pair when the likelihood ratio of the threshold to the best estimate is below this value.
MAX_MISS_PROBABILITY = 1e-8

_SHINGLES_PER_PRODUCT = 2048


def link_tiles(
    tiles: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Return spanning edges ``(leader, set_id, root)`` for the similarity graph of each tile.

    ``tiles`` has columns ``(tile, leader, set_id)``. Members in the same connected component as the
    tile's leader have the leader as their root.
    """
    candidates = _apply_per_tile(
        tiles.join(sketches, "set_id"),
        lambda tile: _filter_candidate_members(tile, threshold),
        "tile bigint, leader bigint, set_id bigint",
    )
    return _apply_per_tile(
        candidates.join(texts, "set_id"),
        lambda tile: _spanning_edges(tile, shingle_words, threshold),
        "leader bigint, set_id bigint, root bigint",
    )


def _apply_per_tile(
    members: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile, with the leader's row sorted first.

    Most tiles are tiny, so they are transferred in shared Arrow batches.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, rebatch_by_key(batches, "tile"))

    is_non_leader = F.col("set_id") != F.col("leader")
    ordered = members.repartition("tile").sortWithinPartitions(
        "tile", is_non_leader, "set_id"
    )
    return ordered.mapInArrow(apply, schema)


def _filter_candidate_members(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    sketches = (
        to_byte_buffers(tile["registers"])[0].view(REGISTER).reshape(tile.num_rows, -1)
    )
    sizes = tile["n_shingles"].to_numpy()
    has_match = np.zeros(tile.num_rows, bool)
    for row in range(tile.num_rows):
        if not has_match[row]:
            estimate = JointEstimate(sketches[row], sizes[row], sketches, sizes)
            matches = estimate.may_reach(threshold, MAX_MISS_PROBABILITY)
            matches[row] = False
            matches[row] = matches.any()
            has_match |= matches
    return tile.select(["tile", "leader", "set_id"]).filter(has_match)


def _spanning_edges(
    tile: pa.RecordBatch, shingle_words: int, threshold: float
) -> pa.RecordBatch:
    shingles, offsets = shingle_sets(tile["text"], shingle_words)
    sizes = np.diff(offsets)
    overlap = _intersection_sizes(shingles, offsets)
    ratio = Fraction(threshold).limit_denominator()
    is_similar = (
        overlap * ratio.denominator
        >= (sizes[:, None] + sizes - overlap) * ratio.numerator
    )
    roots = _component_roots(is_similar & (overlap > 0))
    edges = tile.select(["leader", "set_id"]).append_column(
        "root", tile["set_id"].take(roots)
    )
    return edges.filter(roots != np.arange(len(roots)))


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using an incidence matrix."""
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = list_parent_indices(offsets)[order[is_shared]]
    cols = np.cumsum(is_first[is_shared]) - 1

    num_sets = len(offsets) - 1
    overlap = np.zeros((num_sets, num_sets), np.int64)
    boundaries = np.flatnonzero(run_start_mask(cols // _SHINGLES_PER_PRODUCT))[1:]
    for block_rows, block_cols in zip(
        np.split(rows, boundaries), np.split(cols, boundaries)
    ):
        local_cols = block_cols % _SHINGLES_PER_PRODUCT
        incidence = np.zeros((num_sets, local_cols.max(initial=0) + 1), np.float32)
        incidence[block_rows, local_cols] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given symmetric ``adjacency``."""
    roots = np.arange(len(adjacency))
    while True:
        min_neighbor_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        new_roots = np.minimum(min_neighbor_roots, roots)
        if (new_roots == roots).all():
            return roots
        roots = new_roots[new_roots]
