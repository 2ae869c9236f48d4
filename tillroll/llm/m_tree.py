"""A bulk-loaded M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search.

Vectors are augmented with one coordinate that equalizes their norms, and queries use zero for that
coordinate. A smaller distance to the query then means a larger inner product. Each entry stores its
distance to its page's routing vector and the covering radius of its subtree. The search uses these
with the triangle inequality to prune entries before computing their distance to the query.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets

LEAF_ENTRIES = 96
INNER_ENTRIES = 16
NO_CHILD = -1
NO_SCORE = np.iinfo(np.int64).min

# To allow for rounding error, prune only when a bound exceeds the search radius by this fraction
# of the norms involved.
_TOLERANCE = 1e-6


class TreeEntries(NamedTuple):
    """Tree entries in page order, root first. ``row`` is the index of the entry's vector."""

    page: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray
    row: np.ndarray


class SearchResult(NamedTuple):
    """Top-k results per query, padded with ``NO_SCORE``, and the number of products computed."""

    scores: np.ndarray
    ids: np.ndarray
    computed: int


def build_tree(vectors: np.ndarray) -> TreeEntries:
    """Bulk-load a tree top-down from one or more integer vectors. Duplicates are allowed."""
    squared_norms = _squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages = [(None, np.arange(len(points)))]
    page_entries = []
    for page, (router, rows) in enumerate(pages):
        children = np.full(len(rows), NO_CHILD)
        radii = np.zeros(len(rows))
        if len(rows) > LEAF_ENTRIES:
            clusters = _split_into_clusters(points, rows)
            rows = np.array(
                [c[_distances(points[c], points[c].mean(0)).argmin()] for c in clusters]
            )
            radii = np.array(
                [_distances(points[c], points[r]).max() for r, c in zip(rows, clusters)]
            )
            children = len(pages) + np.arange(len(clusters))
            pages.extend(zip(rows, clusters))
        parent_dists = (
            np.zeros(len(rows))
            if router is None
            else _distances(points[rows], points[router])
        )
        page_entries.append(
            (np.full(len(rows), page), children, radii, parent_dists, rows)
        )
    return TreeEntries(*map(np.concatenate, zip(*page_entries)))


class MTree:
    """A search index over ``entries`` whose rows refer to integer ``vectors`` and their ``ids``."""

    def __init__(self, entries: TreeEntries, vectors: np.ndarray, ids: np.ndarray):
        self._entries = entries
        self._vectors = vectors
        self._ids = ids
        self._page_starts = lengths_to_offsets(np.bincount(entries.page))
        self._squared_length = _squared_norms(vectors).max()

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, k: int
    ) -> SearchResult:
        """Return the top ``k`` inner products per query, excluding vectors with the query's id.

        Ties go to the smaller id. Queries traverse the tree best-first as a batch: the page nearest
        to any query is visited next, and evaluated for the queries whose results it could improve.
        """
        entries = self._entries
        scores = np.full((len(queries), k), NO_SCORE)
        ids = np.zeros_like(scores)
        # Squared distance equals this sum minus twice the inner product.
        sq_norm_sums = _squared_norms(queries) + self._squared_length
        search_radii = np.full(len(queries), np.inf)
        # Floating-point products are much faster, and are exact for values below 2**53.
        dtype = np.float64 if sq_norm_sums.max(initial=0) < 2.0**53 else np.int64

        def to_distances(query_idx: np.ndarray, products: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.maximum(sq_norm_sums[query_idx, None] - 2.0 * products, 0)
            )

        num_products = 0
        page_heap = [(0.0, 0, np.arange(len(queries)), np.zeros(len(queries)), 0.0)]
        while page_heap:
            _, page, query_idx, router_dists, radius = heapq.heappop(page_heap)
            in_range = router_dists - radius <= search_radii[query_idx]
            query_idx, router_dists = query_idx[in_range], router_dists[in_range]
            entry_idx = np.arange(*self._page_starts[page : page + 2])
            lower_bounds = np.abs(
                router_dists[:, None] - entries.parent_distance[entry_idx]
            )
            is_candidate = (
                lower_bounds - entries.radius[entry_idx]
                <= search_radii[query_idx, None]
            )
            query_idx, entry_idx = (
                query_idx[is_candidate.any(axis=1)],
                entry_idx[is_candidate.any(axis=0)],
            )
            if not len(query_idx):
                continue
            rows = entries.row[entry_idx]
            products = (
                queries[query_idx].astype(dtype) @ self._vectors[rows].astype(dtype).T
            )
            num_products += products.size
            if entries.child[entry_idx[0]] != NO_CHILD:
                for visit in self._visits(
                    entry_idx,
                    query_idx,
                    to_distances(query_idx, products),
                    search_radii,
                ):
                    heapq.heappush(page_heap, visit)
                continue
            is_other_id = self._ids[rows] != query_ids[query_idx, None]
            new_scores = np.where(is_other_id, products.astype(np.int64), NO_SCORE)
            query_idx = _merge_top_k(
                scores, ids, query_idx, new_scores, self._ids[rows]
            )
            full_idx = query_idx[scores[query_idx, -1] != NO_SCORE]
            search_radii[full_idx] = to_distances(full_idx, scores[full_idx, -1:])[
                :, 0
            ] + _TOLERANCE * np.sqrt(sq_norm_sums[full_idx])
        return SearchResult(scores, ids, num_products)

    def _visits(
        self,
        entry_idx: np.ndarray,
        query_idx: np.ndarray,
        distances: np.ndarray,
        search_radii: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield each child page to visit, with the queries whose search radius overlaps it."""
        for entry, router_dists in zip(entry_idx, distances.T):
            radius = self._entries.radius[entry]
            if (in_range := router_dists - radius <= search_radii[query_idx]).any():
                lower_bound = router_dists[in_range].min() - radius
                yield lower_bound, self._entries.child[entry], query_idx[
                    in_range
                ], router_dists[in_range], radius


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> np.ndarray:
    """Merge ``new_scores`` into the top-k lists in place and return the affected query indices."""
    can_improve = new_scores.max(axis=1) >= scores[query_idx, -1]
    query_idx = query_idx[can_improve]
    new_scores = new_scores[can_improve]
    all_scores = np.hstack([scores[query_idx], new_scores])
    all_ids = np.hstack([ids[query_idx], np.broadcast_to(new_ids, new_scores.shape)])
    top_k_idx = np.lexsort((all_ids, ~all_scores))[:, : scores.shape[1]]
    scores[query_idx] = np.take_along_axis(all_scores, top_k_idx, axis=1)
    ids[query_idx] = np.take_along_axis(all_ids, top_k_idx, axis=1)
    return query_idx


def _split_into_clusters(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Partition a page's rows by repeatedly splitting the largest cluster on two distant pivots."""
    clusters = [rows]
    while len(clusters) < INNER_ENTRIES and len(clusters[-1]) > LEAF_ENTRIES:
        cluster = clusters.pop()
        members = points[cluster]
        pivot_dists = _distances(
            members, members[_distances(members, members[0]).argmax()]
        )
        margins = pivot_dists - _distances(members, members[pivot_dists.argmax()])
        # Give each side at least a quarter of the rows so the tree stays shallow on skewed data.
        split_idx = np.clip(
            np.count_nonzero(margins < 0), len(cluster) // 4, len(cluster) * 3 // 4
        )
        clusters += np.split(cluster[np.argsort(margins, kind="stable")], [split_idx])
        clusters.sort(key=len)
    return clusters


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(points - point))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
