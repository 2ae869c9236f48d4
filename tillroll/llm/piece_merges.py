"""Determine which pieces can be adjacent in a byte-pair encoding (BPE).

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of that pair's text (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization
DFA", 2024). Valid encodings are therefore recognized by a finite-state acceptor whose state is the
last piece. It has about a billion arcs, so they are computed lazily as the input requires.
"""

from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets

_NO_MERGE_RANK = np.iinfo(np.int32).max

# Number of slots in the arc cache. A prime size distributes arcs evenly.
_ARC_CACHE_SIZE = 1_048_573


class MergeAcceptor:
    """Accepts the sequences of ``symbols`` that BPE merges by descending ``scores`` can produce."""

    def __init__(
        self, symbols: Mapping[str, int], scores: Mapping[str, float], size: int
    ):
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted({*scores.values()})[::-1])
        }
        ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        self._size = size

        # Merge each symbol's text in isolation. Each stage is (next rank, first part, last part).
        stages = [[(_NO_MERGE_RANK, symbol, symbol)] for symbol in range(size)]
        for text, symbol in symbols.items():
            stages[symbol] = [
                (rank, symbols[a], symbols[b])
                for rank, a, b in _iter_merge_steps(text, ranks)
            ]
        self._first_stage = lengths_to_offsets(
            [len(symbol_stages) for symbol_stages in stages]
        )
        flat_stages = np.array(
            [stage for symbol_stages in stages for stage in symbol_stages], np.int32
        )
        self._due, self._head, self._tail = flat_stages.T.copy()
        self._attainable = self._head[self._first_stage[1:] - 1] == np.arange(size)

        merges = sorted(
            (symbols[piece[:pos]] * size + symbols[piece[pos:]], rank)
            for piece, rank in ranks.items()
            for pos in range(1, len(piece))
            if piece[:pos] in symbols and piece[pos:] in symbols
        )
        self._joinable, self._join_ranks = np.array(
            [*merges, (size * size, _NO_MERGE_RANK)]
        ).T.copy()

    def weights(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each arc's tropical semiring weight: zero if the arc exists, else infinity."""
        arcs = states.astype(np.int64) * self._size + symbols
        slots = arcs % _ARC_CACHE_SIZE
        cache_entries = self._remembered[slots]
        if len(misses := np.flatnonzero(cache_entries >> 1 != arcs)):
            unique_arcs, inverse = np.unique(arcs[misses], return_inverse=True)
            exists = self._stay_apart(*np.divmod(unique_arcs, self._size))
            cache_entries[misses] = (unique_arcs << 1 | exists)[inverse]
            self._remembered[slots[misses]] = cache_entries[misses]
        return np.where(cache_entries & 1, 0.0, np.inf)

    @cached_property
    def _remembered(self) -> np.ndarray:
        """A direct-mapped cache of recent arcs, each stored as ``arc << 1 | exists``."""
        return np.full(_ARC_CACHE_SIZE, -1)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both sides' merges in order and check that no cross-boundary merge comes first."""
        is_valid = self._attainable[right]
        pair_idx, left_stage, right_stage = (
            np.arange(len(left)),
            *self._first_stage[[left, right]],
        )
        while len(pair_idx):
            boundary_keys = (
                self._tail[left_stage].astype(np.int64) * self._size
                + self._head[right_stage]
            )
            merge_idx = np.searchsorted(self._joinable, boundary_keys)
            boundary_rank = np.where(
                self._joinable[merge_idx] == boundary_keys,
                self._join_ranks[merge_idx],
                _NO_MERGE_RANK,
            )
            left_rank = self._due[left_stage]
            right_rank = self._due[right_stage]
            # When ranks tie, the leftmost merge is applied first.
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[pair_idx[is_merged]] = False
            is_active = ~is_merged & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left_stage = left_stage + (left_rank <= right_rank)
            right_stage = right_stage + (left_rank > right_rank)
            pair_idx = pair_idx[is_active]
            left_stage = left_stage[is_active]
            right_stage = right_stage[is_active]
        return is_valid


def _iter_merge_steps(
    text: str, ranks: Mapping[str, int]
) -> Iterator[tuple[int, str, str]]:
    """Yield (next rank, first part, last part) before each merge of ``text`` and after the last."""
    parts = list(text)
    while True:
        merges = (
            (ranks.get(a + b, _NO_MERGE_RANK), pos)
            for pos, (a, b) in enumerate(pairwise(parts))
        )
        next_rank, pos = min(merges, default=(_NO_MERGE_RANK, 0))
        yield next_rank, parts[0], parts[-1]
        if next_rank == _NO_MERGE_RANK:
            return
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
