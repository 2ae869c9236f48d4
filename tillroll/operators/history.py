"""Prune a large history table to the key ranges that a batch can reference."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import quoted
from tillroll.runtime.checkpoints import measure

# Batch keys are bucketed into equal-width slices, then merged into at most MAX_RANGES ranges.
_NUM_SLICES = 16_384
MAX_RANGES = 64


def narrow_history(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prune rows whose integer ``key`` is not in ``batch``, without shuffling ``history``.

    A batch of any size is summarised as a few key ranges that exclude its widest gaps. These are
    pushed down to the scan to skip row groups. If the keys are small enough to broadcast, a semi
    join also filters the scanned rows. The result may still contain unmatched rows.
    """
    keys = measure(batch.select(key).dropna(), low=F.min(key), high=F.max(key))
    if not keys.rows:
        return history.limit(0)
    shift = ((keys.metrics["high"] - keys.metrics["low"]) // _NUM_SLICES).bit_length()
    slices = (
        keys.frame.groupBy(F.shiftright(key, shift))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    ranges = _merge_slices_into_ranges(sorted((low, high) for _, low, high in slices))
    pruned = history.filter(_build_range_predicate(quoted(key), ranges))
    return (
        pruned.join(keys.join_side(), key, "left_semi")
        if keys.fits_broadcast
        else pruned
    )


def _merge_slices_into_ranges(
    slices: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    indices_by_gap = sorted(
        range(1, len(slices)), key=lambda i: slices[i - 1][1] - slices[i][0]
    )
    boundaries = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(slices)]
    return [
        (slices[start][0], slices[stop - 1][1]) for start, stop in pairwise(boundaries)
    ]


def _build_range_predicate(key: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate that matches ``key`` against ``ranges`` by binary search."""
    in_bounds = f"{key} >= {ranges[0][0]}L AND {key} <= {ranges[-1][1]}L"
    if len(ranges) == 1:
        return in_bounds
    mid = len(ranges) // 2
    return f"{in_bounds} AND ({_build_range_predicate(key, ranges[:mid])} OR {_build_range_predicate(key, ranges[mid:])})"
