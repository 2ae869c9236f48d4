"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017), built in bulk.

A fingerprint's high bits (the quotient) determine its home slot, and only the remainder is stored.
Remainders with the same quotient form a sorted run that starts at or after the home slot. The n-th
occupied quotient corresponds to the n-th run-end bit, so all fingerprints can be recovered in
order. This makes merging lossless, even between filters of different sizes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np

from tillroll.llm.arrays import run_start_mask

FILTER_SCHEMA = (
    "quotient_bits int, remainder_bits int, occupied binary, run_ends binary, "
    "remainders binary, counts binary"
)

_MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    """A counting quotient filter backed by NumPy arrays.

    ``occupied`` is indexed by quotient and the other arrays by slot. Empty slots have count 0.
    """

    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray, num_bits: int) -> Self:
        """Build the smallest filter that holds the given ``num_bits``-bit fingerprints.

        ``fingerprints`` must be non-empty, distinct and sorted in ascending order.
        """
        quotient_bits = min(
            int(len(fingerprints) / _MAX_LOAD_FACTOR).bit_length(), num_bits
        )
        remainder_bits = num_bits - quotient_bits
        quotients = (fingerprints >> remainder_bits).astype(np.int64)
        ranks = np.arange(len(fingerprints))
        slots = np.maximum.accumulate(quotients - ranks) + ranks

        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True

        def scatter_to_slots(values: np.ndarray) -> np.ndarray:
            table = np.zeros(slots[-1] + 1, values.dtype)
            table[slots] = values
            return table

        run_ends = scatter_to_slots(np.roll(run_start_mask(quotients), -1))
        remainders = scatter_to_slots(fingerprints & ((1 << remainder_bits) - 1))
        slot_counts = scatter_to_slots(counts.astype(np.uint64))
        return cls(
            quotient_bits, remainder_bits, occupied, run_ends, remainders, slot_counts
        )

    @classmethod
    def merged(cls, filters: Sequence[Self]) -> Self:
        """Merge filters with the same fingerprint width, summing the counts per fingerprint."""
        fingerprints, counts = map(
            np.concatenate, zip(*[qf.entries() for qf in filters])
        )
        # A stable sort detects the presorted runs and merges them.
        order = np.argsort(fingerprints, kind="stable")
        starts = np.flatnonzero(run_start_mask(fingerprints[order]))
        num_bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls.of(
            fingerprints[order[starts]],
            np.add.reduceat(counts[order], starts),
            num_bits,
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all fingerprints in ascending order, along with their counts."""
        slots = np.flatnonzero(self.counts)
        run_indices = (np.cumsum(self.run_ends) - self.run_ends)[slots]
        quotients = np.flatnonzero(self.occupied).astype(np.uint64)[run_indices]
        return (
            quotients << self.remainder_bits | self.remainders[slots],
            self.counts[slots],
        )

    def to_row(self) -> dict[str, Any]:
        """Serialize to a ``FILTER_SCHEMA`` row with bit-packed flags and minimal-width integers."""
        return {
            "quotient_bits": self.quotient_bits,
            "remainder_bits": self.remainder_bits,
            "occupied": np.packbits(self.occupied).tobytes(),
            "run_ends": np.packbits(self.run_ends).tobytes(),
            "remainders": _pack_uints(self.remainders),
            "counts": _pack_uints(self.counts),
        }

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> Self:
        """Deserialize a filter from a row produced by ``to_row``."""
        run_ends = _unpack_flags(row["run_ends"])
        num_slots = np.flatnonzero(run_ends)[-1] + 1
        return cls(
            row["quotient_bits"],
            row["remainder_bits"],
            _unpack_flags(row["occupied"])[: 1 << row["quotient_bits"]],
            run_ends[:num_slots],
            _unpack_uints(row["remainders"], num_slots),
            _unpack_uints(row["counts"], num_slots),
        )


def _unpack_flags(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool)


def _pack_uints(values: np.ndarray) -> bytes:
    width = (int(values.max()).bit_length() + 7) // 8
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack_uints(packed: bytes, count: int) -> np.ndarray:
    width = len(packed) // count
    padded = np.zeros((count, 8), np.uint8)
    padded[:, :width] = np.frombuffer(packed, np.uint8).reshape(count, width)
    return padded.view("<u8").ravel()
