"""SentencePiece normalization rules, such as NFKC, applied as a transducer over UTF-8 bytes.

Rules are applied using leftmost-longest matching, and unmatched bytes are copied unchanged.
Matches never cross text boundaries.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import to_binary_array, to_byte_buffers, lengths_to_offsets

# Bit fields of a 32-bit unit in the double-array trie that stores the model's rules.
_LABEL, _VALUE = 0x800000FF, 0x7FFFFFFF
_FINAL, _FAR = 1 << 8, 1 << 9
_OFFSET_SHIFT = 10


class CharacterMap:
    """Rules parsed from a ``precompiled_charsmap``, laid out as trie size, trie, replacements."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        if not 0 < trie_size <= len(charsmap) - 4:
            raise ValueError("the model's character map is cut short")
        self._units = np.frombuffer(charsmap, "<u4", trie_size // 4, offset=4)
        replacements = charsmap[4 + trie_size :].split(b"\0")
        self._replacements = pa.array(replacements, pa.binary())
        self._addresses = lengths_to_offsets(
            [len(replacement) + 1 for replacement in replacements]
        )
        self._root = self._targets(np.zeros(1, np.int64))
        byte_values = np.arange(256)
        self._opens_rule = self._units[self._root ^ byte_values] & _LABEL == byte_values

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the normalization rules to each text, preserving nulls."""
        data, offsets = to_byte_buffers(texts)
        starts, ends, replacement_indices = self._longest_matches(data, offsets)
        is_selected = _non_overlapping_mask(starts, ends)
        boundaries = np.unique(
            np.concatenate([offsets, starts[is_selected], ends[is_selected]])
        )
        spans = to_binary_array(data, boundaries)
        take_indices = np.arange(len(spans))
        take_indices[np.searchsorted(boundaries, starts[is_selected])] = (
            len(spans) + replacement_indices[is_selected]
        )
        output, span_offsets = to_byte_buffers(
            pa.concat_arrays([spans, self._replacements]).take(take_indices)
        )
        rewritten = to_binary_array(
            output, span_offsets[np.searchsorted(boundaries, offsets)]
        )
        return pc.if_else(texts.is_null(), None, rewritten.cast(pa.string()))

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and replacement index of each position's longest match, if any."""
        starts = np.flatnonzero(self._opens_rule[data])
        text_ends = offsets[np.searchsorted(offsets, starts, side="right")]
        ends = starts.copy()
        addresses = np.zeros_like(starts)
        candidates = np.arange(len(starts))
        positions = starts
        states = np.repeat(self._root, len(starts))
        while len(candidates):
            arcs = states ^ data[positions]
            has_arc = self._units[arcs] & _LABEL == data[positions]
            candidates = candidates[has_arc]
            positions = positions[has_arc] + 1
            arcs = arcs[has_arc]
            states = self._targets(arcs)
            is_final = self._units[arcs] & _FINAL > 0
            ends[candidates[is_final]] = positions[is_final]
            addresses[candidates[is_final]] = self._units[states[is_final]] & _VALUE
            in_bounds = positions < text_ends[candidates]
            candidates = candidates[in_bounds]
            positions = positions[in_bounds]
            states = states[in_bounds]
        has_match = ends > starts
        return (
            starts[has_match],
            ends[has_match],
            np.searchsorted(self._addresses, addresses[has_match]),
        )

    def _targets(self, arcs: np.ndarray) -> np.ndarray:
        units = self._units[arcs]
        return arcs ^ (units >> _OFFSET_SHIFT) * np.where(units & _FAR, 256, 1)


def _non_overlapping_mask(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Select non-overlapping matches left to right. Loops only over overlaps, which are rare."""
    is_selected = np.ones(len(starts), bool)
    last_end = 0
    for i in np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]) + 1:
        if is_selected[i - 1]:
            last_end = ends[i - 1]
        is_selected[i] = starts[i] >= last_end
    return is_selected
