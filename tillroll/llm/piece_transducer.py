"""Compile a SentencePiece model into a weighted transducer from characters to piece ids.

The normalizer applies the model's character map and whitespace rules, then maps characters to
input labels. The lexicon is a trie over labels whose final states emit a piece and return to the
root; a character that is not a piece has a fallback arc that emits its bytes. A unigram model
weights each piece by its negated score. BPE scores only define the merge order, so a BPE lexicon
is composed with an acceptor that enforces that order.

A text is encoded by composing it with the transducer on the fly and taking the shortest path in
the tropical semiring. All paths converge between two bytes that are never adjacent in a piece.
Texts are split into segments at these boundaries, and uncached segments are searched as a batch.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tillroll.llm.arrays import to_binary_array, to_byte_buffers, lengths_to_offsets
from tillroll.llm.character_map import CharacterMap
from tillroll.llm.piece_merges import MergeAcceptor
from tillroll.llm.text import utf8_start_mask

# The character SentencePiece uses to represent a space within pieces.
SPACE_MARK = "▁"

_ROOT = 0
# Reserved input labels: the segment separator (matches no arc) and out-of-vocabulary characters.
_GAP, _FOREIGN = 0, 1

# The encoding cache is cleared once its segments exceed this size.
_CACHE_BYTES = 2 << 20


class Lexicon:
    """A trie of ``symbols``, with all arcs in one transition table at per-state offsets."""

    def __init__(self, symbols: Mapping[str, int], oov_symbol: int):
        alphabet = [text for text in symbols if len(text) == 1]
        labels = {
            character: label for label, character in enumerate(alphabet, _FOREIGN + 1)
        }
        self._labels = np.full(max(map(ord, labels), default=0) + 2, _FOREIGN, np.int32)
        self._labels[[ord(character) for character in labels]] = list(labels.values())

        arcs = {(_ROOT, _FOREIGN): 1}
        final_outputs = {1: oov_symbol}
        for text, symbol in symbols.items():
            state = _ROOT
            for character in text:
                state = arcs.setdefault((state, labels[character]), len(arcs) + 1)
            final_outputs[state] = symbol
        num_states = len(arcs) + 1
        self.outputs = np.full(num_states, -1, np.int32)
        self.outputs[list(final_outputs)] = list(final_outputs.values())

        sources, arc_labels = np.array(list(arcs)).T
        padding = len(labels) + 2
        min_labels = np.full(num_states, padding)
        max_labels = np.zeros(num_states, np.int64)
        np.minimum.at(min_labels, sources, arc_labels)
        np.maximum.at(max_labels, sources, arc_labels)
        starts = padding + lengths_to_offsets(
            np.maximum(max_labels - min_labels + 1, 0)
        )
        self._offsets = starts[:-1] - min_labels
        self._targets = np.zeros(starts[-1] + padding, np.int32)
        self._targets[self._offsets[sources] + arc_labels] = np.arange(1, num_states)
        self._sources = np.append(-1, sources).astype(np.int32)

    def labels(self, text: str) -> np.ndarray:
        """Return the input label of each character."""
        return self._labels.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )

    def follow(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of states with an arc for their label, and those arcs' targets."""
        targets = self._targets.take(self._offsets.take(states) + labels)
        matched = np.flatnonzero(self._sources.take(targets) == states)
        return matched, targets[matched]


class PieceTransducer:
    """SentencePiece encoder and decoder for Arrow arrays. Create one with ``compile_model``.

    Symbols are numbered in order: piece ids, characters that only occur inside longer pieces, and
    one symbol for all out-of-vocabulary characters. Non-piece symbols use byte fallback.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        byte_ids: list[int],
        surfaces: list[bytes],
        unknown_id: int,
        *,
        merged: bool,
        character_map: CharacterMap | None,
        leading_space: bool,
        squeeze_spaces: bool,
    ):
        self.size = len(surfaces)
        self._byte_ids = np.array(byte_ids, np.int32)
        self._unknown_id = unknown_id
        self._character_map = character_map
        self._leading_space = leading_space
        self._squeeze_spaces = squeeze_spaces

        symbols = {text: piece_id for text, (piece_id, _) in pieces.items()}
        scores = {text: score for text, (_, score) in pieces.items()}
        non_piece_chars = sorted(
            {char for text in pieces for char in text} - pieces.keys()
        )
        symbols |= {
            char: symbol for symbol, char in enumerate(non_piece_chars, self.size)
        }
        self._foreign = self.size + len(non_piece_chars)
        self._lexicon = Lexicon(symbols, self._foreign)
        self._acceptor = (
            MergeAcceptor(symbols, scores, self._foreign + 1) if merged else None
        )

        # Use SentencePiece's own penalty, which makes byte fallback cost more than any piece.
        self._costs = np.full(self._foreign + 1, 10.0 - min(scores.values(), default=0))
        self._spans = np.ones(self._foreign + 1, np.int64)
        self._joins = np.tile(~utf8_start_mask(np.arange(256)), (256, 1))
        initial_surfaces = list(surfaces)
        for text, (piece_id, score) in pieces.items():
            self._costs[piece_id], self._spans[piece_id] = -score, len(text)
            for byte_pair in pairwise(text.encode()):
                self._joins[byte_pair] = True
            if leading_space or squeeze_spaces:
                initial_surfaces[piece_id] = surfaces[piece_id].removeprefix(b" ")
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._remembered = pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids. Texts must be valid UTF-8; nulls are preserved."""
        data, offsets = to_byte_buffers(self._normalized(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joins.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = self._recall_or_search(to_binary_array(data, boundaries))
        starts = encoded.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(starts, encoded.values, mask=texts.is_null())

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null lists stay null and control pieces are skipped.

        Null or out-of-range ids decode as the unknown piece, and invalid UTF-8 becomes U+FFFD.
        """
        offsets = lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        ids = sequences.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self._unknown_id)
        has_surface = pc.binary_length(self._surfaces).to_numpy().take(ids) > 0
        ids, offsets = ids[has_surface], lengths_to_offsets(has_surface)[offsets]
        ids[offsets[:-1][np.diff(offsets) > 0]] += self.size
        data, piece_offsets = to_byte_buffers(self._surfaces.take(ids))
        texts = [
            str(data[a:b], "utf-8", "replace")
            for a, b in pairwise(piece_offsets[offsets])
        ]
        return pa.array(texts, pa.string(), mask=sequences.is_null())

    def _normalized(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        norm = self._character_map.rewrite(texts) if self._character_map else texts
        if self._squeeze_spaces:
            norm = pc.ascii_ltrim(pc.replace_substring_regex(norm, "  +", " "), " ")
        if self._leading_space:
            norm = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", norm, "")
            )
        # A literal SPACE_MARK in the input is not collapsed, only trimmed from the end of the text.
        unescaped = pc.replace_substring(norm, SPACE_MARK, " ")
        return pc.ascii_rtrim(unescaped, " ") if self._squeeze_spaces else unescaped

    def _recall_or_search(self, segments: pa.Array) -> pa.ListArray:
        cached, encodings = self._remembered
        # Dictionary encoding preserves first-seen order, so new segments follow the cached ones.
        indexed = pa.concat_arrays([cached, segments]).dictionary_encode()
        encodings = pa.concat_arrays(
            [encodings, self._search(indexed.dictionary[len(cached) :])]
        )
        cache_size = len(encodings) if indexed.dictionary.nbytes <= _CACHE_BYTES else 0
        self._remembered = indexed.dictionary[:cache_size], encodings[:cache_size]
        return encodings.take(indexed.indices[len(cached) :])

    def _search(self, segments: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffers(segments)
        is_char_start = utf8_start_mask(data)
        char_offsets = lengths_to_offsets(is_char_start)
        labels = self._lexicon.labels(str(data, "utf-8"))
        input_labels = np.insert(labels, char_offsets[offsets], _GAP)
        symbols = self._shortest_paths(input_labels)[input_labels != _GAP][
            char_offsets[1:] - 1
        ]
        is_fallback = symbols >= self.size
        emit_mask = is_fallback | (is_char_start & (symbols >= 0))
        ids = np.where(is_fallback, self._byte_ids[data], symbols)[emit_mask]
        return pa.ListArray.from_arrays(lengths_to_offsets(emit_mask)[offsets], ids)

    def _shortest_paths(self, input_labels: np.ndarray) -> np.ndarray:
        """Return the symbol ending at each position on its segment's shortest path, or -1.

        Only the best incoming path is kept per position. This is exact even with the merge
        acceptor, because only the correct encoding of each prefix has a finite cost.
        """
        separators = np.flatnonzero(input_labels == _GAP)
        distance = np.where(input_labels == _GAP, 0.0, np.inf)
        best_symbols = np.full(len(input_labels), self._foreign, np.int32)
        frontier = separators[:-1] + 1
        positions, states = frontier[:0], input_labels[:0]
        while len(frontier):
            positions = np.concatenate([positions + 1, frontier])
            states = np.concatenate([states, np.zeros(len(frontier), np.int32)])
            active, states = self._lexicon.follow(states, input_labels[positions])
            positions = positions[active]
            outputs = self._lexicon.outputs.take(states)

            final_indices = np.flatnonzero(outputs >= 0)
            ends = positions[final_indices]
            symbols = outputs[final_indices]
            prev_ends = ends - self._spans.take(symbols)
            path_costs = distance[prev_ends] + self._weights(
                best_symbols[prev_ends], symbols
            )
            np.minimum.at(distance, ends, path_costs)
            # Repeated indices keep the last write, so reverse to break ties by longest piece.
            best = np.flatnonzero(path_costs == distance[ends])[::-1]
            best_symbols[ends[best]] = symbols[best]
            frontier = frontier[input_labels[frontier + 1] != _GAP] + 1

        path_symbols = np.full(len(input_labels), -1, np.int32)
        ends = separators[1:] - 1
        while len(ends):
            path_symbols[ends] = symbols = best_symbols[ends]
            ends = ends - self._spans.take(symbols)
            ends = ends[input_labels[ends] != _GAP]
        return path_symbols

    def _weights(self, previous: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return (
            self._acceptor.weights(previous, symbols)
            if self._acceptor
            else self._costs[symbols]
        )


def compile_model(serialized: bytes) -> PieceTransducer:
    """Compile a serialized unigram or BPE model that has byte fallback enabled.

    Models with user-defined pieces, unused pieces or denormalization rules raise ``ValueError``.
    """
    model = ModelProto.FromString(serialized)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    types = ModelProto.SentencePiece
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not (trainer.byte_fallback and normalizer.escape_whitespaces)
        or trainer.treat_whitespace_as_suffix
        or model.denormalizer_spec.precompiled_charsmap
        or any(
            piece.type in (types.USER_DEFINED, types.UNUSED) for piece in model.pieces
        )
    ):
        raise ValueError(
            "the model must have byte fallback, plain pieces and no decoding rules"
        )

    pieces, byte_ids = {}, {}
    surfaces = [b""] * len(model.pieces)
    surfaces[trainer.unk_id] = trainer.unk_surface.encode()
    for piece_id, piece in enumerate(model.pieces):
        if piece.type == types.NORMAL:
            text = piece.piece.replace(SPACE_MARK, " ")
            pieces[text], surfaces[piece_id] = (piece_id, piece.score), text.encode()
        elif piece.type == types.BYTE:
            byte = int(piece.piece.strip("<>"), 16)
            byte_ids[byte], surfaces[piece_id] = piece_id, bytes([byte])
    charsmap = normalizer.precompiled_charsmap
    return PieceTransducer(
        pieces,
        [byte_ids[byte] for byte in range(256)],
        surfaces,
        trainer.unk_id,
        merged=trainer.model_type == TrainerSpec.BPE,
        character_map=CharacterMap(charsmap) if charsmap else None,
        leading_space=normalizer.add_dummy_prefix,
        squeeze_spaces=normalizer.remove_extra_whitespaces,
    )
