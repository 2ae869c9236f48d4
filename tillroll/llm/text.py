"""Vectorized extraction of words, lines and word n-grams from UTF-8 byte buffers."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
    list_positions,
    run_start_mask,
    iter_text_slices,
)

# Words are delimited by ASCII whitespace.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """Each word's 64-bit hash and byte length. Text ``i`` starts at word ``offsets[i]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def select_document_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that downstream tasks expect."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def hash_lowercase_words(texts: pa.Array) -> HashedWords:
    """Hash the words of each text after ASCII lowercasing. Null texts have no words."""
    slices = list(iter_text_slices(texts)) or [slice(0)]
    parts = [
        split_words(*to_byte_buffers(pc.ascii_lower(texts[rows]))) for rows in slices
    ]
    hashes, lengths, offsets = zip(*parts)
    counts = np.concatenate([np.diff(part_offsets) for part_offsets in offsets])
    return HashedWords(
        np.concatenate(hashes), np.concatenate(lengths), lengths_to_offsets(counts)
    )


def utf8_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def split_words(data: np.ndarray, offsets: np.ndarray) -> HashedWords:
    """Split the texts that start at ``offsets`` in ``data`` into hashed words."""
    is_word_byte = np.zeros(len(data) + 2, bool)
    is_word_byte[1:-1] = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte[1:] & ~continues_word)
    lengths = np.flatnonzero(is_word_byte[:-1] & ~continues_word) - starts
    return HashedWords(
        _hash_spans(data, starts, lengths), lengths, np.searchsorted(starts, offsets)
    )


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of all lines in ``data`` and the line offsets of each text.

    Lines include their trailing newline. An empty text counts as one empty line.
    """
    line_breaks = np.setdiff1d(np.flatnonzero(data == ord("\n")) + 1, offsets)
    first_lines = np.arange(len(offsets)) + np.searchsorted(line_breaks, offsets)
    return np.sort(np.concatenate([offsets, line_breaks])), first_lines


def extend_ngram_hashes(ngram_hashes: np.ndarray, words: HashedWords) -> np.ndarray:
    """Extend the hashes of the n-grams ending at each word to (n+1)-gram hashes.

    N-grams near the start of a text are truncated to the available words.
    """
    prefix_hashes = np.concatenate([np.zeros(1, np.uint64), ngram_hashes])
    prefix_hashes[words.offsets] = 0
    return mix64(prefix_hashes[:-1] * GOLDEN_GAMMA + words.hashes)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct lowercased word shingles as sorted 64-bit hashes and offsets.

    A text with fewer than ``shingle_words`` words yields one shingle containing all of them. A text
    with no words yields no shingles.
    """
    words = hash_lowercase_words(texts)
    ngram_hashes = np.zeros_like(words.hashes)
    for _ in range(shingle_words):
        ngram_hashes = extend_ngram_hashes(ngram_hashes, words)
    word_counts = np.diff(words.offsets)
    partial_counts = np.clip(word_counts - 1, 0, shingle_words - 1)
    shingles = ngram_hashes[
        list_positions(words.offsets) >= np.repeat(partial_counts, word_counts)
    ]
    offsets = lengths_to_offsets(word_counts - partial_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][word_counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty spans in 8-byte chunks, salting each chunk with the remaining byte count."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    n_chunks = (lengths + 7) >> 3
    offsets = lengths_to_offsets(n_chunks)
    pos = list_positions(offsets) << 3
    remaining = np.repeat(lengths, n_chunks) - pos
    chunks = (
        u64_view[np.repeat(starts, n_chunks) + pos]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA), offsets[:-1]
    )
