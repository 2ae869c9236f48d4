"""Per-section token counts, computed by encoding each document once.

Encoding sections separately would split tokens at section boundaries, so the counts would not sum
to the model's input length. Instead, each token is mapped to its character span, and the token
spans are joined with the section spans.
"""

import base64
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from typing import Literal

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import named
from tillroll.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    list_parent_indices,
    list_positions,
    split_batches,
)
from tillroll.llm.text import split_lines, utf8_start_mask
from tillroll.llm.vocabularies import resolve_vocabulary_path

# Pre-tokenization regex used by the byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Offset of the anchor character that assigns a token to a section, in halves of the token's length.
_ANCHORS = {"first": 0, "middle": 1, "last": 2}

# The encoder's regex overflows its stack on a run of about a million characters of the same class.
_LONG_TEXT_THRESHOLD = 500_000

_OUTPUT_SCHEMA = (
    "doc_id bigint, section int, name string, start bigint, end bigint, "
    "n_tokens bigint, crossing_tokens bigint, document_tokens bigint"
)


def count_section_tokens(
    docs: DataFrame,
    sections: Column | None = None,
    rule: Literal["first", "middle", "last"] = "first",
    rank_file: str = "byte_bpe_50k.tiktoken",
) -> DataFrame:
    """Return token counts with one row per section of each row in ``docs``, without a shuffle.

    ``sections`` is an array of ``(name, start, end)`` with zero-based, end-exclusive code point
    offsets. Sections may overlap or leave gaps, and are clipped to the text; a null start or end
    defaults to that of the text. A row with no sections gets one unnamed, empty section. By default
    each line, including its line feed, is a section. Null or empty text counts as one empty line.

    A token is counted in the sections containing its first, middle or last character, depending on
    ``rule``. If the sections cover the text without gaps or overlaps, their ``n_tokens`` sum to
    ``document_tokens``. ``crossing_tokens`` counts the tokens that cross a section's boundaries.
    """
    if rule not in _ANCHORS:
        raise ValueError(f"the rule must be one of {list(_ANCHORS)}, not {rule!r}")
    ranks = _ranks(rank_file)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _SpanEncoder(ranks)
        for batch in split_batches(batches):
            yield _assign_tokens_to_sections(batch, encoder, _ANCHORS[rule])

    columns = [F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")]
    if sections is not None:
        columns.append(_cast_sections(sections).alias("sections"))
    return docs.select(*columns).mapInArrow(count_tokens, _OUTPUT_SCHEMA)


def count_field_tokens(
    records: DataFrame, fields: Sequence[str], separator: str = "\n", **options: str
) -> DataFrame:
    """Run ``count_section_tokens`` on the concatenated ``fields``, with one section per field.

    Each section includes its trailing separator. Null fields are treated as empty strings.
    """
    parts = [F.coalesce(named(field).cast("string"), F.lit("")) for field in fields]
    spans, start = [], F.lit(0)
    for field, part in zip(fields, parts):
        end = start + F.length(part) + len(separator)
        spans.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    text = F.concat_ws(separator, *parts)
    docs = records.select(
        "doc_id", text.alias("text"), F.array(*spans).alias("sections")
    )
    return count_section_tokens(docs, F.col("sections"), **options)


class _SpanEncoder:
    """Computes the byte length of each token in a text."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._encoding = self._with_pattern(SPLIT_PATTERN)
        self._widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._widths[list(ranks.values())] = [len(token) for token in ranks]

    def widths(self, text: str) -> np.ndarray:
        if len(text) < _LONG_TEXT_THRESHOLD:
            return self._widths[
                self._encoding.encode_to_numpy(text, disallowed_special=())
            ]
        # Pre-tokenizing with the regex module is slower but produces the same tokens.
        no_split_encoding = self._with_pattern(r"(?s).+")
        matches = regex.finditer(SPLIT_PATTERN, text)
        return self._widths[
            [
                rank
                for match in matches
                for rank in no_split_encoding.encode_ordinary(match[0])
            ]
        ]

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "spans", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


@cache
def _ranks(rank_file: str) -> dict[bytes, int]:
    lines = resolve_vocabulary_path(rank_file).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def _cast_sections(sections: Column) -> Column:
    def to_section_struct(name: Column, start: Column, end: Column) -> Column:
        bounds = start.cast("bigint").alias("start"), end.cast("bigint").alias("end")
        return F.struct(name.cast("string").alias("name"), *bounds)

    typed_sections = F.transform(
        sections, lambda s: to_section_struct(s["name"], s["start"], s["end"])
    )
    placeholder = F.array(to_section_struct(F.lit(None), F.lit(0), F.lit(0)))
    return F.when(F.size(sections) > 0, typed_sections).otherwise(placeholder)


def _assign_tokens_to_sections(
    batch: pa.RecordBatch, encoder: _SpanEncoder, anchor: int
) -> pa.RecordBatch:
    """Count tokens per section, using character offsets into the batch's concatenated texts."""
    data, text_byte_offsets = to_byte_buffers(batch["text"])
    byte_to_char = lengths_to_offsets(utf8_start_mask(data))
    text_starts = byte_to_char[text_byte_offsets]
    widths = [encoder.widths(text or "") for text in batch["text"].to_pylist()]
    token_byte_offsets = lengths_to_offsets(np.concatenate(widths))
    first_chars = byte_to_char[token_byte_offsets[:-1] + 1] - 1
    last_chars = byte_to_char[token_byte_offsets[1:]] - 1

    if "sections" in batch.schema.names:
        offsets = lengths_to_offsets(batch["sections"].value_lengths().to_numpy())
        names, raw_starts, raw_ends = batch["sections"].flatten().flatten()
        base = text_starts[list_parent_indices(offsets)]
        length = np.diff(text_starts)[list_parent_indices(offsets)]
        starts = base + np.clip(raw_starts.fill_null(0).to_numpy(), 0, length)
        ends = base + np.clip(
            raw_ends.fill_null(len(data)).to_numpy(), starts - base, length
        )
    else:
        line_byte_offsets, offsets = split_lines(data, text_byte_offsets)
        starts, ends = (
            byte_to_char[line_byte_offsets[:-1]],
            byte_to_char[line_byte_offsets[1:]],
        )
        names = pa.nulls(len(starts), pa.string())

    def count_in_range(start_keys: np.ndarray, end_keys: np.ndarray) -> np.ndarray:
        """For each section, count tokens with ``start_keys >= start`` and ``end_keys < end``."""
        counts = np.searchsorted(end_keys, ends) - np.searchsorted(start_keys, starts)
        return np.where(starts < ends, np.maximum(counts, 0), 0)

    anchors = first_chars + (last_chars - first_chars) * anchor // 2
    doc_indices = list_parent_indices(offsets)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "section": list_positions(offsets).astype(np.int32),
            "name": names,
            "start": starts - text_starts[doc_indices],
            "end": ends - text_starts[doc_indices],
            "n_tokens": count_in_range(anchors, anchors),
            "crossing_tokens": count_in_range(last_chars, first_chars)
            - count_in_range(first_chars, last_chars),
            "document_tokens": np.array(
                [len(doc_widths) for doc_widths in widths], np.int64
            )[doc_indices],
        }
    )
