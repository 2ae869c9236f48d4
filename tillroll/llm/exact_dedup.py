"""Exact document deduplication, ignoring whitespace, using counting quotient filters.

Each task counts its text fingerprints in one filter per fingerprint range. Filters for the same
range are merged, and only texts with a duplicate fingerprint are grouped by their bytes. Regardless
of its size, a duplicate group takes a single count in each task's filter and a single row in each
task's partial aggregate.

Within a group, the row with the most code points is kept, with ties broken by smallest ID (nulls
last). Null text is treated as empty. Identical rows are treated like any other duplicates.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.arrays import run_start_mask
from tillroll.llm.quotient_filter import FILTER_SCHEMA, QuotientFilter
from tillroll.llm.text import WHITE_SPACE
from tillroll.operators.joins import join_lookup
from tillroll.runtime.checkpoints import MeasuredFrame, materialize
from tillroll.runtime.session import get_shuffle_partitions

# Approximate maximum number of fingerprints in a task's filters or in a merged filter.
FINGERPRINTS_PER_FILTER = 1 << 20


def exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    ``kept`` is true if the row has the retained ID, so it is also true for copies of that row. The
    digest is computed with whitespace removed. Lowering ``fingerprint_bits`` shrinks the filters
    and increases the number of texts compared, but never changes the result.
    """
    fingerprinted_df = _fingerprint_documents(
        docs.select("doc_id", "text"), fingerprint_bits
    )
    digest = F.sha2("content", 256).alias("text_sha256")
    digests = materialize(fingerprinted_df.select("row.doc_id", digest, "fingerprint"))
    duplicates = find_duplicate_fingerprints(digests, fingerprint_bits)
    groups = materialize(
        join_lookup(
            fingerprinted_df,
            duplicates,
            ["fingerprint"],
            "left_semi",
            key_source=digests.frame,
        )
        .groupBy("fingerprint", "content")
        .agg(F.min(_dedup_sort_key()).alias("first"), F.count("*").alias("size"))
        .select(digest, F.col("first.doc_id").alias("first_id"), "size")
    )
    keep_id = F.coalesce("first_id", "doc_id")
    return join_lookup(digests.frame, groups, ["text_sha256"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Keep exactly one row per group of duplicate texts, preserving all columns.

    Ties on length and ID are broken by a hash of all columns.
    """
    fingerprinted_df = _fingerprint_documents(docs, fingerprint_bits)
    fingerprints = materialize(fingerprinted_df.select("fingerprint"))
    duplicates = find_duplicate_fingerprints(fingerprints, fingerprint_bits)
    unique_df, candidates_df = (
        join_lookup(
            fingerprinted_df,
            duplicates,
            ["fingerprint"],
            how,
            key_source=fingerprints.frame,
        )
        for how in ("left_anti", "left_semi")
    )
    sort_key = F.struct(_dedup_sort_key(), F.xxhash64(F.to_json("row")))
    deduped_df = candidates_df.groupBy("fingerprint", "content").agg(
        F.min_by("row", sort_key).alias("row")
    )
    return unique_df.select("row.*").union(deduped_df.select("row.*"))


def find_duplicate_fingerprints(source: MeasuredFrame, bits: int) -> MeasuredFrame:
    """Return the ``fingerprint`` values that occur more than once. ``bits`` is their width."""
    spark = source.frame.sparkSession
    num_ranges = max(
        get_shuffle_partitions(spark), source.rows // FINGERPRINTS_PER_FILTER
    )
    suffix_bits = max(bits - num_ranges.bit_length(), 1)
    schema = StructType.fromDDL(f"range bigint, {FILTER_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints in _iter_chunks(batches):
            filters = list(_build_range_filters(fingerprints, suffix_bits))
            yield pa.RecordBatch.from_pylist(filters, arrow_schema)

    def find_range_duplicates(
        key: tuple[pa.Scalar, ...], filters: pa.Table
    ) -> pa.Table:
        merged = QuotientFilter.merged(
            [QuotientFilter.from_row(f) for f in filters.to_pylist()]
        )
        suffixes, counts = merged.entries()
        duplicates = suffixes[counts > 1] | np.uint64(key[0].as_py() << suffix_bits)
        return pa.table({"fingerprint": duplicates.view(np.int64)})

    task_filters_df = source.frame.select("fingerprint").mapInArrow(
        build_filters, schema
    )
    return materialize(
        task_filters_df.groupBy("range").applyInArrow(
            find_range_duplicates, "fingerprint bigint"
        )
    )


def _fingerprint_documents(docs: DataFrame, bits: int) -> DataFrame:
    """Return each input ``row`` with its whitespace-free ``content`` and its ``fingerprint``."""
    if not 1 <= bits <= 64:
        raise ValueError(f"a fingerprint has 1 to 64 bits, not {bits}")
    content = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Literal replacements are several times faster than a regex that matches between all words.
    for space in WHITE_SPACE:
        content = F.replace(content, F.lit(space))
    content_df = docs.select(
        F.struct("*").alias("row"), content.cast("binary").alias("content")
    )
    return content_df.withColumn(
        "fingerprint", F.shiftrightunsigned(F.xxhash64("content"), 64 - bits)
    )


def _dedup_sort_key() -> Column:
    doc_id = F.col("row.doc_id")
    length = F.coalesce(F.length("row.text"), F.lit(0))
    return F.struct(-length, doc_id.isNull(), doc_id.alias("doc_id"))


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    chunk, num_buffered = [], 0
    for batch in batches:
        chunk.append(batch["fingerprint"].to_numpy().view(np.uint64))
        num_buffered += batch.num_rows
        if num_buffered >= FINGERPRINTS_PER_FILTER:
            yield np.concatenate(chunk)
            chunk, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(chunk)


def _build_range_filters(fingerprints: np.ndarray, suffix_bits: int) -> Iterator[dict]:
    """Partition fingerprints by high bits and yield a filter of the low bits for each range."""
    distinct, counts = np.unique(fingerprints, return_counts=True)
    range_ids = distinct >> suffix_bits
    suffixes = distinct & ((1 << suffix_bits) - 1)
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(range_ids)), len(range_ids)]
    ):
        range_filter = QuotientFilter.of(
            suffixes[start:stop], counts[start:stop], suffix_bits
        )
        yield {"range": int(range_ids[start]), **range_filter.to_row()}
