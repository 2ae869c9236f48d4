"""Stupid Backoff scoring (Brants et al., 2007) using distributed n-gram count tables.

Scoring is a group-by, a join and a sum. Documents are exploded into n-grams, and the n-grams of
each order are aggregated into a hash-partitioned count table. Each n-gram is joined with its count,
and the resulting log ratios are summed per document.

One row per n-gram would shuffle many times the corpus size. Instead, documents are packed into
blocks, and each row holds one block's distinct n-grams for one count table partition. That row is
both a partial count and the probe side of the join, which returns only counts, in the same order.
Each n-gram is sent to its partition once per block, regardless of its frequency.

Text is split on ASCII whitespace, and A-Z are lowercased. N-grams span lines but never documents,
and are identified by a hash of ``KEY_BITS`` bits.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    list_sums,
    list_parent_indices,
    run_start_mask,
    split_batches,
)
from tillroll.llm.packing import (
    pack_ascending,
    pack_numbers,
    serialize_batch,
    unpack_ascending,
    unpack_numbers,
    deserialize_batch,
)
from tillroll.llm.text import (
    HashedWords,
    hash_lowercase_words,
    select_document_columns,
    extend_ngram_hashes,
)
from tillroll.runtime.checkpoints import checkpoint_bucketed
from tillroll.runtime.session import get_shuffle_partitions

KEY_BITS = 56
BLOCK_BYTES = 8 << 20

# Approximate maximum number of n-grams sent to one count table partition.
GRAMS_PER_PARTITION = 1 << 20

_NGRAM_SCHEMA = (
    "n int, part bigint, block bigint, high binary, low binary, counts binary"
)
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, log10_score double, unseen_words bigint, full_matches bigint"


def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each row of ``docs`` against the n-grams of ``corpus`` (default: all other rows).

    A word's score is the count of the longest observed n-gram ending at that word, divided by the
    count of its context. Each backoff to a lower order multiplies the score by ``backoff``. Unseen
    words get a pseudocount of ``backoff``. A row is excluded from its own counts, since it would
    otherwise never back off; its duplicates are still counted.

    Returns ``doc_id``, ``n_words``, the summed ``log10_score``, ``unseen_words``, ``full_matches``
    (matched n-grams of length ``order``) and ``perplexity``. Null or blank text scores 0 and has
    null perplexity. IDs are only passed through.

    A block holds up to ``block_bytes`` of text from one Arrow batch. Its size never affects scores.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be positive, and backoff must lie between 0 and 1"
        )
    packed_df = _pack_document_blocks(
        docs, block_bytes, scored=True, counted=corpus is None
    )
    if corpus is not None:
        packed_df = packed_df.union(
            _pack_document_blocks(corpus, block_bytes, scored=False, counted=True)
        )
    blocks_df = checkpoint_bucketed(
        packed_df.withColumn("block", F.monotonically_increasing_id()), "block"
    )
    totals = blocks_df.agg(
        F.sum("words"), F.sum(F.when(F.col("counted"), F.col("words")))
    ).first()
    total_words, corpus_words = (total or 0 for total in totals)
    num_partitions = max(
        math.ceil(total_words / GRAMS_PER_PARTITION),
        get_shuffle_partitions(docs.sparkSession),
    )

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from _explode_ngrams(batch[i : i + 1], order, num_partitions)

    def score_cogroup(block: pa.Table, joined_counts: pa.Table) -> pa.Table:
        return _score_block(block, joined_counts, order, backoff, corpus_words)

    # Null out the ID of count-only blocks so the join returns no rows for them.
    joined_df = (
        blocks_df.withColumn("block", F.when(F.col("scored"), F.col("block")))
        .mapInArrow(explode_blocks, _NGRAM_SCHEMA)
        .groupBy("n", "part")
        .applyInArrow(
            _join_with_counts, "n int, part bigint, block bigint, elsewhere binary"
        )
    )
    blocks_to_score = blocks_df.filter("scored").groupBy("block")
    scores_df = blocks_to_score.cogroup(joined_df.groupBy("block")).applyInArrow(
        score_cogroup, _SCORE_SCHEMA
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _pack_document_blocks(
    docs: DataFrame, block_bytes: int, *, scored: bool, counted: bool
) -> DataFrame:
    """Pack documents into one row per block, with serialized ``rows`` and a ``words`` count."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            batches, max_bytes=block_bytes, max_rows=block_bytes
        ):
            num_words = len(hash_lowercase_words(batch["text"]).hashes)
            yield pa.record_batch(
                {"rows": [serialize_batch(batch)], "words": [num_words]}
            )

    packed_df = select_document_columns(docs).mapInArrow(
        pack_batches, "rows binary, words bigint"
    )
    return packed_df.withColumns({"scored": F.lit(scored), "counted": F.lit(counted)})


def _iter_ngram_keys(
    words: HashedWords, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each order n, a mask of the words that end an n-gram, and those n-grams' keys."""
    ngram_hashes = np.zeros_like(words.hashes)
    is_complete = np.ones(len(words.hashes), bool)
    for n in range(1, order + 1):
        ngram_hashes = extend_ngram_hashes(ngram_hashes, words)
        yield n, is_complete, (ngram_hashes[is_complete] >> 64 - KEY_BITS).view(
            np.int64
        )
        is_complete[words.offsets[:-1][np.diff(words.offsets) >= n] + n - 1] = False


def _explode_ngrams(
    block: pa.RecordBatch, order: int, num_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's distinct n-grams and partial counts, one row per order and partition."""
    words = hash_lowercase_words(deserialize_batch(block["rows"][0])["text"])

    def build_partial_counts(n: int, keys: np.ndarray) -> pa.RecordBatch:
        distinct, counts = np.unique(keys, return_counts=True)
        keys_per_partition = (1 << KEY_BITS) // num_partitions + 1
        starts = np.flatnonzero(run_start_mask(distinct // keys_per_partition))
        offsets = np.append(starts, len(distinct))
        high, low = pack_ascending(distinct, offsets)
        return pa.record_batch(
            {
                "n": np.full(len(starts), n, np.int32),
                "part": distinct[starts] // keys_per_partition,
                "block": pa.repeat(block["block"][0], len(starts)),
                "high": high,
                "low": low,
                "counts": pack_numbers(counts * block["counted"][0].as_py(), offsets),
            }
        )

    return (
        build_partial_counts(n, keys) for n, _, keys in _iter_ngram_keys(words, order)
    )


def _join_with_counts(grams: pa.Table) -> pa.Table:
    """Aggregate a count table partition and return each scored block's counts from other blocks."""
    keys, offsets = unpack_ascending(grams["high"], grams["low"])
    partial_counts, _ = unpack_numbers(grams["counts"])
    _, key_indices = np.unique(keys, return_inverse=True)
    count_table = np.bincount(key_indices, partial_counts).astype(np.int64)
    other_block_counts = pack_numbers(
        count_table[key_indices] - partial_counts, offsets
    )
    return (
        grams.select(["n", "part", "block"])
        .append_column("elsewhere", other_block_counts)
        .drop_null()
    )


def _score_block(
    block: pa.Table,
    joined_counts: pa.Table,
    order: int,
    backoff: float,
    corpus_words: int,
) -> pa.Table:
    batch = deserialize_batch(block["rows"][0])
    counted = block["counted"][0].as_py()
    words = hash_lowercase_words(batch["text"])
    doc_lengths = np.diff(words.offsets)
    doc_indices = list_parent_indices(words.offsets).astype(np.int32)

    counts = np.zeros(len(doc_indices))
    for n, is_complete, keys in _iter_ngram_keys(words, order):
        other_block_counts = joined_counts.filter(
            pc.equal(joined_counts["n"], n)
        ).sort_by("part")["elsewhere"]
        context_counts = counts
        counts = np.zeros(len(doc_indices))
        counts[is_complete] = _leave_one_out_counts(
            keys, doc_indices[is_complete], other_block_counts, counted
        )
        if n == 1:
            is_unseen = counts == 0
            unigram_totals = np.maximum(corpus_words - doc_lengths * counted, 1)
            scores = np.maximum(counts, backoff) / unigram_totals[doc_indices]
        else:
            np.multiply(scores, backoff, out=scores, where=is_complete)
            # An n-gram's context is the (n-1)-gram ending at the previous word.
            is_seen = (counts[1:] > 0) & (context_counts[:-1] > 0)
            np.divide(counts[1:], context_counts[:-1], out=scores[1:], where=is_seen)

    return pa.table(
        {
            "doc_id": batch["doc_id"],
            "n_words": doc_lengths,
            "log10_score": list_sums(np.log10(scores), words.offsets),
            "unseen_words": list_sums(is_unseen, words.offsets).astype(np.int64),
            "full_matches": list_sums(counts > 0, words.offsets).astype(np.int64),
        }
    )


def _leave_one_out_counts(
    keys: np.ndarray,
    doc_indices: np.ndarray,
    other_block_counts: pa.ChunkedArray,
    counted: bool,
) -> np.ndarray:
    """Return the corpus count of each n-gram in a block, excluding its own document."""
    sort_indices = np.argsort(keys)
    is_new_ngram = run_start_mask(keys[sort_indices])
    # Sort by n-gram, then position, so occurrences within a document are adjacent.
    sort_indices |= np.cumsum(is_new_ngram) << 32
    sort_indices.sort()
    sort_indices &= (1 << 32) - 1

    block_counts = _run_lengths(is_new_ngram)
    sorted_counts = np.repeat(
        unpack_numbers(other_block_counts)[0] + block_counts * counted, block_counts
    )
    if counted:
        doc_counts = _run_lengths(
            is_new_ngram | run_start_mask(doc_indices[sort_indices])
        )
        sorted_counts -= np.repeat(doc_counts, doc_counts)
    counts = np.empty_like(sorted_counts)
    counts[sort_indices] = sorted_counts
    return counts


def _run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start)).astype(
        np.int32
    )
