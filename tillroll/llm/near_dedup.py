"""Find near-duplicate documents by LSH banding over SetSketch registers of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Sets that match in a band of registers share a bucket. Each bucket's best-connected member is
   its leader, and buckets with the same leader form a canopy, so near duplicates are compared
   roughly once rather than once per band.
3. Each canopy is split into bounded-size tiles that all include the leader. Within a tile, a
   likelihood test prunes dissimilar members, and remaining edges are verified on the full sets.
4. In a large canopy, members already connected to the leader need no pairwise comparison. Neither
   do members with too many exclusive shingles, such as pages built from one template. All other
   pairs are compared in a second round of tiles, so tiling never loses an edge.
5. The duplicate groups are the connected components of the similarity graph.

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one
shingle. Null or blank texts have no shingles and never match; nor do rows with a null id. Rows that
share an id are each evaluated on their own text. All rows with their group's smallest id are kept.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import to_binary_array, list_parent_indices, split_batches
from tillroll.llm.set_sketch import REGISTER, sketch_sets
from tillroll.llm.text import select_document_columns, shingle_sets
from tillroll.llm.tile_links import link_tiles
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_lookup
from tillroll.runtime.checkpoints import MeasuredFrame, checkpoint, measure, materialize

# Join key that identifies a row even when its id is not unique.
_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and candidate generation.

    Documents match when their Jaccard similarity is at least ``threshold``. A pair exactly at the
    threshold shares no band with probability ``miss_probability``; more similar pairs are missed
    far less often. A block holds about ``block_documents`` documents or ``block_shingles``
    shingles, and a tile holds one or two blocks.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_registers: int = 6
    miss_probability: float = 1e-6
    block_documents: int = 400
    block_shingles: int = 500_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold < 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet ``miss_probability``."""
        collision_prob = self.threshold**self.band_registers
        return math.ceil(math.log(self.miss_probability) / math.log1p(-collision_prob))


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and that document is kept.
    """
    return _find_duplicate_groups(docs, similarity).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as kept, with all their columns."""
    groups_df = _find_duplicate_groups(docs, similarity)
    dropped_keys = materialize(
        groups_df.filter(~F.col("kept")).select(*_ROW_KEY).distinct()
    )
    keyed_df = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("bigint"), _text_hash()
    )
    return join_lookup(
        keyed_df, dropped_keys, _ROW_KEY, "left_anti", key_source=groups_df
    ).select("row.*")


def _find_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the ``near_duplicates`` result, including each row's ``text_hash``."""
    texts = select_document_columns(docs).select("*", _text_hash())
    sketches = checkpoint(_compute_sketches(texts, similarity))
    sets = _deduplicate_sets(sketches)
    roots_df = connected_components(
        _find_similarity_edges(sets, texts, similarity)
    ).select("root", set_id="node")
    duplicates_df = checkpoint(
        join_lookup(
            sets.select("set_id", "digest", "doc_id", "copies"),
            roots_df,
            ["set_id"],
            "left",
        )
        .filter(F.col("root").isNotNull() | (F.col("copies") > 1))
        .select("digest", "doc_id", F.coalesce("root", "set_id").alias("root"))
    )
    min_doc_ids = measure(
        duplicates_df.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    )
    component_lookup = materialize(
        join_lookup(duplicates_df, min_doc_ids, ["root"]).select("digest", "smallest")
    )
    component_id = F.coalesce("smallest", "doc_id")
    return join_lookup(
        sketches.drop("registers"), component_lookup, ["digest"], "left"
    ).select(
        *_ROW_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, registers and set ``digest`` (null if it cannot match)."""
    num_registers = similarity.bands * similarity.band_registers

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
            registers = sketch_sets(shingles, offsets, num_registers)
            digests = [
                hashlib.sha256(shingles[a:b]).digest()[:16]
                for a, b in pairwise(offsets)
            ]
            columns = {
                **{name: batch[name] for name in _ROW_KEY},
                "n_shingles": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "registers": to_binary_array(
                    registers.ravel(), np.arange(len(offsets)) * num_registers
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, registers binary"
    can_match = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return texts.mapInArrow(sketch_batches, schema).withColumn(
        "digest", F.when(can_match, F.col("digest"))
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct set with a ``set_id``, its ``copies`` count and its smallest row key."""
    sets = (
        sketches.dropna(subset=["digest"])
        .groupBy("digest", "n_shingles")
        .agg(
            F.min(F.struct(*_ROW_KEY)).alias("first"),
            F.first("registers").alias("registers"),
            F.count("*").alias("copies"),
        )
    )
    # Checkpoint so the generated ids stay stable if tasks are rerun later.
    set_id = F.monotonically_increasing_id().alias("set_id")
    return checkpoint(
        sets.select(set_id, "first.*", "digest", "n_shingles", "registers", "copies")
    )


def _find_similarity_edges(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all verified matches."""
    members = _build_canopies(sets, similarity)
    candidate_ids = materialize(members.select("set_id").distinct())
    sketches = join_lookup(
        sets.select("set_id", "n_shingles", "registers"), candidate_ids, ["set_id"]
    )
    row_keys = materialize(
        join_lookup(sets.select("set_id", *_ROW_KEY), candidate_ids, ["set_id"])
    )
    candidate_texts = checkpoint(
        join_lookup(texts, row_keys, _ROW_KEY).drop(*_ROW_KEY).distinct()
    )

    def find_tile_edges(tiles: DataFrame) -> DataFrame:
        settings = similarity.shingle_words, similarity.threshold
        return link_tiles(tiles, sketches, candidate_texts, *settings)

    block_counts = materialize(
        members.groupBy("leader").agg(_block_count(similarity)), most=F.max("blocks")
    )
    with_blocks_df = join_lookup(members, block_counts, ["leader"])
    edges = find_tile_edges(_build_leader_tiles(with_blocks_df))
    if (block_counts.metrics["most"] or 0) > 1:
        edges = checkpoint(edges)
        unresolved = _find_unresolved_followers(
            with_blocks_df.filter(F.col("blocks") > 1).drop("blocks"), edges
        )
        if unresolved.rows:
            classified_df = _classify_followers(
                unresolved.frame, candidate_texts, similarity
            )
            edges = edges.union(
                find_tile_edges(_build_follower_tiles(classified_df, similarity))
            )
    return edges.select(F.col("set_id").alias("a"), F.col("root").alias("b"))


def _build_canopies(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(leader, set_id, n_shingles)`` rows. Sets in the same LSH bucket share a leader."""
    band_bytes = similarity.band_registers * REGISTER.itemsize
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    ]
    banded_df = sets.select(
        "set_id", "n_shingles", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    shared_buckets = materialize(
        banded_df.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    neighbour_count = F.sum("count").over(Window.partitionBy("set_id"))
    collisions_df = checkpoint(
        join_lookup(banded_df, shared_buckets, ["bucket"]).withColumn(
            "count", neighbour_count
        )
    )
    leader = F.min(F.struct(-F.col("count"), "set_id"))["set_id"]
    leaders = materialize(collisions_df.groupBy("bucket").agg(leader.alias("leader")))
    with_leaders_df = join_lookup(collisions_df, leaders, ["bucket"])
    return checkpoint(
        with_leaders_df.select("leader", "set_id", "n_shingles").distinct()
    )


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build one tile for each of a canopy's ``blocks``, replicating the leader to every tile."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_block = F.array(_assign_block("blocks"))
    blocks = F.when(F.col("set_id") == F.col("leader"), all_blocks).otherwise(
        assigned_block
    )
    exploded_df = members.select("leader", "set_id", F.explode(blocks).alias("block"))
    return exploded_df.select(
        F.xxhash64("leader", "block").alias("tile"), "leader", "set_id"
    )


def _find_unresolved_followers(members: DataFrame, edges: DataFrame) -> MeasuredFrame:
    """Return all followers in canopies where any is not yet ``connected`` to the leader."""
    leader_edges = edges.filter(F.col("root") == F.col("leader"))
    followers = checkpoint(
        members.filter(F.col("set_id") != F.col("leader"))
        .join(leader_edges, ["leader", "set_id"], "left")
        .select(*members.columns, F.col("root").isNotNull().alias("connected"))
    )
    unresolved_leaders = materialize(
        followers.filter(~F.col("connected")).select("leader").distinct()
    )
    return measure(join_lookup(followers, unresolved_leaders, ["leader"]))


def _classify_followers(
    followers: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return followers that can still match, with a ``kind`` of connected, distant or open.

    A set's exclusive shingles appear in no other set, so they count toward every union but no
    intersection. A set with too many cannot match and is dropped. A set is distant if they use up
    over half of the difference the threshold allows, so two distant sets can never match.
    """
    follower_ids = materialize(followers.select("set_id").distinct())
    exclusive_counts = materialize(
        _count_exclusive_shingles(
            join_lookup(texts, follower_ids, ["set_id"]), similarity.shingle_words
        )
    )
    size = F.col("n_shingles")
    num_exclusive = F.coalesce("own", F.lit(0))
    threshold = Fraction(similarity.threshold).limit_denominator()

    def can_meet_threshold(union_size: Column) -> Column:
        return (
            size - num_exclusive
        ) * threshold.denominator >= union_size * threshold.numerator

    kind = F.when(F.col("connected"), "connected").when(
        can_meet_threshold(size + num_exclusive), "open"
    )
    return checkpoint(
        join_lookup(followers, exclusive_counts, ["set_id"], "left")
        .filter(can_meet_threshold(size))
        .select(
            "leader", "set_id", "n_shingles", kind.otherwise("distant").alias("kind")
        )
    )


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles unique to each ``set_id`` in ``texts`` as ``own``, omitting zeros."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            distinct, first_idx, counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            set_ids = batch["set_id"].take(list_parent_indices(offsets)[first_idx])
            columns = {
                "shingle": distinct.view(np.int64),
                "set_id": set_ids,
                "holders": counts,
            }
            yield pa.record_batch(columns)

    return (
        texts.mapInArrow(
            explode_shingles, "shingle bigint, set_id bigint, holders bigint"
        )
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("set_id").alias("set_id"))
        .filter(F.col("holders") == 1)
        .groupBy("set_id")
        .agg(F.count("*").alias("own"))
    )


def _build_follower_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles pairing a canopy's blocks of different kinds, and open blocks with all blocks."""
    # A canopy's blocks are indexed cyclically and grouped by kind. A block's partners start right
    # after the last block of its own kind.
    canopy_window = Window.partitionBy("leader")
    skipped_blocks = F.when(F.col("kind") == "open", 0).otherwise(F.col("blocks"))
    block_ranges = materialize(
        members.groupBy("leader", "kind")
        .agg(_block_count(similarity))
        .withColumn("stop", F.sum("blocks").over(canopy_window.orderBy("kind")))
        .withColumn("total", F.sum("blocks").over(canopy_window))
        .withColumn("partners", F.col("total") - skipped_blocks)
        .filter(F.col("partners") > 0)
    )
    partner_offset = F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    exploded_df = join_lookup(members, block_ranges, ["leader", "kind"]).withColumn(
        "partner", partner_offset
    )
    block = F.col("stop") - 1 - _assign_block("blocks")
    partner_block = (F.col("stop") + F.col("partner")) % F.col("total")
    tile = F.xxhash64(
        "leader", F.least(block, partner_block), F.greatest(block, partner_block)
    )
    return exploded_df.select(tile.alias("tile"), "leader", "set_id")


def _block_count(similarity: SimilarityConfig) -> Column:
    """Return an aggregate expression for the number of ``blocks`` a group of members needs."""
    min_load = similarity.block_shingles // similarity.block_documents + 1
    total_load = F.sum(F.greatest("n_shingles", F.lit(min_load)))
    return F.ceil(total_load / similarity.block_shingles).alias("blocks")


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col(block_count_col))
