"""Fuzzy matching of manually entered item names to products, within an edit distance of one.

A single edit leaves either the first or the last *half* of a name unchanged. The halves therefore
serve as blocking keys: an item name is only compared with the known names that share a half with
it, which are usually few.

Names built from one template can produce oversized blocks, which are never compared pairwise. Two
names are within one edit if and only if they are equal, one is the other with a character deleted,
or they become equal when the same position is deleted from both. Names in oversized blocks are
therefore expanded into *deletion variants*: the name itself and each single-character deletion.
Only the best product is indexed per variant and position, and each item name probes that index
with its own variants. Neither strategy misses a match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.keys import is_non_empty
from tillroll.operators.joins import join_lookup
from tillroll.runtime.checkpoints import checkpoint, materialize
from tillroll.runtime.parallel import run_concurrently
from tillroll.runtime.session import get_shuffle_partitions

# Maximum block size for pairwise comparison, counting item names and known names together. This
# bounds both the comparisons per name and the rows that one blocking key sends to a task.
_MAX_COMPARED = 256

_VARIANT_KEYS = ["hash_a", "hash_b"]

# Sentinel position for the variant with no character deleted.
_FULL_NAME_POSITION = 0


def normalize_name(name: str) -> Column:
    """Lowercase a name, collapse repeated spaces and trim surrounding spaces."""
    return F.trim(F.regexp_replace(F.lower(name), " {2,}", " "))


def match_item_names(items: DataFrame, sales: DataFrame) -> DataFrame:
    """Return ``row_count``, closest ``product_id`` and edit ``distance`` per ``item_name``.

    Known product names come from the canonical ``sales``. Ties on distance are broken by the
    most sales rows under that name, then by the smallest id. ``product_id`` and ``distance``
    are null if no name is within one edit.
    """
    item_counts, known_names = run_concurrently(
        sales.sparkSession,
        lambda: _count_item_names(items),
        lambda: _best_product_per_name(sales),
    )
    joined = checkpoint(
        item_counts.select("name").distinct().join(known_names, "name", "left")
    )
    is_known = F.col("product").isNotNull()
    exact_matches = joined.filter(is_known).withColumn("distance", F.lit(0))
    fuzzy_matches = _one_edit_matches(
        joined.filter(~is_known).select("name"), known_names
    )
    matches = exact_matches.unionByName(fuzzy_matches).select(
        "name", "product.product_id", "distance"
    )
    return join_lookup(item_counts, materialize(matches), ["name"], "left").drop("name")


def _count_item_names(items: DataFrame) -> DataFrame:
    counts = items.groupBy("item_name").agg(F.count("*").alias("row_count"))
    return checkpoint(counts.withColumn("name", normalize_name("item_name"))).filter(
        is_non_empty("name")
    )


def _best_product_per_name(sales: DataFrame) -> DataFrame:
    """Return the best ``product`` per normalized ``name``, as a struct that sorts best first."""
    raw_name_counts = (
        sales.filter(is_non_empty("product_id") & F.col("product_name").isNotNull())
        .groupBy("product_name", "product_id")
        .agg(F.count("*").alias("rows"))
    )
    products = raw_name_counts.groupBy(
        normalize_name("product_name").alias("name"), "product_id"
    ).agg((-F.sum("rows")).alias("rarity"))
    best_product = F.min(F.struct("rarity", "product_id")).alias("product")
    return checkpoint(products.groupBy("name").agg(best_product)).filter(
        is_non_empty("name")
    )


def _one_edit_matches(unmatched: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return the best product at edit distance one from each unmatched name."""
    queries = _hash_name_halves(unmatched, length_changes=(-1, 0, 1))
    candidates = checkpoint(_find_candidates_by_half(known_names, queries))
    block_sizes = (
        queries.select("half").union(candidates.select("half")).groupBy("half").count()
    )
    hot_keys = materialize(
        block_sizes.filter(F.col("count") > _MAX_COMPARED).select("half")
    )

    def filter_by_hot_keys(how: str) -> list[DataFrame]:
        return [
            join_lookup(names, hot_keys, ["half"], how)
            for names in (queries, candidates)
        ]

    pairwise_matches = _matches_by_comparing(*filter_by_hot_keys("left_anti"))
    variant_matches = _match_by_variants(*filter_by_hot_keys("left_semi"))
    best_product = F.min("product").alias("product")
    return (
        pairwise_matches.unionByName(variant_matches)
        .groupBy("name")
        .agg(best_product, F.lit(1).alias("distance"))
    )


def _matches_by_comparing(asking: DataFrame, offered: DataFrame) -> DataFrame:
    """Pair each item ``name`` with every ``product`` in its block at edit distance one."""
    pairs = asking.join(offered.withColumnRenamed("name", "known_name"), "half")
    is_one_edit = F.levenshtein("name", "known_name", threshold=1) == 1
    return pairs.filter(is_one_edit).select("name", "product")


def _match_by_variants(asking: DataFrame, offered: DataFrame) -> DataFrame:
    """Join on deletion variants to find the best ``product`` for each edit of an item ``name``.

    Names that share a variant and position differ in only one character, so the alphabet size
    bounds every group.
    """
    probes = _hash_deletion_variants(asking.drop("half")).withColumnRenamed(
        "position", "typed_position"
    )
    # Repartition once so that the aggregation and the join share a shuffle.
    known_variants = _hash_deletion_variants(offered.drop("half")).repartition(
        *_VARIANT_KEYS
    )
    variant_index = known_variants.groupBy(*_VARIANT_KEYS, "position").agg(
        F.min("product").alias("product")
    )
    position = F.col("position")
    probe_position = F.col("typed_position")
    is_one_edit = (
        (position == probe_position)
        | (position == _FULL_NAME_POSITION)
        | (probe_position == _FULL_NAME_POSITION)
    )
    return (
        variant_index.join(probes, _VARIANT_KEYS)
        .filter(is_one_edit)
        .select("name", "product")
    )


def _find_candidates_by_half(known_names: DataFrame, asking: DataFrame) -> DataFrame:
    """Return one row per known name and ``half`` that it shares with an item name."""
    query_keys = materialize(asking.select("half").distinct())
    return join_lookup(
        _hash_name_halves(known_names), query_keys, ["half"], "left_semi"
    )


def _hash_name_halves(
    names: DataFrame, length_changes: Sequence[int] = (0,)
) -> DataFrame:
    """Explode each name into hashes of its first and last ``half``.

    The halves are computed once per offset in ``length_changes``, added to the name's length.
    """
    name = F.col("name")

    def hash_halves(length: Column) -> list[Column]:
        half_length = F.shiftright(length, 1)
        return [
            F.xxhash64(length, F.left(name, half_length)),
            F.xxhash64(-length, F.right(name, half_length)),
        ]

    hashes = [
        half
        for offset in length_changes
        for half in hash_halves(F.length(name) + offset)
    ]
    return names.withColumn("half", F.explode(F.array(*hashes)))


def _hash_deletion_variants(names: DataFrame) -> DataFrame:
    """Explode each name into the full name and one deletion variant per ``position``.

    Variants are stored as 128-bit hashes to keep space linear in the name's length.
    """
    name, position = F.col("name"), F.col("position")
    variant = F.when(position == _FULL_NAME_POSITION, name).otherwise(
        F.overlay(name, F.lit(""), position, 1)
    )
    positions = F.explode(F.sequence(F.lit(_FULL_NAME_POSITION), F.length(name)))
    hashes = {key: F.xxhash64(F.lit(key), variant) for key in _VARIANT_KEYS}
    # Repartition explicitly: Spark sizes tasks before each name explodes into dozens of variants.
    repartitioned = names.repartition(
        get_shuffle_partitions(names.sparkSession), "name"
    ).distinct()
    return repartitioned.withColumn("position", positions).withColumns(hashes)
