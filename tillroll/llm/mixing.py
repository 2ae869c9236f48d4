"""Resample a corpus to target source weights using systematic sampling.

Each document's expected copy count is ``target / source_size``. The cumulative sum of these counts,
shifted by one random offset per source, assigns each document an interval, and the document is
sampled once per integer in that interval. Documents are sorted by size, so long and short ones are
sampled evenly and each source is off target by at most the size of its longest document.

Sizes are word counts. Null or blank texts have size 0 and are sampled normally but add no words.
A null source is treated as its own source. Duplicate rows and rows with a null id are sampled
individually. The sample depends only on the rows and the seed, never on partitioning.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import create_literal_df, row_hash
from tillroll.llm.text import WORD_PATTERN
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import running_sums
from tillroll.runtime.checkpoints import checkpoint, measure, materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Expected copy counts are fixed-point integers with this many fractional bits, so sums are exact.
_FRACTION_BITS = 24

_ROW_KEY = ["doc_id", "content_hash"]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. Sources without a positive weight are excluded."""

    def add_weights(sources: DataFrame) -> DataFrame:
        schema = "source string, weight double"
        weights_df = create_literal_df(sources.sparkSession, weights.items(), schema)
        joined_df = join_lookup(
            sources, measure(weights_df), ["source"], "left", null_safe=True
        )
        return joined_df.fillna(default, "weight")

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked_df = running_sums(
            sources, [F.asc_nulls_last("source")], {"rank": F.lit(1)}
        )
        weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
        weight = F.get(F.lit([float(w) for w in weights]), weight_idx)
        return ranked_df.select(*sources.columns, weight.alias("weight"))

    return add_weights


def compute_source_targets(
    sources: DataFrame, budget: float, max_copies: float
) -> DataFrame:
    """Split ``budget`` times the total ``source_size`` by ``weight`` into a ``target`` per source.

    Each target is capped at ``max_copies`` times the source's size, and any excess is repeatedly
    redistributed by weight among the remaining sources (water-filling). If every source reaches
    its cap, part of the budget goes unused.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cleaned_df = sources.withColumn(
        "weight", F.greatest(F.nanvl(weight, F.lit(0.0)), F.lit(0.0))
    )
    # Sources reach their caps in this order. Assuming all earlier sources are capped gives the
    # remaining words per unit of weight. The true fill level is the maximum of those values.
    cap_order = [F.try_divide(size, weight).asc_nulls_last(), "source"]
    cumulative_df = running_sums(
        cleaned_df, cap_order, {"sizes": size, "weights": weight}
    )
    remaining_words = budget * F.col("sizes_total") - max_copies * (
        F.col("sizes") - size
    )
    remaining_weight = F.col("weights_total") - F.col("weights") + weight
    measured = materialize(
        cumulative_df,
        level=F.max(F.when(weight > 0, remaining_words / remaining_weight)),
    )
    target = F.least(
        weight * (measured.metrics["level"] or 0.0), size * float(max_copies)
    )
    return measured.frame.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_copies: float = 4,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row of ``docs(doc_id, source, text)``.

    The result has ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``,
    ``copies``, ``taken`` (words sampled) and ``content_hash`` (a join key for ``apply_mix``).
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    # Only breaks ties between otherwise identical rows, so they can be split across partitions.
    tiebreaker = F.monotonically_increasing_id().alias("serial")
    sized_df = checkpoint(
        docs.select("doc_id", "source", size.alias("size"), _content_hash(), tiebreaker)
    )
    sources = checkpoint(
        sized_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = measure(compute_source_targets(weight_fn(sources), budget, max_copies))

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    scaled_rate = F.round(sampling_rate * (1 << _FRACTION_BITS)).cast("bigint")
    with_targets_df = join_lookup(sized_df, targets, ["source"], null_safe=True)
    sort_cols = ["size", *_ROW_KEY, "serial"]
    cumulative_df = running_sums(
        with_targets_df, sort_cols, {"reached": scaled_rate}, by=["source"]
    )

    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << _FRACTION_BITS))
    end = F.col("reached") + offset
    copies = F.shiftright(end, _FRACTION_BITS) - F.shiftright(
        end - scaled_rate, _FRACTION_BITS
    )
    return cumulative_df.select(
        *("doc_id", "source", "size", "source_size", "target"),
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "content_hash",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``plan_mix``, keeping all columns."""
    keyed_df = docs.select(F.struct("*").alias("row"), "doc_id", _content_hash())
    copies_df = checkpoint(plan.select(*_ROW_KEY, "copies"))
    key_counts_df = checkpoint(
        copies_df.groupBy(*_ROW_KEY).agg(
            F.count("*").alias("rows"), F.sum("copies").alias("copies")
        )
    )
    unique_keys = measure(key_counts_df.filter("rows = 1 AND copies > 0").drop("rows"))
    sampled_df = join_lookup(
        keyed_df, unique_keys, _ROW_KEY, null_safe=True, key_source=copies_df
    )

    # Duplicate rows share a join key, so join one representative to each of their plan rows.
    duplicate_keys = measure(key_counts_df.filter("rows > 1").select(*_ROW_KEY))
    if duplicate_keys.rows:
        duplicates_df = join_lookup(
            keyed_df,
            duplicate_keys,
            _ROW_KEY,
            "left_semi",
            null_safe=True,
            key_source=copies_df,
        )
        representative_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        representatives = materialize(
            duplicates_df.groupBy(*_ROW_KEY).agg(representative_row)
        )
        sampled_df = sampled_df.unionByName(
            join_lookup(copies_df, representatives, _ROW_KEY, null_safe=True)
        )

    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return sampled_df.select("row", exploded_copies).select("row.*")


def _content_hash() -> Column:
    return row_hash(["source", "text"], seed=0).alias("content_hash")
