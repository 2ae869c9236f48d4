"""Small, deterministic extracts for tools with a row limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import named, row_hash
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import MAX_SINGLE_TASK_ROWS, with_row_number
from tillroll.operators.ranking import top_k_per_group
from tillroll.runtime.checkpoints import materialize

# Maximum number of rows exported to a charting tool at once.
MAX_EXTRACT_ROWS = 20_000

# Sampling shuffles about one in this many distinct rows of a large stratum.
_BUCKETS_PER_DRAW = 25


def preview(
    df: DataFrame, order_by: Sequence[Column | str], num_rows: int
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``, breaking ties on all columns.

    Avoids a full shuffle of the input.
    """
    return df.orderBy(*order_by, *map(named, df.columns)).limit(num_rows)


def first_rows(
    df: DataFrame, order_by: Sequence[Column | str], max_rows: int = MAX_EXTRACT_ROWS
) -> DataFrame:
    """Return the first ``max_rows`` rows by ``order_by``, with the row number in ``pos``.

    Adds ``total_rows``, the input row count, and ``truncated``, whether any rows were dropped.
    """
    source = materialize(df)
    if max_rows <= MAX_SINGLE_TASK_ROWS:
        head = with_row_number(
            source.frame.orderBy(*order_by).limit(max_rows), order_by, "pos", max_rows
        )
    else:
        head = with_row_number(source.frame, order_by, "pos", source.rows).filter(
            F.col("pos") <= max_rows
        )
    return head.select(
        "pos",
        *df.columns,
        F.lit(source.rows).cast("bigint").alias("total_rows"),
        F.lit(source.rows > max_rows).alias("truncated"),
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows from each stratum, uniformly and without replacement.

    Adds ``draw_no``, ``stratum_rows`` and ``weight``, the number of rows a sampled row represents.
    All randomness comes from hashing the seed and row values, so the sample does not depend on
    file layout, row order or task retries. Exact duplicates count as separate rows.

    Rows are hashed into buckets, and draws are allocated using only the bucket sizes. Only rows
    in the few buckets with a nonzero allocation are shuffled for sampling.
    """
    bucket_keys = [*strata, "_bucket"]
    hashed = df.withColumn("_hash", row_hash(df.columns, seed)).withColumn(
        "_bucket", F.pmod("_hash", F.lit(size * _BUCKETS_PER_DRAW))
    )
    bucket_counts = hashed.groupBy(*bucket_keys).agg(F.count("*").alias("_rows"))
    allocations = materialize(_allocate_samples(bucket_counts, strata, size, seed))

    candidates = join_lookup(hashed, allocations, bucket_keys, null_safe=True)
    duplicate_counts = candidates.groupBy(*candidates.columns).agg(
        F.count("*").alias("_rows")
    )
    with_sort_keys = duplicate_counts.withColumn(
        "_wait", F.explode(_smallest_exponential_samples())
    )
    ranked = top_k_per_group(with_sort_keys, bucket_keys, ["_wait"], size, "_turn")
    return ranked.filter(F.col("_turn") <= F.col("_draws")).select(
        *strata,
        (F.col("_draws_before") + F.col("_turn")).alias("draw_no"),
        "stratum_rows",
        (F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))).alias("weight"),
        *[name for name in df.columns if name not in strata],
    )


def _allocate_samples(
    bucket_counts: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Return the selected buckets with their allocation ``_draws`` and offset ``_draws_before``.

    Uses systematic sampling: draws are evenly spaced over a stratum's cumulative row count from a
    random start, so a bucket's expected number of draws is exactly proportional to its ``_rows``.
    """
    stratum_window = Window.partitionBy(*strata)
    total_rows = F.col("stratum_rows")
    bucket_end = F.col("_end")
    start = F.pmod(row_hash(strata, seed), total_rows)

    def cumulative_draws(count: Column) -> Column:
        return F.call_function(
            "div", count * F.least(total_rows, F.lit(size)) + start, total_rows
        ).cast("int")

    draws_before = cumulative_draws(bucket_end - F.col("_rows"))
    return (
        bucket_counts.select(
            "*",
            F.sum("_rows").over(stratum_window.orderBy("_bucket")).alias("_end"),
            F.sum("_rows").over(stratum_window).alias("stratum_rows"),
        )
        .withColumns(
            {
                "_draws_before": draws_before,
                "_draws": cumulative_draws(bucket_end) - draws_before,
            }
        )
        .filter(F.col("_draws") > 0)
        .drop("_rows", "_end")
    )


def _smallest_exponential_samples() -> Column:
    """Return up to ``_draws`` of the smallest of ``_rows`` exponential samples, one per duplicate.

    With n samples remaining, the spacing to the next order statistic is exponential with rate n,
    so even a heavily duplicated row needs only a few random numbers.
    """
    row_count = F.col("_rows")

    def spacing(index: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64("_hash", index), 11) + 1) / float(
            2**53
        )
        return -F.log(uniform) / (row_count - index)

    def order_statistic(index: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), index), F.lit(0.0), lambda acc, i: acc + spacing(i)
        )

    return F.transform(
        F.sequence(F.lit(0), F.least(row_count, "_draws").cast("int") - 1),
        order_statistic,
    )
