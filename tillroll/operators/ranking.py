"""Product-level aggregation and top-k ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import round_to_cents
from tillroll.operators.normalize import nullify_non_finite
from tillroll.schema import require_columns

PRODUCT_KEYS = ("region", "product_id", "product_name")
DEFAULT_TOP_K = 5


def top_k_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, numbered from 1 in ``rank_col``.

    Each partition is limited to ``k`` rows per group before shuffling by group, so a skewed group
    does not overload a single task. Spark applies this optimization automatically for ``k`` up to
    ``windowGroupLimitThreshold``; above that, the per-partition limit is applied explicitly.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def take_top_k(input_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_task", F.spark_partition_id())
        df = take_top_k(with_partition_id, [*group_keys, "_task"]).drop("_task")
    return take_top_k(df, group_keys)


def first_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first row by ``order_by``. Tasks shuffle at most one row per group."""
    return top_k_per_group(df, group_keys, order_by, 1, "_position").drop("_position")


def product_totals(
    sales: DataFrame, keys: Sequence[str] = PRODUCT_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``units_sold`` and ``total_revenue`` by ``keys``, net of refunds."""
    require_columns(sales.columns, [*keys, "quantity", "total_amount"])
    return sales.groupBy(*keys).agg(
        *extra_aggs,
        F.sum("quantity").alias("units_sold"),
        F.sum("total_amount").alias("total_revenue"),
    )


def rank_top_products(
    totals: DataFrame,
    k: int = DEFAULT_TOP_K,
    group_keys: Sequence[str] = ("region",),
    measure: str = "units_sold",
) -> DataFrame:
    """Rank product totals by ``measure`` within each group and keep the top ``k``.

    Null measures sort last. Ties are broken by ascending product ID and then name, so the
    ranking is deterministic.
    """
    order_by = [F.desc_nulls_last(measure), "product_id", "product_name"]
    detail_cols = [name for name in totals.columns if name not in group_keys]
    return top_k_per_group(totals, group_keys, order_by, k).select(
        *group_keys, "rank", *detail_cols
    )


def compute_cutoff_gaps(totals: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Compare the products ranked ``k`` and ``k + 1`` in each region that has both.

    ``lead`` is the difference in units sold. ``is_tie`` is true when only the tie-breaker separates
    them, which is always the case in a region that reports no quantities.
    """
    product = F.struct("product_id", "product_name", "units_sold")
    last_included = F.min_by(product, "rank")
    first_excluded = F.max_by(product, "rank")
    return (
        rank_top_products(totals, k + 1)
        .filter(F.col("rank") >= k)
        .groupBy("region")
        .agg(
            last_included["product_id"].alias("last_in"),
            last_included["product_name"].alias("last_in_name"),
            first_excluded["product_id"].alias("first_out"),
            first_excluded["product_name"].alias("first_out_name"),
            (last_included["units_sold"] - first_excluded["units_sold"]).alias("lead"),
            last_included["units_sold"]
            .eqNullSafe(first_excluded["units_sold"])
            .alias("is_tie"),
            F.max("rank").alias("rank"),
        )
        .filter(F.col("rank") > k)
        .drop("rank")
    )


def rank_products_by_revenue(
    sales: DataFrame, k: int, group_keys: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` products per group by finite revenue, rounded to cents."""
    product_cols = ["product_id", "product_name"]
    totals = product_totals(nullify_non_finite(sales), [*group_keys, *product_cols])
    revenue = round_to_cents(F.col("total_revenue")).alias("total_revenue")
    rounded_totals = totals.select(*group_keys, *product_cols, revenue, "units_sold")
    return rank_top_products(rounded_totals, k, group_keys, "total_revenue")
