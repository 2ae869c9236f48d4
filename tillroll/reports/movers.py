"""Monthly best sellers per region, with their rank history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index, month_start
from tillroll.functions.keys import is_non_empty
from tillroll.operators.joins import join_lookup, join_null_safe
from tillroll.operators.ranking import DEFAULT_TOP_K, top_k_per_group
from tillroll.runtime.checkpoints import MeasuredFrame, checkpoint, materialize

_RANKING_KEYS = ("sale_month", "region")
_ENTRY_KEYS = (*_RANKING_KEYS, "product_id")


def monthly_movers(sales: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` product ids by units per month and region, with their rank history.

    ``prior_rank`` is the rank among all products in the previous month. ``months_in_list`` is the
    number of consecutive months in the top ``k``, up to and including this one.
    """
    is_valid = F.col("sold_at").isNotNull() & F.col("quantity").isNotNull()
    totals = checkpoint(
        sales.filter(is_valid & is_non_empty("product_id"))
        .groupBy(month_start("sold_at").alias("sale_month"), "region", "product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    top_products = materialize(
        top_k_per_group(totals, _RANKING_KEYS, [F.desc("units_sold"), "product_id"], k)
    )

    # Gaps and islands: month index minus row number is constant across consecutive months.
    product_window = Window.partitionBy("region", "product_id").orderBy("sale_month")
    streak_window = Window.partitionBy("region", "product_id", "run").orderBy(
        "sale_month"
    )
    with_streaks = top_products.frame.withColumn(
        "run", month_index("sale_month") - F.row_number().over(product_window)
    ).withColumn("months_in_list", F.row_number().over(streak_window))

    return join_null_safe(
        with_streaks, _prior_ranks(totals, top_products), _ENTRY_KEYS, "left"
    ).select(
        *_RANKING_KEYS,
        "rank",
        "product_id",
        "units_sold",
        "prior_rank",
        "months_in_list"
    )


def _prior_ranks(totals: DataFrame, top_products: MeasuredFrame) -> DataFrame:
    """Compute each top product's prior-month rank by counting the products at or above it.

    Each group has at most ``k`` top products to compare against, which avoids sorting all products.
    """
    prior_month = totals.select(
        F.add_months("sale_month", 1).alias("sale_month"),
        "region",
        "product_id",
        F.struct((-F.col("units_sold")).alias("behind"), "product_id").alias(
            "standing"
        ),
    )
    top_sort_keys = (
        join_lookup(prior_month, top_products, _ENTRY_KEYS, "left_semi", null_safe=True)
        .groupBy(*_RANKING_KEYS)
        .agg(
            F.collect_list("standing").alias("marks"),
            F.max("standing.behind").alias("furthest"),
        )
    )
    return (
        join_lookup(
            prior_month, materialize(top_sort_keys), _RANKING_KEYS, null_safe=True
        )
        .filter(F.col("standing.behind") <= F.col("furthest"))
        .select(*_RANKING_KEYS, "standing", F.explode("marks").alias("mark"))
        .filter(F.col("standing") <= F.col("mark"))
        .groupBy(*_RANKING_KEYS, F.col("mark.product_id").alias("product_id"))
        .agg(F.count("*").cast("int").alias("prior_rank"))
    )
