"""Sales and margin breakdowns by category, region and product."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.keys import is_non_empty
from tillroll.functions.numbers import (
    exact_cents,
    overflow_amount,
    is_finite,
    safe_divide,
    round_to_cents,
)
from tillroll.operators.normalize import nullify_non_finite
from tillroll.operators.ordering import running_sums
from tillroll.runtime.checkpoints import checkpoint

# A product is class A or B if the cumulative share of higher-ranked products is below this cutoff.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def compare_margin_weightings(sales: DataFrame) -> DataFrame:
    """Return each category's mean margin weighted by row, by region and by sales amount.

    The margin chart shows ``region_mean``, which weights all regions equally regardless of size.
    """
    margin = F.col("profit_margin")
    weight = F.when(
        margin.isNotNull() & (F.col("total_amount") > 0), F.col("total_amount")
    )
    region_totals = (
        nullify_non_finite(sales.filter(F.col("category").isNotNull()))
        .groupBy("category", "region")
        .agg(
            F.count(margin).alias("rows"),
            F.sum(margin).alias("margins"),
            F.sum(margin * weight).alias("weighted_margins"),
            F.sum(weight).alias("weights"),
        )
    )
    return region_totals.groupBy("category").agg(
        F.sum("rows").alias("margin_rows"),
        F.try_divide(F.sum("margins"), F.sum("rows")).alias("row_mean"),
        F.avg(F.try_divide("margins", "rows")).alias("region_mean"),
        F.try_divide(F.sum("weighted_margins"), F.sum("weights")).alias(
            "weighted_mean"
        ),
    )


def category_shares(sales: DataFrame) -> DataFrame:
    """Return each heatmap cell's sales as a share of its region and of its category.

    ``sales_index`` is above 1 where a category's share of a region exceeds its overall share.
    Totals are summed in exact cents, so one that cancels out is zero and yields a null share.
    """
    has_keys = F.col("region").isNotNull() & F.col("category").isNotNull()
    cells = checkpoint(
        sales.filter(has_keys & is_finite("total_amount"))
        .groupBy("region", "category")
        .agg(round_to_cents(F.sum("total_amount")).alias("sales"))
    )
    total = F.sum(exact_cents(F.col("sales"))) + F.sum(overflow_amount(F.col("sales")))
    with_totals = cells.withColumn("grand_total", cells.agg(total).scalar())
    for key in ("region", "category"):
        with_totals = with_totals.join(
            cells.groupBy(key).agg(total.alias(f"{key}_total")), key
        )

    share_of_region = safe_divide(F.col("sales"), F.col("region_total"))
    overall_share = safe_divide(F.col("category_total"), F.col("grand_total"))
    return with_totals.select(
        "region",
        "category",
        F.col("sales").alias("total_sales"),
        share_of_region.alias("share_of_region"),
        safe_divide(F.col("sales"), F.col("category_total")).alias("share_of_category"),
        safe_divide(share_of_region, overall_share).alias("sales_index"),
    )


def revenue_pareto(sales: DataFrame) -> DataFrame:
    """Rank all products with positive revenue and assign ABC classes by cumulative share."""
    revenues = (
        sales.filter(is_non_empty("product_id") & is_finite("total_amount"))
        .groupBy("product_id")
        .agg(round_to_cents(F.sum("total_amount")).alias("total_revenue"))
        .filter(F.col("total_revenue") > 0)
    )
    revenue = F.col("total_revenue")
    amounts = {
        "rank": F.lit(1),
        "held": exact_cents(revenue),
        "rest": overflow_amount(revenue),
    }
    ranked = running_sums(revenues, [revenue.desc(), "product_id"], amounts)

    running_exact = F.col("held").cast("decimal(30,2)")
    exact_total = F.col("held_total").cast("decimal(30,2)")
    running_overflow = F.col("rest")
    overflow_total = F.col("rest_total")

    def is_preceding_share_below(share: Decimal) -> Column:
        exact_diff = running_exact - amounts["held"] - exact_total * share
        return (
            exact_diff + (running_overflow - amounts["rest"] - overflow_total * share)
            < 0
        )

    abc_class = (
        F.when(is_preceding_share_below(CLASS_A_SHARE), "A")
        .when(is_preceding_share_below(CLASS_B_SHARE), "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "total_revenue",
        "rank",
        safe_divide(
            running_exact + running_overflow, exact_total + overflow_total
        ).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
