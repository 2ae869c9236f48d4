"""Detect unit price outliers per product, such as those caused by a missing decimal point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.keys import is_non_empty
from tillroll.functions.numbers import is_finite
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import running_sums
from tillroll.runtime.checkpoints import checkpoint, materialize


def find_price_outliers(
    sales: DataFrame, factor: float = 10, min_rows: int = 5
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's exact median.

    Only sales with a product id, a positive quantity and a positive, finite amount are considered.
    Products with fewer than ``min_rows`` such sales are skipped.
    """
    amount = F.col("total_amount")
    quantity = F.col("quantity")
    priced_sales = sales.filter(
        is_non_empty("product_id") & (quantity > 0) & (amount > 0) & is_finite(amount)
    ).withColumn("unit_price", F.try_divide(amount, quantity))

    def is_outlier(price_col: str, baseline_col: str) -> Column:
        return (F.col(price_col) > F.col(baseline_col) * factor) | (
            F.col(price_col) < F.col(baseline_col) / factor
        )

    price_counts = checkpoint(
        priced_sales.groupBy("product_id", "unit_price").agg(F.count("*").alias("rows"))
    )
    price_ranges = price_counts.groupBy("product_id").agg(
        F.sum("rows").alias("product_rows"),
        F.min("unit_price").alias("lowest"),
        F.max("unit_price").alias("highest"),
    )
    # The median lies between the min and max, so most products are pruned without computing it.
    has_wide_range = is_outlier("highest", "lowest") | is_outlier("lowest", "highest")
    candidates = price_ranges.filter(
        (F.col("product_rows") >= min_rows) & has_wide_range
    ).drop("lowest", "highest")
    medians = _compute_median_prices(
        join_lookup(price_counts, materialize(candidates), ["product_id"])
    )
    sales_with_median = join_lookup(priced_sales, materialize(medians), ["product_id"])
    return sales_with_median.filter(is_outlier("unit_price", "median_price"))


def _compute_median_prices(price_counts: DataFrame) -> DataFrame:
    """Compute each product's exact ``median_price`` from a running count over distinct prices."""
    cumulative = running_sums(
        price_counts, ["unit_price"], {"up_to": F.col("rows")}, ["product_id"]
    )
    running_count = F.col("up_to")
    total_count = F.col("product_rows")
    lower_median = F.min(F.when(running_count * 2 >= total_count, F.col("unit_price")))
    upper_median = F.min(F.when(running_count * 2 > total_count, F.col("unit_price")))
    median = ((lower_median + upper_median) / 2).alias("median_price")
    return cumulative.groupBy("product_id", "product_rows").agg(median)
