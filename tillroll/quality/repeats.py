"""Measure how much duplicate deliveries inflate the totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import finite_or_null
from tillroll.operators.summaries import CELL_KEYS

# Rows with a sale_id that match on all these columns are duplicates, regardless of load time.
DELIVERY_DEDUP_KEYS = (
    "sale_id",
    "sold_at",
    "region",
    "category",
    "product_id",
    "product_name",
    "quantity",
    "total_amount",
    "profit_margin",
)


def gross_and_net_totals(sales: DataFrame) -> DataFrame:
    """Return gross totals and deduplicated ``net_`` totals per category and region.

    Corrections and rows without a ``sale_id`` are not treated as duplicates.
    """
    record_counts = sales.groupBy(*DELIVERY_DEDUP_KEYS).agg(
        F.count("*").alias("copies")
    )
    gross_count = F.col("copies")
    net_count = F.when(F.col("sale_id").isNull(), gross_count).otherwise(1)
    amount = finite_or_null("total_amount")
    quantity = F.col("quantity")
    return record_counts.groupBy(*CELL_KEYS).agg(
        F.sum(gross_count).alias("row_count"),
        F.sum(amount * gross_count).alias("total_sales"),
        F.sum(quantity * gross_count).alias("total_quantity"),
        F.sum(net_count).alias("net_rows"),
        F.sum(amount * net_count).alias("net_sales"),
        F.sum(quantity * net_count).alias("net_quantity"),
    )
