"""Reconcile the input with the heatmap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import is_finite
from tillroll.operators.normalize import nullify_non_finite
from tillroll.operators.summaries import (
    CELL_KEYS,
    merge_partial_aggregates,
    aggregate_sales,
)


def audit_coverage(sales: DataFrame) -> DataFrame:
    """Return row count, total sales and units per region and heatmap coverage ``outcome``.

    Invalid rows are labeled ``null_key``, ``no_amount`` or ``non_finite``. A valid row is labeled
    ``spoiled_total`` if its cell contains a non-finite amount, and ``reported`` otherwise.
    """
    row_outcome = (
        F.when(F.col("region").isNull() | F.col("category").isNull(), "null_key")
        .when(F.col("total_amount").isNull(), "no_amount")
        .when(~is_finite("total_amount"), "non_finite")
        .otherwise("reported")
    )
    classified = nullify_non_finite(sales.withColumn("outcome", row_outcome))

    # After aggregation a cell has at most one row per outcome, regardless of its sales volume.
    outcome = F.col("outcome")
    has_non_finite = F.bool_or(outcome == "non_finite").over(
        Window.partitionBy(*CELL_KEYS)
    )
    final_outcome = F.when(
        has_non_finite & (outcome == "reported"), "spoiled_total"
    ).otherwise(outcome)
    cells = aggregate_sales(classified, [*CELL_KEYS, "outcome"]).withColumn(
        "outcome", final_outcome
    )
    return merge_partial_aggregates(cells, ["region", "outcome"]).select(
        "region", "outcome", "row_count", "total_sales", "total_quantity"
    )
