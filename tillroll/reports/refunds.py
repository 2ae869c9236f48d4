"""Refund totals, which all other reports net against sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import is_finite, safe_divide
from tillroll.operators.summaries import CELL_KEYS


def refund_totals(sales: DataFrame) -> DataFrame:
    """Return gross sales and refunds per category and region, over rows with a finite amount.

    A refund is a row with a negative amount. ``refund_rate`` is null when gross sales are zero.
    """
    amount = F.col("total_amount")

    def sum_abs_amount_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.abs(amount)).otherwise(0.0))

    gross = sum_abs_amount_if(amount > 0)
    refunded = sum_abs_amount_if(amount < 0)
    return (
        sales.filter(is_finite(amount))
        .groupBy(*CELL_KEYS)
        .agg(
            F.count_if(amount < 0).alias("refund_rows"),
            gross.alias("gross_sales"),
            refunded.alias("refunded"),
            safe_divide(refunded, gross).alias("refund_rate"),
        )
    )
