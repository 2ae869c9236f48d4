"""Timeliness and volume checks for incoming sales."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import to_day
from tillroll.operators.joins import join_lookup
from tillroll.operators.normalize import nullify_non_finite
from tillroll.operators.summaries import aggregate_sales
from tillroll.runtime.checkpoints import checkpoint, materialize

# Inclusive upper bound of each delay band, in ascending order. Longer delays are labeled "later".
DELAY_BANDS = {
    "within_a_day": timedelta(days=1),
    "within_three_days": timedelta(days=3),
    "within_a_month": timedelta(days=30),
}

# A load delay above this threshold indicates that the till's clock was reset.
MAX_LOAD_DELAY = timedelta(days=366)


def summarize_load_delays(
    sales: DataFrame, bands: Mapping[str, timedelta] = DELAY_BANDS
) -> DataFrame:
    """Count rows and sum finite amounts per region and sale-to-load ``delay`` band.

    This shows how long late data keeps changing a day's totals, and therefore how much lateness
    a stream should allow.
    """
    delay = F.col("loaded_at") - F.col("sold_at")
    band = F.when(delay.isNull(), "no_sale_time").when(
        delay < F.lit(timedelta()), "clock_ahead"
    )
    for name, max_delay in bands.items():
        band = band.when(delay <= F.lit(max_delay), name)
    totals = aggregate_sales(
        nullify_non_finite(sales), ["region", band.otherwise("later").alias("delay")]
    )
    return totals.select("region", "delay", "row_count", "total_sales")


def check_daily_volumes(
    sales: DataFrame,
    lookback_weeks: int = 4,
    tolerance: float = 4.0,
    time_col: str = "sold_at",
) -> DataFrame:
    """Compare each region's daily row count with its same-weekday mean over ``lookback_weeks``.

    A missing delivery is flagged ``low`` and a duplicated one ``high``: the count differs from
    ``usual_rows`` by more than ``tolerance`` standard errors, allowing for the variance of both.
    Only weeks since the region's first day count toward the mean, so its first week is marked
    ``no_history``. Dates come from ``time_col``, or from the load time if the clock was reset.

    Each day's count is projected onto the following weeks, so days without any data also get
    a row.
    """
    is_clock_reset = F.col("loaded_at") > F.col(time_col) + F.lit(MAX_LOAD_DELAY)
    day = (
        F.when(is_clock_reset, to_day("loaded_at"))
        .otherwise(to_day(time_col))
        .alias("day")
    )
    daily_counts = checkpoint(
        sales.filter(F.col(time_col).isNotNull()).groupBy("region", day).count()
    )
    date_ranges = materialize(
        daily_counts.groupBy("region").agg(
            F.min("day").alias("first_day"), F.max("day").alias("last_day")
        ),
        last_day=F.max("last_day").cast("string"),
    )
    weeks_ahead = F.col("weeks_ahead")
    row_count = F.col("count")
    actual = F.sum(F.when(weeks_ahead == 0, row_count).otherwise(0))
    history_weeks = F.nullifzero(
        F.least(F.floor(F.datediff("sale_day", "first_day") / 7), F.lit(lookback_weeks))
    )
    expected = (F.sum(row_count) - actual) / history_weeks
    z_score = (actual - expected) / F.sqrt((expected + 1) * (1 + 1 / history_weeks))
    status = (
        F.when(history_weeks.isNull(), "no_history")
        .when(z_score < -tolerance, "low")
        .when(z_score > tolerance, "high")
        .otherwise("usual")
    )
    return (
        join_lookup(daily_counts, date_ranges, ["region"], null_safe=True)
        .withColumn(
            "weeks_ahead", F.explode(F.sequence(F.lit(0), F.lit(lookback_weeks)))
        )
        .withColumn("sale_day", F.date_add("day", weeks_ahead * 7))
        .filter(
            F.col("sale_day") <= F.lit(date_ranges.metrics["last_day"]).cast("date")
        )
        .groupBy("region", "sale_day", "first_day")
        .agg(
            actual.alias("row_count"),
            expected.alias("usual_rows"),
            status.alias("status"),
        )
        .drop("first_day")
    )
