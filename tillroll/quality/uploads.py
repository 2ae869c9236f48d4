"""Detect upload anomalies in a feed that every region uploads once a day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import to_day
from tillroll.runtime.checkpoints import materialize

# An upload counts as resent if its duplicates reach both half its distinct sales and this minimum.
_MIN_DUPLICATES = 3


def check_uploads(
    sales: DataFrame, weeks: int = 4, tolerance: float = 4.0
) -> DataFrame:
    """Classify each region's daily uploads, from its first day to the feed's last.

    The baseline, ``usual_sales``, is the median distinct ``sales`` count on the same weekday within
    ``weeks`` on either side. It is robust to faulty uploads, and zero on a region's non-trading
    days or after it closes. A day has low volume if its shortfall exceeds ``tolerance`` Poisson
    standard deviations.

    A low-volume day's ``status`` is ``late`` if the next day, marked ``catching_up``, has a surplus
    of over half the shortfall. Otherwise it is ``lost``, or ``partial`` if any rows arrived. A day
    with many duplicate sales is ``sent_again``. All other days are ``usual``.
    """
    day = F.col("upload_day")
    actual = F.col("sales")
    baseline = F.col("usual_sales")
    sale_counts = sales.groupBy(
        "region", to_day("loaded_at").alias("upload_day"), "sale_id"
    ).count()
    distinct_count = F.when(F.col("sale_id").isNull(), F.col("count")).otherwise(1)
    daily_counts = materialize(
        sale_counts.groupBy("region", day).agg(
            F.sum("count").alias("row_count"), F.sum(distinct_count).alias("sales")
        ),
        last_day=F.max(day).cast("string"),
    )
    date_range = F.sequence(
        F.min(day), F.lit(daily_counts.metrics["last_day"]).cast("date")
    )
    date_spine = daily_counts.frame.groupBy("region").agg(
        F.explode(date_range).alias("upload_day")
    )
    filled_counts = (
        daily_counts.frame.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("region", day)
        .agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in ("row_count", "sales")]
        )
    )

    # Each region has one row per day, so the window partitions are small.
    weekday_window = (
        Window.partitionBy("region", F.weekday(day))
        .orderBy(day)
        .rowsBetween(-weeks, weeks)
    )
    region_window = Window.partitionBy("region").orderBy(day)
    is_low_volume = baseline - actual > tolerance * F.sqrt(baseline)
    is_late = is_low_volume & (
        F.lead(actual - baseline).over(region_window) > (baseline - actual) / 2
    )
    duplicate_count = F.col("row_count") - actual
    status = (
        F.when(
            duplicate_count >= F.greatest(actual / 2, F.lit(_MIN_DUPLICATES)),
            "sent_again",
        )
        .when(F.col("is_late"), "late")
        .when(is_low_volume, F.when(actual == 0, "lost").otherwise("partial"))
        .when(F.lag("is_late").over(region_window), "catching_up")
        .otherwise("usual")
    )
    return (
        filled_counts.withColumn(
            "usual_sales", F.percentile(actual, 0.5).over(weekday_window)
        )
        .withColumn("is_late", is_late)
        .withColumn("status", status)
        .drop("is_late")
    )
