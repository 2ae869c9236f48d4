"""Freeze monthly sales totals at month-end close and reconcile subsequent changes.

A month closes a fixed delay after it ends and includes only data loaded before that cutoff. Each
load therefore has a *first close*: the earliest close that includes it. Among a sale's versions
with the same first close, only the latest can be current at any close or in the final state. This
leaves at most one row per sale and month, regardless of how often the sale was redelivered.
"""

import posixpath
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_partition_key, month_start
from tillroll.functions.numbers import finite_or_null, round_to_cents
from tillroll.operators.joins import find_hot_keys
from tillroll.operators.summaries import CELL_KEYS
from tillroll.operators.versions import VERSION_ORDER, select_current_versions
from tillroll.runtime.checkpoints import materialize
from tillroll.schema import require_columns
from tillroll.sinks.snapshots import Snapshot

CLOSING_DELAY = timedelta(hours=72)

_KEYS = ("sale_month", *CELL_KEYS)

# Product columns are compared last, so they only break ties between versions with the same totals.
_ORDER = [name for name in VERSION_ORDER if name not in ("product_id", "product_name")]


def close_months(
    spark: SparkSession,
    deliveries: DataFrame,
    path: str,
    delay: timedelta = CLOSING_DELAY,
) -> DataFrame:
    """Write the ``closed`` and ``changes`` tables under ``path`` and return the changes.

    ``closed`` holds monthly totals by category and region. A month is ``frozen`` once a load from
    after its close has been seen, and later runs do not modify it. ``changes`` compares these with
    the totals over all ``deliveries``, splitting the difference into ``late_sales`` (sales first
    loaded after the close) and ``correction_sales``.
    """
    require_columns(deliveries.columns, ["sale_id", *VERSION_ORDER])
    totals = materialize(
        _compute_close_totals(deliveries, delay), open_month=F.max("last_close")
    )
    monthly_totals = totals.frame.dropna(subset=["sale_month"])
    is_frozen = F.col("sale_month") < F.lit(totals.metrics["open_month"]).cast("date")
    close_totals = monthly_totals.select(
        *_KEYS, "closed_rows", "closed_sales", is_frozen.alias("frozen")
    )

    month_key = month_partition_key("sale_month")
    closed = Snapshot.latest(spark, posixpath.join(path, "closed"))
    frozen_months = closed.parts_named(
        closed.read(like=close_totals).filter("frozen").select(month_key)
    )
    updates = close_totals.filter(
        ~month_key.cast("string").isin(frozen_months)
    ).repartition("sale_month")
    closed = closed.replace_parts(
        closed.parts.keys() - frozen_months, updates, month_key
    )

    current_totals = monthly_totals.select(
        *_KEYS, "final_rows", "late_sales", "final_sales"
    )
    combined = closed.read().unionByName(current_totals, allowMissingColumns=True)
    row_counts = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("closed_rows", "final_rows")
    ]
    closed_sales, late_sales, final_sales = (
        F.zeroifnull(F.sum(f"{prefix}_sales")) for prefix in ("closed", "late", "final")
    )
    changes = combined.groupBy(*_KEYS).agg(
        *row_counts,
        closed_sales.alias("closed_sales"),
        late_sales.alias("late_sales"),
        round_to_cents(final_sales - closed_sales - late_sales).alias(
            "correction_sales"
        ),
        final_sales.alias("final_sales"),
    )
    with_sales = changes.filter(F.col("closed_rows") + F.col("final_rows") > 0)
    return (
        Snapshot.latest(spark, posixpath.join(path, "changes"))
        .overwrite(with_sales)
        .read()
    )


def _compute_close_totals(deliveries: DataFrame, delay: timedelta) -> DataFrame:
    """Compute closed and final row counts and sales, plus late sales, per month and cell."""
    first_close = F.col("first_close")
    sale_month = F.col("sale_month")
    is_final = F.col("replaced_at").isNull()
    is_closed = (first_close <= sale_month) & (
        is_final | (F.col("replaced_at") > sale_month)
    )
    is_late = is_final & (F.col("known_from") > sale_month)
    conditions = {"closed": is_closed, "late": is_late, "final": is_final}
    sales_aggs = [
        round_to_cents(
            F.zeroifnull(F.sum(F.when(condition, finite_or_null("total_amount"))))
        ).alias(f"{prefix}_sales")
        for prefix, condition in conditions.items()
    ]
    return (
        _build_version_history(deliveries.select("sale_id", *_ORDER), delay)
        .withColumn("sale_month", month_start("sold_at"))
        .groupBy(*_KEYS)
        .agg(
            F.count_if(is_closed).alias("closed_rows"),
            F.count_if(is_final).alias("final_rows"),
            *sales_aggs,
            F.max(first_close).alias("last_close"),
        )
    )


def _build_version_history(versions: DataFrame, delay: timedelta) -> DataFrame:
    """Keep each sale's latest version per ``first_close``; add ``known_from`` and ``replaced_at``.

    All windows share one shuffle on ``sale_id``. Hot keys are deduplicated first to avoid skewed
    partitions, and rows with a null ID bypass the shuffle if null is itself a hot key.
    """
    first_close_expr = F.trunc(
        (F.col("loaded_at") - F.lit(delay)).cast("date"), "month"
    )

    def deduplicate_per_close(df: DataFrame, *sale_keys: str) -> DataFrame:
        with_first_close = df.withColumn("first_close", first_close_expr)
        return select_current_versions(
            with_first_close, [*sale_keys, "first_close"], _ORDER
        )

    has_id = F.col("sale_id").isNotNull()
    hot_keys = find_hot_keys(versions, ["sale_id"])
    is_hot, null_is_hot = (
        F.xxhash64(key).isin(hot_keys) for key in ("sale_id", F.lit(None))
    )
    deduped_hot_rows = deduplicate_per_close(
        versions.filter(is_hot & has_id), "sale_id"
    ).drop("first_close")
    by_sale = (
        versions.filter(~is_hot).unionByName(deduped_hot_rows).repartition("sale_id")
    )
    # Each null-ID row is a distinct sale. Assign surrogate keys after the shuffle for retry safety.
    with_surrogate_key = by_sale.withColumn(
        "own_sale", F.when(~has_id, F.monotonically_increasing_id())
    )

    first_close = F.col("first_close")
    sale_window = Window.partitionBy("sale_id", "own_sale").orderBy(first_close)
    history = deduplicate_per_close(
        with_surrogate_key, "sale_id", "own_sale"
    ).withColumns(
        {
            "known_from": F.first(first_close).over(sale_window),
            "replaced_at": F.lead(first_close).over(sale_window),
        }
    )
    null_id_rows = versions.filter(null_is_hot & ~has_id).withColumn(
        "first_close", first_close_expr
    )
    return history.unionByName(
        null_id_rows.withColumn("known_from", first_close), allowMissingColumns=True
    )
