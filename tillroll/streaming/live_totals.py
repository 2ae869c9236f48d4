"""Streaming aggregations that maintain running sales totals.

Spark's state store holds the running totals, updated from per-task partial sums. Writers always
emit full totals rather than increments, so replaying a batch after a restart is idempotent.
"""

import posixpath
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.dates import to_day
from tillroll.operators.items import SUMMARY_KEYS, to_items
from tillroll.operators.normalize import normalize_sales, parse_time_columns
from tillroll.operators.ranking import first_per_group
from tillroll.operators.summaries import (
    cell_summary,
    aggregate_sales,
    with_default_keys,
)
from tillroll.sinks.keyed_store import ItemStore
from tillroll.sinks.snapshots import Snapshot

ALLOWED_DELAY = timedelta(hours=72)

# Enough for the summary and daily totals, which keep one state row per group at any input volume.
SMALL_STATE_PARTITIONS = 4

_DAILY_GROUP_KEYS = ("sale_day", "region")


def build_summary_upsert_writer(
    feed: DataFrame, store: ItemStore, checkpoint_dir: str, *, finite_only: bool = False
) -> DataStreamWriter:
    """Build a writer that upserts the summary items changed by each batch."""
    sales = with_default_keys(
        normalize_sales(feed, finite_only=finite_only), SUMMARY_KEYS
    )
    return (
        to_items(cell_summary(aggregate_sales(sales)))
        .writeStream.outputMode("update")
        .foreachBatch(lambda items, _: store.upsert(items))
        .option("checkpointLocation", checkpoint_dir)
    )


def build_daily_region_totals_writers(
    feed: DataFrame,
    table: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> list[DataStreamWriter]:
    """Build two writers: one for on-time totals by day and region, and one for quarantined rows.

    A row is late if it was loaded more than ``allowed_delay`` after its sale. Late rows are
    counted but not summed, and go to ``quarantine_dir`` along with rows without a sale time.
    Lateness is evaluated per row rather than by a watermark, which clock skew on a single till
    could advance and which would make the totals depend on batch boundaries.
    """
    feed = parse_time_columns(feed, "sold_at", "loaded_at")
    is_late = F.col("loaded_at") > F.col("sold_at") + F.lit(allowed_delay)
    totals = (
        normalize_sales(feed, finite_only=True)
        .filter(F.col("sold_at").isNotNull())
        .groupBy(to_day("sold_at").alias("sale_day"), "region")
        .agg(
            F.count_if(~is_late).alias("on_time_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.sum(F.when(~is_late, F.col("total_amount"))).alias("total_sales"),
            F.sum(F.when(~is_late, F.col("quantity"))).alias("total_quantity"),
        )
    )
    Snapshot.latest(feed.sparkSession, table).declare(totals.schema)

    def upsert_batch(updated_totals: DataFrame, _: int) -> None:
        snapshot = Snapshot.latest(feed.sparkSession, table)
        existing_totals = snapshot.read(like=updated_totals).withColumn(
            "_stale", F.lit(True)
        )
        combined_df = existing_totals.unionByName(
            updated_totals.withColumn("_stale", F.lit(False))
        )
        snapshot.overwrite(
            first_per_group(combined_df, _DAILY_GROUP_KEYS, ["_stale"]).drop("_stale")
        )

    reason = F.when(F.col("sold_at").isNull(), "no_sale_time").when(is_late, "late")
    quarantined_df = feed.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )
    return [
        totals.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", posixpath.join(checkpoint_dir, "totals")),
        quarantined_df.writeStream.format("parquet").options(
            path=quarantine_dir,
            checkpointLocation=posixpath.join(checkpoint_dir, "diverted"),
        ),
    ]
