"""Incrementally maintained sales summaries.

Each load's ID is committed atomically with its changes. A replayed load is skipped, and a failed
run leaves the previous state intact.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import to_day, month_partition_key
from tillroll.operators.normalize import parse_time_columns, nullify_non_finite
from tillroll.operators.summaries import (
    CELL_KEYS,
    MEASURES,
    merge_partial_aggregates,
    aggregate_sales,
    with_mean_margin,
)
from tillroll.runtime.checkpoints import checkpoint
from tillroll.runtime.session import get_shuffle_partitions
from tillroll.sinks.snapshots import Snapshot

_DAY_KEYS = ("sale_day", "region")


class RunningSummary:
    """Cumulative sales summary by category and region across all applied loads."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def apply(self, batch_df: DataFrame, load_id: str) -> bool:
        """Merge canonical sales with a ``loaded_at`` column. Return False for a replayed load."""
        state = Snapshot.latest(self.spark, self.path)
        if state.has_applied(load_id):
            return False
        parsed_df = parse_time_columns(batch_df, "loaded_at")
        new_aggs = aggregate_sales(
            parsed_df, CELL_KEYS, F.max("loaded_at").alias("last_loaded_at")
        )
        combined = state.read(like=new_aggs).unionByName(new_aggs)
        last_loaded_at = F.max("last_loaded_at").alias("last_loaded_at")
        state.overwrite(
            merge_partial_aggregates(combined, CELL_KEYS, last_loaded_at), load_id
        )
        return True

    def read(self) -> DataFrame:
        """Return the summary, which matches a full recomputation over all loads."""
        summary = with_mean_margin(Snapshot.latest(self.spark, self.path).read())
        return summary.select(*CELL_KEYS, "row_count", *MEASURES, "last_loaded_at")


class DailySummary:
    """Sales per day and region, partitioned by sale month, with no cutoff for late data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def apply(self, batch_df: DataFrame, load_id: str) -> bool:
        """Merge canonical sales, rewriting only affected months. Return False for a replay."""
        table = Snapshot.latest(self.spark, self.path)
        if table.has_applied(load_id):
            return False
        parsed_df = parse_time_columns(nullify_non_finite(batch_df), "sold_at")
        with_sale_day = parsed_df.withColumn("sale_day", to_day("sold_at"))
        month_key = month_partition_key("sale_day")
        num_partitions = get_shuffle_partitions(self.spark)
        new_aggs = checkpoint(
            aggregate_sales(with_sale_day, _DAY_KEYS, F.count("*").alias("added_rows"))
        )
        affected_months = table.parts_named(new_aggs.select(month_key))

        existing_aggs = table.read(affected_months, like=new_aggs).select(
            *new_aggs.columns
        )
        combined = existing_aggs.withColumn("added_rows", F.lit(0)).unionByName(
            new_aggs
        )
        # Repartition by month so one task merges each month's totals and writes a single file.
        by_month = combined.withColumn("month", month_key).repartition(
            num_partitions, "month"
        )
        added_rows = F.sum("added_rows").alias("added_rows")
        merged = merge_partial_aggregates(
            by_month, ["month", *_DAY_KEYS], added_rows
        ).drop("month")
        table.replace_parts(
            affected_months,
            merged.withColumn("load_id", F.lit(load_id)),
            month_key,
            load_id,
        )
        return True

    def read(self) -> DataFrame:
        """Return the totals, each marked ``new``, ``revised`` or ``kept`` by the latest load."""
        table = Snapshot.latest(self.spark, self.path)
        totals = table.read()
        added_rows = F.when(
            F.col("load_id") == table.last_batch, F.col("added_rows")
        ).otherwise(0)
        status = (
            F.when(added_rows == 0, "kept")
            .when(added_rows == F.col("row_count"), "new")
            .otherwise("revised")
        )
        return totals.select(
            *_DAY_KEYS,
            "row_count",
            added_rows.alias("added_rows"),
            "total_sales",
            "total_quantity",
            status.alias("status"),
        )
