"""Entry points that run the batch jobs against a folder of tables.

Each writes to its own scratch folder and reads the output back, so it is safe for trial runs.
To persist the output, call the underlying jobs with your own paths.
"""

import posixpath
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import create_literal_df
from tillroll.functions.dates import in_period
from tillroll.functions.numbers import finite_or_null
from tillroll.operators.items import (
    PRODUCT_ITEM_KEYS,
    SUMMARY_KEYS,
    compare_items,
    cast_decimals_to_double,
    find_key_collisions,
    non_null_attribute_names,
    build_summary_items,
    to_items,
)
from tillroll.operators.ranking import rank_top_products, product_totals
from tillroll.operators.summaries import aggregate_sales, with_default_keys
from tillroll.plans.incremental import DailySummary, RunningSummary
from tillroll.plans.month_close import CLOSING_DELAY, close_months
from tillroll.plans.publish import (
    publish_summary,
    publish_top_five,
    refresh_top_five,
    compute_rollup,
)
from tillroll.plans.rollback import ReversibleSales
from tillroll.plans.rollup import OutputCount, result_counts, run_rollup, table_stores
from tillroll.plans.sale_versions import SaleVersions
from tillroll.runtime.checkpoints import materialize, create_scratch_folder
from tillroll.runtime.files import Folder
from tillroll.runtime.parallel import run_concurrently
from tillroll.sinks.catalog_table import create_scratch_database
from tillroll.sinks.chart_datasets import (
    PLOTS,
    read_charts,
    require_written,
    write_charts,
)
from tillroll.sinks.item_folder import export_items
from tillroll.sinks.keyed_store import TableStore
from tillroll.sources.tables import read_sales, read_table, table_path

STORE_KEYS = {"summary_store": SUMMARY_KEYS, "top_five_store": PRODUCT_ITEM_KEYS}


def copy_store(
    spark: SparkSession, data_dir: str, name: str, output_root: str | None = None
) -> TableStore:
    """Create a writable store seeded from the table ``name`` in ``data_dir``."""
    open_store = table_stores(spark, output_root or create_scratch_folder(spark, name))
    return open_store(name, STORE_KEYS[name]).load(read_table(spark, data_dir, name))


def copy_stores(
    spark: SparkSession, data_dir: str, output_root: str
) -> list[TableStore]:
    """Create writable copies of the summary store and the top-five store."""
    copy_tasks = [
        partial(copy_store, spark, data_dir, name, output_root) for name in STORE_KEYS
    ]
    return run_concurrently(spark, *copy_tasks)


def split_into_loads(
    sales: DataFrame, boundaries: Sequence[date]
) -> Iterator[tuple[DataFrame, str]]:
    """Split ``sales`` by ``loaded_at`` at ``boundaries``, yielding each load and its ID."""
    for start, end in pairwise([None, *boundaries, None]):
        yield sales.filter(
            in_period("loaded_at", start, end)
        ), f"{start or ''}..{end or ''}"


def sales_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full rollup on the catalog table and return row and unit counts per output."""
    table = f"{create_scratch_database(spark)}.retail_sales"
    location = Folder(spark, table_path(data_dir, "retail_sales")).qualified_path()
    spark.catalog.createTable(table, location, "parquet")
    output_root = create_scratch_folder(spark, "rollup")
    copy_stores(spark, data_dir, output_root)
    report = run_rollup(spark, table=table, csv_folder=None, output_root=output_root)
    return _counts_frame(spark, report.counts)


def profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and unit counts for the input and each result, without publishing."""
    return _counts_frame(
        spark, result_counts(compute_rollup(read_sales(spark, data_dir)))
    )


def summary_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the till feed's summary and return the contents of the summary store."""
    store = copy_store(spark, data_dir, "summary_store")
    publish_summary(read_sales(spark, data_dir, "till_sales"), store)
    return cast_decimals_to_double(store.read())


def top_five_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the till feed's top five products per region and return the store's contents."""
    store = copy_store(spark, data_dir, "top_five_store")
    publish_top_five(read_sales(spark, data_dir, "till_sales"), store)
    return cast_decimals_to_double(store.read())


def top_five_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each region's top five, deleting stale products, and return the change log."""
    store = copy_store(spark, data_dir, "top_five_store")
    return refresh_top_five(read_sales(spark, data_dir), store)


def chart_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four chart datasets and return their data points."""
    output_root = create_scratch_folder(spark, "charts")
    require_written(
        write_charts(
            materialize(aggregate_sales(read_sales(spark, data_dir))), output_root
        )
    )
    return read_charts(spark, output_root)


def chart_republish_job(
    spark: SparkSession, data_dir: str, first_run_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Publish charts as of ``first_run_date``, overwrite them, and return per-chart statistics."""
    output_root = create_scratch_folder(spark, "charts")
    sales = read_sales(spark, data_dir)
    for loaded_sales in (
        sales.filter(in_period("loaded_at", None, first_run_date)),
        sales,
    ):
        require_written(
            write_charts(materialize(aggregate_sales(loaded_sales)), output_root)
        )
    location = F.concat_ws("/", F.lit(PLOTS), "chart").alias("location")
    return (
        read_charts(spark, output_root)
        .groupBy("chart", location)
        .agg(
            F.count("*").alias("points"),
            F.count(finite_or_null("value")).alias("finite_points"),
            F.sum(finite_or_null("value")).alias("value_sum"),
        )
    )


def summary_store_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the summary publish and return each key's action with its old and new values."""
    stored_items = read_table(spark, data_dir, "summary_store")
    changes = compare_items(
        stored_items,
        build_summary_items(aggregate_sales(read_sales(spark, data_dir))),
        SUMMARY_KEYS,
    )
    labels = {
        "total_sales": "sales",
        "avg_profit_margin": "margin",
        "total_quantity": "quantity",
    }
    value_cols = [
        F.col(side)[attribute].alias(f"{side}_{label}")
        for attribute, label in labels.items()
        for side in ("old", "new")
    ]
    return cast_decimals_to_double(changes.select(*SUMMARY_KEYS, "action", *value_cols))


def item_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys in either store that multiple result rows would be written to."""
    sales = read_sales(spark, data_dir)

    def label_collisions(
        store_name: str, collisions: DataFrame, item_key: str
    ) -> DataFrame:
        key = F.col(item_key).alias("item_key")
        return collisions.select(
            F.lit(store_name).alias("store"), "region", key, "result_rows", "units"
        )

    summary = find_key_collisions(
        aggregate_sales(sales), SUMMARY_KEYS, "total_quantity"
    )
    top_five = find_key_collisions(
        rank_top_products(product_totals(sales)), PRODUCT_ITEM_KEYS, "units_sold"
    )
    return label_collisions("summary", summary, "category").unionByName(
        label_collisions("top_five", top_five, "product_id")
    )


def store_item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export partner sales as store items and return them with their non-null attribute counts."""
    folder = posixpath.join(create_scratch_folder(spark, "export"), "items")
    items = export_items(to_items(read_table(spark, data_dir, "partner_sales")), folder)
    return items.withColumn("attribute_count", F.size(non_null_attribute_names(items)))


def sale_versions_merge(
    spark: SparkSession, data_dir: str, boundaries: Sequence[date] = (date(2024, 7, 1),)
) -> DataFrame:
    """Merge loads incrementally and return the current version of each sale."""
    table = SaleVersions(spark, create_scratch_folder(spark, "versions"))
    deliveries = read_table(spark, data_dir, "retail_sales").drop("note")
    for batch_df, load_id in split_into_loads(deliveries, boundaries):
        table.apply(batch_df, load_id)
    return table.read()


def load_rollback_job(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 6, 1),
    end: date = date(2024, 7, 1),
) -> DataFrame:
    """Roll back a period's loads and return the stored summary with before and after row counts."""
    store = TableStore(
        spark, create_scratch_folder(spark, "summary_store"), SUMMARY_KEYS
    )
    sales = ReversibleSales(spark, create_scratch_folder(spark, "sales"), store)
    sales.load(read_sales(spark, data_dir).drop("note"))
    before_df = sales.read()
    restored_df = sales.withdraw(start, end).restored

    dfs_by_metric = {
        "old_rows": before_df,
        "row_count": sales.read(),
        "restored_rows": restored_df,
    }
    tagged_dfs = [
        df.withColumn("counts_as", F.lit(name)) for name, df in dfs_by_metric.items()
    ]
    counts = (
        with_default_keys(reduce(DataFrame.unionByName, tagged_dfs), SUMMARY_KEYS)
        .groupBy(*SUMMARY_KEYS)
        .agg(
            *[
                F.count_if(F.col("counts_as") == name).alias(name)
                for name in dfs_by_metric
            ]
        )
    )
    stored_items = cast_decimals_to_double(
        store.read(like=build_summary_items(aggregate_sales(before_df)))
    )
    return counts.join(stored_items, list(SUMMARY_KEYS), "left")


def month_close_job(
    spark: SparkSession, data_dir: str, delay: timedelta = CLOSING_DELAY
) -> DataFrame:
    """Return each month's totals at close, with subsequent late sales and corrections."""
    return close_months(
        spark,
        read_sales(spark, data_dir),
        create_scratch_folder(spark, "months"),
        delay,
    )


def incremental_summary_merge(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[date] = (date(2024, 1, 1), date(2024, 12, 1)),
) -> DataFrame:
    """Build the summary incrementally, replaying the last load to simulate a retry."""
    summary = RunningSummary(spark, create_scratch_folder(spark, "summary"))
    loads = list(split_into_loads(read_sales(spark, data_dir), boundaries))
    for batch_df, load_id in [*loads, loads[-1]]:
        summary.apply(batch_df, load_id)
    return summary.read()


def late_rows_backfill(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[date] = (date(2024, 12, 1),),
) -> DataFrame:
    """Return the daily summary per region, showing which days the last load added or revised."""
    summary = DailySummary(spark, create_scratch_folder(spark, "daily"))
    for batch_df, load_id in split_into_loads(read_sales(spark, data_dir), boundaries):
        summary.apply(batch_df, load_id)
    return summary.read()


def _counts_frame(spark: SparkSession, counts: Sequence[OutputCount]) -> DataFrame:
    return create_literal_df(
        spark, counts, "output string, row_count bigint, units bigint"
    )
