"""CLI command handlers. Each handler returns the process exit code."""

import pkgutil
import posixpath
from argparse import Namespace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillroll.operators.items import PRODUCT_ITEM_KEYS, SUMMARY_KEYS
from tillroll.operators.normalize import normalize_sales
from tillroll.plans import month_close, publish, vetted_landing
from tillroll.plans.csv_load import FileLoader, load_csv_table
from tillroll.plans.folder_check import check_folder
from tillroll.plans.incremental import DailySummary, RunningSummary
from tillroll.plans.rollback import ReversibleSales
from tillroll.plans.rollup import OpenStore, run_rollup, table_stores
from tillroll.plans.sale_versions import SaleVersions
from tillroll.registry import discover_queries
from tillroll.runtime.files import escape_glob
from tillroll.runtime.session import build_stream_session
from tillroll.sinks.service_store import ServiceStore
from tillroll.sinks.snapshots import Snapshot
from tillroll.sources.csv_folder import read_header
from tillroll.sources.fallback import read_first_available, standard_sources
from tillroll.streaming import ingest, live_ranking, live_totals
from tillroll.streaming.feeds import (
    run_available_now,
    run_at_interval,
    stream_csv,
    stream_parquet,
)

OK, NEEDS_ATTENTION = 0, 1

INCREMENTAL_TABLES = {
    "summary": RunningSummary,
    "daily": DailySummary,
    "versions": SaleVersions,
}
STREAMING_JOBS = ("summary", "top-five", "daily", "drop-repeats", "ingest")


def rollup(spark: SparkSession, options: Namespace) -> int:
    """Roll up sales, publish the summary and the top five, and write the chart datasets."""
    report = run_rollup(
        spark,
        table=options.table,
        csv_folder=options.csv_folder,
        mixed_headers=options.mixed_headers,
        output_root=options.output_root,
        summary_store=options.summary_store,
        top_five_store=options.top_five_store,
        open_store=_make_store_factory(spark, options),
    )
    print(f"source: {report.source}", *report.counts, *report.columns, sep="\n")
    return NEEDS_ATTENTION if report.chart_failures else OK


def refresh_top_five(spark: SparkSession, options: Namespace) -> int:
    """Replace each region's stored top five, delete stale entries and output the change log."""
    sources = standard_sources(
        spark, options.table, options.csv_folder, options.mixed_headers
    )
    store = table_stores(spark, options.output_root)(
        options.top_five_store, PRODUCT_ITEM_KEYS
    )
    return _output_result(
        publish.refresh_top_five(read_first_available(sources).sales, store), options
    )


def load_table(spark: SparkSession, options: Namespace) -> int:
    """Overwrite a catalog table with typed records from CSV files that share a header."""
    load_csv_table(spark, options.csv_folder, options.table, options.location)
    return OK


def load_files(spark: SparkSession, options: Namespace) -> int:
    """Incrementally append new CSV files, parsing each with its own header."""
    print(f"new files: {FileLoader(spark, options.csv_folder, options.target).run()}")
    return OK


def check_files(spark: SparkSession, options: Namespace) -> int:
    """Report invalid headers, duplicate files and malformed records in a CSV folder."""
    issue_counts = check_folder(spark, options.csv_folder, options.output)
    for name, count in issue_counts._asdict().items():
        print(f"{name.replace('_', ' ')}: {count}")
    return NEEDS_ATTENTION if any(issue_counts) else OK


def publish_vetted(spark: SparkSession, options: Namespace) -> int:
    """Publish a CSV folder's summary, quarantining redelivered, malformed and duplicate records."""
    store = _make_store_factory(spark, options)(options.summary_store, SUMMARY_KEYS)
    report = vetted_landing.publish_vetted(
        spark, options.csv_folder, store, options.records
    )
    for outcome, count in sorted(report.records.items()):
        print(f"{outcome}: {count}")
    return OK


def load_history(spark: SparkSession, options: Namespace) -> int:
    """Load the latest sale versions from Parquet with rollback support and publish the summary."""
    sales_df = normalize_sales(_read_parquet(spark, options.parquet_folder))
    _open_reversible_sales(spark, options).load(sales_df)
    return OK


def withdraw_loads(spark: SparkSession, options: Namespace) -> int:
    """Roll back the loads in a date range from the sales history and its published summary."""
    rollback = _open_reversible_sales(spark, options).withdraw(
        options.start, options.end
    )
    print(
        f"withdrawn: {rollback.withdrawn.count()}\nrestored: {rollback.restored.count()}"
    )
    return OK


def close_months(spark: SparkSession, options: Namespace) -> int:
    """Freeze each month's totals at month-end close and output post-close adjustments."""
    sales_df = normalize_sales(_read_parquet(spark, options.parquet_folder))
    delay = timedelta(hours=options.delay_hours)
    return _output_result(
        month_close.close_months(spark, sales_df, options.target, delay), options
    )


def apply_load(spark: SparkSession, options: Namespace) -> int:
    """Merge one batch of Parquet sales into a running summary, daily totals or sale versions."""
    batch_df = normalize_sales(_read_parquet(spark, options.parquet_folder))
    applied = INCREMENTAL_TABLES[options.kind](spark, options.target).apply(
        batch_df, options.load_id
    )
    print(f"load {options.load_id}: {'applied' if applied else 'already applied'}")
    return OK


def stream(spark: SparkSession, options: Namespace) -> int:
    """Run a streaming job that updates its output as files arrive in a folder."""
    if options.job in ("summary", "daily"):
        spark = build_stream_session(spark, live_totals.SMALL_STATE_PARTITIONS)
    if options.csv_folder:
        stream_df = stream_csv(
            spark, options.csv_folder, read_header(spark, options.csv_folder)
        )
    else:
        schema = _read_parquet(spark, options.parquet_folder).schema
        stream_df = stream_parquet(spark, options.parquet_folder, schema)
    writers = _build_stream_writers(stream_df, options)
    if options.every:
        run_at_interval(*writers, every=options.every)
    else:
        run_available_now(*writers)
    return OK


def query(spark: SparkSession, options: Namespace) -> int:
    """Run a predefined query over a folder of Parquet tables."""
    return _output_result(
        discover_queries()[options.name](spark, options.data_dir), options
    )


def show(spark: SparkSession, options: Namespace) -> int:
    """Show or export the latest snapshot of a store or other output table."""
    open_table = INCREMENTAL_TABLES.get(options.kind, Snapshot.latest)
    return _output_result(open_table(spark, options.path).read(), options)


def unused_folders(spark: SparkSession, options: Namespace) -> int:
    """List the data folders that a table's latest snapshot no longer references."""
    for folder in Snapshot.latest(spark, options.path).unused_folders():
        print(folder)
    return OK


def _build_stream_writers(
    stream_df: DataFrame, options: Namespace
) -> list[DataStreamWriter]:
    table_path = posixpath.join(options.output_root, "live", options.job)
    checkpoint_path = posixpath.join(options.output_root, "progress", options.job)
    is_csv = bool(options.csv_folder)
    match options.job:
        case "summary":
            store = _make_store_factory(stream_df.sparkSession, options)(
                options.summary_store, SUMMARY_KEYS
            )
            return [
                live_totals.build_summary_upsert_writer(
                    stream_df, store, checkpoint_path, finite_only=is_csv
                )
            ]
        case "top-five":
            return [
                live_ranking.live_top_products(stream_df, table_path, checkpoint_path)
            ]
        case "daily":
            return live_totals.build_daily_region_totals_writers(
                stream_df, table_path, f"{table_path}-diverted", checkpoint_path
            )
        case "drop-repeats":
            return [ingest.build_dedup_writer(stream_df, table_path, checkpoint_path)]
        case _:
            extra_columns = ("file_path",) if is_csv else ()
            return [
                ingest.build_canonical_writer(
                    stream_df, table_path, checkpoint_path, extra_columns
                )
            ]


def _make_store_factory(spark: SparkSession, options: Namespace) -> OpenStore:
    if options.writer is None:
        return table_stores(spark, options.output_root)
    open_writer = pkgutil.resolve_name(options.writer)
    return lambda name, keys: ServiceStore(partial(open_writer, name), keys)


def _open_reversible_sales(spark: SparkSession, options: Namespace) -> ReversibleSales:
    store = table_stores(spark, options.output_root)(
        options.summary_store, SUMMARY_KEYS
    )
    return ReversibleSales(spark, posixpath.join(options.output_root, "history"), store)


def _read_parquet(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(escape_glob(folder), recursiveFileLookup=True)


def _output_result(df: DataFrame, options: Namespace) -> int:
    if options.output:
        df.write.save(options.output, options.format, header=True, escape='"')
    else:
        df.show(options.rows, truncate=False)
    return OK
