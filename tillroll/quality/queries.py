"""Predefined data quality checks over a directory of tables."""

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.quality.arrivals import check_daily_volumes, summarize_load_delays
from tillroll.quality.coverage import audit_coverage
from tillroll.quality.files import quarantine_records, resolve_headers
from tillroll.quality.mappings import describe_mappings
from tillroll.quality.numbers import quarantine_numbers
from tillroll.quality.outliers import find_price_outliers
from tillroll.quality.profile import profile_columns
from tillroll.quality.redeliveries import find_truncated_files, find_redeliveries
from tillroll.quality.repeats import gross_and_net_totals
from tillroll.quality.uploads import check_uploads
from tillroll.runtime.checkpoints import create_scratch_folder
from tillroll.runtime.parallel import run_concurrently
from tillroll.sources.tables import FEEDS, read_sales, read_table


def header_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each branch file's header and map its columns to the canonical schema."""
    return resolve_headers(read_table(spark, data_dir, "branch_csv_lines"))


def csv_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected branch file records with their location and rejection reason."""
    quarantine_path = posixpath.join(
        create_scratch_folder(spark, "quarantine"), "records"
    )
    return quarantine_records(
        read_table(spark, data_dir, "branch_csv_lines"), quarantine_path
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in both landing folders, flagging duplicates within each folder."""
    return find_redeliveries(_read_landing_lines(spark, data_dir), ["folder"])


def truncated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are a prefix of another in the same folder and so duplicate its sales."""
    return find_truncated_files(_read_landing_lines(spark, data_dir), ["folder"])


def column_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which canonical columns are kept, mapped, derived or defaulted for each feed."""
    feeds = run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in FEEDS]
    )
    return describe_mappings(dict(zip(FEEDS, feeds)))


def number_cast_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numbers in the text feed that casting to the canonical type would lose or change."""
    feed = read_table(spark, data_dir, "text_sales")
    return quarantine_numbers(
        feed, create_scratch_folder(spark, "numbers"), ["sale_id"]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null, blank, non-finite and distinct values of each sales table column."""
    return profile_columns(read_table(spark, data_dir, "retail_sales"))


def sales_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts and amounts excluded from the heatmap, by region and reason."""
    return audit_coverage(read_sales(spark, data_dir))


def summary_without_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per category and region before and after deduplication."""
    return gross_and_net_totals(read_sales(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose unit price differs from the product median by over a factor of ten."""
    sale_cols = ["sale_id", "product_id", "region", "quantity", "total_amount"]
    outliers = find_price_outliers(read_sales(spark, data_dir))
    return outliers.select(*sale_cols, "unit_price", "median_price", "product_rows")


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each region's row counts and amounts by the delay between sale and load."""
    return summarize_load_delays(read_sales(spark, data_dir))


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily row counts to each region's baseline, flagging missing or duplicate loads."""
    return check_daily_volumes(read_sales(spark, data_dir))


def depot_upload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each region's daily uploads, flagging those that were lost, partial, late or resent."""
    return check_uploads(read_table(spark, data_dir, "depot_sales"))


def _read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_lines, branch_lines = (
        read_table(spark, data_dir, table).withColumn("folder", F.lit(folder))
        for folder, table in [
            ("raw", "raw_csv_lines"),
            ("branches", "branch_csv_lines"),
        ]
    )
    return raw_lines.unionByName(branch_lines)
