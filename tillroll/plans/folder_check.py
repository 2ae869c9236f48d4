"""Data quality checks for a landing folder, run before ingestion."""

import posixpath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.csv_text import HEADER_OK
from tillroll.quality.files import quarantine_records, resolve_headers
from tillroll.quality.redeliveries import find_truncated_files, find_redeliveries
from tillroll.runtime.parallel import run_concurrently
from tillroll.sources.text_lines import read_lines


class FolderCheckResult(NamedTuple):
    """Counts of data quality issues found in a landing folder."""

    unusable_files: int
    repeated_files: int
    cut_short_files: int
    refused_records: int


def check_folder(
    spark: SparkSession, folder: str, output_root: str
) -> FolderCheckResult:
    """Write ``headers``, ``deliveries``, ``cut_short`` and ``records`` under a new ``output_root``.

    These report each file's column mapping, duplicate files, truncated copies of other files, and
    record validity. The landing folder is read once and is not modified.
    """
    lines = read_lines(spark, folder)

    def write_and_count_issues(report: DataFrame, name: str, is_issue: Column) -> int:
        observation = Observation()
        observed_df = report.observe(
            observation, F.count_if(is_issue).alias("findings")
        )
        observed_df.write.parquet(posixpath.join(output_root, name))
        return observation.get["findings"]

    issue_counts = run_concurrently(
        spark,
        lambda: write_and_count_issues(
            resolve_headers(lines), "headers", F.col("status") != HEADER_OK
        ),
        lambda: write_and_count_issues(
            find_redeliveries(lines), "deliveries", F.col("is_repeat")
        ),
        lambda: write_and_count_issues(
            find_truncated_files(lines), "cut_short", F.lit(True)
        ),
        lambda: quarantine_records(
            lines, posixpath.join(output_root, "records")
        ).count(),
    )
    return FolderCheckResult(*issue_counts)
