"""Ingest CSV files from landing folders into tables for downstream jobs."""

import logging
import math
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import create_literal_df
from tillroll.functions.csv_text import HEADER_OK
from tillroll.operators.normalize import normalize_sales, parse_time_columns
from tillroll.operators.summaries import aggregate_sales, with_mean_margin
from tillroll.runtime.checkpoints import materialize
from tillroll.schema import CANONICAL_COLUMNS, resolve_columns
from tillroll.sinks.catalog_table import save_sales_table
from tillroll.sinks.snapshots import Snapshot
from tillroll.sources.csv_folder import read_csv_text, report_hidden_paths
from tillroll.sources.mixed_csv import (
    list_files,
    read_layouts,
    read_mixed_sales,
    skipped_files,
)

log = logging.getLogger(__name__)

# A backlog is processed in batches of roughly this many files, each committed separately.
FILES_PER_LOAD = 20_000


def load_csv_table(spark: SparkSession, folder: str, table: str, location: str) -> None:
    """Overwrite a catalog table with typed, canonical records from CSV files sharing a header.

    Records with an invalid ``sold_at`` are retained in the partition for unknown months.
    """
    raw_df = read_csv_text(spark, folder)
    source_cols = filter(None, resolve_columns(raw_df.columns).values())
    aliases = [name for name in source_cols if name.lower() not in CANONICAL_COLUMNS]
    sales = normalize_sales(raw_df, finite_only=True).drop(*aliases)
    save_sales_table(parse_time_columns(sales, "sold_at"), table, location)


def summarize_mixed_folder(
    spark: SparkSession, folder: str, skipped_table: str
) -> DataFrame:
    """Summarize a folder by category and region, parsing each file with its own header.

    Unusable files are recorded in ``skipped_table`` along with the reason.
    """
    layouts = read_layouts(spark, folder)
    Snapshot.latest(spark, skipped_table).overwrite(skipped_files(layouts))
    return with_mean_margin(aggregate_sales(read_mixed_sales([folder], layouts)))


class FileLoader:
    """Appends files from a landing folder to a canonical table, exactly once per path.

    A ledger tracks each file as ``loaded``, ``rejected`` (invalid header) or ``skipped`` (a file
    name that Spark cannot read). Data is written first, to a part named after the next ledger
    version. If the run fails before the ledger commit, the retry derives the same name and
    overwrites that part instead of duplicating it. Only parts recorded in the ledger are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target: str,
        files_per_load: int = FILES_PER_LOAD,
    ):
        self.spark = spark
        self.folder = folder
        self.files_per_load = files_per_load
        self._sales_path = posixpath.join(target, "sales")
        self._ledger_path = posixpath.join(target, "ledger")

    def run(self) -> int:
        """Load all files not yet in the ledger and return the number of new files."""
        hidden_path_rows = zip(report_hidden_paths(self.spark, self.folder))
        files = list_files(self.spark, self.folder).unionByName(
            create_literal_df(self.spark, hidden_path_rows, "file_path string"),
            allowMissingColumns=True,
        )
        ledger = Snapshot.latest(self.spark, self._ledger_path)
        new_files = materialize(
            files.join(ledger.read(like=files), "file_path", "left_anti")
        )
        # The first run creates the table and the ledger even if no file has arrived yet.
        num_batches = max(
            math.ceil(new_files.rows / self.files_per_load), 0 if ledger.version else 1
        )
        for batch_index in range(num_batches):
            batch_files = new_files.frame.filter(
                F.pmod(F.xxhash64("file_path"), F.lit(num_batches)) == batch_index
            )
            ledger = self._load(batch_files, ledger)
        log.info("%d new files in %s", new_files.rows, self.folder)
        return new_files.rows

    def sales(self) -> DataFrame:
        """Return the loaded rows, each with its source ``file_path``."""
        return Snapshot.latest(self.spark, self._sales_path).read()

    def audit(self) -> DataFrame:
        """Return the ledger with each file's current row count in the sales table."""
        ledger = Snapshot.latest(self.spark, self._ledger_path).read()
        counts = (
            self.sales().groupBy("file_path").agg(F.count("*").alias("rows_in_table"))
        )
        return ledger.join(counts, "file_path", "left").fillna({"rows_in_table": 0})

    def _load(self, files: DataFrame, ledger: Snapshot) -> Snapshot:
        part_name = f"load-{ledger.version + 1}"
        is_readable = F.col("file_uri").isNotNull()
        path_rows = files.filter(is_readable).select("file_path").collect()
        paths = [posixpath.join(self.folder, name) for (name,) in path_rows]
        layouts = read_layouts(self.spark, self.folder, paths)
        table = Snapshot.latest(self.spark, self._sales_path)
        table = table.put_part(part_name, read_mixed_sales(paths, layouts))

        status = F.when(F.col("status") == HEADER_OK, "loaded").when(
            is_readable, "rejected"
        )
        file_stats = layouts.select("file_path", "status", "records").join_side()
        entries = files.join(file_stats, "file_path", "left").select(
            "file_path",
            status.otherwise("skipped").alias("status"),
            F.when(is_readable, F.coalesce("records", F.lit(0))).alias("records"),
        )
        ledger = self._record(ledger, part_name, entries)
        table.compacted()
        return ledger.compacted()

    def _record(self, ledger: Snapshot, part_name: str, entries: DataFrame) -> Snapshot:
        return ledger.put_part(part_name, entries.hint("rebalance"))
