"""Read a landing folder as numbered lines for file validation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.runtime.checkpoints import checkpoint, materialize
from tillroll.sources.csv_folder import read_text, relative_path, report_hidden_paths

_SPLIT_KEYS = ("file_path", "split_start")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_path``, 1-based ``line_no`` and ``line_text`` for every line under ``folder``.

    Large files are read in several splits. Lines are numbered within each split and offset by the
    line count of the preceding splits, so no single task has to sort or hold an entire file.
    """
    report_hidden_paths(spark, folder)
    lines = checkpoint(
        read_text(spark, [folder]).select(
            relative_path(spark, folder).alias("file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    offset = F.sum(F.count("*")).over(cumulative_window) - F.max("serial")
    split_offsets = materialize(lines.groupBy(*_SPLIT_KEYS).agg(offset.alias("shift")))
    return join_lookup(lines, split_offsets, _SPLIT_KEYS).select(
        "file_path", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )
