"""Read a landing folder of CSV files with different headers.

A first pass parses only the headers, counts each file's records and infers its *layout*: the
mapping from canonical columns to field positions. All files are then read by position and joined
to their layouts to resolve the columns. The query plan is the same for any number of headers.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import create_literal_df
from tillroll.functions.csv_text import (
    HEADER_OK,
    first_position,
    lowercase_names,
    parse_header,
    header_status,
    parse_fields,
)
from tillroll.functions.numbers import margin_percent
from tillroll.operators.joins import join_lookup
from tillroll.operators.normalize import normalize_sales
from tillroll.runtime.checkpoints import MeasuredFrame, materialize
from tillroll.runtime.files import escape_glob
from tillroll.schema import CANONICAL_COLUMNS, CATEGORY, COLUMN_RULES, PROFIT
from tillroll.sources.csv_folder import (
    flag_header_lines,
    read_text,
    relative_path,
    report_hidden_paths,
    text_schema,
)

log = logging.getLogger(__name__)

# Status for paths whose name starts with an underscore or a dot, which Spark cannot read.
HIDDEN_NAME = "hidden_name"


def read_mixed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all valid files under ``folder`` as canonical sales with a ``file_path`` column."""
    layouts = read_layouts(spark, folder)
    if layouts.metrics["skipped"] == layouts.rows:
        raise FileNotFoundError(f"no file below {folder} has a usable header")
    return read_mixed_sales([folder], layouts)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_uri`` and relative ``file_path`` of each non-empty file without opening it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.load(escape_glob(folder)).select(
        F.col("_metadata.file_path").alias("file_uri"),
        relative_path(spark, folder).alias("file_path"),
    )


def read_layouts(
    spark: SparkSession, folder: str, paths: Sequence[str] | None = None
) -> MeasuredFrame:
    """Return the layout and record count of each file in ``folder``, or in ``paths`` if given.

    ``status`` is either ``ok`` or the reason the file is skipped.
    """
    text_df = read_text(spark, [folder] if paths is None else paths)
    lines = flag_header_lines(text_df, relative_path(spark, folder).alias("file_path"))
    # Group by the header instead of aggregating it, so counting the lines needs no sort.
    line_counts = lines.groupBy(
        "file_uri",
        "file_path",
        F.when(F.col("is_header"), F.col("line")).alias("header"),
    ).count()
    headers = line_counts.groupBy("file_uri", "file_path").agg(
        F.max("header").alias("header"), (F.sum("count") - 1).alias("records")
    )
    if paths is None and (hidden_paths := report_hidden_paths(spark, folder)):
        hidden_df = create_literal_df(spark, zip(hidden_paths), "file_path string")
        headers = headers.unionByName(hidden_df, allowMissingColumns=True)

    names = F.col("names")
    positions = {CATEGORY: first_position(names, [CATEGORY])}
    positions |= {
        rule.name: first_position(names, rule.candidates) for rule in COLUMN_RULES
    }
    margin_source = F.element_at(names, positions["profit_margin"])
    layouts = headers.withColumn(
        "names", lowercase_names(parse_header(F.col("header")))
    ).select(
        "file_uri",
        "file_path",
        F.when(names.isNull(), HIDDEN_NAME)
        .otherwise(header_status(names))
        .alias("status"),
        "records",
        F.size(names).alias("width"),
        (margin_source == PROFIT).alias("margin_is_profit"),
        *[position.alias(f"{name}_at") for name, position in positions.items()],
    )
    skipped_path = F.when(F.col("status") != HEADER_OK, F.col("file_path"))
    materialized = materialize(
        layouts,
        widest=F.max("width"),
        skipped=F.count(skipped_path),
        first=F.min(skipped_path),
    )
    if skipped_count := materialized.metrics["skipped"]:
        message = "skipping %d of %d files for their header or name, such as %s"
        log.warning(
            message, skipped_count, materialized.rows, materialized.metrics["first"]
        )
    return materialized


def skipped_files(layouts: MeasuredFrame) -> DataFrame:
    """Return the ``file_path`` and ``reason`` for each skipped file."""
    skipped_df = layouts.frame.filter(F.col("status") != HEADER_OK)
    return skipped_df.select("file_path", F.col("status").alias("reason"))


def read_mixed_sales(paths: Sequence[str], layouts: MeasuredFrame) -> DataFrame:
    """Read the valid files at or under ``paths`` as canonical sales with a ``file_path`` column."""
    records = _read_fields(
        layouts.frame.sparkSession, paths, layouts.metrics["widest"] or 1
    )

    def extract_field(name: str, default: str | None) -> Column:
        position = F.col(f"{name}_at")
        value = F.when(position.isNull(), default).otherwise(
            F.element_at("fields", position)
        )
        return value.alias(name)

    raw_sales = (
        join_lookup(records, layouts, ["file_uri"])
        .filter(F.col("status") == HEADER_OK)
        .select(
            "file_path",
            "margin_is_profit",
            extract_field(CATEGORY, None),
            *[extract_field(rule.name, str(rule.default)) for rule in COLUMN_RULES],
        )
    )
    margin = F.col("profit_margin")
    derived_margin = F.when(
        F.col("margin_is_profit"), margin_percent(margin, F.col("total_amount"))
    )
    return (
        normalize_sales(raw_sales, finite_only=True)
        .withColumn("profit_margin", derived_margin.otherwise(margin))
        .select("file_path", *CANONICAL_COLUMNS)
    )


def _read_fields(
    spark: SparkSession, paths: Sequence[str], num_fields: int
) -> DataFrame:
    """Read each record's ``file_uri`` and first ``num_fields`` fields, regardless of the header."""
    schema = text_schema([f"field_{position}" for position in range(num_fields)])
    records = flag_header_lines(read_text(spark, paths)).filter(~F.col("is_header"))
    parsed_df = records.select(
        "file_uri", parse_fields(F.col("line"), schema).alias("parsed")
    )
    return parsed_df.select("file_uri", F.array("parsed.*").alias("fields"))
