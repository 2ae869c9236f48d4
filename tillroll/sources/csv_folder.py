"""Readers for a landing folder of CSV files that all have the same header."""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions.csv_text import (
    CSV_DIALECT,
    lowercase_names,
    parse_header,
    parse_fields,
)
from tillroll.runtime.files import Folder, escape_glob
from tillroll.schema import require_distinct

log = logging.getLogger(__name__)


def read_csv_text(
    spark: SparkSession, folder: str, *, with_path: bool = False
) -> DataFrame:
    """Read all CSV records under ``folder`` as string columns named by the header.

    Every non-empty line after a file's header is a record, even if it has only spaces. Empty and
    missing fields are null, and extra fields are dropped. A file with a mismatched header fails
    the job that reads it. ``with_path`` adds the relative ``file_path`` as the first column.
    """
    columns = read_header(spark, folder)
    report_hidden_paths(spark, folder)
    return parse_csv_records(
        read_text(spark, [folder]), columns, folder if with_path else None
    )


def read_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively read the files in ``paths`` as lines. Large files are split across tasks."""
    return spark.read.text(
        [escape_glob(path) for path in paths], recursiveFileLookup=True
    )


def read_header(spark: SparkSession, folder: str) -> list[str]:
    """Return the unmodified column names from one of the folder's files.

    Spark's CSV reader adds numeric suffixes to duplicate names, which would make an ambiguous
    amount column look missing and default the sales amounts to zero.
    """
    first_splits_df = read_text(spark, [folder]).filter(
        in_first_split() & (F.col("value") != "")
    )
    header = first_splits_df.select(parse_header(F.col("value"))).first()
    if header is None:
        raise FileNotFoundError(f"no file below {folder} has a header")
    require_distinct(header[0])
    return header[0]


def parse_csv_records(
    df: DataFrame, columns: Sequence[str], folder: str | None = None
) -> DataFrame:
    """Parse batch or streaming text lines as CSV, adding ``file_path`` if ``folder`` is given."""
    path_cols = (
        [relative_path(df.sparkSession, folder).alias("file_path")] if folder else []
    )
    lines_df = flag_header_lines(df, *path_cols)
    line = F.col("line")
    header_ok = lowercase_names(parse_header(line)) == F.lit(
        [name.lower() for name in columns]
    )
    error_message = F.concat(
        F.lit(f"header does not conform to {list(columns)} in "), "file_uri"
    )
    is_record = F.when(~F.col("is_header"), True).when(header_ok, False)
    return (
        lines_df.filter(is_record.otherwise(F.raise_error(error_message)))
        .withColumn("fields", parse_fields(line, text_schema(columns)))
        .select(*["file_path"] * len(path_cols), "fields.*")
    )


def flag_header_lines(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each non-empty ``line`` of a text source with its ``file_uri`` and ``is_header`` flag.

    Spark's CSV reader also detects headers, but it drops lines that contain only spaces.
    """

    @F.arrow_udf("boolean")
    def is_first_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = np.zeros(1, np.int64)
        for batch in batches:
            file_ids = np.concatenate([previous_id, batch.to_numpy()])
            yield pa.array((file_ids[1:] != file_ids[:-1]) & (file_ids[1:] != 0))
            previous_id = file_ids[-1:]

    # Tasks read each split in line order, so the header is the first line of a file's first split.
    file_id = F.when(in_first_split(), F.xxhash64("_metadata.file_path")).otherwise(0)
    return df.filter(F.col("value") != "").select(
        *extra_cols,
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("value").alias("line"),
        is_first_line.asNondeterministic()(file_id).alias("is_header"),
    )


def read_csv_builtin(spark: SparkSession, folder: str) -> DataFrame:
    """Read the same records as ``read_csv_text``, using Spark's CSV reader and no Python UDFs."""

    def read_csv(header: bool, schema: StructType | None = None) -> DataFrame:
        reader = spark.read.options(
            **CSV_DIALECT, recursiveFileLookup=True, enforceSchema=False
        )
        return reader.csv(escape_glob(folder), schema, header=header)

    lines_df = read_text(spark, [folder])
    header = (
        None
        if lines_df.isEmpty()
        else read_csv(header=False).filter(in_first_split()).first()
    )
    if header is None:
        raise FileNotFoundError(f"no file below {folder} has a header")
    schema = text_schema([name or "" for name in header])
    require_distinct(schema.names)
    report_hidden_paths(spark, folder)
    # Recover lines of only spaces or control characters, which the CSV reader skips as empty.
    blank_lines_df = lines_df.filter(F.col("value").rlike(r"^[\x00-\x20]+\z"))
    parsed_df = blank_lines_df.select(
        parse_fields(F.col("value"), schema).alias("fields")
    )
    return read_csv(header=True, schema=schema).union(parsed_df.select("fields.*"))


def report_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Warn about hidden entries under ``folder`` that Spark skips, and return their paths."""
    hidden_paths = Folder(spark, folder).hidden_entries()
    if hidden_paths:
        message = "skipping %d entries whose names begin with _ or a dot, such as %s"
        log.warning(message, len(hidden_paths), hidden_paths[0])
    return hidden_paths


def in_first_split() -> Column:
    """Return a predicate that is true for rows in the first split of their file."""
    return F.col("_metadata.file_block_start") == 0


def text_schema(columns: Sequence[str]) -> StructType:
    """Build an all-string schema with the given column names."""
    return StructType([StructField(name, StringType()) for name in columns])


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Return the path of each row's source file, relative to ``folder``."""
    encoded = F.substr(
        "_metadata.file_path", F.lit(len(Folder(spark, folder).uri()) + 2)
    )
    # url_decode follows form encoding, so an unescaped plus sign would be decoded as a space.
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)
