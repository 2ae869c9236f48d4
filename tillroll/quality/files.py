"""Validate incoming CSV files, given as ``lines(file_path, line_no, line_text)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_text import (
    HEADER_OK,
    field_count,
    first_position,
    lowercase_names,
    parse_header,
    header_status,
    has_valid_quoting,
)
from tillroll.operators.joins import join_lookup
from tillroll.runtime.checkpoints import materialize
from tillroll.runtime.files import escape_glob
from tillroll.schema import COLUMN_RULES

# Maps each canonical column to the report column that names its source.
_SOURCE_COLUMNS = {
    "total_amount": "amount_from",
    "quantity": "quantity_from",
    "profit_margin": "margin_from",
    "region": "region_from",
    "product_id": "product_id_from",
    "product_name": "product_name_from",
}


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Parse and validate each file's header.

    Returns ``header_line_no``, the column ``names``, their lowercase form ``folded`` and the
    header ``status``.
    """
    # Filter on line numbers first so that very little text has to be read or sorted.
    start_lines = lines.groupBy("file_path").agg(F.min("line_no").alias("start"))
    header_candidates = lines.filter(
        F.col("line_no") <= start_lines.agg(F.max("start")).scalar()
    )
    first_lines = header_candidates.groupBy("file_path").agg(
        F.min("line_no").alias("header_line_no"),
        parse_header(F.min_by("line_text", "line_no")).alias("names"),
    )
    headers = first_lines.withColumn("folded", lowercase_names(F.col("names")))
    return headers.withColumn("status", header_status(F.col("folded")))


def resolve_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header ``status`` and, if valid, the source of each canonical column.

    A null source means that the column's default applies.
    """
    normalized_names = F.col("folded")
    is_valid = F.col("status") == HEADER_OK
    source_columns = [
        F.when(
            is_valid,
            F.element_at("names", first_position(normalized_names, rule.candidates)),
        ).alias(_SOURCE_COLUMNS[rule.name])
        for rule in COLUMN_RULES
    ]
    return parse_file_headers(lines).select("file_path", "status", *source_columns)


def judge_records(
    lines: DataFrame, expected_columns: Sequence[str] | None = None
) -> DataFrame:
    """Return every record with its first rejection ``reason``, or null if it is well-formed.

    If ``expected_columns`` is given, a header that does not match it is also invalid.
    """
    is_valid_header = F.col("status") == HEADER_OK
    if expected_columns:
        is_valid_header &= F.col("folded") == F.lit(
            [name.lower() for name in expected_columns]
        )
    headers = parse_file_headers(lines).select(
        "file_path",
        "header_line_no",
        is_valid_header.alias("usable"),
        F.size("names").alias("width"),
    )
    line = F.col("line_text")
    width_diff_sign = F.signum(field_count(line) - F.col("width")).cast("int")
    reason = (
        F.when(~F.col("usable"), "bad_header")
        .when(~has_valid_quoting(line), "bad_quoting")
        .otherwise(
            F.lit(["too_few_fields", None, "too_many_fields"])[width_diff_sign + 1]
        )
    )
    return (
        join_lookup(lines.filter(line != ""), materialize(headers), ["file_path"])
        .filter(F.col("line_no") > F.col("header_line_no"))
        .select("file_path", "line_no", reason.alias("reason"), "line_text")
    )


def quarantine_records(lines: DataFrame, output_dir: str) -> DataFrame:
    """Sort records into ``verdict=accepted`` and ``verdict=refused`` below a new ``folder``.

    Both are written in one pass. Returns the refused records, read back.
    """
    verdict = F.when(F.col("reason").isNull(), "accepted").otherwise("refused")
    classified = judge_records(lines).withColumn("verdict", verdict)
    classified.write.partitionBy("verdict").parquet(output_dir)
    written = lines.sparkSession.read.schema(classified.schema).parquet(
        escape_glob(output_dir)
    )
    return written.filter(F.col("verdict") == "refused").drop("verdict")
