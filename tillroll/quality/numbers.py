"""Detect numeric values in a text feed that casting to the canonical types would lose or alter."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import named
from tillroll.functions.numbers import (
    PLAIN_NUMBER,
    SCIENTIFIC_NUMBER,
    is_finite,
    matches_trimmed,
    parse_long,
)
from tillroll.operators.normalize import normalize_sales
from tillroll.runtime.files import escape_glob
from tillroll.runtime.parallel import run_concurrently
from tillroll.schema import COLUMN_RULES, resolve_columns

_ERRORS_TYPE = "array<struct<column_name string, raw_text string, reason string>>"

# Fast path: one match accepts blanks and plain numbers too short to overflow (nearly all values).
_VALID_AMOUNT_PATTERN = r"(?:[+-]?\d{1,18}+(?:\.\d*+)?)?"
_VALID_QUANTITY_PATTERN = r"(?:[+-]?\d{1,18}+)?"


def money_fault(text: Column) -> Column:
    """Return the validation error for an amount, or null if it is valid or blank."""
    return _parse_error_reason(text, _VALID_AMOUNT_PATTERN, SCIENTIFIC_NUMBER).when(
        ~is_finite(text.try_cast("double")), "out_of_range"
    )


def quantity_fault(text: Column) -> Column:
    """Return the validation error for a quantity, or null if it is valid or blank."""
    return (
        _parse_error_reason(text, _VALID_QUANTITY_PATTERN, PLAIN_NUMBER)
        .when(parse_long(text).isNull(), "out_of_range")
        .when(text.rlike(r"\.0*+[1-9]"), "fraction_lost")
    )


def quarantine_numbers(
    feed: DataFrame, output_dir: str, id_columns: Sequence[str]
) -> DataFrame:
    """Split a text feed into ``typed`` and ``quarantine`` datasets under ``output_dir``.

    Rows with an invalid number are quarantined unchanged, and all others are normalized.
    Returns one row per invalid value: ``id_columns``, ``column_name``, ``raw_text``, ``reason``.
    """
    errors = _errors_by_column(feed)
    is_valid = F.coalesce(*errors.values(), F.lit(None)).isNull()
    typed_path = posixpath.join(output_dir, "typed")
    quarantine_path = posixpath.join(output_dir, "quarantine")
    run_concurrently(
        feed.sparkSession,
        lambda: normalize_sales(feed.filter(is_valid)).write.parquet(typed_path),
        lambda: feed.filter(~is_valid).write.parquet(quarantine_path),
    )

    error_structs = [
        F.struct(F.lit(name), named(name).cast("string"), error)
        for name, error in errors.items()
    ]
    return (
        feed.sparkSession.read.schema(feed.schema)
        .parquet(escape_glob(quarantine_path))
        .select(*id_columns, F.inline(F.array(*error_structs).cast(_ERRORS_TYPE)))
        .filter(F.col("reason").isNotNull())
    )


def _parse_error_reason(
    text: Column, fast_path_pattern: str, number_pattern: str
) -> Column:
    return (
        F.when(text.isNull() | matches_trimmed(text, fast_path_pattern), None)
        .when(matches_trimmed(text, "(?i)[+-]?(?:nan|inf|infinity)"), "not_finite")
        .when(~matches_trimmed(text, number_pattern), "not_a_number")
    )


def _errors_by_column(feed: DataFrame) -> dict[str, Column]:
    """Return an error expression for each source column that normalization parses as a number."""
    source_columns = resolve_columns(feed.columns)
    validators = {"double": money_fault, "bigint": quantity_fault}
    return {
        source: validators[rule.data_type](named(source).cast("string"))
        for rule in COLUMN_RULES
        if rule.data_type in validators and (source := source_columns[rule.name])
    }
