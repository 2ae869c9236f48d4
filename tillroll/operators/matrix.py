"""Pivot entries into a dense, zero-filled matrix in long or wide format.

Entries with a null key are dropped. Missing, null and NaN values are filled with 0.
"""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.errors import PivotCardinalityError
from tillroll.functions.numbers import nan_to_null
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import with_row_number
from tillroll.runtime.checkpoints import MeasuredFrame, materialize

_ESCAPE = re.compile(r" \[((?:[0-9a-f]{2})*)\]\Z")


def build_dense_matrix(
    entries: MeasuredFrame, row_key: str, column_key: str
) -> DataFrame:
    """Return every combination of keys with its ``value``, ``row_pos``, ``column_pos`` and ``pos``.

    ``entries`` must have at most one ``value`` per key pair. Both axes are sorted and numbered
    from 1 as DataFrames, so neither has a cardinality limit.
    """
    valid_entries = entries.frame.dropna(subset=[row_key, column_key])

    def build_axis(key: str, pos_col: str) -> DataFrame:
        return with_row_number(
            valid_entries.select(key).distinct(), [key], pos_col, entries.rows
        )

    column_axis = materialize(build_axis(column_key, "column_pos"))
    column_positions = F.explode(F.sequence(F.lit(1), F.lit(max(column_axis.rows, 1))))
    grid = build_axis(row_key, "row_pos").withColumn("column_pos", column_positions)
    labelled = join_lookup(grid, column_axis, ["column_pos"])
    return join_lookup(labelled, entries, [row_key, column_key], "left").withColumns(
        {
            "value": F.coalesce(nan_to_null("value"), F.lit(0.0)),
            "pos": (F.col("row_pos") - 1) * column_axis.rows + F.col("column_pos"),
        }
    )


def pivot_dense_matrix(
    entries: DataFrame, row_key: str, column_key: str, value_col: str
) -> DataFrame:
    """Pivot to one row per ``row_key`` and one column per ``column_key``, summing ``value_col``.

    Columns are named by ``encode_column_names``. They must be known before the query runs, so
    their number is limited by ``spark.sql.pivotMaxValues``.
    """
    valid_entries = entries.dropna(subset=[row_key, column_key])
    limit = int(entries.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    string_key = F.col(column_key).cast("string")
    sorted_keys = valid_entries.select(column_key).distinct().orderBy(column_key)
    pivot_values = [
        label for (label,) in sorted_keys.select(string_key).take(limit + 1)
    ]
    if len(pivot_values) > limit:
        raise PivotCardinalityError(
            f"{column_key} has over spark.sql.pivotMaxValues = {limit} values"
        )
    pivot = (
        valid_entries.withColumn(column_key, string_key)
        .groupBy(row_key)
        .pivot(column_key, pivot_values)
    )
    temp_cols = [str(position) for position in range(len(pivot_values))]
    filled = (
        pivot.agg(F.sum(nan_to_null(value_col)))
        .toDF(row_key, *temp_cols)
        .fillna(0, temp_cols)
    )
    return filled.toDF(row_key, *encode_column_names(pivot_values, taken=[row_key]))


def encode_column_names(labels: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """Encode labels as column names that ``decode_column_name`` can reverse.

    Labels are used verbatim where possible. Spark column names are case-insensitive, so colliding
    labels such as ``Tea`` and ``tea`` are suffixed with their hex-encoded UTF-8 bytes, as in
    ``Tea [546561]``. Empty labels are escaped the same way.
    """
    name_counts = Counter(name.upper().casefold() for name in (*labels, *taken))

    def encode_label(label: str) -> str:
        is_safe = (
            label
            and name_counts[label.upper().casefold()] == 1
            and not _ESCAPE.search(label)
        )
        return label if is_safe else f"{label} [{label.encode().hex()}]"

    return [encode_label(label) for label in labels]


def decode_column_name(column_name: str) -> str:
    """Return the original label for a name produced by ``encode_column_names``."""
    escape_match = _ESCAPE.search(column_name)
    return bytes.fromhex(escape_match[1]).decode() if escape_match else column_name
