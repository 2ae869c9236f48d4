"""Infer column types from all values of an all-string DataFrame.

Spark's ``inferSchema`` treats Java literals and non-ASCII digits as numbers, and its result can
depend on file order. Here each value is mapped to a bitmask of compatible types, and each column
gets the first candidate type that is compatible with all of its values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import named
from tillroll.functions.numbers import SCIENTIFIC_NUMBER

# Candidate types, narrowest first. The fallback is string.
CANDIDATE_TYPES = ("int", "bigint", "double", "date", "timestamp_ntz", "boolean")

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?"
_INFERENCE_SAMPLE_ROWS = 1000


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the type of each column. Columns with no non-null values remain strings.

    A single value that matches no candidate type makes its column a string, so a small sample is
    checked first to exclude such columns from the full scan. Sampling never changes the result.
    """
    sample_masks = _infer_type_masks(df.limit(_INFERENCE_SAMPLE_ROWS), df.columns)
    masks = _infer_type_masks(
        df, [name for name in df.columns if sample_masks.get(name) != 0]
    )
    return {
        name: next(
            (
                dtype
                for dtype in CANDIDATE_TYPES
                if masks.get(name, 0) & _types_to_mask(dtype)
            ),
            "string",
        )
        for name in df.columns
    }


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast the columns of an all-string DataFrame to their inferred types."""
    dtypes = infer_types(df)
    return df.select(
        *[named(name).cast(dtype).alias(name) for name, dtype in dtypes.items()]
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, position, type and non-null count."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(pos).alias("pos"),
            F.lit(field.dataType.simpleString().removesuffix("_ntz")).alias(
                "inferred_type"
            ),
            F.count(named(field.name)).alias("filled"),
        )
        for pos, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def _infer_type_masks(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return a bitmask per column of the types compatible with all of its non-null values.

    Columns with no non-null values are omitted.
    """
    if not columns:
        return {}
    values_df = df.select(
        F.posexplode(F.array(*map(named, columns))).alias("index", "value")
    ).dropna()
    masks_df = values_df.groupBy("index").agg(
        F.bit_and(_compatible_types_mask(F.col("value")))
    )
    return {columns[index]: mask for index, mask in masks_df.collect()}


def _types_to_mask(*dtypes: str) -> int:
    return sum(1 << CANDIDATE_TYPES.index(dtype) for dtype in dtypes)


def _compatible_types_mask(value: Column) -> Column:
    def matches(pattern: str) -> Column:
        return value.rlike(rf"^(?:{pattern})\z")

    def can_cast(dtype: str) -> Column:
        return value.try_cast(dtype).isNotNull()

    integer_mask = (
        F.when(
            value.try_cast("bigint").between(-(2**31), 2**31 - 1),
            _types_to_mask("int", "bigint"),
        )
        .when(can_cast("bigint"), _types_to_mask("bigint"))
        .otherwise(0)
    )
    return (
        F.when(matches(r"[+-]?\d++"), integer_mask + _types_to_mask("double"))
        .when(matches(SCIENTIFIC_NUMBER), _types_to_mask("double"))
        .when(
            matches(_DATE + _TIME) & can_cast("timestamp_ntz"),
            _types_to_mask("timestamp_ntz"),
        )
        .when(
            matches(_DATE) & can_cast("date"), _types_to_mask("date", "timestamp_ntz")
        )
        .when(matches("(?i)true|false"), _types_to_mask("boolean"))
        .otherwise(0)
    )
