"""Compute exact profiling statistics for every column of a table."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from tillroll.functions.columns import NESTED_TYPES, named
from tillroll.functions.numbers import is_finite

_TEXT_TYPES = (StringType,)
_FLOAT_TYPES = (DoubleType, FloatType)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null, distinct, blank and non-finite counts and max string length per column.

    Each column is scanned once, together with the other columns of its type. Values are counted
    map-side before the shuffle, so even a heavily skewed value costs only one row per task.
    Metrics that do not apply to a column's type are null.
    """
    columns_by_type = defaultdict(list)
    for index, field in enumerate(df.schema):
        value = named(field.name)
        comparable = (
            F.to_json(value) if isinstance(field.dataType, NESTED_TYPES) else value
        )
        columns_by_type[field.dataType].append(comparable.alias(str(index)))
    value_profiles = [
        _profile_distinct_values(df.select(*columns), data_type)
        for data_type, columns in columns_by_type.items()
    ]
    # One placeholder row per column keeps the profile complete for an empty table.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).toDF("index")

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("cells"))), F.lit(0))

    def restrict_to_types(data_types: tuple[type, ...], metric: Column) -> Column:
        type_mask = F.lit(
            [isinstance(field.dataType, data_types) for field in df.schema]
        )
        return F.when(type_mask[F.col("index")], metric)

    return (
        reduce(DataFrame.union, value_profiles)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("index")
        .agg(
            F.lit(df.columns)[F.col("index")].alias("column_name"),
            count_rows_where(F.lit(True)).alias("row_count"),
            count_rows_where(F.col("is_null")).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            restrict_to_types(_TEXT_TYPES, count_rows_where(F.col("is_blank"))).alias(
                "blank_count"
            ),
            restrict_to_types(_TEXT_TYPES, F.max("length")).alias("max_length"),
            restrict_to_types(
                _FLOAT_TYPES, count_rows_where(~F.col("is_finite"))
            ).alias("non_finite_count"),
        )
        .drop("index")
    )


def _profile_distinct_values(df: DataFrame, data_type: DataType) -> DataFrame:
    """Return statistics per column and distinct value. Columns of ``df`` are named by index."""
    value = F.col("value")
    string_value = (
        value if isinstance(data_type, _TEXT_TYPES) else F.lit(None).cast("string")
    )
    float_value = (
        value if isinstance(data_type, _FLOAT_TYPES) else F.lit(None).cast("double")
    )
    value_counts = (
        df.unpivot([], None, "index", "value").groupBy("index", "value").count()
    )
    return value_counts.select(
        F.col("index").cast("bigint"),
        F.col("count").alias("cells"),
        value.isNull().alias("is_null"),
        (F.trim(string_value) == "").alias("is_blank"),
        F.length(string_value).alias("length"),
        is_finite(float_value).alias("is_finite"),
    )
