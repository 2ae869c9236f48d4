"""Helpers for DataFrames with dynamic column names or schemas."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

NESTED_TYPES = (ArrayType, MapType, StructType)


def named(name: str) -> Column:
    """Return the column named exactly ``name``, even if it contains dots, spaces or backticks."""
    return F.col(quoted(name))


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a 64-bit hash of ``columns``, treating null as equal to null and NaN to NaN."""
    # Spark's hash skips nulls, so add null flags to keep (x, null) and (null, x) from colliding.
    return F.xxhash64(
        F.lit(seed), *map(named, columns), *[named(name).isNull() for name in columns]
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from a plan literal, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan it is joined into."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)
