"""Helpers for building small test DataFrames and inspecting plans. All rows are synthetic."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN, INF = math.nan, math.inf

SALES_SCHEMA = (
    "sale_id bigint, sold_at timestamp_ntz, loaded_at timestamp_ntz, region string,"
    " category string, product_id string, product_name string, quantity bigint,"
    " total_amount double, profit_margin double"
)

_DEFAULT_SALE = {
    "sale_id": 1,
    "sold_at": datetime(2024, 3, 1, 12),
    "loaded_at": datetime(2024, 3, 1, 13),
    "region": "North",
    "category": "Toys",
    "product_id": "P1",
    "product_name": "Kite",
    "quantity": 1,
    "total_amount": 10.0,
    "profit_margin": 20.0,
}


def frame(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL ``schema`` and ``rows``."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return SparkSession.active().createDataFrame(table, struct)


def single_column_df(data_type: str, values: Iterable) -> DataFrame:
    """Create a DataFrame with a single column named ``x``."""
    return frame(f"x {data_type}", [(value,) for value in values])


def make_sale(**overrides) -> dict:
    """Return the default sale record with ``overrides`` applied."""
    return _DEFAULT_SALE | overrides


def sales(*rows: Mapping) -> DataFrame:
    """Create a DataFrame with the canonical sales schema from ``make_sale`` records."""
    return frame(SALES_SCHEMA, [tuple(row.values()) for row in rows])


def at(moment: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(moment)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the operator names in the physical plan, from the scans upward."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows read from Parquet. It must be planned without AQE."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    parquet_scans = [scan for scan in scans if "parquet" in scan.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the shuffle records written. It must be planned without AQE."""

    def count_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())
