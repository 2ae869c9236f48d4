"""Read Parquet tables from a data folder and named tables from the catalog."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import in_period
from tillroll.operators.normalize import normalize_sales

# Partition column for sales tables: the first day of the month of ``sold_at``.
SALE_MONTH = "sale_month"

# The sales feeds in a data folder, each with a different schema.
FEEDS = ("retail_sales", "till_sales", "partner_sales", "kiosk_sales", "text_sales")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without transforming it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_sales(
    spark: SparkSession,
    data_dir: str,
    name: str = "retail_sales",
    *,
    finite_only: bool = False,
) -> DataFrame:
    """Read a sales feed from ``data_dir`` and normalise it to the canonical schema."""
    return normalize_sales(read_table(spark, data_dir, name), finite_only=finite_only)


def read_period(
    spark: SparkSession, table: str, start: date | None, end: date | None
) -> DataFrame:
    """Read a catalog table's sales from ``start`` (inclusive) to ``end`` (exclusive).

    If the table is partitioned by sale month, partitions outside the period are pruned.
    """
    df = spark.table(table).filter(in_period("sold_at", start, end))
    if SALE_MONTH in df.columns:
        if start:
            df = df.filter(F.col(SALE_MONTH) >= start.replace(day=1))
        if end:
            df = df.filter(F.col(SALE_MONTH) < end)
    return df
