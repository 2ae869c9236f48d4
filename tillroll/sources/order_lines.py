"""Build sales by joining a warehouse's order tables.

Each line item becomes a sale in its customer's region, and unmatched lines are dropped. Orders
are joined to customers first to minimise shuffles of the line items, by far the largest table.
Every other table is measured and broadcast if it is small enough. Otherwise it is shuffled, with
salting for skewed customer, order or part keys.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import as_long
from tillroll.operators.joins import join_lookup
from tillroll.operators.normalize import normalize_sales
from tillroll.operators.ranking import product_totals
from tillroll.runtime.checkpoints import MeasuredFrame, measure
from tillroll.runtime.parallel import run_concurrently


class OrderTables(NamedTuple):
    """The warehouse tables, by name. Only ``lineitem`` may contain duplicate keys."""

    lineitem: DataFrame
    orders: DataFrame
    customer: DataFrame
    nation: DataFrame
    region: DataFrame
    part: DataFrame


def open_order_tables(
    spark: SparkSession, load_table: Callable[[str], DataFrame]
) -> OrderTables:
    """Load all order tables by name, for example with ``spark.table``."""
    loaders = [partial(load_table, name) for name in OrderTables._fields]
    return OrderTables(*run_concurrently(spark, *loaders))


def order_line_sales(tables: OrderTables) -> DataFrame:
    """Return one canonical sale per order line. Profit is the amount minus the parts' list price."""
    lines = _project_line_items(tables.lineitem)
    lines_with_region, parts = run_concurrently(
        lines.sparkSession,
        lambda: _with_region(lines, tables),
        lambda: _build_part_lookup(tables.part),
    )
    profit = F.col("total_amount") - F.col("l_quantity") * F.col("p_retailprice")
    enriched_lines = join_lookup(
        lines_with_region, parts, ["product_id"], key_source=lines
    )
    return normalize_sales(enriched_lines.withColumn("profit", profit))


def order_line_product_totals(tables: OrderTables) -> DataFrame:
    """Sum units and revenue by region and part, joining product names after the aggregation."""
    lines = _project_line_items(tables.lineitem)
    lines_with_region, parts = run_concurrently(
        lines.sparkSession,
        lambda: _with_region(lines, tables),
        lambda: _build_part_lookup(tables.part),
    )
    totals = product_totals(lines_with_region, ["region", "product_id"])
    # A part has one total per region, so this join has no hot key.
    return totals.join(
        parts.select("product_id", "product_name").join_side(), "product_id"
    ).select(
        "region",
        F.col("product_id").cast("string"),
        "product_name",
        "units_sold",
        "total_revenue",
    )


def _project_line_items(lineitem: DataFrame) -> DataFrame:
    return lineitem.select(
        F.col("l_orderkey").alias("order_key"),
        F.col("l_partkey").alias("product_id"),
        "l_quantity",
        as_long(F.col("l_quantity"), lineitem.schema["l_quantity"].dataType).alias(
            "quantity"
        ),
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("total_amount"),
    )


def _with_region(lines: DataFrame, tables: OrderTables) -> DataFrame:
    nation_regions = tables.nation.join(
        tables.region, F.col("n_regionkey") == F.col("r_regionkey")
    )
    lookups = [
        tables.orders.select("o_orderkey", "o_custkey").toDF(
            "order_key", "customer_key"
        ),
        tables.customer.select("c_custkey", "c_nationkey").toDF(
            "customer_key", "nation_key"
        ),
        nation_regions.select("n_nationkey", "r_name").toDF("nation_key", "region"),
    ]
    orders, customers, nations = run_concurrently(
        lines.sparkSession, *[partial(measure, lookup) for lookup in lookups]
    )
    # Replacing customer_key with nation_key cannot grow the orders, so their measured size is reused.
    order_nations = join_lookup(orders.frame, customers, ["customer_key"]).drop(
        "customer_key"
    )
    lines_with_nation = join_lookup(
        lines, replace(orders, frame=order_nations), ["order_key"]
    )
    return join_lookup(lines_with_nation, nations, ["nation_key"]).drop("nation_key")


def _build_part_lookup(part: DataFrame) -> MeasuredFrame:
    renames = {
        "p_partkey": "product_id",
        "p_name": "product_name",
        "p_type": "category",
    }
    return measure(part.select(*renames, "p_retailprice").withColumnsRenamed(renames))
