"""Built-in sales summary queries over a catalog table or order tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.normalize import normalize_sales
from tillroll.operators.ranking import rank_top_products
from tillroll.operators.summaries import (
    CELL_KEYS,
    MEASURES,
    cell_summary,
    aggregate_sales,
    with_mean_margin,
)
from tillroll.runtime.checkpoints import create_scratch_folder
from tillroll.sinks.catalog_table import save_sales_table, create_scratch_database
from tillroll.sources.order_lines import (
    open_order_tables,
    order_line_product_totals,
    order_line_sales,
)
from tillroll.sources.tables import read_period, read_table


def catalog_period_summary(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 10, 1),
    end: date = date(2025, 1, 1),
) -> DataFrame:
    """Save sales to a month-partitioned catalog table and summarise a period with partition pruning."""
    table = f"{create_scratch_database(spark)}.retail_sales"
    sales = read_table(spark, data_dir, "retail_sales")
    save_sales_table(sales, table, create_scratch_folder(spark, "sales"))
    aggregates = aggregate_sales(normalize_sales(read_period(spark, table, start, end)))
    return with_mean_margin(aggregates).select(*CELL_KEYS, "row_count", *MEASURES)


def order_lines_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a warehouse's order lines by part type and customer region."""
    tables = open_order_tables(spark, partial(read_table, spark, data_dir))
    return cell_summary(aggregate_sales(order_line_sales(tables)))


def order_lines_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five parts by units ordered in each customer region."""
    tables = open_order_tables(spark, partial(read_table, spark, data_dir))
    return rank_top_products(order_line_product_totals(tables))
