"""Predefined reports over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.reports import periods, shares, sketches
from tillroll.reports.movers import monthly_movers
from tillroll.reports.refunds import refund_totals
from tillroll.runtime.checkpoints import create_scratch_folder
from tillroll.sinks.snapshots import Snapshot
from tillroll.sources.tables import read_sales


def margin_weighting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's charted margin with its row mean and its sales-weighted margin."""
    return shares.compare_margin_weightings(read_sales(spark, data_dir))


def category_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heatmap as shares, showing which categories over-index in each region."""
    return shares.category_shares(read_sales(spark, data_dir))


def refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the summary's net sales into gross sales and refunds per category and region."""
    return refund_totals(read_sales(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and classify them as A, B or C."""
    return shares.revenue_pareto(read_sales(spark, data_dir))


def monthly_summary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly summary with month-over-month and year-over-year comparisons."""
    return periods.monthly_growth(read_sales(spark, data_dir))


def monthly_top_five_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's monthly top five, with prior ranks and consecutive months listed."""
    movers = monthly_movers(read_sales(spark, data_dir))
    return movers.withColumnRenamed("months_in_list", "months_in_top_five")


def rolling_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per region with 7-day, 28-day and year-to-date totals."""
    return periods.trailing_totals(read_sales(spark, data_dir))


def revenue_change_bridge(
    spark: SparkSession, data_dir: str, base_year: int = 2023, current_year: int = 2024
) -> DataFrame:
    """Split the change in sales between two years into volume, price, new and lost products."""
    return periods.revenue_bridge(read_sales(spark, data_dir), base_year, current_year)


def product_sales_trend(
    spark: SparkSession, data_dir: str, first_year: int = 2023, last_year: int = 2024
) -> DataFrame:
    """Fit a linear trend to each product's monthly units to identify growth and decline."""
    return periods.product_trends(read_sales(spark, data_dir), first_year, last_year)


def approx_best_sellers(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find each region's heavy hitters by units sold, without aggregating every product."""
    return sketches.find_heavy_hitters(read_sales(spark, data_dir), min_share)


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product counts at four aggregation levels from saved monthly sketches."""
    table = Snapshot(spark, create_scratch_folder(spark, "sketches"))
    snapshot = table.overwrite(
        sketches.build_product_sketches(read_sales(spark, data_dir))
    )
    return sketches.estimate_distinct_products(snapshot.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per category and region."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.amount_quantiles(read_sales(spark, data_dir), quantiles)
