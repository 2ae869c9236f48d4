"""Queries that train and apply the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.categories import (
    categorize_names,
    summarize_with_imputed_categories,
)
from tillroll.models.clusters import cluster_by_region
from tillroll.models.demand import forecast_demand
from tillroll.models.margins import estimate_missing_margins
from tillroll.operators.summaries import with_mean_margin
from tillroll.sources.tables import read_sales


def product_region_clusters(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Group products into up to six clusters by regional sales mix, for assortment planning."""
    return cluster_by_region(read_sales(spark, data_dir), seed=seed)


def category_from_name(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict a category for every product name, including those with no known category."""
    return categorize_names(read_sales(spark, data_dir), test_from)


def summary_with_placed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales over finite values, imputing missing categories from product names."""
    sales = read_sales(spark, data_dir, finite_only=True)
    return with_mean_margin(summarize_with_imputed_categories(sales))


def missing_margin_estimate(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 10, 1)
) -> DataFrame:
    """Estimate margins for sales that lack one, and for a holdout set of recent sales."""
    estimates = estimate_missing_margins(read_sales(spark, data_dir), test_from)
    sale_columns = ["sale_id", "category", "region", "product_id", "profit_margin"]
    return estimates.select(*sale_columns, "split", "estimated_margin")


def region_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    history_from: date = date(2023, 1, 1),
    first_day: date = date(2024, 12, 1),
) -> DataFrame:
    """Return a four-week forecast of daily units per region, alongside the actuals."""
    return forecast_demand(read_sales(spark, data_dir), history_from, first_day)
