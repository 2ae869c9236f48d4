"""Predefined normalization, summary, ranking and extract queries over a directory of tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import to_day
from tillroll.operators import charts, extracts, items, ranking, summaries, versions
from tillroll.runtime.checkpoints import MeasuredFrame, materialize
from tillroll.runtime.parallel import run_concurrently
from tillroll.schema import CANONICAL_COLUMNS
from tillroll.sources.tables import FEEDS, read_sales, read_table


def canonical_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the sales table onto the seven canonical columns used by all aggregations."""
    return read_sales(spark, data_dir).select(*CANONICAL_COLUMNS)


def normalize_till_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the till feed to the canonical schema, deriving the margin from profit."""
    return read_sales(spark, data_dir, "till_sales").select(
        "sale_id", *CANONICAL_COLUMNS
    )


def normalize_partner_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the partner feed to the canonical schema, using the sale id as the product id."""
    return read_sales(spark, data_dir, "partner_sales").select(*CANONICAL_COLUMNS)


def normalize_kiosk_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the two-column kiosk feed to the canonical schema, defaulting missing columns."""
    return read_sales(spark, data_dir, "kiosk_sales").select(*CANONICAL_COLUMNS)


def enforce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the all-string feed to the canonical types. Unparseable numbers become null."""
    return read_sales(spark, data_dir, "text_sales").select(
        "sale_id", *CANONICAL_COLUMNS
    )


def summary_by_category_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales, mean margin and total quantity per category and region, using raw keys."""
    return summaries.cell_summary(
        summaries.aggregate_sales(read_sales(spark, data_dir))
    )


def summary_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total quantity and total sales per region."""
    return summaries.region_summary(
        summaries.aggregate_sales(read_sales(spark, data_dir), ["region"])
    )


def summary_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize finite values with category subtotals, region subtotals and a grand total."""
    return summaries.subtotals(
        summaries.aggregate_sales(read_sales(spark, data_dir, finite_only=True))
    )


def summary_with_clean_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize finite values, merging the spelling variants of each key."""
    cells = summaries.aggregate_sales(read_sales(spark, data_dir, finite_only=True))
    return summaries.with_mean_margin(summaries.merge_key_variants(cells)).select(
        *summaries.CELL_KEYS, "spellings", "row_count", *summaries.MEASURES
    )


def summary_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales after deduplicating to the most recently delivered version of each."""
    latest_sales = versions.apply_corrections(read_sales(spark, data_dir).drop("note"))
    return summaries.with_mean_margin(summaries.aggregate_sales(latest_sales))


def all_feeds_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales by category and region across all five feeds, whose schemas differ."""
    feeds = run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in FEEDS]
    )
    return summaries.summarize_feeds(feeds)


def product_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per region, product id and product name."""
    return ranking.product_totals(read_sales(spark, data_dir))


def top_five_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold in each region."""
    return ranking.rank_top_products(product_region_totals(spark, data_dir))


def top_five_cutoff_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's fifth- and sixth-ranked products to show ties or near ties at the cutoff."""
    return ranking.compute_cutoff_gaps(product_region_totals(spark, data_dir))


def top_products_by_revenue(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by revenue in each category and region."""
    return ranking.rank_products_by_revenue(
        read_sales(spark, data_dir), k, summaries.CELL_KEYS
    )


def chart_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for total sales per category, in descending order."""
    return charts.sales_by_category(_materialize_cells(spark, data_dir)).drop("series")


def chart_margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the mean regional margin per category, in descending order."""
    return charts.margin_by_category(_materialize_cells(spark, data_dir)).drop("series")


def chart_quantity_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for units sold per region, in ascending order."""
    return charts.quantity_by_region(_materialize_cells(spark, data_dir)).drop("series")


def heatmap_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per region and category before pivoting, including null keys and NaN sums."""
    return summaries.aggregate_sales(read_sales(spark, data_dir)).select(
        "region", "category", "total_sales"
    )


def heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales as a zero-filled region-by-category matrix with integer labels."""
    return charts.build_heatmap_long(_materialize_cells(spark, data_dir))


def heatmap_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per region with one zero-filled column per category."""
    return charts.build_heatmap_wide(_materialize_cells(spark, data_dir))


def items_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items a run would write to the summary store, with their attribute names."""
    return items.format_items_for_review(
        items.build_summary_items(
            summaries.aggregate_sales(read_sales(spark, data_dir))
        )
    )


def items_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items a run would write to the top-five store, with their attribute names."""
    return items.format_items_for_review(
        items.build_top_product_items(top_five_products_by_region(spark, data_dir))
    )


def numeric_key_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary items for the kiosk feed, where category code 0 means unassigned."""
    cells = summaries.aggregate_sales(read_sales(spark, data_dir, "kiosk_sales"))
    return items.format_items_for_review(items.build_summary_items(cells))


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return a deterministic preview of the most recently loaded sales in the canonical schema."""
    sales = read_sales(spark, data_dir).select(
        "loaded_at", "sale_id", *CANONICAL_COLUMNS
    )
    return extracts.preview(sales, [F.desc("loaded_at")], rows)


def bounded_extract(
    spark: SparkSession, data_dir: str, max_rows: int = extracts.MAX_EXTRACT_ROWS
) -> DataFrame:
    """Return the latest daily totals per category and region, capped at ``max_rows`` for charting."""
    keys = [to_day("sold_at").alias("sale_day"), *summaries.CELL_KEYS]
    total_sales = F.sum("total_amount").alias("total_sales")
    daily_totals = read_sales(spark, data_dir).groupBy(*keys).agg(total_sales)
    order_by = [F.desc_nulls_last("sale_day"), *summaries.CELL_KEYS]
    return extracts.first_rows(daily_totals, order_by, max_rows)


def stratified_extract(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Sample up to ``size`` sales from each category and region, with sampling weights."""
    detail_cols = ["sale_id", "loaded_at", "product_id", "quantity", "total_amount"]
    sales = read_sales(spark, data_dir).select(*summaries.CELL_KEYS, *detail_cols)
    return extracts.stratified_sample(sales, summaries.CELL_KEYS, size, seed)


def _materialize_cells(spark: SparkSession, data_dir: str) -> MeasuredFrame:
    return materialize(summaries.aggregate_sales(read_sales(spark, data_dir)))
