"""Datasets for the four sales charts, derived from the category-by-region aggregates.

Each chart is a DataFrame of points ``(pos, label, series, value)`` to be plotted in ``pos`` order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillroll.functions.numbers import as_long, nan_to_null
from tillroll.operators.matrix import build_dense_matrix, pivot_dense_matrix
from tillroll.operators.ordering import with_row_number
from tillroll.operators.summaries import with_mean_margin
from tillroll.runtime.checkpoints import MeasuredFrame

Chart = Callable[[MeasuredFrame], DataFrame]

POINT_SCHEMA = "pos int, label string, series string, value double"

# Bar label for sales with a null grouping key.
NULL_LABEL = "None"

# Sort bars at this precision so that floating-point summation order cannot reorder ties.
_ORDER_DECIMALS = 6


def sales_by_category(cells: MeasuredFrame) -> DataFrame:
    """Return total sales per category, in descending order."""
    bars = cells.frame.groupBy("category").agg(F.sum("total_sales").alias("value"))
    return _build_bar_points(bars, "category", F.desc_nulls_last, cells.rows)


def margin_by_category(cells: MeasuredFrame) -> DataFrame:
    """Return the average of the regional mean margins per non-null category, in descending order.

    Regions are weighted equally, regardless of sales volume.
    """
    bars = (
        with_mean_margin(cells.frame.filter(F.col("category").isNotNull()))
        .groupBy("category")
        .agg(F.avg(nan_to_null("avg_profit_margin")).alias("value"))
    )
    return _build_bar_points(bars, "category", F.desc_nulls_last, cells.rows)


def quantity_by_region(cells: MeasuredFrame) -> DataFrame:
    """Return units sold per region, in ascending order."""
    units = F.sum("total_quantity").cast("double")
    bars = cells.frame.groupBy("region").agg(units.alias("value"))
    return _build_bar_points(bars, "region", F.asc_nulls_last, cells.rows)


def build_heatmap_long(cells: MeasuredFrame) -> DataFrame:
    """Build a region-by-category sales matrix with sorted axes and integer cell labels.

    Sales with a null key are excluded. Cells with no sales or a NaN sum are filled with 0.
    """
    entries = F.array_sort(F.collect_list(F.struct("column_pos", "category", "value")))
    values = F.col("entries.value")
    return (
        _build_heatmap(cells)
        .groupBy("region", "row_pos")
        .agg(entries.alias("entries"))
        .select(
            "region",
            "row_pos",
            F.col("entries.category").alias("categories"),
            values.alias("cells"),
            F.transform(values, _format_cell_label).alias("labels"),
        )
    )


def build_heatmap_wide(cells: MeasuredFrame) -> DataFrame:
    """Build the sales matrix in wide format, with one column per category."""
    return pivot_dense_matrix(cells.frame, "region", "category", "total_sales")


def heatmap_points(cells: MeasuredFrame) -> DataFrame:
    """Return one point per heatmap cell, with the region as label and the category as series."""
    label = F.col("region").alias("label")
    series = F.col("category").alias("series")
    return _build_heatmap(cells).select("pos", label, series, "value")


# The charts produced by a run, keyed by published name.
CHARTS: dict[str, Chart] = {
    "total_sales_by_category": sales_by_category,
    "avg_profit_margin_by_category": margin_by_category,
    "total_quantity_by_region": quantity_by_region,
    "heatmap_region_category": heatmap_points,
}


def _build_bar_points(
    bars: DataFrame, key: str, sort_direction: Callable[[Column], Column], max_rows: int
) -> DataFrame:
    points = bars.select(
        F.coalesce(F.col(key).cast("string"), F.lit(NULL_LABEL)).alias("label"),
        F.lit(None).cast("string").alias("series"),
        nan_to_null("value").alias("value"),
    )
    order_by = [sort_direction(F.round("value", _ORDER_DECIMALS)), "label"]
    return with_row_number(points, order_by, "pos", max_rows).select(
        "pos", *points.columns
    )


def _build_heatmap(cells: MeasuredFrame) -> DataFrame:
    entries = cells.select("region", "category", value="total_sales")
    dense = build_dense_matrix(entries, "region", "category")
    return dense.withColumn("category", F.col("category").cast("string"))


def _format_cell_label(cell: Column) -> Column:
    return as_long(F.bround(F.round(cell, 2), 0), DoubleType())
