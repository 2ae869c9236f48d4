"""Sales totals by category and region.

A *cell* is one (category, region) group. A *partial aggregate* stores the mean margin as a sum and
a count. Partial aggregates are additive, so rollups, key merges and incremental loads never need to
rescan the sales.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.keys import normalize_key, key_or_default
from tillroll.operators.normalize import normalize_sales

CELL_KEYS = ("category", "region")
MEASURES = ("total_sales", "avg_profit_margin", "total_quantity")
PARTIAL_AGG_COLUMNS = (
    "row_count",
    "total_sales",
    "total_quantity",
    "margin_sum",
    "margin_rows",
)


def partial_agg_exprs() -> list[Column]:
    """Return the expressions that compute partial aggregates from canonical sales."""
    return [
        F.count("*").alias("row_count"),
        F.sum("total_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("profit_margin").alias("margin_sum"),
        F.count("profit_margin").alias("margin_rows"),
    ]


def aggregate_sales(
    sales: DataFrame, keys: Sequence[str | Column] = CELL_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Compute partial aggregates of canonical sales by ``keys``, plus any ``extra_aggs``."""
    return sales.groupBy(*keys).agg(*partial_agg_exprs(), *extra_aggs)


def merge_partial_aggregates(
    partial_aggs: DataFrame, keys: Sequence[str] = CELL_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Sum partial aggregates by ``keys``."""
    return partial_aggs.groupBy(*keys).agg(*_merge_agg_exprs(), *extra_aggs)


def with_mean_margin(partial_aggs: DataFrame) -> DataFrame:
    """Finalize partial aggregates: replace the margin sum and count with ``avg_profit_margin``."""
    mean = F.try_divide("margin_sum", "margin_rows")
    return partial_aggs.withColumn("avg_profit_margin", mean).drop(
        "margin_sum", "margin_rows"
    )


def with_default_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cast ``keys`` to strings and replace blank values with their ``UNKNOWN_...`` default."""
    schema = df.schema
    return df.withColumns(
        {key: key_or_default(key, schema[key].dataType) for key in keys}
    )


def cell_summary(cells: DataFrame) -> DataFrame:
    """Return total sales, unweighted mean margin and total quantity for each cell."""
    return with_mean_margin(cells).select(*CELL_KEYS, *MEASURES)


def region_summary(partial_aggs: DataFrame) -> DataFrame:
    """Sum quantity and sales per region from partial aggregates at region grain or finer."""
    return merge_partial_aggregates(partial_aggs, ["region"]).select(
        "region", "total_quantity", "total_sales"
    )


def aggregate_all_levels(
    cells: DataFrame, keys: tuple[str, str], levels: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Cube over two keys, using ``levels`` to label both keys, the first, the second and neither.

    ``level`` distinguishes a rolled-up key from a null key. ``agg_exprs`` must sum ``row_count``.
    """
    # A placeholder with row_count 0 ensures a grand total row even when the input is empty.
    placeholder = cells.sparkSession.range(1, numPartitions=1).toDF("row_count")
    level = F.lit(list(levels))[F.grouping_id().cast("int")]
    cube = (
        cells.unionByName(placeholder, allowMissingColumns=True)
        .cube(*keys)
        .agg(*agg_exprs, level.alias("level"))
        .filter((F.col("row_count") > 0) | (F.col("level") == levels[-1]))
    )
    return cube.select("level", *cube.columns[:-1])


def subtotals(cells: DataFrame) -> DataFrame:
    """Return cell aggregates with mutually consistent category, region and grand totals."""
    levels = ("cell", "category", "region", "total")
    return with_mean_margin(
        aggregate_all_levels(cells, CELL_KEYS, levels, *_merge_agg_exprs())
    )


def summarize_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """Combine feeds with different schemas into one summary, with a feed count per cell.

    Each feed is normalized and aggregated separately, so only partial aggregates are unioned.
    """
    partial_aggs = [
        aggregate_sales(normalize_sales(feed, finite_only=True)).withColumn(
            "category", F.col("category").cast("string")
        )
        for feed in feeds
    ]
    feed_count = F.count("*").cast("int").alias("feed_count")
    merged = merge_partial_aggregates(
        reduce(DataFrame.unionByName, partial_aggs), CELL_KEYS, feed_count
    )
    return with_mean_margin(
        merged.select(*CELL_KEYS, "feed_count", *PARTIAL_AGG_COLUMNS)
    )


def merge_key_variants(cells: DataFrame) -> DataFrame:
    """Merge cell aggregates whose keys differ only in case, whitespace or Unicode composition.

    ``spellings`` is the number of input cells merged into each output cell.
    """
    normalized = cells.withColumns(
        {key: normalize_key(F.col(key)) for key in CELL_KEYS}
    )
    variant_count = F.count("*").alias("spellings")
    return merge_partial_aggregates(
        with_default_keys(normalized, CELL_KEYS), CELL_KEYS, variant_count
    )


def _merge_agg_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in PARTIAL_AGG_COLUMNS]
