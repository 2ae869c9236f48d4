"""Sketch-based statistics that keep shuffles small regardless of sales and product counts."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.keys import is_non_empty
from tillroll.functions.numbers import is_finite
from tillroll.operators.joins import join_lookup
from tillroll.operators.summaries import CELL_KEYS, aggregate_all_levels
from tillroll.runtime.checkpoints import materialize

# 2**14 registers give distinct counts a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14

# With N buckets per possible heavy hitter, at most about 1/N of all products fall into a heavy
# bucket and have to be aggregated.
_BUCKETS_PER_HEAVY_HITTER = 20


def find_heavy_hitters(sales: DataFrame, min_share: float) -> DataFrame:
    """Find product ids with at least ``min_share`` of their region's units, excluding refunds.

    The first pass sums units into a fixed number of hash buckets per region, as in a count-min
    sketch. A bucket's total is an upper bound for each of its products, so the second pass only
    aggregates those in the few heavy buckets. There are no false negatives, and totals are exact.
    """
    num_buckets = math.ceil(_BUCKETS_PER_HEAVY_HITTER / min_share)
    bucketed = sales.filter(
        (F.col("quantity") > 0) & is_non_empty("product_id")
    ).withColumn("bucket", F.pmod(F.hash("product_id"), F.lit(num_buckets)))
    is_heavy = F.col("estimated_units") / F.col("region_units") >= min_share
    units = F.sum("quantity").alias("estimated_units")
    heavy_buckets = (
        bucketed.groupBy("region", "bucket")
        .agg(units)
        .withColumn(
            "region_units", F.sum("estimated_units").over(Window.partitionBy("region"))
        )
        .filter(is_heavy)
        .drop("estimated_units")
    )
    return (
        join_lookup(
            bucketed, materialize(heavy_buckets), ["region", "bucket"], null_safe=True
        )
        .groupBy("region", "product_id")
        .agg(units, F.max("region_units").alias("region_units"))
        .filter(is_heavy)
    )


def build_product_sketches(sales: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HyperLogLog of product ids per region and month."""
    valid_sales = sales.filter(
        F.col("sold_at").isNotNull() & is_non_empty("product_id")
    )
    return _sketch_per_group(
        valid_sales.withColumn("sale_month", month_start("sold_at")),
        ["region", "sale_month"],
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("product_id", HLL_PRECISION).alias("products"),
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products from sketches per region and month, region, month and overall."""
    return aggregate_all_levels(
        sketches,
        ("region", "sale_month"),
        ("region_month", "region", "month", "total"),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("products", True)).alias(
            "product_estimate"
        ),
    )


def amount_quantiles(
    sales: DataFrame, quantiles: Mapping[str, float], rank_error: float = 0.0005
) -> DataFrame:
    """Return the count, min, max and named quantiles of finite amounts per category and region.

    Each quantile is an observed amount with a relative rank error of at most ``rank_error``.
    """
    estimates = F.percentile_approx(
        "total_amount", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return _sketch_per_group(
        sales.filter(is_finite("total_amount")),
        CELL_KEYS,
        F.count("*").alias("row_count"),
        F.min("total_amount").alias("min_amount"),
        F.max("total_amount").alias("max_amount"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )


def _sketch_per_group(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys``. A leading hash speeds up the sort a task with many sketches needs."""
    return (
        df.groupBy(F.hash(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )
