"""Publish the sales summary and top five products to keyed stores.

Writes are idempotent upserts by key, so a run that fails at any point can be recovered by a rerun.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.items import (
    compare_items,
    build_summary_items,
    build_top_product_id_items,
    build_top_product_items,
)
from tillroll.operators.ranking import (
    PRODUCT_KEYS,
    DEFAULT_TOP_K,
    rank_top_products,
    product_totals,
)
from tillroll.operators.summaries import (
    CELL_KEYS,
    PARTIAL_AGG_COLUMNS,
    region_summary,
    aggregate_sales,
    partial_agg_exprs,
)
from tillroll.runtime.checkpoints import MeasuredFrame, materialize
from tillroll.runtime.parallel import run_concurrently
from tillroll.sinks.keyed_store import ItemStore, TableStore


@dataclass(frozen=True)
class Rollup:
    """The three materialized results from which all outputs of a run are derived.

    Each has a ``units`` metric. ``cells`` also has ``sales``, the input row count.
    """

    cells: MeasuredFrame
    regions: MeasuredFrame
    top_five: MeasuredFrame


def compute_rollup(sales: DataFrame) -> Rollup:
    """Compute cell aggregates, region totals and each region's top five products in one scan.

    Cells and products are two grouping sets of one aggregation. Each cell is ranked in its own
    window partition, so the filter that keeps five products per region also keeps all cells.
    """
    totals = sales.groupingSets(
        [CELL_KEYS, PRODUCT_KEYS], "category", *PRODUCT_KEYS
    ).agg(*partial_agg_exprs(), (F.grouping("category") == 0).alias("is_cell"))
    group_keys = ["region", "category", "is_cell"]
    ranked = materialize(
        rank_top_products(totals, DEFAULT_TOP_K, group_keys, "total_quantity")
    ).frame
    cells = ranked.filter("is_cell").select(*CELL_KEYS, *PARTIAL_AGG_COLUMNS)
    top_five = ranked.filter(~F.col("is_cell")).select(
        "region",
        "rank",
        "product_id",
        "product_name",
        F.col("total_quantity").alias("units_sold"),
        F.col("total_sales").alias("total_revenue"),
    )
    materialized = run_concurrently(
        sales.sparkSession,
        lambda: materialize(
            cells, sales=F.sum("row_count"), units=F.sum("total_quantity")
        ),
        lambda: materialize(region_summary(cells), units=F.sum("total_quantity")),
        lambda: materialize(top_five, units=F.sum("units_sold")),
    )
    return Rollup(*materialized)


def publish_rollup(
    rollup: Rollup, summary_store: ItemStore, top_five_store: ItemStore
) -> None:
    """Upsert the summary and then the top five. Write errors propagate to the caller."""
    summary_store.upsert(build_summary_items(rollup.cells.frame))
    top_five_store.upsert(build_top_product_items(rollup.top_five.frame))


def publish_summary(sales: DataFrame, store: ItemStore) -> None:
    """Upsert one item per category and region of canonical ``sales``."""
    store.upsert(build_summary_items(aggregate_sales(sales)))


def publish_top_five(sales: DataFrame, store: ItemStore) -> None:
    """Upsert each region's five best sellers. Stale products are not deleted from the store."""
    store.upsert(build_top_product_items(rank_top_products(product_totals(sales))))


def refresh_top_five(sales: DataFrame, store: TableStore) -> DataFrame:
    """Replace the top five of every region with sales and return the change log.

    Unlike an upsert, this deletes products no longer in the top five. ``action`` is ``add``,
    ``replace``, ``delete`` or, for items in regions without sales, ``keep``.
    """
    top_products = build_top_product_id_items(sales, DEFAULT_TOP_K)
    old_items = store.read(like=top_products)
    new_items = store.replace_groups(top_products, ["region"])

    top_ranked = new_items.join_side().filter(F.col("rank") == 1)
    refreshed_regions = top_ranked.select("region", F.lit(True).alias("refreshed"))
    action = (
        F.when(F.col("action") != "stale", F.col("action"))
        .when(F.col("refreshed"), "delete")
        .otherwise("keep")
    )
    retained_item = F.when(action == "keep", F.col("old"))
    return (
        compare_items(old_items, new_items.frame, store.keys)
        .join(refreshed_regions, "region", "left")
        .select(
            *store.keys,
            action.alias("action"),
            F.col("old.rank").alias("old_rank"),
            F.coalesce("new.rank", retained_item["rank"]).alias("rank"),
            F.coalesce("new.units_sold", retained_item["units_sold"]).alias(
                "units_sold"
            ),
        )
    )
