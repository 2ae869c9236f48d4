"""Convert results to key-value store items with unique, non-blank keys and compatible values."""

import operator
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.errors import ItemKeyError
from tillroll.functions.columns import named
from tillroll.functions.item_values import to_item_value
from tillroll.functions.numbers import round_to_cents
from tillroll.operators.joins import join_lookup
from tillroll.operators.ranking import (
    PRODUCT_KEYS,
    first_per_group,
    product_totals,
    top_k_per_group,
)
from tillroll.operators.summaries import (
    CELL_KEYS,
    cell_summary,
    merge_partial_aggregates,
    with_default_keys,
)
from tillroll.runtime.checkpoints import MeasuredFrame, materialize

SUMMARY_KEYS = CELL_KEYS
PRODUCT_ITEM_KEYS = ("region", "product_id")

_TOP_ITEM_COLUMNS = (
    *PRODUCT_ITEM_KEYS,
    "product_name",
    "units_sold",
    "total_revenue",
    "rank",
)


def to_items(df: DataFrame) -> DataFrame:
    """Convert every column to a store-compatible value. Null marks an omitted attribute."""
    return df.select(*[to_item_value(field).alias(field.name) for field in df.schema])


def cast_decimals_to_double(items: DataFrame) -> DataFrame:
    """Cast the decimal columns of stored items to double for reporting."""
    decimal_cols = [
        field.name for field in items.schema if isinstance(field.dataType, DecimalType)
    ]
    return items.withColumns(
        {name: named(name).cast("double") for name in decimal_cols}
    )


def non_null_attribute_names(items: DataFrame) -> Column:
    """Return the names of each item's non-null attributes, in alphabetical order."""
    names = [F.when(named(name).isNotNull(), name) for name in sorted(items.columns)]
    return F.array_compact(F.array(*names))


def format_items_for_review(items: DataFrame) -> DataFrame:
    """Cast decimals to double and list each item's non-null attribute names in ``attributes``."""
    return cast_decimals_to_double(items).withColumn(
        "attributes", non_null_attribute_names(items)
    )


def build_summary_items(cells: DataFrame) -> DataFrame:
    """Build one item per category and region, merging cells whose keys collide after defaulting."""
    return to_items(
        cell_summary(merge_partial_aggregates(with_default_keys(cells, SUMMARY_KEYS)))
    )


def build_top_product_items(ranked: DataFrame) -> DataFrame:
    """Build one item per region and product id from a ranking.

    An id ranked under two names, or in two regions that default to the same key, would be written
    twice. Deduplicate by keeping the best rank, breaking ties on the smallest original region.
    """
    keyed = with_default_keys(
        ranked.withColumn("raw_region", F.col("region")), PRODUCT_ITEM_KEYS
    )
    deduplicated = first_per_group(keyed, PRODUCT_ITEM_KEYS, ["rank", "raw_region"])
    return to_items(deduplicated.select(*_TOP_ITEM_COLUMNS))


def build_top_product_id_items(sales: DataFrame, k: int) -> DataFrame:
    """Build items for each region's top ``k`` product ids, grouped by store key to avoid collisions.

    Sales are aggregated across all names of an id, and the item uses the best-selling name. Names
    and revenue are looked up only for the top products, which keeps them out of the large shuffle.
    """
    keyed = with_default_keys(sales, PRODUCT_ITEM_KEYS)
    units = keyed.groupBy(*PRODUCT_ITEM_KEYS).agg(F.sum("quantity").alias("units"))
    top_products = materialize(
        top_k_per_group(
            units, ["region"], [F.desc_nulls_last("units"), "product_id"], k
        )
    )

    top_product_sales = join_lookup(
        keyed, top_products.select(*PRODUCT_ITEM_KEYS, "rank"), PRODUCT_ITEM_KEYS
    )
    totals_by_name = product_totals(top_product_sales, [*PRODUCT_KEYS, "rank"])
    totals_by_id = totals_by_name.groupBy(*PRODUCT_ITEM_KEYS).agg(
        F.max(F.struct("units_sold", "product_name"))["product_name"].alias(
            "product_name"
        ),
        F.sum("units_sold").alias("units_sold"),
        F.sum("total_revenue").alias("total_revenue"),
        F.min("rank").alias("rank"),
    )
    return to_items(totals_by_id)


def build_product_total_items(sales: DataFrame) -> DataFrame:
    """Build one item per region and product id: row count, units and revenue rounded to cents."""
    keyed = with_default_keys(sales, PRODUCT_ITEM_KEYS)
    totals = product_totals(keyed, PRODUCT_ITEM_KEYS, F.count("*").alias("row_count"))
    return to_items(
        totals.withColumn("total_revenue", round_to_cents(F.col("total_revenue")))
    )


def materialize_and_validate_keys(
    items: DataFrame, keys: Sequence[str]
) -> MeasuredFrame:
    """Materialize ``items``, raising ``ItemKeyError`` if any key is null, empty or duplicated.

    Items already grouped by their keys are validated without an extra shuffle.
    """
    attributes = [
        F.first(named(name)).alias(name) for name in items.columns if name not in keys
    ]
    blank_checks = [
        F.coalesce(F.col(key).cast("string"), F.lit("")) == "" for key in keys
    ]
    is_invalid = reduce(operator.or_, blank_checks, F.count("*") > 1)
    checked = materialize(
        items.groupBy(*keys).agg(is_invalid.alias("_faulty"), *attributes),
        faulty=F.count_if("_faulty"),
        example=F.min(F.when(F.col("_faulty"), F.struct(*keys).cast("string"))),
    )
    if checked.metrics["faulty"]:
        raise ItemKeyError(
            f"{checked.metrics['faulty']} keys {list(keys)} are blank or shared by several items,"
            f" such as {checked.metrics['example']}"
        )
    return replace(checked, frame=checked.frame.select(*map(named, items.columns)))


def find_key_collisions(
    df: DataFrame, keys: Sequence[str], units_col: str
) -> DataFrame:
    """Return the store keys shared by multiple rows of ``df``, with row counts and total units."""
    return (
        with_default_keys(df, keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("result_rows"), F.sum(units_col).alias("units"))
        .filter(F.col("result_rows") > 1)
    )


def compare_items(
    stored_items: DataFrame, new_items: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join stored and new items by key, as the structs ``old`` and ``new``.

    ``action`` says what an upsert would do with the key: add it, replace it or leave it stale.
    """

    def nest_attributes(df: DataFrame, alias: str) -> DataFrame:
        attributes = [named(name) for name in df.columns if name not in keys]
        return df.select(*keys, F.struct(*attributes).alias(alias))

    action = (
        F.when(F.col("old").isNull(), "add")
        .when(F.col("new").isNull(), "stale")
        .otherwise("replace")
    )
    joined = nest_attributes(stored_items, "old").join(
        nest_attributes(new_items, "new"), list(keys), "full"
    )
    return joined.select(*keys, action.alias("action"), "old", "new")
