"""Best-seller rankings that count each product once across its different names and ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.keys import is_non_empty
from tillroll.operators.joins import join_lookup
from tillroll.operators.ranking import PRODUCT_KEYS, DEFAULT_TOP_K, top_k_per_group
from tillroll.products.matching import match_item_names
from tillroll.products.names import build_identity_groups
from tillroll.runtime.checkpoints import checkpoint, materialize


def rank_product_groups(sales: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` per region, merging ids linked by shared names into one ``group_id``."""
    product_units = checkpoint(
        sales.filter(is_non_empty("product_id"))
        .groupBy(*PRODUCT_KEYS)
        .agg(F.sum("quantity").alias("quantity"))
    )
    groups = build_identity_groups(product_units).select("product_id", "group_id")
    remapped_ids = materialize(groups.filter(F.col("group_id") != F.col("product_id")))
    members = join_lookup(product_units, remapped_ids, ["product_id"], "left")
    return _rank_by_units_sold(
        members, F.coalesce("group_id", "product_id"), "group_id", k
    )


def rank_matched_products(
    feed: DataFrame, reference: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` products per region for a feed with only manually entered names.

    Both DataFrames hold canonical sales, and ``reference`` supplies the product ids. Sales whose
    name matches no product are excluded.
    """
    items = feed.select("region", "quantity", F.col("product_name").alias("item_name"))
    matches = (
        match_item_names(items, reference).select("item_name", "product_id").dropna()
    )
    matched_sales = join_lookup(items, materialize(matches), ["item_name"])
    return _rank_by_units_sold(matched_sales, F.col("product_id"), "product_id", k)


def _rank_by_units_sold(
    sales: DataFrame, key: Column, key_name: str, k: int
) -> DataFrame:
    units = sales.groupBy("region", key.alias(key_name)).agg(
        F.sum("quantity").alias("units_sold")
    )
    ranked = top_k_per_group(
        units, ["region"], [F.desc_nulls_last("units_sold"), key_name], k
    )
    return ranked.select("region", "rank", key_name, "units_sold")
