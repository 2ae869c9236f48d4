"""Detect product ids with conflicting names, and group ids linked by shared names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.keys import is_non_empty
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_lookup
from tillroll.runtime.checkpoints import checkpoint, materialize


def find_name_conflicts(sales: DataFrame) -> DataFrame:
    """Return the names of each id that has several, flagging the last sold as ``is_current``."""
    name_stats = checkpoint(
        sales.filter(is_non_empty("product_id") & is_non_empty("product_name"))
        .groupBy("product_id", "product_name")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("quantity").alias("units_sold"),
            F.min("sold_at").alias("first_sold"),
            F.max("sold_at").alias("last_sold"),
        )
    )
    # The current name has the smallest sort key: last_sold descending, nulls last, then name.
    last_sold = F.col("last_sold")
    age = F.lit("1970-01-01").cast(name_stats.schema["last_sold"].dataType) - last_sold
    sort_key = F.struct(last_sold.isNull(), age, "product_name")
    conflicts = (
        name_stats.groupBy("product_id")
        .agg(
            F.count("*").alias("name_count"),
            F.min(sort_key)["product_name"].alias("current"),
        )
        .filter(F.col("name_count") > 1)
    )
    return join_lookup(name_stats, materialize(conflicts), ["product_id"]).select(
        "product_id",
        "product_name",
        "name_count",
        "row_count",
        "units_sold",
        "first_sold",
        "last_sold",
        (F.col("product_name") == F.col("current")).alias("is_current"),
    )


def build_identity_groups(sales: DataFrame) -> DataFrame:
    """Group product ids that are transitively connected by shared names.

    Returns one row per id with its ``group_id`` (the smallest id in the group) and the group's
    size and total units.
    """
    id_name_pairs = checkpoint(
        sales.filter(is_non_empty("product_id"))
        .groupBy("product_id", "product_name")
        .agg(F.sum("quantity").alias("units"))
    )
    # An edge from each id to a name's smallest id gives the same components as all pairs would.
    shared_names = (
        id_name_pairs.filter(is_non_empty("product_name"))
        .groupBy("product_name")
        .agg(F.min("product_id").alias("b"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    edges = join_lookup(id_name_pairs, materialize(shared_names), ["product_name"])
    components = connected_components(edges.select(F.col("product_id").alias("a"), "b"))

    products = id_name_pairs.groupBy("product_id").agg(F.sum("units").alias("units"))
    product_roots = components.select("root", product_id="node")
    groups = (
        products.join(product_roots.join_side(), "product_id")
        .groupBy("root")
        .agg(
            F.min("product_id").alias("group_id"),
            F.count("*").alias("group_size"),
            F.sum("units").alias("group_units"),
        )
    )
    members = materialize(
        join_lookup(product_roots.frame, materialize(groups), ["root"])
    )
    return products.join(members.join_side(), "product_id", "left").select(
        "product_id",
        F.coalesce("group_id", "product_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("group_units", "units").alias("group_units"),
    )
