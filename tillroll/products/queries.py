"""Predefined product identity reports over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.products.matching import match_item_names
from tillroll.products.names import build_identity_groups, find_name_conflicts
from tillroll.products.rankings import rank_matched_products, rank_product_groups
from tillroll.sources.tables import read_sales, read_table


def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product ids sold under multiple names, with the current name flagged."""
    return find_name_conflicts(read_sales(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product ids across renames and id changes, with total units per group."""
    return build_identity_groups(read_sales(spark, data_dir))


def partner_product_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each manually entered item name in the partner feed to a product."""
    items = read_table(spark, data_dir, "partner_sales")
    return match_item_names(items, read_sales(spark, data_dir))


def top_five_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per region, merged across renames and id changes."""
    return rank_product_groups(read_sales(spark, data_dir))


def partner_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner feed's top five per region, ranking matched products instead of sales."""
    partner_sales = read_sales(spark, data_dir, "partner_sales")
    return rank_matched_products(partner_sales, read_sales(spark, data_dir))
