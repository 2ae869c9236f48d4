"""Deduplicate redelivered and corrected sales to the current version of each sale."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import named
from tillroll.operators.ranking import first_per_group

# Version precedence, descending: the latest load is current, and the other columns break ties.
VERSION_ORDER = (
    "loaded_at",
    "quantity",
    "total_amount",
    "profit_margin",
    "sold_at",
    "region",
    "category",
    "product_id",
    "product_name",
)


def version_columns(
    deliveries: DataFrame, priority_cols: Sequence[str] = VERSION_ORDER
) -> list[str]:
    """Return all columns except ``sale_id``, in version precedence order."""
    remaining_cols = [
        name for name in deliveries.columns if name not in ("sale_id", *priority_cols)
    ]
    return [*priority_cols, *remaining_cols]


def select_current_versions(
    deliveries: DataFrame,
    group_keys: Sequence[str] = ("sale_id",),
    priority_cols: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the current version per group, regardless of input order or duplicate rows.

    Rows are sorted descending by ``priority_cols``, and then by the remaining columns.
    """
    order_by = [
        named(name).desc_nulls_last()
        for name in version_columns(deliveries, priority_cols)
    ]
    return first_per_group(deliveries, group_keys, order_by)


def apply_corrections(deliveries: DataFrame) -> DataFrame:
    """Return the current version of each sale. Rows with a null ``sale_id`` are all retained."""
    has_id = F.col("sale_id").isNotNull()
    return select_current_versions(deliveries.filter(has_id)).unionByName(
        deliveries.filter(~has_id)
    )
