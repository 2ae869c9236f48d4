"""Normalize a batch or streaming sales feed to the canonical schema."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillroll.functions.columns import named
from tillroll.functions.dates import as_timestamp
from tillroll.functions.numbers import (
    as_double,
    as_long,
    finite_or_null,
    margin_percent,
)
from tillroll.schema import (
    CANONICAL_COLUMNS,
    CATEGORY,
    COLUMN_RULES,
    PROFIT,
    ColumnRule,
    require_columns,
    resolve_columns,
)

log = logging.getLogger(__name__)


def normalize_sales(feed: DataFrame, *, finite_only: bool = False) -> DataFrame:
    """Map ``feed`` to the canonical columns and types. Extra columns are kept and come first.

    Each canonical column comes from the best-matching alias in the feed's schema. Missing columns
    get a default and log a warning; null values are never defaulted. Unparseable numbers become
    null. With ``finite_only``, NaN and infinite inputs become null too, before a margin is derived.
    """
    schema = feed.schema
    column_mapping = resolve_columns(schema.names)
    canonical = {CATEGORY: named(column_mapping[CATEGORY])}
    for rule in COLUMN_RULES:
        source_col = column_mapping[rule.name]
        if source_col is None:
            log.warning(
                "the feed has no %s, so every row gets %s", rule.name, rule.default
            )
        canonical[rule.name] = _cast_source_column(
            rule, schema[source_col] if source_col else None
        )

    extra_cols = [named(name) for name in schema.names if name.lower() not in canonical]
    sales = feed.select(
        *extra_cols, *[canonical[name].alias(name) for name in CANONICAL_COLUMNS]
    )
    if finite_only:
        sales = nullify_non_finite(sales)
    if (column_mapping["profit_margin"] or "").lower() == PROFIT:
        margin = margin_percent(F.col("profit_margin"), F.col("total_amount"))
        sales = sales.withColumn("profit_margin", margin)
    return sales


def nullify_non_finite(sales: DataFrame) -> DataFrame:
    """Null out NaN and infinite amounts and margins so they cannot propagate into aggregates."""
    return sales.withColumns(
        {name: finite_or_null(name) for name in ("total_amount", "profit_margin")}
    )


def parse_time_columns(sales: DataFrame, *names: str) -> DataFrame:
    """Require the time columns ``names`` and parse any that are strings. Invalid values become null."""
    require_columns(sales.columns, names)
    types = {field.name.lower(): field.dataType for field in sales.schema}
    return sales.withColumns(
        {name: as_timestamp(F.col(name), types[name]) for name in names}
    )


def _cast_source_column(rule: ColumnRule, source: StructField | None) -> Column:
    if source is None:
        return F.lit(rule.default).cast(rule.data_type)
    if rule.data_type == "double":
        return as_double(named(source.name), source.dataType)
    if rule.data_type == "bigint":
        return as_long(named(source.name), source.dataType)
    return named(source.name).cast(rule.data_type)
