"""Report how normalization maps each feed's columns to the canonical schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import named
from tillroll.schema import ColumnSource, resolve_column_sources


def describe_mappings(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``ColumnSource``, ``row_count`` and ``null_rows`` per ``feed`` and canonical column.

    A column missing from the feed is filled with its default, so it is never null.
    """
    reports = [
        feed.agg(
            F.array(
                *map(_describe_column_source, resolve_column_sources(feed.columns))
            ).alias("columns")
        ).select(F.lit(name).alias("feed"), F.inline("columns"))
        for name, feed in feeds.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def _describe_column_source(source: ColumnSource) -> Column:
    source_fields = [
        F.lit(value)
        .cast("array<string>" if isinstance(value, list) else "string")
        .alias(name)
        for name, value in source._asdict().items()
    ]
    row_count = F.count("*")
    non_null_count = (
        F.count(named(source.source_column)) if source.source_column else row_count
    )
    return F.struct(
        *source_fields,
        row_count.alias("row_count"),
        (row_count - non_null_count).alias("null_rows")
    )
