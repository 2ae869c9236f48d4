"""Date key expressions. ``timestamp_ntz`` values are used as is in any session time zone."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def to_day(col_name: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(col_name).cast("date")


def month_start(col_name: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return F.trunc(to_day(col_name), "month")


def month_index(col_name: str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(to_day(col_name)) * 12 + F.month(to_day(col_name)) - 1


def month_partition_key(col_name: str) -> Column:
    """Return the month as an integer partition key such as 202403, or 0 for null."""
    return F.coalesce(
        F.year(to_day(col_name)) * 100 + F.month(to_day(col_name)), F.lit(0)
    )


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return F.lit(datetime.combine(day, time()).isoformat()).cast("timestamp_ntz")


def in_period(col_name: str, start: date | None, end: date | None) -> Column:
    """Check whether a timestamp is in ``[start, end)``. None leaves that side unbounded."""
    condition = F.col(col_name).isNotNull()
    if start:
        condition &= F.col(col_name) >= start_of_day(start)
    if end:
        condition &= F.col(col_name) < start_of_day(end)
    return condition


def as_timestamp(value: Column, source_type: DataType) -> Column:
    """Parse a timestamp column if it was read as a string; otherwise return it unchanged."""
    return parse_timestamp(value) if isinstance(source_type, StringType) else value


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp formatted like ``2023-04-07T09:30:05``. Any other input becomes null."""
    is_well_formed = text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z")
    return F.when(is_well_formed, text.try_cast("timestamp_ntz"))
