"""Convert columns to key-value store types: strings, booleans, integers and exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillroll.functions.columns import named, quoted
from tillroll.functions.numbers import is_finite

STORE_DECIMAL = DecimalType(38, 18)

_STORE_DECIMAL_BOUND = 1e20

# At or above this magnitude, the JVM may format a double with more digits than necessary.
_ROUNDING_THRESHOLD = 1e16


def to_item_value(field: StructField) -> Column:
    """Convert a column to a store value based on its type. Null means the attribute is omitted."""
    value = named(field.name)
    match field.dataType:
        case DoubleType() | FloatType():
            return _to_store_decimal(field.name)
        case NumericType() | BooleanType() | StringType():
            return value
        case TimestampType() | TimestampNTZType():
            return _format_iso_timestamp(value)
        case ArrayType() | MapType() | StructType():
            return F.to_json(value)
        case BinaryType():
            return F.hex(value)
        case _:
            return value.cast("string")


def _to_store_decimal(col_name: str) -> Column:
    """Convert a floating-point column to decimal using its shortest round-trip representation.

    NaN and infinite values become null and are omitted. A finite value that is too large fails
    the job, because omitting it would silently publish an incorrect item.
    """
    number = named(col_name).cast("double")
    error_message = F.concat(
        F.lit(f"{col_name} is too large for the store: "), number.cast("string")
    )
    return (
        F.when(F.abs(number) < _ROUNDING_THRESHOLD, number.cast(STORE_DECIMAL))
        .when(
            F.abs(number) < _STORE_DECIMAL_BOUND,
            _shortest_round_trip_decimal(col_name).cast(STORE_DECIMAL),
        )
        .when(is_finite(number), F.raise_error(error_message))
    )


def _shortest_round_trip_decimal(col_name: str) -> Column:
    """Round an integer-valued double of up to 20 digits to its shortest round-trip decimal."""
    number = f"double({quoted(col_name)})"
    low_digits = f"{number} % 1e5"
    # Rounding deltas for 5 down to 1 trailing zeros. If adding one is a no-op, it round-trips.
    deltas = [
        f"rint({low_digits} * 1e-{zeros}) * 1e{zeros} - {low_digits}"
        for zeros in (5, 4, 3, 2, 1)
    ]
    when_clauses = " ".join(
        f"WHEN {number} + ({delta}) THEN {delta}" for delta in deltas
    )
    # The value may overflow 64 bits, but its quotient and remainder by 16 fit, so no digit is lost.
    remainder = f"{number} % 16 + CASE {number} {when_clauses} ELSE 0 END"
    return F.expr(f"bigint({number} / 16) * 16BD + bigint({remainder})")


def _format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601, with six fractional digits only if the fraction is nonzero.

    ``date_format`` would convert ``timestamp_ntz`` values through the session time zone and shift
    those that fall in a daylight saving gap.
    """
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(
        text.contains("."), F.rpad(text, F.instr(text, ".") + 6, "0")
    ).otherwise(text)
