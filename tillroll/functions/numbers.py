"""Lenient numeric helpers: unparseable input becomes null regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, NumericType

# Accepted number formats. Spark's own cast also accepts Java literals such as "7d" and "0x1p3".
PLAIN_NUMBER = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
SCIENTIFIC_NUMBER = PLAIN_NUMBER + r"(?:[eE][+-]?\d++)?"
NON_FINITE = r"(?i:nan|[+-]?inf(?:inity)?)"

_LONG_BOUND = float(2**63)
_EXACT_CENTS_BOUND = 1e18


def matches_trimmed(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``, ignoring surrounding ASCII whitespace."""
    return text.rlike(rf"^\s*+(?:{pattern})\s*+\z")


def is_finite(value: Column | str) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), F.col(value) if isinstance(value, str) else value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return F.nanvl(value, F.lit(None).cast("double"))


def parse_double(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity as a double."""
    is_parseable = matches_trimmed(text, f"{SCIENTIFIC_NUMBER}|{NON_FINITE}")
    return F.when(is_parseable, text.try_cast("double"))


def parse_long(text: Column) -> Column:
    """Parse a number without an exponent, truncating toward zero. It must fit in 64 bits."""
    has_integer_part = matches_trimmed(text, r"[+-]?\d++(?:\.\d*+)?")
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(has_integer_part, integer_part).when(
        matches_trimmed(text, PLAIN_NUMBER), 0
    )


def as_double(value: Column, source_type: DataType) -> Column:
    """Convert a column of any type to a double."""
    if isinstance(source_type, (NumericType, BooleanType)):
        return value.cast("double")
    return parse_double(value.cast("string"))


def as_long(value: Column, source_type: DataType) -> Column:
    """Convert a column of any type to a 64-bit integer, truncating toward zero."""
    if isinstance(source_type, (DoubleType, FloatType)):
        # The cast alone would clamp 2**63 to the maximum long instead of returning null.
        return F.when(value < _LONG_BOUND, value.try_cast("bigint"))
    if isinstance(source_type, (NumericType, BooleanType)):
        return value.try_cast("bigint")
    return parse_long(value.cast("string"))


def margin_percent(profit: Column, amount: Column) -> Column:
    """Return profit as a percentage of the amount. A zero amount is treated as one."""
    return profit / F.when(amount == 0, 1.0).otherwise(amount) * 100


def round_to_cents(amount: Column) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero.

    Rounding to six decimal places first removes floating-point summation error, which would
    otherwise make half-cent rounding depend on row order. Spark's ``round`` converts every value
    to a string, so it is only used for amounts too large for this arithmetic.
    """
    cents = F.rint((F.rint(amount * 1e6) + F.signum(amount) / 2) / 1e4)
    # Tiny negative amounts round to -0.0; adding zero normalizes that to 0.0.
    return F.when(F.abs(amount) < 1e9, cents / 100 + 0.0).otherwise(F.round(amount, 2))


def exact_cents(amount: Column) -> Column:
    """Round an amount to cents and cast it to decimal for exact sums and comparisons.

    Out-of-range amounts become zero here and are returned by ``overflow_amount`` instead.
    """
    return (
        F.when(F.abs(amount) < _EXACT_CENTS_BOUND, round_to_cents(amount))
        .otherwise(0)
        .cast("decimal(28,2)")
    )


def overflow_amount(amount: Column) -> Column:
    """Return the amount as a double if it is out of range for ``exact_cents``, otherwise zero."""
    return F.when(F.abs(amount) < _EXACT_CENTS_BOUND, 0.0).otherwise(amount)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
