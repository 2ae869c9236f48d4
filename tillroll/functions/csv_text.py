"""Column expressions for single CSV lines: quote validation, field counts and header parsing."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.schema import CATEGORY

HEADER_OK = "ok"

# RFC 4180 with one record per line, so an unclosed quote cannot consume subsequent records.
CSV_DIALECT = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# RFC 4180. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'


def parse_fields(line: Column, schema: StructType) -> Column:
    """Parse a line into a struct. Empty and missing fields are null; extra fields are dropped."""
    return F.from_csv(line, schema.toDDL(), CSV_DIALECT)


def has_valid_quoting(line: Column) -> Column:
    """Check that every quote in the line opens a field, closes one or is escaped by doubling."""
    return ~line.contains('"') | line.rlike(
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def field_count(line: Column) -> Column:
    """Count the fields in a line with valid quoting, including empty fields."""
    all_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    unquoted_commas = F.length(F.regexp_replace(line, r'"[^"]*+"|[^",]++', ""))
    return F.when(line.contains('"'), unquoted_commas).otherwise(all_commas) + 1


def parse_header(header: Column) -> Column:
    """Split a header line into column names, unquoted but otherwise unchanged."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), header), F.lit(rf",({_QUOTED_FIELD_PATTERN}|[^,]*+)"), 1
    )

    def unquote(field: Column) -> Column:
        return F.replace(
            F.regexp_replace(field, r'^"(.*)"\z', "$1"), F.lit('""'), F.lit('"')
        )

    return F.transform(fields, unquote)


def lowercase_names(names: Column) -> Column:
    """Lowercase each name. ASCII names skip ``lower``, whose setup takes seconds per executor."""

    def to_lowercase(name: Column) -> Column:
        is_ascii = F.octet_length(name) == F.length(name)
        translated = F.translate(name, ascii_uppercase, ascii_lowercase)
        return F.when(is_ascii, translated).otherwise(F.lower(name))

    return F.transform(names, to_lowercase)


def header_status(lowercased_names: Column) -> Column:
    """Classify a header as ``ambiguous`` (duplicate names), ``missing_category`` or ``ok``."""
    return (
        F.when(
            F.size(F.array_distinct(lowercased_names)) < F.size(lowercased_names),
            "ambiguous",
        )
        .when(~F.array_contains(lowercased_names, CATEGORY), "missing_category")
        .otherwise(HEADER_OK)
    )


def first_position(lowercased_names: Column, candidates: Sequence[str]) -> Column:
    """Return the 1-based header position of the first matching candidate, or null if none match."""
    first_match = F.get(F.array_intersect(F.lit(list(candidates)), lowercased_names), 0)
    return F.array_position(lowercased_names, first_match).cast("int")
