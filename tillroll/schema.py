"""The canonical sales schema and the rules for mapping source columns to it."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from tillroll.errors import AmbiguousColumnError, MissingColumnError


@dataclass(frozen=True)
class ColumnRule:
    """Mapping rule for a canonical column: the first match in ``candidates``, else ``default``."""

    name: str
    data_type: str
    candidates: tuple[str, ...]
    default: str | int | float


class ColumnSource(NamedTuple):
    """Lineage of a canonical column. ``origin`` is kept, mapped, derived or defaulted."""

    column_name: str
    source_column: str | None
    origin: str
    default_value: str | None
    passed_over: list[str]

    def __str__(self) -> str:
        detail = (
            f"from {self.source_column}"
            if self.source_column
            else f"to {self.default_value}"
        )
        return f"{self.column_name}: {self.origin} {detail}"


# Required in every feed. This column has no alias or default and keeps its source type.
CATEGORY = "category"

# The only margin candidate that is an amount rather than a percentage; margin is derived from it.
PROFIT = "profit"

# Source names for each canonical column in priority order, and the default if none is present.
COLUMN_RULES = (
    ColumnRule(
        "total_amount",
        "double",
        ("total_amount", "sale_amount", "sale_total", "amount"),
        0.0,
    ),
    ColumnRule("quantity", "bigint", ("quantity", "quantity_sold", "qty"), 1),
    ColumnRule("profit_margin", "double", ("profit_margin", PROFIT, "margin"), 0.0),
    ColumnRule("region", "string", ("region", "sale_region"), "UNKNOWN"),
    ColumnRule("product_id", "string", ("product_id", "sale_id"), "UNKNOWN_PRODUCT"),
    ColumnRule("product_name", "string", ("product_name", "item_name"), "UNKNOWN_NAME"),
)

CANONICAL_COLUMNS = (
    "region",
    "category",
    "product_id",
    "product_name",
    "total_amount",
    "quantity",
    "profit_margin",
)


def require_columns(columns: Sequence[str], required: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` if ``columns`` lacks any of ``required``, ignoring case."""
    present = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"required columns {missing} are not among {list(columns)}"
        )


def require_distinct(columns: Sequence[str]) -> None:
    """Raise ``AmbiguousColumnError`` if ``columns`` contains duplicates, ignoring case."""
    name_counts = Counter(name.lower() for name in columns)
    duplicates = [name for name in columns if name_counts[name.lower()] > 1]
    if duplicates:
        raise AmbiguousColumnError(f"columns {duplicates} cannot be told apart")


def resolve_column_sources(columns: Sequence[str]) -> list[ColumnSource]:
    """Return the selected source column and any unused matches for each of ``COLUMN_RULES``.

    Matching is case-insensitive, so a ``Region`` column is used rather than defaulted.
    """
    require_distinct(columns)
    original_names = {name.lower(): name for name in columns}

    def resolve_source(rule: ColumnRule) -> ColumnSource:
        matches = [
            original_names[name] for name in rule.candidates if name in original_names
        ]
        if not matches:
            return ColumnSource(rule.name, None, "defaulted", str(rule.default), [])
        origin = {rule.name: "kept", PROFIT: "derived"}.get(
            matches[0].lower(), "mapped"
        )
        return ColumnSource(rule.name, matches[0], origin, None, matches[1:])

    return [resolve_source(rule) for rule in COLUMN_RULES]


def resolve_columns(columns: Sequence[str]) -> dict[str, str | None]:
    """Map each canonical column to its source column, or to None if it uses its default."""
    mapping = {
        src.column_name: src.source_column for src in resolve_column_sources(columns)
    }
    require_columns(columns, [CATEGORY])
    return {
        CATEGORY: next(name for name in columns if name.lower() == CATEGORY),
        **mapping,
    }
