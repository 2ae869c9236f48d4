"""Resolving a feed's column names and types into the canonical schema."""

from decimal import Decimal

import pytest

from tests.compare import assert_rows_equal, collect_values
from tests.frames import INF, NAN, frame
from tillroll.errors import AmbiguousColumnError, MissingColumnError
from tillroll.operators.normalize import normalize_sales
from tillroll.schema import resolve_columns


@pytest.mark.parametrize(
    "aliases",
    [
        ["total_amount", "sale_amount", "sale_total", "amount"],
        ["quantity", "quantity_sold", "qty"],
        ["profit_margin", "profit", "margin"],
        ["region", "sale_region"],
        ["product_id", "sale_id"],
        ["product_name", "item_name"],
    ],
)
def test_highest_priority_alias_is_used_regardless_of_column_order(aliases):
    for priority in range(len(aliases)):
        header = ["category", *reversed(aliases[priority:])]
        assert resolve_columns(header)[aliases[0]] == aliases[priority]
    assert resolve_columns(["category"])[aliases[0]] is None


def test_feed_without_category_column_is_rejected():
    with pytest.raises(MissingColumnError, match="category"):
        normalize_sales(frame("amount double", []))


def test_column_names_differing_only_in_case_are_rejected():
    with pytest.raises(AmbiguousColumnError, match="Amount"):
        resolve_columns(["category", "amount", "Amount"])


def test_missing_columns_get_defaults_and_category_keeps_its_type():
    normalized_df = normalize_sales(frame("category int", [(7,)]))
    assert normalized_df.dtypes == [
        ("region", "string"),
        ("category", "int"),
        ("product_id", "string"),
        ("product_name", "string"),
        ("total_amount", "double"),
        ("quantity", "bigint"),
        ("profit_margin", "double"),
    ]
    assert_rows_equal(
        normalized_df, [("UNKNOWN", 7, "UNKNOWN_PRODUCT", "UNKNOWN_NAME", 0.0, 1, 0.0)]
    )


def test_null_value_does_not_fall_back_to_default_or_lower_priority_alias():
    feed_df = frame(
        "category string, sale_total int, amount int, qty int", [("A", None, 5, None)]
    )
    assert_rows_equal(
        normalize_sales(feed_df).select("total_amount", "quantity"), [(None, None)]
    )


def test_column_matching_is_case_insensitive_and_preserves_extra_columns():
    schema = "CATEGORY string, Region int, Sale_Id bigint, AMOUNT decimal(5,2), `till.no` int"
    normalized_df = normalize_sales(frame(schema, [("A", 4, 12, Decimal("1.50"), 9)]))
    selected_df = normalized_df.select(
        "category", "region", "product_id", "total_amount", "`till.no`"
    )
    assert_rows_equal(selected_df, [("A", "4", "12", 1.5, 9)])


def test_margin_is_derived_from_the_parsed_amount():
    cases = [
        ("50", 10.0, 20.0),
        ("0", 3.0, 300.0),
        ("0.75", 3.0, 400.0),
        ("NaN", 1.0, NAN),
    ]
    cases += [
        ("inf", 1.0, 0.0),
        ("n/a", 1.0, None),
        (None, 1.0, None),
        ("5", None, None),
    ]
    feed_df = frame(
        "category int, amount string, profit double", [(1, *c[:2]) for c in cases]
    )
    assert_rows_equal(
        normalize_sales(feed_df).select("amount", "profit", "profit_margin"), cases
    )


def test_finite_only_nulls_infinite_amount_before_deriving_margin():
    feed_df = frame(
        "category int, amount double, profit double", [(1, INF, 1.0), (1, 5.0, NAN)]
    )
    assert collect_values(
        normalize_sales(feed_df, finite_only=True), "profit_margin"
    ) == [None, None]


def test_normalization_is_idempotent():
    feed_df = frame(
        "category string, amount string, qty double, profit int", [("A", "8", 2.9, 2)]
    )
    once_df = normalize_sales(feed_df)
    twice_df = normalize_sales(once_df)
    assert (twice_df.dtypes, twice_df.collect()) == (once_df.dtypes, once_df.collect())
