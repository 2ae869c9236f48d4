"""Store items: value conversion, key validation and key collision handling."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_rows_equal, collect_rows, collect_values
from tests.frames import INF, NAN, at, single_column_df, frame, make_sale, sales
from tillroll.errors import ItemKeyError
from tillroll.operators import items
from tillroll.operators.ranking import rank_top_products, product_totals
from tillroll.operators.summaries import aggregate_sales


@pytest.mark.parametrize(
    ("data_type", "values", "stored"),
    [
        ("double", [0.1, 0.0, NAN, INF, -INF], [Decimal("0.1"), 0, None, None, None]),
        ("float", [0.5], [Decimal("0.5")]),
        ("decimal(5,2)", [Decimal("1.50")], [Decimal("1.50")]),
        ("bigint", [0, 2**63 - 1], [0, 2**63 - 1]),
        ("boolean", [False], [False]),
        ("string", [""], [""]),
        ("date", [date(2024, 3, 9)], ["2024-03-09"]),
        ("timestamp_ntz", [at("2024-03-10T02:30")], ["2024-03-10T02:30:00"]),
        (
            "timestamp_ntz",
            [at("2024-03-09T07:05:00.25")],
            ["2024-03-09T07:05:00.250000"],
        ),
        ("array<string>", [[], ["é", None]], ["[]", '["é",null]']),
        ("struct<a: int>", [{"a": 1}], ['{"a":1}']),
        ("binary", [b"\x00\xff"], ["00FF"]),
    ],
)
def test_values_are_converted_by_type(data_type, values, stored):
    assert collect_values(
        items.to_items(single_column_df(data_type, [*values, None])), "x"
    ) == [*stored, None]


def test_doubles_are_stored_using_shortest_decimal_representation():
    rng = random.Random(1)
    doubles = [
        rng.uniform(-1, 1) * 10**power for power in range(-20, 21) for _ in range(50)
    ]
    doubles += [
        rng.choice([-1, 1]) * 10 ** rng.uniform(15, 19.99) for _ in range(20_000)
    ]
    doubles += [2.0**power for power in range(67)] + [1e16, 1.5e19, 1e20 - 2**14]
    context = Context(prec=38, rounding=ROUND_HALF_UP)
    expected = [
        context.quantize(Decimal(repr(value)), Decimal("1e-18")) for value in doubles
    ]
    assert (
        collect_values(items.to_items(single_column_df("double", doubles)), "x")
        == expected
    )


def test_decimal_overflow_raises_instead_of_returning_null():
    with pytest.raises(PySparkException, match="x is too large for the store"):
        items.to_items(single_column_df("double", [1e20])).collect()


def test_groups_with_same_default_key_are_merged_with_row_weighted_mean():
    margins = [(None, 10.0), (None, 10.0), ("", 40.0), ("UNKNOWN_CATEGORY", None)]
    rows = [make_sale(category=key, profit_margin=margin) for key, margin in margins]
    summary_df = aggregate_sales(
        sales(*rows, make_sale(region="", total_amount=NAN, quantity=None))
    )
    keys_and_margin = ["avg_profit_margin", "category", "region"]
    all_attributes = [*keys_and_margin, "total_quantity", "total_sales"]
    expected = [
        ("UNKNOWN_CATEGORY", "North", 40.0, 20.0, 4, all_attributes),
        ("Toys", "UNKNOWN_REGION", None, 20.0, None, keys_and_margin),
    ]
    assert_rows_equal(
        items.format_items_for_review(items.build_summary_items(summary_df)), expected
    )
    collisions_df = items.find_key_collisions(
        summary_df, items.SUMMARY_KEYS, "total_quantity"
    )
    assert_rows_equal(collisions_df, [("UNKNOWN_CATEGORY", "North", 3, 4)])


def test_top_items_are_deduplicated_by_best_rank_then_null_region():
    sales_df = sales(
        make_sale(product_name="old name", quantity=2),
        make_sale(product_name="new name", quantity=3),
        make_sale(product_id=None, quantity=1),
        make_sale(region=None, product_name="from null"),
        make_sale(region="", product_name="from empty", quantity=9),
    )
    top_df = items.build_top_product_items(rank_top_products(product_totals(sales_df)))
    expected = [
        ("North", "P1", "new name", 1),
        ("North", "UNKNOWN_PRODUCT", "Kite", 3),
        ("UNKNOWN_REGION", "P1", "from null", 1),
    ]
    assert_rows_equal(
        top_df.select("region", "product_id", "product_name", "rank"), expected
    )


def test_ranking_by_id_aggregates_all_names_and_uses_best_selling_name(any_size):
    sales_df = sales(
        make_sale(product_name="rare", quantity=2),
        make_sale(product_name="common", quantity=3),
        make_sale(product_id="P2", quantity=4),
    )
    assert collect_rows(items.build_top_product_id_items(sales_df, 1)) == [
        ("North", "P1", "common", 5, 20, 1)
    ]


@pytest.mark.parametrize("keys", [["a", "a"], ["a", ""], [None]])
def test_duplicate_or_blank_keys_are_rejected(keys):
    with pytest.raises(ItemKeyError, match="blank or shared"):
        items.materialize_and_validate_keys(
            frame("key string, units int", [(key, 1) for key in keys]), ["key"]
        )


def test_compare_items_distinguishes_null_attributes_from_missing_item():
    stored_df = frame("key string, units int", [("both", None), ("old", 1)])
    new_df = frame("key string, units int", [("both", None), ("new", 2)])
    changes_df = items.compare_items(stored_df, new_df, ["key"]).select("key", "action")
    assert_rows_equal(
        changes_df, [("both", "replace"), ("old", "stale"), ("new", "add")]
    )
