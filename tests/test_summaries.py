"""Tests for category and region aggregations and product rankings."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.frames import INF, NAN, frame, make_sale, sales
from tillroll.errors import MissingColumnError
from tillroll.operators import ranking, summaries


def test_summary_ignores_nulls_propagates_nan_and_groups_by_exact_key():
    sales_df = sales(
        make_sale(total_amount=100.0, profit_margin=10.0, quantity=3),
        make_sale(total_amount=-1.0, profit_margin=50.0, quantity=-1),
        make_sale(total_amount=None, profit_margin=None, quantity=None),
        make_sale(category="toys", total_amount=NAN),
        make_sale(category="", total_amount=INF),
        make_sale(
            category=None,
            region=None,
            total_amount=None,
            profit_margin=None,
            quantity=None,
        ),
    )
    expected = [
        ("Toys", "North", 99.0, 30.0, 2),
        ("toys", "North", NAN, 20.0, 1),
        ("", "North", INF, 20.0, 1),
        (None, None, None, None, None),
    ]
    agg_df = summaries.aggregate_sales(sales_df)
    assert_rows_equal(summaries.cell_summary(agg_df), expected)
    assert_rows_equal(
        summaries.region_summary(agg_df), [("North", 4, NAN), (None, None, None)]
    )


def test_subtotals_average_over_rows_and_distinguish_null_from_rolled_up_keys():
    sales_df = sales(
        make_sale(), make_sale(), make_sale(region=None, profit_margin=80.0)
    )
    expected = [
        ("cell", "Toys", "North", 2, 20.0, 2, 20.0),
        ("cell", "Toys", None, 1, 10.0, 1, 80.0),
        ("category", "Toys", None, 3, 30.0, 3, 40.0),
        ("region", None, "North", 2, 20.0, 2, 20.0),
        ("region", None, None, 1, 10.0, 1, 80.0),
        ("total", None, None, 3, 30.0, 3, 40.0),
    ]
    assert_rows_equal(
        summaries.subtotals(summaries.aggregate_sales(sales_df)), expected
    )


def test_summarize_feeds_resolves_each_schema_before_combining():
    first_df = frame("category int, amount double", [(7, 2.0), (7, NAN)])
    second_df = frame(
        "category string, sale_total string, qty int, profit int", [("7", "10", 5, 3)]
    )
    assert_rows_equal(
        summaries.summarize_feeds([first_df, second_df]),
        [("7", "UNKNOWN", 2, 3, 12.0, 7, 10.0)],
    )


def test_spelling_variants_and_blank_keys_are_merged():
    categories = ["Toys", " toys", " toys", None, " ", "unknown_category"]
    agg_df = summaries.aggregate_sales(
        sales(*[make_sale(category=category) for category in categories])
    )
    merged_df = summaries.merge_key_variants(agg_df).select(
        "category", "spellings", "row_count"
    )
    assert_rows_equal(merged_df, [("TOYS", 2, 3), ("UNKNOWN_CATEGORY", 3, 3)])


def test_ranking_breaks_ties_by_id_then_name_and_sorts_null_quantities_last():
    products = [
        ("A", "x", None),
        ("B", "y", 2),
        ("B", None, 2),
        (None, "z", 2),
        ("C", "w", -5),
    ]
    sales_df = sales(
        *[make_sale(product_id=i, product_name=n, quantity=q) for i, n, q in products]
    )
    ranked_df = ranking.rank_top_products(ranking.product_totals(sales_df))
    expected = [
        (1, None, "z"),
        (2, "B", None),
        (3, "B", "y"),
        (4, "C", "w"),
        (5, "A", "x"),
    ]
    assert_rows_equal(ranked_df.select("rank", "product_id", "product_name"), expected)


def test_cutoff_gap_requires_product_outside_top_k():
    sales_df = sales(
        make_sale(),
        make_sale(product_id=None),
        make_sale(product_id="P2"),
        make_sale(region="South"),
    )
    gaps_df = ranking.compute_cutoff_gaps(ranking.product_totals(sales_df), k=1)
    assert_rows_equal(gaps_df, [("North", None, "Kite", "P1", "Kite", 0, True)])


def test_cutoff_gap_treats_null_quantities_as_tied():
    sales_df = sales(
        *[make_sale(product_id=None, product_name=name, quantity=None) for name in "AB"]
    )
    gaps_df = ranking.compute_cutoff_gaps(ranking.product_totals(sales_df), k=1)
    assert_rows_equal(gaps_df, [("North", None, "A", None, "B", None, True)])


def test_revenue_ranking_rounds_to_cents_and_ignores_non_finite_amounts():
    amounts = [("B", 0.1), ("B", 0.2), ("A", 0.3), ("A", NAN), ("C", INF)]
    sales_df = sales(
        *[
            make_sale(product_id=product, total_amount=amount)
            for product, amount in amounts
        ]
    )
    ranked_df = ranking.rank_products_by_revenue(sales_df, 3, ["region"])
    expected = [(1, "A", 0.3), (2, "B", 0.3), (3, "C", None)]
    assert_rows_equal(ranked_df.select("rank", "product_id", "total_revenue"), expected)


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group_matches_python_reference(k):
    rng = random.Random(k)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), n)
        for n in rng.sample(range(10**6), 3000)
    ]
    expected = [
        (group, value, rank)
        for group in ("hot", "cold", None)
        for rank, value in enumerate(
            sorted((v for g, v in rows if g == group), reverse=True), 1
        )
        if rank <= k
    ]
    top_k_df = ranking.top_k_per_group(
        frame("g string, v int", rows), ["g"], [F.desc("v")], k
    )
    assert_rows_equal(top_k_df, expected)


def test_ranking_rejects_missing_columns_and_zero_k():
    with pytest.raises(MissingColumnError, match="product_name"):
        ranking.product_totals(sales().drop("product_name"))
    with pytest.raises(ValueError, match="at least 1"):
        ranking.top_k_per_group(sales(), ["region"], ["quantity"], 0)
