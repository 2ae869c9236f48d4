"""Tests for product name conflicts, identity resolution, fuzzy matching and ranking."""

import random
from collections import Counter
from functools import cache

import pytest

from tests.compare import assert_rows_equal
from tests.frames import at, frame, count_shuffled_rows, make_sale, sales
from tillroll.products import matching
from tillroll.products.matching import match_item_names
from tillroll.products.names import build_identity_groups, find_name_conflicts
from tillroll.products.rankings import rank_matched_products, rank_product_groups


def make_product_sales(*pairs):
    return sales(
        *[make_sale(product_id=product, product_name=name) for product, name in pairs]
    )


def make_item_names(*names):
    return frame("item_name string", [(name,) for name in names])


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


def test_latest_name_is_current_with_alphabetical_tiebreak(any_size):
    last_sold = {
        "Z": at("2024-05-01"),
        "Y": at("2024-05-01"),
        "B": at("1960-01-01"),
        "A": None,
    }
    rows = [
        make_sale(product_name=name, sold_at=sold_at)
        for name, sold_at in last_sold.items()
    ]
    single_name_rows = [
        make_sale(product_id="P2"),
        make_sale(product_id="P2", product_name=""),
    ]
    conflicts_df = find_name_conflicts(sales(*rows, *single_name_rows)).select(
        "product_name", "name_count", "is_current"
    )
    assert_rows_equal(conflicts_df, [(name, 4, name == "Y") for name in last_sold])


def test_ids_are_grouped_transitively_by_non_blank_names(any_size):
    linked_pairs = [
        (f"P{n:02d}", f"name {n + offset}") for n in range(40) for offset in (0, 1)
    ]
    blank_pairs = [
        ("P39", None),
        ("X", ""),
        ("Y", ""),
        ("", "name 1"),
        (None, "name 2"),
    ]
    assert_rows_equal(
        build_identity_groups(make_product_sales(*linked_pairs, *blank_pairs)),
        [(f"P{n:02d}", "P00", 40, 81) for n in range(40)]
        + [("X", "X", 1, 1), ("Y", "Y", 1, 1)],
    )


def test_matches_agree_with_comparing_every_pair(any_size):
    rng = random.Random(1)

    def generate_name():
        return "".join(rng.choices("abé🪁", k=rng.randint(1, 6)))

    products = [(f"P{rng.randint(1, 12)}", generate_name()) for _ in range(150)]
    item_names = [generate_name() for _ in range(300)]
    expected = []
    for item_name, row_count in Counter(item_names).items():
        distance, _, product = min(
            (edits(item_name, candidate), -sale_count, product)
            for (product, candidate), sale_count in Counter(products).items()
        )
        expected.append(
            (
                item_name,
                row_count,
                *((product, distance) if distance <= 1 else (None, None)),
            )
        )
    assert_rows_equal(
        match_item_names(make_item_names(*item_names), make_product_sales(*products)),
        expected,
    )


def test_names_are_normalized_and_compared_without_truncation():
    long_prefix = "kite " * 200
    sales_df = make_product_sales(
        ("P1", "Big Kite"), ("P2", long_prefix + "red"), ("", "Nameless")
    )
    items_df = make_item_names(
        "  BIG   kite ", long_prefix + "rod", long_prefix + "rob", "Nameless", " ", None
    )
    assert_rows_equal(
        match_item_names(items_df, sales_df).drop("row_count"),
        [
            ("  BIG   kite ", "P1", 0),
            (long_prefix + "rod", "P2", 1),
            (long_prefix + "rob", None, None),
            ("Nameless", None, None),
        ],
    )


@pytest.mark.parametrize("most_compared", [0, 8])
def test_matches_are_independent_of_block_size_threshold(
    any_size, monkeypatch, most_compared
):
    monkeypatch.setattr(matching, "_MAX_COMPARED", most_compared)
    test_matches_agree_with_comparing_every_pair(any_size)


def test_matching_ignores_blank_names_and_ids_and_counts_duplicate_rows(any_size):
    blank_pairs = [(None, "kyte"), ("", "kyte"), ("P3", None), ("P4", " ")]
    sales_df = make_product_sales(
        ("P1", "kite"), ("P2", "byte"), ("P2", "byte"), ("P5", "ab"), *blank_pairs
    )
    assert_rows_equal(
        match_item_names(
            make_item_names("kyte", "kyte", "a", "x", "", None, None), sales_df
        ),
        [("kyte", 2, "P2", 1), ("a", 1, "P5", 1), ("x", 1, None, None)],
    )


def build_fuzzy_matches(item_names, product_names):
    """Build fuzzy matches for normalized names, using each product name as its product ID."""
    products_df = frame(
        "name string, product string", [(name, name) for name in product_names]
    )
    return matching._one_edit_matches(
        make_item_names(*item_names).toDF("name"), products_df
    )


def test_small_blocks_avoid_shuffling_a_row_per_character(configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    product_names = [
        f"{n} large red kite with a very long tail {n}" for n in range(100)
    ]
    matches_df = build_fuzzy_matches(
        [name.replace("kite", "kyte") for name in product_names], product_names
    )
    assert count_shuffled_rows(matches_df) < 10 * len(product_names)
    assert_rows_equal(
        matches_df, [(name.replace("kite", "kyte"), name, 1) for name in product_names]
    )


@pytest.mark.parametrize(("typed", "known"), [(1000, 1), (1, 1000)])
def test_large_blocks_avoid_pairwise_comparison(monkeypatch, typed, known):
    def check_and_compare(*dfs, compare=matching._matches_by_comparing):
        assert all(
            df.groupBy("half").count().filter("count > 1").isEmpty() for df in dfs
        )
        return compare(*dfs)

    monkeypatch.setattr(matching, "_matches_by_comparing", check_and_compare)
    names = [f"spare part {n:03d}" for n in range(1000)]
    matches_df = build_fuzzy_matches(
        [f"{name}x" for name in names[:typed]], names[:known]
    )
    assert_rows_equal(matches_df, [("spare part 000x", "spare part 000", 1)])


def test_recoded_product_is_ranked_by_total_units_across_ids():
    sales_df = make_product_sales(
        *[("P1", "Ball")] * 3, *[("P2", "Kite"), ("P3", "Kite")] * 2
    )
    assert_rows_equal(
        rank_product_groups(sales_df), [("North", 1, "P2", 4), ("North", 2, "P1", 3)]
    )


def test_free_text_sales_are_ranked_by_matched_product():
    free_text_sales_df = make_product_sales(
        ("1", "Kite"), ("2", "kyte"), ("3", "Ball"), ("4", "Unheard of")
    )
    ranked_df = rank_matched_products(
        free_text_sales_df, make_product_sales(("P1", "Ball"), ("P2", "Kite"))
    )
    assert_rows_equal(ranked_df, [("North", 1, "P2", 2), ("North", 2, "P1", 1)])
