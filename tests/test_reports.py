"""Tests for share and period reports, and for the accuracy of approximate reports."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import correlation, linear_regression

from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.frames import INF, NAN, at, make_sale, sales
from tillroll.reports import periods, shares, sketches
from tillroll.reports.movers import monthly_movers
from tillroll.reports.queries import approx_amount_quantiles, approx_distinct_products
from tillroll.reports.refunds import refund_totals


def make_daily_sales(amounts):
    return sales(
        *[
            make_sale(sold_at=at(day), total_amount=amount)
            for day, amount in amounts.items()
        ]
    )


def test_three_margin_weightings_differ():
    sales_df = sales(
        make_sale(profit_margin=10.0, total_amount=30.0),
        make_sale(profit_margin=10.0, total_amount=NAN),
        make_sale(profit_margin=40.0, region=None),
        make_sale(profit_margin=INF, category="Tea"),
    )
    expected = [("Toys", 3, 20.0, 25.0, 17.5), ("Tea", 0, None, None, None)]
    assert_rows_equal(shares.compare_margin_weightings(sales_df), expected)


def test_share_is_null_when_total_nets_to_zero(any_size):
    totals = [("N", "a", 0.1), ("N", "b", 0.2), ("N", "c", -0.3), ("S", "a", 0.3)]
    sales_df = sales(
        *[
            make_sale(region=r, category=c, total_amount=amount)
            for r, c, amount in totals
        ]
    )
    assert_rows_equal(
        shares.category_shares(sales_df),
        [
            ("N", "a", 0.1, None, 0.25, None),
            ("N", "b", 0.2, None, 1.0, None),
            ("N", "c", -0.3, None, None, None),
            ("S", "a", 0.3, 1.0, 0.75, 0.75),
        ],
    )


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(any_size):
    revenues = {"a": 80.0, "b": 15.0, "d": 2.5, "c": 2.5, "free": 0.004, "": 9.0}
    sales_df = sales(
        *[
            make_sale(product_id=product_id, total_amount=amount)
            for product_id, amount in revenues.items()
        ]
    )
    assert_rows_equal(
        shares.revenue_pareto(sales_df).drop("total_revenue"),
        [
            ("a", 1, 0.8, "A"),
            ("b", 2, 0.95, "B"),
            ("c", 3, 0.975, "C"),
            ("d", 4, 1.0, "C"),
        ],
    )


def test_refunds_are_reported_separately_from_sales():
    sales_df = sales(
        make_sale(),
        make_sale(total_amount=-2.0),
        make_sale(region=None, total_amount=-1.0),
    )
    expected = [("Toys", "North", 1, 10.0, 2.0, 0.2), ("Toys", None, 1, 0.0, 1.0, None)]
    assert_rows_equal(refund_totals(sales_df), expected)


def test_growth_is_null_when_prior_period_has_no_sales():
    sales_df = make_daily_sales(
        {"2023-01-09": 5.0, "2023-12-31": 0.0, "2024-01-01": 10.0}
    )
    assert_rows_equal(
        periods.monthly_growth(sales_df).select(
            "total_sales",
            "prior_month_sales",
            "prior_year_sales",
            "month_ratio",
            "year_ratio",
        ),
        [
            (5.0, None, None, None, None),
            (0.0, None, None, None, None),
            (10.0, 0.0, 5.0, None, 2.0),
        ],
    )


def test_trailing_windows_include_days_without_sales():
    sales_df = make_daily_sales(
        {"2023-12-31": 1.0, "2024-01-06": 2.0, "2024-01-07": 4.0, "2024-01-28": 8.0}
    )
    assert_rows_equal(
        periods.trailing_totals(sales_df).drop("region", "sale_day"),
        [
            (1.0, 1.0, 1.0, 1.0),
            (2.0, 3.0, 3.0, 2.0),
            (4.0, 6.0, 7.0, 6.0),
            (8.0, 8.0, 14.0, 14.0),
        ],
    )


def test_revenue_bridge_reconciles_year_over_year_change():
    yearly_sales = [
        ("kept", 2023, 2, 20),
        ("kept", 2024, 3, 36),
        ("lost", 2023, 1, 5),
        (None, 2024, 1, 7),
    ]
    rows = [
        make_sale(
            product_id=product_id,
            sold_at=datetime(year, 1, 1),
            quantity=units,
            total_amount=amount,
        )
        for product_id, year, units, amount in yearly_sales
    ]
    bridge_df = periods.revenue_bridge(sales(*rows, make_sale(quantity=-1)), 2023, 2024)
    assert_rows_equal(bridge_df, [("Toys", "North", 25.0, 43.0, 10.0, 6.0, 7.0, 5.0)])


def test_trends_match_linear_regression_over_all_months():
    series = {"uneven": [0, 5, 0, 0, -1, 9, 0, 0, 30, 0, 0, 2], "flat": [7] * 12}
    rows = [
        make_sale(
            product_id=product_id, sold_at=datetime(2024, month, 1), quantity=units
        )
        for product_id in series
        for month, units in enumerate(series[product_id], start=1)
        if units
    ]
    points = range(12), series["uneven"]
    assert_rows_equal(
        periods.product_trends(sales(*rows), 2024, 2024),
        [
            ("uneven", 45, 5, *linear_regression(*points), correlation(*points) ** 2),
            ("flat", 84, 12, 0.0, 7.0, None),
        ],
    )


def test_movers_match_full_monthly_rankings(any_size):
    rng = random.Random(1)
    rows, ranks = [], defaultdict(dict)
    for month in (1, 2, 3, 4, 6, 7):
        units = {f"P{n}": rng.randint(-1, 4) for n in rng.sample(range(12), 10)}
        for rank, product_id in enumerate(
            sorted(units, key=lambda p: (-units[p], p)), start=1
        ):
            ranks[month][product_id] = rank
            sale_fields = {
                "sold_at": datetime(2024, month, 9),
                "quantity": units[product_id],
            }
            rows.append(make_sale(region=None, product_id=product_id, **sale_fields))

    def get_streak(month, product_id):
        return (
            1 + get_streak(month - 1, product_id)
            if ranks[month].get(product_id, 6) <= 5
            else 0
        )

    expected = [
        (
            date(2024, month, 1),
            rank,
            product_id,
            ranks[month - 1].get(product_id),
            get_streak(month, product_id),
        )
        for month in list(ranks)
        for product_id, rank in ranks[month].items()
        if rank <= 5
    ]
    assert_rows_equal(
        monthly_movers(sales(*rows)).drop("region", "units_sold"), expected
    )


def test_finds_heavy_hitters_with_more_products_than_buckets(any_size):
    units = Counter(
        {f"P{n}": 1 for n in range(701)} | {"big": 100, "near": 99, "also big": 100}
    )
    rows = [
        make_sale(region=None, product_id=product_id) for product_id in units.elements()
    ]
    ignored_rows = [
        make_sale(region=None, product_id="big", quantity=-5),
        make_sale(region=None, product_id=""),
    ]
    heavy_hitters_df = sketches.find_heavy_hitters(
        sales(*rows, *ignored_rows), min_share=0.1
    )
    assert_rows_equal(
        heavy_hitters_df, [(None, "big", 100, 1000), (None, "also big", 100, 1000)]
    )


def test_distinct_product_estimates_are_within_tolerance_at_every_level(
    spark, data_dir, awkward_dir
):
    sql = """
        SELECT ['region_month', 'region', 'month', 'total'][grouping(region, sale_month) + 1],
               region, sale_month, count(*), count(DISTINCT product_id)
        FROM (SELECT *, date_trunc('month', sold_at)::DATE AS sale_month FROM retail_sales)
        WHERE sold_at IS NOT NULL AND product_id <> ''
        GROUP BY CUBE (region, sale_month)
    """
    for folder in (data_dir, awkward_dir):
        exact_counts = {row[:4]: row[4] for row in fetch_sql_rows(sql, folder)}
        estimates = {
            row[:4]: row[4]
            for row in collect_rows(approx_distinct_products(spark, folder))
        }
        assert estimates.keys() == exact_counts.keys()
        assert all(
            abs(estimates[key] - count) <= max(0.03 * count, 1)
            for key, count in exact_counts.items()
        )


def assert_close_in_rank(estimate, quantile, sorted_values):
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.001 * len(sorted_values) + 1
    assert (
        lower_rank < upper_rank
        and lower_rank - tolerance
        <= quantile * len(sorted_values)
        <= upper_rank + tolerance
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, awkward_dir):
    sql = """
        SELECT category, region, list(total_amount ORDER BY total_amount)
        FROM retail_sales WHERE isfinite(total_amount) GROUP BY ALL
    """
    amounts_by_group = {row[:2]: row[2] for row in fetch_sql_rows(sql, awkward_dir)}
    for row in collect_rows(approx_amount_quantiles(spark, awkward_dir)):
        sorted_amounts = amounts_by_group.pop(row[:2])
        assert row[2:5] == (len(sorted_amounts), sorted_amounts[0], sorted_amounts[-1])
        for estimate, quantile in zip(row[5:], (0.5, 0.9, 0.99), strict=True):
            assert_close_in_rank(estimate, quantile, sorted_amounts)
    assert not amounts_by_group


def test_quantiles_stay_accurate_when_sketches_merge_across_partitions(spark):
    row_count = 300_007
    amount = (F.col("id") * 7919 % row_count).cast("double")
    sales_df = spark.range(row_count, numPartitions=16).withColumns(
        {"category": F.lit("Toys"), "region": F.lit("North"), "total_amount": amount}
    )
    estimate = sketches.amount_quantiles(sales_df, {"p90": 0.9}).first().p90
    assert_close_in_rank(estimate, 0.9, range(row_count))


def test_shares_handle_very_large_amounts():
    amounts = [("A", 9e30), ("B", 1e30), ("C", 5.0)]
    sales_df = sales(
        *[make_sale(category=key, product_id=key, total_amount=x) for key, x in amounts]
    )
    shares_df = shares.category_shares(sales_df).select(
        "category", "total_sales", "share_of_region"
    )
    assert_rows_equal(
        shares_df, [("A", 9e30, 0.9), ("B", 1e30, 0.1), ("C", 5.0, 5e-31)]
    )
    expected = [
        ("A", 9e30, 1, 0.9, "A"),
        ("B", 1e30, 2, 1.0, "B"),
        ("C", 5.0, 3, 1.0, "C"),
    ]
    assert_rows_equal(shares.revenue_pareto(sales_df), expected)
