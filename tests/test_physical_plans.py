"""Physical plan checks that keep the core queries efficient on large tables."""

import re

import pytest

from tests.frames import get_physical_plan, get_plan_operators
from tillroll.operators import queries as operators
from tillroll.reports import queries as reports


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (operators.enforce_types, 0),
        (operators.preview_rows, 0),
        (operators.summary_by_category_region, 1),
        (operators.product_region_totals, 1),
        (operators.top_five_products_by_region, 2),
        (reports.rolling_region_sales, 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    spark, data_dir, query, shuffles
):
    plan_nodes = get_plan_operators(query(spark, data_dir))
    assert (plan_nodes.count("Scan"), plan_nodes.count("Exchange")) == (1, shuffles)
    assert not any("Python" in node for node in plan_nodes)


def test_scan_prunes_unused_columns(spark, data_dir):
    plan = get_physical_plan(operators.summary_by_region(spark, data_dir))
    assert get_scanned_columns(plan) == {"region", "quantity", "total_amount"}


def test_filters_are_pushed_down_through_normalization(spark, data_dir):
    plan = get_physical_plan(reports.revenue_change_bridge(spark, data_dir))
    assert re.search(r"PushedFilters: .*GreaterThan\(quantity,0\)", plan)


def test_ranking_applies_window_group_limit_before_region_shuffle(spark, data_dir):
    operator_sequence = " ".join(
        get_plan_operators(operators.top_five_products_by_region(spark, data_dir))
    )
    assert (
        "HashAggregate Exchange HashAggregate Sort WindowGroupLimit Exchange"
        in operator_sequence
    )
