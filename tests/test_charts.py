"""Tests for building and writing the four chart datasets."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows, collect_values
from tests.frames import INF, NAN, frame, make_sale, sales
from tillroll.errors import PivotCardinalityError, ChartError
from tillroll.operators import charts
from tillroll.operators.matrix import encode_column_names, decode_column_name
from tillroll.operators.normalize import normalize_sales
from tillroll.operators.queries import heatmap_matrix, heatmap_wide
from tillroll.operators.summaries import aggregate_sales
from tillroll.runtime.checkpoints import materialize
from tillroll.runtime.files import Folder
from tillroll.sinks.chart_datasets import read_charts, require_written, write_charts


def make_summary_cells(*rows):
    return materialize(aggregate_sales(sales(*rows)))


def collect_bars(points_df):
    return collect_rows(points_df.orderBy("pos").select("label", "value"))


def test_sales_bars_sort_nan_totals_last_and_distinguish_null_from_none_string():
    amounts = [("A", NAN), ("B", 5.0), (None, 7.0), ("None", 1.0), ("C", INF)]
    summary = make_summary_cells(
        *[make_sale(category=key, total_amount=amount) for key, amount in amounts]
    )
    expected = [("C", INF), ("None", 7.0), ("B", 5.0), ("None", 1.0), ("A", None)]
    assert collect_bars(charts.sales_by_category(summary)) == expected


def test_margin_bars_weight_regions_equally_and_skip_missing_means():
    margins = [("big", 10.0)] * 3 + [(None, 50.0), ("spoiled", NAN), ("silent", None)]
    rows = [
        make_sale(region=region, profit_margin=margin) for region, margin in margins
    ]
    summary = make_summary_cells(*rows, make_sale(category=None))
    assert collect_bars(charts.margin_by_category(summary)) == [("Toys", 30.0)]


def test_quantity_bars_sort_ascending_with_nulls_last():
    quantities = [("A", None), ("B", 9), (None, -2), ("C", 9)]
    summary = make_summary_cells(
        *[make_sale(region=region, quantity=qty) for region, qty in quantities]
    )
    expected = [("None", -2.0), ("B", 9.0), ("C", 9.0), ("A", None)]
    assert collect_bars(charts.quantity_by_region(summary)) == expected


def test_heatmap_is_dense_and_sorted_with_labels_rounded_half_even(any_size):
    amounts = [("N", "toys", 2.5), ("N", "Toys", 3.5), ("", "toys", INF), ("", "", NAN)]
    amounts += [(None, "only here", 1.0), ("only here", None, 1.0)]
    summary = make_summary_cells(
        *[
            make_sale(region=r, category=c, total_amount=amount)
            for r, c, amount in amounts
        ]
    )
    categories = ["", "Toys", "toys"]
    expected = [
        ("", 1, categories, [0.0, 0.0, INF], [0, 0, None]),
        ("N", 2, categories, [0.0, 3.5, 2.5], [0, 4, 2]),
    ]
    assert_rows_equal(charts.build_heatmap_long(summary), expected)
    assert_rows_equal(
        charts.heatmap_points(summary).filter("pos = 5"), [(5, "N", "Toys", 3.5)]
    )

    wide_df = charts.build_heatmap_wide(summary)
    assert wide_df.columns == ["region", " []", "Toys [546f7973]", "toys [746f7973]"]
    assert_rows_equal(wide_df, [("", 0.0, 0.0, INF), ("N", 0.0, 3.5, 2.5)])


def test_numeric_categories_sort_as_numbers():
    raw_df = frame("category int, amount double", [(10, 1.0), (9, 2.0)])
    matrix_df = charts.build_heatmap_long(
        materialize(aggregate_sales(normalize_sales(raw_df)))
    )
    assert_rows_equal(
        matrix_df.select("categories", "cells"), [(["9", "10"], [2.0, 1.0])]
    )


def test_wide_heatmap_matches_matrix_on_sample_tables(spark, data_dir):
    matrix = collect_rows(heatmap_matrix(spark, data_dir).select("region", "cells"))
    assert_rows_equal(
        heatmap_wide(spark, data_dir), [(region, *cells) for region, cells in matrix]
    )


def test_encoded_column_names_avoid_collisions_and_round_trip():
    labels = ["Toys", " Toys", "a.b`", "Region", "x [78]"]
    names = encode_column_names(labels, taken=["region"])
    assert names == [
        "Toys",
        " Toys",
        "a.b`",
        "Region [526567696f6e]",
        "x [78] [78205b37385d]",
    ]
    assert [decode_column_name(name) for name in names] == labels


def test_pivot_cardinality_limit_applies_only_to_wide_heatmap(spark, configure, output):
    configure({"spark.sql.pivotMaxValues": "2"})
    summary = make_summary_cells(*[make_sale(category=name) for name in "ABC"])
    assert collect_values(charts.build_heatmap_long(summary), "categories") == [
        ["A", "B", "C"]
    ]
    require_written(write_charts(summary, output))
    assert spark.read.parquet(f"{output}/plots/heatmap_region_category").count() == 3
    with pytest.raises(PivotCardinalityError):
        charts.build_heatmap_wide(summary)


def test_chart_path_contains_only_latest_dataset(spark, output):
    for category in ("old", "new"):
        result, *_ = write_charts(
            make_summary_cells(make_sale(category=category)), output
        )
    assert result.location == f"{output}/plots/total_sales_by_category"
    for recursive in (False, True):
        points_df = spark.read.parquet(result.location, recursiveFileLookup=recursive)
        assert collect_rows(points_df) == [(1, "new", None, 10.0)]


def test_failed_rename_preserves_previous_dataset(spark, output, monkeypatch):
    def fail_staging_rename(folder, name, new_name, original_rename=Folder.rename):
        if "drafts" in name:
            raise OSError("refused")
        original_rename(folder, name, new_name)

    chart_builders = {"total_sales_by_category": charts.sales_by_category}
    write_charts(make_summary_cells(make_sale(category="old")), output, chart_builders)
    monkeypatch.setattr(Folder, "rename", fail_staging_rename)
    [result] = write_charts(
        make_summary_cells(make_sale(category="new")), output, chart_builders
    )
    assert str(result.error) == "refused"
    assert collect_values(read_charts(spark, output), "label") == ["old"]


def test_only_non_empty_datasets_overwrite_previous_output(spark, tmp_path):
    write_charts(make_summary_cells(make_sale(category="old")), str(tmp_path))
    results = write_charts(
        make_summary_cells(make_sale(category=None, region="South")), str(tmp_path)
    )
    assert [result.rows for result in results] == [1, 0, 1, 0]
    expected = [
        ("total_sales_by_category", "None"),
        ("avg_profit_margin_by_category", "old"),
        ("total_quantity_by_region", "South"),
        ("heatmap_region_category", "North"),
    ]
    assert_rows_equal(
        read_charts(spark, str(tmp_path)).select("chart", "label"), expected
    )


def test_reports_failed_chart_and_writes_remaining_charts(spark, tmp_path):
    def build_failing_chart(summary):
        return charts.sales_by_category(summary).withColumn(
            "value", F.raise_error("no ink")
        )

    chart_builders = charts.CHARTS | {"total_sales_by_category": build_failing_chart}
    failed, *succeeded = write_charts(
        make_summary_cells(make_sale()), str(tmp_path), chart_builders
    )
    assert "no ink" in str(failed.error) and failed.rows is None
    with pytest.raises(ChartError, match="total_sales_by_category"):
        require_written([failed, *succeeded])
    written_charts = collect_values(read_charts(spark, str(tmp_path)), "chart")
    assert sorted(written_charts) == sorted(result.name for result in succeeded)
