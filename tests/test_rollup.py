"""End-to-end tests for the rollup and the top-five refresh. All input files are synthetic."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.compare import assert_rows_equal, collect_values
from tests.frames import frame, make_sale, sales
from tests.small_run import (
    FILES,
    HEADER,
    EXPECTED_SUMMARY_ITEMS,
    EXPECTED_TOP_ITEMS,
    stored,
)
from tillroll.errors import MissingColumnError, NoReadableSourceError, StoreWriteError
from tillroll.operators.items import PRODUCT_ITEM_KEYS
from tillroll.plans.publish import refresh_top_five
from tillroll.plans.rollup import run_rollup, table_stores
from tillroll.sinks.chart_datasets import read_charts


def test_rollup_publishes_and_reports_all_stores_and_charts(spark, land, output):
    report = run_rollup(
        spark, table="absent_sales", csv_folder=land(FILES), output_root=output
    )
    assert (report.source, list(report.source_failures)) == ("csv_text", ["catalog"])
    assert_rows_equal(stored(spark, output, "summary_store"), EXPECTED_SUMMARY_ITEMS)
    assert_rows_equal(stored(spark, output, "top_five_store"), EXPECTED_TOP_ITEMS)
    assert report.counts == [
        ("input", 3, 7),
        ("summary", 2, 7),
        ("regions", 2, 7),
        ("top_five", 3, 7),
        ("summary_store", 2, 7),
        ("top_five_store", 3, 7),
        ("total_sales_by_category", 2, None),
        ("avg_profit_margin_by_category", 2, None),
        ("total_quantity_by_region", 2, None),
        ("heatmap_region_category", 1, None),
    ]
    assert read_charts(spark, output).count() == 7
    preview_counts = {
        name: len(preview.first_rows) for name, preview in report.previews.items()
    }
    assert preview_counts == {"input": 3, "summary": 2, "regions": 2, "top_five": 3}


def test_rollup_reports_column_lineage_and_warns_on_defaults(
    spark, land, output, caplog
):
    def open_store(name, keys):
        assert "the feed has no total_amount, so every row gets 0.0" in caplog.text
        return table_stores(spark, output)(name, keys)

    folder = land({"1.csv": "category,revenue,Qty,margin,profit,region"})
    run_kwargs = {"table": None, "csv_folder": folder, "output_root": output}
    report = run_rollup(spark, **run_kwargs, open_store=open_store)
    assert report.columns[:4] == [
        ("total_amount", None, "defaulted", "0.0", []),
        ("quantity", "Qty", "mapped", None, []),
        ("profit_margin", "profit", "derived", None, ["margin"]),
        ("region", "region", "kept", None, []),
    ]


def test_rollup_scans_source_once_except_for_preview(spark, output):
    read_count = spark.sparkContext.accumulator(0)

    def count_last_partition_reads(batches):
        read_count.add(TaskContext.get().partitionId() == 1)
        return batches

    feed_df = spark.range(100, numPartitions=2).toDF("category")
    feed_df.mapInArrow(
        count_last_partition_reads, feed_df.schema
    ).createOrReplaceTempView("counted")
    run_rollup(spark, table="counted", csv_folder=None, output_root=output)
    assert read_count.value == 1


def test_empty_input_writes_nothing(spark, land, output):
    report = run_rollup(
        spark, table=None, csv_folder=land({"1.csv": HEADER}), output_root=output
    )
    assert {count[1:] for count in report.counts} == {(0, None)}
    assert not Path(output).exists()


@pytest.mark.parametrize(
    ("files", "error"),
    [({}, NoReadableSourceError), ({"1.csv": "qty\n1\n"}, MissingColumnError)],
)
def test_invalid_input_fails_before_any_write(spark, land, output, files, error):
    with pytest.raises(error):
        run_rollup(spark, table=None, csv_folder=land(files), output_root=output)
    assert not Path(output).exists()


def test_store_write_error_fails_rollup_and_rerun_recovers(spark, land, output):
    class UnreachableStore:
        def upsert(self, items):
            raise StoreWriteError("unreachable")

    def open_store(name, keys):
        reachable = name == "summary_store"
        return (
            table_stores(spark, output)(name, keys) if reachable else UnreachableStore()
        )

    run_kwargs = {"table": None, "csv_folder": land(FILES), "output_root": output}
    with pytest.raises(StoreWriteError):
        run_rollup(spark, **run_kwargs, open_store=open_store)
    run_rollup(spark, **run_kwargs)
    assert_rows_equal(stored(spark, output, "summary_store"), EXPECTED_SUMMARY_ITEMS)
    assert_rows_equal(stored(spark, output, "top_five_store"), EXPECTED_TOP_ITEMS)


def test_refresh_deletes_stale_products_but_keeps_regions_without_sales(spark, output):
    store = table_stores(spark, output)("top_five_store", PRODUCT_ITEM_KEYS)
    existing_rows = [
        ("North", "P1", 9, 1),
        ("North", "P6", 8, 2),
        ("South", "P1", 7, 1),
    ]
    store.load(
        frame(
            "region string, product_id string, units_sold long, rank int", existing_rows
        )
    )
    sales_df = sales(*[make_sale(product_id=f"P{n}", quantity=n) for n in range(1, 7)])
    assert_rows_equal(
        refresh_top_five(sales_df, store),
        [
            ("North", "P6", "replace", 2, 1, 6),
            *[("North", f"P{n}", "add", None, 7 - n, n) for n in range(2, 6)],
            ("North", "P1", "delete", 1, None, None),
            ("South", "P1", "keep", 1, 1, 7),
        ],
    )
    assert set(collect_values(refresh_top_five(sales_df, store), "action")) == {
        "replace",
        "keep",
    }
    assert store.read().count() == 6
