"""Incremental jobs, including failure recovery and idempotent replay."""

from datetime import date
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows, collect_values
from tests.frames import INF, NAN, SALES_SCHEMA, at, make_sale, sales
from tillroll.plans.csv_load import FileLoader
from tillroll.plans.incremental import DailySummary, RunningSummary
from tillroll.plans.sale_versions import SaleVersions
from tillroll.sinks.snapshots import Snapshot

JANUARY = at("2024-01-05")
MARCH = at("2024-03-01T13:00")
MAY = at("2024-05-05")


def test_running_mean_is_row_weighted_and_replay_is_idempotent(spark, tmp_path):
    summary = RunningSummary(spark, str(tmp_path))
    assert summary.apply(
        sales(make_sale(), make_sale(), make_sale(profit_margin=None)), "first"
    )
    second_df = sales(
        make_sale(profit_margin=50.0, loaded_at=MAY),
        make_sale(region=None, total_amount=NAN),
    )
    with pytest.raises(Exception, match="stopped"):
        summary.apply(second_df.filter(F.raise_error("stopped").isNull()), "second")
    assert [summary.apply(second_df, "second") for _ in range(2)] == [True, False]
    assert_rows_equal(
        summary.read(),
        [
            ("Toys", "North", 4, 40.0, 30.0, 4, MAY),
            ("Toys", None, 1, NAN, 20.0, 1, MARCH),
        ],
    )


def test_backfill_rewrites_only_affected_month_partitions(spark, tmp_path):
    summary = DailySummary(spark, str(tmp_path))
    summary.apply(
        sales(*[make_sale(sold_at=timestamp) for timestamp in (JANUARY, MARCH, None)]),
        "first",
    )
    parts_before = Snapshot.latest(spark, str(tmp_path)).parts
    late_df = sales(
        make_sale(total_amount=INF), make_sale(sold_at=None), make_sale(sold_at=MAY)
    )
    assert [summary.apply(late_df, "second") for _ in range(2)] == [True, False]

    parts_after = Snapshot.latest(spark, str(tmp_path)).parts
    assert [
        month for month in parts_before if parts_before[month] == parts_after[month]
    ] == ["202401"]
    assert_rows_equal(
        summary.read().drop("region"),
        [
            (date(2024, 1, 5), 1, 0, 10.0, 1, "kept"),
            (date(2024, 3, 1), 2, 1, 10.0, 2, "revised"),
            (None, 2, 1, 20.0, 2, "revised"),
            (date(2024, 5, 5), 1, 1, 10.0, 1, "new"),
        ],
    )


@pytest.mark.parametrize("order", list(permutations("ab")))
def test_current_version_is_independent_of_batch_order(
    spark, any_size, tmp_path, order
):
    batches = {
        "a": sales(
            make_sale(),
            make_sale(),
            make_sale(sale_id=2, total_amount=NAN),
            make_sale(sale_id=None),
        ),
        "b": sales(
            make_sale(loaded_at=MAY, total_amount=None),
            make_sale(sale_id=2, total_amount=INF),
            make_sale(sale_id=3, loaded_at=JANUARY),
        ),
    }
    table = SaleVersions(spark, str(tmp_path))
    assert [table.apply(batches[batch_id], batch_id) for batch_id in (*order, "a")] == [
        True,
        True,
        False,
    ]
    assert_rows_equal(
        table.read().select("sale_id", "total_amount"), [(1, None), (2, NAN), (3, 10.0)]
    )
    assert collect_values(table.read_without_id(), "sale_id") == [None]


def test_correction_writes_one_row_and_survives_compaction(
    spark, merging_early, tmp_path
):
    table = SaleVersions(spark, str(tmp_path))
    table.apply(sales(*[make_sale(sale_id=n) for n in range(50)]), "first")
    table.apply(sales(make_sale(sale_id=1, quantity=2)), "second")
    table.apply(sales(make_sale(sale_id=1, quantity=3), make_sale(sale_id=2)), "third")
    snapshot = Snapshot.latest(spark, str(tmp_path / "current"))
    assert [snapshot.read([part]).count() for part in snapshot.parts] == [50, 1]
    assert not table.apply(sales(make_sale(sale_id=99)), "first")
    expected = [(n, 3 if n == 1 else 1) for n in range(50)]
    assert_rows_equal(table.read().select("sale_id", "quantity"), expected)


def test_version_batch_is_scanned_twice_and_skipped_on_replay(
    spark, any_size, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    rows = [make_sale(), make_sale(sale_id=2), make_sale(sale_id=None)]
    batch_df = sales(*rows).mapInArrow(count_rows, SALES_SCHEMA)
    table = SaleVersions(spark, str(tmp_path))
    scan_counts = []
    for batch_id in ("first", "second", "second"):
        rows_read.value = 0
        table.apply(batch_df, batch_id)
        scan_counts.append(rows_read.value / len(rows))
    assert scan_counts == [2, 2, 0]


def test_later_batches_quarantine_null_id_rows_preserving_columns_and_duplicates(
    spark, any_size, tmp_path
):
    def make_sales_with_notes(*rows):
        return sales(*rows).withColumn("till.notes", F.array("product_name"))

    null_row = dict.fromkeys(make_sale()) | {"loaded_at": MAY}
    null_id_row = make_sale(sale_id=None, total_amount=NAN, region="")
    null_update = null_row | {"sale_id": 1}
    batches = [
        [make_sale(), make_sale(sale_id=2)],
        [null_id_row, null_update, null_id_row, null_update],
        [],
        [null_row],
    ]
    table = SaleVersions(spark, str(tmp_path))
    assert all(
        table.apply(make_sales_with_notes(*rows), str(batch_id))
        for batch_id, rows in enumerate(batches)
    )
    assert_rows_equal(
        table.read(),
        collect_rows(make_sales_with_notes(null_update, make_sale(sale_id=2))),
    )
    assert_rows_equal(
        table.read_without_id(),
        collect_rows(make_sales_with_notes(null_id_row, null_id_row, null_row)),
    )
    assert table.read_without_id().dtypes == make_sales_with_notes().dtypes


@pytest.mark.parametrize("stopped", ["current", "without_sale_id"])
def test_failed_version_batch_releases_cache_and_completes_on_replay(
    spark, tmp_path, monkeypatch, stopped
):
    def put_or_fail(snapshot, *args, original_put=Snapshot.put_part):
        return (
            1 / 0 if snapshot.path.endswith(stopped) else original_put(snapshot, *args)
        )

    spark.catalog.clearCache()
    table = SaleVersions(spark, str(tmp_path))
    batch_df = sales(make_sale(quantity=2), make_sale(sale_id=None))
    table.apply(sales(make_sale()), "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Snapshot, "put_part", put_or_fail)
        table.apply(batch_df, "second")
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert table.apply(batch_df, "second")
    assert collect_values(table.read(), "quantity") == [2]
    assert collect_values(table.read_without_id(), "quantity") == [1]


def test_files_load_exactly_once_despite_interrupt_before_ledger_write(
    spark, land, merging_early, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    # The files contain synthetic test data.
    toys_csv = "category,qty\nToys,1\n\n  \nToys,1\n"
    loader = FileLoader(spark, land({"a [1].csv": toys_csv}), str(tmp_path / "target"))
    assert loader.run() == 1
    land({"copy.csv": toys_csv, "nameless.csv": "qty\n1\n"})
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileLoader, "_record", interrupt)
        loader.run()
    land({"later/empty.csv": "category\n", "later/_hidden.csv": toys_csv})
    assert [loader.run(), loader.run()] == [4, 0]
    assert len(Snapshot.latest(spark, str(tmp_path / "target" / "sales")).parts) == 1
    assert_rows_equal(
        loader.audit(),
        [
            ("a [1].csv", "loaded", 3, 3),
            ("copy.csv", "loaded", 3, 3),
            ("nameless.csv", "rejected", 1, 0),
            ("later/empty.csv", "loaded", 0, 0),
            ("later/_hidden.csv", "skipped", None, 0),
        ],
    )


def test_backlog_is_loaded_in_multiple_batches(spark, land, tmp_path):
    folder = land({f"{n}.csv": f"category,qty\nToys,{n}\n" for n in range(5)})
    loader = FileLoader(spark, folder, str(tmp_path / "target"), files_per_load=2)
    assert loader.run() == 5
    assert sorted(collect_values(loader.sales(), "quantity")) == [0, 1, 2, 3, 4]
