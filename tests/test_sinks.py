"""Tests for versioned tables, keyed stores, external services and catalog tables."""

import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_values
from tests.frames import single_column_df, frame, make_sale, sales
from tillroll.errors import ConcurrentWriteError, ItemKeyError
from tillroll.operators.items import to_items
from tillroll.sinks.catalog_table import save_sales_table, create_scratch_database
from tillroll.sinks.item_folder import FolderWriter, export_items, read_put_items
from tillroll.sinks.keyed_store import TableStore
from tillroll.sinks.service_store import ServiceStore
from tillroll.sinks.snapshots import Snapshot


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table [1]")


def numbers(*values):
    return single_column_df("int", values)


def inject_failure(df):
    return df.filter(F.raise_error("lost the input").isNull())


def test_table_can_be_overwritten_from_its_own_snapshot(spark, path):
    snapshot = Snapshot.latest(spark, path).overwrite(numbers(1, 2))
    snapshot.overwrite(snapshot.read().withColumn("x", F.col("x") * 10))
    assert_rows_equal(Snapshot.latest(spark, path).read(), [(10,), (20,)])
    assert_rows_equal(snapshot.read(), [(1,), (2,)])


def test_failed_write_leaves_table_unchanged(spark, path):
    snapshot = Snapshot.latest(spark, path).overwrite(numbers(1))
    with pytest.raises(Exception, match="lost the input"):
        snapshot.overwrite(inject_failure(numbers(2)))
    assert_rows_equal(Snapshot.latest(spark, path).read(), [(1,)])


def test_second_concurrent_write_is_rejected(spark, path):
    base_snapshot = Snapshot.latest(spark, path)
    committed_snapshot = base_snapshot.overwrite(numbers(1))
    with pytest.raises(ConcurrentWriteError):
        base_snapshot.overwrite(numbers(2))
    assert_rows_equal(Snapshot.latest(spark, path).read(), [(1,)])
    assert len(committed_snapshot.unused_folders()) == 1


def test_put_part_overwrites_existing_part(spark, path):
    snapshot = (
        Snapshot.latest(spark, path).put_part("a", numbers(1)).put_part("b", numbers(2))
    )
    assert_rows_equal(snapshot.put_part("b", numbers(3)).read(), [(1,), (3,)])


def test_compaction_limits_part_count_and_retains_applied_batch_ids(
    spark, merging_early, path
):
    snapshot = Snapshot.latest(spark, path)
    for batch in range(7):
        snapshot = snapshot.put_part(
            str(batch), numbers(batch), f"load/{batch}"
        ).compacted("x")
        assert len(snapshot.parts) == (batch + 1).bit_count()
        assert Snapshot.latest(spark, path).version == snapshot.version
    reopened = Snapshot.latest(spark, path)
    assert [reopened.has_applied(f"load/{batch}") for batch in range(8)] == [
        True
    ] * 7 + [False]
    assert sorted(collect_values(reopened.read(), "x")) == list(range(7))


def test_replace_parts_overwrites_only_specified_parts(spark, path):
    partition_expr = F.floor(F.col("x") / 10)
    before = Snapshot.latest(spark, path).replace_parts(
        [], numbers(1, 11, 21), partition_expr
    )
    after = before.replace_parts(["1", "2"], numbers(12, 31), partition_expr)
    assert_rows_equal(after.read(), [(1,), (12,), (31,)])
    assert after.parts["0"] == before.parts["0"]
    with pytest.raises(ValueError, match="part 0"):
        after.replace_parts(["1"], numbers(2), partition_expr)


def test_reading_unwritten_table_requires_declared_schema(spark, path):
    with pytest.raises(FileNotFoundError):
        Snapshot.latest(spark, path).read()
    Snapshot.latest(spark, path).declare(numbers().schema)
    assert Snapshot.latest(spark, path).read().columns == ["x"]


def test_upsert_replaces_entire_item_and_preserves_other_keys(spark, any_size, path):
    existing_df = frame(
        "k string, n int, remark string", [("a", 1, "old"), ("b", 2, "stays")]
    )
    store = TableStore(spark, path, ["k"]).load(existing_df)
    for _ in range(2):
        store.upsert(frame("k string, n int", [("a", None), ("c", 3)]))
        assert_rows_equal(
            store.read(), [("a", None, None), ("b", 2, "stays"), ("c", 3, None)]
        )


def test_replace_groups_deletes_stale_items_in_group(spark, path):
    store = TableStore(spark, path, ["g", "k"])
    store.upsert(frame("g string, k string", [("g", "a"), ("g", "b"), ("h", "a")]))
    store.replace_groups(frame("g string, k string", [("g", "c")]), ["g"])
    assert_rows_equal(store.read(), [("g", "c"), ("h", "a")])


def test_upsert_rejects_duplicate_keys_before_writing(spark, path):
    with pytest.raises(ItemKeyError):
        TableStore(spark, path, ["x"]).upsert(numbers(1, 1, 2))
    assert not Path(path).exists()


def test_export_omits_null_attributes(tmp_path):
    items_df = to_items(frame("k string, n double, flag boolean", [("", None, False)]))
    assert_rows_equal(
        export_items(items_df, str(tmp_path / "items")), [("", None, False)]
    )
    lines = [line for file in tmp_path.glob("items/*.json") for line in file.open()]
    assert list(map(json.loads, lines)) == [{"k": "", "flag": False}]


@pytest.mark.parametrize("batch_size", [1, 25])
def test_service_store_respects_batch_size_and_retries_unprocessed_items(
    spark, tmp_path, batch_size
):
    class ThrottledWriter(FolderWriter):
        seen = frozenset()

        def put_batch(self, items):
            if len(items) > batch_size or any(None in item.values() for item in items):
                raise ValueError(f"a service would reject {items}")
            unprocessed = [item for item in items if item["k"] not in self.seen]
            self.seen |= {item["k"] for item in unprocessed}
            return (
                super().put_batch([item for item in items if item not in unprocessed])
                + unprocessed
            )

    rows = [(f'"é" {n}', n / 10 if n % 3 else None) for n in range(100)]
    items_df = to_items(frame("k string, amount double", rows))
    uri = tmp_path.as_uri()
    store = ServiceStore(
        lambda: ThrottledWriter(uri), ["k"], batch_size, first_retry_seconds=0
    )
    store.upsert(items_df.withColumn("amount", F.lit(Decimal(7))))
    store.upsert(items_df)
    expected = [(key, amount and Decimal(str(amount))) for key, amount in rows]
    assert_rows_equal(
        read_put_items(spark, str(tmp_path), items_df.schema, ["k"]), expected
    )


def test_service_store_fails_after_max_attempts(tmp_path):
    class RejectingWriter(FolderWriter):
        def put_batch(self, items):
            return items

    uri = tmp_path.as_uri()
    store = ServiceStore(
        lambda: RejectingWriter(uri), ["x"], max_attempts=3, first_retry_seconds=0
    )
    with pytest.raises(Exception, match="refused 3 times"):
        store.upsert(numbers(1))


def test_catalog_table_is_replaced_atomically(spark, tmp_path):
    table = f"{create_scratch_database(spark)}.sales"
    for sale_id in (1, 2):
        save_sales_table(
            sales(make_sale(sale_id=sale_id, sold_at=None)), table, str(tmp_path)
        )
    with pytest.raises(Exception, match="lost the input"):
        save_sales_table(inject_failure(sales(make_sale())), table, str(tmp_path))
    assert collect_values(spark.table(table), "sale_id") == [2]


def test_catalog_failure_during_reload_preserves_existing_sales(
    spark, tmp_path, monkeypatch
):
    table = f"{create_scratch_database(spark)}.sales"
    save_sales_table(sales(make_sale(sale_id=1)), table, str(tmp_path))
    monkeypatch.setattr(type(spark.catalog), "recoverPartitions", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        save_sales_table(sales(make_sale(sale_id=2)), table, str(tmp_path))
    assert collect_values(spark.table(table), "sale_id") == [1]


def test_managed_table_is_never_dropped(spark, tmp_path):
    table = f"{create_scratch_database(spark)}.sales"
    sales(make_sale()).write.saveAsTable(table)
    with pytest.raises(ValueError, match="external"):
        save_sales_table(sales(), table, str(tmp_path))
    assert spark.table(table).count() == 1
