"""Tests for streaming jobs, restarting after every micro-batch to force a replay of that batch."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.compare import assert_rows_equal, collect_values
from tests.frames import NAN, SALES_SCHEMA, at, frame, make_sale, sales
from tillroll.operators.items import SUMMARY_KEYS
from tillroll.sinks.keyed_store import TableStore
from tillroll.sinks.snapshots import Snapshot
from tillroll.streaming.feeds import (
    run_available_now,
    run_at_interval,
    stream_csv,
    stream_parquet,
)
from tillroll.streaming.ingest import build_canonical_writer, build_dedup_writer
from tillroll.streaming.live_ranking import live_top_products
from tillroll.streaming.live_totals import (
    build_daily_region_totals_writers,
    build_summary_upsert_writer,
)


class StreamingHarness:
    """Runs streaming jobs against temporary landing, output and checkpoint folders."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.landing, self.table, self.side, self.progress = (
            str(root / name) for name in ("landing", "table", "side", "progress")
        )
        Path(self.landing).mkdir()
        self.feed = stream_parquet(spark, self.landing, SALES_SCHEMA)

    def deliver(self, writers, *rows):
        sales(*rows).write.mode("append").parquet(self.landing)
        self.run_and_crash(writers)

    def run_and_crash(self, writers):
        """Process available data, simulating a crash between the last write and its commit."""
        run_available_now(*writers)
        for commits_dir in Path(self.progress).rglob("commits"):
            last_commit = max(commits_dir.glob("[0-9]*"))
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def result(self):
        return Snapshot.latest(self.spark, self.table).read()


@pytest.fixture
def rig(spark, configure, merging_early, tmp_path):
    configure({"spark.sql.shuffle.partitions": "2"})
    return StreamingHarness(spark, tmp_path)


def test_summary_writer_upserts_and_preserves_other_keys(spark, rig):
    existing = [("Toys", "North", 99, "old"), ("Tea", "North", 5, "stays")]
    store = TableStore(spark, rig.table, SUMMARY_KEYS)
    store.load(
        frame(
            "category string, region string, total_quantity long, remark string",
            existing,
        )
    )
    writers = [build_summary_upsert_writer(rig.feed, store, rig.progress)]
    rig.deliver(writers, make_sale(), make_sale(region=None))
    assert collect_values(
        store.read().filter("region = 'UNKNOWN_REGION'"), "total_sales"
    ) == [10]
    rig.deliver(
        writers, make_sale(profit_margin=40.0), make_sale(region="", total_amount=NAN)
    )
    assert_rows_equal(
        store.read(),
        [
            ("Toys", "North", 20, 30, 2, None),
            ("Toys", "UNKNOWN_REGION", None, 20, 2, None),
            ("Tea", "North", None, None, 5, "stays"),
        ],
    )
    assert len(store.read().inputFiles()) == 1


def test_refund_promotes_unchanged_product_into_top_k_with_full_total(rig):
    writers = [live_top_products(rig.feed, rig.table, rig.progress, k=2)]
    rig.deliver(
        writers, *[make_sale(product_id=f"P{n}", quantity=n * 10) for n in (1, 2, 3)]
    )
    assert_rows_equal(rig.result().select("rank", "product_id"), [(1, "P3"), (2, "P2")])
    rig.deliver(
        writers,
        make_sale(product_id="P3", quantity=-25),
        make_sale(region=None, quantity=None),
    )
    assert_rows_equal(
        rig.result().select("region", "rank", "product_id", "units_sold"),
        [("North", 1, "P2", 20), ("North", 2, "P1", 10), (None, 1, "P1", None)],
    )


def test_history_is_read_only_when_top_product_total_decreases(rig, monkeypatch):
    writers = [live_top_products(rig.feed, rig.table, rig.progress, k=1)]
    with monkeypatch.context() as patch:
        patch.delattr("tillroll.streaming.live_ranking.narrow_history")
        rig.deliver(
            writers, make_sale(quantity=9), make_sale(product_id="P2", quantity=8)
        )
        rig.deliver(
            writers,
            make_sale(product_id="P2", quantity=-3),
            make_sale(product_id="P3", quantity=6),
        )
    rig.deliver(writers, make_sale(quantity=-9))
    assert_rows_equal(rig.result().select("product_id", "units_sold"), [("P3", 6)])


def test_lateness_depends_only_on_per_row_load_delay(spark, rig):
    sold_at = at("2024-03-08T12:00")
    deadline = sold_at + timedelta(hours=72)
    epsilon = timedelta(microseconds=1)
    writers = build_daily_region_totals_writers(
        rig.feed, rig.table, rig.side, rig.progress
    )
    rig.deliver(
        writers, make_sale(sold_at=at("2030-01-01")), make_sale(sale_id=2, sold_at=None)
    )
    rig.deliver(
        writers,
        make_sale(sold_at=sold_at, loaded_at=deadline),
        make_sale(sale_id=3, sold_at=sold_at, loaded_at=deadline + epsilon),
    )
    assert_rows_equal(
        rig.result().drop("region"),
        [(date(2030, 1, 1), 1, 0, 10.0, 1), (date(2024, 3, 8), 1, 1, 10.0, 1)],
    )
    side_output_df = spark.read.parquet(rig.side).select("sale_id", "reason")
    assert_rows_equal(side_output_df, [(2, "no_sale_time"), (3, "late")])


def test_dedup_drops_duplicates_but_keeps_corrections_and_null_ids(any_size, rig):
    nan_sale = make_sale(sale_id=2, region=None, total_amount=NAN)
    null_id_sale = make_sale(sale_id=None)
    swapped_sale = nan_sale | {"region": "Toys", "category": None}
    writers = [build_dedup_writer(rig.feed, rig.table, rig.progress)]
    rig.deliver(writers, make_sale(), make_sale(), nan_sale, null_id_sale)
    rig.deliver(writers, null_id_sale)
    rig.deliver(
        writers,
        make_sale(loaded_at=at("2031-01-01")),
        make_sale(total_amount=9.0),
        nan_sale,
        swapped_sale,
    )
    assert_rows_equal(
        rig.result().select("sale_id", "total_amount"),
        [(1, 10.0), (1, 9.0), (2, NAN), (2, NAN), (None, 10.0), (None, 10.0)],
    )


def test_dedup_appends_only_new_sales_after_checkpoint_loss(rig):
    rig.deliver([build_dedup_writer(rig.feed, rig.table, rig.side)], make_sale())
    rig.deliver(
        [build_dedup_writer(rig.feed, rig.table, rig.progress)], make_sale(sale_id=2)
    )
    assert sorted(collect_values(rig.result(), "sale_id")) == [1, 2]


def test_stream_failure_stops_concurrent_streams(spark, rig):
    sales(make_sale()).write.mode("append").parquet(rig.landing)
    healthy = build_canonical_writer(rig.feed, rig.table, rig.progress)
    failing = rig.feed.writeStream.foreachBatch(lambda *_: 1 / 0)
    with pytest.raises(Exception, match="division by zero"):
        run_at_interval(
            healthy, failing.option("checkpointLocation", rig.side), every="1 second"
        )
    assert spark.streams.active == []


def test_new_files_are_normalized_and_appended_exactly_once(spark, land, rig):
    # The files contain synthetic test data.
    header = "category,amount,profit"
    folder = land({"a/1.csv": f"{header}\nToys,0,2\n"})
    stream_df = stream_csv(spark, folder, header.split(","))
    writers = [
        build_canonical_writer(stream_df, rig.table, rig.progress, keep=("file_path",))
    ]
    rig.run_and_crash(writers)
    land({"b/2.csv": f"{header}\nTea,Infinity,1\n \n", "b/3.csv": header})
    rig.run_and_crash(writers)
    assert_rows_equal(
        spark.read.parquet(rig.table).select(
            "file_path", "total_amount", "profit_margin"
        ),
        [("a/1.csv", 0.0, 200.0), ("b/2.csv", None, None), ("b/2.csv", None, None)],
    )
