"""Tests for checkpoints, size measurement, folders and concurrent actions."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.frames import frame, get_physical_plan, get_plan_operators
from tillroll.runtime.checkpoints import (
    BROADCAST_LIMIT_SETTING,
    checkpoint_bucketed,
    materialize,
    create_scratch_folder,
    get_shared_folder,
)
from tillroll.runtime.files import Folder
from tillroll.runtime.parallel import run_concurrently
from tillroll.runtime.session import (
    build_session,
    get_shuffle_partitions,
    build_stream_session,
)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (
        Path(urlparse(create_scratch_folder(spark, "work")).path) for _ in range(2)
    )
    assert first != second and first.is_dir()
    assert first.is_relative_to(
        spark.sparkContext.getConf().get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_records_row_count_size_and_metrics():
    rows = [(1, "x" * 1000, ["y" * 500]), (2, None, None)]
    materialized = materialize(
        frame("n int, text string, tags array<string>", rows), total=F.sum("n")
    )
    assert (materialized.rows, materialized.metrics) == (2, {"total": 3})
    assert 1500 < materialized.size_in_bytes < 1700
    assert sorted(collect_rows(materialized.frame)) == rows
    projected = materialized.select(number="n")
    assert (projected.frame.columns, projected.size_in_bytes) == (["number"], 32)


def test_dataframe_is_broadcast_only_within_size_limit(spark, configure):
    materialized = materialize(spark.range(1000))
    strategy_by_limit = {
        16_000: "BroadcastHashJoin",
        15_999: "ShuffledHashJoin",
        100: "SortMergeJoin",
    }
    for limit, strategy in strategy_by_limit.items():
        configure({BROADCAST_LIMIT_SETTING: str(limit)})
        assert strategy in get_physical_plan(
            spark.range(10**9).join(materialized.join_side(), "id")
        )


def test_bucketed_checkpoint_groups_without_shuffle_and_leaves_no_table(spark):
    counts_df = (
        checkpoint_bucketed(spark.range(6).selectExpr("id % 2 AS key"), "key")
        .groupBy("key")
        .count()
    )
    assert "Exchange" not in get_plan_operators(counts_df)
    assert sorted(collect_rows(counts_df)) == [(0, 3), (1, 3)]
    assert spark.catalog.listTables(pattern="tillroll_*") == []


def test_materialize_preserves_partition_count_for_small_dataframes(spark):
    assert (
        materialize(spark.range(100, numPartitions=4)).frame.rdd.getNumPartitions() == 4
    )


def test_create_and_rename_never_overwrite_existing_files(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "odd {name} [1]"))
    assert folder.names("*.txt") == [] and not folder.exists("b.txt")
    assert folder.create_text("b.txt", "café") and folder.create_text("a.txt", "")
    assert not folder.create_text("b.txt", "other")
    with pytest.raises(OSError):
        folder.rename("a.txt", "b.txt")
    assert folder.names("*.txt") == ["a.txt", "b.txt"]
    assert folder.read_text("b.txt") == "café"


def test_stream_session_ignores_application_config_set_on_active_session(spark):
    build_session(settings={"spark.checkpoint.compress": "true"})
    assert get_shuffle_partitions(build_stream_session(spark, state_partitions=2)) == 2


def test_stream_session_inherits_config_and_isolates_overrides(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "7", "spark.sql.shuffle.partitions": "900"})
    stream_session = build_stream_session(spark, state_partitions=2)
    assert stream_session.conf.get(BROADCAST_LIMIT_SETTING) == "7"
    assert (
        get_shuffle_partitions(stream_session),
        get_shuffle_partitions(spark.active()),
    ) == (2, 900)


def test_concurrent_actions_preserve_result_order_and_all_finish_before_raising(spark):
    finished = []

    def run_slow_action():
        time.sleep(0.2)
        finished.append("slow")
        return "slow"

    assert run_concurrently(spark, run_slow_action, lambda: "quick") == [
        "slow",
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_action)
    assert finished == ["slow", "slow"]
