"""Tests for operators that distribute hot keys, large sorts and large components across tasks."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows, collect_values
from tests.frames import (
    single_column_df,
    frame,
    get_physical_plan,
    count_scanned_rows,
    get_plan_operators,
)
from tillroll.operators.components import connected_components
from tillroll.operators.history import narrow_history
from tillroll.operators.joins import find_hot_keys, join_lookup
from tillroll.operators.ordering import running_sums
from tillroll.runtime.checkpoints import materialize
from tillroll.sinks.snapshots import Snapshot

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the keys are 0, a third null and a third unique."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 0).when(bucket == 1, F.col("id"))
    return spark.range(NUM_ROWS, numPartitions=8).select(key.alias("key"), "id")


def largest_partition_share(df):
    sizes = collect_values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def test_find_hot_keys_returns_only_keys_exceeding_partition_size(spark, skewed):
    hashes = collect_values(frame("key bigint", [(0,), (None,)]), F.xxhash64("key"))
    assert sorted(find_hot_keys(skewed, ["key"])) == sorted(hashes)
    assert find_hot_keys(skewed.filter("key = 0"), ["key"]) == hashes[:1]
    assert find_hot_keys(skewed, ["id"]) == []
    assert find_hot_keys(spark.range(0), ["id"]) == []


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, skewed, how, null_safe):
    lookup_df = frame(
        "key int, label string", [(0, "hot"), (None, "none"), (4, "cold"), (-1, "idle")]
    )
    condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if null_safe
        else skewed.key == lookup_df.key
    )
    expected_df = skewed.join(lookup_df, condition, how).drop(lookup_df.key)
    salted_df = join_lookup(
        skewed, materialize(lookup_df), ["key"], how, null_safe=null_safe
    )
    assert "_salt" in get_physical_plan(
        salted_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert get_plan_operators(salted_df).count("Exchange") == 2

    def checksum(df):
        return collect_rows(
            df.agg(F.count("*"), F.bit_xor(F.xxhash64(*expected_df.columns)))
        )

    assert (salted_df.dtypes, checksum(salted_df)) == (
        expected_df.dtypes,
        checksum(expected_df),
    )


def test_salted_join_distributes_hot_keys_across_partitions(spark, as_if_large, skewed):
    lookup_df = materialize(spark.range(NUM_ROWS).toDF("key"))
    duplicates_df = skewed.drop("id")
    single_partition_df = skewed.coalesce(1)
    for df in (skewed, duplicates_df, single_partition_df):
        assert (
            largest_partition_share(join_lookup(df, lookup_df, ["key"], "left")) < 0.15
        )


def test_join_lookup_rejects_full_outer_join(spark, skewed):
    with pytest.raises(ValueError, match="full"):
        join_lookup(skewed, materialize(spark.range(1).toDF("key")), ["key"], "full")


def test_narrow_history_keeps_sparse_and_boundary_keys(any_size):
    keys = [-(2**63), *(n**5 for n in range(1000)), 2**63 - 1]
    actual = collect_values(
        narrow_history(
            single_column_df("long", keys), single_column_df("long", keys[::7]), "x"
        ),
        "x",
    )
    assert set(keys[::7]) <= set(actual) and len(actual) == len(set(actual))


def test_narrow_history_prunes_scan_for_small_batch(
    spark, as_if_large, configure, merging_early, output
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "1000",
        }
    )
    table = Snapshot.latest(spark, output)
    for batch_id in range(2):
        table = table.put_part(
            str(batch_id), spark.range(batch_id, NUM_ROWS, 2)
        ).compacted("id")
    pruned_df = narrow_history(
        table.read(), single_column_df("long", [3, NUM_ROWS - 1]).toDF("id"), "id"
    )
    assert count_scanned_rows(pruned_df) <= 2000
    assert_rows_equal(pruned_df, [(3,), (NUM_ROWS - 1,)])


@pytest.mark.parametrize("batch", [[7, None, 40, 40], [None], []])
def test_narrow_history_keeps_all_rows_matching_batch_keys(spark, any_size, batch):
    actual = collect_values(
        narrow_history(spark.range(99).toDF("x"), single_column_df("long", batch), "x"),
        "x",
    )
    assert set(batch) - {None} <= set(actual) <= set(range(7, 41))
    assert len(actual) == len(set(actual))


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_sums_match_python_reference(any_size, by):
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None] * 3 + list("abcdef")
    rows = [(rng.choice(groups), n, rng.randint(-5, 9)) for n in range(600)]
    expected = []
    for group in set(groups) if by else ["all"]:
        group_rows = [row for row in reversed(rows) if not by or row[0] == group]
        sums = list(accumulate(amount for *_, amount in group_rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group_rows, sums)
        ]
    df = frame("g string, n int, amount int", rows)
    assert_rows_equal(
        running_sums(df, [F.desc("n")], {"held": F.col("amount")}, by), expected
    )


def test_running_sums_distribute_large_group_across_partitions(spark, as_if_large):
    numbered_df = running_sums(spark.range(NUM_ROWS), ["id"], {"pos": F.lit(1)})
    assert (
        largest_partition_share(numbered_df.filter(F.col("pos") == F.col("id") + 1))
        < 0.2
    )


def collect_components(edges, **options):
    result = connected_components(frame("a string, b string", edges), **options)
    components_df = result.frame.groupBy("root").agg(
        F.collect_list("node").alias("nodes")
    )
    return sorted(map(sorted, collect_values(components_df, "nodes")))


def test_connected_components_match_python_reference(as_if_large):
    rng = random.Random(1)
    edges = [tuple(map(str, rng.sample(range(120), 2))) for _ in range(70)]
    expected = []
    for edge in map(set, edges):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]
    assert collect_components(edges) == sorted(map(sorted, expected))


def test_chain_and_star_graphs_stay_connected_across_chunks(configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    chain = [f"link {n:04d}" for n in range(2000)]
    leaves = [f"ray {n:04d}" for n in range(1000)]
    edges = [
        *pairwise(chain),
        *[("hub", leaf) for leaf in leaves],
        ("loop", "loop"),
        ("hub", None),
    ]
    assert collect_components(edges, edges_per_chunk=200) == [["hub", *leaves], chain]


def test_empty_graph_has_no_components():
    assert collect_components([]) == []
