"""Previews, bounded extracts and stratified samples."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
    collect_values,
)
from tests.frames import NAN, single_column_df, frame
from tillroll.operators.extracts import first_rows, preview, stratified_sample
from tillroll.operators.ordering import MAX_SINGLE_TASK_ROWS
from tillroll.operators.queries import stratified_extract


def test_preview_breaks_ties_by_remaining_columns():
    df = frame("day int, `a.b` string", [(1, "a"), (2, "z"), (2, None), (2, "b")])
    assert collect_rows(preview(df, [F.desc("day")], 2)) == [(2, None), (2, "b")]


@pytest.mark.parametrize(("max_rows", "truncated"), [(2, True), (3, False), (4, False)])
def test_extract_flags_truncation(max_rows, truncated):
    extract_df = first_rows(
        single_column_df("int", [None, 5, 7]), [F.desc_nulls_last("x")], max_rows
    )
    all_rows = [(1, 7, 3, truncated), (2, 5, 3, truncated), (3, None, 3, truncated)]
    assert_rows_equal(extract_df, all_rows[:max_rows])


def test_extract_numbers_rows_correctly_above_single_task_limit(spark):
    extract_df = first_rows(
        spark.range(1, MAX_SINGLE_TASK_ROWS + 10), ["id"], MAX_SINGLE_TASK_ROWS + 1
    )
    totals_df = extract_df.agg(F.count("*"), F.bool_and(F.col("pos") == F.col("id")))
    assert_rows_equal(totals_df, [(MAX_SINGLE_TASK_ROWS + 1, True)])


def test_sample_keeps_small_strata_in_full_and_counts_duplicates(any_size):
    rows = [(None, None), (None, NAN), *[("copies", 1.0)] * 10]
    sample_df = stratified_sample(frame("s string, v double", rows), ["s"], 4, seed=1)
    small_stratum = [(None, 2, 1.0, None), (None, 2, 1.0, NAN)]
    assert_rows_equal(
        sample_df.drop("draw_no"), [*small_stratum, *[("copies", 10, 2.5, 1.0)] * 4]
    )
    assert sorted(collect_values(sample_df, "draw_no")) == [1, 1, 2, 2, 3, 4]


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(3000).select((F.col("id") < 1000).alias("s"), "id")

    def collect_sample(source_df, seed):
        return sorted(collect_rows(stratified_sample(source_df, ["s"], 5, seed)))

    baseline = collect_sample(df, 1)
    assert baseline == collect_sample(
        df.repartition(7).sortWithinPartitions(F.desc("id")), 1
    )
    assert baseline != collect_sample(df, 2)


def test_sampling_is_uniform_with_duplicate_rows(spark):
    num_strata = 6000
    values = [0] * 4 + list(range(1, 9))
    df = spark.range(num_strata).withColumn("v", F.explode(F.lit(values)))
    counts = collect_rows(stratified_sample(df, ["id"], 3, seed=1).groupBy("v").count())
    expected = {
        value: count * num_strata * 3 / 12 for value, count in Counter(values).items()
    }
    assert dict(counts) == pytest.approx(expected, rel=0.1)


def test_sales_sample_is_subset_of_source_with_exact_weights(spark, data_dir):
    columns = ["category", "region", "sale_id", "loaded_at", "product_id", "quantity"]
    source_rows = fetch_sql_rows(
        f"SELECT {', '.join(columns)} FROM retail_sales", data_dir
    )
    sample_rows = stratified_extract(spark, data_dir).collect()
    assert Counter(
        tuple(row[name] for name in columns) for row in sample_rows
    ) <= Counter(source_rows)

    samples_by_stratum = defaultdict(list)
    for row in sample_rows:
        samples_by_stratum[row.category, row.region].append(
            (row.draw_no, row.stratum_rows, row.weight)
        )
    for stratum, size in Counter(row[:2] for row in source_rows).items():
        sample_size = min(size, 20)
        assert sorted(samples_by_stratum[stratum]) == [
            (n + 1, size, size / sample_size) for n in range(sample_size)
        ]
