"""Results stay correct when tasks fail midway and are retried, as after executor loss."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import running_sums
from tillroll.runtime.checkpoints import materialize
from tillroll.sinks.item_folder import FolderWriter, read_put_items
from tillroll.sinks.service_store import ServiceStore
from tillroll.sinks.snapshots import Snapshot

NUM_ROWS = 50_000


def make_flaky_range(spark):
    """Return a range of ``NUM_ROWS`` IDs whose tasks emit rows, then fail on the first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return spark.range(NUM_ROWS, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )


def test_metrics_do_not_double_count_rows_on_task_retry(spark):
    materialized = materialize(make_flaky_range(spark), total=F.sum("id"))
    assert (materialized.rows, materialized.frame.count()) == (NUM_ROWS, NUM_ROWS)
    assert materialized.metrics == {"total": sum(range(NUM_ROWS))}


def test_snapshot_excludes_output_of_failed_tasks(spark, output):
    assert (
        Snapshot.latest(spark, output).overwrite(make_flaky_range(spark)).read().count()
        == NUM_ROWS
    )


def test_salted_join_neither_drops_nor_duplicates_rows(spark, as_if_large):
    df = make_flaky_range(spark).withColumn("key", F.col("id") % 2)
    joined_df = join_lookup(df, materialize(spark.range(2).toDF("key")), ["key"])
    assert collect_rows(joined_df.agg(F.count("*"), F.count_distinct("id"))) == [
        (NUM_ROWS, NUM_ROWS)
    ]


def test_running_sums_are_correct_after_task_retry(spark, as_if_large):
    numbered_df = running_sums(make_flaky_range(spark), ["id"], {"pos": F.lit(1)})
    assert numbered_df.filter(F.col("pos") == F.col("id") + 1).count() == NUM_ROWS


def test_upsert_is_idempotent_on_task_retry(spark, tmp_path):
    class FlakyWriter(FolderWriter):
        def put_batch(self, items):
            unprocessed_items = super().put_batch(items)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")
            return unprocessed_items

    items_df = spark.range(200, numPartitions=2)
    uri = tmp_path.as_uri()
    ServiceStore(lambda: FlakyWriter(uri), ["id"]).upsert(items_df)
    assert_rows_equal(
        read_put_items(spark, str(tmp_path), items_df.schema, ["id"]),
        collect_rows(items_df),
    )
