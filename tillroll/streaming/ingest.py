"""Streaming writers that append sales to a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.columns import row_hash
from tillroll.operators.history import narrow_history
from tillroll.operators.normalize import normalize_sales
from tillroll.operators.ranking import first_per_group
from tillroll.quality.repeats import DELIVERY_DEDUP_KEYS
from tillroll.runtime import checkpoints
from tillroll.schema import CANONICAL_COLUMNS, require_columns
from tillroll.sinks.snapshots import Snapshot
from tillroll.streaming.feeds import batch_name

FINGERPRINT_COLUMNS = ("hash_a", "hash_b")

_DEDUP_KEYS = ["sale_id", *FINGERPRINT_COLUMNS]


def build_canonical_writer(
    feed: DataFrame, folder: str, checkpoint_dir: str, keep: tuple[str, ...] = ()
) -> DataStreamWriter:
    """Build a writer that appends normalised rows, plus the ``keep`` columns, to a Parquet folder.

    Spark's file sink logs the files of each committed batch, and Spark's readers see only those.
    """
    writer = to_canonical_rows(feed, keep).writeStream.format("parquet")
    return writer.options(path=folder, checkpointLocation=checkpoint_dir)


def to_canonical_rows(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Return the rows ``build_canonical_writer`` writes, so readers can get the schema in advance."""
    return normalize_sales(feed, finite_only=True).select(*keep, *CANONICAL_COLUMNS)


def build_dedup_writer(
    feed: DataFrame, table: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that appends sales to ``table``, dropping exact duplicates.

    Corrections differ in at least one value and are all kept, as are rows without a ``sale_id``.

    A duplicate may arrive years after the original, so no watermark could safely expire the state
    of a streaming ``dropDuplicates``, which would also shuffle all duplicates of a row to one task.
    Instead, the output table holds the deduplication state. Each row stores a 128-bit hash of its
    values in ``FINGERPRINT_COLUMNS``, and the table's parts are compacted in ID order. Only IDs and
    fingerprints are read from earlier batches, and only near the IDs in the new batch.
    """
    sales = normalize_sales(feed)
    require_columns(sales.columns, DELIVERY_DEDUP_KEYS)
    hashes = {
        name: row_hash(DELIVERY_DEDUP_KEYS, seed)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    }
    deliveries = sales.select(*DELIVERY_DEDUP_KEYS)
    Snapshot.latest(feed.sparkSession, table).declare(
        deliveries.withColumns(hashes).schema
    )
    has_id = F.col("sale_id").isNotNull()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot.latest(feed.sparkSession, table)
        batch_key = batch_name(feed.sparkSession, checkpoint_dir, batch_id)
        if snapshot.has_applied(batch_key):
            return
        hashed_df = checkpoints.checkpoint(batch_df.withColumns(hashes))
        deduped_df = first_per_group(hashed_df.filter(has_id), _DEDUP_KEYS, _DEDUP_KEYS)
        if snapshot.parts:
            existing_keys = narrow_history(
                snapshot.read().select(*_DEDUP_KEYS), hashed_df, "sale_id"
            )
            # Join keys are unique on both sides, so there is no skew, and the batch is already sorted by key.
            deduped_df = deduped_df.join(
                existing_keys.hint("merge"), _DEDUP_KEYS, "left_anti"
            )
        new_rows = hashed_df.filter(~has_id).hint("rebalance").unionByName(deduped_df)
        snapshot.put_part(batch_key, new_rows, batch_key).compacted("sale_id")

    return deliveries.writeStream.foreachBatch(append_batch).option(
        "checkpointLocation", checkpoint_dir
    )
