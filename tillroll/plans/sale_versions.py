"""Maintain the current version of each sale from batches with duplicates and corrections."""

import posixpath
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import named
from tillroll.operators.history import narrow_history
from tillroll.operators.joins import join_lookup
from tillroll.operators.versions import VERSION_ORDER, version_columns
from tillroll.runtime.checkpoints import materialize
from tillroll.runtime.parallel import run_concurrently
from tillroll.schema import require_columns
from tillroll.sinks.snapshots import Snapshot


class SaleVersions:
    """Merge-on-read table of current sales, with a side table for rows without an id.

    Each batch appends the sales that are new or supersede their stored version, without rewriting
    existing rows. ``_written`` holds the table version that added a row, and ``_corrects`` flags
    whether it supersedes an earlier one. Superseded rows are dropped on read and during compaction.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._current_path = posixpath.join(path, "current")
        self._without_id_path = posixpath.join(path, "without_sale_id")

    def apply(self, batch: DataFrame, batch_id: str) -> bool:
        """Upsert a batch of sales by ``sale_id``. Return False for a replayed batch."""
        require_columns(batch.columns, ["sale_id", *VERSION_ORDER])
        table = Snapshot.latest(self.spark, self._current_path)
        side_table = Snapshot.latest(self.spark, self._without_id_path)
        has_id = F.col("sale_id").isNotNull()
        id_projection = batch.select(
            "sale_id", F.when(~has_id, F.struct("*")).alias("without_id")
        )

        def append_new_versions(new_versions: DataFrame) -> None:
            table.put_part(str(table.version), new_versions, batch_id).compacted(
                "sale_id", _drop_superseded_rows
            )

        def append_rows_without_id() -> None:
            without_id = (
                id_projection.filter(~has_id).select("without_id.*").hint("rebalance")
            )
            side_table.put_part(
                str(side_table.version), without_id, batch_id
            ).compacted()

        pending_writes = (
            [] if side_table.has_applied(batch_id) else [append_rows_without_id]
        )
        try:
            if not table.has_applied(batch_id):
                if table.parts:
                    # Looking up stored versions scans the ids several times. The first scan
                    # caches the projection for the later scans and for the side table write.
                    id_projection.persist(StorageLevel.DISK_ONLY)
                pending_writes.append(
                    partial(
                        append_new_versions,
                        _select_new_versions(
                            table, batch.filter(has_id), id_projection
                        ),
                    )
                )
            return bool(run_concurrently(self.spark, *pending_writes))
        finally:
            id_projection.unpersist()

    def read(self) -> DataFrame:
        """Return the current version of every sale."""
        stored = Snapshot.latest(self.spark, self._current_path).read()
        return _drop_superseded_rows(stored).drop("_written", "_corrects")

    def read_without_id(self) -> DataFrame:
        """Return the ingested rows with a null ``sale_id``."""
        return Snapshot.latest(self.spark, self._without_id_path).read()


def _select_new_versions(
    table: Snapshot, incoming: DataFrame, sale_ids: DataFrame
) -> DataFrame:
    """Return each sale's highest incoming version, unless an equal or higher one is stored.

    ``sale_ids`` contains every incoming ``sale_id`` and is cheap to rescan.
    """
    write_version = table.version + 1
    versions = incoming.withColumn("_written", F.lit(write_version))
    if table.parts:
        stored = narrow_history(table.read().drop("_corrects"), sale_ids, "sale_id")
        versions = versions.unionByName(stored)
    age = (write_version - F.col("_written")).alias("_age")
    max_version = F.max(F.struct(*map(named, version_columns(incoming)), age))
    return (
        versions.groupBy("sale_id")
        .agg(
            max_version.alias("version"),
            (F.min("_written") < write_version).alias("_corrects"),
        )
        .filter(F.col("version._age") == 0)
        .select("sale_id", "version.*", "_corrects")
        .select(
            *map(named, incoming.columns),
            F.lit(write_version).alias("_written"),
            "_corrects"
        )
    )


def _drop_superseded_rows(stored: DataFrame) -> DataFrame:
    """Drop rows superseded by a later correction. A sale has at most one row in each part."""
    latest = (
        stored.filter("_corrects")
        .groupBy("sale_id")
        .agg(F.max("_written").alias("_latest"))
    )
    is_latest = F.col("_latest").isNull() | (F.col("_latest") == F.col("_written"))
    current = join_lookup(stored, materialize(latest), ["sale_id"], "left").filter(
        is_latest
    )
    return current.select(*map(named, stored.columns))
