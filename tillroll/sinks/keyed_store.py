"""Keyed stores with upsert semantics: a write replaces only the item with the same key."""

from collections.abc import Sequence
from dataclasses import replace
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.items import materialize_and_validate_keys
from tillroll.runtime.checkpoints import MeasuredFrame
from tillroll.sinks.snapshots import Snapshot

_BYTES_PER_FILE = 32 * 1024 * 1024


class ItemStore(Protocol):
    """The store interface required by publishing jobs."""

    def upsert(self, items_df: DataFrame) -> None:
        """Upsert all items, or raise on failure. The operation is idempotent."""


class TableStore:
    """A keyed store backed by a Parquet table. Each write is atomic."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = tuple(keys)

    def load(self, items_df: DataFrame) -> Self:
        """Overwrite this store with items exported from another store."""
        self._latest().overwrite(items_df)
        return self

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read all items; missing attributes are null. A new store uses the schema of ``like``."""
        return self._latest().read(like=like)

    def upsert(self, items_df: DataFrame) -> None:
        """Fully replace items with matching keys, and insert those with new keys."""
        updates = materialize_and_validate_keys(items_df, self.keys)
        self._replace(updates, updates.select(*self.keys))

    def replace_groups(
        self, items_df: DataFrame, group_keys: Sequence[str]
    ) -> MeasuredFrame:
        """Overwrite only the groups present in ``items_df``, and return the new items."""
        updates = materialize_and_validate_keys(items_df, self.keys)
        groups = updates.select(*group_keys)
        self._replace(updates, replace(groups, frame=groups.frame.distinct()))
        return updates

    def replace_keys(self, items_df: DataFrame, delete_keys: MeasuredFrame) -> None:
        """Atomically upsert ``items_df`` and delete all other items matching ``delete_keys``."""
        updates = materialize_and_validate_keys(items_df, self.keys)
        self._replace(updates, updates.select(*self.keys), delete_keys)

    def _replace(self, updates: MeasuredFrame, *delete_keys: MeasuredFrame) -> None:
        if not any(keys.rows for keys in delete_keys):
            return
        snapshot = self._latest()
        retained_df = snapshot.read(like=updates.frame)
        for keys in delete_keys:
            retained_df = retained_df.join(
                keys.join_side(), keys.frame.columns, "left_anti"
            )
        # Without coalescing, every upsert would add a file. Streams ignore the rebalance hint.
        num_files = (
            snapshot.size_in_bytes() + updates.size_in_bytes
        ) // _BYTES_PER_FILE + 1
        merged_df = updates.frame.unionByName(retained_df, allowMissingColumns=True)
        self._write(snapshot, merged_df.coalesce(num_files))

    def _write(self, snapshot: Snapshot, items_df: DataFrame) -> None:
        snapshot.overwrite(items_df)

    def _latest(self) -> Snapshot:
        return Snapshot.latest(self.spark, self.path)
