"""Publish items to an external key-value service directly from the executors."""

import random
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.errors import StoreWriteError
from tillroll.operators.items import materialize_and_validate_keys

Item = dict[str, Any]


class ItemWriter(Protocol):
    """A per-task connection to the service."""

    def put_batch(self, items: list[Item]) -> list[Item]:
        """Upsert items by key and return any unprocessed items for retry."""

    def close(self) -> None:
        """Release the connection. All accepted items must be durable afterwards."""


@dataclass(frozen=True)
class ServiceStore:
    """A keyed store backed by a caller-supplied writer, opened once per task.

    The writer receives items as dicts, with nulls omitted and fractional numbers as ``Decimal``.
    A retried task repeats its writes, which is safe because upserts by key are idempotent.
    ``max_writers`` limits the number of concurrent connections to the service.
    """

    open_writer: Callable[[], ItemWriter]
    keys: Sequence[str]
    batch_size: int = 25
    max_attempts: int = 8
    first_retry_seconds: float = 0.05
    max_writers: int | None = None

    def __post_init__(self):
        if self.batch_size < 1 or self.max_attempts < 1:
            raise ValueError("batch_size and max_attempts must be at least 1")

    def upsert(self, items_df: DataFrame) -> None:
        """Upsert all items in batches, with no limit on the total count."""
        validated_df = materialize_and_validate_keys(items_df, self.keys).frame
        if self.max_writers:
            validated_df = validated_df.coalesce(self.max_writers)
        write_df = validated_df.mapInArrow(self._put_partition, validated_df.schema)
        write_df.write.format("noop").mode("append").save()

    def _put_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with closing(self.open_writer()) as writer:
            for items in map(_batch_to_items, batches):
                for start in range(0, len(items), self.batch_size):
                    self._put_until_accepted(
                        writer, items[start : start + self.batch_size]
                    )
        return iter(())

    def _put_until_accepted(self, writer: ItemWriter, items: list[Item]) -> None:
        unprocessed = writer.put_batch(items)
        for retry in range(self.max_attempts - 1):
            if not unprocessed:
                return
            # Exponential backoff with jitter, so throttled tasks do not all retry at once.
            time.sleep(self.first_retry_seconds * 2**retry * random.uniform(0.5, 1.0))
            unprocessed = writer.put_batch(unprocessed)
        if unprocessed:
            key = {name: unprocessed[0][name] for name in self.keys}
            raise StoreWriteError(f"item {key} was refused {self.max_attempts} times")


def _batch_to_items(batch: pa.RecordBatch) -> list[Item]:
    column_names = batch.column_names
    return [
        {name: value for name, value in zip(column_names, row) if value is not None}
        for row in zip(*map(_to_python_values, batch.columns))
    ]


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list.

    NumPy is several times faster for strings and decimals, but would turn nulls of other types
    into NaN.
    """
    if pa.types.is_string(column.type) or pa.types.is_decimal(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
