"""Versioned Parquet tables with atomic commits.

Data is always written to a new folder and becomes visible once a small, numbered JSON manifest
references it::

    <table>/data/<random name>/...parquet
    <table>/_versions/0000000007.json
    <table>/_batches/<digest of a batch id>

An interrupted run therefore leaves the previous version intact, a job can overwrite the table it
is reading, and nothing is ever deleted. A table consists of named *parts*, such as months or
loads, that can be replaced independently. Only one writer at a time is supported.
"""

import hashlib
import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.errors import ConcurrentWriteError
from tillroll.functions.columns import create_empty_df
from tillroll.runtime.files import Folder, escape_glob

# Number of parts merged per compaction. A table of n batches then has O(log n) parts.
PARTS_PER_MERGE = 16

# Prepended to a part's name once per compaction level, i.e. each time its rows were merged.
_MERGED_PREFIX = "merged-"


@dataclass(frozen=True)
class Snapshot:
    """An immutable table version. Each write returns the next one; version 0 is an empty table."""

    spark: SparkSession
    path: str
    version: int = 0
    schema: StructType | None = None
    parts: Mapping[str, str] = field(default_factory=dict)
    last_batch: str | None = None

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest snapshot at ``path``, using exponential search to avoid listing files."""
        root = Folder(spark, path)

        def is_missing(version: int) -> bool:
            return not root.exists(_version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        if not version:
            return cls(spark, path)
        manifest = json.loads(root.read_text(_version_file(version)))
        schema = StructType.fromJson(manifest["schema"])
        return cls(
            spark, path, version, schema, manifest["parts"], manifest["last_batch"]
        )

    def has_applied(self, batch: str) -> bool:
        """Return whether ``batch`` has ever been committed to this table."""
        return batch == self.last_batch or Folder(self.spark, self.path).exists(
            _batch_file(batch)
        )

    def read(
        self, parts: Collection[str] | None = None, *, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given parts, or all by default. A new table uses the schema of ``like``."""
        if self.schema is None and like is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = self.schema or like.schema
        folders = [
            escape_glob(posixpath.join(self.path, folder))
            for name, folder in self.parts.items()
            if parts is None or name in parts
        ]
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def size_in_bytes(self) -> int:
        """Return the total size of this version's data files."""
        root = Folder(self.spark, self.path)
        return sum(map(root.size_in_bytes, self.parts.values()))

    def declare(self, schema: StructType) -> Self:
        """Create an empty table if none exists, so that it is readable before the first write."""
        return self if self.version else self._commit(schema, {}, None)

    def overwrite(self, rows: DataFrame, batch: str | None = None) -> Self:
        """Overwrite the table with ``rows``, recording ``batch`` as applied in the same commit."""
        return self._commit(rows.schema, {"all": self.stage(rows)}, batch)

    def put_part(self, name: str, rows: DataFrame, batch: str | None = None) -> Self:
        """Add ``rows`` as the part ``name``, replacing it if present so retries are idempotent."""
        return self._commit(rows.schema, {**self.parts, name: self.stage(rows)}, batch)

    def compacted(
        self,
        sort_key: str | None = None,
        dedupe: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Self:
        """Merge parts whenever a compaction level has at least ``PARTS_PER_MERGE`` of them.

        Merged parts are sorted by ``sort_key``, so that filters on it can skip most row groups.
        ``dedupe`` may drop rows that are superseded by other rows in the same merge.
        """
        snapshot, level = self, 0
        while True:
            to_merge = [
                name for name in snapshot.parts if name.count(_MERGED_PREFIX) == level
            ]
            if len(to_merge) < PARTS_PER_MERGE:
                return snapshot
            merged_df = (
                dedupe(snapshot.read(to_merge)) if dedupe else snapshot.read(to_merge)
            )
            if sort_key:
                merged_df = merged_df.orderBy(sort_key)
            level += 1
            parts = {
                name: path
                for name, path in snapshot.parts.items()
                if name not in to_merge
            }
            parts[f"{_MERGED_PREFIX * level}{snapshot.version}"] = snapshot.stage(
                merged_df
            )
            snapshot = snapshot._commit(snapshot.schema, parts, None)

    def parts_named(self, names_df: DataFrame) -> list[str]:
        """Return the table's part names that appear in the single-column ``names_df``."""
        if not self.parts:
            return []
        distinct_df = (
            names_df.toDF("name").distinct().select(F.col("name").cast("string"))
        )
        return [
            name
            for (name,) in distinct_df.filter(F.col("name").isin(*self.parts)).collect()
        ]

    def replace_parts(
        self,
        names: Collection[str],
        rows: DataFrame,
        part_expr: Column,
        batch: str | None = None,
    ) -> Self:
        """Replace the parts in ``names`` with ``rows``, partitioned by ``part_expr``.

        Each row must belong to a replaced part or a new one. Other parts are neither read nor
        written. Part names must be plain folder names.
        """
        folder = self.stage(rows.withColumn("_part", part_expr), "_part")
        parts = {name: path for name, path in self.parts.items() if name not in names}
        for part_folder in Folder(self.spark, posixpath.join(self.path, folder)).names(
            "_part=*"
        ):
            name = part_folder.removeprefix("_part=")
            if name in parts:
                raise ValueError(
                    f"rows belong to part {name}, which is not being replaced"
                )
            parts[name] = posixpath.join(folder, part_folder)
        return self._commit(rows.drop("_part").schema, parts, batch)

    def stage(self, rows: DataFrame, *partition_by: str) -> str:
        """Write ``rows`` to a new, uncommitted folder and return its relative path."""
        folder = posixpath.join("data", uuid.uuid4().hex)
        rows.write.partitionBy(*partition_by).parquet(posixpath.join(self.path, folder))
        return folder

    def unused_folders(self) -> list[str]:
        """List data folders that this version does not reference, for the operator to expire."""
        if not self.version:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        referenced = {folder.split("/")[1] for folder in self.parts.values()}
        data_root = Folder(self.spark, posixpath.join(self.path, "data"))
        return [
            data_root.child(name)
            for name in data_root.names("*")
            if name not in referenced
        ]

    def _commit(
        self, schema: StructType, parts: Mapping[str, str], batch: str | None
    ) -> Self:
        root = Folder(self.spark, self.path)
        # A manifest records only the last batch, so first write a marker file for the previous one.
        if batch is not None and self.last_batch is not None:
            root.create_text(_batch_file(self.last_batch), self.last_batch)
        changes = {
            "parts": parts,
            "last_batch": self.last_batch if batch is None else batch,
        }
        manifest_json = json.dumps({**changes, "schema": schema.jsonValue()})
        if not root.create_text(_version_file(self.version + 1), manifest_json):
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {self.version}"
            )
        return replace(self, version=self.version + 1, schema=schema, **changes)


def _version_file(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _batch_file(batch: str) -> str:
    return f"_batches/{hashlib.sha256(batch.encode()).hexdigest()}"
