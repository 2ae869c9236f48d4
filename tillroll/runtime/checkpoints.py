"""Checkpoint intermediate results to the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from tillroll.functions.columns import NESTED_TYPES, named
from tillroll.runtime.files import Folder
from tillroll.runtime.session import get_shuffle_partitions

# A DataFrame is only broadcast when its measured size is at most this many bytes.
BROADCAST_LIMIT_SETTING = "spark.tillroll.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Base size counted for every value. Variable-width values add their content length.
BYTES_PER_FIELD = 16

_FLAT_TYPES = (StringType, BinaryType)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder in ``spark.checkpoint.dir``.

    Only a local session may go without the setting. It gets a temporary folder instead.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", "") or _create_local_folder(spark)
        )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty subfolder of the shared folder that is deleted when the application ends."""
    return Folder(spark, get_shared_folder(spark)).temporary_child(label)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` so that multiple consumers do not each rescan its source."""
    get_shared_folder(frame.sparkSession)
    # Without fresh attribute IDs, Spark can fail to join the result back to its source.
    return frame.checkpoint().toDF(*frame.columns)


def checkpoint_bucketed(frame: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``frame`` bucketed by ``key``, so grouping or joining on it needs no shuffle.

    Each task writes one file per bucket it has rows for, so this suits few, large rows.
    """
    spark = frame.sparkSession
    table_name = f"tillroll_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = frame.write.bucketBy(min(get_shuffle_partitions(spark), max_buckets), key)
    writer.saveAsTable(
        table_name, "parquet", path=create_scratch_folder(spark, "buckets")
    )
    bucketed = spark.table(table_name)
    # The DataFrame has resolved its files and bucket spec, so the catalog entry can be dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


@dataclass(frozen=True)
class MeasuredFrame:
    """A DataFrame whose size was measured rather than estimated."""

    frame: DataFrame
    rows: int
    column_bytes: Mapping[str, int]
    metrics: Mapping[str, Any]

    @property
    def size_in_bytes(self) -> int:
        """The approximate in-memory size of the rows."""
        return sum(self.column_bytes.values())

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is small enough to broadcast safely."""
        return self.size_in_bytes <= get_broadcast_limit(self.frame.sparkSession)

    def select(self, *names: str, **aliases: str) -> Self:
        """Select columns, keeping their measured sizes. Pass ``new="old"`` to rename one."""
        sources = {name: name for name in names} | aliases
        frame = self.frame.select(
            *[named(old).alias(new) for new, old in sources.items()]
        )
        column_bytes = {new: self.column_bytes[old] for new, old in sources.items()}
        return replace(self, frame=frame, column_bytes=column_bytes)

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a hint for the cheapest join strategy its size allows.

        Prefers a broadcast join, then a shuffle hash join if one partition fits in memory, then a
        sort-merge join. The DataFrame must not be skewed on the join keys.
        """
        if self.fits_broadcast:
            return F.broadcast(self.frame)
        spark = self.frame.sparkSession
        partition_bytes = self.size_in_bytes / get_shuffle_partitions(spark)
        return self.frame.hint(
            "shuffle_hash" if partition_bytes <= get_broadcast_limit(spark) else "merge"
        )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's limit, in bytes, on the build side of a join held by one task."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def measure(frame: DataFrame, **metrics: Column) -> MeasuredFrame:
    """Compute the size and any small aggregate ``metrics`` of a DataFrame cheap to rescan."""
    return _build_measured_frame(
        frame, frame.agg(*_metric_exprs(frame, metrics)).first().asDict()
    )


def materialize(frame: DataFrame, **metrics: Column) -> MeasuredFrame:
    """Checkpoint ``frame``, collecting its size and any small aggregate ``metrics`` in one pass."""
    observation = Observation()
    checkpointed = checkpoint(
        frame.observe(observation, *_metric_exprs(frame, metrics))
    )
    return _build_measured_frame(checkpointed, observation.get)


def _metric_exprs(frame: DataFrame, metrics: Mapping[str, Column]) -> list[Column]:
    sizes = {
        f"_bytes_{field.name}": F.sum(_content_bytes(field))
        for field in frame.schema
        if isinstance(field.dataType, _FLAT_TYPES + NESTED_TYPES)
    }
    aggregates = {"_rows": F.count("*"), **sizes, **metrics}
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def _build_measured_frame(
    frame: DataFrame, metric_values: dict[str, Any]
) -> MeasuredFrame:
    row_count = metric_values.pop("_rows")
    column_bytes = {
        name: row_count * BYTES_PER_FIELD
        + (metric_values.pop(f"_bytes_{name}", None) or 0)
        for name in frame.columns
    }
    return MeasuredFrame(frame, row_count, column_bytes, metric_values)


def _content_bytes(field: StructField) -> Column:
    value = named(field.name)
    return F.octet_length(
        F.to_json(value) if isinstance(field.dataType, NESTED_TYPES) else value
    )


def _create_local_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Folder(spark, Path(tempfile.gettempdir()).as_uri()).temporary_child(
        "tillroll"
    )
