"""Streaming sources for landing folders and helpers for running streaming queries."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillroll.runtime.files import Folder, escape_glob
from tillroll.sources.csv_folder import parse_csv_records

# Limits reprocessing after a failure while a stream catches up on a backlog.
BYTES_PER_BATCH = 256 * 1024**3

# By default Spark ignores files over a week older than the newest, which can drop late arrivals.
_WATCH_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream rows from the Parquet files arriving under ``folder``."""
    reader = spark.readStream.options(
        **_WATCH_OPTIONS, maxBytesPerTrigger=bytes_per_batch
    )
    return reader.schema(schema).parquet(escape_glob(folder))


def stream_csv(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the CSV files arriving under ``folder`` as string columns plus ``file_path``."""
    reader = spark.readStream.options(
        **_WATCH_OPTIONS, maxBytesPerTrigger=bytes_per_batch
    )
    return parse_csv_records(reader.text(escape_glob(folder)), columns, folder)


def batch_name(spark: SparkSession, checkpoint_dir: str, batch_id: int) -> str:
    """Return a micro-batch name that is stable across replays.

    If the checkpoint is lost, batch IDs restart at zero, but the new query ID keeps names unique.
    """
    return f"{json.loads(Folder(spark, checkpoint_dir).read_text('metadata'))['id']}-{batch_id}"


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run streams concurrently until all available data is processed, then stop them."""
    _run_streams([writer.trigger(availableNow=True) for writer in writers])


def run_at_interval(*writers: DataStreamWriter, every: str) -> None:
    """Run streams concurrently at a trigger interval such as ``5 minutes`` until they are stopped."""
    _run_streams([writer.trigger(processingTime=every) for writer in writers])


def _run_streams(writers: Sequence[DataStreamWriter]) -> None:
    """Start all streams and await termination. On the first failure, stop the rest and raise."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
