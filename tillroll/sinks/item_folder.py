"""JSON Lines item storage: bulk export, and a writer for runs without an external service."""

import posixpath
import time
import uuid
from collections.abc import Sequence
from decimal import Decimal
from json.encoder import encode_basestring as _quoted

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.ranking import first_per_group
from tillroll.runtime.files import escape_glob, resolve_task_file_system
from tillroll.sinks.service_store import Item


def export_items(items_df: DataFrame, folder: str) -> DataFrame:
    """Write items to a new folder as JSON, omitting null fields, and read them back."""
    items_df.write.option("ignoreNullFields", "true").json(folder)
    return items_df.sparkSession.read.json(escape_glob(folder), items_df.schema)


class FolderWriter:
    """An ``ItemWriter`` that appends items to a single file, which becomes visible on close."""

    def __init__(self, folder_uri: str):
        self._files, folder = resolve_task_file_system(folder_uri)
        self._files.create_dir(folder)
        # File names sort chronologically so that readers can find the latest write for each key.
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex}.json"
        self._draft = posixpath.join(folder, f".{name}")
        self._final = posixpath.join(folder, name)
        self._stream = self._files.open_output_stream(self._draft)

    def put_batch(self, items: list[Item]) -> list[Item]:
        """Write all items and return an empty list, as none need to be retried."""
        self._stream.write("".join(map(_to_json_line, items)).encode())
        return []

    def close(self) -> None:
        """Close the file and rename it to make it visible to readers."""
        self._stream.close()
        self._files.move(self._draft, self._final)


def read_put_items(
    spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Read a folder written by ``FolderWriter`` and return the latest item for each key."""
    items_df = spark.read.json(escape_glob(folder), schema, mode="FAILFAST")
    versioned_df = items_df.withColumn("_put_at", F.col("_metadata.file_name"))
    return first_per_group(versioned_df, keys, [F.desc("_put_at")]).drop("_put_at")


def _to_json_line(item: Item) -> str:
    """Serialise an item as a JSON line. Unlike ``json.dumps``, write decimals as exact numbers."""
    attributes = [
        f"{_quoted(name)}:{_to_json_value(value)}" for name, value in item.items()
    ]
    return "{" + ",".join(attributes) + "}\n"


def _to_json_value(value: str | bool | int | Decimal) -> str:
    return _quoted(value) if isinstance(value, str) else str(value).lower()
