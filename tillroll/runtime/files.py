"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import posixpath
import re
import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed via the session's Hadoop configuration, for small metadata operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, *names: str) -> str:
        """Return the path of an entry under this folder."""
        return posixpath.join(self.path, *names)

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._fs.makeQualified(self._root).toString()

    def uri(self) -> str:
        """Return the percent-encoded URI in the format Spark uses for ``_metadata.file_path``."""
        return self._hadoop_path(self.qualified_path()).toUri().toString().rstrip("/")

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries matching a glob ``pattern``."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def exists(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._fs.exists(self._hadoop_path(self.child(name)))

    def hidden_entries(self) -> list[str]:
        """Recursively list the relative paths that Spark's readers skip as hidden.

        Empty files such as ``_SUCCESS`` are excluded, since skipping them loses no data.
        """
        root = self.qualified_path().rstrip("/")
        hidden_paths = []
        parent_glob = ""
        while len(self._glob(f"{parent_glob}*")):
            for status in self._glob(f"{parent_glob}[_.]*"):
                if status.isDirectory() or status.getLen():
                    hidden_paths.append(status.getPath().toString()[len(root) + 1 :])
            parent_glob += "[^_.]*/"
        return hidden_paths

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, creating parent folders as needed. The target must not exist."""
        source, target = (
            self._hadoop_path(self.child(entry)) for entry in (name, new_name)
        )
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def size_in_bytes(self, name: str) -> int:
        """Return the total size of an entry, including everything under it."""
        return self._fs.getContentSummary(
            self._hadoop_path(self.child(name))
        ).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        target = self._hadoop_path(self.child(name))
        temp_path = self._hadoop_path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._fs.exists(target) and self._fs.rename(temp_path, target)

    def temporary_child(self, label: str) -> str:
        """Create a uniquely named subfolder that is removed when the application ends."""
        path = self.child(f"{label}-{uuid.uuid4().hex}")
        temp_dir = self._hadoop_path(path)
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return path

    def _glob(self, pattern: str):
        glob = self._hadoop_path(posixpath.join(escape_glob(self.path), pattern))
        return self._fs.globStatus(glob) or []


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_task_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop URI with PyArrow for Python tasks, where Hadoop clients are unavailable."""
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))
