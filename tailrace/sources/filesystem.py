"""Hadoop FileSystem helpers for folders and small files on local disk, HDFS or object storage."""

from __future__ import annotations

import copy
import re
import uuid
from contextlib import closing
from itertools import islice

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class QualifiedPath:
    """A fully qualified Hadoop path. Use `str()` to pass it to Spark readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> QualifiedPath:
        child_path = copy.copy(self)
        child_path._path = self._new_path(self._path, child)
        return child_path

    @property
    def uri(self) -> str:
        """The percent-encoded URI, as it appears in the `_metadata` column of a scan."""
        return self._path.toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path, or 0 if missing."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def find(self, pattern: str, limit: int | None = None) -> list[str]:
        """Return up to `limit` paths matching a glob pattern, relative to this folder."""
        prefix = f"{self}/"
        matches = (
            self._files.globStatus(self._new_path(escape_glob(prefix) + pattern)) or []
        )
        return [
            match.getPath().toString().removeprefix(prefix)
            for match in islice(matches, limit)
        ]

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._files.create(self._path).close()

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Encode text as UTF-8 and write it with `write_bytes`."""
        self.write_bytes(text.encode())

    def write_bytes(self, data: bytes) -> None:
        """Write a small file atomically by renaming a temporary file."""
        temp_path = self / f"../_temporary-{uuid.uuid4().hex}"
        with closing(self._files.create(temp_path._path)) as stream:
            stream.write(data)
        temp_path.move_to(self)

    def move_to(self, target: QualifiedPath) -> None:
        """Rename this file to `target`, overwriting any existing file."""
        if not self._files.rename(self._path, target._path):
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            gateway = self._spark._sc._gateway
            options = gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._path.toUri(), self._files.getConf()
            )
            context.rename(self._path, target._path, options)

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths that the caller has just created."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Schedule this path for deletion when the application exits. See `remove`."""
        self._files.deleteOnExit(self._path)
