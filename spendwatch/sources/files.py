"""File utilities for any Hadoop-compatible file system (HDFS, object store or local)."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self._spark = spark
        jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(jvm_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{child}")

    @property
    def name(self) -> str:
        return self._text.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the modification time (epoch ms) of this file or this directory's latest entry."""
        statuses = self._system.listStatus(self._path)
        return max((status.getModificationTime() for status in statuses), default=0)

    def set_modified(self, timestamp_ms: int) -> None:
        """Set this file's modification time, if the file system supports it."""
        self._system.setTimes(self._path, timestamp_ms, -1)

    def entries(self) -> list[HadoopPath]:
        """List immediate children sorted by name, excluding those Spark treats as hidden."""
        names = sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def last_match(self, pattern: str) -> HadoopPath | None:
        """Return the last entry in sort order that matches the glob `pattern`, or None."""
        glob = HadoopPath(self._spark, f"{escape_glob(self._text)}/{pattern}")
        matches = self._system.globStatus(glob._path)
        return (
            HadoopPath(self._spark, matches[-1].getPath().toString())
            if matches
            else None
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, num_bytes: int) -> bytes:
        """Read the first `num_bytes` uncompressed bytes, inferring any codec from the file name."""
        factory = getattr(
            self._spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = factory(self._system.getConf()).getCodec(self._path)
        stream = self._system.open(self._path)
        try:
            stream = stream if codec is None else codec.createInputStream(stream)
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. An existing file is never overwritten."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: HadoopPath) -> None:
        """Move to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories the caller created."""
        self._system.delete(self._path, True)


def escape_glob(path: str) -> str:
    """Escape `path` for readers that treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
