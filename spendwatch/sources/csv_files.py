"""Discover the CSV files in a delivery and inspect their headers before reading any data.

A subdirectory of a delivery directory is treated as a single multipart file. Its part files are
ordered by name, and only the first contains the header.
"""

from __future__ import annotations

import csv
import io
import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from spendwatch.sources.files import HadoopPath

log = logging.getLogger(__name__)

# Files whose header exceeds this limit are treated as unreadable.
MAX_HEADER_BYTES = 16 << 20
_INITIAL_READ_BYTES = 16 << 10
_CONCURRENT_READS = 16


class UnreadableFileError(ValueError):
    """Raised when a file is corrupt, truncated or not CSV. Files are never partially loaded."""


@dataclass(frozen=True)
class CsvFile:
    """Metadata for a UTF-8 CSV file.

    Attributes:
        modified: Modification time of the file or its latest part, in epoch milliseconds.
        header: The column names; empty if the file is empty or cannot be read.
        split_at: The header's line terminator character. Used only to determine input split
            boundaries; records may use any line ending.
    """

    location: HadoopPath
    size: int
    modified: int
    in_parts: bool
    header: tuple[str, ...]
    split_at: str

    @classmethod
    def inspect(cls, location: HadoopPath) -> CsvFile:
        is_multipart = location.is_folder()
        parts = location.entries() if is_multipart else [location]
        header, line_sep = (), "\n"
        try:
            header, line_sep = next(
                filter(None, map(_read_header, parts)), (header, line_sep)
            )
        except Py4JJavaError as error:
            log.warning(
                "Cannot read %s: %s", location, error.java_exception.getMessage()
            )
        except csv.Error as error:
            log.warning("Cannot read %s: %s", location, error)
        return cls(
            location,
            location.size(),
            location.modified(),
            is_multipart,
            header,
            line_sep,
        )

    @property
    def name(self) -> str:
        return self.location.name

    def lacks(self, columns: Iterable[str]) -> list[str]:
        """Return a sorted list of the `columns` that have no exact match in the header."""
        return sorted(set(columns) - set(self.header))


def find_files(spark: SparkSession, paths: Iterable[object]) -> list[CsvFile]:
    """Resolve `paths` to CSV files, listing directories by name and skipping missing paths."""
    existing = []
    for location in (HadoopPath(spark, path) for path in paths):
        if location.exists():
            existing.append(location)
        else:
            log.warning("Skipping %s: no such file", location)
    if not existing:
        raise FileNotFoundError("none of the given files exists")

    files = [
        file
        for path in existing
        for file in (path.entries() if path.is_folder() else [path])
    ]
    duplicates = [
        name
        for name, count in Counter(file.name for file in files).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(f"the files of a delivery need different names: {duplicates}")
    with ThreadPoolExecutor(_CONCURRENT_READS) as pool:
        return list(pool.map(CsvFile.inspect, files))


def create_file_names_df(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Create a DataFrame with a `file_name` column and one row per file."""
    names = pa.array([file.name for file in files], pa.string())
    return spark.createDataFrame(pa.table({"file_name": names}))


def find_unlisted_files(files: Sequence[CsvFile], names: DataFrame) -> list[CsvFile]:
    """Return the files not listed in the single-column DataFrame `names`."""
    matches = (
        names.toDF("file_name")
        .distinct()
        .intersect(create_file_names_df(names.sparkSession, files))
    )
    listed_names = {row.file_name for row in matches.take(len(files))}
    return [file for file in files if file.name not in listed_names]


def _read_header(part: HadoopPath) -> tuple[tuple[str, ...], str] | None:
    """Return the header fields and line terminator character, or None for an empty file."""
    read_size = _INITIAL_READ_BYTES
    while read_size <= MAX_HEADER_BYTES:
        prefix = part.read_start(read_size)
        text = prefix.decode("utf-8-sig", errors="replace")
        buffer = io.StringIO(text, newline="")
        if (fields := next(csv.reader(buffer), None)) is None:
            return None
        if buffer.tell() < len(text) or len(prefix) < read_size:
            return tuple(fields or [""]), (
                "\r" if text[buffer.tell() - 1] == "\r" else "\n"
            )
        read_size *= 4
    raise csv.Error("the header does not end")
