"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spendwatch.sources.files import HadoopPath

_staged_paths: ContextVar[list[HadoopPath] | None] = ContextVar("staged", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """The session's own folder under `spark.checkpoint.dir`.

    Only a local session may do without the setting; it gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` for multiple passes over the same columns."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, bulky: bool = False) -> DataFrame:
    """Materialize `frame` as Parquet and read it back.

    Slower to write than a checkpoint, but enables column pruning and gives the optimizer accurate
    size statistics. Set `bulky` to use stronger compression for large rows, such as raw text.
    """
    path = new_scratch_path(frame.sparkSession, "stage")
    if (cleanup_paths := _staged_paths.get()) is not None:
        cleanup_paths.append(HadoopPath(frame.sparkSession, path))
    return _materialize_as_parquet(frame, path, "zstd" if bulky else None)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete the directories that `stage` created in the block or decorated function.

    DataFrames that depend on those directories must not be used afterwards.
    """
    cleanup_paths: list[HadoopPath] = []
    token = _staged_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in cleanup_paths:
            path.remove()


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage `frame` and delete its files on exit. Other data staged in the block is unaffected."""
    path = HadoopPath(frame.sparkSession, new_scratch_path(frame.sparkSession, "stage"))
    try:
        yield _materialize_as_parquet(frame, str(path))
    finally:
        path.remove()


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="spendwatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _materialize_as_parquet(
    frame: DataFrame, path: str, codec: str | None = None
) -> DataFrame:
    frame.write.parquet(path, compression=codec)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
