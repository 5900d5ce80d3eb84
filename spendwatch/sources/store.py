"""A directory of Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, and overwriting a directory loses data if the job fails midway.
Jobs therefore only write new directories, then commit by adding one small manifest that lists the
current directories ("parts") of every table::

    store/vendor_dim/000002-5c1e.../part-*.parquet
    store/_manifests/000000000002.json

Uncommitted writes are invisible to readers. A table that is not in the manifest is read from
``store/<name>.parquet``, so a plain directory of Parquet files is also a valid store. Concurrent
writers are not supported.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import accumulate
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from spendwatch.schema import Table, to_ddl
from spendwatch.sources.files import HadoopPath, escape_glob

_MANIFESTS = "_manifests"
_CONCURRENT_WRITES = 6
MAX_PARTS = 12

# Maps session -> subscription key -> (store folder, callback to run after each commit).
_subscribers: WeakKeyDictionary[SparkSession, dict[str, tuple[str, Callable]]] = (
    WeakKeyDictionary()
)


class Snapshot:
    """A point-in-time view of a store's tables."""

    def __init__(
        self, spark: SparkSession, folder: HadoopPath, manifest: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._manifest = manifest

    @property
    def notes(self) -> dict[str, Any]:
        """Small JSON metadata values stored in the manifest, such as the batches already loaded."""
        return self._manifest["notes"]

    def parts(self, table: Table) -> dict[str, str]:
        """Map each part name of `table` to its path. Empty if the table does not exist."""
        entry = self._manifest["tables"].get(table.name)
        if entry is None:
            plain_path = f"{self._manifest['base'] or self.folder}/{table.name}.parquet"
            return (
                {"plain": plain_path}
                if HadoopPath(self.spark, plain_path).exists()
                else {}
            )
        return {
            name: path if ":/" in path else f"{self.folder}/{path}"
            for name, path in entry["parts"].items()
        }

    def written_tables(self) -> list[Table]:
        """Return the tables registered in the manifest."""
        return [Table(name) for name in self._manifest["tables"]]

    def read(self, table: Table, parts: Iterable[str] | None = None) -> DataFrame:
        """Read `table`, or only the given `parts`. A declared but unwritten table is empty."""
        columns = self._columns(table)
        if not columns:
            raise FileNotFoundError(f"{self.folder} has no table {table.name}")
        part_paths = self.parts(table)
        paths = [
            escape_glob(part_paths[name])
            for name in (part_paths if parts is None else parts)
        ]
        if paths:
            return self.spark.read.schema(to_ddl(columns)).parquet(*paths)
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
        )
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)

    def columns_on_disk(self, table: Table) -> list[str]:
        """Return the physical columns of the oldest part. `read` fills missing ones with nulls."""
        oldest_path = next(iter(self.parts(table).values()), None)
        return (
            self.spark.read.parquet(escape_glob(oldest_path)).columns
            if oldest_path
            else []
        )

    def follow(self, key: str, callback: Callable[[Snapshot], object]) -> None:
        """Register `callback` to run after every commit this session makes to the store.

        Registering the same `key` again, on any store, replaces this subscription.
        """
        _subscribers.setdefault(self.spark, {})[key] = (str(self.folder), callback)

    def _columns(self, table: Table) -> dict[str, str]:
        written_columns = (
            self._manifest["tables"].get(table.name, {}).get("columns", {})
        )
        return {**table.columns, **table.lineage, **written_columns}


class Transaction(Snapshot):
    """A set of writes committed atomically. They run concurrently and are visible to `read`."""

    def __init__(self, store: Store, pool: ThreadPoolExecutor) -> None:
        super().__init__(store.spark, store.folder, copy.deepcopy(store._manifest))
        self._manifest["version"] += 1
        self._pool = pool
        self._writes: list[tuple[Table, Future]] = []

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite `table` with `df`."""
        self._manifest["tables"][table.name] = {"columns": {}, "parts": {}}
        self.append(table, df)

    def append(self, table: Table, df: DataFrame, part: str | None = None) -> None:
        """Append `df` to `table`. A named `part` overwrites any existing part with that name.

        Undeclared columns are kept only if every part has them, so appending rows without the
        derived columns drops those columns from the schema until they are refreshed.
        """
        path = self._new_path(table)
        self._list(
            table, df, {**self.parts(table), part or path.rsplit("/", 1)[1]: path}
        )
        write_parquet = inheritable_thread_target(df.sparkSession)(df.write.parquet)
        self._writes.append((table, self._pool.submit(write_parquet, path)))

    def regroup(
        self, table: Table, parts: Iterable[str], df: DataFrame, part_col: Column
    ) -> None:
        """Replace `parts` with `df`, partitioned by `part_col` (values must be alphanumeric)."""
        path, replaced = self._new_path(table), set(parts)
        df.withColumn("part", part_col).write.partitionBy("part").parquet(path)
        written = {
            p.name.removeprefix("part="): p
            for p in HadoopPath(self.spark, path).entries()
        }
        retained = {
            part: p for part, p in self.parts(table).items() if part not in replaced
        }
        if conflicts := retained.keys() & written.keys():
            raise ValueError(f"{table.name} already has the parts {sorted(conflicts)}")
        self._list(table, df, retained | {part: str(p) for part, p in written.items()})

    def compact(self, table: Table) -> None:
        """Merge the smallest parts of `table` once it has more than `MAX_PARTS`.

        The merge extends to the largest part that is no bigger than all smaller parts combined,
        so each row is rewritten a logarithmic number of times as the table grows.
        """
        parts = self.parts(table)
        if len(parts) <= MAX_PARTS:
            return
        self._await(table)
        sizes, names = zip(
            *sorted((HadoopPath(self.spark, p).size(), n) for n, p in parts.items())
        )
        running_totals = accumulate(sizes)
        merge_counts = (
            n
            for n, (size, total) in enumerate(zip(sizes[1:], running_totals), 2)
            if size <= total
        )
        to_merge = names[: max(merge_counts, default=2)]
        df = self.read(table, to_merge)
        self._list(
            table,
            df,
            {name: path for name, path in parts.items() if name not in to_merge},
        )
        self.append(table, df)

    def read(self, table: Table, parts: Iterable[str] | None = None) -> DataFrame:
        self._await(table)
        return super().read(table, parts)

    def _await(self, table: Table) -> None:
        for target_table, future in self._writes:
            if target_table == table:
                future.result()

    def _new_path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}/{self._manifest['version']:06d}-{uuid.uuid4().hex}"

    def _list(self, table: Table, df: DataFrame, parts: dict[str, str]) -> None:
        columns = dict(df.dtypes)
        if self.parts(table):
            columns = {
                name: dtype
                for name, dtype in self._columns(table).items()
                if name in columns
            }
        self._manifest["tables"][table.name] = {
            "columns": columns,
            "parts": {
                name: path.removeprefix(f"{self.folder}/")
                for name, path in parts.items()
            },
        }

    def _publish(self) -> dict[str, Any]:
        for _, future in self._writes:
            future.result()
        temp_path = self.folder / f"{_MANIFESTS}/{uuid.uuid4().hex}.draft"
        temp_path.write_text(json.dumps(self._manifest, indent=1))
        temp_path.rename(
            self.folder / f"{_MANIFESTS}/{self._manifest['version']:012d}.json"
        )
        return self._manifest


class Store(Snapshot):
    """The latest snapshot of the tables in `folder`, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: object) -> None:
        location = HadoopPath(spark, folder)
        manifest_path = location.last_match(f"{_MANIFESTS}/*.json")
        empty_manifest = {"version": 0, "base": None, "tables": {}, "notes": {}}
        super().__init__(
            spark,
            location,
            json.loads(manifest_path.read_text()) if manifest_path else empty_manifest,
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: object) -> Store:
        """Open an existing store. Raise if it is missing, so a mistyped path is not read as empty."""
        store = cls(spark, folder)
        if not store.folder.exists():
            raise FileNotFoundError(f"no store at {store.folder}")
        return store

    def branch(self, folder: object) -> Store:
        """Create a branch in `folder` as a zero-copy clone of this store.

        Writes to the branch do not affect this store. An existing branch is reopened.
        """
        branch = Store(self.spark, folder)
        if branch._manifest["version"] == 0:
            branch._manifest = copy.deepcopy(self._manifest)
            branch._manifest["base"] = self._manifest["base"] or str(self.folder)
            for table in self.written_tables():
                branch._manifest["tables"][table.name]["parts"] = self.parts(table)
        return branch

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an error."""
        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            txn = Transaction(self, pool)
            yield txn
            self._manifest = txn._publish()
        for folder, callback in list(_subscribers.get(self.spark, {}).values()):
            if folder == str(self.folder):
                callback(self)
