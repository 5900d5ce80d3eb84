"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spendwatch.operators import components, joins
from spendwatch.schema import AWARD_FIELDS, Table

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(10,6)": pa.decimal128(10, 6),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(5,3)": pa.decimal128(5, 3),
}


def get_test_data_dir(scale: str) -> str:
    """Return the directory of shared test tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_arrow_table(columns: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts, using null for missing columns and casting decimals."""
    rows = list(rows)

    def build_column(name: str, dtype: pa.DataType) -> pa.Array:
        values = [row.get(name) for row in rows]
        if pa.types.is_decimal(dtype):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, dtype)

    return pa.table(
        {
            name: build_column(name, _ARROW_TYPES[dtype])
            for name, dtype in columns.items()
        }
    )


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the schema of `table`, including its lineage columns."""
    return spark.createDataFrame(
        create_arrow_table({**table.columns, **table.lineage}, rows)
    )


def create_df_from_tuples(
    spark: SparkSession, rows: Iterable[Sequence], **columns: str
) -> DataFrame:
    """Create a DataFrame from tuples, with column names and types as keyword arguments."""
    return spark.createDataFrame(
        create_arrow_table(columns, (dict(zip(columns, row)) for row in rows))
    )


def write_table(
    output_dir: Path, table: Table, rows: Iterable[Mapping], name: str = ""
) -> Path:
    """Write rows as one Parquet file in `output_dir`."""
    output_dir.mkdir(parents=True, exist_ok=True)
    path = output_dir / f"{name or table.name}.parquet"
    pq.write_table(create_arrow_table(table.columns, rows), path)
    return path


def make_award_action(
    row_seq: int, key: str | None, amount: str | None = "100", **overrides: object
) -> dict:
    """Build a raw award action with valid defaults and optional field overrides."""
    return {
        "row_seq": row_seq,
        "source_file": "a.csv",
        "contract_award_unique_key": key,
        "recipient_name": "Acme LLC",
        "total_dollars_obligated": amount,
        "naics_code": "541330",
        **overrides,
    }


def write_csv(
    path: Path, rows: Iterable[Mapping], header: Sequence[str] = AWARD_FIELDS
) -> Path:
    """Write raw actions as a CSV file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, header, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return path


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of `result` as sorted tuples."""
    selected_df = result.select(*columns) if columns else result
    return sorted(
        (tuple(row.values()) for row in selected_df.toArrow().to_pylist()),
        key=_sort_key,
    )


def run_sql(data_dir: object, sql: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet file in `data_dir` registered as a view named after it."""
    with duckdb.connect() as connection:
        for path in Path(str(data_dir)).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that two tables have the same rows, with a tolerance for floating-point values."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    names = [field.name for field in fields_floats_last]
    actual_rows, expected_rows = (
        list(zip(*(t[name].to_pylist() for name in names))) for t in (actual, expected)
    )
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            n: (a, b)
            for n, a, b in zip(names, actual_row, expected_row)
            if not _values_match(a, b)
        }
        assert not mismatches, f"{mismatches} in {dict(zip(names, actual_row))}"


def physical_plan(result: DataFrame) -> str:
    """Return the physical plan of `result` as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


@dataclass
class ExecutionStats:
    """Final plans of the executed queries and their total shuffle records written."""

    plans: list[str] = field(default_factory=list)
    shuffled_rows: int = 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[ExecutionStats]:
    """Capture execution stats for queries run in the block. The stats are populated on exit."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).head().executionId()
            if count
            else -1
        )

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    stats = ExecutionStats()
    first_execution_id = get_last_execution_id() + 1
    yield stats
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        nodes, metrics = to_list(
            status_store.planGraph(execution_id).allNodes()
        ), status_store.executionMetrics(execution_id)
        stats.plans.append("\n".join(node.desc() for node in nodes))
        metric_values = dict(
            re.findall(r"(\d+) -> ([\d,]+);", metrics.mkString("", ";", ";"))
        )
        for node in (node for node in nodes if node.name() == "Exchange"):
            shuffle_metric = next(
                m
                for m in to_list(node.metrics())
                if m.name() == "shuffle records written"
            )
            stats.shuffled_rows += int(
                metric_values.get(str(shuffle_metric.accumulatorId()), "0").replace(
                    ",", ""
                )
            )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small tables: disable auto-broadcast and salt hot keys.

    Also set a session time zone with daylight saving time, which must not affect results.
    """
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with (
        settings(spark, conf_overrides),
        mock.patch.object(joins, "SAMPLE_FRACTION", 0.5),
        mock.patch.object(components, "LAST_EDGES", 3),
    ):
        yield


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)
