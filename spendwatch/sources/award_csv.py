"""Read award CSV files with different headers into a single DataFrame of string columns.

Columns are resolved by exact name against each file's header, using the first occurrence of a
duplicate name. Missing-value markers, missing columns and missing trailing fields become null.
Empty records and extra fields are ignored. Values are not trimmed or cast.

All files, regardless of size, are split into records by `csv_records`.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
)

from spendwatch.functions.parsing import field
from spendwatch.operators.joins import lookup
from spendwatch.operators.ranking import with_row_number
from spendwatch.schema import AWARD_ACTIONS, AWARD_FIELDS, REQUIRED_AWARD_FIELDS
from spendwatch.sources import scratch
from spendwatch.sources.csv_files import CsvFile, UnreadableFileError, find_files
from spendwatch.sources.csv_records import (
    LINE_NUMBERS_PER_FILE,
    OPENED_FIELD,
    read_records,
)

log = logging.getLogger(__name__)

_BOUND = (*AWARD_FIELDS, "row_seq")
_IS_DATA = "line_no > header_line AND line_text <> ''"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_COMMA_AND_FIELD = rf',((?:{OPENED_FIELD}"?+)?+[^,]*+)'
_UNQUOTED = """IF(startswith({0}, '"'), replace(substr({0}, 2, length({0}) - 2), '""', '"'), {0})"""


def read_award_files(spark: SparkSession, paths: Iterable[object]) -> DataFrame:
    """Read award fields from files or directories, with `file_name` and a per-file `row_no`.

    Row numbers start at 1.
    """
    actions = read_actions(spark, find_files(spark, paths))
    numbered = with_row_number(
        actions, ["row_seq"], within="source_file", name="row_no"
    )
    return numbered.selectExpr("source_file AS file_name", "row_no", *AWARD_FIELDS)


def read_actions(
    spark: SparkSession, files: Sequence[CsvFile], numbered: bool = False
) -> DataFrame:
    """Read `files` as raw award actions, staging the records so they are parsed only once.

    Args:
        numbered: Whether the files define the action order in a unique `row_seq` column, as
            required for unsorted exports. If false, `row_seq` is derived from file and line order.

    Raises:
        UnreadableFileError: A file cannot be read completely.
    """
    files = [file for file in files if file.size]
    for file in files:
        if not file.header:
            raise UnreadableFileError(f"cannot read {file.location}")
        if missing_columns := file.lacks(AWARD_FIELDS):
            log.warning("%s lacks the columns %s", file.name, missing_columns)
    if not files:
        return AWARD_ACTIONS.conform(spark.range(0))
    return _to_award_actions(
        _parse_award_fields(read_records(spark, files), files), files, numbered
    )


def check_files(records: DataFrame) -> DataFrame:
    """Report each file's header metadata, empty/short/long record counts and load eligibility.

    `records` must have the schema returned by `csv_records.read_records`.
    """
    field_count = when(expr(_IS_DATA), size(_split_fields("line_text")))
    return (
        _with_header_metadata(records)
        .withColumn("width", field_count)
        .groupBy("file_name", "header_fields", "absent_columns")
        .agg(
            expr("count(width) AS data_rows"),
            expr("count_if(line_no > header_line AND line_text = '') AS empty_rows"),
            expr("count_if(width < header_fields) AS short_rows"),
            expr("count_if(width > header_fields) AS long_rows"),
        )
        .selectExpr(
            "*",
            "size(absent_columns) = 0 AS fit_for_full_load",
            f"NOT arrays_overlap(absent_columns, array{REQUIRED_AWARD_FIELDS})"
            " AS fit_for_sample_load",
        )
    )


def _parse_award_fields(records: DataFrame, files: Sequence[CsvFile]) -> DataFrame:
    """Parse data records into `file_name`, `line_no`, the award fields and `row_seq`."""
    field_exprs = (
        f"get(fields, positions[{i}]) AS {name}" for i, name in enumerate(_BOUND)
    )
    positions = [
        [f.header.index(c) if c in f.header else -1 for c in _BOUND] for f in files
    ]
    headers = pa.table(
        {
            "file_name": [file.name for file in files],
            "header_line": [
                index * LINE_NUMBERS_PER_FILE for index in range(len(files))
            ],
            "positions": pa.array(positions, pa.list_(pa.int32())),
        }
    )
    headers = records.sparkSession.createDataFrame(headers)
    return (
        lookup(records, headers, "file_name", row_id="line_no")
        .filter(_IS_DATA)
        .withColumn("fields", _split_fields("line_text"))
        .selectExpr("file_name", "line_no", *field_exprs)
        .selectExpr(
            "file_name", "line_no", *(f"{_UNQUOTED.format(c)} AS {c}" for c in _BOUND)
        )
    )


def _to_award_actions(
    rows: DataFrame, files: Sequence[CsvFile], numbered: bool
) -> DataFrame:
    rows = scratch.stage(
        rows.withColumns({name: field(name) for name in AWARD_FIELDS}), bulky=True
    )
    if numbered:
        seq_expr = "nvl(bigint(row_seq), raise_error(file_name || ' has a record without row_seq'))"
    else:
        rows = lookup(
            rows, _compute_line_offsets(rows, files), "file_name", row_id="line_no"
        )
        seq_expr = "line_no + shift"
    return rows.selectExpr(
        f"{seq_expr} AS row_seq", "file_name AS source_file", *AWARD_FIELDS
    )


def _compute_line_offsets(rows: DataFrame, files: Sequence[CsvFile]) -> DataFrame:
    """Compute the offset that makes each file's line numbers continue from the previous file."""
    bounds = (
        rows.groupBy("file_name")
        .agg(F.min("line_no"), F.max("line_no"))
        .take(len(files))
    )
    file_order = {file.name: index for index, file in enumerate(files)}
    offsets, last_seq = {}, 0
    for name, min_line, max_line in sorted(
        bounds, key=lambda row: file_order[row.file_name]
    ):
        offsets[name] = last_seq + 1 - min_line
        last_seq = max_line + offsets[name]
    names = pa.array([*offsets], pa.string())
    values = pa.array([*offsets.values()], pa.int64())
    return rows.sparkSession.createDataFrame(
        pa.table({"file_name": names, "shift": values})
    )


def _with_header_metadata(records: DataFrame) -> DataFrame:
    """Add the line number, field count and missing columns of each file's header to `records`."""
    header = regexp_replace(min_by("line_text", "line_no"), f"^{_BYTE_ORDER_MARK}", "")
    headers = scratch.checkpoint(
        records.groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_line"), _split_fields(header).alias("quoted")
        )
        .withColumn(
            "names", expr(f"transform(quoted, name -> {_UNQUOTED.format('name')})")
        )
        .selectExpr(
            "file_name",
            "header_line",
            "size(names) AS header_fields",
            f"sort_array(array_except(array{AWARD_FIELDS}, names)) AS absent_columns",
        )
    )
    return lookup(records, headers, "file_name", row_id="line_no", measure=True)


def _split_fields(record: Column | str) -> Column:
    """Split a CSV record into an array of fields, preserving quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(_COMMA_AND_FIELD), 1)
