"""Splittable multiline CSV reader that returns one row per complete record.

Quoted fields may contain line breaks, and Spark's CSV reader uses one task per file for such input.
This module reads the files as plain text instead, which is splittable. It computes each input
split's quote state transition to determine which splits start inside a quoted field. Continuation
lines are reassigned to the split where their record starts, so each split can be reassembled
independently. Quote states are resolved without the line text, which is shuffled only for
multiline records.

Records may span any number of lines and use any mix of CRLF, LF and CR line endings.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    element_at,
    explode,
    expr,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    rtrim,
    when,
)
from pyspark.sql.window import WindowSpec

from spendwatch.operators.frames import union_all
from spendwatch.operators.joins import lookup
from spendwatch.operators.sieve import split_by_bloom_filter
from spendwatch.schema import AWARD_CSV_RECORDS
from spendwatch.sources import scratch
from spendwatch.sources.csv_files import CsvFile, UnreadableFileError
from spendwatch.sources.files import escape_glob

LINE_NUMBERS_PER_FILE = 1 << 40

# Only a leading quote opens a quoted field. Inside one, a doubled quote is an escaped literal.
OPENED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_INSIDE = rf'^(?:(?:{OPENED_FIELD}"|(?!"))[^,]*+,)*+{OPENED_FIELD}\z'
_LINE = r"[^\r\n]*+(?:\r\n?|\n)"


def read_records(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Read `files` into a DataFrame with one row per CSV record, including headers.

    Returns `file_name`, `line_no` (starting at n * LINE_NUMBERS_PER_FILE for file n) and
    `line_text` (the record without its trailing line terminator).

    Raises:
        UnreadableFileError: A file cannot be read completely or has an unterminated quoted field.
    """
    if not files:
        return AWARD_CSV_RECORDS.conform(spark.range(0))
    lines = _stage_lines(spark, files)
    splits = scratch.checkpoint(_compute_split_offsets(_summarize_splits(lines), files))
    if malformed_files := [
        row.file_name for row in splits.filter("unclosed").take(len(files))
    ]:
        raise UnreadableFileError(
            f"cannot read {sorted(malformed_files)}: a quote is never closed"
        )
    with_offsets = lookup(
        lines, splits, "split", row_id="line", measure=True, frequency="lines"
    )
    numbered = with_offsets.selectExpr(
        "IF(line < own_from, earlier_owner, first_line + shift) AS owner",
        "file_name",
        "line + shift AS line_no",
        "text",
        "opens",
        "stays",
        "is_plain",
    )
    maybe_multiline, single_line = split_by_bloom_filter(
        numbered, _find_partial_lines(numbered.filter("NOT is_plain")), "line_no"
    )
    single_line = single_line.select("file_name", "line_no", "text")
    line_text = rtrim("text", lit("\r\n")).alias("line_text")
    return single_line.union(_join_lines(maybe_multiline)).select(
        "file_name", "line_no", line_text
    )


def _stage_lines(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    paths_by_options = defaultdict(list)
    for file in files:
        paths_by_options[file.in_parts, file.split_at].append(
            escape_glob(str(file.location))
        )
    try:
        lines = union_all(
            _read_lines(spark, paths, *opts) for opts, paths in paths_by_options.items()
        )
        return scratch.stage(lines, bulky=True)
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        reason = (
            str(error)
            .partition("FAILED_READ_FILE")[2]
            .partition("] ")[2]
            .splitlines()[0]
        )
        raise UnreadableFileError(f"cannot read a file to its end. {reason}") from error


def _read_lines(
    spark: SparkSession, paths: list[str], in_parts: bool, split_at: str
) -> DataFrame:
    """Read lines with their terminators, tagged with a `split` ID (part file and byte offset).

    `opens` is true if the line ends inside quotes when it starts outside them.
    `stays` is true if the line ends inside quotes when it starts inside them.
    """
    terminated = concat("value", lit(split_at))
    text = col("text")
    has_other_newline = col("value").contains("\r\n".replace(split_at, ""))
    lines = when(has_other_newline, regexp_extract_all(terminated, lit(_LINE), 0))
    path_expr = f"substring_index(_metadata.file_path, '/', {-2 if in_parts else -1})"
    return (
        spark.read.text(paths, lineSep=split_at)
        .select(
            expr(f"concat({path_expr}, '/', _metadata.file_block_start) AS split"),
            explode(lines.otherwise(array(terminated))).alias("text"),
        )
        .select(
            "*",
            monotonically_increasing_id().alias("line"),
            (text.contains('"') & text.rlike(_ENDS_INSIDE)).alias("opens"),
            (~text.contains('"') | concat(lit('"'), text).rlike(_ENDS_INSIDE)).alias(
                "stays"
            ),
        )
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Compute `opens` and `stays` per split. Each line keeps, toggles or resets the quote state."""
    is_toggled = "(size(filter(flips, at -> at > nvl(reset.line, -1))) % 2 = 1)"
    return (
        lines.groupBy("split")
        .agg(
            expr("min(line) AS first_line"),
            expr("count(*) AS lines"),
            expr("bool_or(opens) AS any_opens"),
            expr("min(IF(stays, NULL, line)) AS first_close"),
            expr("max(IF(opens = stays, struct(line, opens), NULL)) AS reset"),
            expr("collect_list(IF(opens AND NOT stays, line, NULL)) AS flips"),
        )
        .selectExpr(
            "* EXCEPT (reset, flips)",
            f"nvl(reset.opens, false) <> {is_toggled} AS opens",
            f"nvl(reset.opens, true) <> {is_toggled} AS stays",
            "split(url_decode(replace(split, '+', '%2B')), '/') AS path",
        )
        .withColumn("file_name", col("path")[0])
    )


def _compute_split_offsets(splits: DataFrame, files: Sequence[CsvFile]) -> DataFrame:
    """Compute each split's line number offset and which of its lines belong to an earlier split."""
    file_ids = pa.table(
        {"file_name": [file.name for file in files], "file_no": range(len(files))}
    )
    file_ids = splits.sparkSession.createDataFrame(file_ids)
    part_name = element_at("path", -2)
    byte_offset = element_at("path", -1).cast("bigint")
    file_window = Window.partitionBy("file_name").orderBy(part_name, byte_offset)
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    file_start = col("file_no") * LINE_NUMBERS_PER_FILE
    lines_before = F.sum("lines").over(file_window) - col("lines")
    first_owned_line = expr(
        "IF(inside, nvl(first_close + 1, first_line + lines), first_line)"
    )
    owner_id = expr("IF(own_from < first_line + lines, first_line + shift, NULL)")
    is_last_split = lead("split").over(file_window).isNull()
    return (
        _with_quote_state(splits.join(file_ids, "file_name"), file_window)
        .withColumn("shift", file_start + lines_before - col("first_line"))
        .withColumn("own_from", first_owned_line)
        .select(
            *("split", "file_name", "first_line", "lines", "shift", "own_from"),
            expr("NOT (inside OR any_opens) AS is_plain"),
            F.max(owner_id).over(preceding_window).alias("earlier_owner"),
            (is_last_split & expr("IF(inside, stays, opens)")).alias("unclosed"),
        )
    )


def _with_quote_state(df: DataFrame, order: WindowSpec) -> DataFrame:
    """Add an `inside` column indicating whether each line or split starts inside quotes.

    The first row in each partition of the `order` window starts outside quotes.
    """
    preceding_window = order.rowsBetween(Window.unboundedPreceding, -1)
    last_reset = last(
        expr("IF(opens = stays, int(opens) + flips, NULL)"), ignorenulls=True
    )
    return (
        df.withColumn(
            "flips", expr("count_if(opens AND NOT stays)").over(preceding_window)
        )
        .withColumn("reset", last_reset.over(preceding_window))
        .withColumn("inside", expr("(flips + nvl(reset, 0)) % 2 = 1"))
    )


def _find_partial_lines(placed: DataFrame) -> DataFrame:
    """Return the `line_no` of each line that is part of a multiline record."""
    quote_states = _with_quote_state(
        placed, Window.partitionBy("owner").orderBy("line_no")
    )
    return scratch.stage(quote_states.filter("inside OR opens").select("line_no"))


def _join_lines(placed: DataFrame) -> DataFrame:
    """Concatenate lines into complete records.

    Each `owner` partition starts outside quotes and ends on a record boundary.
    """
    owner_window = Window.partitionBy("owner").orderBy("line_no")
    running_window = owner_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        _with_quote_state(placed, owner_window)
        .withColumn(
            "start", F.max(expr("IF(inside, NULL, line_no)")).over(running_window)
        )
        .groupBy("owner", "file_name", "start")
        .agg(
            expr(
                "array_join(sort_array(collect_list((line_no, text))).text, '') AS text"
            )
        )
        .select("file_name", "start", "text")
    )
