"""Incrementally load a folder of CSV files, tracking per-file results in a ledger."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from spendwatch.jobs import enrich, load
from spendwatch.operators.frames import union_all
from spendwatch.schema import AWARD_FIELDS, Table
from spendwatch.sources import award_csv, scratch
from spendwatch.sources.csv_files import (
    CsvFile,
    UnreadableFileError,
    create_file_names_df,
    find_files,
    find_unlisted_files,
)
from spendwatch.sources.store import Store

log = logging.getLogger(__name__)

FILES_PER_TRANSACTION = 1000

FILE_LEDGER = Table(
    "file_ledger",
    {
        "file_name": "string",
        "status": "string",
        "rows_read": "bigint",
        "rows_skipped": "bigint",
        "records_loaded": "bigint",
        "new_contracts": "bigint",
        "new_vendors": "bigint",
    },
)


def load_files(
    store: Store,
    folder: object,
    files_per_change: int = FILES_PER_TRANSACTION,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load each file in `folder` as its own batch, in name order, and return a per-file report.

    A file that is missing an award column or cannot be fully read is reported as `failed`. None of
    its rows are loaded, and other files are unaffected. A rerun skips loaded files and retries
    failed ones. Frequencies and z-scores are refreshed after the last file.

    Each transaction loads up to `files_per_change` files. This produces the same tables as loading
    one file at a time with far fewer Spark jobs. An interruption loses at most one transaction.
    """
    files = find_files(store.spark, [folder])
    unloaded_files = find_unlisted_files(
        files, store.read(FILE_LEDGER).select("file_name")
    )
    pending_files = [file for file in unloaded_files if _has_required_columns(file)]
    for start in range(0, len(pending_files), files_per_change):
        _load_readable_files(
            store, pending_files[start : start + files_per_change], date_formats
        )
    enrich.refresh(store)
    report = create_file_names_df(store.spark, files).join(
        store.read(FILE_LEDGER), "file_name", "left"
    )
    return report.fillna("failed", "status").fillna(0)


def _has_required_columns(file: CsvFile) -> bool:
    missing_columns = file.lacks(AWARD_FIELDS)
    if missing_columns:
        log.error(
            "Cannot load %s: it lacks %s",
            file.name,
            missing_columns if file.header else "a header",
        )
    return not missing_columns


def _load_readable_files(
    store: Store, files: Sequence[CsvFile], date_formats: Sequence[str]
) -> None:
    """Load `files` in order, recursively bisecting on read errors to isolate unreadable files."""
    try:
        _load_file_batch(store, files, date_formats)
    except UnreadableFileError as error:
        if len(files) == 1:
            log.error("Cannot load %s: %s", files[0].name, error)
        else:
            _load_readable_files(store, files[: len(files) // 2], date_formats)
            _load_readable_files(store, files[len(files) // 2 :], date_formats)


@scratch.temporary_stages()
def _load_file_batch(
    store: Store, files: Sequence[CsvFile], date_formats: Sequence[str]
) -> None:
    actions = award_csv.read_actions(store.spark, files)
    with store.change() as change:
        batch = f"files-from-{files[0].name}"
        added = load.prepare_inserts(
            change, actions, batch, per_file=True, date_formats=date_formats
        )
        load.append_rows(change, added)
        dfs_by_metric = {
            "rows_read": actions,
            "records_loaded": added.actions,
            "new_contracts": added.contracts,
            "new_vendors": added.vendors,
        }
        change.append(
            FILE_LEDGER,
            _build_ledger_rows(create_file_names_df(store.spark, files), dfs_by_metric),
        )


def _build_ledger_rows(
    file_names_df: DataFrame, dfs_by_metric: dict[str, DataFrame]
) -> DataFrame:
    indicator_dfs = (
        df.selectExpr("source_file AS file_name", f"1 AS {metric}")
        for metric, df in dfs_by_metric.items()
    )
    counts = (
        union_all([file_names_df, *indicator_dfs])
        .groupBy("file_name")
        .agg(*(count(metric).alias(metric) for metric in dfs_by_metric))
        .selectExpr(
            "*", "'loaded' AS status", "rows_read - records_loaded AS rows_skipped"
        )
    )
    return FILE_LEDGER.conform(counts)
