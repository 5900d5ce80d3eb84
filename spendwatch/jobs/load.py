"""Load a delivery of award actions into a store as one named batch.

Every entry point parses ISO dates, plus any `parsing.DATE_FORMATS` named in `date_formats`.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from spendwatch import rules
from spendwatch.jobs.enrich import inject_anomalies
from spendwatch.jobs.ids import ROW_ID_SEQUENCE, reserve_id_offset_and_count
from spendwatch.operators import cleaning, injection, inserts
from spendwatch.operators.frames import union_all
from spendwatch.operators.joins import is_broadcastable, prefilter_by_batch_keys
from spendwatch.operators.quality import compute_table_counts
from spendwatch.operators.star import StarInserts, StarSchema
from spendwatch.schema import (
    AWARD_FIELDS,
    CATEGORY,
    CONTRACTS,
    RECORDS,
    REQUIRED_AWARD_FIELDS,
    VENDORS,
    ZSCORE,
    Table,
)
from spendwatch.sources import award_csv, scratch
from spendwatch.sources.csv_files import CsvFile, find_files
from spendwatch.sources.files import HadoopPath
from spendwatch.sources.store import Transaction, Store

log = logging.getLogger(__name__)

SAMPLE_ROWS = 50_000

REJECTED_ACTIONS = Table("rejected_actions")


@scratch.temporary_stages()
def load_full(
    store: Store,
    paths: Iterable[object],
    batch: str | None = None,
    numbered: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Run `load_delivery` on CSV files or folders in the given order, skipping missing files.

    Args:
        batch: The name that identifies this load in the store. Defaults to a hash of the files'
            full paths, sizes and modification times. A completed batch is not read again.
        numbered: Order the actions by the `row_seq` column already present in the files.
    """
    files = find_files(store.spark, paths)
    batch = batch or _build_batch_name(files)
    if _is_loaded(store, batch):
        return _inject_and_report(store, batch, injection.FULL, skipped=True)
    actions = award_csv.read_actions(store.spark, files, numbered)
    return load_delivery(store, actions, batch, date_formats=date_formats)


@scratch.temporary_stages()
def load_sample_file(
    store: Store,
    path: object,
    rows: int = SAMPLE_ROWS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Run `load_sample` on a CSV file or a folder of part files. Optional columns may be missing."""
    location = HadoopPath(store.spark, path)
    if not location.exists():
        raise FileNotFoundError(f"no such file: {location}")
    file = CsvFile.inspect(location)
    if missing_columns := file.lacks(REQUIRED_AWARD_FIELDS):
        raise ValueError(f"{file.name} lacks the required columns {missing_columns}")
    if missing_columns := file.lacks(AWARD_FIELDS):
        log.warning("%s lacks the optional columns %s", file.name, missing_columns)

    actions = award_csv.read_actions(store.spark, [file])
    if "recipient_name_raw" in missing_columns:
        actions = actions.withColumn("recipient_name_raw", cleaning.vendor_name())
    return load_sample(
        store, actions, rows, f"{_build_batch_name([file])}-first-{rows}", date_formats
    )


def load_sample(
    store: Store,
    actions: DataFrame,
    rows: int = SAMPLE_ROWS,
    batch: str = "sample",
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Run `load_delivery` on the first `rows` rows of the first file, injecting fewer anomalies."""
    sample_df = cleaning.limit_actions(actions, rows)
    return load_delivery(
        store, sample_df, batch, rules.SAMPLE_SOURCE, injection.SAMPLE, date_formats
    )


def load_delivery(
    store: Store,
    actions: DataFrame,
    batch: str,
    source: str = rules.FEED_SOURCE,
    profile: injection.InjectionProfile = injection.FULL,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Merge raw actions into the store, then inject labelled anomalies.

    Each step is skipped if it has already completed for this `batch`. Returns one row with the
    `status`, the number of actions this run read, loaded and skipped, and the table counts read
    back from the store. The status is `loaded`, or `already_loaded` with zero actions read.
    """
    already_loaded = _is_loaded(store, batch)
    if not already_loaded:
        merge_delivery(store, actions, batch, source, date_formats)
    return _inject_and_report(store, batch, profile, already_loaded)


@scratch.temporary_stages()
def merge_delivery(
    store: Store,
    actions: DataFrame,
    batch: str,
    source: str = rules.FEED_SOURCE,
    date_formats: Sequence[str] = (),
) -> None:
    """Insert one record per award, plus any new vendors and contracts. Idempotent per `batch`.

    Frequencies and z-scores of existing and new rows are recomputed in the same transaction.
    """
    if _is_loaded(store, batch):
        return
    existing = StarSchema.read(store)
    with store.change() as change:
        id_offset, rows_read = reserve_id_offset_and_count(
            change, ROW_ID_SEQUENCE, actions, "row_seq"
        )
        matched_df = _match_actions_to_contracts(
            change, actions, rows_read, id_offset, False, date_formats
        )
        added = _build_inserts(
            change,
            matched_df,
            rows_read,
            id_offset,
            batch,
            source,
            inserts.DELIVERY_ORDER,
        )
        merged_star = replace(
            existing, vendors=union_all([existing.vendors, added.vendors])
        )
        change.append(CONTRACTS, added.contracts)
        change.replace(VENDORS, merged_star.vendors_with_frequency(added.vendor_counts))
        change.replace(RECORDS, existing.records_with_zscores(added))
        change.notes.setdefault("batches", {})[batch] = {"rows_read": rows_read}


def prepare_inserts(
    change: Transaction,
    actions: DataFrame,
    batch: str,
    source: str = rules.FEED_SOURCE,
    per_file: bool = False,
    date_formats: Sequence[str] = (),
) -> StarInserts:
    """Build each table's new rows from raw `actions` and reserve their IDs, without inserting them.

    With `per_file`, the result matches loading the files sequentially in name order: an award
    gets one record for each file it appears in.
    """
    id_offset, rows_read = reserve_id_offset_and_count(
        change, ROW_ID_SEQUENCE, actions, "row_seq"
    )
    matched_df = _match_actions_to_contracts(
        change, actions, rows_read, id_offset, per_file, date_formats
    )
    order = inserts.FILE_ORDER if per_file else inserts.DELIVERY_ORDER
    return _build_inserts(
        change, matched_df, rows_read, id_offset, batch, source, order
    )


def append_rows(change: Transaction, added: StarInserts) -> None:
    """Append the result of `prepare_inserts` without rewriting existing rows.

    Derived values are stale until the next refresh. Records keep their category so that the
    refresh can skip the join with contracts. If the table is already scored, the category is
    dropped: there, only the z-score distinguishes a null code from a missing contract.
    """
    has_zscores = ZSCORE in change.read(RECORDS).columns
    change.append(VENDORS, added.vendors)
    change.append(CONTRACTS, added.contracts)
    change.append(
        RECORDS, added.records.drop(CATEGORY) if has_zscores else added.records
    )


def insert_vendors(store: Store, actions: DataFrame, batch: str) -> None:
    """Insert only the new vendors from a delivery."""
    with store.change() as change:
        id_offset, rows_read = reserve_id_offset_and_count(
            change, ROW_ID_SEQUENCE, actions, "row_seq"
        )
        join_key = cleaning.vendor_name()
        existing_df = prefilter_by_batch_keys(
            change.read(VENDORS), "recipient_name", actions, join_key, rows_read
        )
        vendor_names = inserts.resolve_vendor_names(
            cleaning.clean_actions(actions), existing_df, id_offset
        )
        change.append(
            VENDORS, with_batch_id(VENDORS, inserts.new_vendors(vendor_names), batch)
        )


def insert_contracts(
    store: Store, actions: DataFrame, batch: str, date_formats: Sequence[str] = ()
) -> None:
    """Insert only the new contracts from a delivery."""
    with store.change() as change:
        id_offset, rows_read = reserve_id_offset_and_count(
            change, ROW_ID_SEQUENCE, actions, "row_seq"
        )
        matched_df = _match_actions_to_contracts(
            change, actions, rows_read, id_offset, False, date_formats
        )
        change.append(
            CONTRACTS,
            with_batch_id(CONTRACTS, inserts.new_contracts(matched_df), batch),
        )


def with_batch_id(table: Table, rows: DataFrame, batch: str) -> DataFrame:
    """Set `load_batch` to `batch` and conform `rows` to the schema of `table`."""
    return table.conform(rows.withColumn("load_batch", lit(batch)))


@scratch.temporary_stages()
def quarantine(actions: DataFrame, output: Store) -> DataFrame:
    """Write the actions that a load would reject, with all raw columns and the rejection reason."""
    with output.change() as change:
        change.replace(REJECTED_ACTIONS, cleaning.rejected_actions(actions))
    return output.read(REJECTED_ACTIONS)


def _is_loaded(store: Store, batch: str) -> bool:
    already_loaded = batch in store.notes.get("batches", {})
    if already_loaded:
        log.info("Batch %s is loaded already", batch)
    return already_loaded


def _inject_and_report(
    store: Store, batch: str, profile: injection.InjectionProfile, skipped: bool
) -> DataFrame:
    inject_anomalies(store, batch, profile)
    rows_read = lit(0 if skipped else store.notes["batches"][batch]["rows_read"]).cast(
        "bigint"
    )
    rows_loaded = count_if((col("load_batch") == batch) & lit(not skipped))
    batch_metrics = {
        "status": lit("already_loaded" if skipped else "loaded"),
        "rows_read": rows_read,
        "rows_loaded": rows_loaded,
        "rows_skipped": rows_read - rows_loaded,
    }
    counts = compute_table_counts(
        StarSchema.read(store),
        *(expr.alias(name) for name, expr in batch_metrics.items()),
    )
    report = scratch.checkpoint(
        counts.select(*batch_metrics, *counts.drop(*batch_metrics).columns)
    )
    log.info("Batch %s: %s", batch, report.first().asDict())
    return report


def _match_actions_to_contracts(
    change: Transaction,
    actions: DataFrame,
    rows: int,
    shift: int,
    per_file: bool,
    date_formats: Sequence[str],
) -> DataFrame:
    """Clean the actions and resolve each to an existing or newly assigned contract ID."""
    contracts = prefilter_by_batch_keys(
        change.read(CONTRACTS), "award_id", actions, cleaning.award_id(), rows
    )
    # If the existing contracts are too large to broadcast, the join shuffles every award anyway.
    minimise_shuffle = is_broadcastable(contracts) and not is_broadcastable(actions)
    dedup_scope = ["source_file"] if per_file else []
    cleaned_df = cleaning.clean_actions(
        actions, dedup_scope, date_formats, minimise_shuffle
    )
    return inserts.resolve_contract_ids(cleaned_df, contracts, shift, per_file)


def _build_inserts(
    change: Transaction,
    matched_df: DataFrame,
    rows: int,
    shift: int,
    batch: str,
    source: str,
    order: Sequence[str],
) -> StarInserts:
    matched_df = scratch.stage(matched_df, bulky=True)
    existing_df = prefilter_by_batch_keys(
        change.read(VENDORS), "recipient_name", matched_df, "recipient_name", rows
    )
    vendor_names = scratch.checkpoint(
        inserts.resolve_vendor_names(matched_df, existing_df, shift, order)
    )
    joined_df = inserts.join_vendor_ids(matched_df, vendor_names, counted=True)
    return StarInserts(
        records=with_batch_id(
            RECORDS, inserts.build_new_records(joined_df, shift, source), batch
        ),
        vendors=with_batch_id(VENDORS, inserts.new_vendors(vendor_names), batch),
        contracts=with_batch_id(CONTRACTS, inserts.new_contracts(matched_df), batch),
        actions=matched_df,
        vendor_counts=vendor_names.selectExpr("vendor_id", "actions AS count"),
    )


def _build_batch_name(files: Sequence[CsvFile]) -> str:
    listing = "\n".join(
        f"{file.location} {file.size} {file.modified}" for file in files
    )
    return f"files-{hashlib.sha256(listing.encode()).hexdigest()[:24]}"
