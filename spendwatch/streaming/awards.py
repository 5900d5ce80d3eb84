"""Streaming jobs that update the star schema and category statistics from award actions.

Actions take precedence by source file and row order, regardless of micro-batch boundaries or
arrival time. Each deduplicated row is stored with its position in that order, and is replaced if an
earlier action arrives late. This state lives in tables rather than a state store because it never
expires: a duplicate may arrive months later.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    var_pop,
)

from spendwatch.jobs import enrich, load
from spendwatch.operators import cleaning, inserts
from spendwatch.operators.inserts import FILE_ORDER
from spendwatch.operators.joins import prefilter_by_batch_keys
from spendwatch.operators.ranking import first_per_group
from spendwatch.schema import (
    AMOUNT,
    CATEGORY,
    CONTRACTS,
    MONEY,
    MONEY_TOTAL,
    RECORDS,
    VENDORS,
    Table,
)
from spendwatch.sources import scratch
from spendwatch.sources.store import Transaction, Snapshot, Store
from spendwatch.streaming.batches import run_available_now_to_store, filter_new_rows

STREAM_BATCH = "stream"
_RECORD_KEY = ("source_file", "contract_id")

COUNTED_AWARDS = Table(
    "counted_awards",
    {"award_id": "string", CATEGORY: "string", "amount": MONEY},
    lineage=RECORDS.lineage,
)

# `squares` is the sum of squared deviations from the mean (M2).
CATEGORY_MOMENTS = Table(
    "category_moments",
    {
        CATEGORY: "string",
        "awards": "bigint",
        "total_amount": MONEY_TOTAL,
        "min_amount": MONEY,
        "max_amount": MONEY,
        "squares": "double",
    },
)


def load_stream(
    actions: DataFrame, store: Store, date_formats: Sequence[str] = ()
) -> None:
    """Load each incoming file as a separate batch, then refresh the derived columns.

    In-order actions take an append-only path. Reloading a redelivered file is idempotent.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        pending = load.prepare_inserts(
            txn, batch_df, STREAM_BATCH, per_file=True, date_formats=date_formats
        )
        min_file, max_file = file_range = pending.actions.agg(
            F.min("source_file"), F.max("source_file")
        ).first()
        high_water_mark = txn.notes.get("last_streamed_file")
        if min_file is None or high_water_mark is None or min_file > high_water_mark:
            records = filter_new_rows(
                pending.records, txn, RECORDS, *_RECORD_KEY, bounds=file_range
            )
            load.append_rows(txn, replace(pending, records=records))
        else:
            cleaned_df = cleaning.clean_actions(batch_df, ["source_file"], date_formats)
            _merge_overlapping_files(
                txn, cleaned_df, scratch.stage(pending.records.drop(*RECORDS.derived))
            )
        if max_file is not None:
            txn.notes["last_streamed_file"] = max(max_file, high_water_mark or "")
        for table in (VENDORS, CONTRACTS, RECORDS):
            txn.compact(table)

    run_available_now_to_store(actions, store, "load", process_batch)
    enrich.refresh(store)


def track_categories(actions: DataFrame, store: Store) -> None:
    """Maintain amount statistics per category, using only the first valid action of each award."""
    parsed_df = cleaning.parse_actions(cleaning.valid_actions(actions))
    projected_df = parsed_df.selectExpr(
        "award_id", *FILE_ORDER, CATEGORY, f"{AMOUNT} AS amount"
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        first_actions = first_per_group(batch_df, ["award_id"], *FILE_ORDER)
        upserted_df, has_updates = _upsert_earliest(
            txn, COUNTED_AWARDS, first_actions, "award_id"
        )
        if has_updates:
            # Min and max cannot be retracted incrementally, so recompute from the full table.
            txn.replace(CATEGORY_MOMENTS, _compute_moments(txn.read(COUNTED_AWARDS)))
        else:
            moments = txn.read(CATEGORY_MOMENTS).union(_compute_moments(upserted_df))
            txn.replace(CATEGORY_MOMENTS, _merge_moments(moments))
        txn.compact(COUNTED_AWARDS)

    run_available_now_to_store(projected_df, store, "categories", process_batch)


def category_statistics(store: Snapshot) -> DataFrame:
    """Return the current count, total, max, mean and standard deviation from `track_categories`."""
    return store.read(CATEGORY_MOMENTS).selectExpr(
        CATEGORY,
        "awards",
        "total_amount",
        "max_amount",
        "double(total_amount) / awards AS mean_amount",
        "sqrt(try_divide(IF(min_amount < max_amount, squares, 0), awards - 1)) AS std_amount",
    )


def _merge_overlapping_files(
    txn: Transaction, cleaned_df: DataFrame, records: DataFrame
) -> None:
    """Upsert actions from a batch that includes files at or before the stream's high-water mark."""
    upserted_df, has_updates = _upsert_earliest(txn, RECORDS, records, *_RECORD_KEY)
    ids = upserted_df.select(*FILE_ORDER, "vendor_id", "contract_id")
    actions_with_ids = scratch.checkpoint(cleaned_df.join(ids, list(FILE_ORDER)))
    first_actions = first_per_group(actions_with_ids, ["contract_id"], *FILE_ORDER)
    contracts = inserts.new_contracts(
        first_actions.withColumn("opens_contract", lit(True))
    )
    _upsert_earliest(txn, CONTRACTS, contracts, "contract_id")
    vendors = inserts.to_vendor_rows(
        first_per_group(actions_with_ids, ["vendor_id"], *FILE_ORDER)
    )
    _upsert_earliest(txn, VENDORS, vendors, "vendor_id")
    if has_updates:
        referenced_ids = (
            txn.read(RECORDS).selectExpr("vendor_id", "true AS used").distinct()
        )
        vendors_with_usage = txn.read(VENDORS).join(referenced_ids, "vendor_id", "left")
        retained_vendors = vendors_with_usage.filter(
            f"used OR load_batch IS DISTINCT FROM '{STREAM_BATCH}'"
        )
        txn.replace(VENDORS, retained_vendors.drop("used"))


def _upsert_earliest(
    txn: Transaction, table: Table, source_df: DataFrame, *key_cols: str
) -> tuple[DataFrame, bool]:
    """Upsert source rows whose key is new or matches a row streamed from a later action.

    Return the upserted rows and whether any existing row was updated. Only updates rewrite the
    table.
    """
    target_df = txn.read(table)
    source_df = load.with_batch_id(table, source_df, STREAM_BATCH)
    existing = prefilter_by_batch_keys(
        target_df, key_cols[-1], source_df, key_cols[-1]
    ).groupBy(*key_cols)
    existing = existing.agg(
        F.min(struct(*FILE_ORDER)).alias("rival"),
        bool_and(col("load_batch").eqNullSafe(STREAM_BATCH)).alias("may_yield"),
    )
    should_upsert = isnull("rival") | (
        col("may_yield") & (struct(*FILE_ORDER) < col("rival"))
    )
    changes_df = scratch.checkpoint(
        source_df.join(existing, list(key_cols), "left").filter(should_upsert)
    )
    upserted_df = changes_df.select(source_df.columns)
    updates_df = changes_df.filter("rival IS NOT NULL")
    if updates_df.isEmpty():
        txn.append(table, upserted_df)
        return upserted_df, False
    unchanged_df = target_df.join(
        updates_df.select(*key_cols), list(key_cols), "left_anti"
    )
    txn.replace(table, unchanged_df.select(source_df.columns).union(upserted_df))
    return upserted_df, True


def _compute_moments(awards: DataFrame) -> DataFrame:
    return CATEGORY_MOMENTS.conform(
        awards.groupBy(CATEGORY).agg(
            count("*").alias("awards"),
            F.sum("amount").alias("total_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            (var_pop("amount") * count("*")).alias("squares"),
        )
    )


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge up to two rows per category using the pairwise formula of Chan, Golub and LeVeque."""
    mean = expr("double(total_amount) / awards")
    weight = expr("double(min(awards)) * max(awards) / sum(awards)")
    return moments.groupBy(CATEGORY).agg(
        F.sum("awards").alias("awards"),
        F.sum("total_amount").alias("total_amount"),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
        (F.sum("squares") + (F.max(mean) - F.min(mean)) ** 2 * weight).alias("squares"),
    )
