"""Persist derived statistics, and inject or remove labelled synthetic anomalies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spendwatch import rules
from spendwatch.jobs.ids import ROW_ID_SEQUENCE, reserve_ids
from spendwatch.operators import injection
from spendwatch.operators.frames import union_all
from spendwatch.operators.star import StarSchema
from spendwatch.operators.zscores import ZSCORE_COLUMNS
from spendwatch.schema import CATEGORY, CONTRACTS, FLAGS, RECORDS, VENDORS, ZSCORE
from spendwatch.sources import scratch
from spendwatch.sources.store import Transaction, Store

log = logging.getLogger(__name__)

_ROW_IDS = {
    RECORDS: "record_id",
    FLAGS: "flag_id",
    VENDORS: "vendor_id",
    CONTRACTS: "contract_id",
}


def update_vendor_frequencies(change: Transaction) -> None:
    """Recompute `vendor_frequency` and overwrite the vendors table."""
    change.replace(VENDORS, StarSchema.read(change).vendors_with_frequency())


def update_zscores(change: Transaction) -> None:
    """Rewrite the records with category, category mean and standard deviation, and z-score."""
    change.replace(RECORDS, StarSchema.read(change).records_with_zscores())


@scratch.temporary_stages()
def refresh(store: Store) -> None:
    """Persist vendor frequencies and z-scores. No-op if no records were added since the last run."""
    star = StarSchema.read(store)
    if ZSCORE in star.records.columns and "vendor_frequency" in star.vendors.columns:
        return
    with store.change() as txn:
        update_vendor_frequencies(txn)
        txn.replace(RECORDS, star.records_with_zscores())


def inject_value_outliers(
    change: Transaction,
    star: StarSchema,
    profile: injection.InjectionProfile = injection.FULL,
    seed: int = rules.SEED,
) -> DataFrame:
    """Append labelled records with inflated amounts, and return them."""
    has_category = CATEGORY in star.records.columns
    categorized_df = star.records if has_category else star.with_contract(CATEGORY)
    first_id = reserve_ids(change, ROW_ID_SEQUENCE, profile.max_outliers)
    outliers_df = injection.value_outliers(
        categorized_df, first_id, profile, seed, has_category
    )
    _append_labelled(change, outliers_df)
    return outliers_df


def inject_vendor_duplicates(
    change: Transaction,
    star: StarSchema,
    profile: injection.InjectionProfile = injection.FULL,
) -> DataFrame:
    """Append synthetic near-duplicate vendors with one labelled record each, and return them."""
    first_id = reserve_ids(change, ROW_ID_SEQUENCE, profile.max_duplicates)
    duplicates_df = injection.vendor_duplicates(
        star.records, star.vendors, first_id, profile
    )
    duplicates_df = scratch.checkpoint(duplicates_df)
    change.append(
        VENDORS, VENDORS.conform(duplicates_df.withColumn("vendor_frequency", lit(0)))
    )
    _append_labelled(change, duplicates_df)
    return duplicates_df


def inject_anomalies(
    store: Store,
    name: str,
    profile: injection.InjectionProfile = injection.FULL,
    seed: int = rules.SEED,
) -> None:
    """Inject value outliers and vendor duplicates. Idempotent for a given `name`."""
    if name in store.notes.get("injections", []):
        return
    star = StarSchema.read(store)
    with store.change() as txn:
        inject_value_outliers(txn, star, profile, seed)
        inject_vendor_duplicates(txn, star, profile)
        txn.notes.setdefault("injections", []).append(name)


def remove_injected(store: Store) -> tuple[DataFrame, DataFrame]:
    """Delete injected anomalies and their flags from all tables in a single transaction.

    Returns the plan from `injection.plan_injection_rollback` and each table's `rows_before` and
    `rows_after` counts, as read from the store. Vendor frequencies and z-scores already exclude
    injected rows, so they remain valid.
    """
    original_dfs = {table: store.read(table) for table in _ROW_IDS}
    rollback_plan_df = scratch.stage(
        injection.plan_injection_rollback(StarSchema.read(store), original_dfs[FLAGS])
    )
    deletes_df = rollback_plan_df.filter("outcome <> 'kept'")
    affected_tables = {
        row.table_name
        for row in deletes_df.select("table_name").distinct().take(len(original_dfs))
    }
    with store.change() as txn:
        for table, id_col in _ROW_IDS.items():
            if table.name in affected_tables:
                delete_ids_df = deletes_df.filter(
                    col("table_name") == table.name
                ).selectExpr(f"row_id AS {id_col}")
                txn.replace(
                    table, original_dfs[table].join(delete_ids_df, id_col, "left_anti")
                )

    counts_df = union_all(
        df.selectExpr(f"'{table.name}' AS table_name", f"count(*) AS {count_col}")
        for table in original_dfs
        for count_col, df in (
            ("rows_before", original_dfs[table]),
            ("rows_after", store.read(table)),
        )
    )
    agg_exprs = (
        F.max(count_col).alias(count_col) for count_col in ("rows_before", "rows_after")
    )
    report_df = scratch.checkpoint(counts_df.groupBy("table_name").agg(*agg_exprs))
    for row in report_df.take(len(original_dfs)):
        log.info("%s: %d rows before, %d after", *row)
    return rollback_plan_df, report_df


def _append_labelled(change: Transaction, records: DataFrame) -> None:
    """Append labelled records with null z-scores. Stored statistics exclude them and stay valid."""
    unscored_df = records.withColumns(dict.fromkeys(ZSCORE_COLUMNS, lit(None)))
    change.append(RECORDS, RECORDS.conform(unscored_df))
