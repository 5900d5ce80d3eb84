"""Surrogate key sequences for a store. IDs are never reused, even after their rows are deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendwatch.operators.frames import union_all
from spendwatch.schema import AUDIT_LOG, CONTRACTS, FLAGS, RECORDS, VENDORS
from spendwatch.sources.store import Transaction

ROW_ID_SEQUENCE = "last_row_id"
FLAG_ID_SEQUENCE = "last_flag_id"
LOG_ID_SEQUENCE = "last_log_id"

# The ID expression for each table, by sequence. Vendors, contracts and records share one sequence.
# Foreign keys are included so that a new ID never matches an orphaned row's dangling reference.
_ID_EXPRS_BY_SEQUENCE = {
    ROW_ID_SEQUENCE: {
        VENDORS: "vendor_id",
        CONTRACTS: "contract_id",
        RECORDS: "greatest(record_id, vendor_id, contract_id)",
        FLAGS: "record_id",
    },
    FLAG_ID_SEQUENCE: {FLAGS: "flag_id"},
    LOG_ID_SEQUENCE: {AUDIT_LOG: "log_id"},
}


def reserve_ids(change: Transaction, sequence: str, count: int) -> int:
    """Reserve `count` consecutive unused IDs and return the first.

    The tables are scanned only on first use; after that the high-water mark is kept in the store's
    metadata.
    """
    if sequence not in change.notes:
        change.notes[sequence] = _get_max_id(change, sequence)
    first_id = change.notes[sequence] + 1
    change.notes[sequence] += count
    return first_id


def reserve_id_offset(
    change: Transaction, sequence: str, df: DataFrame, column: str
) -> int:
    """Reserve an ID range and return the offset to add to `column` in `df` to get unused IDs."""
    return reserve_id_offset_and_count(change, sequence, df, column)[0]


def reserve_id_offset_and_count(
    change: Transaction, sequence: str, df: DataFrame, column: str
) -> tuple[int, int]:
    """Like `reserve_id_offset`, but also return the row count, computed in the same pass."""
    agg_exprs = (f"nvl(min({column}), 0)", f"nvl(max({column}), -1)", "count(*)")
    min_value, max_value, row_count = df.selectExpr(*agg_exprs).first()
    return (
        reserve_ids(change, sequence, max_value - min_value + 1) - min_value,
        row_count,
    )


def _get_max_id(change: Transaction, sequence: str) -> int:
    id_dfs = [
        change.read(table).selectExpr(f"{id_expr} AS id")
        for table, id_expr in _ID_EXPRS_BY_SEQUENCE[sequence].items()
        if change.parts(table)
    ]
    return (
        union_all(id_dfs).selectExpr("greatest(max(id), 0)").first()[0] if id_dfs else 0
    )
