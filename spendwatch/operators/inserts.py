"""Build the vendor, contract and record rows to insert into the star schema from cleaned actions.

A new row's id is the `row_seq` of its source action plus a fixed `id_offset`. These surrogate keys
are unique, preserve delivery order without a global sort, and are stable across retries.
Existing rows are never updated; if a name or award key has duplicates, the lowest id is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, min_by, struct, when

from spendwatch import rules
from spendwatch.operators.joins import lookup
from spendwatch.operators.ranking import first_per_group
from spendwatch.schema import (
    MAX_AGENCY_LENGTH,
    AMOUNT,
    CATEGORY,
    MAX_KEY_LENGTH,
    MAX_TEXT_LENGTH,
)

DELIVERY_ORDER = ("row_seq",)
FILE_ORDER = ("source_file", "row_seq")


def resolve_vendor_names(
    actions: DataFrame,
    vendors: DataFrame,
    id_offset: int,
    order_by: Sequence[str] = DELIVERY_ORDER,
) -> DataFrame:
    """Return each vendor name's first action, `actions` count and existing or new `vendor_id`.

    `is_stored` marks existing vendors. Hot keys are partially aggregated before the shuffle.
    """
    vendor_attrs = struct(*FILE_ORDER, "recipient_name_raw", "recipient_state_code")
    names = actions.groupBy("recipient_name").agg(
        count("*").alias("actions"),
        min_by(vendor_attrs, struct(*order_by)).alias("first"),
    )
    existing_vendors = _min_vendor_id_by_name(vendors).withColumn(
        "is_stored", lit(True)
    )
    return names.join(existing_vendors, "recipient_name", "left").selectExpr(
        "recipient_name",
        "first.*",
        "actions",
        f"IF(is_stored, vendor_id, first.row_seq + {id_offset}) AS vendor_id",
        "is_stored IS TRUE AS is_stored",
    )


def new_vendors(resolved_names: DataFrame) -> DataFrame:
    """Build the vendor rows to insert from the output of `resolve_vendor_names`."""
    return to_vendor_rows(resolved_names.filter("NOT is_stored"))


def to_vendor_rows(actions: DataFrame) -> DataFrame:
    """Convert cleaned actions with a `vendor_id` to vendor rows."""
    return actions.selectExpr(
        "vendor_id",
        "recipient_name",
        f"left(recipient_name_raw, {MAX_TEXT_LENGTH}) AS recipient_name_raw",
        "nullif(recipient_state_code, '') AS state",
        "source_file",
        "row_seq",
    )


def join_vendor_ids(
    actions: DataFrame, vendors: DataFrame, counted: bool = False
) -> DataFrame:
    """Add `vendor_id` to actions by joining to `vendors` on name, dropping unmatched actions.

    Args:
        counted: Whether `vendors` is a checkpoint of `resolve_vendor_names` output. Its counts
            identify the hot keys, so the actions do not need to be sampled.
    """
    if not counted:
        return lookup(
            actions, _min_vendor_id_by_name(vendors), "recipient_name", row_id="row_seq"
        )
    vendor_ids = vendors.select("recipient_name", "vendor_id", "actions")
    joined = lookup(
        actions,
        vendor_ids,
        "recipient_name",
        row_id="row_seq",
        measure=True,
        frequency="actions",
    )
    return joined.drop("actions")


def resolve_contract_ids(
    actions: DataFrame, contracts: DataFrame, id_offset: int = 0, per_file: bool = False
) -> DataFrame:
    """Assign each action the `contract_id` and category of its existing or new contract.

    `is_stored` marks existing contracts; `opens_contract` marks the action that creates a new one.

    Args:
        per_file: The actions were deduplicated per file, so an award may occur once in each.
            Each award's window partition is then bounded by the number of files in the batch.
    """
    existing_keys = contracts.filter("award_id IS NOT NULL").selectExpr(
        "award_id", "contract_id AS stored_id", f"{CATEGORY} AS stored_category"
    )
    first_seq = col("row_seq")
    first_category = col(CATEGORY)
    is_first = lit(True)
    if per_file:
        window = Window.partitionBy("award_id").orderBy(*FILE_ORDER)
        first_seq = first("row_seq").over(window)
        first_category = first(CATEGORY).over(window)
        is_first = first_seq == col("row_seq")
    is_stored = col("stored_id").isNotNull()
    return (
        actions.join(
            first_per_group(existing_keys, ["award_id"], "stored_id"),
            "award_id",
            "left",
        )
        .withColumns(
            {
                "contract_id": coalesce("stored_id", first_seq + id_offset),
                CATEGORY: when(is_stored, col("stored_category")).otherwise(
                    first_category
                ),
                "is_stored": is_stored,
                "opens_contract": ~is_stored & is_first,
            }
        )
        .drop("stored_id", "stored_category")
    )


def new_contracts(resolved_actions: DataFrame) -> DataFrame:
    """Build the contract rows to insert from the output of `resolve_contract_ids`."""
    return resolved_actions.filter("opens_contract").selectExpr(
        "contract_id",
        "award_id",
        f"left(award_id_piid, {MAX_KEY_LENGTH}) AS piid",
        f"left(awarding_agency_name, {MAX_AGENCY_LENGTH}) AS awarding_agency",
        f"left(funding_agency_name, {MAX_AGENCY_LENGTH}) AS funding_agency",
        f"left(award_type, {MAX_KEY_LENGTH}) AS contract_type",
        CATEGORY,
        f"left(naics_description, {MAX_TEXT_LENGTH}) AS naics_description",
        "period_of_performance_start_date AS period_start",
        "period_of_performance_current_end_date AS period_end",
        "award_day_of_year",
        "award_month",
        "fiscal_year",
        "source_file",
        "row_seq",
    )


def build_new_records(
    resolved_actions: DataFrame, id_offset: int = 0, source: str = rules.FEED_SOURCE
) -> DataFrame:
    """Build one non-synthetic record for each action with resolved vendor and contract ids."""
    return resolved_actions.selectExpr(
        f"row_seq + {id_offset} AS record_id",
        "vendor_id",
        "contract_id",
        AMOUNT,
        "current_total_value_of_award AS current_total_value",
        "potential_total_value_of_award AS potential_total_value",
        "false AS is_synthetic_anomaly",
        "source_file",
        "row_seq",
        CATEGORY,
    ).withColumn("dataset_source", lit(source))


def _min_vendor_id_by_name(vendors: DataFrame) -> DataFrame:
    return vendors.groupBy("recipient_name").agg(F.min("vendor_id").alias("vendor_id"))
