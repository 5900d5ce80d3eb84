"""Analyst review views: flag details, review queues, paginated lists and an export report."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    broadcast,
    col,
    concat,
    desc,
    explode,
    lit,
    nullif,
    substring,
    when,
)

from spendwatch.functions import formatting
from spendwatch.functions.predicates import is_outlier
from spendwatch.operators.frames import with_totals
from spendwatch.operators.joins import is_broadcastable, lookup
from spendwatch.operators.ranking import with_row_number, top_n_per_group
from spendwatch.operators.star import StarSchema
from spendwatch.schema import AMOUNT, CATEGORY, ZSCORE
from spendwatch.sources import scratch

ALL_AGENCIES = "All Agencies"
ALL_TYPES = "All Types"
QUEUE_LENGTH = 100
PAGE_SIZE = 20

DETAIL_COLUMNS = (
    "flag_id",
    "isolation_forest_score",
    "zscore_deviation",
    "isolation_forest_flagged",
    "zscore_flagged",
    "flag_type",
    "risk_factor_explanation",
    "risk_factor_1",
    "risk_factor_2",
    "risk_factor_3",
    "analyst_feedback",
    "flagged_at",
    "is_synthetic_anomaly",
    "record_id",
    AMOUNT,
    "current_total_value",
    ZSCORE,
    "recipient_name",
    "vendor_frequency",
    "state",
    "award_id",
    "awarding_agency",
    "contract_type",
    CATEGORY,
    "naics_description",
    "period_start",
    "period_end",
    "award_day_of_year",
    "fiscal_year",
)
_QUEUE_EXCLUDED_COLUMNS = {
    "risk_factor_3",
    "current_total_value",
    "state",
    "contract_type",
    CATEGORY,
    "period_start",
    "period_end",
}
QUEUE_COLUMNS = tuple(
    name for name in DETAIL_COLUMNS if name not in _QUEUE_EXCLUDED_COLUMNS
)
_DISPLAY_INPUTS = ("recipient_name", "awarding_agency", AMOUNT)


def get_flag_details(star: StarSchema, flags: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` for each flag with a matching record, vendor and contract.

    Only flagged records (a few percent of the total) are joined to the dimensions, once per record
    regardless of its flag count. If a column exists on both flag and record, the flag's is used.
    """
    flagged_records = star.records.join(
        flags.select("record_id").distinct(), "record_id", "left_semi"
    )
    record_columns = [name for name in columns if name not in flags.columns]
    details = star.details(*record_columns, rows=flagged_records).selectExpr(
        "record_id", *record_columns
    )
    return lookup(flags, details, "record_id", row_id="flag_id").selectExpr(*columns)


def flagged_contracts(star: StarSchema, flags: DataFrame) -> DataFrame:
    """Return all flags with full details, most anomalous first."""
    details = get_flag_details(star, flags, *DETAIL_COLUMNS)
    return details.orderBy(asc_nulls_last("isolation_forest_score"), "flag_id")


def filter_flags(
    details: DataFrame,
    agency: str | None = None,
    flag_type: str | None = None,
    max_score: float | None = None,
    started: tuple[datetime.date, datetime.date] | None = None,
) -> DataFrame:
    """Apply the review filters. None, an empty string or an `All` label disables a filter.

    Args:
        max_score: Inclusive upper bound on the isolation forest score.
        started: Inclusive date range for the contract's `period_start`.
    """
    if agency and agency != ALL_AGENCIES:
        details = details.filter(col("awarding_agency") == agency)
    if flag_type and flag_type != ALL_TYPES:
        details = details.filter(col("flag_type") == flag_type)
    if max_score is not None:
        details = details.filter(f"isolation_forest_score <= {float(max_score)!r}")
    if started is not None:
        details = details.filter(col("period_start").between(*started))
    return details


def review_queue(
    star: StarSchema,
    flags: DataFrame,
    agency: str | None = None,
    flag_type: str | None = None,
    max_score: float | None = None,
    limit: int = QUEUE_LENGTH,
) -> DataFrame:
    """Return the latest `limit` flags that match the filters.

    If the contracts table is too large to broadcast, flags are selected using only their keys and
    filter columns, and details are then fetched for the selected flags.
    """
    if is_broadcastable(star.contracts):
        details = get_flag_details(star, flags, *QUEUE_COLUMNS)
        queue = filter_flags(details, agency, flag_type, max_score)
    else:
        filtered_flags = filter_flags(flags, flag_type=flag_type, max_score=max_score)
        queue = _get_latest_flag_details(star, filtered_flags, agency, limit)
    return queue.orderBy(desc("flag_id")).limit(limit)


def build_queues_by_filter(
    star: StarSchema, flags: DataFrame, limit: int = QUEUE_LENGTH
) -> DataFrame:
    """Build a review queue for each combination of agency and flag type, including `All`.

    Any flag in an `All` queue is also among the latest for its own agency and type, so only those
    flags are exploded into the `All` queues.
    """
    output_columns = (
        "flag_id",
        "recipient_name",
        AMOUNT,
        "isolation_forest_score",
        "analyst_feedback",
    )
    group_keys = ["awarding_agency", "flag_type"]
    queue_keys = ["agency_filter", "type_filter"]
    order = desc("flag_id")
    entries = (
        top_n_per_group(
            get_flag_details(star, flags, *output_columns, *group_keys),
            group_keys,
            limit,
            order,
        )
        .withColumn(
            "agency_filter", _explode_filter_values("awarding_agency", ALL_AGENCIES)
        )
        .withColumn("type_filter", _explode_filter_values("flag_type", ALL_TYPES))
    )
    return top_n_per_group(entries, queue_keys, limit, order).selectExpr(
        *queue_keys, "position", *output_columns
    )


def paginate_queue(
    star: StarSchema,
    flags: DataFrame,
    max_score: float,
    started: tuple[datetime.date, datetime.date] | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return all flags that match the filters, most anomalous first, with `position` and `page`."""
    score_column = "isolation_forest_score"
    output_columns = (
        score_column,
        "flag_type",
        "recipient_name",
        "award_id",
        "period_start",
        AMOUNT,
    )
    details = get_flag_details(star, flags, "flag_id", *output_columns)
    filtered_flags = scratch.checkpoint(
        filter_flags(details, max_score=max_score, started=started)
    )
    page_count = filtered_flags.selectExpr(
        f"(count(*) - 1) DIV {page_size} + 1 AS total_pages"
    )
    return with_totals(
        with_row_number(filtered_flags, [score_column, "flag_id"]), page_count
    ).selectExpr(
        "flag_id",
        "position",
        f"(position - 1) DIV {page_size} + 1 AS page",
        "total_pages",
        *output_columns,
    )


def get_filter_options(contracts: DataFrame, flags: DataFrame) -> DataFrame:
    """Return distinct agencies, flag types and verdicts, numbered per field in code point order."""
    agencies = contracts.unpivot([], ["awarding_agency"], "field", "value")
    flag_options = flags.unpivot(
        [], ["flag_type", "analyst_feedback"], "field", "value"
    )
    options = agencies.union(flag_options).filter("value IS NOT NULL").distinct()
    return with_row_number(options, ["value"], within="field")


def build_flag_report(star: StarSchema, flags: DataFrame) -> DataFrame:
    """Format each flag for display, with truncated names, a formatted amount and a severity."""
    return get_flag_details(star, flags, *flags.columns, *_DISPLAY_INPUTS).select(
        "flag_id",
        *(column.alias(name) for name, column in _display_columns().items()),
        formatting.or_not_available(_truncated_explanation()).alias("summary"),
    )


def build_review_cards(
    star: StarSchema,
    flags: DataFrame,
    agency: str | None = None,
    flag_type: str | None = None,
) -> DataFrame:
    """Build a card for each matching flag with both scores, two risk factors and the review state.

    If the first risk factor is null or empty, both risk factors and the summary are null.
    """
    details = get_flag_details(star, flags, *flags.columns, *_DISPLAY_INPUTS)
    display_columns = _display_columns()
    has_risk_factors = col("risk_factor_1") != ""
    card_columns = {
        **{
            name: display_columns[name]
            for name in ("vendor", "agency", "amount_text", "type_label")
        },
        "forest_score_text": formatting.format_fixed_point(
            col("isolation_forest_score"), 4
        ),
        "severity": display_columns["severity"],
        "zscore_text": concat(
            formatting.format_fixed_point(col("zscore_deviation"), 2), lit("σ")
        ),
        "z_marker": display_columns["z_marker"],
        "risk_factor_1": when(has_risk_factors, col("risk_factor_1")),
        "risk_factor_2": when(has_risk_factors, nullif("risk_factor_2", lit(""))),
        "summary": when(has_risk_factors, _truncated_explanation()),
        "review_state": formatting.review_state(col("analyst_feedback")),
    }
    filtered_flags = filter_flags(details, agency, flag_type)
    return filtered_flags.select(
        "flag_id", *(column.alias(name) for name, column in card_columns.items())
    )


def _get_latest_flag_details(
    star: StarSchema, flags: DataFrame, agency: str | None, limit: int
) -> DataFrame:
    """Fetch details for the latest flags, pushing their ids down as filters to all four table scans."""
    keys = ("flag_id", "record_id", "vendor_id", "contract_id")
    matched_flags = get_flag_details(star, flags, *keys, "awarding_agency")
    latest_rows = (
        filter_flags(matched_flags, agency)
        .select(*keys)
        .orderBy(desc("flag_id"))
        .take(limit)
    )
    predicates = [
        f"{key} IN ({', '.join(f'{row[key]}L' for row in latest_rows) or 'NULL'})"
        for key in keys
    ]

    latest_flags = flags.filter(predicates[0])
    records = star.records.filter(" AND ".join(predicates[1:]))
    record_columns = [name for name in QUEUE_COLUMNS if name not in flags.columns]
    details = star.details(*record_columns, rows=records).selectExpr(
        "record_id", *record_columns
    )
    return broadcast(latest_flags).join(details, "record_id").selectExpr(*QUEUE_COLUMNS)


def _display_columns() -> dict[str, Column]:
    text_columns = {
        "vendor": substring("recipient_name", 1, 50),
        "agency": substring("awarding_agency", 1, 40),
        "amount_text": formatting.money_text(col(AMOUNT)),
        "severity": formatting.severity(col("isolation_forest_score")),
        "type_label": formatting.type_label(col("flag_type")),
    }
    display_columns = {
        name: formatting.or_not_available(column)
        for name, column in text_columns.items()
    }
    return {**display_columns, "z_marker": is_outlier("zscore_deviation")}


def _truncated_explanation() -> Column:
    return substring("risk_factor_explanation", 1, 200)


def _explode_filter_values(column: str, all_label: str) -> Column:
    filter_value = when(~col(column).isin("", all_label), col(column))
    return explode(array_compact(array(lit(all_label), filter_value)))
