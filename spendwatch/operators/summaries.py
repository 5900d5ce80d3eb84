"""Flag and spending aggregates by agency, vendor, month and flag type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    nullifzero,
    upper,
    when,
    zeroifnull,
)

from spendwatch import rules
from spendwatch.functions import formatting
from spendwatch.functions.arithmetic import (
    sum_amounts,
    percent,
    rounded_mean,
    rounded_percent,
)
from spendwatch.functions.predicates import is_real, is_real_vendor
from spendwatch.operators.feedback import actionability
from spendwatch.operators.flags import aggregate_flags_by_record
from spendwatch.operators.frames import concat_columns
from spendwatch.operators.joins import lookup
from spendwatch.operators.ranking import top_n
from spendwatch.operators.star import StarSchema
from spendwatch.schema import AMOUNT, MONEY, MONEY_TOTAL


def overview(star: StarSchema, flags: DataFrame) -> DataFrame:
    """Return one row of overall counts, with actionability metrics for flags on real records."""
    return concat_columns(
        star.records.agg(count_if(is_real()).alias("total_contracts")),
        flags.selectExpr("count(*) AS total_flags"),
        star.vendors.agg(count_if(is_real_vendor()).alias("total_vendors")),
        star.contracts.selectExpr("count(DISTINCT awarding_agency) AS total_agencies"),
        actionability(flags.filter(is_real())).withColumnRenamed(
            "total_flags", "real_flags"
        ),
    )


def flags_by_type(flags: DataFrame, version: str = rules.CURRENT_VERSION) -> DataFrame:
    """Compute counts and mean scores per flag type, overall and for `version` (`current_*` columns)."""
    score = col("isolation_forest_score")
    zscore = col("zscore_deviation")
    is_current = col("model_version") == version

    def mean(value: Column, decimals: int) -> Column:
        return rounded_mean(value, decimals).cast("double")

    return flags.groupBy("flag_type").agg(
        count("*").alias("flags"),
        mean(score, 3).alias("avg_if_score"),
        mean(zscore, 2).alias("avg_zscore"),
        count_if(is_current).alias("current_flags"),
        zeroifnull(mean(when(is_current, score), 3)).alias("current_avg_if_score"),
        zeroifnull(mean(when(is_current, zscore), 2)).alias("current_avg_zscore"),
    )


def agency_summary(
    star: StarSchema, flags: DataFrame, version: str = rules.CURRENT_VERSION
) -> DataFrame:
    """Aggregate record count, flag count and rate for `version`, and mean and total spend by agency."""
    record_count = count("*")
    flag_count = expr("nvl(sum(flags), 0)")
    return (
        _with_flags(star.with_contract("awarding_agency"), flags, version)
        .groupBy("awarding_agency")
        .agg(
            record_count.alias("total_contracts"),
            flag_count.alias("total_flags"),
            rounded_percent(flag_count, record_count, 2).alias("flag_rate_pct"),
            rounded_mean(AMOUNT, 2).cast(MONEY).alias("avg_contract_value"),
            F.sum(AMOUNT).cast(MONEY_TOTAL).alias("total_obligated"),
        )
    )


def get_top_agencies(
    summary: DataFrame, limit: int = 10, order_by: str = "total_flags"
) -> DataFrame:
    """Return the top `limit` agencies in an `agency_summary`, ranked by `order_by` descending."""
    return top_n(summary, limit, desc(order_by), asc_nulls_last("awarding_agency"))


def build_agency_report(summary: DataFrame, limit: int = 15) -> DataFrame:
    """Return the most flagged agencies with truncated labels and formatted metrics."""

    def format_money(column: str) -> Column:
        return formatting.or_not_available(formatting.money_text(nullifzero(column)))

    label = formatting.truncate_text(col("awarding_agency"), 35)
    return get_top_agencies(summary, limit).select(
        "position",
        "awarding_agency",
        formatting.or_not_available(label).alias("short_label"),
        "total_contracts",
        "total_flags",
        formatting.rate_text(col("flag_rate_pct")).alias("flag_rate_text"),
        format_money("avg_contract_value").alias("avg_value_text"),
        format_money("total_obligated").alias("total_spend_text"),
    )


def compute_monthly_trends(
    star: StarSchema, flags: DataFrame, version: str = rules.CURRENT_VERSION
) -> DataFrame:
    """Aggregate total and flagged counts and spend for real records by fiscal year and month."""
    month_keys = ["fiscal_year", "award_month"]
    dated_records = (
        star.with_contract(*month_keys).filter(is_real()).dropna(subset=month_keys)
    )
    record_count = count("*")
    flagged_count = count("flags")
    return (
        _with_flags(dated_records, flags, version)
        .groupBy(*month_keys)
        .agg(
            record_count.alias("records"),
            flagged_count.alias("flagged_records"),
            percent(flagged_count, record_count).alias("flag_rate_pct"),
            sum_amounts(AMOUNT).alias("total_obligated"),
            sum_amounts(_flagged_amount()).alias("flagged_obligated"),
        )
    )


def get_top_flagged_vendors(
    star: StarSchema,
    flags: DataFrame,
    limit: int = 20,
    version: str = rules.CURRENT_VERSION,
) -> DataFrame:
    """Return the `limit` vendors with the most flagged real records, with their flagged amounts."""
    metrics = ("records", "flagged_records", "flagged_amount", "lowest_score")
    flagged_totals = _compute_vendor_totals(star.records, flags, version).filter(
        "flagged_records > 0"
    )
    enriched = star.vendors.join(flagged_totals, "vendor_id").select(
        "vendor_id", "recipient_name", *metrics
    )
    return top_n(enriched, limit, desc("flagged_records"), "vendor_id")


def search_vendors(
    star: StarSchema, flags: DataFrame, term: str, version: str = rules.CURRENT_VERSION
) -> DataFrame:
    """Return spend and flag totals for real vendors whose name contains `term` (case-insensitive)."""
    name_matches = upper("recipient_name").contains(upper(lit(term)))
    matched_vendors = star.vendors.filter(is_real_vendor() & name_matches)
    records = lookup(
        star.records,
        matched_vendors.select("vendor_id"),
        "vendor_id",
        row_id="record_id",
    )
    metrics = ("records", "total_obligated", "flagged_records", "pending_records")
    return matched_vendors.join(
        _compute_vendor_totals(records, flags, version), "vendor_id", "left"
    ).selectExpr(
        "vendor_id",
        "recipient_name",
        "state",
        *(f"nvl({name}, 0) AS {name}" for name in metrics),
    )


def _with_flags(records: DataFrame, flags: DataFrame, version: str) -> DataFrame:
    return records.join(aggregate_flags_by_record(flags, version), "record_id", "left")


def _flagged_amount() -> Column:
    return expr(f"IF(flags > 0, {AMOUNT}, NULL)")


def _compute_vendor_totals(
    records: DataFrame, flags: DataFrame, version: str
) -> DataFrame:
    return (
        _with_flags(records.filter(is_real()), flags, version)
        .groupBy("vendor_id")
        .agg(
            count("*").alias("records"),
            sum_amounts(AMOUNT).alias("total_obligated"),
            count("flags").alias("flagged_records"),
            count_if("is_pending").alias("pending_records"),
            sum_amounts(_flagged_amount()).alias("flagged_amount"),
            F.min("lowest_score").alias("lowest_score"),
        )
    )
