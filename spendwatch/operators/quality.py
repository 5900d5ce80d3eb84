"""Data quality checks. Parquet does not enforce constraints, so these report violations."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, when

from spendwatch import rules
from spendwatch.functions.arithmetic import ratio_or_zero
from spendwatch.functions.predicates import is_labelled, is_real, is_real_vendor
from spendwatch.operators.flags import aggregate_flags_by_record
from spendwatch.operators.frames import (
    explode_rows,
    concat_columns,
    union_all,
    with_totals,
)
from spendwatch.operators.joins import lookup
from spendwatch.operators.star import StarSchema
from spendwatch.schema import (
    MAX_AGENCY_LENGTH,
    AMOUNT,
    AUDIT_LOG,
    CONTRACTS,
    FLAGS,
    MAX_KEY_LENGTH,
    RECORDS,
    MAX_TEXT_LENGTH,
    VENDORS,
    ZSCORE,
    Table,
)
from spendwatch.sources import scratch

# A flag rate outside this (min, max) range indicates a miscalibrated detector.
FLAG_RATE_RANGE = (0.01, 0.10)

# The SQL condition that the observed value of each acceptance check must satisfy.
ACCEPTANCE_CRITERIA = {
    "real_vendors": ">= 1000",
    "contracts": ">= 10000",
    "records": ">= 47000",
    "labelled_records": ">= 10",
    "flags": ">= 1",
    "flag_types": ">= 2",
    "explained_flags": ">= 5",
    "records_without_vendor": "= 0",
    "records_without_contract": "= 0",
    "flags_without_record": "= 0",
    "flags_without_version": "= 0",
    "twice_flagged_records": "= 0",
    "flag_rate": "BETWEEN {} AND {}".format(*FLAG_RATE_RANGE),
}

# Maximum string length per column. A table's first column is its primary key.
MAX_LENGTHS = {
    VENDORS: {"recipient_name": MAX_TEXT_LENGTH, "recipient_name_raw": MAX_TEXT_LENGTH},
    CONTRACTS: {
        **dict.fromkeys(("award_id", "piid", "contract_type"), MAX_KEY_LENGTH),
        **dict.fromkeys(("awarding_agency", "funding_agency"), MAX_AGENCY_LENGTH),
        "naics_description": MAX_TEXT_LENGTH,
    },
    FLAGS: dict.fromkeys(
        ("risk_factor_explanation", "risk_factor_1", "risk_factor_2", "risk_factor_3"),
        MAX_TEXT_LENGTH,
    ),
}


class ColumnRule(NamedTuple):
    """A column constraint. `applies` selects the rows to check and `broken` marks violations."""

    column: str
    name: str
    broken: Column
    applies: Column | bool = True

    @classmethod
    def not_null(cls, column: str) -> ColumnRule:
        return cls(column, "not_null", isnull(column))

    @classmethod
    def domain(cls, column: str, allowed: tuple[str, ...]) -> ColumnRule:
        return cls(column, "domain", ~col(column).isin(*allowed))

    @classmethod
    def max_length(cls, column: str, length: int) -> ColumnRule:
        return cls(column, "max_length", F.length(column) > length)


def check_rules(table: Table, df: DataFrame, *checks: ColumnRule) -> DataFrame:
    """Count the rows checked and the violations for each rule in a single scan."""
    counts = {}
    for index, rule in enumerate(checks):
        counts[f"checked_{index}"] = count_if(lit(rule.applies))
        counts[f"broken_{index}"] = count_if(rule.broken & rule.applies)
    report = explode_rows(
        {
            "table_name": table.name,
            "column_name": rule.column,
            "rule": rule.name,
            "rows_checked": col(f"checked_{index}"),
            "violations": col(f"broken_{index}"),
        }
        for index, rule in enumerate(checks)
    )
    return df.agg(*(count.alias(name) for name, count in counts.items())).select(report)


def check_columns(
    star: StarSchema, flags: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Check for nulls, values outside their allowed sets, and real records of unknown source."""
    from_feed = col("dataset_source").contains(rules.FEED_SOURCE).eqNullSafe(True)
    required_flag_columns = (
        "model_version",
        "isolation_forest_score",
        "zscore_deviation",
        "risk_factor_explanation",
        "analyst_feedback",
    )
    source_rule = ColumnRule("dataset_source", "source", ~from_feed, applies=is_real())
    verdict_rule = ColumnRule.domain("analyst_feedback", rules.VERDICTS)
    return union_all(
        [
            check_rules(VENDORS, star.vendors, ColumnRule.not_null("recipient_name")),
            check_rules(
                RECORDS, star.records, ColumnRule.not_null(AMOUNT), source_rule
            ),
            check_rules(
                FLAGS,
                flags,
                *map(ColumnRule.not_null, required_flag_columns),
                verdict_rule,
            ),
            check_rules(
                AUDIT_LOG,
                audit_log,
                ColumnRule.domain("action_result", rules.AUDIT_RESULTS),
            ),
        ]
    )


def check_constraints(table: Table, df: DataFrame) -> DataFrame:
    """Report violations of the table constraints that jobs rely on, in the `check_rules` format.

    The primary key must be unique, ids non-null, strings within their maximum length, and any
    stored vendor frequency non-negative. Useful for validating tables written by another tool.
    """
    primary_key = next(iter(table.columns))
    id_columns = [
        primary_key,
        *{RECORDS: ["vendor_id", "contract_id"], FLAGS: ["record_id"]}.get(table, []),
    ]
    checks = [ColumnRule.not_null(column) for column in id_columns]
    checks += [
        ColumnRule.max_length(*limit) for limit in MAX_LENGTHS.get(table, {}).items()
    ]
    if "vendor_frequency" in df.columns:
        checks.append(
            ColumnRule("vendor_frequency", "not_negative", col("vendor_frequency") < 0)
        )
    duplicate_count = f"count({primary_key}) - count(DISTINCT {primary_key})"
    uniqueness_report = df.selectExpr(
        f"'{table.name}'", f"'{primary_key}'", "'unique'", "count(*)", duplicate_count
    )
    return check_rules(table, df, *checks).union(uniqueness_report)


def find_orphan_keys(star: StarSchema, flags: DataFrame) -> DataFrame:
    """Return one row per orphaned foreign key, with `check_name`, `row_id` and `missing_id`."""

    def find_orphans(
        name: str, child_df: DataFrame, row_id: str, parent_df: DataFrame, key: str
    ) -> DataFrame:
        parent_keys = parent_df.selectExpr(key, "true AS found")
        return (
            lookup(
                child_df.select(row_id, key),
                parent_keys,
                key,
                row_id=row_id,
                how="left",
            )
            .filter("found IS NULL")
            .selectExpr(
                f"'{name}' AS check_name", f"{row_id} AS row_id", f"{key} AS missing_id"
            )
        )

    records = star.records
    vendors = star.vendors
    contracts = star.contracts
    return union_all(
        [
            find_orphans(
                "record_without_vendor", records, "record_id", vendors, "vendor_id"
            ),
            find_orphans(
                "record_without_contract",
                records,
                "record_id",
                contracts,
                "contract_id",
            ),
            find_orphans("flag_without_record", flags, "flag_id", records, "record_id"),
        ]
    )


def find_duplicate_keys(star: StarSchema, flags: DataFrame) -> DataFrame:
    """Return one row per duplicated natural key, with its minimum and maximum row id."""

    def find_duplicates(
        name: str, df: DataFrame, row_id: str, text_key: str, *extra_keys: str
    ) -> DataFrame:
        return (
            df.groupBy(col(text_key).alias("text_key"), *extra_keys)
            .agg(
                lit(name).alias("check_name"),
                F.min(row_id).alias("first_id"),
                F.max(row_id).alias("last_id"),
                F.count("*").alias("copies"),
            )
            .filter("copies > 1")
        )

    awards = star.contracts.filter("award_id IS NOT NULL")
    return union_all(
        [
            find_duplicates("flag", flags, "flag_id", "model_version", "record_id"),
            find_duplicates("award", awards, "contract_id", "award_id"),
            find_duplicates("vendor", star.vendors, "vendor_id", "recipient_name"),
        ]
    ).selectExpr("check_name", "first_id", "last_id", "text_key", "record_id", "copies")


def compute_flag_rates(
    records: DataFrame,
    flags: DataFrame,
    accepted_range: tuple[float, float] = FLAG_RATE_RANGE,
) -> DataFrame:
    """Compute each model version's flag rate on real records and whether it is `in_range`."""
    counts = flags.groupBy("model_version").agg(count_if(is_real()).alias("real_flags"))
    counts = with_totals(counts, records.agg(count_if(is_real()).alias("real_records")))
    rate = ratio_or_zero(col("real_flags"), col("real_records"))
    return counts.withColumns(
        {"flag_rate": rate, "in_range": rate.between(*accepted_range)}
    )


def compute_join_coverage(star: StarSchema, flags: DataFrame) -> DataFrame:
    """Count the real records that join to both a vendor and a contract.

    The single result row also counts their vendors, contracts, flags and flag types.
    """
    matched_df = scratch.stage(
        star.details()
        .filter(is_real())
        .selectExpr("record_id", "vendor_id", "contract_id")
    )
    matched_flags = lookup(
        flags, matched_df.select("record_id"), "record_id", row_id="flag_id"
    )
    return concat_columns(
        matched_df.selectExpr(
            "count(*) AS record_count", "count(DISTINCT vendor_id) AS vendor_count"
        ),
        matched_df.selectExpr("count(DISTINCT contract_id) AS contract_count"),
        matched_flags.selectExpr(
            "count(*) AS flag_count", "count(DISTINCT flag_type) AS flag_type_count"
        ),
    )


def compute_table_counts(star: StarSchema, *extra_aggs: Column) -> DataFrame:
    """Return one row with the table sizes, label counts and z-score counts of a loaded store.

    `extra_aggs` are additional aggregates to compute in the same pass over the records.
    """
    anomaly_type = when(is_labelled(), col("synthetic_anomaly_type"))
    records = (
        star.records if ZSCORE in star.records.columns else star.records_with_zscores()
    )
    return concat_columns(
        star.vendors.agg(
            F.count("*").alias("vendors"),
            count_if(is_real_vendor()).alias("real_vendors"),
        ),
        star.contracts.selectExpr("count(*) AS contracts"),
        records.agg(
            F.count("*").alias("records"),
            count_if(is_real()).alias("real_records"),
            count_if(anomaly_type == rules.VALUE_OUTLIER).alias("value_outliers"),
            count_if(anomaly_type == rules.VENDOR_DUPLICATE).alias("vendor_duplicates"),
            F.count(ZSCORE).alias("scored_records"),
            count_if(col(ZSCORE) > rules.ZSCORE_THRESHOLD).alias("price_outliers"),
            *extra_aggs,
        ),
    )


def run_acceptance_checks(
    star: StarSchema,
    flags: DataFrame,
    version: str = rules.CURRENT_VERSION,
    criteria: Mapping[str, str] = ACCEPTANCE_CRITERIA,
) -> DataFrame:
    """Check the row counts, integrity and flag rate of a scored store.

    Returns one row per check, with `check_name`, `observed` and `passed`.
    """
    matches_version = col("model_version") == version
    metrics = concat_columns(
        star.vendors.agg(count_if(is_real_vendor()).alias("real_vendors")),
        star.contracts.selectExpr("count(*) AS contracts"),
        star.records.agg(
            F.count("*").alias("records"),
            count_if(is_labelled()).alias("labelled_records"),
        ),
        flags.agg(
            expr("count(*) AS flags"),
            expr("count(DISTINCT flag_type) AS flag_types"),
            expr("count(risk_factor_explanation) AS explained_flags"),
            expr("count_if(model_version IS NULL) AS flags_without_version"),
            count_if(matches_version & is_real()).alias("real_flags"),
        ),
        find_orphan_keys(star, flags).selectExpr(
            "count_if(check_name = 'record_without_vendor') AS records_without_vendor",
            "count_if(check_name = 'record_without_contract') AS records_without_contract",
            "count_if(check_name = 'flag_without_record') AS flags_without_record",
        ),
        aggregate_flags_by_record(flags, version).selectExpr(
            "count_if(flags > 1) AS twice_flagged_records"
        ),
    )
    rate = ratio_or_zero(col("real_flags"), expr("records - labelled_records"))
    checks = (
        f"('{name}', double({name}), {name} {condition})"
        for name, condition in criteria.items()
    )
    return metrics.withColumn("flag_rate", rate).selectExpr(
        f"inline(array({', '.join(checks)})) AS (check_name, observed, passed)"
    )
