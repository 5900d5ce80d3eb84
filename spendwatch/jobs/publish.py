"""Publish a store's declared tables and reporting views, and run its acceptance checks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from spendwatch import rules
from spendwatch.functions.predicates import is_real
from spendwatch.operators import feedback, quality, review, summaries
from spendwatch.operators.frames import explode_rows, union_all
from spendwatch.operators.star import StarSchema
from spendwatch.schema import CONTRACTS, FLAGS, RECORDS, STORED_TABLES, VENDORS, Table
from spendwatch.sources.store import Snapshot, Store

VALIDATION_REPORT = Table("validation_report")


def publish(store: Store) -> DataFrame:
    """Write the five tables with their declared types and defaults, and register tables and views.

    Missing tables are created empty, and no rows are dropped. Returns one row per table and view
    with its `row_count` after the write and the number of nulls filled with defaults.
    """
    original_dfs = {table: store.read(table) for table in STORED_TABLES}
    with store.change() as change:
        for table, df in original_dfs.items():
            change.replace(table, table.conform(df))

    def compute_metric(
        name: str, kind: str, df: DataFrame, metric_expr: str
    ) -> DataFrame:
        return df.selectExpr(f"'{name}' AS name", f"'{kind}' AS kind", metric_expr)

    metric_dfs = []
    for table, df in original_dfs.items():
        null_count_expr = " + ".join(
            f"count_if({column} IS NULL)" for column in table.defaults
        )
        metric_dfs.append(
            compute_metric(
                table.name, "table", df, f"{null_count_expr} AS defaults_filled"
            )
        )
    for kind, dfs_by_name in (
        ("table", register_tables(store)),
        ("view", register_views(store)),
    ):
        metric_dfs += [
            compute_metric(name, kind, df, "count(*) AS rows")
            for name, df in dfs_by_name.items()
        ]
    return (
        union_all(metric_dfs)
        .groupBy("name", "kind")
        .agg(
            F.max("rows").alias("row_count"),
            expr("nvl(max(defaults_filled), 0) AS defaults_filled"),
        )
    )


def register_tables(store: Snapshot) -> dict[str, DataFrame]:
    """Register the five stored tables as temp views and return them by name.

    The views are refreshed whenever this session commits to the store.
    """
    store.follow("tables", register_tables)
    return _register_temp_views(
        {table.name: store.read(table) for table in STORED_TABLES}
    )


def register_views(
    store: Snapshot, version: str = rules.CURRENT_VERSION
) -> dict[str, DataFrame]:
    """Register the three reporting views as temp views and return them by name.

    The views are refreshed whenever this session commits to the store.
    """
    store.follow("views", partial(register_views, version=version))
    star = StarSchema.read(store)
    flags = store.read(FLAGS)
    agency_summary_df = summaries.agency_summary(star, flags, version)
    actionability_df = feedback.actionability(flags.filter(is_real()))
    column_renames = {verdict: f"{verdict}_count" for verdict in rules.VERDICTS}
    return _register_temp_views(
        {
            "v_flagged_contracts": review.flagged_contracts(star, flags),
            "v_actionability_rate": actionability_df.withColumnsRenamed(column_renames),
            "v_agency_summary": agency_summary_df.orderBy(desc("total_flags")),
        }
    )


def validate(
    store: Snapshot,
    output: Store,
    version: str = rules.CURRENT_VERSION,
    criteria: Mapping[str, str] = quality.ACCEPTANCE_CRITERIA,
) -> DataFrame:
    """Run all acceptance checks, write the report to `output` and return it.

    Each missing table or column is reported as a failed check; the remaining checks still run.
    """
    report = quality.run_acceptance_checks(
        StarSchema.read(store), store.read(FLAGS), version, criteria
    )
    if missing_names := _find_missing_names(store):
        failures = (
            {"check": f"has_{name}", "observed": 0.0, "passed": False}
            for name in missing_names
        )
        report = report.union(store.spark.range(1).select(explode_rows(failures)))
    with output.change() as change:
        change.replace(VALIDATION_REPORT, report)
    return output.read(VALIDATION_REPORT)


def _find_missing_names(store: Snapshot) -> list[str]:
    missing_names = []
    for table in (VENDORS, CONTRACTS, RECORDS, FLAGS):
        stored_columns = store.columns_on_disk(table)
        missing_columns = [
            f"{table.name}.{name}"
            for name in table.columns
            if name not in stored_columns
        ]
        missing_names += missing_columns if stored_columns else [table.name]
    return missing_names


def _register_temp_views(dfs_by_name: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, df in dfs_by_name.items():
        df.createOrReplaceTempView(name)
    return dfs_by_name
