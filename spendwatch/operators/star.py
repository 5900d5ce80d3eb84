"""Star schema that joins records to vendors, contracts and derived metrics on demand."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from spendwatch.functions.predicates import is_labelled, is_real
from spendwatch.operators import zscores
from spendwatch.operators.joins import HotKeys, is_broadcastable, lookup
from spendwatch.operators.zscores import ZSCORE_COLUMNS
from spendwatch.schema import AMOUNT, CATEGORY, CONTRACTS, RECORDS, VENDORS, ZSCORE
from spendwatch.sources import scratch
from spendwatch.sources.store import Snapshot

# Records that count towards category statistics and get a z-score, provided they have a contract.
_SCORABLE_CONDITION = f"is_synthetic_anomaly IS NOT TRUE AND {AMOUNT} IS NOT NULL"


@dataclass(frozen=True)
class StarInserts:
    """The rows that a load inserts into each table.

    Attributes:
        records: A join that is recomputed on every use. Compute aggregates from `actions` and
            `vendor_counts` instead.
        actions: The staged, cleaned action for each record, with its contract id and category.
        vendor_counts: The `count` of records by `vendor_id`.
    """

    records: DataFrame
    vendors: DataFrame
    contracts: DataFrame
    actions: DataFrame
    vendor_counts: DataFrame


@dataclass(frozen=True)
class StarSchema:
    """The fact table and its two dimensions.

    Vendor frequencies and z-scores are read from the tables if a job has materialized them, and
    computed otherwise.
    """

    records: DataFrame
    vendors: DataFrame
    contracts: DataFrame

    @classmethod
    def read(cls, snapshot: Snapshot) -> StarSchema:
        return cls(
            snapshot.read(RECORDS), snapshot.read(VENDORS), snapshot.read(CONTRACTS)
        )

    def details(self, *columns: str, rows: DataFrame | None = None) -> DataFrame:
        """Return records with a matching vendor and contract, enriched with `columns`.

        Args:
            columns: Vendor columns, contract columns, `vendor_frequency` or z-score columns.
            rows: A subset of `records` to use instead of the full table. Derived metrics are
                still based on the whole store.
        """
        rows = self.records if rows is None else rows
        needs_zscore = _needs_zscore(rows, columns)
        joined = self.with_contract(
            *_get_contract_columns(columns, needs_zscore), rows=rows
        )
        joined = self._with_vendor(joined, columns)
        return (
            zscores.add_zscores_where(joined, _SCORABLE_CONDITION, self.baselines)
            if needs_zscore
            else joined
        )

    def usable(self, *columns: str, score_labelled: bool = False) -> DataFrame:
        """Return `details` for records eligible for detection: those with a positive amount.

        With `score_labelled`, injected records also get a z-score against the real-record baselines.
        """
        rows = self.records.withColumn("labelled", is_labelled())
        is_positive = f"{AMOUNT} > 0"
        if not (score_labelled or _needs_zscore(rows, columns)):
            return self.details(*columns, rows=rows.filter(is_positive))
        joined = self.with_contract(
            *_get_contract_columns(columns, True), rows=rows.drop(*ZSCORE_COLUMNS)
        )
        joined = self._joined_once(joined)
        baselines = zscores.compute_category_baselines(
            joined.filter(_SCORABLE_CONDITION)
        )
        enriched = self._with_vendor(joined.filter(is_positive), columns)
        return zscores.add_zscores_where(
            enriched, "true" if score_labelled else _SCORABLE_CONDITION, baselines
        )

    def real_spending(self, *columns: str) -> DataFrame:
        """Return the `usable` records, excluding injected ones."""
        return self.usable(*columns).filter(is_real())

    def with_contract(self, *columns: str, rows: DataFrame | None = None) -> DataFrame:
        """Inner join records to contracts, adding the contract's `columns`."""
        rows = (self.records if rows is None else rows).drop(CATEGORY)
        return self._join(
            rows, self.contracts.selectExpr("contract_id", *columns), "contract_id"
        )

    @cached_property
    def baselines(self) -> DataFrame:
        """Category statistics over real records, including zero and negative amounts."""
        return zscores.compute_category_baselines(
            self._categorized().filter("is_scored")
        )

    def vendors_with_frequency(self, new_counts: DataFrame | None = None) -> DataFrame:
        """Return all vendors with `vendor_frequency` recomputed as their count of real records.

        Args:
            new_counts: The `count` of additional real records by `vendor_id`.
        """
        real_records = self.records.filter(is_real())
        if new_counts is None:
            counts = real_records.groupBy("vendor_id").count()
        else:
            combined = real_records.selectExpr("vendor_id", "1L AS count").unionByName(
                new_counts
            )
            counts = combined.groupBy("vendor_id").agg(F.sum("count").alias("count"))
        return (
            self.vendors.join(counts, "vendor_id", "left")
            .withColumn("vendor_frequency", expr("nvl(count, 0)"))
            .drop("count")
        )

    def records_with_zscores(self, inserts: StarInserts | None = None) -> DataFrame:
        """Return all records with their category and recomputed z-score columns.

        Labelled records and those without an amount or a contract get nulls.

        Args:
            inserts: A load whose records are scored together with the existing ones. They
                already have a category, so they need no join to the contracts.
        """
        rows = self._categorized()
        if CATEGORY not in self.records.columns:
            rows = self._joined_once(rows)
        amounts = rows.filter("is_scored").select(CATEGORY, AMOUNT)
        if inserts is not None:
            rows = rows.unionByName(
                inserts.records.withColumn("is_scored", expr(_SCORABLE_CONDITION))
            )
            amounts = amounts.unionByName(inserts.actions.select(CATEGORY, AMOUNT))
        baselines = zscores.compute_category_baselines(amounts)
        base_columns = (
            name for name in self.records.columns if name not in RECORDS.derived
        )
        return zscores.add_zscores_where(rows, "is_scored", baselines).selectExpr(
            *base_columns, *RECORDS.derived
        )

    def _categorized(self) -> DataFrame:
        """Return all records with their category and `is_scored`. Stored values never become stale."""
        if ZSCORE in self.records.columns:
            marked = self.records.withColumn("is_scored", col(ZSCORE).isNotNull())
            return marked.drop(*ZSCORE_COLUMNS)
        if CATEGORY in self.records.columns:
            # Only loads store a category without a z-score, and their records all have a contract.
            return self.records.withColumn("is_scored", expr(_SCORABLE_CONDITION))
        categories = self.contracts.selectExpr(
            "contract_id", CATEGORY, "true AS is_scored"
        )
        joined = self._join(self.records, categories, "contract_id", how="left")
        return joined.withColumn(
            "is_scored", expr(f"is_scored AND {_SCORABLE_CONDITION}")
        )

    def _joined_once(self, joined: DataFrame) -> DataFrame:
        """Stage the contracts join if it requires a shuffle, since baselines and scores both use it."""
        return joined if is_broadcastable(self.contracts) else scratch.stage(joined)

    def _with_vendor(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        vendor_columns = (*VENDORS.columns, *VENDORS.derived)
        requested = [
            name
            for name in vendor_columns
            if name in columns and name not in RECORDS.columns
        ]
        all_stored = set(requested) <= set(self.vendors.columns)
        vendors = self.vendors if all_stored else self.vendors_with_frequency()
        return self._join(
            rows, vendors.selectExpr("vendor_id", *requested), "vendor_id"
        )

    def _join(
        self, rows: DataFrame, dimension: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        return lookup(
            rows,
            dimension,
            join_key,
            row_id="record_id",
            how=how,
            frequency=self._hot_keys,
        )

    @cached_property
    def _hot_keys(self) -> HotKeys:
        return HotKeys(self.records, "vendor_id", "contract_id")


def _needs_zscore(rows: DataFrame, columns: Sequence[str]) -> bool:
    return ZSCORE not in rows.columns and any(
        name in ZSCORE_COLUMNS for name in columns
    )


def _get_contract_columns(columns: Sequence[str], include_category: bool) -> list[str]:
    requested = set(columns) - set(RECORDS.columns) | (
        {CATEGORY} if include_category else set()
    )
    return [name for name in CONTRACTS.columns if name in requested]
