"""Generate labelled synthetic anomalies from the real data.

Procurement data has no confirmed fraud cases, so these records are the ground truth for evaluating
and tuning detectors. They are excluded from frequencies, baselines and model training.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    desc,
    element_at,
    expr,
    length,
    lit,
    posexplode,
    replace,
    substring,
    when,
)

from spendwatch import rules
from spendwatch.functions.predicates import is_labelled, is_real, is_real_vendor
from spendwatch.operators.categories import largest_categories
from spendwatch.operators.frames import union_all
from spendwatch.operators.joins import lookup, prefilter_by_batch_keys
from spendwatch.operators.ranking import top_n
from spendwatch.operators.star import StarSchema
from spendwatch.schema import (
    AMOUNT,
    CATEGORY,
    CONTRACTS,
    FLAGS,
    MONEY,
    RECORDS,
    MAX_TEXT_LENGTH,
    VENDORS,
    Table,
)

# Inflated amounts are log-normal around this multiple of the category's 99th percentile.
TAIL_FACTOR = 3
SIGMA = 0.5

OUTLIER_SOURCE = "injected amount"
DUPLICATE_SOURCE = "injected vendor"


class NamePerturbation(NamedTuple):
    """Replace every `old` in a name with `new`, or append `otherwise` if there is no match."""

    old: str
    new: str
    otherwise: str = ""

    def apply(self, name: Column) -> Column:
        replaced = replace(name, lit(self.old), lit(self.new))
        return when(name.contains(self.old), replaced).otherwise(
            concat(name, lit(self.otherwise))
        )


@dataclass(frozen=True)
class InjectionProfile:
    """Configuration for synthetic anomaly injection.

    Attributes:
        categories: Number of categories to add outliers to, taking the largest that have at
            least `min_records` records.
        draws: Outliers per category. With `shared_draws`, all categories use the same multipliers.
        vendors: Number of top vendors by record count to duplicate, once per `respellings` entry.
        tie_break: The column that breaks ties between vendors with equal record counts.
        cut_long_names: Truncate names over the length limit instead of skipping the duplicate.
    """

    categories: int
    min_records: int
    draws: int
    shared_draws: bool
    vendors: int
    respellings: tuple[NamePerturbation, ...]
    tie_break: str
    cut_long_names: bool

    @property
    def max_outliers(self) -> int:
        return self.categories * self.draws

    @property
    def max_duplicates(self) -> int:
        return self.vendors * len(self.respellings)


FULL = InjectionProfile(
    categories=5,
    min_records=100,
    draws=10,
    shared_draws=True,
    vendors=5,
    respellings=(
        NamePerturbation("LLC", "L.L.C."),
        NamePerturbation("INC", "INC."),
        NamePerturbation("CORP", "CORP."),
    ),
    tie_break="vendor_id",
    cut_long_names=True,
)

SAMPLE = InjectionProfile(
    categories=5,
    min_records=10,
    draws=5,
    shared_draws=False,
    vendors=3,
    respellings=(
        NamePerturbation("LLC", "L.L.C.", " II"),
        NamePerturbation("INC", "INC.", " CO"),
    ),
    tie_break="recipient_name",
    cut_long_names=False,
)


def value_outliers(
    records: DataFrame,
    first_id: int,
    profile: InjectionProfile = FULL,
    seed: int = rules.SEED,
    is_stored: bool = False,
) -> DataFrame:
    """Generate amount outliers, reusing the vendor and contract of each category's first record.

    Assigns at most `profile.max_outliers` ids, starting at `first_id`. Besides record columns, the
    result has the 1-based `draw`, the category's `p99` and the `multiplier`. Set `is_stored` to
    skip staging when `records` is read directly from a stored table.
    """
    categorized = records.filter(f"{CATEGORY} IS NOT NULL")
    multipliers = (
        np.random.default_rng(seed).lognormal(0, SIGMA, profile.max_outliers).tolist()
    )
    seq_num = expr(f"(position - 1) * {profile.draws} + draw")
    multiplier = element_at(
        lit(multipliers), col("draw") if profile.shared_draws else seq_num
    )
    return (
        largest_categories(
            categorized, profile.categories, profile.min_records, is_stored
        )
        .withColumn("draw", expr(f"explode(sequence(1, {profile.draws}))"))
        .select(
            CATEGORY,
            "draw",
            (seq_num.cast("bigint") + (first_id - 1)).alias("record_id"),
            "vendor_id",
            "contract_id",
            col("p99_value").alias("p99"),
            multiplier.alias("multiplier"),
            (col("p99_value") * TAIL_FACTOR * multiplier).try_cast(MONEY).alias(AMOUNT),
            *_label_columns(rules.VALUE_OUTLIER, OUTLIER_SOURCE),
        )
    )


def vendor_duplicates(
    records: DataFrame,
    vendors: DataFrame,
    first_id: int,
    profile: InjectionProfile = FULL,
) -> DataFrame:
    """Duplicate the most frequent vendors with perturbed names, copying each one's first record.

    Each row has the columns of the new vendor and the new record, plus `original_vendor_id` and
    the 1-based `rule`. Assigns at most `profile.max_duplicates` ids, starting at `first_id`.
    """
    vendor_stats = (
        records.filter(is_real())
        .groupBy("vendor_id")
        .agg(count("*").alias("records"), F.min("record_id").alias("record_id"))
    )
    real_vendors = vendors.filter(is_real_vendor()).select(
        "vendor_id", "recipient_name", "state"
    )
    active_vendors = real_vendors.join(vendor_stats, "vendor_id")
    top_vendors = top_n(
        active_vendors, profile.vendors, desc("records"), profile.tie_break
    )
    copied_cols = [c for c in ("contract_id", AMOUNT, CATEGORY) if c in records.columns]
    name = col("recipient_name")
    variants = array(
        *(perturbation.apply(name) for perturbation in profile.respellings)
    )
    duplicates = (
        records.select("record_id", *copied_cols)
        .join(broadcast(top_vendors), "record_id")
        .select("*", posexplode(variants).alias("index", "variant"))
        .filter("variant <> recipient_name")
    )
    if not profile.cut_long_names:
        duplicates = duplicates.filter(length("variant") <= MAX_TEXT_LENGTH)
    new_id = expr(f"{first_id}L + (position - 1) * {len(profile.respellings)} + index")
    return duplicates.select(
        col("vendor_id").alias("original_vendor_id"),
        expr("index + 1 AS rule"),
        new_id.alias("vendor_id"),
        new_id.alias("record_id"),
        substring("variant", 1, MAX_TEXT_LENGTH).alias("recipient_name"),
        name.substr(1, MAX_TEXT_LENGTH).alias("recipient_name_raw"),
        "state",
        expr("true AS is_synthetic"),
        *copied_cols,
        *_label_columns(rules.VENDOR_DUPLICATE, DUPLICATE_SOURCE),
    )


def plan_injection_rollback(star: StarSchema, flags: DataFrame) -> DataFrame:
    """Return the injection rollback plan: `table_name`, `row_id` and `outcome` per affected row.

    The outcome is `removed`, `cascaded` for a flag deleted along with its record, or `kept` for a
    synthetic vendor or contract that a real record still references.
    """

    def to_plan_rows(df: DataFrame, table: Table, key: str, outcome: str) -> DataFrame:
        columns = (
            f"'{table.name}' AS table_name",
            f"{key} AS row_id",
            f"{outcome} AS outcome",
        )
        return df.selectExpr(*columns)

    def plan_dimension_rollback(df: DataFrame, table: Table, key: str) -> DataFrame:
        synthetic = df.filter("is_synthetic").select(key)
        references = prefilter_by_batch_keys(
            star.records.filter(is_real()).select(key), key, synthetic, key
        )
        joined = synthetic.join(
            references.distinct().withColumn("needed", lit(True)), key, "left"
        )
        return to_plan_rows(joined, table, key, "IF(needed, 'kept', 'removed')")

    labelled_records = star.records.filter(is_labelled()).selectExpr(
        "record_id", "true AS goes"
    )
    joined_flags = lookup(
        flags, labelled_records, "record_id", row_id="flag_id", how="left"
    )
    flags_to_delete = joined_flags.filter(col("goes") | is_labelled())
    return union_all(
        [
            to_plan_rows(labelled_records, RECORDS, "record_id", "'removed'"),
            to_plan_rows(
                flags_to_delete, FLAGS, "flag_id", "IF(goes, 'cascaded', 'removed')"
            ),
            plan_dimension_rollback(star.vendors, VENDORS, "vendor_id"),
            plan_dimension_rollback(star.contracts, CONTRACTS, "contract_id"),
        ]
    )


def _label_columns(anomaly_type: str, source: str) -> list[Column]:
    return [
        lit(True).alias("is_synthetic_anomaly"),
        lit(anomaly_type).alias("synthetic_anomaly_type"),
        lit(source).alias("dataset_source"),
    ]
