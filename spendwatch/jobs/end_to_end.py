"""End-to-end pipeline from raw award files to the flagged-contract view."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from spendwatch import rules
from spendwatch.functions.predicates import is_yearend
from spendwatch.jobs import load, publish
from spendwatch.jobs.detect import DetectionResult, detect
from spendwatch.operators.flags import filter_by_version
from spendwatch.operators.review import get_flag_details
from spendwatch.operators.star import StarSchema
from spendwatch.schema import AMOUNT, FLAGS, ZSCORE
from spendwatch.sources.store import Store


def run_pipeline(
    store: Store,
    paths: Iterable[object],
    version: str = rules.CURRENT_VERSION,
    contamination: float = rules.DEFAULT_CONTAMINATION,
    date_formats: Sequence[str] = (),
    use_row_seq: bool = False,
) -> DetectionResult:
    """Load files, inject anomalies and run `flag_and_publish`. Restarts skip a completed load."""
    load.load_full(store, paths, numbered=use_row_seq, date_formats=date_formats)
    return flag_and_publish(store, version, contamination)


def flag_and_publish(
    store: Store,
    version: str = rules.CURRENT_VERSION,
    contamination: float = rules.DEFAULT_CONTAMINATION,
) -> DetectionResult:
    """Run detection, check the referential integrity of the new flags, and register the views."""
    detection = detect(store, version, contamination)
    flags_df = filter_by_version(store.read(FLAGS), version)
    if (
        orphan_count := flags_df.count()
        - get_flag_details(StarSchema.read(store), flags_df, "flag_id").count()
    ):
        raise RuntimeError(
            f"{orphan_count} flags do not reach their record, vendor and contract"
        )
    publish.register_views(store, version)
    return detection


def get_award_verdicts(store: Store, detection: DetectionResult) -> DataFrame:
    """Return both detectors' predictions for each real record, with award ID and vendor name."""
    real_df = detection.verdicts.filter("NOT labelled")
    details_df = StarSchema.read(store).details(
        "award_id", "recipient_name", rows=real_df
    )
    return details_df.withColumn("yearend", is_yearend()).selectExpr(
        "award_id",
        "recipient_name",
        f"{AMOUNT} AS amount",
        f"{ZSCORE} AS zscore",
        "zscore_flagged",
        "yearend",
        "if_score",
        "if_flagged",
        "flag_type",
    )
