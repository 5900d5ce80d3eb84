"""Jobs that build reporting tables and CSV exports from a store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendwatch import rules
from spendwatch.operators import audit, profile, review, summaries
from spendwatch.operators.star import StarSchema
from spendwatch.schema import AMOUNT, AUDIT_LOG, FLAGS, Table
from spendwatch.sources import scratch
from spendwatch.sources.files import HadoopPath
from spendwatch.sources.store import Snapshot, Store

OVERVIEW = Table("overview")
KEY_FINDINGS = Table("key_findings")

NOTICE = (
    "A flag marks a statistically unusual record and asks for human review.\n"
    "It is not evidence of fraud or of any other wrongdoing.\n"
)


def refresh_dashboard(
    store: Snapshot, output: Store, version: str = rules.CURRENT_VERSION
) -> DataFrame:
    """Publish the review dashboard tables atomically and return the overview."""
    star = StarSchema.read(store)
    flags = store.read(FLAGS)
    agencies = star.contracts.select("awarding_agency").dropna().distinct()
    with output.change() as change:
        change.replace(OVERVIEW, summaries.overview(star, flags))
        change.replace(Table("flags_by_type"), summaries.flags_by_type(flags, version))
        change.replace(
            Table("agency_summary"), summaries.agency_summary(star, flags, version)
        )
        change.replace(Table("agencies"), agencies.orderBy("awarding_agency"))
        change.replace(
            Table("recent_audit"), audit.recent_entries(store.read(AUDIT_LOG))
        )
        change.replace(Table("review_queue"), review.review_queue(star, flags))
    return output.read(OVERVIEW)


@scratch.temporary_stages()
def profile_spending(store: Snapshot, output: Store) -> DataFrame:
    """Publish profiling tables for amounts, z-scores, vendors, timing and agencies.

    The star schema is joined once and reused across tables. Returns the key findings.
    """
    star = StarSchema.read(store)
    input_exprs = (AMOUNT, *profile.PROFILE_INPUTS)
    spending = scratch.stage(star.real_spending(*input_exprs).selectExpr(*input_exprs))
    with output.change() as change:
        change.replace(KEY_FINDINGS, profile.key_findings(spending))
        change.replace(Table("zscore_bands"), profile.zscore_bands(spending))
        change.replace(Table("top_vendors"), profile.top_vendors(spending))
        change.replace(Table("awards_by_day"), profile.awards_by_day(spending))
        change.replace(Table("awards_by_month"), profile.awards_by_month(spending))
        change.replace(Table("yearend_share"), profile.yearend_share(spending))
        change.replace(Table("label_counts"), profile.label_counts(star.records))
        change.replace(Table("top_agencies"), profile.top_agencies(spending))
        change.replace(Table("amount_statistics"), profile.amount_statistics(spending))
        change.replace(Table("amount_histogram"), profile.amount_histogram(spending))
        change.replace(Table("zscore_histogram"), profile.zscore_histogram(spending))
        change.replace(
            Table("vendor_frequencies"), profile.vendor_frequency_profile(spending)
        )
        change.replace(
            Table("amount_densities"), profile.amount_densities(star.records)
        )
    return output.read(KEY_FINDINGS)


def export_flags(store: Snapshot, folder: object) -> DataFrame:
    """Export all flags as human-readable CSV to `folder`/flags and write `NOTICE` alongside.

    Existing exports are never overwritten, so each export needs its own folder.
    """
    return _export(
        review.build_flag_report(StarSchema.read(store), store.read(FLAGS)),
        folder,
        "flags",
    )


def export_cards(
    store: Snapshot,
    folder: object,
    agency: str | None = None,
    flag_type: str | None = None,
) -> DataFrame:
    """Export the full review cards matching the filters to `folder`/cards, as in `export_flags`."""
    cards = review.build_review_cards(
        StarSchema.read(store), store.read(FLAGS), agency, flag_type
    )
    return _export(cards, folder, "cards")


def _export(df: DataFrame, folder: object, name: str) -> DataFrame:
    output_dir = HadoopPath(df.sparkSession, folder)
    if (output_dir / name).exists():
        raise FileExistsError(f"{output_dir} holds an export already")
    if not (notice_path := output_dir / "NOTICE.txt").exists():
        notice_path.write_text(NOTICE)
    report = scratch.checkpoint(df)
    report.write.csv(
        str(output_dir / name),
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return report
