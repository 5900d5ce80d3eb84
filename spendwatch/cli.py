"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spendwatch import rules
from spendwatch.functions.parsing import DATE_FORMATS
from spendwatch.jobs import (
    detect,
    end_to_end,
    enrich,
    load,
    load_files,
    publish,
    reports,
    review,
)
from spendwatch.operators import audit, summaries
from spendwatch.operators.review import review_queue
from spendwatch.operators.star import StarSchema
from spendwatch.plans.catalog import QUERIES
from spendwatch.schema import (
    ACCESS_EVENTS,
    AUDIT_LOG,
    AWARD_ACTIONS,
    FEEDBACK_EVENTS,
    FLAGS,
    Table,
    to_ddl,
)
from spendwatch.session import build_session
from spendwatch.sources import award_csv, scratch
from spendwatch.sources.csv_files import find_files
from spendwatch.sources.csv_records import read_records
from spendwatch.sources.store import Store
from spendwatch.streaming import awards, events, scoring
from spendwatch.streaming.landing import read_landing_stream, land_files

log = logging.getLogger("spendwatch")

MAX_DISPLAY_ROWS = 100
EXIT_CHECKS_FAILED = 1
EXIT_BAD_INPUT = 2

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]

ARGUMENTS = {
    "store": dict(help="folder of the store"),
    "output": dict(help="folder to write to"),
    "paths": dict(
        nargs="+", help="award CSV files, or folders of them, in loading order"
    ),
    "file": dict(help="an award CSV file"),
    "folder": dict(help="a folder of award CSV files"),
    "landing": dict(help="folder in which the feed's Parquet files arrive"),
    "feedback_events": dict(help="Parquet file or folder of analysts' verdicts"),
    "access_events": dict(
        help="Parquet file or folder of the review application's events"
    ),
    "term": dict(help="a piece of a vendor name"),
    "statement": dict(help="Spark SQL over the store's tables and views"),
    "query": dict(choices=QUERIES, metavar="query", help="one of: %(choices)s"),
    "--save": dict(
        help="write all rows as Parquet to this new folder instead of showing some"
    ),
    "batch": dict(help="name under which the store remembers this step"),
    "--batch": dict(help="name under which the store remembers this load"),
    "--into": dict(help="write to this folder and leave the store untouched"),
    "--numbered": dict(
        action="store_true", help="order actions by the files' row_seq column"
    ),
    "--date-formats": dict(
        nargs="+",
        default=(),
        choices=DATE_FORMATS,
        help="formats to accept besides YYYY-MM-DD",
    ),
    "--rows": dict(
        type=int, default=load.SAMPLE_ROWS, help="rows to take (%(default)s)"
    ),
    "--version": dict(
        default=rules.CURRENT_VERSION, help="model version (%(default)s)"
    ),
    "--contamination": dict(
        type=float,
        help="share of the real records that the forest flags (the value that an admin set last,"
        f" or {rules.DEFAULT_CONTAMINATION})",
    ),
    "--zscore-threshold": dict(
        type=float,
        default=rules.ZSCORE_THRESHOLD,
        help="flag z-scores beyond this (%(default)s)",
    ),
    "--tune": dict(
        action="store_true", help="choose the contamination by the injected anomalies"
    ),
    "--compare-names": dict(
        action="store_true", help="use vendor name similarity as a feature"
    ),
    "--score-labelled": dict(
        action="store_true", help="give injected records a z-score too"
    ),
    "--apply": dict(
        action="store_true", help="detect with the chosen settings, keeping verdicts"
    ),
    "--agency": dict(help="only this awarding agency"),
    "--flag-type": dict(help="only this flag type"),
    "--max-score": dict(type=float, help="only forest scores at or below this"),
    "--files-per-batch": dict(type=int, help="most files in one micro-batch (all)"),
}

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with scratch.temporary_stages():
            return args.run(build_session(), args) or 0
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        log.error("%s", error)
        return EXIT_BAD_INPUT


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for `COMMANDS`, using each handler's docstring as help text."""
    parser = argparse.ArgumentParser(
        "spendwatch", description="Find unusual procurement records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
        subparser.set_defaults(run=handler)
    return parser


def command(name: str, *arg_names: str) -> Callable[[Command], Command]:
    """Register a function as the handler for subcommand `name`, with the given `ARGUMENTS`."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, arg_names)
        return handler

    return register


@command("run", "store", "paths", "--version", "--contamination", "--date-formats")
def _run(spark: SparkSession, args: Arguments) -> None:
    """Load award files, inject synthetic anomalies, run detection, and verify the flags."""
    store = Store(spark, args.store)
    settings = (args.version, _resolve_contamination(store, args), args.date_formats)
    _show_reports(end_to_end.run_pipeline(store, args.paths, *settings))


@command("publish", "store")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Create or rewrite the five tables with their declared types and defaults."""
    _show(publish.publish(Store(spark, args.store)))


@command("check-files", "paths")
def _check_files(spark: SparkSession, args: Arguments) -> None:
    """Validate the headers and record structure of award files."""
    records_df = scratch.stage(read_records(spark, find_files(spark, args.paths)))
    _show(award_csv.check_files(records_df).orderBy("file_name"))


@command("load", "store", "paths", "--batch", "--numbered", "--date-formats")
def _load(spark: SparkSession, args: Arguments) -> None:
    """Load award files as one batch and inject synthetic anomalies."""
    store = Store(spark, args.store)
    _show(
        load.load_full(store, args.paths, args.batch, args.numbered, args.date_formats)
    )


@command("load-sample", "store", "file", "--rows", "--date-formats")
def _load_sample(spark: SparkSession, args: Arguments) -> None:
    """Load the first rows of one file as a sample."""
    _show(
        load.load_sample_file(
            Store(spark, args.store), args.file, args.rows, args.date_formats
        )
    )


@command("load-files", "store", "folder", "--date-formats")
def _load_files(spark: SparkSession, args: Arguments) -> None:
    """Load new files from a folder one at a time, skipping invalid files."""
    store = Store(spark, args.store)
    report_df = load_files.load_files(
        store, args.folder, date_formats=args.date_formats
    )
    _show(report_df.orderBy("file_name"))


@command("merge", "store", "batch", "paths", "--into", "--numbered", "--date-formats")
def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge an incremental batch into a store and refresh vendor frequencies and z-scores."""
    store = Store.open(spark, args.store)
    target = store.branch(args.into) if args.into else store
    actions_df = _read_actions(spark, args)
    load.merge_delivery(target, actions_df, args.batch, date_formats=args.date_formats)


@command("quarantine", "output", "paths", "--numbered")
def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Write the award actions that a load would reject, with their rejection reasons."""
    rejected_df = load.quarantine(
        scratch.stage(_read_actions(spark, args)), Store(spark, args.output)
    )
    _show(rejected_df.groupBy("reason").count())


@command("inject", "store", "batch")
def _inject(spark: SparkSession, args: Arguments) -> None:
    """Inject labelled synthetic anomalies into a loaded store."""
    enrich.inject_anomalies(Store.open(spark, args.store), args.batch)


@command("remove-injected", "store")
def _remove_injected(spark: SparkSession, args: Arguments) -> None:
    """Remove injected anomalies and their flags from a store."""
    _, report_df = enrich.remove_injected(Store.open(spark, args.store))
    _show(report_df)


@command(
    "detect",
    "store",
    "--version",
    "--contamination",
    "--tune",
    "--zscore-threshold",
    "--compare-names",
    "--score-labelled",
)
def _detect(spark: SparkSession, args: Arguments) -> None:
    """Score the store's records and replace one model version's flags."""
    store = Store.open(spark, args.store)
    detection = detect.detect(
        store,
        args.version,
        _resolve_contamination(store, args),
        tune=args.tune,
        zscore_threshold=args.zscore_threshold,
        compare_names=args.compare_names,
        score_labelled=args.score_labelled,
    )
    _show_reports(detection)


@command("retune", "store", "--apply", "--version")
def _retune(spark: SparkSession, args: Arguments) -> None:
    """Use analyst verdicts to tighten detection thresholds towards the actionability target."""
    store = Store.open(spark, args.store)
    tuning_df = detect.retune(store)
    _show(tuning_df)
    if args.apply:
        best_params = tuning_df.filter("is_chosen").first()
        contamination = float(best_params.contamination)
        threshold = best_params.zscore_threshold
        _show_reports(
            detect.detect(
                store, args.version, contamination, zscore_threshold=threshold
            )
        )
        review.reapply_verdicts(store, args.version)


@command("validate", "store", "output", "--version")
def _validate(spark: SparkSession, args: Arguments) -> int:
    """Run the acceptance checks and exit with status 1 if any fail."""
    store = Store.open(spark, args.store)
    output = Store(spark, args.output)
    report_df = publish.validate(store, output, args.version)
    _show(report_df)
    return 0 if report_df.filter("NOT passed").isEmpty() else EXIT_CHECKS_FAILED


@command("queue", "store", "--agency", "--flag-type", "--max-score")
def _queue(spark: SparkSession, args: Arguments) -> None:
    """Show the latest flags in the review queue."""
    store = Store.open(spark, args.store)
    filters = (args.agency, args.flag_type, args.max_score)
    _show(review_queue(StarSchema.read(store), store.read(FLAGS), *filters))
    print(reports.NOTICE)


@command("search", "store", "term", "--version")
def _search(spark: SparkSession, args: Arguments) -> None:
    """Search vendors by name and show their spend and flags."""
    store = Store.open(spark, args.store)
    _show(
        summaries.search_vendors(
            StarSchema.read(store), store.read(FLAGS), args.term, args.version
        )
    )


@command("feedback", "store", "feedback_events")
def _feedback(spark: SparkSession, args: Arguments) -> None:
    """Merge analyst verdicts into the flags and record them in the audit log."""
    feedback_df = _read_feed(spark, args.feedback_events, FEEDBACK_EVENTS)
    review.apply_feedback(Store.open(spark, args.store), feedback_df)


@command("reapply", "store", "--version")
def _reapply(spark: SparkSession, args: Arguments) -> None:
    """Restore the latest analyst verdicts for records flagged again by a new detection run."""
    outcomes_df = review.reapply_verdicts(Store.open(spark, args.store), args.version)
    _show(outcomes_df.groupBy("status").count())


@command("audit", "store", "feedback_events", "access_events")
def _audit(spark: SparkSession, args: Arguments) -> None:
    """Append verdicts, access denials and setting changes to the audit log."""
    review.append_audit(
        Store.open(spark, args.store),
        _read_feed(spark, args.feedback_events, FEEDBACK_EVENTS),
        _read_feed(spark, args.access_events, ACCESS_EVENTS),
    )


@command("dashboard", "store", "output", "--version")
def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Refresh the review dashboard tables."""
    store = Store.open(spark, args.store)
    output = Store(spark, args.output)
    _show(reports.refresh_dashboard(store, output, args.version))


@command("profile", "store", "output")
def _profile(spark: SparkSession, args: Arguments) -> None:
    """Write the spending profile tables and show the key findings."""
    _show(
        reports.profile_spending(
            Store.open(spark, args.store), Store(spark, args.output)
        )
    )


@command("export", "store", "output")
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export all flags as human-readable CSV."""
    reports.export_flags(Store.open(spark, args.store), args.output)


@command("cards", "store", "output", "--agency", "--flag-type")
def _cards(spark: SparkSession, args: Arguments) -> None:
    """Export the full review cards as CSV."""
    reports.export_cards(
        Store.open(spark, args.store), args.output, args.agency, args.flag_type
    )


@command("sql", "store", "statement", "--version")
def _sql(spark: SparkSession, args: Arguments) -> None:
    """Query a store's tables and views by name."""
    store = Store.open(spark, args.store)
    for table in store.written_tables():
        store.read(table).createOrReplaceTempView(table.name)
    publish.register_tables(store)
    publish.register_views(store, args.version)
    _show(spark.sql(args.statement))


@command("query", "query", "store", "--save")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a folder of tables without modifying it."""
    result_df = QUERIES[args.query](spark, args.store)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        _show(result_df)


@command("land", "landing", "paths")
def _land(spark: SparkSession, args: Arguments) -> None:
    """Convert new award files into the landing feed for the award streams."""
    land_files(spark, args.paths, args.landing)


@command("stream-load", "landing", "store", "--files-per-batch", "--date-formats")
def _stream_load(spark: SparkSession, args: Arguments) -> None:
    """Load the award actions that have arrived since the last run."""
    actions_df = _read_feed_stream(spark, args, AWARD_ACTIONS)
    awards.load_stream(actions_df, Store(spark, args.store), args.date_formats)


@command("stream-categories", "landing", "output", "--files-per-batch")
def _stream_categories(spark: SparkSession, args: Arguments) -> None:
    """Update the running amount statistics per category."""
    output = Store(spark, args.output)
    awards.track_categories(_read_feed_stream(spark, args, AWARD_ACTIONS), output)
    _show(awards.category_statistics(output).orderBy("awards", ascending=False))


@command(
    "stream-alerts",
    "landing",
    "store",
    "output",
    "--zscore-threshold",
    "--files-per-batch",
)
def _stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Raise price alerts on incoming award actions."""
    star = StarSchema.read(Store.open(spark, args.store))
    output = Store(spark, args.output)
    actions_df = _read_feed_stream(spark, args, AWARD_ACTIONS)
    scoring.raise_price_alerts(actions_df, star, output, args.zscore_threshold)


@command(
    "stream-scores",
    "landing",
    "store",
    "output",
    "--contamination",
    "--files-per-batch",
)
def _stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Score incoming award actions with an isolation forest trained on the store."""
    store = Store.open(spark, args.store)
    output = Store(spark, args.output)
    actions_df = _read_feed_stream(spark, args, AWARD_ACTIONS)
    scoring.score_action_stream(
        actions_df, StarSchema.read(store), output, _resolve_contamination(store, args)
    )


@command("stream-actionability", "landing", "store", "output", "--files-per-batch")
def _stream_actionability(spark: SparkSession, args: Arguments) -> None:
    """Update the live actionability rates from incoming verdicts."""
    flags_df = Store.open(spark, args.store).read(FLAGS)
    output = Store(spark, args.output)
    events.track_actionability(
        _read_feed_stream(spark, args, FEEDBACK_EVENTS), flags_df, output
    )
    _show(output.read(events.LIVE_ACTIONABILITY))


@command("stream-denials", "landing", "output", "--files-per-batch")
def _stream_denials(spark: SparkSession, args: Arguments) -> None:
    """Update the hourly counts of failed logins and denied admin page requests."""
    output = Store(spark, args.output)
    events.track_denials(_read_feed_stream(spark, args, ACCESS_EVENTS), output)
    _show(output.read(events.HOURLY_DENIALS).orderBy("hour_start", ascending=False))


def _resolve_contamination(store: Store, args: Arguments) -> float:
    if args.contamination is not None:
        return args.contamination
    return (
        audit.get_current_contamination(store.read(AUDIT_LOG))
        or rules.DEFAULT_CONTAMINATION
    )


def _read_actions(spark: SparkSession, args: Arguments) -> DataFrame:
    return award_csv.read_actions(spark, find_files(spark, args.paths), args.numbered)


def _read_feed(spark: SparkSession, path: str, feed: Table) -> DataFrame:
    return spark.read.schema(to_ddl(feed.columns)).parquet(path)


def _read_feed_stream(spark: SparkSession, args: Arguments, feed: Table) -> DataFrame:
    return read_landing_stream(spark, args.landing, feed, args.files_per_batch)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=80)


def _show_reports(detection: detect.DetectionResult) -> None:
    for name, report_df in detection.reports.items():
        print(name)
        _show(report_df)
