"""Score incoming award actions against reference data captured when the stream first started.

The baselines and model are saved with the stream's output, so scoring is consistent on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendwatch import rules
from spendwatch.functions.predicates import is_outlier
from spendwatch.jobs import detect
from spendwatch.operators import cleaning, zscores
from spendwatch.operators.features import FEATURES, build_model_input
from spendwatch.operators.frames import ensure_min_partitions
from spendwatch.operators.joins import lookup, prefilter_by_batch_keys
from spendwatch.operators.model import (
    fit_and_score,
    flag_below_cutoff,
    compute_score_cutoff,
)
from spendwatch.operators.ranking import first_per_group
from spendwatch.operators.star import StarSchema
from spendwatch.schema import AMOUNT, CATEGORY, MONEY, ZSCORE, Table
from spendwatch.sources import scratch
from spendwatch.sources.store import Transaction, Store
from spendwatch.streaming.batches import (
    run_available_now,
    run_available_now_to_store,
    filter_new_rows,
)

ALERT_BASELINES = Table("alert_baselines")
PRICE_ALERTS = Table(
    "price_alerts",
    {
        "row_seq": "bigint",
        "award_id": "string",
        CATEGORY: "string",
        "amount": MONEY,
        "zscore": "double",
    },
)

STREAM_MODEL = "stream"
MODEL_BASELINES = Table("model_baselines")
MODEL_VENDORS = Table("model_vendors")
ACTION_SCORES = Table(
    "action_scores",
    {
        "row_seq": "bigint",
        **dict.fromkeys((*FEATURES, "if_score", "cutoff"), "double"),
        "if_flagged": "boolean",
    },
)


def raise_price_alerts(
    actions: DataFrame,
    star: StarSchema,
    output: Store,
    threshold: float = rules.ZSCORE_THRESHOLD,
) -> None:
    """Append valid actions whose amount is an outlier in their category to `PRICE_ALERTS`."""
    if not output.parts(ALERT_BASELINES):
        with output.change() as txn:
            txn.replace(ALERT_BASELINES, star.baselines)

    parsed_df = cleaning.parse_actions(cleaning.valid_actions(actions))
    scored_df = zscores.add_zscores(parsed_df, output.read(ALERT_BASELINES), "row_seq")
    alerts = scored_df.filter(is_outlier(ZSCORE, threshold))
    alerts = PRICE_ALERTS.conform(
        alerts.withColumnsRenamed({AMOUNT: "amount", ZSCORE: "zscore"})
    )
    # Spark's file sink keeps its own log of committed batches, so writes are exactly-once.
    sink_path = f"{output.folder}/{PRICE_ALERTS.name}.parquet"
    run_available_now(
        alerts.writeStream.format("parquet").option("path", sink_path),
        output,
        "price_alerts",
    )


def score_action_stream(
    actions: DataFrame,
    star: StarSchema,
    output: Store,
    contamination: float = rules.DEFAULT_CONTAMINATION,
) -> None:
    """Append each valid action's features, isolation forest score and flag to `ACTION_SCORES`."""
    if "stream_cutoff" not in output.notes:
        _train_model(star, output, contamination)
    model = detect.load_model(output, STREAM_MODEL)
    cutoff = output.notes["stream_cutoff"]
    baselines = output.read(MODEL_BASELINES)
    vendors = output.read(MODEL_VENDORS)

    def score_batch(txn: Transaction, batch_df: DataFrame) -> None:
        df = ensure_min_partitions(
            scratch.stage(filter_new_rows(batch_df, txn, ACTION_SCORES, "row_seq"))
        )
        batch_vendors = prefilter_by_batch_keys(
            vendors, "recipient_name", df, "recipient_name"
        )
        df = lookup(df, batch_vendors, "recipient_name", row_id="row_seq", how="left")
        df = zscores.add_zscores(df, baselines, "row_seq")
        txn.append(
            ACTION_SCORES,
            ACTION_SCORES.conform(flag_below_cutoff(model.score(df), cutoff)),
        )
        txn.compact(ACTION_SCORES)

    parsed_df = cleaning.parse_actions(cleaning.valid_actions(actions))
    projected_df = parsed_df.selectExpr(
        "row_seq", "recipient_name", CATEGORY, AMOUNT, "award_day_of_year"
    )
    run_available_now_to_store(projected_df, output, "scores", score_batch)


@scratch.temporary_stages()
def _train_model(star: StarSchema, output: Store, contamination: float) -> None:
    model, scored_df = fit_and_score(build_model_input(star).filter("NOT labelled"))
    deduped_vendors = first_per_group(
        star.vendors_with_frequency(), ["recipient_name"], "vendor_id"
    )
    with output.change() as txn:
        detect.save_model(txn, model, STREAM_MODEL)
        txn.replace(MODEL_BASELINES, star.baselines)
        txn.replace(
            MODEL_VENDORS, deduped_vendors.select("recipient_name", "vendor_frequency")
        )
        txn.notes["stream_cutoff"] = compute_score_cutoff(scored_df, contamination)
