"""Tune detector thresholds using injected labels or analyst verdicts.

A threshold only changes the score cutoff, so the isolation forest is fitted once and all
candidates are evaluated in a single pass over its scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    desc,
    expr,
    lit,
    max_by,
    struct,
)

from spendwatch import rules
from spendwatch.functions.arithmetic import percent, rounded_percent
from spendwatch.operators.evaluation import f1_score
from spendwatch.operators.quantiles import exact_quantiles
from spendwatch.schema import ZSCORE
from spendwatch.sources import scratch

CONTAMINATION_CANDIDATES = tuple(step / 100 for step in range(1, 16))
MAX_FLAG_RATE = 0.10

# Parameter grid for retuning, ordered from the defaults to the strictest values.
STRICTER_CONTAMINATIONS = (0.05, 0.04, 0.03, 0.02, 0.01)
STRICTER_THRESHOLDS = (3.0, 3.5, 4.0, 4.5, 5.0, 6.0, 8.0, 10.0)
MIN_REVIEWED = 30
# Critical value for a one-sided z-test at the 1% significance level.
CRITICAL_Z = 2.33

_FLAGGED_BY_FOREST = "forest > notches[0]"
_FLAGGED_BY_ZSCORE = "zscore > notches[1]"
_REVIEWED = "is_actionable IS NOT NULL"


def tune_contamination(
    scored: DataFrame, candidates: Sequence[float] = CONTAMINATION_CANDIDATES
) -> tuple[float, DataFrame]:
    """Return the contamination that best detects labelled records, and metrics for each candidate.

    Selects the highest F1 among candidates with a flag rate below `MAX_FLAG_RATE`, breaking ties
    by lowest contamination. Falls back to the default if none of them has a true positive.
    """
    quantiles = exact_quantiles(scored.filter("NOT labelled"), "if_score", candidates)
    metrics_sql = ", ".join(
        f"struct(CAST({value} AS decimal(5,3)) AS contamination, {cutoff!r}d AS cutoff,"
        f" count_if(if_score < {cutoff!r}d) AS flags,"
        f" count_if(if_score < {cutoff!r}d AND labelled) AS true_positives)"
        for value, cutoff in zip(candidates, map(quantiles.quantile, candidates))
    )
    f1 = f1_score(col("true_positives"), col("flags"), col("labelled_records"))
    report = scratch.checkpoint(
        scored.selectExpr(
            "count(*) AS total_records",
            "count_if(labelled) AS labelled_records",
            f"inline(array({metrics_sql}))",
        ).withColumns({"f1": f1, "flag_rate": expr("flags / total_records")})
    )
    eligible = report.filter(f"f1 > 0 AND flag_rate < {MAX_FLAG_RATE}d")
    best_row = eligible.orderBy(desc("f1"), "contamination").first()
    best = float(best_row.contamination) if best_row else rules.DEFAULT_CONTAMINATION
    other_columns = (name for name in report.columns if name != "contamination")
    return best, report.selectExpr(
        "contamination", *other_columns, f"contamination = {best} AS is_best"
    )


def tune_on_verdicts(
    scored: DataFrame,
    flags: DataFrame,
    target_pct: float = rules.ACTIONABILITY_TARGET_PCT,
    min_reviewed: int = MIN_REVIEWED,
    contaminations: Sequence[float] = STRICTER_CONTAMINATIONS,
    thresholds: Sequence[float] = STRICTER_THRESHOLDS,
) -> DataFrame:
    """Greedily tighten detector thresholds until the actionability rate reaches the target.

    Each record uses the latest verdict across its `flags`. Half of the verdicts form the tuning
    set. Starting from the first of `contaminations` and `thresholds`, each step moves the detector
    with the higher share of false positives to its next stricter value. When that detector cannot
    be tightened further, the other is tightened as long as the rate improves. Each step must
    retain at least `min_reviewed` verdicts.

    The other half is the holdout set. The best step is marked `is_chosen` only if the holdout flags
    it drops are significantly less actionable than those it keeps; otherwise step 0 is chosen.

    Returns one row per step, with metrics over all verdicts, the unbiased `held_out_rate_pct`, and
    `actionable_kept_pct`, which shows the cost as the share of step 0's actionable flags retained.
    """
    real_records = scored.filter("NOT labelled")
    verdicts = _get_latest_record_verdicts(flags)
    grid_results = _evaluate_parameter_grid(
        real_records, verdicts, target_pct, contaminations, thresholds
    )
    grid_results = scratch.checkpoint(grid_results)
    rows = grid_results.take(len(contaminations) * len(thresholds))
    path = _tighten_thresholds(
        {tuple(row.notches): row for row in rows}, target_pct / 100, min_reviewed
    )
    best_row = max(path, key=lambda row: _actionable_rate(row.steering))
    chosen_step = (
        path.index(best_row)
        if _is_significant_gain(path[0].held_out, best_row.held_out)
        else 0
    )

    held_out_rate = rounded_percent(
        col("held_out.actionable"), col("held_out.reviewed"), 1
    )
    visited = array(*(lit(row.notches) for row in path))
    step = (array_position(visited, col("notches")) - 1).cast("int")
    retained_pct = percent(col("actionable"), lit(path[0].actionable))
    return (
        grid_results.select(
            step.alias("step"), "*", retained_pct.alias("actionable_kept_pct")
        )
        .filter("step >= 0")
        .withColumns(
            {
                "held_out_rate_pct": held_out_rate,
                "is_chosen": col("step") == chosen_step,
            }
        )
        .drop("notches", "steering", "held_out")
        .orderBy("step")
    )


def with_stored_scores(records: DataFrame, flags: DataFrame) -> DataFrame:
    """Return each record with the most anomalous scores among its `flags`, or 0 for both if unflagged."""
    record_scores = flags.groupBy("record_id").agg(
        F.min("isolation_forest_score").cast("double").alias("if_score"),
        F.max(F.abs("zscore_deviation")).cast("double").alias(ZSCORE),
    )
    return (
        records.select("record_id", "labelled")
        .join(record_scores, "record_id", "left")
        .fillna(0.0)
    )


def _get_latest_record_verdicts(flags: DataFrame) -> DataFrame:
    verdict = col("analyst_feedback")
    latest_verdict = max_by(
        verdict == rules.ACTIONABLE, struct("feedback_timestamp", "flag_id")
    )
    reviewed_flags = flags.filter(verdict.isin(rules.ACTIONABLE, rules.NOT_ACTIONABLE))
    return reviewed_flags.groupBy("record_id").agg(
        latest_verdict.alias("is_actionable")
    )


def _evaluate_parameter_grid(
    real_records: DataFrame,
    verdicts: DataFrame,
    target_pct: float,
    contaminations: Sequence[float],
    thresholds: Sequence[float],
) -> DataFrame:
    """Compute flag and verdict metrics for each combination of contamination and z-score threshold.

    Records are pre-aggregated by how many of each detector's thresholds would flag them. All
    combinations are then evaluated against that small aggregate.
    """
    quantiles = exact_quantiles(real_records, "if_score", contaminations)
    cutoffs = [quantiles.quantile(value) for value in contaminations]
    forest_hits_sql = " + ".join(f"int(if_score < {cutoff!r}d)" for cutoff in cutoffs)
    zscore_hits_sql = " + ".join(
        f"int(abs({ZSCORE}) > {threshold})" for threshold in thresholds
    )
    grid_sql = ", ".join(
        f"(array({forest_index}, {zscore_index}), CAST({contaminations[forest_index]} AS decimal(5,3)),"
        f" {cutoffs[forest_index]!r}d, {thresholds[zscore_index]}d)"
        for forest_index, zscore_index in product(
            range(len(cutoffs)), range(len(thresholds))
        )
    )
    grid_columns = ["notches", "contamination", "cutoff", "zscore_threshold"]
    reviewed = _count_flagged(_REVIEWED)
    actionable = _count_flagged("is_actionable")
    rate = rounded_percent(actionable, reviewed, 1)
    return (
        real_records.selectExpr(
            "record_id", f"{forest_hits_sql} AS forest", f"{zscore_hits_sql} AS zscore"
        )
        .join(verdicts, "record_id", "left")
        .groupBy(
            "forest",
            "zscore",
            "is_actionable",
            expr("xxhash64(record_id) < 0 AS steers"),
        )
        .count()
        .selectExpr("*", f"inline(array({grid_sql})) AS ({', '.join(grid_columns)})")
        .groupBy(*grid_columns)
        .agg(
            _count_flagged("true").alias("flags"),
            reviewed.alias("reviewed"),
            actionable.alias("actionable"),
            _count_flagged("NOT is_actionable").alias("false_positives"),
            _false_positive_pct(_FLAGGED_BY_FOREST).alias("forest_false_pct"),
            _false_positive_pct(_FLAGGED_BY_ZSCORE).alias("zscore_false_pct"),
            rate.alias("actionability_rate_pct"),
            (rate >= target_pct).eqNullSafe(True).alias("target_met"),
            _verdict_counts("steers").alias("steering"),
            _verdict_counts("NOT steers").alias("held_out"),
        )
    )


def _count_flagged(
    condition: str, flagged_by: str = f"{_FLAGGED_BY_FOREST} OR {_FLAGGED_BY_ZSCORE}"
) -> Column:
    return expr(f"sum(IF(({flagged_by}) AND {condition}, count, 0))")


def _false_positive_pct(flagged_by: str, subset: str = "true") -> Column:
    false_positives, reviewed = (
        _count_flagged(f"{subset} AND {x}", flagged_by)
        for x in ("NOT is_actionable", _REVIEWED)
    )
    return percent(false_positives, reviewed)


def _verdict_counts(subset: str) -> Column:
    forest_fp_pct, zscore_fp_pct = (
        _false_positive_pct(x, subset) for x in (_FLAGGED_BY_FOREST, _FLAGGED_BY_ZSCORE)
    )
    return struct(
        _count_flagged(f"{subset} AND {_REVIEWED}").alias("reviewed"),
        _count_flagged(f"{subset} AND is_actionable").alias("actionable"),
        (coalesce(zscore_fp_pct, lit(0)) > coalesce(forest_fp_pct, lit(0))).alias(
            "zscore_worse"
        ),
    )


def _tighten_thresholds(
    grid_results: dict[tuple[int, int], Row], target: float, min_reviewed: int
) -> list[Row]:
    eligible = {
        indices: row
        for indices, row in grid_results.items()
        if row.reviewed >= max(min_reviewed, 1)
    }
    path = [grid_results[0, 0]]
    while not _exceeds_target(target, (current := path[-1]).steering):
        forest_index, zscore_index = current.notches
        preferred = eligible.get((forest_index + 1, zscore_index))
        fallback = eligible.get((forest_index, zscore_index + 1))
        if current.steering.zscore_worse:
            preferred, fallback = fallback, preferred
        if preferred:
            path.append(preferred)
        elif fallback and _actionable_rate(fallback.steering) > _actionable_rate(
            current.steering
        ):
            path.append(fallback)
        else:
            break
    return path


def _actionable_rate(counts: Row) -> float:
    return counts.actionable / max(counts.reviewed, 1)


def _exceeds_target(target: float, counts: Row) -> bool:
    """Check that the rate is at least one standard error above `target`, as a margin for new verdicts."""
    rate = _actionable_rate(counts)
    return rate - math.sqrt(rate * (1 - rate) / max(counts.reviewed, 1)) >= target


def _is_significant_gain(before: Row, after: Row) -> bool:
    """Test whether retained flags are more actionable than dropped ones (one-sided two-proportion z-test)."""
    dropped_count = before.reviewed - after.reviewed
    pooled_rate = _actionable_rate(before)
    if not (dropped_count and after.reviewed):
        return False
    rate_diff = (
        _actionable_rate(after) - (before.actionable - after.actionable) / dropped_count
    )
    standard_error = math.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / dropped_count + 1 / after.reviewed)
    )
    return rate_diff > CRITICAL_Z * standard_error
