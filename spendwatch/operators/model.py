"""The anomaly model: imputation, scaling and isolation forest, all fitted on real records only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from spendwatch import rules
from spendwatch.operators.features import (
    FEATURES,
    Scaler,
    compute_median_day,
    with_features,
)
from spendwatch.operators.forest import fit_forest, forest_score
from spendwatch.operators.frames import ensure_min_partitions
from spendwatch.operators.quantiles import SKETCH_ACCURACY, exact_quantiles
from spendwatch.sources import scratch


@dataclass(frozen=True)
class Model:
    """The fitted state needed to score a row that has an amount and the `FEATURE_INPUTS`."""

    fill_day: float
    scaler: Scaler
    nodes: DataFrame

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        features: Sequence[str] = FEATURES,
        seed: int = rules.SEED,
    ) -> Model:
        """Fit the model in three passes. Any non-standard `features` must be in `training_df`."""
        fill_day = compute_median_day(training_df)
        features_df = with_features(training_df, fill_day)
        scaler = Scaler.fit(features_df, features)
        scaled_df = features_df.selectExpr("record_id", *scaler.expressions())
        nodes = fit_forest(scaled_df, features, "record_id", scaler.rows, seed=seed)
        return cls(fill_day, scaler, scratch.checkpoint(nodes))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the unscaled features and `if_score`."""
        scaled_features = dict(
            zip(self.scaler.features, map(expr, self.scaler.expressions()))
        )
        features_df = with_features(df, self.fill_day)
        return features_df.withColumn(
            "if_score", forest_score(self.nodes, scaled_features)
        )


def fit_and_score(
    df: DataFrame, features: Sequence[str] = FEATURES, seed: int = rules.SEED
) -> tuple[Model, DataFrame]:
    """Fit on the rows that are not `labelled`; return the model and all rows with `if_score`.

    Both the input and the scores are staged, so pass only the required columns.
    """
    with scratch.staged(df) as staged_df:
        model = Model.fit(staged_df.filter("NOT labelled"), features, seed)
        scored_df = model.score(ensure_min_partitions(staged_df)).selectExpr(
            *staged_df.columns, "if_score"
        )
        return model, scratch.stage(scored_df)


def validate_contamination(contamination: float) -> None:
    """Raise ValueError if `contamination` would flag no records or more than half of them."""
    if not 0 < contamination <= 0.5:
        raise ValueError(
            f"contamination must be above 0 and at most 0.5, not {contamination}"
        )


def compute_score_cutoff(
    scored_df: DataFrame,
    contamination: float = rules.DEFAULT_CONTAMINATION,
    exact: bool = True,
) -> float:
    """Return the `contamination` quantile of the real records' scores.

    If `exact` is False, it is estimated in a single pass with a rank error of at most 0.02%.
    """
    validate_contamination(contamination)
    real_df = scored_df.filter("NOT labelled")
    if exact:
        return exact_quantiles(real_df, "if_score", [contamination]).quantile(
            contamination
        )
    return real_df.approxQuantile("if_score", [contamination], 1 / SKETCH_ACCURACY)[0]


def flag_below_cutoff(scored_df: DataFrame, cutoff: float) -> DataFrame:
    """Add `cutoff` and `if_flagged`, which is true when the score is strictly below the cutoff."""
    return scored_df.withColumns(
        {"cutoff": lit(cutoff), "if_flagged": col("if_score") < cutoff}
    )
