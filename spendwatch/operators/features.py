"""Feature engineering and scaling for the Isolation Forest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, log1p

from spendwatch.functions.predicates import is_yearend
from spendwatch.operators.quantiles import exact_quantiles
from spendwatch.operators.star import StarSchema
from spendwatch.schema import AMOUNT, ZSCORE

FEATURES = ("log_amount", "zscore", "log_vendor_freq", "day_of_year", "is_yearend")

# Source columns for the features, in addition to the amount.
FEATURE_INPUTS = (ZSCORE, "vendor_frequency", "award_day_of_year")


def build_model_input(
    star: StarSchema, *columns: str, score_labelled: bool = False
) -> DataFrame:
    """Return the usable records with their feature inputs and any additional `columns`.

    With `score_labelled`, injected records also get a z-score based on the real data's statistics.
    """
    required_cols = dict.fromkeys(
        ("record_id", "labelled", AMOUNT, *FEATURE_INPUTS, *columns)
    )
    return star.usable(*required_cols, score_labelled=score_labelled).selectExpr(
        *required_cols
    )


def compute_median_day(training_df: DataFrame) -> float:
    """Return the median award day of year for imputing nulls, or 0 if there are no values."""
    quantiles = exact_quantiles(training_df, "award_day_of_year", [0.5])
    return quantiles.quantile(0.5) if quantiles else 0.0


def with_features(df: DataFrame, fill_day: float) -> DataFrame:
    """Add the `FEATURES` columns. Null z-scores default to 0 and null vendor frequencies to 1."""
    return df.withColumns(
        {
            "log_amount": log1p(AMOUNT),
            "zscore": expr(f"nvl({ZSCORE}, 0d)"),
            "log_vendor_freq": expr("log1p(nvl(vendor_frequency, 1))"),
            "day_of_year": coalesce("award_day_of_year", lit(float(fill_day))),
        }
    ).withColumn("is_yearend", is_yearend("day_of_year").cast("double"))


@dataclass(frozen=True)
class Scaler:
    """Mean and population standard deviation of each feature over `rows` training rows."""

    rows: int
    means: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def fit(cls, training_df: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
        """Compute the feature statistics in one pass. Constant features get a scale of 1."""
        row_count, *stats = training_df.selectExpr(
            "count(*)",
            *(
                f"IF(min({x}) < max({x}), array(avg({x}), stddev_pop({x})),"
                f" array(nvl(min({x}), 0d), 1d))"
                for x in features
            ),
        ).first()
        means, scales = zip(*stats)
        return cls(row_count, dict(zip(features, means)), dict(zip(features, scales)))

    @property
    def features(self) -> list[str]:
        return list(self.means)

    def expressions(self) -> list[str]:
        """Return SQL expressions that standardise each feature, keeping its column name."""
        return [
            f"({x} - {self.means[x]!r}d) / {self.scales[x]!r}d AS {x}"
            for x in self.features
        ]
