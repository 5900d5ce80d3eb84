"""Z-scores of amounts within their industry category.

Statistics are aggregated and joined back to avoid skew: a window partitioned by category would
send every row of a large category to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from spendwatch.functions.arithmetic import round_double, rounded_mean, sample_stddev
from spendwatch.operators.joins import lookup
from spendwatch.schema import AMOUNT, CATEGORY, ZSCORE
from spendwatch.sources import scratch

ZSCORE_COLUMNS = ("category_mean", "category_std", ZSCORE)


def compute_category_baselines(df: DataFrame) -> DataFrame:
    """Compute and checkpoint the mean and sample standard deviation of amounts per category.

    `baseline_mean` and `baseline_std` are unrounded; `category_mean` and `category_std` are
    rounded to cents. Null category codes form their own group.
    """
    stddev = sample_stddev(AMOUNT)
    return scratch.checkpoint(
        df.filter(col(AMOUNT).isNotNull())
        .groupBy(CATEGORY)
        .agg(
            count("*").alias("baseline_records"),
            expr(f"double(sum({AMOUNT}) / count(*)) AS baseline_mean"),
            stddev.alias("baseline_std"),
            rounded_mean(AMOUNT, 2).cast("double").alias("category_mean"),
            round_double(stddev, 2).alias("category_std"),
        )
    )


def add_zscores(df: DataFrame, baselines: DataFrame, row_id: str) -> DataFrame:
    """Add the `ZSCORE_COLUMNS`. The z-score is rounded to 4 decimals, and is 0 if variance is zero."""
    zscore = expr(f"nvl(try_divide({AMOUNT} - baseline_mean, baseline_std), 0)")
    joined = lookup(
        df,
        baselines,
        CATEGORY,
        row_id=row_id,
        how="left",
        null_safe=True,
        measure=True,
        frequency="baseline_records",
    )
    scored = joined.withColumn(ZSCORE, round_double(zscore, 4))
    return scored.drop("baseline_records", "baseline_mean", "baseline_std")


def add_zscores_where(
    records: DataFrame, condition: str, baselines: DataFrame
) -> DataFrame:
    """Apply `add_zscores` to records that match the SQL `condition`; other records get nulls."""
    masked_columns = {
        name: expr(f"IF({condition}, {name}, NULL)") for name in ZSCORE_COLUMNS
    }
    return add_zscores(records, baselines, "record_id").withColumns(masked_columns)
