"""Column expressions that format numbers and codes for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    create_map,
    format_number,
    initcap,
    length,
    lit,
    signum,
    translate,
    try_element_at,
    when,
)

from spendwatch import rules

NOT_AVAILABLE = "N/A"

# Display names of the flag types.
TYPE_LABELS = {
    "price_outlier": "Price Outlier",
    "price_outlier_yearend": "Price Outlier + Year-End",
    "yearend_cluster": "Year-End Cluster",
    "vendor_duplicate": "Vendor Duplicate",
    "isolation_forest": "IF Algorithm",
}

# Isolation forest scores below these thresholds are shown as strong and moderate, respectively.
STRONG_SCORE = -0.6
MODERATE_SCORE = -0.4


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Cast to double and format without commas, rounding the exact binary value half to even."""
    # Java treats the smallest midpoint (e.g. 0.0005) as a tie, though no double equals it exactly.
    midpoint = float(f"5e-{decimals + 1}")
    value = value.cast("double")
    value = when(
        F.abs(value) == midpoint, signum(value) * round(midpoint, decimals)
    ).otherwise(value)
    return call_function("format_number", value, lit("0." + "0" * decimals))


def money_text(amount: Column) -> Column:
    """Format an amount as currency, e.g. `$1.23M`, `$1.2K` or `$-1,234.50`. Nulls stay null."""
    dollars = amount.cast("double")
    return concat(
        lit("$"),
        when(
            amount >= 1_000_000, concat(format_fixed_point(dollars / 1e6, 2), lit("M"))
        )
        .when(amount >= 1_000, concat(format_fixed_point(dollars / 1e3, 1), lit("K")))
        .otherwise(format_number(amount, 2)),
    )


def rate_text(percentage: Column) -> Column:
    """Format a percentage, e.g. `5.25%`, `5.0%` or `0%`."""
    formatted = call_function("format_number", percentage, lit("0.0#"))
    return when(percentage == 0, "0%").otherwise(concat(formatted, lit("%")))


def truncate_text(text: Column, max_length: int) -> Column:
    """Keep the first `max_length` characters, appending `...` if the text was truncated."""
    return concat(
        text.substr(1, max_length), when(length(text) > max_length, "...").otherwise("")
    )


def severity(score: Column) -> Column:
    """Map an isolation forest score to `Strong`, `Moderate` or `Mild`. Nulls stay null."""
    return (
        when(score < STRONG_SCORE, "Strong")
        .when(score < MODERATE_SCORE, "Moderate")
        .when(score.isNotNull(), "Mild")
    )


def type_label(flag_type: Column) -> Column:
    """Map a flag type to its display name, leaving unknown types unchanged."""
    labels = create_map(*(lit(text) for pair in TYPE_LABELS.items() for text in pair))
    return coalesce(try_element_at(labels, flag_type), flag_type)


def review_state(verdict: Column) -> Column:
    """Map exact verdict values to `Pending`, `Actionable` or `Not Actionable`, others to null."""
    return when(verdict.isin(*rules.VERDICTS), initcap(translate(verdict, "_", " ")))


def or_not_available(text: Column) -> Column:
    """Replace nulls in `text` with `N/A`."""
    return coalesce(text, lit(NOT_AVAILABLE))
