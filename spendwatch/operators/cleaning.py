"""Clean raw, string-typed award actions into one typed and normalised row per award.

`clean_actions` chains the steps. Only the three fields needed for validation are read before
deduplication, so the other fields are parsed only for the retained rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofyear,
    expr,
    lit,
    min_by,
    month,
    upper,
    when,
)

from spendwatch import rules
from spendwatch.functions.parsing import (
    field,
    is_below,
    parse_date,
    parse_date_as,
    parse_integer,
    parse_money,
    strip,
)
from spendwatch.operators.joins import lookup
from spendwatch.operators.quantiles import nth_smallest
from spendwatch.operators.ranking import first_per_group, with_row_number
from spendwatch.operators.sieve import split_by_bloom_filter
from spendwatch.schema import (
    AMOUNT,
    CATEGORY,
    MAX_KEY_LENGTH,
    REQUIRED_AWARD_FIELDS,
    MAX_TEXT_LENGTH,
)
from spendwatch.sources import scratch

AWARD_KEY = "contract_award_unique_key"
AMOUNT_FIELDS = (
    AMOUNT,
    "current_total_value_of_award",
    "potential_total_value_of_award",
)
DATE_FIELDS = (
    "action_date",
    "period_of_performance_start_date",
    "period_of_performance_current_end_date",
)
CLEAN_COLUMNS = (
    "award_id",
    "row_seq",
    "award_id_piid",
    "recipient_name",
    "recipient_name_raw",
    "recipient_state_code",
    *AMOUNT_FIELDS,
    *DATE_FIELDS,
    "award_day_of_year",
    "award_month",
    "fiscal_year",
    "awarding_agency_name",
    "funding_agency_name",
    "award_type",
    CATEGORY,
    "naics_description",
    "source_file",
)
CHUNK_ROWS = 10_000


def award_id() -> Column:
    """Return the award key of a raw action, truncated to its stored length."""
    return field(AWARD_KEY).substr(1, MAX_KEY_LENGTH)


def vendor_name() -> Column:
    """Return the vendor name normalised for storage. Whitespace-only names become empty strings."""
    return upper(strip(field("recipient_name"))).substr(1, MAX_TEXT_LENGTH)


def category() -> Column:
    """Return the six-character industry code of a raw action."""
    return strip(field(CATEGORY)).substr(1, 6)


def rejection_reason(min_amount: int = rules.MINIMUM_AMOUNT) -> Column:
    """Return the first validation failure of a raw action, or null if it is valid."""
    return coalesce(
        when(field("recipient_name").isNull(), "missing_name"),
        when(field(AMOUNT).isNull(), "missing_amount"),
        when(parse_money(AMOUNT).isNull(), "bad_amount"),
        when(is_below(AMOUNT, min_amount), "below_minimum"),
        when(field(AWARD_KEY).isNull(), "missing_key"),
    )


def is_valid(min_amount: int = rules.MINIMUM_AMOUNT) -> Column:
    """Return true if a raw action has no `rejection_reason`, and false or null otherwise."""
    has_key_and_name = (
        field(AWARD_KEY).isNotNull() & field("recipient_name").isNotNull()
    )
    return has_key_and_name & ~is_below(AMOUNT, min_amount)


def valid_actions(
    actions: DataFrame, min_amount: int = rules.MINIMUM_AMOUNT
) -> DataFrame:
    """Keep actions with a key, a vendor name and at least `min_amount` dollars; add `award_id`."""
    return actions.filter(is_valid(min_amount)).withColumn("award_id", award_id())


def deduplicate_by_award(
    valid_df: DataFrame, scope: Sequence[str] = (), use_bloom_filter: bool = False
) -> DataFrame:
    """Keep the earliest action for each combination of award and `scope` columns.

    With `use_bloom_filter`, an extra pass over the keys lets single-action awards skip the shuffle.
    """
    keys = ["award_id", *scope]
    if not use_bloom_filter:
        return first_per_group(valid_df, keys, "row_seq")
    candidates, unique_actions = split_by_bloom_filter(
        valid_df, _find_duplicate_awards(valid_df), "award_id"
    )
    return unique_actions.unionByName(first_per_group(candidates, keys, "row_seq"))


def parse_amounts(actions: DataFrame) -> DataFrame:
    """Parse the three total amount fields to cent precision."""
    return actions.withColumns({name: parse_money(name) for name in AMOUNT_FIELDS})


def normalize_text(actions: DataFrame) -> DataFrame:
    """Set missing text fields to null; strip, upper-case and truncate those used for matching."""
    strip_columns = (
        "recipient_name_raw",
        "awarding_agency_name",
        "funding_agency_name",
    )
    verbatim_columns = ("award_id_piid", "award_type", "naics_description")
    return actions.withColumns(
        {
            "recipient_name": vendor_name(),
            "recipient_state_code": upper(strip(field("recipient_state_code"))).substr(
                1, 2
            ),
            CATEGORY: category(),
            **{name: strip(field(name)) for name in strip_columns},
            **{name: field(name) for name in verbatim_columns},
        }
    )


def parse_dates(actions: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the three date fields using ISO format or one of `date_formats`."""
    return actions.withColumns(
        {name: parse_date(name, date_formats) for name in DATE_FIELDS}
    )


def detect_date_format(name: str, date_formats: Sequence[str] = ()) -> Column:
    """Classify a raw date's format as `iso`, one of `date_formats`, `missing` or `junk`."""
    return coalesce(
        when(parse_date(name).isNotNull(), "iso"),
        *(when(parse_date_as(name, fmt).isNotNull(), fmt) for fmt in date_formats),
        when(field(name).isNull(), "missing").otherwise("junk"),
    )


def with_calendar(
    dated: DataFrame, default_year: int = rules.DEFAULT_FISCAL_YEAR
) -> DataFrame:
    """Add the day of year and month of the parsed action date, and the reported fiscal year."""
    reported_year = parse_integer("action_date_fiscal_year")
    return dated.withColumns(
        {
            "award_day_of_year": dayofyear("action_date"),
            "award_month": month("action_date"),
            "fiscal_year": coalesce(reported_year, lit(default_year)),
        }
    )


def parse_actions(valid_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse and normalise all fields of valid actions, and select `CLEAN_COLUMNS`."""
    return (
        valid_df.transform(parse_amounts)
        .transform(normalize_text)
        .transform(parse_dates, date_formats)
        .transform(with_calendar)
        .selectExpr(*CLEAN_COLUMNS)
    )


def clean_actions(
    actions: DataFrame,
    scope: Sequence[str] = (),
    date_formats: Sequence[str] = (),
    use_bloom_filter: bool = False,
) -> DataFrame:
    """Return the first valid action per award (and per value of `scope`) as a typed row."""
    return parse_actions(
        deduplicate_by_award(valid_actions(actions), scope, use_bloom_filter),
        date_formats,
    )


def rejected_actions(actions: DataFrame) -> DataFrame:
    """Return the raw actions that `clean_actions` drops, with a `reason` column.

    For duplicates, `kept_row_seq` identifies the action that was retained.
    """
    valid_df = valid_actions(actions)
    duplicate_awards = _find_duplicate_awards(valid_df)
    candidates, _ = split_by_bloom_filter(valid_df, duplicate_awards, "award_id")
    duplicates = (
        lookup(
            candidates,
            duplicate_awards,
            "award_id",
            row_id="row_seq",
            frequency="_actions",
        )
        .filter("row_seq > kept_row_seq")
        .withColumn("reason", lit("duplicate_award"))
        .drop("award_id", "_actions")
    )
    invalid_df = actions.withColumn("reason", rejection_reason()).filter(
        "reason IS NOT NULL"
    )
    return invalid_df.unionByName(duplicates, allowMissingColumns=True)


def deduplicate_within_chunks(
    actions: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Keep the first valid action per award within each chunk of `chunk_rows` rows of a file.

    This matches the grain of a chunked loader that does not deduplicate across chunks. Invalid
    rows count towards the chunk size.
    """
    projected_df = actions.selectExpr("source_file", "row_seq", *REQUIRED_AWARD_FIELDS)
    chunk_no = expr(f"(position - 1) DIV {chunk_rows} + 1 AS chunk_no")
    return (
        valid_actions(with_row_number(projected_df, ["row_seq"], within="source_file"))
        .groupBy("source_file", chunk_no, "award_id")
        .agg(
            F.min("row_seq").alias("row_seq"),
            min_by(parse_money(AMOUNT), "row_seq").alias("amount"),
            count("*").alias("valid_actions"),
        )
    )


def limit_actions(actions: DataFrame, rows: int) -> DataFrame:
    """Return the first `rows` actions of the first file by name, without collecting them."""
    if rows < 1:
        raise ValueError("a sample needs at least one row")
    first_file = actions.agg(F.min("source_file")).first()[0]
    file_actions = actions.filter(col("source_file") == first_file)
    return file_actions.filter(
        col("row_seq") <= nth_smallest(file_actions, "row_seq", rows)
    )


def _find_duplicate_awards(valid_df: DataFrame) -> DataFrame:
    """Return duplicated awards with their row count (`_actions`) and first row (`kept_row_seq`)."""
    awards = valid_df.groupBy("award_id").agg(
        F.min("row_seq").alias("kept_row_seq"), count("*").alias("_actions")
    )
    return scratch.stage(awards.filter("_actions > 1"))
