"""Parsers for raw award string fields. Malformed values become null instead of raising."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    regexp_replace,
    when,
)

from spendwatch.schema import MONEY

# Null placeholders written by upstream tools. Matched exactly, before trimming whitespace.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property. Spark's `trim` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_PADDING = r"\p{IsWhite_Space}*+"
_DIGITS = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
# Limit the exponent length so that the cast cannot compute arbitrarily large powers of ten.
_NUMBER = rf"{_DIGITS}(?:[eE][+-]?0*[0-9]{{1,4}})?"
_ZERO_OR_UNDERFLOW = (
    rf"(?:{_DIGITS}[eE]-0*+[0-9]{{5,}}|[+-]?(?:0+\.?0*|\.0+)[eE]\+?[0-9]+)"
)
_DATE = rf"^{_PADDING}(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:[ T]|{_PADDING}\z)"

# Optional date formats, each with a regex and its year, month and day capture group indices.
DATE_FORMATS = {
    "month_first": ("([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})", (3, 1, 2)),
    "compact": ("(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})", (1, 2, 3)),
}


def field(col_name: str) -> Column:
    """Return the raw column with `NULL_TOKENS` replaced by null."""
    tokens_sql = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    quoted_name = "`" + col_name.replace("`", "``") + "`"
    return expr(f"IF({quoted_name} IN ({tokens_sql}), NULL, {quoted_name})")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace from `text`."""
    return btrim(text, lit(WHITE_SPACE))


def parse_money(col_name: str) -> Column:
    """Parse an amount in decimal or scientific notation, rounding to cents half away from zero."""
    return _parse_decimal(col_name, MONEY)


def parse_integer(col_name: str) -> Column:
    """Parse a number and truncate it to an int (`2023.0` becomes 2023); null on overflow."""
    return _parse_decimal(col_name, "decimal(38,27)").try_cast("int")


def parse_date(col_name: str, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a raw column as a date, ignoring any time component.

    Accepts `YYYY-MM-DD` and any `DATE_FORMATS` named in `extra_formats`.
    """
    text = col(col_name)
    date_text = when(octet_length(text) == 10, text).otherwise(
        strip(text).substr(1, 10)
    )
    iso_date = when(text.rlike(_DATE), date_text.try_cast("date"))
    return coalesce(iso_date, *(parse_date_as(col_name, fmt) for fmt in extra_formats))


def parse_date_as(col_name: str, date_format: str) -> Column:
    """Parse a raw column as a date using a single format from `DATE_FORMATS`."""
    if date_format not in DATE_FORMATS:
        raise ValueError(
            f"unknown date format {date_format!r}; choose from {list(DATE_FORMATS)}"
        )
    pattern, groups = DATE_FORMATS[date_format]
    anchored_pattern = rf"(?s)^{_PADDING}{pattern}(?:[ T].*+|{_PADDING})\z"
    reordered = regexp_replace(
        col_name, anchored_pattern, "-".join(f"${group}" for group in groups)
    )
    return when(col(col_name).rlike(anchored_pattern), reordered.try_cast("date"))


def is_below(col_name: str, threshold: int) -> Column:
    """Check whether the unrounded amount is below a positive whole-dollar threshold.

    Returns null for malformed values. Amounts that round up to the threshold, such as 0.995, count
    as below it. They are detected by their leading digits, which match the threshold minus one
    cent regardless of precision or exponent.
    """
    prefix_pattern = "[.]?".join(str(threshold * 100 - 1))
    matches_prefix = col(col_name).rlike(rf"^{_PADDING}\+?[0.]*{prefix_pattern}")
    return parse_money(col_name) < when(
        matches_prefix, expr(f"{threshold}.01")
    ).otherwise(threshold)


def _parse_decimal(col_name: str, data_type: str) -> Column:
    """Parse a decimal. Nearly all values match the first branch, a fast path with no trimming."""
    text = col(col_name)
    return (
        when(text.rlike(rf"^{_DIGITS}\z"), text)
        .when(text.rlike(rf"^{_PADDING}{_ZERO_OR_UNDERFLOW}{_PADDING}\z"), "0")
        .when(text.rlike(rf"^{_PADDING}{_NUMBER}{_PADDING}\z"), strip(text))
        .try_cast(data_type)
    )
