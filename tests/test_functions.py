"""Test column expressions against Python's own parsing, rounding and formatting."""

from __future__ import annotations

import datetime
import random
import sys
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from spendwatch.functions import arithmetic, formatting, parsing, predicates
from tests.support import create_df_from_tuples


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_df_from_tuples(spark, enumerate(values), at="int", value=data_type)
    return [
        row[0] for row in df.orderBy("at").select(column_fn(col("value"))).collect()
    ]


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_null_tokens_are_matched_exactly(spark):
    cases = {
        **dict.fromkeys(parsing.NULL_TOKENS),
        " NA": " NA",
        "Null": "Null",
        " ": " ",
    }
    assert_cases(spark, lambda _: parsing.field("value"), cases)


def test_strip_trims_all_unicode_whitespace_and_preserves_other_characters(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    unchanged = ["\N{ZERO WIDTH SPACE}a", "a\x1f", "\x00a"]
    cases = {
        **{f"{c}a{c}b{c}{c}": f"a{c}b" for c in spaces},
        **{text: text for text in unchanged},
    }
    assert_cases(spark, parsing.strip, cases)


def test_parse_money_rounds_to_cents_and_returns_null_for_invalid_input(spark):
    valid = {
        "12": "12.00",
        " -3.505\n": "-3.51",
        ".75": "0.75",
        "4100.": "4100.00",
        "1E+3": "1000.00",
        "2.675": "2.68",
        "1.00499999999999999999999999999999999999999999": "1.00",
        "9999999999999999.99": "9999999999999999.99",
        "1e-999999999": "0.00",
        "0e99": "0.00",
    }
    invalid = [
        "",
        "1,250.00",
        "$8",
        "1d",
        "inf",
        "NaN",
        "9e99",
        "1e999999999",
        "1e16",
        "1 2",
        "１",
    ]
    cases = {
        **{text: Decimal(amount) for text, amount in valid.items()},
        **dict.fromkeys(invalid),
    }
    assert_cases(spark, lambda _: parsing.parse_money("value"), cases)


@pytest.mark.parametrize("limit", [1, 10, 250])
def test_minimum_is_checked_before_rounding(spark, limit):
    decimals = [
        f"{limit - 1}.995",
        f"{limit - 1}.{'9' * 60}",
        f"{limit}",
        f"{limit}.004",
    ]
    decimals += ["99.5", "-999"]
    inputs = (
        decimals
        + [f"{Decimal(text):e}" for text in decimals]
        + [f"{limit * 1000 - 1}e-3"]
    )
    cases = {**{text: Decimal(text) < limit for text in inputs}, "junk": None}
    assert_cases(spark, lambda _: parsing.is_below("value", limit), cases)


def test_integers_are_truncated(spark):
    cases = {
        "2023.0": 2023,
        "2023.999": 2023,
        "2.024e3": 2024,
        "-0.9": 0,
        "2147483648": None,
    }
    assert_cases(spark, lambda _: parsing.parse_integer("value"), cases)


def test_parse_date_requires_valid_iso_date(spark):
    leap_day = datetime.date(2024, 2, 29)
    variants = [
        "2024-02-29",
        "\t2024-02-29 ",
        "2024-02-29\n",
        "2024-02-29T25:61",
        "2024-02-29 x",
    ]
    valid = dict.fromkeys(variants, leap_day)
    invalid = [
        "2023-02-29",
        "2024-02",
        "2024-2-29",
        "02/29/2024",
        "2024-02-290",
        "0000-01-01",
        "2024",
    ]
    assert_cases(
        spark,
        lambda _: parsing.parse_date("value"),
        {**valid, **dict.fromkeys(invalid)},
    )


def test_doubles_round_half_away_from_zero(spark):
    rng = random.Random(0)
    values = [rng.randrange(-(10**7), 10**7) / 10**5 for _ in range(3000)] + [-0.00001]
    expected = [
        float(Decimal(str(v)).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for v in values
    ]
    rounded = evaluate(
        spark, lambda value: arithmetic.round_double(value, 4), values, "double"
    )
    assert rounded == expected
    assert str(rounded[-1]) == "0.0"


def test_rounding_does_not_overflow(spark):
    cases = {-1.5e18: pytest.approx(-1.5e18), None: None}
    assert_cases(
        spark, lambda value: arithmetic.round_double(value, 4), cases, "double"
    )


def test_stddev_of_constant_values_is_zero_across_partitions(spark):
    constant_df = spark.range(0, 1003, numPartitions=7).selectExpr(
        "0.1d + 19.89d AS value"
    )
    assert constant_df.agg(arithmetic.sample_stddev("value")).first()[0] == 0


def test_money_matches_python_formatting(spark):
    rng = random.Random(0)
    ties = [
        Decimal(rng.randrange(1, 40_000) * unit)
        for unit in (50, 5000)
        for _ in range(1500)
    ]
    edge_cases = map(
        Decimal, ["-1234.50", "0", "999.99", "1000", "999999.99", "1000000", "5e12"]
    )

    def format_expected(amount: Decimal) -> str:
        if amount >= 1_000_000:
            return f"${float(amount) / 1e6:.2f}M"
        return f"${float(amount) / 1e3:.1f}K" if amount >= 1000 else f"${amount:,.2f}"

    cases = {amount: format_expected(amount) for amount in (*ties, *edge_cases)}
    assert_cases(spark, formatting.money_text, {**cases, None: None}, "decimal(18,2)")


@pytest.mark.parametrize("decimals", [1, 3])
def test_format_fixed_point_rounds_by_binary_value(spark, decimals):
    cases = {n / 2000: f"{n / 2000:.{decimals}f}" for n in range(-2000, 9000)}
    assert_cases(
        spark,
        lambda value: formatting.format_fixed_point(value, decimals),
        cases,
        "double",
    )


def test_rate_text_drops_trailing_zero_in_second_decimal_place(spark):
    cases = {
        0.0: "0%",
        5.0: "5.0%",
        5.2: "5.2%",
        5.25: "5.25%",
        0.05: "0.05%",
        1200.0: "1200.0%",
    }
    assert_cases(spark, formatting.rate_text, cases, "double")


def test_yearend_window_bounds_are_inclusive(spark):
    cases = {242: False, 243: True, 273: True, 274: False, None: False}
    assert_cases(spark, lambda _: predicates.is_yearend("value"), cases, "int")


def test_outlier_threshold_is_exclusive_and_two_sided(spark):
    cases = {3.0: False, 3.0001: True, -3.0: False, -3.5: True, None: False}
    assert_cases(spark, lambda _: predicates.is_outlier("value"), cases, "double")
