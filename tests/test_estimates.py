"""Test that approximate queries stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from spendwatch.operators import delivery, profile
from spendwatch.plans import (
    enrichment,
    enrichment_sql,
    profiling,
    profiling_sql,
)
from spendwatch.schema import AMOUNT, AWARD_ACTIONS
from tests.support import rows_of, run_sql


@pytest.fixture(params=["given", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_in_rank(estimate, values, probability):
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def assert_percentiles(estimates, amounts):
    expected_percentiles = [25, 50, 75, 90, 95, 99, 100] if len(amounts) else []
    assert [row[:2] for row in estimates] == [
        (percentile, len(amounts)) for percentile in expected_percentiles
    ]
    for percentile, _, estimate in estimates:
        assert_close_in_rank(estimate, amounts, percentile / 100)
        assert percentile < 100 or estimate == max(amounts)


def test_amount_percentiles(spark, folder):
    amounts = run_sql(folder, profiling_sql.SORTED_AMOUNTS)["amount"].to_pylist()
    assert_percentiles(
        rows_of(profiling.approx_amount_percentiles(spark, folder)), amounts
    )


def test_amount_percentiles_above_sketch_capacity(spark):
    amounts_df = spark.range(0, 400_000, numPartitions=16).selectExpr(
        f"id * id AS {AMOUNT}"
    )
    assert_percentiles(
        rows_of(profile.estimate_percentiles(amounts_df)), np.arange(400_000) ** 2
    )


def test_category_p99_is_within_rank_error(spark, folder):
    amounts = dict(
        zip(*run_sql(folder, enrichment_sql.CATEGORY_AMOUNTS).to_pydict().values())
    )
    estimates = rows_of(enrichment.approx_category_p99(spark, folder))
    assert len(estimates) == len(amounts)
    for code, count, mean, estimate in estimates:
        assert (count, mean) == (
            len(amounts[code]),
            pytest.approx(np.mean(amounts[code])),
        )
        assert_close_in_rank(estimate, amounts[code], 0.99)


def test_duplicates_do_not_change_distinct_counts_above_sketch_capacity(spark):
    select_exprs = (
        "id AS contract_award_unique_key",
        "id % 60000 AS recipient_name",
        f"5 AS {AMOUNT}",
    )
    actions_df = AWARD_ACTIONS.conform(spark.range(150_000).selectExpr(*select_exprs))
    baseline = delivery.estimate_agency_coverage(actions_df.coalesce(1)).first()
    with_duplicates = delivery.estimate_agency_coverage(
        actions_df.union(actions_df)
    ).first()
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((60_000, 150_000), rel=0.05)
    )
