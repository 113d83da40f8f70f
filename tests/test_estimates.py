"""Tests comparing sketches, samples and iterative outlier limits with exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from starloom.operators.sampling import stratified_sample
from starloom.plain_sql import with_shared_ctes
from starloom.reports import queries
from tests.compare import to_multiset, connect


@pytest.fixture(params=["sample", "odd", "odd as if large"])
def data_dir(request, data_root, odd_dir) -> str:
    if request.param == "odd as if large":
        request.getfixturevalue("as_if_large")
    return str(data_root / "sf0.1") if request.param == "sample" else odd_dir


def run_reference_sql(data_dir: str, statement: str) -> list[tuple]:
    return connect(data_dir).sql(with_shared_ctes(statement)).fetchall()


def test_approx_active_customers_are_close_to_exact_counts(spark, data_dir):
    expected = run_reference_sql(
        data_dir,
        """SELECT DISTINCT gateway_code, payment_date, count(*) OVER one,
               count(DISTINCT token_customer) OVER one, count(DISTINCT token_customer) OVER thirty
           FROM paid WHERE token_customer IS NOT NULL AND payment_date IS NOT NULL
           WINDOW one AS (PARTITION BY gateway_code, payment_date),
               thirty AS (PARTITION BY gateway_code ORDER BY payment_date
                   RANGE INTERVAL 29 DAY PRECEDING)""",
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_active_customers(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for gateway, day, payment_count, *customer_counts in expected:
        assert actual[gateway, day][0] == payment_count
        assert actual[gateway, day][1:] == pytest.approx(
            customer_counts, rel=0.04, abs=1
        )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    expected = run_reference_sql(
        data_dir,
        """SELECT currency_code, payment_method, list(amount ORDER BY amount)
           FROM paid WHERE isfinite(amount) GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_amount_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for currency, method, amounts in expected:
        count, *estimates = actual[currency, method]
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = np.flatnonzero(np.array(amounts) == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1


def test_outlier_limits_match_reference(spark, data_dir):
    expected = run_reference_sql(
        data_dir,
        """SELECT currency_code, payment_method, list(ln(amount)) FROM paid
           WHERE isfinite(amount) AND amount > 0 AND currency_code IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.amount_outlier_limits(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for currency, method, log_amounts in expected:
        inliers, iterations = np.array(log_amounts), 0
        while (
            outlier_mask := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
        ).any():
            inliers = inliers[~outlier_mask]
            iterations = iterations + 1
        with np.errstate(over="ignore"):
            limits = np.exp(inliers.mean() + np.array([-3, 3]) * inliers.std())
        assert actual[currency, method][:3] == (
            len(inliers),
            len(log_amounts) - len(inliers),
            iterations,
        )
        assert actual[currency, method][3:] == pytest.approx(tuple(limits), rel=1e-9)


def test_audit_sample_selects_one_percent_per_stratum(spark, data_dir):
    stratum_by_id = {
        row[0]: row[1:]
        for row in run_reference_sql(
            data_dir, "SELECT payment_id, gateway_code, currency_code FROM paid"
        )
    }
    stratum_sizes = Counter(stratum_by_id.values())
    sample = queries.audit_sample(spark, data_dir).collect()

    assert len({row.payment_id for row in sample}) == len(sample)
    assert all(
        stratum_by_id[row[0]] == row[1:3] and stratum_sizes[row[1:3]] == row[-1]
        for row in sample
    )
    expected = {
        stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()
    }
    assert Counter(row[1:3] for row in sample) == expected


def test_stratified_sample_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(100_000).selectExpr("id", "IF(id % 3 = 0, NULL, 'a') AS stratum")
    sampled_ids = to_multiset(stratified_sample(df, ["stratum"], "id", 50), "id")

    assert sampled_ids == to_multiset(
        stratified_sample(df.repartition(5), ["stratum"], "id", 50), "id"
    )
    assert sampled_ids != to_multiset(
        stratified_sample(df, ["stratum"], "id", 50, seed=1), "id"
    )
    decile_counts = Counter(row_id // 10_000 for (row_id,) in sampled_ids)
    assert all(140 < decile_counts[decile] < 260 for decile in range(10))
