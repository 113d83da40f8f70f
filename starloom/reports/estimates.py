"""Approximate metrics from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import is_finite
from starloom.star import Star

TRAILING_DAYS = 30
# 2 ** 14 registers give a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 4_000


def active_customers(star: Star) -> DataFrame:
    """Estimate daily and trailing 30-day distinct customers per gateway.

    Payments are aggregated once into daily HyperLogLog sketches, then merged for trailing counts.
    """
    return (
        star.dated_payments("gateway_code")
        .where("token_customer IS NOT NULL")
        .groupBy("gateway_code", "payment_date")
        .agg(
            F.expr("count(*) AS payment_count"),
            # Hash the token first because the sketch ignores empty strings.
            F.expr(
                f"hll_sketch_agg(xxhash64(token_customer), {REGISTER_BITS}) AS sketch"
            ),
        )
        .selectExpr(
            "gateway_code",
            "payment_date AS fecha",
            "payment_count",
            "hll_sketch_estimate(sketch) AS customers_1d",
            f"""hll_sketch_estimate(hll_union_agg(sketch) OVER (
                    PARTITION BY gateway_code ORDER BY unix_date(payment_date)
                    RANGE {TRAILING_DAYS - 1} PRECEDING)) AS customers_30d""",
        )
    )


def amount_quantiles(star: Star) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of finite amounts per currency and method."""
    group_keys = ["currency_code", "payment_method"]
    return (
        star.payments(*group_keys)
        .where(is_finite("amount"))
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS payment_count"),
            F.expr(
                f"percentile_approx(amount, array(0.5, 0.9, 0.99), {RANK_ACCURACY}) AS p"
            ),
        )
        .selectExpr(
            *group_keys, "payment_count", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )
