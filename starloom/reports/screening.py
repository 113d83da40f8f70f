"""Payment screening: duplicate charges, heavy hitters, audit samples and outlier limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import try_int_to_date, is_valid_date
from starloom.functions.money import is_finite
from starloom.operators.clipping import sigma_clip
from starloom.operators.distributions import find_heavy_hitters
from starloom.operators.repeats import find_duplicate_candidates
from starloom.operators.sampling import stratified_sample
from starloom.star import Star


def find_duplicate_charges(staged_payments: DataFrame) -> DataFrame:
    """Find charges with the same customer, date, codes and amount but different payment IDs."""
    key_cols = [
        "token_customer",
        "payment_date",
        "currency_code",
        "gateway_code",
        "payment_method",
        "amount",
    ]
    valid_charges = (
        staged_payments.dropna(subset=["payment_id", "token_customer", "currency_code"])
        .where("amount > 0")
        .where(is_finite("amount") & is_valid_date("payment_date"))
    )
    return (
        find_duplicate_candidates(valid_charges, key_cols)
        .groupBy(*key_cols)
        .agg(
            F.expr("count(DISTINCT payment_id) AS charge_count"),
            F.expr("min(payment_id) AS first_payment_id"),
            F.expr("max(payment_id) AS last_payment_id"),
        )
        .where("charge_count > 1")
        .withColumn("payment_date", try_int_to_date("payment_date"))
    )


def find_heavy_hitter_tokens(
    staged_payments: DataFrame, one_in_n: int = 200
) -> DataFrame:
    """Find tokens on at least 1/`one_in_n` of payments, such as shared or reseller accounts."""
    heavy_hitters = find_heavy_hitters(staged_payments, "token_customer", one_in_n)
    return heavy_hitters.withColumnRenamed("row_count", "estimated_count")


def audit_draw(star: Star, one_in_n: int = 100, seed: int = 0) -> DataFrame:
    """Return a reproducible sample covering every gateway and currency stratum, however small."""
    strata = ["gateway_code", "currency_code"]
    payments = star.payments(*strata).select(
        "payment_id", *strata, "token_customer", "amount"
    )
    return stratified_sample(payments, strata, "payment_id", one_in_n, seed)


def normal_amounts(star: Star, num_sigmas: float = 3.0) -> DataFrame:
    """Compute outlier limits per currency and method by sigma-clipping logs of positive amounts."""
    group_cols = ["currency_code", "payment_method"]
    payments = star.payments(*group_cols).where(
        "currency_code IS NOT NULL AND amount > 0"
    )
    log_amounts = payments.where(is_finite("amount")).selectExpr(
        *group_cols, "ln(amount) AS log_amount"
    )
    return sigma_clip(log_amounts, group_cols, "log_amount", num_sigmas).selectExpr(
        *group_cols,
        "kept AS kept_count",
        "removed AS outlier_count",
        "passes AS rounds",
        f"exp(mean - {num_sigmas} * deviation) AS lower_limit",
        f"exp(mean + {num_sigmas} * deviation) AS upper_limit",
    )
