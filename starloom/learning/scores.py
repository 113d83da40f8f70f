"""Fraud and dispute risk models, trained on rows before a cutoff date and applied to the rest."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.learning.scorecard import fit_scorecard
from starloom.model import DISPUTE_JOIN_KEYS, PAYMENTS
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup_join
from starloom.operators.windows import cumulative_window
from starloom.reports.chargebacks import with_disputes
from starloom.runtime import materialize
from starloom.star import Star

_LOG_AMOUNT = "IF(amount < 1e16, ln(amount), NULL)"

# Notification lag is capped at about four months; longer lags are treated as equivalent.
FRAUD_NUMERIC_FEATURES = {
    "root_lag": "IF(lag_days >= 0, round(sqrt(least(lag_days, 120)), 1), NULL)",
    "relative_amount": "round(try_divide(log_amount - usual, spread), 1)",
}

# Amounts are never converted between currencies, so they are binned per currency.
RISK_BINS = {
    "amount_bin": f"concat_ws(':', currency_code, floor({_LOG_AMOUNT}))",
    "gateway_bin": "gateway_code",
    "method_bin": "payment_method",
    "traceable_bin": " AND ".join(
        f"{column} IS NOT NULL" for column in DISPUTE_JOIN_KEYS
    ),
    "customer_age_bin": "floor(ln(1 + day - first_day))",
    "dispute_share_bin": "floor(10 * nvl(earlier_notices, 0) / (payments_so_far + 3) + 0.5)",
}


def score_fraud(star: Star, cutoff: date) -> DataFrame:
    """Predict the probability that a chargeback is fraud from its amount and notification lag."""
    chargebacks = star.chargebacks(
        "payment_date", "notification_date", "currency_code"
    ).selectExpr(
        "chargebacks_id",
        "currency_code",
        "CASE is_fraud WHEN '1' THEN 1L WHEN '0' THEN 0L END AS label",
        _is_training_sql(cutoff),
        "datediff(notification_date, payment_date) AS lag_days",
        f"{_LOG_AMOUNT} AS log_amount",
    )
    stats_df = (
        chargebacks.where("is_training")
        .groupBy("currency_code")
        .agg(F.expr("avg(log_amount) AS usual"), F.expr("stddev(log_amount) AS spread"))
    )
    features_df = lookup_join(
        chargebacks, materialize(stats_df), ["currency_code"]
    ).selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in FRAUD_NUMERIC_FEATURES.items())
    )
    train_df = features_df.where("is_training AND label IS NOT NULL")
    scorecard = fit_scorecard(train_df, bins=[], measures=list(FRAUD_NUMERIC_FEATURES))
    scored_df = scorecard.score(features_df.where("NOT is_training"), "fraud_score")
    return scored_df.select("chargebacks_id", "label", "fraud_score")


def score_dispute_risk(star: Star, cutoff: date) -> DataFrame:
    """Predict the probability that a payment is disputed, using point-in-time features."""
    payments = star.flat(PAYMENTS).withColumn("day", F.unix_date("payment_date"))
    enriched_df = lookup_join(
        payments, materialize(_build_customer_history(star)), ["token_customer", "day"]
    )
    features_df = materialize(
        with_disputes(enriched_df, star).selectExpr(
            "payment_id",
            "bigint(disputed) AS label",
            _is_training_sql(cutoff),
            *(f"nvl(string({expr}), '') AS {name}" for name, expr in RISK_BINS.items()),
        )
    )
    scorecard = fit_scorecard(
        features_df.where("is_training"), bins=list(RISK_BINS), measures=[]
    )
    scored_df = scorecard.score(features_df.where("NOT is_training"), "risk_score")
    return scored_df.select("payment_id", "label", "risk_score")


def _is_training_sql(cutoff: date) -> str:
    return f"(payment_date < DATE '{cutoff}') IS TRUE AS is_training"


def _build_customer_history(star: Star) -> DataFrame:
    """Return first payment day, running payment count and prior chargebacks per token and payment day.

    Events are pre-aggregated by day, so even a skewed token's window has at most one row per day.
    """
    event_dfs = [
        star.payments("payment_date").selectExpr(
            "token_customer", "unix_date(payment_date) AS day", "1L AS payments"
        ),
        star.chargebacks("notification_date").selectExpr(
            "token_customer", "unix_date(notification_date) AS day", "1L AS notices"
        ),
    ]
    keys = ["token_customer", "day"]
    count_exprs = (F.sum(name).alias(name) for name in ("payments", "notices"))
    daily_df = union_all(event_dfs).dropna(subset=keys).groupBy(*keys).agg(*count_exprs)
    window = Window.partitionBy("token_customer").orderBy("day")
    history_cols = {
        "first_day": F.expr("min(IF(payments > 0, day, NULL))").over(
            cumulative_window(window, 0)
        ),
        "payments_so_far": F.sum("payments").over(cumulative_window(window, 0)),
        "earlier_notices": F.sum("notices").over(cumulative_window(window, -1)),
    }
    return (
        daily_df.withColumns(history_cols)
        .where("payments > 0")
        .select(*keys, *history_cols)
    )
