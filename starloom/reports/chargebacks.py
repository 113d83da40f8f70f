"""Chargeback reports: dispute rates, payment matching and development over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_start, calendar_months_between
from starloom.functions.money import MONEY, sum_totals
from starloom.model import CHARGEBACKS, DISPUTE_JOIN_KEYS, NOT_DEBITED_DATE, PAYMENTS
from starloom.operators.calendars import build_date_spine
from starloom.operators.distributions import histogram, quantile
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup_join
from starloom.operators.pairing import match_by_rank
from starloom.runtime import materialize
from starloom.star import Star

_SHARED_COLUMNS = ("payment_date", "currency_code")
_KEY_NOT_NULL = " AND ".join(f"{column} IS NOT NULL" for column in DISPUTE_JOIN_KEYS)


def with_disputes(payments: DataFrame, star: Star) -> DataFrame:
    """Flag decoded payments that match any chargeback (`disputed`) or a fraud one (`fraud`)."""
    disputes = (
        star.chargebacks(*_SHARED_COLUMNS)
        .groupBy(*DISPUTE_JOIN_KEYS)
        .agg(F.expr("bool_or(is_fraud <=> '1') AS fraud"))
    )
    joined_df = lookup_join(payments, disputes, DISPUTE_JOIN_KEYS)
    return joined_df.withColumn("disputed", F.isnotnull("fraud")).fillna(False, "fraud")


def monthly_rates(star: Star) -> DataFrame:
    """Compute chargeback and fraud rates by payment month and currency."""
    payment_totals = star.totals(PAYMENTS, *_SHARED_COLUMNS).toDF(
        *_SHARED_COLUMNS, "payments", "paid"
    )
    chargeback_totals = star.totals(
        CHARGEBACKS, *_SHARED_COLUMNS, frauds="is_fraud = '1'"
    )
    return (
        union_all([payment_totals, chargeback_totals])
        .where("payment_date IS NOT NULL")
        .groupBy(month_start("payment_date").alias("payment_month"), "currency_code")
        .agg(
            F.expr("nvl(sum(payments), 0) AS payment_count"),
            F.expr("nvl(sum(row_count), 0) AS chargeback_count"),
            F.expr("nvl(sum(frauds), 0) AS fraud_count"),
            sum_totals("paid").alias("paid_amount"),
            sum_totals("total").alias("disputed_amount"),
        )
        .selectExpr(
            "*",
            "try_divide(chargeback_count, payment_count) AS chargeback_rate",
            "try_divide(fraud_count, payment_count) AS fraud_rate",
        )
    )


def gateway_rates(star: Star) -> DataFrame:
    """Compute dispute rates by gateway and method, which are recorded only on payments."""
    return (
        with_disputes(star.flat(PAYMENTS), star)
        .groupBy("gateway_code", "payment_method")
        .agg(
            F.expr("count(*) AS payment_count"),
            F.expr("count_if(disputed) AS disputed_count"),
            F.expr("count_if(fraud) AS fraud_count"),
        )
        .selectExpr("*", "disputed_count / payment_count AS dispute_rate")
    )


def matched_payments(star: Star) -> DataFrame:
    """Match each chargeback to its payment, pairing rows with equal join keys in ID order."""
    chargebacks = star.chargebacks(*_SHARED_COLUMNS).withColumnRenamed(
        "chargebacks_id", "id"
    )
    payments = star.payments(*_SHARED_COLUMNS).withColumnRenamed("payment_id", "id")
    pairs = match_by_rank(
        chargebacks.where(_KEY_NOT_NULL),
        payments.where(_KEY_NOT_NULL),
        DISPUTE_JOIN_KEYS,
    )
    null_key_df = chargebacks.where(f"NOT ({_KEY_NOT_NULL})").selectExpr(
        "id", "0L AS candidate_count"
    )
    return union_all([pairs, null_key_df]).selectExpr(
        "id AS chargebacks_id",
        "partner_id AS payment_id",
        "candidate_count",
        """CASE WHEN partner_id IS NOT NULL THEN 'matched'
                WHEN candidate_count = 0 THEN 'no_candidate'
                ELSE 'surplus' END AS status""",
    )


def lag_statistics(star: Star) -> DataFrame:
    """Summarize payment-to-notification and notification-to-debit days, with exact quantiles."""
    date_columns = ("payment_date", "notification_date", "debit_date")
    paid, notified, debited = (
        f"nullif({column}, {NOT_DEBITED_DATE})" for column in date_columns
    )
    lags = star.chargebacks("currency_code", *date_columns).selectExpr(
        "currency_code",
        "is_fraud",
        f"""stack(2, 'to_notification', bigint(datediff({notified}, {paid})),
                     'to_debit', bigint(datediff({debited}, {notified}))) AS (stage, days)""",
    )
    group_keys = ["currency_code", "is_fraud", "stage"]
    return (
        histogram(lags.where("days IS NOT NULL"), group_keys, "days")
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(frequency) AS chargeback_count"),
            F.expr("sum(days * frequency) / sum(frequency) AS mean_days"),
            quantile("days", 50).alias("median_days"),
            quantile("days", 90).alias("p90_days"),
            F.expr("max(days) AS max_days"),
        )
    )


def open_by_day(star: Star) -> DataFrame:
    """Return the daily balance of notified but not yet debited chargebacks per currency.

    Each chargeback contributes a positive delta when it opens and a negative one when it closes.
    A running sum of the deltas avoids exploding each chargeback into one row per open day.
    """
    openings = materialize(
        star.totals(CHARGEBACKS, "currency_code", "notification_date", "debit_date")
        .where(f"notification_date <> {NOT_DEBITED_DATE}")
        .withColumnsRenamed({"notification_date": "fecha", "row_count": "count"})
    )
    closings = openings.where(f"debit_date <> {NOT_DEBITED_DATE}").selectExpr(
        "currency_code",
        "greatest(fecha, debit_date) AS fecha",
        "-count AS count",
        "-total AS total",
    )
    date_spine = build_date_spine(openings, ["currency_code"], "fecha").selectExpr(
        "*", "true AS shown"
    )
    running_window = "OVER (PARTITION BY currency_code ORDER BY fecha)"
    return (
        union_all([openings, closings, date_spine])
        .groupBy("currency_code", "fecha")
        .agg(
            F.expr("bool_or(shown) AS shown"),
            F.expr("coalesce(sum(count), 0) AS count"),
            sum_totals("total").alias("total"),
        )
        .selectExpr(
            "*",
            f"sum(count) {running_window} AS open_count",
            f"CAST(sum(total) {running_window} AS {MONEY}) AS open_amount",
        )
        .where("shown")
        .select("currency_code", "fecha", "open_count", "open_amount")
    )


def vintage(star: Star) -> DataFrame:
    """Compute cumulative chargeback counts and rates by payment month and age in months."""
    monthly_payments = (
        star.daily_payments()
        .groupBy(month_start("payment_date").alias("payment_month"))
        .agg(F.expr("sum(row_count) AS payment_count"))
    )
    return _build_development_triangle(
        monthly_payments, _count_new_chargebacks(star)
    ).selectExpr(
        "payment_month",
        "age_months",
        "payment_count",
        "new_chargebacks",
        "cumulative_chargebacks",
        "cumulative_chargebacks / payment_count AS cumulative_rate",
    )


def ultimate_counts(star: Star) -> DataFrame:
    """Estimate the ultimate chargeback count per payment month with the chain-ladder method."""
    incremental_counts = _count_new_chargebacks(star)
    triangle = _build_development_triangle(
        incremental_counts.select("payment_month").distinct(), incremental_counts
    )
    # Estimate each age-to-age factor from the payment months that have reached that age.
    current_total = "sum(cumulative_chargebacks)"
    previous_total = "sum(cumulative_chargebacks - new_chargebacks)"
    factors_to_ultimate = (
        triangle.where("age_months > 0")
        .groupBy("age_months")
        .agg(
            F.expr(
                f"coalesce(try_divide({current_total}, {previous_total}), 1) AS factor"
            )
        )
        .selectExpr("explode(sequence(0L, age_months - 1)) AS age_months", "factor")
        .groupBy("age_months")
        .agg(F.product("factor").alias("factor"))
    )
    return (
        triangle.where("age_months = latest_age")
        .join(factors_to_ultimate, "age_months", "left")
        .selectExpr(
            "payment_month",
            "age_months",
            "cumulative_chargebacks AS reported",
            "cumulative_chargebacks * coalesce(factor, 1) AS ultimate",
        )
    )


def _count_new_chargebacks(star: Star) -> DataFrame:
    """Count `new_chargebacks` per payment month and notification month."""
    return materialize(
        star.totals(CHARGEBACKS, "payment_date", "notification_date")
        .where("notification_date >= payment_date")
        .groupBy(
            month_start("payment_date").alias("payment_month"),
            month_start("notification_date").alias("notification_month"),
        )
        .agg(F.expr("sum(row_count) AS new_chargebacks"))
        .withColumn(
            "age_months", calendar_months_between("payment_month", "notification_month")
        )
    )


def _build_development_triangle(
    months: DataFrame, incremental_counts: DataFrame
) -> DataFrame:
    """Return new and cumulative counts for each payment month at every age up to `latest_age`."""
    age_window = Window.partitionBy("payment_month").orderBy("age_months")
    return (
        months.withColumn(
            "latest", incremental_counts.selectExpr("max(notification_month)").scalar()
        )
        .withColumn("latest_age", calendar_months_between("payment_month", "latest"))
        .where("latest_age >= 0")
        .selectExpr("*", "explode(sequence(0L, latest_age)) AS age_months")
        .join(incremental_counts, ["payment_month", "age_months"], "left")
        .fillna(0, "new_chargebacks")
        .withColumn("cumulative_chargebacks", F.sum("new_chargebacks").over(age_window))
    )
