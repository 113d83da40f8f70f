"""Reports by customer token. Shared tokens, such as the guest token, can cause heavy skew."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.dates import month_start, calendar_months_between
from starloom.functions.money import MONEY, round_amount, total_amount
from starloom.operators.frames import union_all
from starloom.operators.windows import with_window_metrics, cumulative_window
from starloom.star import Star

VELOCITY_DAYS = 7


def top_spenders(star: Star, count: int = 10) -> DataFrame:
    """Return the top customers by payment total per year and currency, breaking ties by token."""
    rank_window = Window.partitionBy("anio", "currency_code").orderBy(
        F.desc("total_amount"), "token_customer"
    )
    # Spark optimizes the rank filter into a per-task top-k before the shuffle.
    return (
        star.dated_payments("currency_code")
        .where("token_customer IS NOT NULL AND currency_code IS NOT NULL")
        .groupBy(
            F.expr("bigint(year(payment_date)) AS anio"),
            "currency_code",
            "token_customer",
        )
        .agg(F.expr("count(*) AS payment_count"), total_amount().alias("total_amount"))
        .withColumn("position", F.row_number().over(rank_window))
        .where(f"position <= {count}")
        .selectExpr(
            "anio",
            "currency_code",
            "bigint(position)",
            "token_customer",
            "payment_count",
            "total_amount",
        )
    )


def customer_totals(star: Star) -> DataFrame:
    """Aggregate both fact tables per customer and currency, using a union instead of a join."""
    group_keys = ["token_customer", "currency_code"]
    payments = star.payments("payment_date", "currency_code").selectExpr(
        *group_keys, "true AS is_payment", "payment_date", "amount AS paid"
    )
    chargebacks = star.chargebacks("currency_code").selectExpr(
        *group_keys, "false AS is_payment", "is_fraud", "amount AS disputed"
    )
    totals = (
        union_all([payments, chargebacks])
        .where("token_customer IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            F.expr("count_if(is_payment) AS payment_count"),
            F.expr("count_if(NOT is_payment) AS chargeback_count"),
            F.expr("count_if(is_fraud = '1') AS fraud_count"),
            total_amount("paid").alias("paid_amount"),
            total_amount("disputed").alias("disputed_amount"),
            F.expr("min(payment_date) AS first_payment"),
            F.expr("max(payment_date) AS last_payment"),
        )
    )
    net_amount = f"CAST(paid_amount - disputed_amount AS {MONEY}) AS net_amount"
    return totals.selectExpr(
        *totals.columns[:-2], net_amount, "first_payment", "last_payment"
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first payment month."""
    first_month = F.min("month").over(Window.partitionBy("token_customer"))
    cohort_size = (
        "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
    )
    return (
        star.dated_payments()
        .where("token_customer IS NOT NULL")
        .select("token_customer", month_start("payment_date").alias("month"))
        .distinct()
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(F.expr("count(*) AS active_customers"))
        .selectExpr("*", cohort_size)
        .selectExpr("*", "active_customers / cohort_size AS retention")
    )


def paid_after_fraud(star: Star) -> DataFrame:
    """Return payments by customers with a fraud notification on an earlier day."""
    payments = star.dated_payments().selectExpr(
        "payment_id", "token_customer", "unix_date(payment_date) AS day"
    )
    fraud_notifications = (
        star.chargebacks("notification_date")
        .where("is_fraud = '1' AND notification_date IS NOT NULL")
        .selectExpr(
            "token_customer", "unix_date(notification_date) AS day", "1L AS notices"
        )
    )

    def build_prior_fraud_metrics(day_window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier_frauds": F.sum("notices").over(cumulative_window(day_window, -1)),
            "last_fraud_day": F.expr("max(IF(notices > 0, day, NULL))").over(
                cumulative_window(day_window, -1)
            ),
        }

    events = union_all([payments, fraud_notifications]).where(
        "token_customer IS NOT NULL"
    )
    return (
        with_window_metrics(
            events, ["token_customer"], "day", ["notices"], build_prior_fraud_metrics
        )
        .where("payment_id IS NOT NULL AND earlier_frauds > 0")
        .selectExpr(
            "payment_id",
            "token_customer",
            "date_from_unix_date(day) AS payment_date",
            "earlier_frauds",
            "date_from_unix_date(last_fraud_day) AS last_fraud_date",
            "bigint(day - last_fraud_day) AS days_since",
        )
    )


def velocity(star: Star) -> DataFrame:
    """Return each payment's trailing 7-day totals and days since the previous payment date.

    Metrics are computed per customer and currency.
    """
    payments = (
        star.dated_payments("currency_code")
        .where("token_customer IS NOT NULL AND currency_code IS NOT NULL")
        .select(
            "payment_id",
            "token_customer",
            "currency_code",
            F.expr("unix_date(payment_date) AS day"),
            F.expr("1L AS payments"),
            round_amount().alias("amount"),
        )
    )

    def build_velocity_metrics(day_window: WindowSpec) -> dict[str, Column]:
        def trailing_sum(column: str) -> Column:
            """Subtract two running sums in one pass; a sliding frame would re-sum each window."""
            sum_before_window = F.sum(column).over(
                cumulative_window(day_window, -VELOCITY_DAYS)
            )
            return F.sum(column).over(cumulative_window(day_window, 0)) - F.coalesce(
                sum_before_window, F.lit(0)
            )

        return {
            "count_7d": trailing_sum("payments"),
            "amount_7d": trailing_sum("amount").cast(MONEY),
            "previous_day": F.max("day").over(cumulative_window(day_window, -1)),
        }

    partition_keys = ["token_customer", "currency_code"]
    return with_window_metrics(
        payments, partition_keys, "day", ["payments", "amount"], build_velocity_metrics
    ).selectExpr(
        "payment_id",
        "count_7d",
        "amount_7d",
        "bigint(day - previous_day) AS days_since_previous",
    )
