"""Payment volumes by time, currency, gateway and method."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_parts, month_start
from starloom.functions.money import MONEY, sum_totals
from starloom.model import CHARGEBACKS, NOT_DEBITED_DATE, PAYMENTS
from starloom.operators.calendars import build_date_spine
from starloom.operators.frames import union_all
from starloom.runtime import materialize
from starloom.star import Star

BASELINE_DAYS = 28


def payment_total_aggregates() -> list[Column]:
    """Return the `payment_count` and `total_amount` aggregates over payment `Star.totals`."""
    return [
        F.expr("sum(row_count) AS payment_count"),
        sum_totals("total").alias("total_amount"),
    ]


def yearly_totals(star: Star) -> DataFrame:
    """Return the count and total amount of dated payments per year and currency."""
    return (
        star.daily_payments("currency_code")
        .groupBy(F.expr("bigint(year(payment_date)) AS anio"), "currency_code")
        .agg(*payment_total_aggregates())
    )


def time_rollup(star: Star) -> DataFrame:
    """Roll up payment totals per currency by day, month, year and all time."""
    group_cols = ["currency_code", "anio", "mes", "dia"]
    level = F.expr(
        "array('day', 'month', 'year', 'all')[bit_count(grouping_id())] AS level"
    )
    return (
        star.daily_payments("currency_code")
        .withColumns(date_parts("payment_date"))
        .groupingSets([group_cols[:depth] for depth in (4, 3, 2, 1)], *group_cols)
        .agg(level, *payment_total_aggregates())
        .select(
            "currency_code", "level", *group_cols[1:], "payment_count", "total_amount"
        )
    )


def gateway_method_cube(star: Star) -> DataFrame:
    """Build a gateway-by-method cube of totals and exact distinct customer counts per currency.

    The `all_gateways` and `all_methods` flags distinguish subtotals from unknown codes.
    """
    currency, gateway, method = code_cols = (
        "currency_code",
        "gateway_code",
        "payment_method",
    )
    cell_cols = [currency, "all_gateways", gateway, "all_methods", method]
    totals = star.totals(
        PAYMENTS,
        *code_cols,
        credit_count="is_credit = '1'",
        debit_count="is_debit = '1'",
    ).withColumn("cell", F.explode(_cube_cells(f"array(struct({gateway}, {method}))")))
    # Shuffle each customer once with its few (gateway, method) pairs, then count it once per cell.
    customers = (
        star.payments(*code_cols)
        .where("token_customer IS NOT NULL")
        .groupBy(currency, "token_customer")
        .agg(F.expr(f"collect_set(struct({gateway}, {method})) AS pairs"))
        .select(
            currency,
            F.explode(_cube_cells("pairs")).alias("cell"),
            F.expr("1 AS customer"),
        )
    )
    return (
        union_all([totals, customers])
        .groupBy(
            currency, *(F.expr(f"cell.{name} AS {name}") for name in cell_cols[1:])
        )
        .agg(
            F.expr("sum(row_count) AS payment_count"),
            F.expr("sum(credit_count) AS credit_count"),
            F.expr("sum(debit_count) AS debit_count"),
            F.expr("count(customer) AS customer_count"),
            sum_totals("total").alias("total_amount"),
        )
    )


def gateway_shares(star: Star) -> DataFrame:
    """Return each gateway's share of the monthly payment count and its month-over-month growth."""
    gateway_window = Window.partitionBy("gateway_code").orderBy(
        F.expr("12 * year(payment_month) + month(payment_month)")
    )
    month_total = F.sum("payment_count").over(Window.partitionBy("payment_month"))
    previous_count = F.coalesce(
        F.sum("payment_count").over(gateway_window.rangeBetween(-1, -1)), F.lit(0)
    )
    return (
        star.daily_payments("gateway_code")
        .groupBy(month_start("payment_date").alias("payment_month"), "gateway_code")
        .agg(F.expr("sum(row_count) AS payment_count"))
        .withColumn("share", F.col("payment_count") / month_total)
        .withColumn("previous_count", previous_count)
        .selectExpr(
            "*", "try_divide(payment_count - previous_count, previous_count) AS growth"
        )
    )


def net_balance(star: Star) -> DataFrame:
    """Return daily payments net of debited chargebacks per currency, with a running balance."""
    paid = star.daily_payments("currency_code").selectExpr(
        "currency_code", "payment_date AS fecha", "total AS paid"
    )
    debited = (
        star.totals(CHARGEBACKS, "currency_code", "debit_date")
        .where(f"debit_date <> {NOT_DEBITED_DATE}")
        .selectExpr("currency_code", "debit_date AS fecha", "total AS debited")
    )
    running_total = "sum(net_amount) OVER (PARTITION BY currency_code ORDER BY fecha)"
    return (
        union_all([paid, debited])
        .groupBy("currency_code", "fecha")
        .agg(
            sum_totals("paid").alias("paid_amount"),
            sum_totals("debited").alias("debited_amount"),
        )
        .selectExpr("*", f"CAST(paid_amount - debited_amount AS {MONEY}) AS net_amount")
        .selectExpr("*", f"CAST({running_total} AS {MONEY}) AS running_balance")
    )


def volume_anomalies(star: Star) -> DataFrame:
    """Z-score each gateway's daily count against the prior four weeks, zero-filling gaps."""
    daily_counts = materialize(
        star.daily_payments("gateway_code")
        .where("gateway_code IS NOT NULL")
        .groupBy("gateway_code", F.expr("payment_date AS fecha"))
        .agg(F.expr("sum(row_count) AS payment_count"))
    )
    baseline_window = (
        Window.partitionBy("gateway_code")
        .orderBy("fecha")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    return (
        build_date_spine(daily_counts, ["gateway_code"], "fecha")
        .join(daily_counts, ["gateway_code", "fecha"], "left")
        .fillna(0, "payment_count")
        .withColumns(
            {
                "days": F.count("*").over(baseline_window),
                "baseline": F.avg("payment_count").over(baseline_window),
                "deviation": F.stddev_pop("payment_count").over(baseline_window),
            }
        )
        .where(f"days = {BASELINE_DAYS}")
        .withColumn(
            "z_score", F.expr("try_divide(payment_count - baseline, deviation)")
        )
        .drop("days", "deviation")
    )


def _cube_cells(pairs: str) -> Column:
    """Expand an array of (gateway, method) pairs into distinct cube cells, including subtotals."""
    grouping_sets = [
        (pairs, "false, x.gateway_code, false, x.payment_method"),
        (f"array_distinct({pairs}.gateway_code)", "false, x, true, NULL"),
        (f"array_distinct({pairs}.payment_method)", "true, NULL, false, x"),
        ("array(0)", "true, NULL, true, NULL"),
    ]
    gateway_fields = "all_gateways: boolean, gateway_code: string"
    cell_type = (
        f"struct<{gateway_fields}, all_methods: boolean, payment_method: string>"
    )
    arrays = (
        f"transform({items}, x -> CAST(({value}) AS {cell_type}))"
        for items, value in grouping_sets
    )
    return F.expr(f"concat({', '.join(arrays)})")
