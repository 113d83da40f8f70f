"""Forecast daily payment counts as a recent level times weekday and day-of-month factors."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.star import Star

LEVEL_DAYS = 28
# Pseudo-count that shrinks seasonal factors toward 1, keeping them stable on sparse data.
PRIOR_PAYMENTS = 30
# Outliers are capped at this multiple of the local level, plus a margin for random noise.
PEAK_RATIO = 1.8


def forecast_volumes(star: Star, start_date: date, horizon_days: int = 28) -> DataFrame:
    """Return the forecast, actual count and flat baseline per currency and day from `start_date`.

    Only earlier days are used for training. The initial aggregation leaves one row per currency
    and calendar day, so all window partitions are small.
    """
    start_sql = f"DATE '{start_date}'"
    is_recent = f"past AND fecha >= date_sub({start_sql}, {LEVEL_DAYS})"
    radius = LEVEL_DAYS // 2
    window = (
        Window.partitionBy("currency_code")
        .orderBy("fecha")
        .rowsBetween(-radius, radius - 1)
    )
    outlier_cap = f"{PEAK_RATIO} * level + 3 * sqrt(level) + 1"
    return (
        _get_daily_counts(star, start_sql, horizon_days)
        .selectExpr("*", f"fecha < {start_sql} AS past")
        .withColumn("level", F.expr("avg(IF(past, actual_count, NULL))").over(window))
        .selectExpr("*", f"least(actual_count, {outlier_cap}) AS usual")
        .selectExpr("*", f"{_seasonal_factor_sql('level', 'weekday(fecha)')} AS weekly")
        .selectExpr(
            "*",
            f"weekly * {_seasonal_factor_sql('level * weekly', 'day(fecha)')} AS season",
        )
        .selectExpr(
            "*",
            f"{_total('actual_count', is_recent)} / {LEVEL_DAYS} AS baseline",
            f"season * {_total('usual', is_recent)} / {_total('season', is_recent)} AS forecast_count",
        )
        .where("NOT past")
        .select("currency_code", "fecha", "actual_count", "baseline", "forecast_count")
    )


def _total(value: str, condition: str, *keys: str) -> str:
    return f"sum(IF({condition}, {value}, 0)) OVER (PARTITION BY {', '.join(['currency_code', *keys])})"


def _seasonal_factor_sql(expected: str, key: str) -> str:
    """Build SQL for the smoothed ratio of observed to `expected` historical counts per `key`."""
    observed_sum = _total("usual", "past", key)
    expected_sum = _total(expected, "past", key)
    return f"({observed_sum} + {PRIOR_PAYMENTS}) / ({expected_sum} + {PRIOR_PAYMENTS})"


def _get_daily_counts(star: Star, start_sql: str, horizon_days: int) -> DataFrame:
    """Return zero-filled daily counts through the forecast period for currencies seen before it."""
    min_date = f"least(since, date_sub({start_sql}, {LEVEL_DAYS}))"
    max_date = f"date_add({start_sql}, {horizon_days - 1})"
    return (
        star.daily_payments("currency_code")
        .where("currency_code IS NOT NULL")
        .groupBy("currency_code", "payment_date")
        .agg(F.expr("sum(row_count) AS count"))
        .groupBy("currency_code")
        .agg(
            F.expr("min(payment_date) AS since"),
            F.expr(
                "map_from_entries(collect_list(struct(payment_date, count))) AS counts"
            ),
        )
        .where(f"since < {start_sql}")
        .selectExpr("*", f"explode(sequence({min_date}, {max_date})) AS fecha")
        .selectExpr("currency_code", "fecha", "nvl(counts[fecha], 0) AS actual_count")
    )
