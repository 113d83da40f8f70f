"""Exact aggregation of monetary amounts stored as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"

_SPLIT_BASE = 1_000_000


def _to_cents_sql(amount: str) -> str:
    """Build SQL for whole cents, rounding half away from zero. A fast path avoids decimal casts."""
    return f"""
        CASE WHEN abs({amount}) < 1e12 AND rint({amount} * 100) / 100 = {amount}
             THEN bigint(rint({amount} * 100))
             WHEN abs({amount}) < 1e16 THEN bigint(CAST({amount} AS decimal(19,2)) * 100)
             ELSE 0 END"""


def round_amount(amount: str = "amount") -> Column:
    """Round an amount to a two-place decimal, using the same rules as `total_amount`."""
    return F.expr(
        f"CAST(CAST({_to_cents_sql(amount)} AS decimal(18,0)) * 0.01 AS decimal(18,2))"
    )


def total_amount(amount: str = "amount") -> Column:
    """Return the exact sum of amounts rounded to two decimal places, or 0 for empty input.

    Null, NaN and amounts of magnitude 1e16 or more count as 0. Cents are summed as separate high
    and low 64-bit parts, which is several times faster than a decimal sum and supports 9e12 rows.
    """
    high_sum = f"CAST(sum({_to_cents_sql(amount)} div {_SPLIT_BASE}) AS decimal(19,0))"
    low_sum = f"CAST(sum({_to_cents_sql(amount)} % {_SPLIT_BASE}) AS decimal(19,0))"
    return F.expr(
        f"CAST(coalesce(({high_sum} * {_SPLIT_BASE} + {low_sum}) * 0.01, 0) AS {MONEY})"
    )


def sum_totals(column: str) -> Column:
    """Sum subtotals produced by `total_amount`, returning 0 for empty input."""
    return F.expr(f"CAST(coalesce(sum({column}), 0) AS {MONEY})")


def is_finite(column: str) -> Column:
    """Return whether the value is neither NaN nor infinite; null for null input."""
    return F.expr(f"abs({column}) < double('Infinity')")
