"""Column expressions for YYYYMMDD integer feed dates and calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.model import NOT_DEBITED


def _split_date_sql(column: str) -> tuple[str, str, str]:
    return (
        f"int({column} div 10000)",
        f"int({column} div 100 % 100)",
        f"int({column} % 100)",
    )


def _is_valid_date_sql(column: str) -> str:
    year, month, day = _split_date_sql(column)
    return f"""
        CASE WHEN {column} >= 10000101 AND {column} <= 99991231
                  AND {column} % 10000 >= 101 AND {column} % 10000 <= 1231 AND {day} >= 1
             THEN {day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1)))
             ELSE false END"""


def is_valid_date(column: str) -> Column:
    """Return whether the integer is a valid eight-digit Gregorian date; false for null."""
    return F.expr(_is_valid_date_sql(column))


def try_int_to_date(column: str) -> Column:
    """Convert YYYYMMDD to a date, or null if invalid. Arithmetic avoids per-row string parsing."""
    return F.expr(
        f"CASE WHEN {_is_valid_date_sql(column)} THEN make_date({', '.join(_split_date_sql(column))}) END"
    )


def int_to_date(column: str) -> Column:
    """Like `try_int_to_date`, but without validation. The input must be null or a valid date."""
    return F.expr(f"make_date({', '.join(_split_date_sql(column))})")


def default_open_date(column: str) -> Column:
    """Replace the sentinel 0 (still open) with the default date. Nulls are preserved."""
    return F.expr(f"IF({column} = 0, {NOT_DEBITED}, {column})")


def date_parts(column: str) -> dict[str, Column]:
    """Return year, month and day expressions, keyed by their time dimension column names."""
    return {
        "anio": F.expr(f"bigint(year({column}))"),
        "mes": F.expr(f"bigint(month({column}))"),
        "dia": F.expr(f"bigint(day({column}))"),
    }


def month_start(column: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.expr(f"trunc(date({column}), 'MONTH')")


def calendar_months_between(start: str, end: str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return F.expr(
        f"bigint(12 * (year({end}) - year({start})) + month({end}) - month({start}))"
    )
