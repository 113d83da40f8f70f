"""Validation rules that determine whether a feed row can be loaded into the star schema."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.dates import is_valid_date
from starloom.model import Feed, Field

MALFORMED_REASONS = ("field_count", "bad_number")
UNLOADABLE_REASONS = ("bad_date", "missing_flag", "too_long")

# SQL predicate on the `reason` column that matches lines that failed to parse.
IS_MALFORMED = f"nvl(reason IN {MALFORMED_REASONS}, false)"


def text_length(column: str) -> Column:
    """Return the length in code points, ignoring trailing spaces as a `varchar` limit does."""
    return F.expr(f"bigint(length(rtrim({column})))")


def is_invalid_date(field: Field) -> Column:
    """Return whether the field is non-null and neither a valid date nor an allowed 0 sentinel."""
    is_set = f"{field.name} IS NOT NULL" + (
        f" AND {field.name} <> 0" if field.zero_is_open else ""
    )
    return F.expr(is_set) & ~is_valid_date(field.name)


def has_long_text(text_fields: Sequence[Field]) -> Column:
    """Return whether any field exceeds its max length. Most checks short-circuit on byte length."""
    checks = " OR ".join(
        f"octet_length({field.name}) > {field.max_length} "
        f"AND length(rtrim({field.name})) > {field.max_length}"
        for field in text_fields
    )
    return F.expr(f"coalesce({checks}, false)") if text_fields else F.lit(False)


def get_rejection_reason(feed: Feed) -> Column:
    """Return the first of `UNLOADABLE_REASONS` that applies to a typed row, or null if valid."""
    invalid_date_checks = [
        ~is_valid_date(field.name) if field.required else is_invalid_date(field)
        for field in feed.dates
    ]
    missing_flag = " OR ".join(
        f"{field.name} IS NULL" for field in feed.texts if field.required
    )
    return (
        F.when(reduce(operator.or_, invalid_date_checks), "bad_date")
        .when(F.expr(missing_flag), "missing_flag")
        .when(has_long_text(feed.texts), "too_long")
    )
