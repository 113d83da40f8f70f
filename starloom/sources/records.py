"""Parse feed file lines into typed rows and tag invalid rows with a rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.fields import (
    is_blank,
    null_if_missing,
    parse_number,
    split_fields,
    unquote,
)
from starloom.functions.rules import get_rejection_reason
from starloom.model import Feed


def split_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Split each non-blank `line_text` into the feed's fields as strings and add `field_count`."""
    return (
        lines.where(~is_blank("line_text"))
        .withColumn("_fields", split_fields("line_text"))
        .withColumns(
            {name: unquote(f"get(_fields, {i})") for i, name in enumerate(feed.columns)}
        )
        .withColumns({name: null_if_missing(name) for name in feed.columns})
        .selectExpr(*lines.columns, *feed.columns, "size(_fields) AS field_count")
    )


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each non-blank line into the feed's typed fields and add a rejection `reason`.

    `reason` is the first of `MALFORMED_REASONS` and `UNLOADABLE_REASONS` that applies, or null if
    the line can be loaded into the star schema.
    """
    numeric_fields = [field for field in feed.fields if field.type != "string"]
    has_bad_number = " OR ".join(
        f"_{f.name} IS NOT NULL AND {f.name} IS NULL" for f in numeric_fields
    )
    malformed_reason = F.expr(
        f"""CASE WHEN field_count <> {len(feed.fields)} THEN 'field_count'
                 WHEN {has_bad_number} THEN 'bad_number' END"""
    )
    # The explode blocks predicate pushdown, which would inline the whole parse into each filter.
    reason = F.explode(
        F.array(F.coalesce(malformed_reason, get_rejection_reason(feed)))
    )
    return (
        split_lines(lines, feed)
        .withColumnsRenamed({field.name: f"_{field.name}" for field in numeric_fields})
        .withColumns(
            {
                field.name: parse_number(f"_{field.name}", field.type)
                for field in numeric_fields
            }
        )
        .withColumn("reason", reason)
        .select(*lines.columns, *feed.columns, "reason")
    )


def line_count_aggregates() -> list[Column]:
    """Return read, imported and malformed line counts over the boolean `malformed` column."""
    return [
        F.expr("count(malformed) AS lines_read"),
        F.expr("count_if(NOT malformed) AS rows_imported"),
        F.expr("count_if(malformed) AS rows_malformed"),
    ]
