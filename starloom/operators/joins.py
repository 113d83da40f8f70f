"""Joins with size-checked broadcasting and salting for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import (
    SALT_COLUMN,
    find_skewed_keys,
    replicate_skewed_keys,
    salt_skewed_keys,
    estimate_source_bytes,
    split_by_skew,
)

# Maximum size of a broadcast table on disk and in memory, respectively.
BROADCAST_BYTES = 8 * 2**20
MAX_BROADCAST_MEMORY_BYTES = 64 * 2**20
# Distinct keys compress poorly, so distinct-key tables up to this size skip the in-memory check.
SIZE_CHECK_THRESHOLD_BYTES = 64 * 2**10

_ROW_OVERHEAD_BYTES = 32


def is_broadcastable(table: DataFrame, distinct_keys: bool = True) -> bool:
    """Return whether a table is small enough to broadcast.

    The on-disk size is available without running a job. Repetitive data can be much larger once
    decompressed, so the in-memory size is also estimated for tables that pass the first check.
    """
    source_bytes = estimate_source_bytes(table)
    if source_bytes > BROADCAST_BYTES:
        return False
    if distinct_keys and source_bytes <= SIZE_CHECK_THRESHOLD_BYTES:
        return True
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (
        table.select(F.sum(row_bytes)).first()[0] or 0
    ) <= MAX_BROADCAST_MEMORY_BYTES


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a unique-key lookup table, broadcasting it if small and salting otherwise."""
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), list(on), how)
    return salted_join(rows, table, on, how)


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the skewed keys of `rows`.

    Each skewed key is split into salt buckets, and its rows in `table` are replicated per bucket.
    """
    skewed_keys = find_skewed_keys(rows, on)
    if not skewed_keys:
        return rows.join(table, list(on), how)
    salted_df = salt_skewed_keys(rows, on, skewed_keys)
    replicated_df = replicate_skewed_keys(table, on, skewed_keys)
    return salted_df.join(replicated_df, [*on, SALT_COLUMN], how).drop(SALT_COLUMN)


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, salting each skewed key on the side where it is skewed."""
    if is_broadcastable(right, distinct_keys=False):
        return left.join(F.broadcast(right), list(on))
    non_skewed_df, skewed_df = split_by_skew(right, on)
    joined_df = salted_join(left, non_skewed_df, on, "inner")
    return (
        joined_df
        if skewed_df is None
        else joined_df.unionByName(salted_join(skewed_df, left, on, "inner"))
    )
