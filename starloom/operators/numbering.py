"""Consecutive row numbering without a single-partition shuffle.

A row's number is its index within its Parquet file plus the row count of all preceding files. Both
depend only on persisted data, so numbering is deterministic across task retries.
"""

import re
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.operators.skew import row_salt, split_by_skew, estimate_num_partitions
from starloom.runtime import create_local_dataframe, materialize


class NumberedRows(NamedTuple):
    """Numbered rows and the highest number now in use."""

    rows: DataFrame
    last: int


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum id, or 0 for an empty table."""
    return df.selectExpr(f"nvl(max({id_col}), 0)").first()[0]


def number_stored_rows(
    parquet_df: DataFrame, output_col: str, after: int = 0
) -> NumberedRows:
    """Number the rows of whole Parquet files in file order from `after + 1`, with no shuffle."""
    indexed_df = parquet_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
    )
    file_stats = (
        indexed_df.groupBy("_file").agg(F.count("*"), F.max("_index")).collect()
    )
    if any(count != max_index + 1 for _, count, max_index in file_stats):
        raise ValueError(
            "Rows can be numbered in place only if their files are read whole."
        )
    file_stats.sort(key=lambda stats: _natural_sort_key(stats[0]))
    offsets = list(accumulate((count for _, count, _ in file_stats), initial=after))
    offsets_df = create_local_dataframe(
        parquet_df.sparkSession,
        [
            (stats[0], offset)
            for stats, offset in zip(file_stats, offsets[:-1], strict=True)
        ],
        "_file string, _offset bigint",
    )
    joined_df = lookup_join(indexed_df, offsets_df, ["_file"], "inner")
    return NumberedRows(
        joined_df.selectExpr(
            *parquet_df.columns, f"_offset + _index + 1 AS {output_col}"
        ),
        offsets[-1],
    )


def number_in_order(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str, after: int = 0
) -> NumberedRows:
    """Number rows by `order_cols` from `after + 1`, breaking ties arbitrarily.

    The sort is range-partitioned and salted, so large runs of ties can span multiple tasks.
    """
    salted_df = df.withColumn("_tie", row_salt(df))
    partitioned_df = salted_df.repartitionByRange(
        estimate_num_partitions(df), *order_cols, "_tie"
    ).drop("_tie")
    sorted_df = partitioned_df.sortWithinPartitions(*order_cols)
    return number_stored_rows(materialize(sorted_df), output_col, after)


def rank_in_groups(
    df: DataFrame, group_cols: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Number each group's rows from 1, handling skewed groups. Group keys must be non-null."""
    non_skewed_df, skewed_df = split_by_skew(df, group_cols)
    ranked_df = non_skewed_df.withColumn(
        output_col,
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(order_col))
        .cast("bigint"),
    )
    return (
        ranked_df
        if skewed_df is None
        else ranked_df.unionByName(
            rank_by_sort(skewed_df, group_cols, order_col, output_col)
        )
    )


def rank_by_sort(
    df: DataFrame, group_cols: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Number the rows of a few large groups from 1, using a global sort and per-group offsets."""
    numbered_df = number_in_order(df, [*group_cols, order_col], "_position").rows
    offsets_df = materialize(
        numbered_df.groupBy(*group_cols).agg(F.min("_position").alias("_start"))
    )
    joined_df = lookup_join(numbered_df, offsets_df, group_cols)
    return joined_df.selectExpr(*df.columns, f"_position - _start + 1 AS {output_col}")


def _natural_sort_key(path: str) -> list[int | str]:
    """Return a natural sort key, so that `part-100000` sorts after `part-99999`."""
    tokens = re.split(r"([0-9]+)", path)
    return [int(token) if index % 2 else token for index, token in enumerate(tokens)]
