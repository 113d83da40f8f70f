"""Distinct counts and gap detection for integer ids, using 64-bit bitmaps to reduce shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.operators.skew import estimate_num_partitions
from starloom.runtime import materialize

# Nested blocks of the 64-bit id space. Each holds at most 2 ** 22 id ranges or child blocks.
_BLOCK_EXPRS = ("shiftright(low, 20)", "shiftright(low, 42)", "low IS NULL")


def build_id_bitmaps(
    df: DataFrame, group_cols: Sequence[str], id_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute a `bits` bitmap and `extra_aggs` per group and range of 64 ids starting at `base`.

    Null ids produce an extra row with an empty bitmap. The distinct id count is
    `sum(bit_count(bits))`.
    """
    return df.groupBy(*group_cols, F.expr(f"{id_col} & -64 AS base")).agg(
        F.expr(f"nvl(bit_or(shiftleft(1L, int({id_col} & 63))), 0) AS bits"),
        *extra_aggs,
    )


def find_id_gaps(df: DataFrame, group_cols: Sequence[str], id_col: str) -> DataFrame:
    """Return `gap_start` and `gap_end` for each gap in a group's id sequence.

    Gaps are detected within small blocks of the id space, then between the bounds of those blocks.
    This keeps window partitions bounded in size, whether the ids are dense or sparse.
    """
    ranges_df = materialize(
        _extract_id_ranges(
            build_id_bitmaps(df, group_cols, id_col).repartition(
                estimate_num_partitions(df)
            ),
            group_cols,
        )
    )
    gap_dfs = []
    for block in map(F.expr, _BLOCK_EXPRS):
        next_start = F.lead("low").over(
            Window.partitionBy(*group_cols, block).orderBy("low")
        )
        gap_dfs.append(
            ranges_df.withColumn("following", next_start).where("following - 1 > high")
        )
        ranges_df = ranges_df.groupBy(*group_cols, block.alias("block")).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return union_all(gap_dfs).selectExpr(
        *group_cols, "high + 1 AS gap_start", "following - 1 AS gap_end"
    )


def _extract_id_ranges(bitmaps_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the `low` and `high` bounds of each contiguous id range within each bitmap."""

    def set_bit_positions(mask_expr: str, position_if_full: int) -> str:
        positions_expr = f"filter(sequence(0, 63), bit -> getbit({mask_expr}, bit) = 1)"
        return f"IF(bits = -1, array({position_if_full}), {positions_expr})"

    starts = set_bit_positions("bits & ~shiftleft(bits, 1)", 0)
    ends = set_bit_positions("bits & ~shiftrightunsigned(bits, 1)", 63)
    ranges_df = bitmaps_df.selectExpr(
        "*", f"inline(arrays_zip({starts}, {ends})) AS (first, last)"
    )
    return ranges_df.selectExpr(
        *group_cols, "base + first AS low", "base + last AS high"
    )
