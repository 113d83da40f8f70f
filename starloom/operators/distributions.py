"""Exact histogram-based quantiles and heavy hitter detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the `frequency`, `cumulative` frequency and group `total` per group and value.

    Intended for columns with bounded cardinality, such as a number of days.
    """
    group_window = Window.partitionBy(*group_cols)
    counts_df = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("frequency"))
    return counts_df.withColumns(
        {
            "cumulative": F.sum("frequency").over(group_window.orderBy(value_col)),
            "total": F.sum("frequency").over(group_window),
        }
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a `histogram`."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE cumulative * 100 >= total * {percent})"
    )


def find_heavy_hitters(
    df: DataFrame, column: str, support_denominator: int
) -> DataFrame:
    """Find the values that occur in at least `1 / support_denominator` of the non-null rows.

    Returns the value, its `row_count` and `total_rows`. The first pass uses a frequent-items
    sketch to select at most `support_denominator + 1` candidates, and the second counts only
    those. This gives an exact result without shuffling all of the column's distinct values.
    """
    values_df = df.select(column).dropna()
    candidates_df = values_df.freqItems(
        [column], 1 / (support_denominator + 1)
    ).selectExpr(f"explode({column}_freqItems) AS nominee")
    return (
        values_df.join(
            F.broadcast(candidates_df), F.expr(f"{column} = nominee"), "left"
        )
        .groupBy("nominee")
        .count()
        .selectExpr(
            f"inline(collect_list(struct(nominee, count))) AS ({column}, row_count)",
            "sum(count) AS total_rows",
        )
        .where(
            f"{column} IS NOT NULL AND row_count * {support_denominator} >= total_rows"
        )
    )
