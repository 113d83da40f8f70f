"""Skew-aware window functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.operators.skew import split_by_skew
from starloom.runtime import materialize


def cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    """Return a range frame up to the current value plus `offset`. Costs one pass per group."""
    return window.rangeBetween(Window.unboundedPreceding, offset)


def with_window_metrics(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    build_metrics: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window metrics shared by all rows with the same group and `order_col` value.

    Non-skewed groups need a single shuffle. Skewed groups are pre-aggregated to one row per
    `order_col` value by summing `sum_cols`, and their metrics are joined back, so no single task
    has to process all of their rows.

    Args:
        group_cols: Non-null partition columns; wrap nullable columns in a struct.
        order_col: A non-null, low-cardinality ordering column, such as a date.
        build_metrics: Builds the metric columns from a window ordered by `order_col`. It may use
            range frames over `order_col` and over sums of `sum_cols`.
    """
    metrics = build_metrics(Window.partitionBy(*group_cols).orderBy(order_col))
    non_skewed_df, skewed_df = split_by_skew(df, group_cols)
    result_df = non_skewed_df.withColumns(metrics)
    if skewed_df is None:
        return result_df
    aggregated_df = skewed_df.groupBy(*group_cols, order_col).agg(
        F.count("*"), *(F.sum(column).alias(column) for column in sum_cols)
    )
    metrics_df = materialize(
        aggregated_df.withColumns(metrics).select(*group_cols, order_col, *metrics)
    )
    return result_df.unionByName(
        lookup_join(skewed_df, metrics_df, [*group_cols, order_col])
    )
