"""Iterative outlier removal by sigma clipping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.operators.joins import lookup_join
from starloom.runtime import materialize

TOLERANCE = 1e-9


def sigma_clip(
    df: DataFrame, group_cols: Sequence[str], value_col: str, sigmas: float
) -> DataFrame:
    """Iteratively remove values more than `sigmas` standard deviations from their group's mean.

    Returns the `kept` and `removed` counts, the number of `passes` that removed outliers, and the
    `mean` and `deviation` of the retained values. A group's retained values always form an
    interval, so each pass is a single aggregation yielding one row per unconverged group.
    """
    if sigmas < 1:
        raise ValueError(
            "Less than one deviation could leave a group without any value."
        )
    values_df = materialize(
        df.select(F.struct(*group_cols).alias("group"), F.col(value_col).alias("value"))
    )
    remaining_df = values_df.selectExpr("*", "0d AS centre", "bigint(NULL) AS size")
    converged_dfs = []
    while True:
        stats_df = materialize(_compute_clip_stats(remaining_df, sigmas))
        converged_dfs.append(
            stats_df.where("settled").withColumn("passes", F.lit(len(converged_dfs)))
        )
        unconverged_df = stats_df.where("NOT settled")
        if unconverged_df.isEmpty():
            return union_all(converged_dfs).selectExpr(
                "group.*",
                "kept",
                "size - kept AS removed",
                "bigint(passes)",
                "mean",
                "deviation",
            )
        bounds_df = unconverged_df.selectExpr(
            "group", "size", "mean AS centre", "low", "high"
        )
        remaining_df = lookup_join(values_df, bounds_df, ["group"], "inner").where(
            "value BETWEEN low AND high"
        )


def _compute_clip_stats(df: DataFrame, sigmas: float) -> DataFrame:
    """Compute each group's moments and next bounds, averaging offsets from the previous mean."""
    moments_df = df.groupBy("group").agg(
        F.expr("count(*) AS kept"),
        F.expr("nvl(max(size), count(*)) AS size"),
        F.expr("min(value) AS lowest"),
        F.expr("max(value) AS highest"),
        F.expr("max(centre) + avg(value - centre) AS summed_mean"),
        F.expr("stddev_pop(value) AS deviation"),
    )
    threshold_expr = f"({float(sigmas)}d * deviation + {TOLERANCE}d)"
    return moments_df.selectExpr(
        "*",
        "least(greatest(summed_mean, lowest), highest) AS mean",
        f"greatest(mean - {threshold_expr}, lowest) AS low",
        f"least(mean + {threshold_expr}, highest) AS high",
        "low = lowest AND high = highest AS settled",
    )
