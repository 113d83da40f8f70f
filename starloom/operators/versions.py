"""Build SCD Type 2 version history from repeated snapshots of a record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.skew import split_by_skew


def build_version_history(
    df: DataFrame, key: str, timestamp_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per state change, with a 1-based `version`, `valid_from` and `valid_to`.

    Timestamp ties are resolved by keeping the maximum state. `key` must be non-null.
    """
    snapshots_df = df.selectExpr(
        key,
        f"{timestamp_col} AS valid_from",
        f"struct({', '.join(tracked_cols)}) AS state",
    )
    non_skewed_df, skewed_df = split_by_skew(snapshots_df, [key])
    versions_df = _detect_changes(
        _deduplicate_by_timestamp(non_skewed_df.repartition(key), key), [key]
    )
    if skewed_df is not None:
        versions_df = versions_df.unionByName(
            _detect_changes_by_hour(_deduplicate_by_timestamp(skewed_df, key), key)
        )
    return versions_df.selectExpr(
        key, "bigint(version)", "state.*", "valid_from", "valid_to"
    )


def _deduplicate_by_timestamp(snapshots_df: DataFrame, key: str) -> DataFrame:
    return snapshots_df.groupBy(key, "valid_from").agg(F.max("state").alias("state"))


def _detect_changes(snapshots_df: DataFrame, partition_cols: list[str]) -> DataFrame:
    time_window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    return (
        snapshots_df.withColumn("previous", F.lag("state").over(time_window))
        .where("NOT state <=> previous")
        .drop("previous")
        .withColumn("version", F.row_number().over(time_window))
        .withColumn("valid_to", F.lead("valid_from").over(time_window))
    )


def _detect_changes_by_hour(snapshots_df: DataFrame, key: str) -> DataFrame:
    """Detect changes per hour for skewed keys, then reconcile boundaries using hourly summaries."""
    hour_bucket = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', valid_from)")
    hourly_changes_df = _detect_changes(
        snapshots_df.withColumn("hour", hour_bucket), [key, "hour"]
    )
    asc_window = Window.partitionBy(key).orderBy("hour")
    desc_window = Window.partitionBy(key).orderBy(F.desc("hour"))
    later_hours_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    first_change = F.expr("IF(repeats, first.valid_to, first.valid_from)")
    boundaries_df = (
        hourly_changes_df.groupBy(key, "hour")
        .agg(
            F.expr("min_by(struct(state, valid_from, valid_to), version) AS first"),
            F.expr("max_by(state, version) AS last_state"),
            F.expr("count(*) AS versions"),
        )
        .withColumn(
            "repeats",
            F.col("first.state").eqNullSafe(F.lag("last_state").over(asc_window)),
        )
        .withColumn("through", F.expr("sum(versions - int(repeats))").over(asc_window))
        .withColumn("next", F.min(first_change).over(later_hours_window))
        .selectExpr(key, "hour", "repeats", "through - versions AS offset", "next")
    )
    return (
        hourly_changes_df.join(boundaries_df, [key, "hour"])
        .where("NOT (repeats AND version = 1)")
        .selectExpr(
            key,
            "state",
            "version + offset AS version",
            "valid_from",
            "coalesce(valid_to, next) AS valid_to",
        )
    )
