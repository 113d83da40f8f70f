"""Skew detection and key salting.

Skewed keys are detected by sampling. The sample only decides which of two exact execution paths a
key takes, so it affects an operator's performance but never its result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.runtime import create_local_dataframe

# Input below this size fits in a single task regardless of key distribution.
SMALL_INPUT_BYTES = 2**20
SAMPLE_BYTES = 4 * 2**20
SAMPLE_FRACTIONS = (0.0001, 0.01)
MIN_SLICE_ROWS = 20_000
SLICES_PER_PARTITION = 2

SALT_COLUMN = "_slice"


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the source data size from plan statistics. Returns a very large value if unknown."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    )


def estimate_num_partitions(rows: DataFrame) -> int:
    """Return an explicit partition count for shuffling `rows`.

    Otherwise AQE coalesces by compressed size, creating oversized partitions for repetitive data.
    """
    return min(
        _get_shuffle_partitions(rows),
        1 + 4 * estimate_source_bytes(rows) // max(SMALL_INPUT_BYTES, 1),
    )


def row_salt(rows: DataFrame) -> Column:
    """Return a salt that distributes rows, including identical rows from different partitions.

    The salt is independent of row order, so partitioning is deterministic across task retries.
    """
    return F.xxhash64(*rows.columns, F.spark_partition_id())


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the `xxhash64` of each skewed key to the number of salt buckets it needs.

    A key is skewed if it exceeds one bucket. A bucket is half an average shuffle partition, so
    there are at most twice as many skewed keys as partitions.
    """
    source_bytes = estimate_source_bytes(rows)
    if source_bytes < SMALL_INPUT_BYTES:
        return {}
    min_fraction, max_fraction = SAMPLE_FRACTIONS
    fraction = min(max(SAMPLE_BYTES / max(source_bytes, 1), min_fraction), max_fraction)
    num_buckets = SLICES_PER_PARTITION * _get_shuffle_partitions(rows)
    sample_df = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*keys).alias("key"))
    )
    counts = dict(
        sample_df.rollup("key").count().orderBy(F.desc("count")).take(num_buckets + 1)
    )
    rows_per_bucket = max(counts.pop(None, 0) / num_buckets, MIN_SLICE_ROWS * fraction)
    return {
        key: math.ceil(count / rows_per_bucket)
        for key, count in counts.items()
        if count > rows_per_bucket
    }


def split_by_skew(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into non-skewed and skewed rows. The latter is None if no key is skewed."""
    skewed_keys = find_skewed_keys(rows, keys)
    if not skewed_keys:
        return rows, None
    is_skewed = F.xxhash64(*keys).isin(list(skewed_keys))
    return rows.where(~is_skewed), rows.where(is_skewed)


def salt_skewed_keys(
    rows: DataFrame, keys: Sequence[str], skewed_keys: dict[int, int]
) -> DataFrame:
    """Assign each row of a skewed key to a salt bucket, stored in `SALT_COLUMN`."""
    return _with_salt(rows, keys, skewed_keys, F.pmod(row_salt(rows), "_slices"))


def replicate_skewed_keys(
    rows: DataFrame, keys: Sequence[str], skewed_keys: dict[int, int]
) -> DataFrame:
    """Replicate the rows of each skewed key once per salt bucket."""
    return _with_salt(
        rows, keys, skewed_keys, F.expr("explode(sequence(0L, _slices - 1))")
    )


def repartition_with_salt(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` to reduce the number of output files, salting any skewed keys."""
    skewed_keys = find_skewed_keys(rows, keys)
    if not skewed_keys:
        return rows.hint("rebalance", *keys)
    return (
        salt_skewed_keys(rows, keys, skewed_keys)
        .repartition(estimate_num_partitions(rows), *keys, SALT_COLUMN)
        .drop(SALT_COLUMN)
    )


def _with_salt(
    rows: DataFrame, keys: Sequence[str], skewed_keys: dict[int, int], salt_expr: Column
) -> DataFrame:
    bucket_counts_df = create_local_dataframe(
        rows.sparkSession, skewed_keys.items(), "_key bigint, _slices bigint"
    )
    joined_df = rows.withColumn("_key", F.xxhash64(*keys)).join(
        F.broadcast(bucket_counts_df), "_key", "left"
    )
    return joined_df.fillna(1, "_slices").select(
        *rows.columns, salt_expr.alias(SALT_COLUMN)
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
