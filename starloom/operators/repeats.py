"""A cheap hash-based prefilter for duplicate detection when duplicates are rare."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.runtime import materialize


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate `keys`, plus any false positives from hash collisions.

    Only hashes are counted, which limits expensive full-row comparisons to the returned candidates.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    return lookup_join(hashed_df, duplicate_hashes_df, ["_hash"], "semi").drop("_hash")
