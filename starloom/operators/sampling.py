"""Exact-size stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.distributions import histogram
from starloom.operators.joins import lookup_join
from starloom.runtime import materialize

_BUCKET_BITS = 20


def stratified_sample(
    df: DataFrame,
    strata_cols: Sequence[str],
    id_col: str,
    rate_denominator: int,
    seed: int = 0,
) -> DataFrame:
    """Sample `1 / rate_denominator` of each stratum, rounded up.

    Adds the stratum size as `stratum_rows`. Selects the rows with the lowest hashes of the unique
    `id_col`, so the sample is deterministic. A histogram of the hashes locates each stratum's
    cutoff without sorting the whole stratum.
    """
    # Only tiny strata have a cutoff beyond twice the sampling rate, so one overflow bucket suffices.
    overflow_bucket = 2 * 2**_BUCKET_BITS // rate_denominator + 1
    bucketed_df = df.selectExpr(
        "*",
        f"struct({', '.join(strata_cols)}) AS _stratum",
        f"xxhash64({seed}L, {id_col}) AS _draw",
    ).selectExpr(
        "*", f"least(_draw >>> {64 - _BUCKET_BITS}, {overflow_bucket}) AS _bucket"
    )
    cutoffs_df = (
        histogram(bucketed_df, strata_cols, "_bucket")
        .selectExpr(
            f"struct({', '.join(strata_cols)}) AS _stratum",
            "_bucket AS _cut",
            f"(total + {rate_denominator - 1}) div {rate_denominator} - (cumulative - frequency) AS _wanted",
            "total AS stratum_rows",
        )
        .where("_wanted > 0 AND _wanted <= frequency")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*strata_cols, "_bucket").orderBy("_draw", id_col)
    )
    return (
        lookup_join(bucketed_df, materialize(cutoffs_df), ["_stratum"], "inner")
        .where("_bucket <= _cut")
        .withColumn("_place", rank_in_bucket)
        .where("_bucket < _cut OR _place <= _wanted")
        .select(*df.columns, "stratum_rows")
    )
