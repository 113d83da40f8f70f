"""Date spines for reports that must include days with no activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_date_spine(
    df: DataFrame, group_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Return one row per group and day, from the global minimum to maximum of `date_col`.

    `df` is scanned twice, so it should be a materialized aggregate.
    """
    dates = df.selectExpr(f"sequence(min({date_col}), max({date_col}))").scalar()
    return (
        df.select(*group_cols)
        .distinct()
        .withColumn(date_col, dates)
        .withColumn(date_col, F.explode(date_col))
    )
