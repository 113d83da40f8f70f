"""DataFrame reshaping helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of `df` as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with null."""
    input_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in input_cols else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in StructType.fromDDL(schema)
        )
    )


def explode_records(records: Iterable[Mapping[str, Column | str | int]]) -> Column:
    """Return a `select` expression that explodes each row into one row per record in one scan.

    All records must have the same keys, which become columns. Non-Column values become literals.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))
