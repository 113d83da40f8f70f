"""Intermediate tables written to the shared scratch directory so they survive executor loss."""

import uuid

from pyspark.sql import DataFrame

from starloom.filesystem import escape_glob
from starloom.runtime import default_settings, scratch_path

# Defaults applied while a table is computed. Values already set on the session take precedence.
_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and each Python worker retain the memory allocated for their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

# A single row can be several megabytes, so check page and row group sizes after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch table and clean up its shuffle files."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    with default_settings(spark, _SETTINGS):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def write_bucketed_scratch_table(
    df: DataFrame, bucket_column: str, num_buckets: int
) -> DataFrame:
    """Materialize `df` like `write_scratch_table`, bucketed by `bucket_column`.

    Later joins and aggregations on that column avoid a shuffle.
    """
    spark = df.sparkSession
    table_name = f"starloom_scratch_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(num_buckets, bucket_column)
    with default_settings(spark, _SETTINGS):
        writer.options(
            path=scratch_path(spark, "table"), **_PARQUET_OPTIONS
        ).saveAsTable(table_name)
    bucketed_df = spark.table(table_name)
    # The table is external and already resolved, so dropping it only removes the catalog entry.
    # Its files remain readable.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
