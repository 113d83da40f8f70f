"""Helpers for reading a corpus and joining findings back to their documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.filesystem import escape_glob
from starloom.operators.joins import lookup_join

_MAX_DOC_ID = 2**63 - 1

KEY_TYPE = "struct<id: bigint, digest: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` modulo `num_folds` equals `fold`; false for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_key() -> Column:
    """Build a document key that handles null or duplicate IDs and sorts by ID with nulls last.

    Rows with the same ID and text are treated as the same document.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))
    return F.struct(
        doc_id.alias("id"), F.xxhash64("doc_id", "text").alias("digest")
    ).alias("key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), "text")


def with_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Wrap each row in a `document` struct and left join `findings` on the document key.

    `findings` must be a materialized table with one row per `key`. Texts are not shuffled as long
    as it is small.
    """
    return lookup_join(
        docs.select(document_key(), F.struct("*").alias("document")), findings, ["key"]
    )


def replace_spans(value: Column, spans: Column, replacement: str | bytes) -> Column:
    """Replace each [`start`, `end`) span with `replacement`, merging overlapping or adjacent spans.

    `spans` must be sorted by `start`. Offsets are in code points for strings and bytes for binary
    values. If `spans` is null, the value is unchanged.
    """

    def replace_row(content, row_spans):
        segments, position = [], 0
        for span in row_spans:
            if span["start"] > position or not segments:
                segments.append(content[position : span["start"]])
            position = max(position, span["end"])
        return replacement.join([*segments, content[position:]])

    def replace_all(values: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(values.to_pylist(), span_lists.to_pylist(), strict=True)
        return pa.array(
            [
                content and replace_row(content, row_spans)
                for content, row_spans in rows
            ],
            values.type,
        )

    replace_udf = F.arrow_udf(
        replace_all, "string" if isinstance(replacement, str) else "binary"
    )
    return F.coalesce(replace_udf(F.when(spans.isNotNull(), value), spans), value)
