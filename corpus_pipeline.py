"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
but the last preserve the input columns. The first stage drops texts that are null or contain no
letters, and the second drops duplicate rows. Every stage accepts empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.credentials import redact_secrets
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.documents import read_table
from starloom.llm.language import filter_by_language, train_language_model
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.queries import plan_standard_mix
from starloom.llm.scratch import write_scratch_table
from starloom.runtime import get_spark_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the languages in the `lang` column."""
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their linked parts without dropping any documents."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text chunks in the training mix, each with its `slot` and `position`."""
    return plan_standard_mix(docs).texts()


STAGES = [
    ("language_id", identify_languages),
    ("simhash_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    args = parser.parse_args(argv)
    run(
        SparkSession.getActiveSession() or get_spark_session(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
