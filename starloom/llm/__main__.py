"""Run a corpus operator on a data directory: `python -m starloom.llm JOB DATA OUTPUT`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starloom.llm import queries
from starloom.runtime import get_spark_session

JOBS = {
    job.__name__: job
    for job in (
        queries.language_id,
        queries.license_scan,
        queries.simhash_dedup,
        queries.source_mix,
        queries.katz_scores,
        queries.suffix_dedup,
        queries.quality_scores,
        queries.secret_scan,
        queries.text_fingerprints,
        queries.benchmark_leaks,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m starloom.llm",
        description="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the names above"
    )
    parser.add_argument("data", help="folder with documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_spark_session()
    JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
