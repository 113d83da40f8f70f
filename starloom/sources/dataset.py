"""Access to a directory of Parquet exports of landing, staging and existing warehouse data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.filesystem import escape_glob
from starloom.model import CODE_DIMENSIONS, DIMENSIONS, FEEDS, Feed, KnownCodes
from starloom.runtime import scratch_path
from starloom.sources.archive import Archive
from starloom.star import Star

SCHEMAS = {
    "feed_files": "file_id bigint, folder string, file_name string, arrived_at timestamp_ntz",
    "feed_lines": "file_id bigint, line_no bigint, line_text string",
    "known_codes": "code string, kind string, code_id bigint",
    **{feed.name: f"{feed.schema}, arrived_at timestamp_ntz" for feed in FEEDS},
    **{f"wh_{feed.fact}": feed.star_schema for feed in FEEDS},
    **{f"wh_{dimension.name}": dimension.schema for dimension in DIMENSIONS},
    **{f"serial_{dimension.name}": dimension.schema for dimension in CODE_DIMENSIONS},
}

STREAM_BATCH_BYTES = 64 * 2**30

# Filters that split a financial year of staged rows into two batches for incremental jobs.
FIRST_HALF_FILTER = "arrived_at < TIMESTAMP_NTZ '2023-01-01'"
SECOND_HALF_FILTER = "arrived_at >= TIMESTAMP_NTZ '2023-01-01'"


@dataclass(frozen=True)
class Dataset:
    """Reader for the `SCHEMAS` tables, each a file or folder at `<path>/<table>.parquet`."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        location = escape_glob(f"{self.path}/{name}.parquet")
        return self.spark.read.schema(SCHEMAS[name]).parquet(location)

    def stream(
        self, name: str, max_bytes_per_batch: int = STREAM_BATCH_BYTES
    ) -> DataFrame:
        """Read a table as a stream of its existing files and any added later."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # A glob pattern is needed to match either a single file or a folder.
        pattern = f"{escape_glob(str(self.path))}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(pattern)

    def staged(self, condition: str = "true") -> dict[Feed, DataFrame]:
        """Return each feed's staged rows, optionally filtered by `condition`."""
        return {feed: self.table(feed.name).where(condition) for feed in FEEDS}

    def archive(self) -> Archive:
        return Archive(self.table("feed_files"), self.table("feed_lines"))

    def restore_landing(self, feeds: Sequence[Feed] = FEEDS) -> str:
        """Restore the archived files to a new scratch landing folder and return its path."""
        landing_path = scratch_path(self.spark, "landing")
        self.archive().restore(landing_path, feeds)
        return landing_path

    def star(self) -> Star:
        return Star(lambda name: self.table(f"wh_{name}"))

    def misnumbered_star(self) -> Star:
        """Return the star schema with code dimension IDs assigned in arrival order across loads."""
        tables = {dim.name: self.table(f"serial_{dim.name}") for dim in CODE_DIMENSIONS}
        return self.star().with_tables(tables)

    def known_codes(self) -> KnownCodes:
        """Collect the fixed code IDs from a small, manually maintained configuration table."""
        codes: dict[str, dict[str, int]] = {}
        for row in self.table("known_codes").collect():
            codes.setdefault(row.kind, {})[row.code] = row.code_id
        return codes
