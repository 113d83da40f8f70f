"""A landing folder archived as two tables, with support for restoring the files."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.filesystem import Folder
from starloom.model import FEEDS, Feed
from starloom.operators.frames import conform_to_schema, get_schema_ddl
from starloom.operators.joins import lookup_join
from starloom.operators.skew import estimate_num_partitions
from starloom.sources.landing import MANIFEST, MANIFEST_SCHEMA
from starloom.sources.storage import write_files

VOLUME_LINES = 100_000

_VOLUME_PREFIX = "volume="
_IS_STORABLE = (
    r"octet_length(file_name) <= 255 AND NOT file_name RLIKE r'[/\x00]' "
    f"AND NOT startswith(file_name, '{_VOLUME_PREFIX}')"
)


@dataclass(frozen=True)
class Archive:
    """Archived landing files and their lines.

    Attributes:
        files: `file_id`, `folder`, `file_name` and `arrived_at`; one row per file.
        lines: `file_id`, `line_no` and `line_text`; one row per line.
    """

    files: DataFrame
    lines: DataFrame

    def where(self, condition: Column | str) -> "Archive":
        """Return an archive filtered to the files that match `condition`."""
        return replace(self, files=self.files.where(condition))

    def feed_files(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Return the CSV files in the given feeds' folders, with `folder` renamed to `feed`."""
        folders = ", ".join(f"'{feed.name}'" for feed in feeds)
        csv_files = self.files.where(
            f"folder IN ({folders}) AND endswith(file_name, '.csv')"
        )
        return csv_files.withColumnRenamed("folder", "feed")

    def feed_lines(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Return the lines of the files selected by `feed_files`."""
        return lookup_join(
            self.lines, self.feed_files(feeds).select("file_id"), ["file_id"], "semi"
        )

    def arrival_days(self) -> list[date]:
        """Return the distinct arrival dates of the feed files in ascending order."""
        days = self.feed_files().selectExpr("date(arrived_at)").distinct()
        return sorted(day for (day,) in days.collect())

    def restore(
        self,
        landing_path: str,
        feeds: Sequence[Feed] = FEEDS,
        volume_lines: int | None = VOLUME_LINES,
    ) -> None:
        """Restore the feed files to a landing folder for a backfill, writing on the executors.

        Each file keeps its original name unless that name is duplicated or invalid for storage.
        Large files are split into numbered volumes every `volume_lines` lines to spread them across
        tasks. The manifest is written last and records the original names and arrival times.
        """
        files = self.feed_files(feeds)
        name_counts = files.groupBy("feed", "file_name").count()
        flagged_files = lookup_join(
            files, name_counts, ["feed", "file_name"], "inner"
        ).selectExpr(*files.columns, f"count = 1 AND {_IS_STORABLE} AS keeps_name")
        # A placeholder row ensures each file's first volume is created even if it has no lines.
        placeholders = flagged_files.selectExpr(
            "*", "0L AS line_no", "string(NULL) AS line_text"
        )
        volume = f"line_no div {volume_lines}" if volume_lines else "0L"
        volume_name = f"concat('{_VOLUME_PREFIX}', file_id, '_', volume, '.csv')"
        output_lines = (
            lookup_join(self.lines, flagged_files, ["file_id"], "inner")
            .unionByName(placeholders)
            .selectExpr(
                *files.columns,
                "line_no",
                f"{volume} AS volume",
                f"feed || '/' || IF(keeps_name AND volume = 0, file_name, {volume_name}) AS path",
                r"nvl(line_text || '\r\n', '') AS text",
            )
        )
        sorted_lines = output_lines.repartition(
            estimate_num_partitions(self.lines), "path"
        )
        sorted_lines = sorted_lines.sortWithinPartitions("path", "line_no").drop(
            "line_no"
        )
        url = Folder(output_lines.sparkSession, landing_path).url
        schema = (
            f"{get_schema_ddl(sorted_lines.drop('text'))}, size bigint, modified bigint"
        )
        written_files = sorted_lines.mapInArrow(partial(write_files, url), schema)
        manifest = written_files.withColumn(
            "stored_name", F.substring_index("path", "/", -1)
        )
        conform_to_schema(manifest, MANIFEST_SCHEMA).write.mode("append").parquet(
            f"{url}/{MANIFEST}"
        )
