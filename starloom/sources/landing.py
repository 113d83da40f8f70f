"""Discover and read pending files in the feed landing folders.

A feed file is a `.csv` file directly under its feed's folder. It is identified by name, size and
modification time, so a later file that reuses a name is treated as new.

Files restored from an archive are listed in the landing folder's manifest, which records their
original arrival time and, for files split into numbered volumes, their original name. Each line
therefore has both a physical `stored_name` that it was read from and a logical `file_name`.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import islice
from posixpath import dirname

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom.filesystem import Folder, escape_glob
from starloom.functions.mapping import map_literal_values
from starloom.model import FEEDS, Feed
from starloom.operators.frames import get_schema_ddl, union_all
from starloom.runtime import (
    default_settings,
    create_local_dataframe,
    scratch_folder,
    run_concurrently,
)
from starloom.sources.storage import (
    LISTING_SCHEMA,
    copy_files,
    list_folders,
    move_files,
)

MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "feed string, stored_name string, size bigint, modified bigint, "
    "file_name string, arrived_at timestamp_ntz, file_id bigint, volume bigint"
)

# Maximum files per batch. Limits the paths in one plan and the size of their broadcast metadata.
DELIVERY_FILES = 50_000

_FILE_KEY_COLUMNS = ["feed", "stored_name", "size", "modified"]
# File names Spark can open on any storage and in any locale. Other files are read from a copy.
_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9 ._=+,()@-]*")


@dataclass(frozen=True)
class Delivery:
    """A batch of feed files.

    Attributes:
        files: One row per file, as returned by `Landing.waiting`.
        lines: The lines of each non-empty feed, with the `files` columns plus `line_text` and
            `split_start`, the byte offset of the line's input split.
    """

    files: DataFrame
    lines: dict[Feed, DataFrame]


class Landing:
    """The landing folders for a set of feeds. A missing folder is treated as empty."""

    def __init__(self, spark: SparkSession, folders: Mapping[Feed, str]):
        self.spark = spark
        self.urls = {
            feed.name: Folder(spark, path).url for feed, path in folders.items()
        }

    def listing(self) -> DataFrame:
        """List the feed files present when the DataFrame is evaluated, without opening them."""
        return self._listed(self.spark.range(0, len(self.urls), 1, len(self.urls)))

    def listings(self) -> DataFrame:
        """Return a stream in which each micro-batch is the current `listing` of the feed folders.

        Spark's file source would miss files: it skips some names and never reads a path twice.
        """
        num_feeds = len(self.urls)
        reader = self.spark.readStream.options(
            rowsPerBatch=num_feeds, numPartitions=num_feeds
        )
        return self._listed(
            reader.format("rate-micro-batch").load().selectExpr("value AS id")
        )

    def waiting(
        self, listing: DataFrame, consumed: DataFrame | None = None
    ) -> DataFrame:
        """Return the pending files: those in `listing` but not in `consumed`.

        Adds `file_name`, `arrived_at`, `file_id` and `volume` from the manifest. Without a manifest
        entry, these default to the stored name, the modification time, 0 and 0, respectively.
        """
        consumed_dfs = (
            []
            if consumed is None
            else [consumed.selectExpr(*_FILE_KEY_COLUMNS, "true AS consumed")]
        )
        listed_files = listing.selectExpr("*", "false AS consumed")
        modified_at = (
            "TIMESTAMP_NTZ '1970-01-01' + (modified div 1000) * INTERVAL 1 MICROSECOND"
        )
        return (
            union_all([listed_files, self._manifest(), *consumed_dfs])
            .groupBy(*_FILE_KEY_COLUMNS)
            .agg(
                F.expr("max(folder) AS folder"),
                F.expr("nvl(max(file_name), stored_name) AS file_name"),
                F.expr(f"nvl(max(arrived_at), {modified_at}) AS arrived_at"),
                F.expr("nvl(max(file_id), 0) AS file_id"),
                F.expr("nvl(max(volume), 0) AS volume"),
                F.expr("bool_or(consumed) AS consumed"),
            )
            .where("NOT consumed")
            .drop("consumed")
        )

    def move_out(self, files: DataFrame, archive: "Landing") -> int:
        """Archive the `files` unchanged since listing, on executors; return the number moved."""
        moves = files.withColumn(
            "target", map_literal_values("feed", archive.urls, "string")
        )
        repartitioned = moves.repartition(
            self.spark.sparkContext.defaultParallelism, "stored_name"
        )
        counts = repartitioned.sortWithinPartitions("feed").mapInArrow(
            move_files, "moved bigint"
        )
        return sum(moved for (moved,) in counts.collect())

    def _listed(self, task_ids: DataFrame) -> DataFrame:
        """List one folder per `id` on the executors, assigning folders round-robin."""
        feeds = task_ids.select(
            F.lit(list(self.urls))[F.col("id") % len(self.urls)].alias("feed")
        )
        folders = feeds.withColumn(
            "folder", map_literal_values("feed", self.urls, "string")
        )
        return folders.mapInArrow(list_folders, LISTING_SCHEMA)

    def _manifest(self) -> DataFrame:
        paths = {f"{dirname(url)}/{MANIFEST}" for url in self.urls.values()}
        existing_paths = [
            escape_glob(path) for path in paths if Folder(self.spark, path).exists()
        ]
        if not existing_paths:
            return create_local_dataframe(self.spark, [], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(*existing_paths)


def iter_deliveries(
    pending_files: DataFrame, exit_stack: ExitStack
) -> Iterator[Delivery]:
    """Yield the pending files in batches of at most `DELIVERY_FILES`.

    Copies of files with unsafe names are kept in scratch space until `exit_stack` is closed.
    """
    spark = pending_files.sparkSession
    schema = get_schema_ddl(pending_files)
    rows = pending_files.toLocalIterator()
    while files := sorted(islice(rows, DELIVERY_FILES)):
        nonempty_files = {
            feed: [f for f in files if f.feed == feed.name and f.size] for feed in FEEDS
        }
        paths = {
            feed: _prepare_readable_paths(spark, feed_files, exit_stack)
            for feed, feed_files in nonempty_files.items()
            if feed_files
        }
        scans = (
            partial(_read_lines, spark, nonempty_files[feed], feed_paths, schema)
            for feed, feed_paths in paths.items()
        )
        lines = dict(zip(paths, run_concurrently(spark, *scans), strict=True))
        yield Delivery(create_local_dataframe(spark, files, schema), lines)


def small_file_scan_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune scans for many small files. Existing session settings take precedence.

    By default, Spark starts one task per file just to look up its size and packs at most 32 files
    into a read task, so small feed files would produce almost as many small staging files.
    """
    listing_tasks = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
        "spark.sql.files.openCostInBytes": 32 * 2**10,
    }
    return default_settings(spark, settings)


def _prepare_readable_paths(
    spark: SparkSession, files: list[Row], exit_stack: ExitStack
) -> list[str]:
    paths = [f"{file.folder}/{file.stored_name}" for file in files]
    unsafe_paths = [
        path
        for path in paths
        if not _SAFE_NAME_PATTERN.fullmatch(path.rpartition("/")[2])
    ]
    if not unsafe_paths:
        return paths
    folder = exit_stack.enter_context(scratch_folder(spark, "copies"))
    targets = {
        path: f"{folder}/copy~{index}.csv" for index, path in enumerate(unsafe_paths)
    }
    copy_requests = create_local_dataframe(
        spark, targets.items(), "source string, target string"
    )
    copy_requests.mapInArrow(copy_files, "target string").write.format("noop").mode(
        "append"
    ).save()
    return [targets.get(path, path) for path in paths]


def _read_lines(
    spark: SparkSession, files: list[Row], paths: list[str], schema: str
) -> DataFrame:
    encoded_names = [path.rpartition("/")[2].replace(" ", "%20") for path in paths]
    metadata_rows = [
        (*file, name) for file, name in zip(files, encoded_names, strict=True)
    ]
    file_metadata = create_local_dataframe(
        spark, metadata_rows, f"{schema}, read_name string"
    )
    scan = spark.read.text(
        [escape_glob(path) for path in paths], lineSep="\n"
    ).selectExpr(
        "_metadata.file_name AS read_name",
        "_metadata.file_size AS read_size",
        "_metadata.file_block_start AS split_start",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )
    size_error = "raise_error(read_name || ' is still being written; run again later.')"
    lines = scan.join(F.broadcast(file_metadata), "read_name", "left")
    return lines.where(f"IF(read_size = size, true, {size_error})").drop(
        "read_name", "read_size"
    )
