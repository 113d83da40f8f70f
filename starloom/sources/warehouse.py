"""A folder of Parquet tables with atomic multi-table transactions.

    <warehouse>/<table>/<write id>/[part=<name>/]*.parquet
    <warehouse>/_commits/<version>.json

Spark writes rows into new folders, and a commit file, published last, lists the folders that make
up each table. Readers use the latest commit, so partial writes from a failed job are never visible.
Nothing is overwritten or deleted, which makes renames and snapshots metadata-only operations.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.filesystem import Folder, escape_glob
from starloom.operators.frames import conform_to_schema, get_schema_ddl
from starloom.runtime import create_local_dataframe, scratch_path

PartitionFilter = Collection[str] | None

SMALL_FOLDER_BYTES = 256 * 2**20
# Recurring jobs compact a table whenever it has gained more than this many folders per partition.
SPARE_FOLDERS = 32

# Min/max statistics on these long, repetitive names are expensive and would not help pruning.
_WRITE_OPTIONS = {
    f"parquet.column.statistics.enabled#{name}": "false"
    for name in ("file_name", "stored_name")
}


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. None of this transaction's changes are visible; retry it."""


@dataclass
class _Commit:
    schemas: dict[str, str] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)
    labels: dict[str, int] = field(default_factory=dict)


def folder_of(file_path_col: str) -> Column:
    """Extract the folder, as listed by `Snapshot.folders`, from a `_metadata.file_path` column."""
    return F.regexp_extract(
        file_path_col, r"([^/]+/[0-9]+-[0-9a-f]+(/part=[^/]+)?)/[^/]+$", 1
    )


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _parse_partition(folder: str) -> str:
    return folder.partition("/part=")[2]


def _list_partition_folders(root: Folder, folder: str) -> list[str]:
    return [
        f"{folder}/{name}" for name in root.names_in(folder) if name.startswith("part=")
    ]


class Snapshot:
    """A view of all tables as of a given commit."""

    def __init__(self, spark: SparkSession, root: Folder, version: int):
        self.spark = spark
        self.version = version
        self._root = root
        commit_data = (
            json.loads(root.read_text(_commit_file_path(version))) if version else {}
        )
        self._state = _Commit(**commit_data)

    @property
    def tables(self) -> list[str]:
        return sorted(self._state.schemas)

    @property
    def labels(self) -> list[str]:
        """The labels of all commits up to this one, oldest first."""
        return sorted(self._state.labels, key=self._state.labels.get)

    def counter(self, name: str, default: int | None = None) -> int | None:
        return self._state.counters.get(name, default)

    def locations(self, table: str, partitions: PartitionFilter = None) -> list[str]:
        """Return the folder URLs of the table or the given partitions; empty for a missing table."""
        return [
            f"{self._root.url}/{folder}" for folder in self.folders(table, partitions)
        ]

    def read(self, table: str, partitions: PartitionFilter = None) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        if table not in self._state.schemas:
            raise LookupError(f"{self._root.url} has no table {table}")
        return self.read_folders(table, self.folders(table, partitions))

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for table in self.tables:
            self.read(table).createOrReplaceTempView(table)

    def read_folders(self, table: str, folders: Collection[str]) -> DataFrame:
        """Read the given `folders`, which may belong to current or earlier versions of the table."""
        schema = self._state.schemas[table]
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        paths = [escape_glob(f"{self._root.url}/{folder}") for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def folders(self, table: str, partitions: PartitionFilter = None) -> list[str]:
        """Return the same folders as `locations`, relative to the warehouse root."""
        return [
            folder
            for folder in self._state.folders.get(table, [])
            if partitions is None or _parse_partition(folder) in partitions
        ]


class Transaction(Snapshot):
    """A set of changes visible to its own reads immediately and to others only after `commit`.

    As a context manager it commits unless the block raises. Threads may write different tables.
    """

    def __init__(
        self, spark: SparkSession, root: Folder, version: int, label: str | None
    ):
        super().__init__(spark, root, version)
        self._committed = deepcopy(self._state)
        if label is not None:
            if label in self._state.labels:
                raise ConcurrentWriteError(
                    f"{label} is already committed in {root.url}"
                )
            self._state.labels[label] = version + 1

    def __enter__(self) -> "Transaction":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()

    def create(self, table: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        self._state.schemas.setdefault(table, schema)
        self._state.folders.setdefault(table, [])

    def append(
        self, table: str, df: DataFrame, part: Column | None = None
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them as stored.

        `part` is the partition expression. Partitions can later be read or dropped individually.
        """
        df = self._fit(table, df, part)
        if part is None:
            new_folders = [self._write(table, df, [])]
        else:
            new_folders = _list_partition_folders(
                self._root, self._write(table, df, ["part"])
            )
        self._state.folders[table].extend(new_folders)
        return self.read_folders(table, new_folders)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table's contents with `df`, optionally partitioned by the given columns."""
        self._state.folders[table] = [
            self._write(table, self._fit(table, df), partition_by)
        ]

    def share(
        self, source: str, target: str, partitions: PartitionFilter = None
    ) -> None:
        """Add `source`, or the given partitions of it, to `target`. Idempotent and zero-copy."""
        self.create(target, self._state.schemas[source])
        self.add_folders(target, self.folders(source, partitions))

    def add_folders(self, table: str, folders: list[str]) -> None:
        self.drop_folders(table, folders)
        self._state.folders[table].extend(folders)

    def drop_folders(self, table: str, folders: list[str]) -> None:
        dropped = set(folders)
        self._state.folders[table] = [
            f for f in self._state.folders[table] if f not in dropped
        ]

    def clear(self, table: str, partitions: PartitionFilter = None) -> None:
        """Truncate a table or the given partitions. Earlier snapshots retain the rows."""
        if table in self._state.folders:
            self.drop_folders(table, self.folders(table, partitions))

    def compact(self, table: str, small_bytes: int = SMALL_FOLDER_BYTES) -> None:
        """Compact each partition's small folders into one, leaving large folders untouched."""
        small_folders = defaultdict(list)
        for folder in self.folders(table, None):
            if self._root.size_of(folder) < small_bytes:
                small_folders[_parse_partition(folder)].append(folder)
        for partition, folders in small_folders.items():
            if len(folders) > 1:
                self.drop_folders(table, folders)
                compacted_df = self.read_folders(table, folders).hint("rebalance")
                self.append(
                    table, compacted_df, F.lit(partition) if partition else None
                )

    def compact_scattered(self) -> None:
        """Compact fragmented tables so the folder count grows with data volume, not with time."""
        for table in self.tables:
            folders = self.folders(table)
            counter_name = f"compacted:{table}"
            max_new_folders = SPARE_FOLDERS * len(set(map(_parse_partition, folders)))
            if len(folders) > self.counter(counter_name, 0) + max_new_folders:
                self.compact(table)
                self.set_counter(counter_name, len(self.folders(table)))

    def set_counter(self, name: str, value: int) -> None:
        self._state.counters[name] = value

    def commit(self) -> None:
        """Publish all changes atomically. No version is created if nothing has changed."""
        if self._state == self._committed:
            return
        try:
            self._root.publish_text(
                _commit_file_path(self.version + 1), json.dumps(asdict(self._state))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another job has written to {self._root.url}"
            ) from error
        self.version += 1
        self._committed = deepcopy(self._state)

    def _fit(self, table: str, df: DataFrame, part: Column | None = None) -> DataFrame:
        self.create(table, get_schema_ddl(df))
        schema = self._state.schemas[table]
        if part is None:
            return conform_to_schema(df, schema)
        return conform_to_schema(df.withColumn("part", part), f"{schema}, part string")

    def _write(self, table: str, df: DataFrame, partition_by: Sequence[str]) -> str:
        folder = f"{table}/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by)
        writer.parquet(f"{self._root.url}/{folder}")
        return folder


class Warehouse:
    """The tables under one root folder. Supports concurrent readers and one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.url

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def snapshot(self, label: str | None = None) -> Snapshot:
        """Return the latest snapshot, or the one committed by the transaction with this label."""
        latest = Snapshot(self.spark, self._root, self._latest_version())
        if label is None:
            return latest
        return Snapshot(self.spark, self._root, latest._state.labels[label])

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def transaction(self, label: str | None = None) -> Transaction:
        """Begin a transaction. The label acts as an idempotency key; see `has_committed`."""
        return Transaction(self.spark, self._root, self._latest_version(), label)

    def create(self, schemas: Mapping[str, str]) -> None:
        """Create any missing tables so they can be read before data arrives."""
        with self.transaction() as tx:
            for table, schema in schemas.items():
                tx.create(table, schema)

    def has_committed(self, label: str) -> bool:
        return label in self.snapshot().labels

    def unused_folders(self, keep: Collection[str] = ()) -> list[str]:
        """List the data folders not referenced by the latest snapshot or the labels in `keep`.

        They contain replaced rows and aborted writes, and a storage administrator can expire them
        once readers of older snapshots have finished. Folders of in-progress writes are excluded.
        """
        latest = self.snapshot()
        referenced_folders = {
            folder
            for snapshot in (latest, *map(self.snapshot, keep))
            for table in snapshot.tables
            for folder in snapshot.folders(table)
        }
        partitioned_folders = {
            folder.partition("/part=")[0]
            for folder in referenced_folders
            if _parse_partition(folder)
        }
        written_folders = (
            f"{table}/{name}"
            for table in filter(self._root.exists, latest.tables)
            for name in self._root.names_in(table)
            if int(name.partition("-")[0]) <= latest.version
        )
        candidates = (
            candidate
            for folder in written_folders
            for candidate in (
                _list_partition_folders(self._root, folder)
                if folder in partitioned_folders
                else [folder]
            )
        )
        return [
            f"{self.path}/{candidate}"
            for candidate in candidates
            if candidate not in referenced_folders
        ]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are consecutive, so there is no need to list every commit file.
        """
        low, high = 0, 1
        while self._root.exists(_commit_file_path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._root.exists(_commit_file_path(mid)):
                low = mid
            else:
                high = mid
        return low
