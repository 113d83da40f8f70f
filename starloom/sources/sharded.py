"""Sharded tables with incremental merges whose cost scales with batch size, not table history.

Stored rows are matched in place against a batch's keys, and only the folders containing a matching
key are rewritten. A batch is read several times, so it should be materialized first.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import get_schema_ddl, union_all
from starloom.operators.joins import lookup_join
from starloom.sources.warehouse import PartitionFilter, Transaction, folder_of

MAX_SHARDS = 1024


def shard_by_id_range(column: str) -> str:
    """Shard by ranges of 65,536 ids. Ids increase over time, so a batch touches few shards."""
    return f"shiftright({column}, 16)"


def pop_matching_rows(
    tx: Transaction,
    table: str,
    keys_df: DataFrame,
    partitions: PartitionFilter = None,
    part: Column | None = None,
) -> DataFrame:
    """Delete and return the rows that match `keys_df` on all its columns, using null-safe equality.

    Args:
        partitions: The only partitions that can contain matching rows.
        part: Partition expression for the remaining rows of each rewritten folder.
    """
    join_key = F.struct(*keys_df.columns)
    distinct_keys_df = keys_df.select(join_key.alias("_wanted")).distinct()

    def join_on_keys(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df.withColumn("_wanted", join_key), distinct_keys_df, ["_wanted"], how
        ).drop("_wanted")

    folders = tx.folders(table, partitions)
    if folders:
        key_paths_df = tx.read(table, partitions).select(
            *keys_df.columns, "_metadata.file_path"
        )
        matched_folders_df = (
            join_on_keys(key_paths_df, "semi").select(folder_of("file_path")).distinct()
        )
        folders = [folder for (folder,) in matched_folders_df.collect()]
    affected_df = tx.read_folders(table, folders)
    if not folders:
        return affected_df
    tx.drop_folders(table, folders)
    tx.append(table, join_on_keys(affected_df, "anti"), part)
    return join_on_keys(affected_df, "semi")


@dataclass(frozen=True)
class ShardedTable:
    """A warehouse table with at most `MAX_SHARDS` partitions, each read and written by many tasks.

    Attributes:
        shard: An integer SQL expression. Rows to be matched or merged must have the same value.
    """

    name: str
    shard: str

    def shards_of(self, df: DataFrame) -> list[str]:
        """Return the distinct shards that the rows of `df` belong to."""
        return [str(shard) for (shard,) in df.select(self._part()).distinct().collect()]

    def append(self, tx: Transaction, df: DataFrame) -> DataFrame:
        """Append rows in a single pass and return them as stored.

        The rebalance hint coalesces a small shard into one file and splits a large one.
        """
        tx.create(self.name, get_schema_ddl(df))
        rebalanced_df = df.withColumn("_shard", self._part()).hint(
            "rebalance", "_shard"
        )
        return tx.append(self.name, rebalanced_df, part=F.col("_shard"))

    def append_unseen(self, tx: Transaction, df: DataFrame) -> DataFrame:
        """Append the distinct rows not already in the table and return them as stored."""
        tx.create(self.name, get_schema_ddl(df))
        row_hash = F.xxhash64(*df.columns).alias("_digest")
        existing_df = tx.read(self.name, self.shards_of(df)).select("*", row_hash)
        hash_matches_df = lookup_join(
            existing_df, df.select(row_hash).distinct(), ["_digest"], "semi"
        )
        grouped = union_all([df, hash_matches_df]).groupBy(*df.columns)
        return self.append(
            tx, grouped.agg(F.count("_digest").alias("_stored")).where("_stored = 0")
        )

    def merge(
        self,
        tx: Transaction,
        updates_df: DataFrame,
        keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert `updates_df` into the table, matching on `keys`.

        `reduce_fn` reduces existing and incoming rows, which share a schema, to one row per key.
        If it is an aggregation, partial aggregation before the shuffle mitigates key skew.
        """
        tx.create(self.name, get_schema_ddl(updates_df))
        shards = self.shards_of(updates_df) if tx.folders(self.name) else []
        existing_df = pop_matching_rows(
            tx, self.name, updates_df.select(*keys), shards, self._part()
        )
        self.append(tx, reduce_fn(existing_df.unionByName(updates_df)))

    def _part(self) -> Column:
        return F.expr(f"pmod(coalesce({self.shard}, 0), {MAX_SHARDS})")
