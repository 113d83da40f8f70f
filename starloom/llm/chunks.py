"""Sharded aggregation and lookup by 64-bit key, for jobs with one key per corpus token.

One Spark row per token would shuffle many times the size of the corpus. Instead, the corpus is
encoded once into chunks of a few megabytes, and the key space is partitioned into shards. Each
chunk emits one row of distinct keys per shard, so even a hot key is shuffled only once per chunk.
Chunks and shards are stored in bucketed tables, so only keys and values are shuffled. Beyond a few
terabytes, shards outnumber the keys in a chunk, and batching degrades to one key per row.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import to_binary_array, mark_run_starts, flatten_bytes
from starloom.llm.scratch import write_scratch_table, write_bucketed_scratch_table
from starloom.llm.words import split_batches
from starloom.operators.skew import estimate_num_partitions

CHUNK_BYTES = 6 * 2**20
SHARD_KEYS = 1_000_000
SHARDS_PER_BUCKET = 4

# Maximum number of chunks per lookup pass, which bounds the rows shuffled to a single shard.
WAVE_CHUNKS = 500_000

_FIXED_COLUMNS = ["chunk", "elements", "rows"]


class Chunk(NamedTuple):
    """A batch of documents: their non-text columns and the arrays encoded from their texts."""

    number: int
    rows: pa.StructArray
    arrays: dict[str, np.ndarray]


class ShardedAggregate(NamedTuple):
    """A table with one row per shard: its sorted `keys`, and `width` sums per key in `values`."""

    table: DataFrame
    shards: int
    width: int


class LookupResults(NamedTuple):
    """The values each chunk retrieved from a `ShardedAggregate`."""

    table: DataFrame
    width: int


@dataclass(frozen=True)
class Chunks:
    """An encoded corpus.

    Callbacks passed to the methods receive a `Chunk`, followed by one matrix per `LookupResults`
    argument. Each matrix has one row of sums per key that the chunk requested, in key order.
    """

    table: DataFrame
    buckets: int
    count: int
    elements: int

    @classmethod
    def encode(
        cls,
        docs: DataFrame,
        encode_fn: Callable[[pa.Array], Sequence[np.ndarray]],
        names: Sequence[str],
        shrink: int = 1,
    ) -> "Chunks":
        """Encode the texts with `encode_fn` and store the resulting arrays under `names`.

        The first array must have one element per token. `shrink` divides the amount of text per
        chunk, to compensate for encodings that produce proportionally larger arrays.
        """
        metadata_type = docs.drop("text").schema.simpleString()
        array_fields = ", ".join(f"{name} binary" for name in names)
        schema = f"chunk bigint, elements bigint, rows array<{metadata_type}>, {array_fields}"
        encoded = docs.mapInArrow(
            partial(_encode_chunks, encode_fn, names, CHUNK_BYTES // shrink), schema
        )
        num_buckets = estimate_num_partitions(docs)
        table = write_bucketed_scratch_table(encoded, "chunk", num_buckets)
        return cls(
            table,
            num_buckets,
            *table.selectExpr("count(*)", "nvl(sum(elements), 0)").first(),
        )

    def only(self, *names: str) -> "Chunks":
        """Select only the named arrays, so that the others are pruned from the scan."""
        return replace(self, table=self.table.select(*_FIXED_COLUMNS, *names))

    def map(
        self, func: Callable[..., pa.Table], schema: str, *lookups: LookupResults
    ) -> DataFrame:
        """Apply `func` to each chunk and return the resulting rows."""
        by_chunk = self.table.groupBy("chunk")
        if not lookups:
            return by_chunk.applyInArrow(
                lambda chunk_table: func(_decode_chunk(chunk_table)), schema
            )
        widths = [lookup.width for lookup in lookups]
        tagged = [
            lookup.table.withColumn("answer", F.lit(i))
            for i, lookup in enumerate(lookups)
        ]

        def apply_with_lookups(chunk_table: pa.Table, results: pa.Table) -> pa.Table:
            parts = (
                results.filter(pc.field("answer") == i) for i in range(len(widths))
            )
            values = (
                unpack_binary_column(part.sort_by("shard")["values"], np.float64)
                for part in parts
            )
            matrices = [
                flat.reshape(-1, width)
                for flat, width in zip(values, widths, strict=True)
            ]
            return func(_decode_chunk(chunk_table), *matrices)

        results_by_chunk = reduce(DataFrame.unionByName, tagged).groupBy("chunk")
        return by_chunk.cogroup(results_by_chunk).applyInArrow(
            apply_with_lookups, schema
        )

    def tally(
        self,
        map_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
        *lookups: LookupResults,
        finish: Callable[[np.ndarray], np.ndarray] = np.asarray,
        width: int = 1,
        keys_per_token: int = 1,
    ) -> ShardedAggregate:
        """Sum values by key across all chunks.

        `map_fn` returns a chunk's sorted distinct keys and one row of values per key.
        `finish` converts a shard's matrix of sums into the `width` values stored per key.
        """
        required_shards = self.elements * keys_per_token // SHARD_KEYS
        num_shards = max(required_shards, SHARDS_PER_BUCKET * self.buckets)

        def emit_partial_sums(chunk: Chunk, *matrices: np.ndarray) -> pa.Table:
            keys, values = map_fn(chunk, *matrices)
            shard_ids, offsets = partition_keys(keys, num_shards)
            columns = to_binary_array(keys, offsets), to_binary_array(
                values.astype(np.float64), offsets
            )
            return pa.table([shard_ids, *columns], ["shard", "keys", "values"])

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _sum_shard(batches, finish)

        schema = "shard bigint, keys binary, values binary"
        partial_sums = self.map(emit_partial_sums, schema, *lookups).repartition(
            self.buckets, "shard"
        )
        sums = partial_sums.groupBy("shard").applyInArrow(merge_partial_sums, schema)
        return ShardedAggregate(
            write_bucketed_scratch_table(sums, "shard", self.buckets), num_shards, width
        )

    def look_up(
        self,
        aggregate: ShardedAggregate,
        key_fn: Callable[[Chunk], np.ndarray],
        num_passes: int = 1,
    ) -> LookupResults:
        """Look up the sums for the sorted distinct keys that `key_fn` returns for each chunk.

        Missing keys default to 0. Chunks are split across at least `num_passes` sequential passes,
        each of which frees its shuffle files.
        """
        num_shards = aggregate.shards
        width = aggregate.width

        def emit_requests(chunk: Chunk) -> pa.Table:
            keys = key_fn(chunk)
            shard_ids, offsets = partition_keys(keys, num_shards)
            chunk_ids = np.full(len(shard_ids), chunk.number)
            return pa.table(
                [shard_ids, chunk_ids, to_binary_array(keys, offsets)],
                ["shard", "chunk", "keys"],
            )

        def resolve_requests(shard_table: pa.Table, requests: pa.Table) -> pa.Table:
            return _look_up_in_shard(shard_table, requests, width)

        num_passes = max(min(num_passes, self.count), 1 + self.count // WAVE_CHUNKS)
        results = []
        for pass_index in range(num_passes):
            in_pass = F.pmod(F.xxhash64("chunk"), F.lit(num_passes)) == pass_index
            pass_chunks = replace(self, table=self.table.where(in_pass))
            requests = pass_chunks.map(
                emit_requests, "shard bigint, chunk bigint, keys binary"
            )
            cogrouped = aggregate.table.groupBy("shard").cogroup(
                requests.groupBy("shard")
            )
            schema = "shard bigint, chunk bigint, values binary"
            results.append(
                write_scratch_table(cogrouped.applyInArrow(resolve_requests, schema))
            )
        return LookupResults(reduce(DataFrame.unionByName, results), width)

    def frequencies(self, name: str) -> LookupResults:
        """Return the corpus-wide count of each distinct key in each chunk's array `name`.

        If all chunks fit in one pass, counting and lookup are combined to shuffle keys only once.
        """
        key_chunks = self.only(name)
        num_shards = max(self.elements // SHARD_KEYS, self.buckets)

        def count_keys(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
            return np.unique(chunk.arrays[name], return_counts=True)

        if self.count > WAVE_CHUNKS:
            return key_chunks.look_up(
                key_chunks.tally(count_keys), lambda chunk: count_keys(chunk)[0]
            )

        def emit_partial_counts(chunk: Chunk) -> pa.Table:
            keys, counts = count_keys(chunk)
            shard_ids, offsets = partition_keys(keys, num_shards)
            columns = to_binary_array(keys, offsets), to_binary_array(
                counts.astype(np.uint32), offsets
            )
            chunk_ids = np.full(len(shard_ids), chunk.number)
            return pa.table(
                [shard_ids, chunk_ids, *columns], ["shard", "chunk", "keys", "counts"]
            )

        partial_counts = key_chunks.map(
            emit_partial_counts,
            "shard bigint, chunk bigint, keys binary, counts binary",
        )
        by_shard = partial_counts.repartition(self.buckets, "shard").groupBy("shard")
        schema = "shard bigint, chunk bigint, values binary"
        return LookupResults(
            write_scratch_table(by_shard.applyInArrow(_count_in_shard, schema)), 1
        )


def unpack_binary_column(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a binary column into a single flat array of `dtype`."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return np.require(flatten_bytes(combined)[0].view(dtype), requirements="A")


def expand_lookup_results(keys: np.ndarray, results: np.ndarray) -> np.ndarray:
    """Map the results for the distinct keys back to every occurrence in `keys`."""
    return results[np.unique(keys, return_inverse=True)[1].reshape(keys.shape)]


def sum_by_key(
    keys: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and a matrix with the per-key sum of each column."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.column_stack(
        [np.bincount(inverse, column, len(unique_keys)) for column in columns]
    )


def _encode_chunks(
    encode_fn: Callable,
    names: Sequence[str],
    chunk_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_chunk_id = TaskContext.get().partitionId() << 32
    for chunk_id, batch in enumerate(
        split_batches(batches, chunk_bytes), first_chunk_id
    ):
        arrays = encode_fn(batch["text"])
        rows = batch.drop_columns("text").to_struct_array()
        yield pa.record_batch(
            {
                "chunk": [chunk_id],
                "elements": [len(arrays[0])],
                "rows": pa.ListArray.from_arrays([0, len(rows)], rows),
                **{
                    name: [_pack(array)]
                    for name, array in zip(names, arrays, strict=True)
                },
            }
        )


def _decode_chunk(chunk_table: pa.Table) -> Chunk:
    names = chunk_table.drop_columns(_FIXED_COLUMNS).column_names
    arrays = {name: _unpack(chunk_table[name][0].as_py()) for name in names}
    return Chunk(chunk_table["chunk"][0].as_py(), chunk_table["rows"][0].values, arrays)


def _pack(array: np.ndarray) -> bytes:
    """Serialize an array as its dtype plus byte-stream-split data, which compresses far better."""
    byte_planes = (
        np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
    )
    return array.dtype.str.encode() + byte_planes.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    dtype = np.dtype(packed[:3].decode())
    byte_planes = np.frombuffer(packed, np.uint8)[3:].reshape(dtype.itemsize, -1)
    return np.stack(byte_planes, axis=1).reshape(-1).view(dtype)


def partition_keys(keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted keys, returning the non-empty shard IDs and their boundary offsets."""
    shard_ids = ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)
    starts = np.flatnonzero(mark_run_starts(shard_ids))
    return shard_ids[starts], np.append(starts, len(keys))


def _sum_shard(batches: Iterator[pa.RecordBatch], finish: Callable) -> pa.RecordBatch:
    keys, sums = np.empty(0, np.uint64), np.empty(0)
    for batch in batches:
        shard_id = batch["shard"][:1]
        keys = np.append(keys, unpack_binary_column(batch["keys"], np.uint64))
        values = np.append(sums, unpack_binary_column(batch["values"], np.float64))
        keys, sums = sum_by_key(keys, values.reshape(len(keys), -1).T)
    offsets = np.array([0, len(keys)])
    columns = [
        shard_id,
        to_binary_array(keys, offsets),
        to_binary_array(finish(sums), offsets),
    ]
    return pa.record_batch(columns, ["shard", "keys", "values"])


def _count_in_shard(partial_counts: pa.Table) -> pa.Table:
    keys = unpack_binary_column(partial_counts["keys"], np.uint64)
    inverse = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(
        inverse, unpack_binary_column(partial_counts["counts"], np.uint32)
    )[inverse]
    offsets = flatten_bytes(partial_counts["keys"].combine_chunks())[1] // keys.itemsize
    return partial_counts.select(["shard", "chunk"]).append_column(
        "values", to_binary_array(totals, offsets)
    )


def _look_up_in_shard(
    shard_table: pa.Table, requests: pa.Table, width: int
) -> pa.Table:
    keys = unpack_binary_column(shard_table["keys"], np.uint64)
    lookup_keys = unpack_binary_column(requests["keys"], np.uint64)
    values = np.zeros((len(lookup_keys), width))
    if len(keys):
        indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
        sums = unpack_binary_column(shard_table["values"], np.float64).reshape(
            -1, width
        )
        values = sums[indices] * (keys[indices] == lookup_keys)[:, None]
    offsets = (
        flatten_bytes(requests["keys"].combine_chunks())[1] // lookup_keys.itemsize
    )
    return requests.drop_columns("keys").append_column(
        "values", to_binary_array(values, offsets)
    )
