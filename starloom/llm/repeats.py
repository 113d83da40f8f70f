"""Exact substring deduplication using a bucketed suffix array.

1. Each suffix is bucketed by its minimizer, the substring with the smallest hash in its first
   `min_length` bytes, so suffixes that share that prefix share a bucket. Consecutive suffixes
   usually do too, and are shuffled as one *run* with a single copy of their text.
2. Runs are counted per bucket. A bucket with a single run has no duplicates and is not shuffled.
3. The remaining runs are shuffled by bucket and deduplicated by text. Each task then processes one
   block of buckets at a time, ranking its difference-cover sample and sorting each bucket.
4. Adjacent sorted suffixes with a common prefix of `min_length` bytes are duplicates of the
   earliest occurrence among them.

A skewed (`crowded`) bucket is partitioned by text hash across many tasks, which only deduplicate
its runs. The distinct runs then go through a second pass that buckets each suffix by its full
`min_length`-byte prefix.

Duplicated text produces a run every few words, so both buckets and documents are sharded, and each
sender packs all of its runs or duplicate spans for a shard into one row.

Hashes are only used for bucketing. Every removal is verified by a byte comparison.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    mark_run_starts,
    flatten_bytes,
    splitmix64,
    concat_ranges,
    gather_byte_slices,
    make_rolling_hasher,
    rolling_argmin,
)
from starloom.llm.chunks import (
    SHARD_KEYS,
    Chunk,
    Chunks,
    expand_lookup_results,
    partition_keys,
    unpack_binary_column,
)
from starloom.llm.documents import (
    KEY_TYPE,
    select_keyed_texts,
    replace_spans,
    with_findings,
)
from starloom.llm.scratch import write_scratch_table
from starloom.llm.suffix_sort import WORD_BYTES, SuffixSorter

# Buckets with more runs than this are treated as skewed. Affects partitioning, never the result.
BUCKET_RUNS = 1000
# Approximate bytes of text per shard in the worst case, where every run is shuffled.
SHARD_BYTES = 24 * 2**20

_HASH_BATCH_SIZE = 2**15
_SHUFFLE_BATCH_SIZE = 100_000
_SORT_BATCH_SIZE = 2000

_SPAN_DTYPE = np.dtype(
    [("id", "<i8"), ("digest", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
_RUN_DTYPE = np.dtype([("span", _SPAN_DTYPE), ("bucket", "<u8"), ("crowded", "?")])
# Each row holds either packed runs with their concatenated texts, or packed known duplicate spans.
_SHUFFLE_SCHEMA = "shard bigint, runs binary, texts binary, spans binary"
# Each row holds either one run from a skewed bucket, or the packed spans for a document shard.
_RESULT_SCHEMA = f"key {KEY_TYPE}, start int, text binary, shard bigint, spans binary"


class Runs(NamedTuple):
    """Ranges of consecutive suffixes in a chunk, each mapping to a single bucket."""

    buckets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def pick(self, selector: np.ndarray | slice) -> "Runs":
        return Runs(*(column[selector] for column in self))


def remove_duplicate_substrings(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every UTF-8 byte covered by a `min_length`-byte substring that also occurs earlier.

    Earlier means a smaller `doc_id`, or a smaller offset in the same document. Matches may overlap
    but never cross documents. Returns `doc_id`, `n_bytes`, `spans` (the maximal removed ranges,
    sorted) and `kept` (binary, since a span boundary may split a multi-byte character).

    Null text is treated as empty. Null ids sort last, and texts with the same id are ordered by
    hash. Rows with the same id and text count as one document, not as duplicates of each other.
    """
    spans = find_duplicate_spans(docs, min_length)
    sorted_spans = F.array_sort(F.collect_list(F.struct("start", "end")))
    annotated_df = with_findings(
        docs, write_scratch_table(spans.groupBy("key").agg(sorted_spans.alias("spans")))
    )
    text_bytes = F.coalesce("document.text", F.lit("")).cast("binary")
    return annotated_df.select(
        "document.doc_id",
        F.length(text_bytes).cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        replace_spans(text_bytes, annotated_df.spans, b"").alias("kept"),
    )


def find_duplicate_spans(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Return the maximal duplicate spans as `key` and the byte offsets `start` and `end`.

    These are the spans that `remove_duplicate_substrings` removes.
    """
    if min_length < WORD_BYTES:
        raise ValueError(f"Repeats must be at least {WORD_BYTES} bytes long.")
    texts_df = select_keyed_texts(docs).withColumn("start", F.lit(0))
    corpus = _encode_runs(texts_df, min_length, max(min_length // 3, 4))
    num_doc_shards = max(corpus.elements // SHARD_KEYS, corpus.buckets)
    results_df = _search_corpus(corpus, min_length, BUCKET_RUNS, num_doc_shards)
    skewed_df = results_df.select("key", "start", "text").dropna(subset="text")
    if not skewed_df.isEmpty():
        skewed_corpus = _encode_runs(skewed_df, min_length, min_length)
        results_df = results_df.union(
            _search_corpus(skewed_corpus, min_length, math.inf, num_doc_shards)
        )
    spans = (
        results_df.select("shard", "spans")
        .dropna()
        .repartition(corpus.buckets, "shard")
    )
    schema = f"key {KEY_TYPE}, start bigint, end bigint"
    return spans.groupBy("shard").applyInArrow(_merge_spans, schema)


def _encode_runs(segments_df: DataFrame, min_length: int, width: int) -> Chunks:
    """Encode text segments as runs, bucketed by minimizers of `width` bytes.

    Each row of `segments_df` holds the `text` of document `key` beginning at offset `start`.
    """
    return Chunks.encode(
        segments_df,
        partial(_split_into_runs, min_length, width),
        [*Runs._fields, "data", "bounds"],
        # At full width, every suffix is a separate run.
        shrink=8 if width == min_length else 1,
    )


def _search_corpus(
    corpus: Chunks, min_length: int, skew_threshold: float, num_doc_shards: int
) -> DataFrame:
    """Find duplicate spans and the distinct runs of skewed buckets.

    Returns a materialized scratch table with schema `_RESULT_SCHEMA`.
    """
    num_shards = max(corpus.elements * min_length // SHARD_BYTES, corpus.buckets)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_duplicates_in_shard(
            min_length, num_doc_shards, batches
        ).to_batches()

    emit_candidates = partial(
        _emit_candidate_runs, min_length, skew_threshold, num_shards
    )
    candidates_df = corpus.map(
        emit_candidates, _SHUFFLE_SCHEMA, corpus.frequencies("buckets")
    )
    by_shard = candidates_df.repartition(corpus.buckets, "shard").groupBy("shard")
    return write_scratch_table(by_shard.applyInArrow(find_duplicates, _RESULT_SCHEMA))


def _split_into_runs(min_length: int, width: int, texts: pa.Array) -> list[np.ndarray]:
    """Group all suffixes of at least `min_length` bytes into runs.

    Returns the `Runs` columns, followed by the flattened text bytes and their offsets.
    """
    data, bounds = flatten_bytes(texts)
    start_limits = np.maximum(bounds[1:] - min_length + 1, bounds[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[bounds] = is_boundary[start_limits] = True
    buckets = [np.empty(0, np.uint64)]
    starts = [np.empty(0, np.int64)]
    suffix_count = len(data) - min_length + 1
    hash_windows = make_rolling_hasher(width, _HASH_BATCH_SIZE + min_length - 1)
    for offset in range(0, suffix_count, _HASH_BATCH_SIZE):
        hashes = hash_windows(data[offset : offset + _HASH_BATCH_SIZE + min_length - 1])
        min_indices = rolling_argmin(hashes, min_length - width + 1)
        run_starts = np.flatnonzero(
            mark_run_starts(min_indices)
            | is_boundary[offset : offset + len(min_indices)]
        )
        buckets.append(hashes[min_indices[run_starts]])
        starts.append(run_starts + offset)
    starts = np.concatenate(starts).astype(np.int32)
    lengths = np.diff(starts, append=np.int32(suffix_count))
    runs = Runs(splitmix64(np.concatenate(buckets)), starts, lengths)
    return [
        *runs.pick(starts < start_limits[_find_text_indices(bounds, starts)]),
        data,
        bounds,
    ]


def _emit_candidate_runs(
    min_length: int,
    skew_threshold: float,
    num_shards: int,
    chunk: Chunk,
    lookup_results: np.ndarray,
) -> pa.Table:
    """Emit the runs whose bucket contains more than one run.

    Duplicates found within the chunk are emitted as spans, without their text.
    """
    all_runs = Runs(*(chunk.arrays[name] for name in Runs._fields))
    bucket_sizes = expand_lookup_results(all_runs.buckets, lookup_results[:, 0])
    candidates = np.flatnonzero(bucket_sizes > 1)
    by_bucket = candidates[np.argsort(all_runs.buckets[candidates])]
    tables, duplicate_spans = [], []
    for indices in map(
        np.sort, np.array_split(by_bucket, 1 + len(candidates) // _SHUFFLE_BATCH_SIZE)
    ):
        starts = all_runs.starts[indices]
        byte_counts = all_runs.lengths[indices] + min_length - 1
        runs = np.empty(len(indices), _RUN_DTYPE)
        runs["span"] = _to_document_spans(chunk, starts, byte_counts)
        runs["bucket"], runs["crowded"] = (
            all_runs.buckets[indices],
            bucket_sizes[indices] > skew_threshold,
        )
        texts = gather_byte_slices(chunk.arrays["data"], starts, byte_counts)
        runs, texts, batch_duplicates = _deduplicate_runs(runs, texts)
        tables.append(_pack_runs(runs, texts, num_shards))
        duplicate_spans.append(batch_duplicates)
    spans = _union_spans(np.concatenate(duplicate_spans))
    arbitrary_shard, _ = partition_keys(
        splitmix64(np.array([chunk.number], np.uint64)), num_shards
    )
    known_duplicates = pa.table({"shard": arbitrary_shard, "spans": [spans.tobytes()]})
    return pa.concat_tables([*tables, known_duplicates], promote_options="default")


def _find_duplicates_in_shard(
    min_length: int, num_doc_shards: int, batches: Iterator[pa.RecordBatch]
) -> pa.Table:
    """Deduplicate a shard's runs batch by batch, then suffix-sort its non-skewed buckets."""
    runs, texts, duplicate_spans = (
        np.empty(0, _RUN_DTYPE),
        pa.array([], pa.binary()),
        [],
    )
    for batch in batches:
        runs = np.concatenate((runs, unpack_binary_column(batch["runs"], _RUN_DTYPE)))
        data = np.concatenate(
            [
                unpack_binary_column(column, np.uint8)
                for column in (texts, batch["texts"])
            ]
        )
        bounds = lengths_to_offsets(runs["span"]["end"] - runs["span"]["start"])
        runs, texts, batch_duplicates = _deduplicate_runs(
            runs, to_binary_array(data, bounds)
        )
        duplicate_spans += [
            batch_duplicates,
            unpack_binary_column(batch["spans"], _SPAN_DTYPE).copy(),
        ]
    duplicate_spans += [
        _sort_block(runs.take(block), texts.take(block), min_length)
        for block in _split_into_sort_blocks(runs)
    ]
    skewed_indices = np.flatnonzero(runs["crowded"])
    skewed_spans = runs["span"][skewed_indices]
    segments = pa.table(
        {
            "key": _to_document_keys(skewed_spans),
            "start": skewed_spans["start"],
            "text": texts.take(skewed_indices),
        }
    )
    spans = _pack_spans(np.concatenate(duplicate_spans), num_doc_shards)
    return pa.concat_tables([segments, spans], promote_options="default")


def _deduplicate_runs(
    runs: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the earliest run per distinct text, the distinct texts, and the duplicates' spans."""
    encoded = texts.dictionary_encode()
    text_ids = encoded.indices.to_numpy()
    distinct_texts = encoded.dictionary
    candidates = np.arange(len(runs))
    for field in ("id", "digest", "start"):
        values = runs["span"][field][candidates].astype(np.int64)
        group_ids = text_ids[candidates]
        min_values = np.full(len(distinct_texts), np.iinfo(np.int64).max)
        np.minimum.at(min_values, group_ids, values)
        candidates = candidates[values == min_values[group_ids]]
    earliest_indices = np.empty(len(distinct_texts), np.int64)
    earliest_indices[text_ids[candidates]] = candidates
    duplicate_indices = np.delete(np.arange(len(runs)), candidates)
    return (
        runs.take(earliest_indices),
        distinct_texts,
        runs.take(duplicate_indices)["span"],
    )


def _split_into_sort_blocks(runs: np.ndarray) -> list[np.ndarray]:
    """Split run indices into blocks of whole buckets, skipping skewed and single-run buckets."""
    order = np.flatnonzero(~runs["crowded"])
    order = order[np.argsort(runs["bucket"][order])]
    is_bucket_start = mark_run_starts(runs["bucket"][order])
    order = order[~(is_bucket_start & np.roll(is_bucket_start, -1))]
    buckets = runs["bucket"][order]
    return np.split(order, np.searchsorted(buckets, buckets[::_SORT_BATCH_SIZE]))[1:]


def _sort_block(runs: np.ndarray, texts: pa.Array, min_length: int) -> np.ndarray:
    """Build the suffix array for a block of whole buckets and return its duplicate spans."""
    text, bounds = flatten_bytes(texts)
    lengths = np.diff(bounds) - min_length + 1
    sorter = SuffixSorter(text)
    order = sorter.sort(
        concat_ranges(bounds[:-1], lengths), np.repeat(runs["bucket"], lengths)
    )

    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = ~sorter.agree(order[:-1], order[1:], min_length)
    position_keys = (
        np.repeat(_span_sort_keys(runs["span"]) - bounds[:-1], np.diff(bounds))[order]
        + order
    )
    earliest_keys = np.minimum.reduceat(position_keys, np.flatnonzero(is_group_start))
    duplicate_starts = order[
        position_keys > earliest_keys[np.cumsum(is_group_start) - 1]
    ]

    starts, lengths = _merge_adjacent_ranges(
        duplicate_starts, np.ones_like(duplicate_starts)
    )
    run_indices = _find_text_indices(bounds, starts)
    spans = runs["span"][run_indices]
    spans["start"] += starts - bounds[run_indices]
    spans["end"] = spans["start"] + lengths + min_length - 1
    return spans


def _merge_spans(shard: pa.Table) -> pa.Table:
    spans = _union_spans(unpack_binary_column(shard["spans"], _SPAN_DTYPE))
    offsets = {name: spans[name].astype(np.int64) for name in ("start", "end")}
    return pa.table({"key": _to_document_keys(spans), **offsets})


def _union_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document."""
    sort_keys = _span_sort_keys(spans)
    order = np.argsort(sort_keys)
    starts = sort_keys[order]
    max_ends = np.maximum.accumulate(starts + (spans["end"] - spans["start"])[order])
    is_group_start = np.ones(len(spans), bool)
    is_group_start[1:] = starts[1:] > max_ends[:-1]
    merged = spans.take(order[is_group_start])
    merged["end"] = (
        merged["start"] + max_ends[np.roll(is_group_start, -1)] - starts[is_group_start]
    )
    return merged


def _merge_adjacent_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent ranges. The input ranges must be disjoint."""
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    is_group_start = starts != np.roll(ends, 1)
    return (
        starts[is_group_start],
        ends[np.roll(is_group_start, -1)] - starts[is_group_start],
    )


def _pack_runs(runs: np.ndarray, texts: pa.Array, num_shards: int) -> pa.Table:
    """Pack runs into one row per shard, partitioning by bucket, or by text hash if it is skewed."""
    shard_keys = runs["bucket"].copy()
    skewed_indices = np.flatnonzero(runs["crowded"])
    hashes = map(xxhash.xxh64_intdigest, texts.take(skewed_indices).to_pylist())
    shard_keys[skewed_indices] = np.fromiter(hashes, np.uint64)
    order = np.argsort(shard_keys)
    shard_ids, bounds = partition_keys(shard_keys[order], num_shards)
    data, text_bounds = flatten_bytes(texts.take(order))
    packed = to_binary_array(runs.take(order), bounds), to_binary_array(
        data, text_bounds[bounds]
    )
    return pa.table([shard_ids, *packed], ["shard", "runs", "texts"])


def _pack_spans(spans: np.ndarray, num_shards: int) -> pa.Table:
    """Pack spans into one row per document shard."""
    shard_keys = spans["digest"].astype(np.uint64)
    order = np.argsort(shard_keys)
    shard_ids, bounds = partition_keys(shard_keys[order], num_shards)
    return pa.table(
        {"shard": shard_ids, "spans": to_binary_array(spans.take(order), bounds)}
    )


def _to_document_spans(
    chunk: Chunk, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Convert chunk-relative byte ranges to document-relative spans."""
    bounds = chunk.arrays["bounds"]
    keys = chunk.rows.field("key")
    text_indices = _find_text_indices(bounds, starts)
    spans = np.empty(len(starts), _SPAN_DTYPE)
    for name in ("id", "digest"):
        spans[name] = keys.field(name).to_numpy()[text_indices]
    spans["start"] = (
        starts + (chunk.rows.field("start").to_numpy() - bounds[:-1])[text_indices]
    )
    spans["end"] = spans["start"] + lengths
    return spans


def _to_document_keys(spans: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays([spans["id"], spans["digest"]], ["id", "digest"])


def _find_text_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, positions, side="right") - 1


def _span_sort_keys(spans: np.ndarray) -> np.ndarray:
    """Return integer sort keys that order spans by document and offset."""
    is_doc_start = mark_run_starts(spans["id"]) | mark_run_starts(spans["digest"])
    ids = spans["id"][is_doc_start]
    digests = spans["digest"][is_doc_start]
    order = np.lexsort((digests, ids))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(
        mark_run_starts(ids[order]) | mark_run_starts(digests[order])
    )
    return ranks[np.cumsum(is_doc_start) - 1] << 32 | spans["start"]
