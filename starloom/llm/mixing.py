"""Mix sources to target weights, interleaved so any contiguous range approximates those weights.

1. Assign each source a target word count. Its documents are shuffled, concatenated, repeated if
   necessary, and split into fixed-size blocks.
2. Assign slot i of the schedule to the source whose cumulative weight interval contains the i-th
   point of the golden-ratio sequence, a low-discrepancy sequence.
3. Join each source's k-th slot to its k-th block.

Points are rounded to a lattice with one point per block, so every block is scheduled exactly once
and every source meets its target word count exactly. Results are independent of input partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets, get_parent_indices
from starloom.llm.documents import document_key, select_keyed_texts
from starloom.llm.scratch import write_scratch_table
from starloom.llm.words import split_batches, tokenize_whitespace, word_count
from starloom.operators.joins import join_many_to_many, lookup_join
from starloom.operators.numbering import number_in_order
from starloom.operators.skew import estimate_num_partitions

BLOCK_WORDS = 1024
RANGES_PER_TASK = 16
# Chunk size for numbering a row's duplicates. Affects how work is distributed, never the result.
COPIES_AT_ONCE = 10_000

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_SEGMENT_COLUMNS = [
    "doc_id",
    "source",
    "slot",
    "position",
    "epoch",
    "first_word",
    "n_words",
]


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources.

    `pieces` has one row per scheduled segment: `n_words` words of a document, starting at
    `first_word`, placed at `position` within `slot`. `epoch` is the zero-based pass over the source.
    """

    docs: DataFrame
    placed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, words `taken` and `source`."""
        join_keys = ["origin", "offset", "size"]
        words_taken = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        # Exclude empty documents from the join: they share offsets and can be numerous.
        non_empty_docs = self.placed.where("size > 0").join(
            words_taken, join_keys, "left"
        )
        rows = non_empty_docs.unionByName(
            self.placed.where("size = 0"), allowMissingColumns=True
        )
        return rows.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0L) AS taken",
            "origin.source",
        )

    def texts(self) -> DataFrame:
        """Return the segments with their `text`. Sort by `slot` and `position` for the mix order."""
        segments_agg = F.collect_list(F.struct(*_SEGMENT_COLUMNS)).alias("pieces")
        doc_segments = write_scratch_table(
            self.pieces.groupBy("key", "origin", "offset").agg(segments_agg)
        )
        distinct_texts = select_keyed_texts(self.docs).dropDuplicates(["key"])
        joined = lookup_join(
            doc_segments.select("key", "pieces"), distinct_texts, ["key"], "inner"
        )
        schema = f"{self.pieces.select(*_SEGMENT_COLUMNS).schema.toNullable().toDDL()}, text string"
        return joined.select("pieces", "text").mapInArrow(_slice_texts, schema)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `volume` times the word count of `docs`, using the `weight` of each `source`.

    Each source is capped at `max_epochs` times its word count, and the excess is redistributed to
    the others by weight. Null is treated as a regular source. Sources without a positive weight
    contribute nothing, nor do texts that are null or have no words. Duplicate rows count as
    separate documents and are shuffled independently.
    """
    source_key = F.struct("source").alias("origin")
    doc_sizes = docs.select(
        document_key(), "doc_id", source_key, word_count("text").alias("size")
    )
    copy_counts = write_scratch_table(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("copies"))
    )
    num_partitions = estimate_num_partitions(docs)
    num_ranges = RANGES_PER_TASK * num_partitions
    positive_weights = (
        weights.where("weight > 0")
        .groupBy(source_key)
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = copy_counts.groupBy("origin").agg(
        F.expr("sum(size * copies) AS source_size")
    )
    weighted_sources = write_scratch_table(
        source_sizes.join(positive_weights, "origin", "left").fillna(0, "weight")
    )
    sources = _with_targets(weighted_sources, volume, max_epochs).selectExpr(
        "origin", "source_size", "target", "bigint(round(target)) AS quota"
    )

    rows = _explode_copies(copy_counts, num_partitions)
    sort_hash = F.xxhash64("key", "copy", F.lit(seed))
    shuffled = _with_prefix_sum(
        rows,
        "origin",
        _hash_range_id(sort_hash, num_ranges),
        [sort_hash, "key", "copy"],
        F.col("size"),
        "offset",
    )
    doc_offsets = write_scratch_table(
        lookup_join(shuffled.drop("copy"), sources, ["origin"])
    )
    slots = _build_schedule(sources, block_words, num_ranges)
    return MixPlan(
        docs,
        doc_offsets,
        _split_into_blocks(doc_offsets, block_words).join(slots, ["origin", "block"]),
    )


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = write_scratch_table(docs.select("source").distinct())
    numbered = number_in_order(sources, [F.asc_nulls_last("source")], "number").rows
    weight_idx = (F.col("number") - 1) % len(cycle)
    return numbered.select("source", F.lit(list(cycle))[weight_idx].alias("weight"))


def find_golden_ratio_stride(num_points: int) -> int:
    """Return a low-discrepancy stride coprime to `num_points` and near its golden section.

    Smaller terms in the continued fraction of stride / num_points give a lower discrepancy.
    """

    def discrepancy_score(stride: int) -> float:
        larger, smaller, term_sum = num_points, stride, 0
        while smaller:
            term_sum += larger // smaller
            larger, smaller = smaller, larger % smaller
        return term_sum if larger == 1 else math.inf

    ideal = round(num_points * _INVERSE_GOLDEN_RATIO)
    candidates = range(max(ideal - 256, 1), ideal + 257)
    return min(
        candidates, key=lambda stride: (discrepancy_score(stride), abs(stride - ideal))
    )


def _explode_copies(copy_counts: DataFrame, num_partitions: int) -> DataFrame:
    """Replicate each row `copies` times, adding a zero-based `copy` index."""
    is_skewed = F.col("copies") > COPIES_AT_ONCE
    chunk_starts = f"sequence(0L, copies - 1, {COPIES_AT_ONCE})"
    regular_rows = copy_counts.where(~is_skewed).selectExpr("*", "0L AS first")
    skewed_rows = copy_counts.where(is_skewed).selectExpr(
        "*", f"explode({chunk_starts}) AS first"
    )
    return regular_rows.union(
        skewed_rows.repartition(num_partitions, "key", "first")
    ).selectExpr(
        *copy_counts.drop("copies").columns,
        f"explode(sequence(first, least(first + {COPIES_AT_ONCE}, copies) - 1)) AS copy",
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add a `target` word count to each source by water-filling.

    The words per unit weight increase until the uncapped sources fill the remaining volume.
    """
    max_words = F.col("source_size") * float(max_epochs)
    weight = F.col("weight").cast("double")
    level = 0.0
    while True:
        is_capped = max_words <= weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (volume * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(max_words, weight * level))
        level = next_level


def _build_schedule(sources: DataFrame, block_words: int, num_ranges: int) -> DataFrame:
    """Assign each `slot` a source (`origin`) and a rank within that source (`block`)."""
    block_counts = sources.where("quota > 0").selectExpr(
        "origin",
        f"(quota + {block_words - 1}) div {block_words} AS blocks",
        "true AS scheduled",
    )
    num_sources, num_points = block_counts.selectExpr(
        "count(*)", "nvl(sum(blocks), 0)"
    ).first()
    sort_hash = F.xxhash64("origin")
    source_intervals = _with_prefix_sum(
        block_counts,
        "scheduled",
        _hash_range_id(sort_hash, num_ranges),
        [sort_hash, "origin"],
        F.col("blocks"),
        "low",
    )
    # Range-join points to source intervals by binning, with at least as many bins as sources.
    bin_width = max(num_points // max(num_sources, num_ranges), 1)
    source_bins = source_intervals.selectExpr(
        "*",
        f"explode(sequence(low div {bin_width}, (low + blocks - 1) div {bin_width})) AS cell",
    )
    modulus = max(num_points, 1)
    slots = sources.sparkSession.range(
        0, num_points, 1, num_ranges // RANGES_PER_TASK
    ).selectExpr(
        "id AS slot",
        f"bigint(CAST(id AS decimal(19)) * {find_golden_ratio_stride(modulus)} % {modulus}) AS point",
        f"point div {bin_width} AS cell",
    )
    joined = join_many_to_many(slots, write_scratch_table(source_bins), ["cell"])
    assigned_slots = joined.where("point >= low AND point < low + blocks").select(
        "slot", "origin"
    )
    range_id = F.expr(f"slot div {1 + num_points // num_ranges}")
    return _with_prefix_sum(
        assigned_slots, "origin", range_id, ["slot"], F.lit(1), "block"
    )


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Split each document into one segment per `block` it overlaps in its source's word stream."""
    doc_epochs = doc_offsets.where("size > 0 AND offset < quota").selectExpr(
        "*", "explode(sequence(0L, (quota - 1 - offset) div source_size)) AS epoch"
    )
    spans = doc_epochs.selectExpr(
        "*",
        "epoch * source_size + offset AS start",
        "least(start + size, quota) AS end",
    )
    blocks = spans.selectExpr(
        "*",
        f"explode(sequence(start div {block_words}, (end - 1) div {block_words})) AS block",
    )
    return blocks.selectExpr(
        *(
            "key",
            "doc_id",
            "origin",
            "origin.source",
            "offset",
            "size",
            "epoch",
            "block",
        ),
        f"greatest(start - block * {block_words}, 0) AS position",
        f"greatest(block * {block_words} - start, 0) AS first_word",
        f"least(end - start - first_word, {block_words} - position) AS n_words",
    )


def _hash_range_id(draw: Column, num_ranges: int) -> Column:
    """Map the hash `draw` to one of at least `num_ranges` ranges, preserving order."""
    return F.shiftright(draw, 64 - num_ranges.bit_length())


def _with_prefix_sum(
    rows: DataFrame,
    group_col: str,
    range_id: Column,
    order: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add an exclusive prefix sum of `value` per group, without sending a whole group to one task.

    `range_id` must be non-decreasing in `order`. Rows are summed within each range, and range
    totals within each group.
    """
    rows_with_range = rows.withColumn("section", range_id)
    range_totals = rows_with_range.groupBy(group_col, "section").agg(
        F.sum(value).alias("total")
    )
    cumulative_total = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("section")
    )
    range_offsets = range_totals.select(
        group_col, "section", (cumulative_total - F.col("total")).alias("before")
    )
    range_window = Window.partitionBy(group_col, "section").orderBy(*order)
    running_sum = F.sum(value).over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = rows_with_range.join(range_offsets, [group_col, "section"])
    return joined.select(
        *rows.columns, (F.col("before") + running_sum - value).alias(name)
    )


def _slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = tokenize_whitespace(batch["text"])
        segments = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        text_idx = get_parent_indices(batch["pieces"].value_lengths().to_numpy())
        first_word_idx = (
            lengths_to_offsets(words.counts())[text_idx]
            + segments["first_word"].to_numpy()
        )
        last_word_idx = first_word_idx + segments["n_words"].to_numpy() - 1
        spans = np.column_stack(
            (words.starts[first_word_idx], words.ends[last_word_idx])
        ).tolist()
        texts = [words.data[start:end].tobytes() for start, end in spans]
        yield segments.append_column(
            "text", pa.array(texts, pa.binary()).view(pa.string())
        )
