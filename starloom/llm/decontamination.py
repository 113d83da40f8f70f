"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

1. Join documents and benchmark items on their *seeds*, the n-grams of `min_match` words. The item
   words in shared seeds are an upper bound on tile coverage, so pairs that cannot reach the
   threshold are pruned.
2. For each candidate pair, repeatedly mark the longest common run of unmarked words as a tile.
   Tiles may occur in any order, which catches items whose sentences were reordered.
3. Flag a document as contaminated if its tiles cover enough of an item, or if one tile is too long
   to be coincidental. The latter catches excerpts from much longer items.

Word comparison ignores case and punctuation. Tiles consist of shared seeds, so the corpus is read
once and its text is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import get_parent_indices, concat_ranges, rolling_hashes
from starloom.llm.documents import KEY_TYPE, with_findings
from starloom.llm.grams import screen_documents
from starloom.llm.scratch import write_scratch_table
from starloom.llm.words import split_batches, tokenize_normalized
from starloom.operators.joins import join_many_to_many, lookup_join

MIN_MATCH = 4
MIN_COVERAGE = 0.5
LONG_MATCH = 50
# A seed in more items than this is a common phrase, such as a boilerplate question prefix.
COMMON_PHRASE_THRESHOLD = 16

_TILE_ARROW_TYPE = pa.struct(
    {"item_word": pa.int64(), "document_word": pa.int64(), "length": pa.int64()}
)
_TILES_TYPE = "array<struct<item_word: bigint, document_word: bigint, length: bigint>>"


class Tile(NamedTuple):
    item_word: int
    document_word: int
    length: int


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    long_match: int = LONG_MATCH,
) -> DataFrame:
    """Return each row's `doc_id` and `leaks`, sorted by descending coverage.

    A leak has `item_id`, `coverage` and `tiles`. An item counts as leaked if tiles cover at least
    `min_coverage` of its words, or one tile has at least `long_match` words.

    `benchmark` has `item_id` and `text`. Items are deduplicated by text, keeping the lowest ID, and
    coverage ties are broken by ascending ID. Null texts and items with fewer than `min_match` words
    never match.
    """
    screened, leaks = _find_leaks(docs, benchmark, min_match, min_coverage, long_match)
    joined = lookup_join(screened.select("key", "doc_id"), leaks, ["key"])
    return joined.select("doc_id", F.coalesce("leaks", F.array()).alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    long_match: int = LONG_MATCH,
) -> DataFrame:
    """Return the rows for which `find_contamination` reports no leaks."""
    _, leaks = _find_leaks(docs, benchmark, min_match, min_coverage, long_match)
    joined = with_findings(
        docs, write_scratch_table(leaks.selectExpr("key", "true AS leaks"))
    )
    return joined.where("leaks IS NULL").select("document.*")


def greedy_string_tiling(
    item: np.ndarray, document: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile two sequences of word hashes, longest match first, then by item and document position.

    The search length starts at the item length and halves whenever no match is that long.
    """
    # Marked words are overwritten with a sentinel that cannot occur in the other sequence.
    item = item | np.uint64(2)
    document = document | np.uint64(2)
    tiles, search_length = [], len(item)
    while search_length >= min_match and np.count_nonzero(item) >= min_match:
        matches = _find_maximal_matches(item, document, search_length)
        if not matches:
            search_length = (
                max(search_length // 2, min_match) if search_length > min_match else 0
            )
        max_length = max((match.length for match in matches), default=0)
        for match in sorted(match for match in matches if match.length == max_length):
            item_span = item[match.item_word : match.item_word + max_length]
            doc_span = document[match.document_word : match.document_word + max_length]
            if np.array_equal(item_span, doc_span):
                item_span[:], doc_span[:] = 0, 1
                tiles.append(match)
    return tiles


def _find_maximal_matches(
    item: np.ndarray, document: np.ndarray, search_length: int
) -> list[Tile]:
    """Find common runs of at least `search_length` words using Karp-Rabin rolling hashes."""
    item_hashes = rolling_hashes(item, search_length)
    doc_hashes = rolling_hashes(document, search_length)
    positions_by_hash = defaultdict(list)
    for position, hash_value in enumerate(item_hashes.tolist()):
        positions_by_hash[hash_value].append(position)
    matches = []
    for doc_pos in np.flatnonzero(np.isin(doc_hashes, item_hashes)).tolist():
        for item_pos in positions_by_hash[int(doc_hashes[doc_pos])]:
            if item_pos and doc_pos and item[item_pos - 1] == document[doc_pos - 1]:
                continue
            max_length = min(len(item) - item_pos, len(document) - doc_pos)
            is_equal = (
                item[item_pos : item_pos + max_length]
                == document[doc_pos : doc_pos + max_length]
            )
            length = max_length if is_equal.all() else int(is_equal.argmin())
            if length >= search_length:
                matches.append(Tile(item_pos, doc_pos, length))
    return matches


def _find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int,
    min_coverage: float,
    long_match: int,
) -> tuple[DataFrame, DataFrame]:
    """Return scratch tables of the screened documents and of the `leaks` per contaminated `key`."""
    if not 1 <= min_match <= long_match:
        raise ValueError("The shortest match must have from 1 to long_match words.")
    texts = benchmark.select(F.col("item_id").cast("bigint"), "text").dropna(
        subset="text"
    )
    deduplicated = texts.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = write_scratch_table(deduplicated.withColumn("item", F.xxhash64("text")))
    schema = "item bigint, size bigint, position bigint, gram bigint"
    item_seeds = write_scratch_table(
        items.mapInArrow(partial(_extract_seeds, min_match), schema)
    )
    seed_index = write_scratch_table(
        _build_seed_index(item_seeds, min_match, min_coverage)
    )

    # Common phrases are excluded from the join, but screening keeps them because tiling needs them.
    screened = screen_documents(docs, item_seeds, min_match)
    doc_seeds = screened.selectExpr("key", "explode(array_distinct(hits.gram)) AS gram")
    covered_count = F.size(F.array_distinct(F.flatten(F.collect_set("words")))).alias(
        "covered"
    )
    pairs = join_many_to_many(doc_seeds, seed_index, ["gram"]).groupBy(
        "key", "item", "size", "granted"
    )
    may_meet_coverage = F.expr("(covered + granted) / size") >= min_coverage
    by_coverage = (
        pairs.agg(covered_count).where(may_meet_coverage).select("key", "item")
    )
    by_length = _find_long_match_candidates(
        screened, item_seeds, long_match - min_match
    )
    candidate_pairs = lookup_join(
        by_coverage.union(by_length).distinct(), items, ["item"], "inner"
    )
    item_list = F.collect_list(F.struct("item_id", "text")).alias("items")
    candidates = write_scratch_table(candidate_pairs.groupBy("key").agg(item_list))

    docs_with_hits = screened.select("key", "hits").where("size(hits) > 0")
    tiled = lookup_join(docs_with_hits, candidates, ["key"], "inner").mapInArrow(
        partial(_tile_candidates, min_match),
        f"key {KEY_TYPE}, item_id bigint, coverage double, tiles {_TILES_TYPE}",
    )
    ranked_leak = F.expr(
        "struct(-coverage AS rank, struct(item_id, coverage, tiles) AS leak)"
    )
    sorted_leaks = F.array_sort(F.collect_set(ranked_leak))["leak"].alias("leaks")
    is_leak = (F.col("coverage") >= min_coverage) | (
        F.array_max("tiles.length") >= long_match
    )
    return screened, write_scratch_table(
        tiled.where(is_leak).groupBy("key").agg(sorted_leaks)
    )


def _find_long_match_candidates(
    screened: DataFrame, item_seeds: DataFrame, gap: int
) -> DataFrame:
    """Return (`key`, `item`) pairs that share two seeds `gap` words apart, as a long tile requires.

    Only contiguous runs of hits are joined, so common phrases alone produce no pairs.
    """

    def hash_endpoints(hit: Column, index: Column) -> Column:
        last_hit = F.get("hits", index + gap)
        return F.when(
            last_hit.position == hit.position + gap, F.xxhash64(hit.gram, last_hit.gram)
        )

    endpoint_hash = F.explode(
        F.array_distinct(F.array_compact(F.transform("hits", hash_endpoints)))
    )
    doc_endpoints = screened.where(F.size("hits") > gap).select(
        "key", endpoint_hash.alias("ends")
    )
    last_gram = F.lead("gram", gap).over(Window.partitionBy("item").orderBy("position"))
    passages = item_seeds.withColumn("last", last_gram).dropna()
    item_endpoints = write_scratch_table(
        passages.select("item", F.xxhash64("gram", "last").alias("ends")).distinct()
    )
    return join_many_to_many(doc_endpoints, item_endpoints, ["ends"]).select(
        "key", "item"
    )


def _build_seed_index(
    item_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each item's distinct seeds (`gram`) and the positions of the `words` they cover.

    Common phrases would cause a join explosion between documents and items. Unless they can meet
    the threshold alone, they are dropped and their word count is credited to every pair for that
    item through the `granted` column.
    """
    word_positions = F.sequence("position", F.col("position") + min_match - 1)
    words = F.array_distinct(F.flatten(F.collect_list(word_positions))).alias("words")
    seeds = write_scratch_table(item_seeds.groupBy("item", "size", "gram").agg(words))
    common_seeds = (
        seeds.groupBy("gram").count().where(F.col("count") > COMMON_PHRASE_THRESHOLD)
    )
    is_common = F.col("count").isNotNull()
    common_words = F.collect_list(F.when(is_common, F.col("words"))).over(
        Window.partitionBy("item")
    )
    num_common_words = F.size(F.array_distinct(F.flatten(common_words)))
    annotated = lookup_join(seeds, common_seeds, ["gram"]).withColumn(
        "granted",
        F.when(
            num_common_words / F.col("size") < min_coverage, num_common_words
        ).otherwise(0),
    )
    return annotated.where(~is_common | (F.col("granted") == 0)).drop("count")


def _extract_seeds(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = tokenize_normalized(batch["text"])
        ngrams, counts = words.grams(min_match)
        yield pa.record_batch(
            {
                "item": batch["item"].take(get_parent_indices(counts)),
                "size": np.repeat(words.counts(), counts),
                "position": concat_ranges(0, counts),
                "gram": ngrams.view(np.int64),
            }
        )


def _tile_candidates(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = batch["items"].flatten()
        row_indices = get_parent_indices(batch["items"].value_lengths().to_numpy())
        item_words = tokenize_normalized(items.field("text"))
        pairs = zip(item_words.hashes_by_text(), row_indices, strict=True)
        tilings = [
            _tile_seeds(item, batch["hits"][row].values, min_match)
            for item, row in pairs
        ]
        covered_counts = np.array(
            [sum(tile.length for tile in tiles) for tiles in tilings]
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "item_id": items.field("item_id"),
                "coverage": covered_counts / item_words.counts(),
                "tiles": pa.array(tilings, pa.list_(_TILE_ARROW_TYPE)),
            }
        )


def _tile_seeds(item: np.ndarray, hits: pa.StructArray, min_match: int) -> list[Tile]:
    """Reconstruct document spans from the seeds shared with the item, then tile those spans."""
    seeds, offsets = np.unique(
        rolling_hashes(item, min_match).view(np.int64), return_index=True
    )
    positions, ngrams = (column.to_numpy() for column in hits.flatten())
    is_shared = np.isin(ngrams, seeds)
    word_offsets = np.arange(min_match)
    item_starts = offsets[np.searchsorted(seeds, ngrams[is_shared])]
    doc_words = np.zeros(positions[-1] + min_match + 1, np.uint64)
    doc_words[positions[is_shared, None] + word_offsets] = item[
        item_starts[:, None] + word_offsets
    ]
    # Keep one zero as a separator after each span so that tiles cannot cross span boundaries.
    doc_positions = np.flatnonzero(doc_words | np.roll(doc_words, 1))
    tiles = greedy_string_tiling(item, doc_words[doc_positions], min_match)
    return [
        tile._replace(document_word=doc_positions[tile.document_word]) for tile in tiles
    ]
