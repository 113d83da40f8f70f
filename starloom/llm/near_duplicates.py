"""Cluster near-duplicates by SimHash, using the anchor points algorithm (Afrati et al., 2014).

The anchors are the codewords of a covering code: every bit string is within the covering radius of
one, called its home anchor. Each fingerprint probes every anchor within that radius plus the
distance threshold, which includes the home anchors of all its near-duplicates.

A code over all 64 bits would need thousands of probes per fingerprint, or have so few anchors that
most pairs are compared. Instead, each half is covered separately by the perfect Hamming code of
length 31, which finds pairs whose distance in that half is less than half the threshold.

This leaves ties: pairs whose distance is exactly half the threshold in each half. Increasing the
probe radius by one bit would take ten times as many probes. However, a tied pair always matches on
some block of the upper half, so the search is restricted to fingerprints sharing that block, using
the anchors of the two lower quarters (the code of length 15). A threshold of 4 takes about 32
probes per fingerprint, with no false negatives.
"""

from functools import partial, reduce
from itertools import combinations, pairwise, repeat
from operator import xor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)
from starloom.llm.components import connected_components
from starloom.llm.documents import document_key, with_findings
from starloom.llm.hamming import compare_in_buckets, compute_simhash
from starloom.llm.scratch import write_scratch_table
from starloom.llm.words import tokenize_whitespace, make_text_udf
from starloom.operators.joins import lookup_join
from starloom.operators.skew import estimate_num_partitions
from starloom.runtime import create_local_dataframe

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

CODE_BITS = 31
QUARTER_CODE_BITS = 15
CHECK_BITS = 5
COVERING_RADIUS = 1
# Limits the broadcast table of anchor offsets to about 73,000 rows.
LARGEST_DISTANCE = 7


class _SearchSpec(NamedTuple):
    """A search for pairs that differ in at most `share` of the `length` bits starting at `shift`.

    Two fingerprints use the same anchor set if they match under the bitmask `equal` and have the
    same parity under each bitmask in `even`.
    """

    shift: int
    length: int
    share: int
    equal: int = 0
    even: tuple[int, ...] = ()


def shingle_simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    `shingle_words` is a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `max_distance` are connected, so all texts with no words
    form one group. `component_id` is the minimum ID in the connected component, or null if all of
    its IDs are null.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one copy of the row with the lowest ID (nulls last) in each near-duplicate group."""
    grouped = _with_representatives(docs, shingle_words, max_distance)
    key_stats = grouped.groupBy("key").agg(
        F.bool_or(F.col("key") == F.col("leader.key")).alias("leads"),
        F.count("*").alias("rows"),
    )
    duplicate_keys = write_scratch_table(
        key_stats.where("NOT leads OR rows > 1").drop("rows")
    )
    flagged_docs = with_findings(docs, duplicate_keys)
    deduplicated = flagged_docs.where("leads IS NULL")
    if not duplicate_keys.where("leads").isEmpty():
        first_doc = F.min_by("document", F.to_json("document")).alias("document")
        deduplicated = deduplicated.unionByName(
            flagged_docs.where("leads").groupBy("key", "leads").agg(first_doc)
        )
    return deduplicated.select("document.*")


def find_anchor_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return all edges between distinct `fingerprint` values as rows of `node` and `neighbours`."""
    if not 0 <= max_distance <= LARGEST_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {LARGEST_DISTANCE} bits.")
    projections = [_place(search) for search in _plan_searches(max_distance)]
    projected = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*projections)).alias("search", "place")
    )
    # A word's syndrome is the position of the single bit where it differs from its home anchor.
    anchored = projected.withColumn(
        "syndrome", _syndrome(F.col("place.word"))
    ).selectExpr(
        "*",
        "shiftleft(bigint(search), 32) ^ place.anchor_set ^ place.word AS point",
        "point ^ shiftright(shiftleft(1L, syndrome), 1) AS home",
    )
    offsets = create_local_dataframe(
        fingerprints.sparkSession,
        compute_anchor_offsets(max_distance),
        "search int, syndrome int, flips bigint",
    )
    candidate_probes = anchored.join(F.broadcast(offsets), ["search", "syndrome"])
    # Near-duplicates probe each other's home anchors, so comparing at the higher one is enough.
    probe_side = candidate_probes.where("point ^ flips >= home").selectExpr(
        "point ^ flips AS bucket", "fingerprint"
    )
    build_side = anchored.selectExpr("home AS bucket", "fingerprint")
    matches = compare_in_buckets(build_side, probe_side, max_distance)
    return matches.selectExpr("fingerprint AS node", "near.fingerprint AS neighbours")


def compute_anchor_offsets(max_distance: int) -> list[tuple[int, int, int]]:
    """Return (search index, syndrome, XOR mask) tuples mapping a word to each anchor it probes."""
    return [
        (
            index,
            reduce(xor, bit_positions, 0),
            sum(1 << pos - 1 for pos in bit_positions),
        )
        for index, search in enumerate(_plan_searches(max_distance))
        for num_flips in range(COVERING_RADIUS + search.share + 1)
        for bit_positions in combinations(range(1, search.length + 1), num_flips)
    ]


def _plan_searches(max_distance: int) -> list[_SearchSpec]:
    """Return searches that together find every pair within Hamming distance `max_distance`."""
    searches = [
        _SearchSpec(shift, CODE_BITS, (max_distance - 1) // 2) for shift in (0, 32)
    ]
    if max_distance % 2 == 0:
        searches += _plan_tie_searches(max_distance // 2)
    return [search for search in searches if search.share >= 0]


def _plan_tie_searches(half_distance: int) -> list[_SearchSpec]:
    """Plan searches for pairs differing only in exactly `half_distance` bits of each 31-bit word.

    By the pigeonhole principle, such a pair matches on one of `half_distance + 1` blocks of the
    upper word. In the lower word, the differing bits are split between the two quarters and cannot
    exceed the distance budget in both.
    """
    lower_mask = 2**CODE_BITS - 1
    upper_mask = (2**CODE_BITS - 1) << 32
    boundaries = [
        32 + CODE_BITS * block // (half_distance + 1)
        for block in range(half_distance + 2)
    ]
    block_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
    parity_masks = (
        (lower_mask | upper_mask,) if half_distance % 2 else (lower_mask, upper_mask)
    )
    return [
        _SearchSpec(
            shift,
            QUARTER_CODE_BITS,
            budget,
            block_mask | ~(lower_mask | upper_mask),
            parity_masks,
        )
        for block_mask in block_masks
        for shift, budget in (
            (0, half_distance // 2),
            (QUARTER_CODE_BITS, (half_distance - 1) // 2),
        )
    ]


def _place(search: _SearchSpec) -> Column:
    """Return a fingerprint's `word` and `anchor_set` for a search.

    Hash collisions between anchor sets only cause extra comparisons.
    """
    fingerprint = F.col("fingerprint")
    word = F.shiftrightunsigned(fingerprint, search.shift).bitwiseAND(
        2**search.length - 1
    )
    parities = [F.bit_count(fingerprint.bitwiseAND(mask)) % 2 for mask in search.even]
    anchor_set = F.hash(fingerprint.bitwiseAND(search.equal), *parities)
    return F.struct(word.alias("word"), anchor_set.alias("anchor_set"))


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the one-based positions of a word's set bits."""
    bit_positions = range(1, CODE_BITS + 1)
    masks = [
        sum(1 << n - 1 for n in bit_positions if n >> check_bit & 1)
        for check_bit in range(CHECK_BITS)
    ]
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * 2**n for n, mask in enumerate(masks)
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `doc_id`, `fingerprint` and `leader`.

    `leader` is a struct with the `key` and `doc_id` of the group's representative.
    """
    fingerprint = shingle_simhash("text", shingle_words).alias("fingerprint")
    fingerprinted = write_scratch_table(
        docs.select(document_key(), "doc_id", fingerprint)
    )
    doc_ref = F.struct("key", "doc_id")
    fingerprint_groups = write_scratch_table(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(doc_ref).alias("leader"), F.count("*").alias("rows")
        )
    )
    nodes = fingerprint_groups.select("fingerprint").repartition(
        estimate_num_partitions(docs), "fingerprint"
    )
    components = connected_components(find_anchor_edges(nodes, max_distance))
    joined = fingerprint_groups.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = write_scratch_table(
        joined.where("rows > 1 OR root IS NOT NULL").selectExpr(
            "fingerprint", "leader", "nvl(root, fingerprint) AS root"
        )
    )
    representatives = write_scratch_table(
        duplicates.groupBy("root").agg(F.min("leader").alias("leader"))
    )
    assignments = write_scratch_table(
        lookup_join(duplicates.drop("leader"), representatives, ["root"]).drop("root")
    )
    return lookup_join(fingerprinted, assignments, ["fingerprint"]).withColumn(
        "leader", F.coalesce("leader", doc_ref)
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = tokenize_whitespace(pc.ascii_lower(texts))
    spaced_bytes = np.where(words.in_word, words.data, np.uint8(32))
    normalized_bytes = spaced_bytes[words.in_word | np.roll(words.in_word, 1)]
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    word_counts = words.counts()
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_word_idx = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    text_idx = get_parent_indices(shingle_counts)
    spans = np.column_stack(
        (offsets[first_word_idx], offsets[first_word_idx + widths[text_idx]] - 1)
    )
    hashes = np.zeros(len(spans), np.uint64)
    # Shingles `shingle_words` apart do not overlap, so Arrow can split the buffer into alternating
    # shingles and gaps in one call, which is faster than slicing each shingle in Python.
    for phase in range(min(shingle_words, len(spans))):
        slices = to_binary_array(normalized_bytes, spans[phase::shingle_words].ravel())
        shingles = slices.to_numpy(zero_copy_only=False)[::2]
        digests = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
        hashes[phase::shingle_words] = np.fromiter(digests, np.uint64, len(shingles))
    return pa.array(compute_simhash(hashes, text_idx, len(texts)))
