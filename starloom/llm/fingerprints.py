"""Weighted SimHash fingerprints and near-duplicate search (Manku, Jain and Das Sarma, 2007).

A fingerprint depends only on its text, so it can be stored and compared across corpora.

The search splits the 64 bits into blocks. Fingerprints within `radius` bits differ in at most that
many blocks, so all remaining blocks match. There is one table for each combination of matching
blocks, keyed by the bits that its permutation moves to the front.
"""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import get_parent_indices, hash_pairs
from starloom.llm.hamming import BITS, compare_in_buckets, distance, compute_simhash
from starloom.llm.scratch import write_scratch_table
from starloom.llm.words import tokenize_whitespace, make_text_udf
from starloom.operators.joins import lookup_join
from starloom.operators.skew import estimate_num_partitions

RADIUS = 3
BLOCKS = 6
FULL_WEIGHT_BYTES = 12


def weighted_simhash(text: Column | str) -> Column:
    """Compute a 64-bit weighted SimHash over the text's lowercased word unigrams and bigrams.

    A term's weight is `1 + ln(count)` times its length capped at `FULL_WEIGHT_BYTES`, since short
    terms are the most common in any language. Null texts and texts without words hash to 0.
    """
    return make_text_udf(_compute_fingerprints, "bigint")(text)


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def find_near_pairs(
    df: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS
) -> DataFrame:
    """Find the unique pairs of distinct `fingerprint` values within Hamming distance `radius`.

    Returns `fingerprint`, `other` (the larger value) and their `distance`. Duplicate fingerprints
    do not produce additional pairs.
    """
    neighbours = _find_neighbours(_count_by_fingerprint(df), radius, blocks)
    pairs = neighbours.select(
        "fingerprint", F.explode("near.fingerprint").alias("other")
    )
    hamming_distance = distance(F.col("fingerprint"), F.col("other"))
    return pairs.where("fingerprint < other").withColumn("distance", hamming_distance)


def count_neighbours(
    df: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS
) -> DataFrame:
    """Set `n_near` to the number of other rows whose `fingerprint` is within `radius` bits.

    Null fingerprints get 0. `df` is read twice, so it should be materialized.
    """
    counts = _count_by_fingerprint(df)
    near_matches = _find_neighbours(counts, radius, blocks).selectExpr(
        "fingerprint",
        "aggregate(near.copies, 0L, (total, copies) -> total + copies) AS others",
    )
    exact_matches = counts.where("copies > 1").selectExpr(
        "fingerprint", "copies - 1 AS others"
    )
    totals = (
        near_matches.unionByName(exact_matches)
        .groupBy("fingerprint")
        .agg(F.sum("others").alias("others"))
    )
    rows = df.drop("n_near").select("fingerprint", F.struct("*").alias("row"))
    joined = lookup_join(rows, write_scratch_table(totals), ["fingerprint"])
    return joined.selectExpr("row.*", "nvl(others, 0L) AS n_near")


def build_table_masks(radius: int, blocks: int) -> list[int]:
    """Return a signed 64-bit mask of the key bits for each table."""
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            "There must be more blocks than differing bits, and at most 64."
        )
    boundaries = [BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
    table_masks = [sum(subset) for subset in combinations(block_masks, blocks - radius)]
    return np.array(table_masks, np.uint64).view(np.int64).tolist()


def _count_by_fingerprint(df: DataFrame) -> DataFrame:
    non_null = df.select("fingerprint").dropna()
    return write_scratch_table(
        non_null.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    )


def _find_neighbours(counts: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Return each `fingerprint` with its neighbours in `near`, possibly split across several rows.

    Each neighbour appears exactly once across a fingerprint's rows.
    """
    masks = F.lit(build_table_masks(radius, blocks)).cast("array<bigint>")
    fingerprint = F.col("fingerprint")

    def bucket_key(mask: Column) -> Column:
        return F.xxhash64(mask, fingerprint.bitwiseAND(mask))

    def is_first_shared_bucket(other: Column) -> Column:
        diff_bits = fingerprint.bitwiseXOR(other.fingerprint)
        matching_masks = F.filter(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0)
        return bucket_key(F.get(matching_masks, 0)) == F.col("bucket")

    # Fingerprints are tiny but are exploded into every table, so file size understates the work.
    repartitioned = counts.repartition(estimate_num_partitions(counts), "fingerprint")
    entries = repartitioned.withColumn("mask", F.explode(masks))
    entries = entries.select(
        bucket_key(F.col("mask")).alias("bucket"), "fingerprint", "copies"
    )
    matches = compare_in_buckets(entries, entries.drop("copies"), radius)
    return matches.select(
        "fingerprint", F.filter("near", is_first_shared_bucket).alias("near")
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    words = tokenize_whitespace(pc.utf8_lower(texts))
    hashes = words.hashes()
    lengths = words.ends - words.starts
    text_indices = get_parent_indices(words.counts())
    bigram_starts = np.flatnonzero(text_indices[:-1] == text_indices[1:])
    terms = np.concatenate(
        (hashes, hash_pairs(hashes[bigram_starts], hashes[bigram_starts + 1]))
    )
    lengths = np.concatenate(
        (lengths, (lengths[bigram_starts] + lengths[bigram_starts + 1]) // 2)
    )
    text_indices = np.concatenate((text_indices, text_indices[bigram_starts]))
    text_term_keys = hash_pairs(text_indices.view(np.uint64), terms)
    _, inverse, counts = np.unique(
        text_term_keys, return_inverse=True, return_counts=True
    )
    unique_indices = np.empty(len(counts), np.intp)
    unique_indices[inverse] = np.arange(len(terms))
    weights = np.rint(
        16
        * (1 + np.log(counts))
        * np.minimum(lengths[unique_indices], FULL_WEIGHT_BYTES)
    )
    return pa.array(
        compute_simhash(
            terms[unique_indices], text_indices[unique_indices], len(texts), weights
        )
    )
