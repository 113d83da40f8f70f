"""Shared SimHash helpers: fingerprint computation and bucketed Hamming distance search."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.scratch import write_scratch_table
from starloom.operators.joins import lookup_join

BITS = 64
TILE_FINGERPRINTS = 512
# Sample one in N fingerprints to detect skewed buckets. This affects tiling, never results.
SAMPLING_INTERVAL = 32

_SIGNS_OF_NIBBLE = (np.arange(16)[:, None] >> np.arange(4) & 1) * 2.0 - 1


def compute_simhash(
    hashes: np.ndarray,
    text_indices: np.ndarray,
    text_count: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Compute each text's SimHash by a strict bitwise majority vote over its hashes.

    `weights`, if given, must be whole numbers.
    """
    fingerprints = np.zeros(text_count, np.int64)
    bin_offsets = text_indices * 16
    signed_hashes = hashes.view(np.int64)
    for shift in range(0, BITS, 4):
        votes = np.bincount(
            bin_offsets + (signed_hashes >> shift & 15), weights, 16 * text_count
        )
        majority_bits = votes.reshape(-1, 16) @ _SIGNS_OF_NIBBLE > 0
        fingerprints |= majority_bits @ (1 << np.arange(4)) << shift
    return fingerprints


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def to_hex(fingerprint: Column | str) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def compare_in_buckets(
    candidates: DataFrame, queries: DataFrame, radius: int
) -> DataFrame:
    """Return matching queries with `near`: same-bucket candidates at distance 1 to `radius`.

    Both inputs need `bucket` and `fingerprint` columns, and every candidate must also be a query in
    the same bucket. Skewed buckets are split into square tiles that are distributed across tasks,
    so a query yields one row for each tile in which it has a match.
    """
    sample = queries.where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(SAMPLING_INTERVAL)) == 0
    )
    tiles_per_side = F.ceil(F.count("*") * SAMPLING_INTERVAL / TILE_FINGERPRINTS).cast(
        "int"
    )
    skewed_buckets = write_scratch_table(
        sample.groupBy("bucket").agg(tiles_per_side.alias("side")).where("side > 1")
    )

    def assign_tiles(df: DataFrame, tile_expr: str) -> DataFrame:
        with_grid_size = lookup_join(df, skewed_buckets, ["bucket"]).fillna(1, "side")
        salted = with_grid_size.selectExpr(
            "*",
            "pmod(hash(fingerprint), side) AS own",
            "explode(sequence(0, side - 1)) AS other",
        )
        return salted.selectExpr(*df.columns, f"{tile_expr} AS tile")

    members = F.collect_list(F.struct(*candidates.drop("bucket").columns)).alias(
        "members"
    )
    tiles = (
        assign_tiles(candidates, "bigint(own) * side + other")
        .groupBy("bucket", "tile")
        .agg(members)
    )
    joined = assign_tiles(queries, "bigint(other) * side + own").join(
        tiles, ["bucket", "tile"]
    )
    fingerprint = F.col("fingerprint")
    neighbours = F.filter(
        "members",
        lambda other: distance(fingerprint, other.fingerprint).between(1, radius),
    )
    return joined.select(*queries.columns, neighbours.alias("near")).where(
        F.size("near") > 0
    )
