import math
from collections import Counter
from itertools import combinations, pairwise
from statistics import mean

import numpy as np
import pytest
import xxhash

from starloom.llm import hamming
from starloom.llm.arrays import hash_pairs
from starloom.llm.fingerprints import (
    FULL_WEIGHT_BYTES,
    count_neighbours,
    hamming_similarity,
    find_near_pairs,
    weighted_simhash,
)
from starloom.runtime import create_local_dataframe
from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, prose, tokenize
from tests.llm.hashes import hamming_distance, make_clustered_fingerprints


def reference_fingerprint(text: str | None) -> str:
    lowercase_text = "".join(character.lower()[0] for character in text or "")
    words = [word.encode() for word in tokenize(lowercase_text)]
    bit_weights = np.zeros(64, int)
    for term, count in Counter([*zip(words), *pairwise(words)]).items():
        hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in term], np.uint64)
        term_hash = (
            hash_pairs(hashes[:1], hashes[1:])[0] if len(term) == 2 else hashes[0]
        )
        length = min(sum(map(len, term)) // len(term), FULL_WEIGHT_BYTES)
        signs = np.where(np.array(list(f"{term_hash:064b}")) == "1", 1, -1)
        bit_weights += round(16 * (1 + math.log(count)) * length) * signs
    return f"{int(''.join('01'[int(weight > 0)] for weight in bit_weights), 2):016x}"


def test_weighted_simhash_matches_reference(spark):
    rows = make_edge_case_rows() + [(1, prose(1, 300, "xc")), (2, prose(2, 2000) * 100)]
    fingerprints_df = documents(spark, rows).select(
        "doc_id", hamming.to_hex(weighted_simhash("text"))
    )
    assert sort_rows(fingerprints_df) == sort_rows(
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    )
    assert documents(spark, []).select(weighted_simhash("text")).collect() == []


def test_similarity_decreases_with_edit_fraction(spark):
    def make_edited_pair(seed, fraction):
        original = prose(seed, 400)
        replacement = prose(seed + 100, 400, "xb")
        return (
            fraction,
            original,
            original[int(fraction * len(original)) :]
            + replacement[: int(fraction * len(replacement))],
        )

    rows = [
        make_edited_pair(seed, fraction)
        for seed in range(20)
        for fraction in (0.0, 0.05, 0.5, 1.0)
    ]
    pairs_df = create_local_dataframe(
        spark, rows, "share double, own string, other string"
    )
    similarities = pairs_df.select(
        "share", hamming_similarity(*map(weighted_simhash, ("own", "other")))
    ).collect()
    identical, near_duplicate, half_edited, unrelated = (
        mean(value for fraction, value in similarities if fraction == target)
        for target in (0, 0.05, 0.5, 1)
    )
    assert 1 == identical > near_duplicate > 0.85 > half_edited > 0.6 > unrelated > 0.4


@pytest.mark.parametrize(
    "radius, blocks, tile", [(0, 1, 512), (3, 6, 512), (3, 4, 16), (5, 7, 512)]
)
def test_finds_each_near_pair_exactly_once(spark, monkeypatch, radius, blocks, tile):
    monkeypatch.setattr(hamming, "TILE_FINGERPRINTS", tile)
    values = make_clustered_fingerprints()
    result_df = find_near_pairs(
        create_local_dataframe(spark, zip(values * 2), "fingerprint bigint"),
        radius,
        blocks,
    )
    pairs = [(*pair, hamming_distance(*pair)) for pair in combinations(values, 2)]
    assert sort_rows(result_df) == sort_rows(
        pair for pair in pairs if pair[2] <= radius
    )


def test_neighbour_counts_include_duplicates(spark, as_if_large):
    values = make_clustered_fingerprints() + [0] * 200
    rows = [(value, "extra", "extra") for value in [*values, None]]
    fingerprints_df = create_local_dataframe(
        spark, rows, "fingerprint bigint, others string, row string"
    )
    neighbour_counts = [
        sum(hamming_distance(value, other) <= 3 for other in values) - 1
        for value in values
    ]
    expected = [
        (*row, count) for row, count in zip(rows, [*neighbour_counts, 0], strict=True)
    ]
    assert sort_rows(count_neighbours(fingerprints_df)) == sort_rows(expected)
    assert count_neighbours(fingerprints_df.limit(0)).isEmpty()
