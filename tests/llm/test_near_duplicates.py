import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm import components, hamming, near_duplicates
from starloom.llm.components import connected_components
from starloom.llm.near_duplicates import (
    find_anchor_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starloom.llm.queries import simhash_dedup
from starloom.runtime import create_local_dataframe
from tests.llm.corpus import (
    sort_rows,
    documents,
    tokenize_lowercase,
    make_edge_case_rows,
    prose,
)
from tests.llm.hashes import hamming_distance, make_clustered_fingerprints


def reference_fingerprint(text: str | None, width: int = 4) -> int:
    words = tokenize_lowercase(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    shingles = [" ".join(words[start : start + width]) for start in starts]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = [
        "01"[2 * column.count("1") > len(bit_strings)]
        for column in zip(*bit_strings, strict=True)
    ]
    return int("".join(bits) or "0", 2)


def reference_component_roots(edges) -> dict:
    members: dict[int, set] = {}
    for pair in edges:
        merged = set(pair).union(*(members.get(node, ()) for node in pair))
        members.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in members.items()}


def reference_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    pairs = combinations({fp for _, fp in doc_fingerprints}, 2)
    roots = reference_component_roots(
        pair for pair in pairs if hamming_distance(*pair) <= 4
    )
    docs_with_ids = sorted(
        (pair for pair in doc_fingerprints if pair[0] is not None), reverse=True
    )
    min_id_by_root = {roots.get(fp, fp): doc_id for doc_id, fp in docs_with_ids}
    return [
        (doc_id, f"{fp:016x}", min_id_by_root.get(roots.get(fp, fp)))
        for doc_id, fp in doc_fingerprints
    ]


def make_near_duplicates(count: int) -> list[tuple[int, str]]:
    original = prose(1, 600).split(" ")
    return [
        (n, " ".join(original[: 9 * n] + original[9 * n + 1 :])) for n in range(count)
    ]


@pytest.mark.parametrize("width", [1, 4, 7])
def test_simhash_handles_null_blank_and_short_texts_in_one_batch(spark, width):
    short_texts = [prose(n, n % 9 + 1) for n in range(30)]
    fingerprint = hamming.to_hex(near_duplicates.shingle_simhash("text", width))
    for texts in (
        [None, "", " \t"],
        ["One"],
        [*short_texts, None, " Ünï\tcode\n\nA  b c ", "", *short_texts],
    ):
        actual_df = (
            documents(spark, list(enumerate(texts)))
            .coalesce(1)
            .select("doc_id", fingerprint)
        )
        expected = [f"{reference_fingerprint(text, width):016x}" for text in texts]
        assert sort_rows(actual_df) == sort_rows(list(enumerate(expected)))


@pytest.mark.parametrize(
    "max_distance, tile", [(0, 512), (1, 512), (4, 512), (4, 16), (5, 512)]
)
def test_anchor_edges_match_brute_force(spark, monkeypatch, max_distance, tile):
    monkeypatch.setattr(hamming, "TILE_FINGERPRINTS", tile)
    fingerprints = make_clustered_fingerprints()
    edges_df = find_anchor_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
        max_distance,
    )
    actual = {
        frozenset(pair)
        for pair in edges_df.select("node", F.explode("neighbours")).collect()
    }
    expected = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )
    assert actual == set(map(frozenset, expected))


@pytest.mark.parametrize("max_distance", [2, 3, 4, 6])
def test_anchors_find_pairs_at_max_distance_for_any_bit_positions(spark, max_distance):
    rng, pairs = random.Random(max_distance), set()
    for _ in range(3000):
        value = rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        pairs.add(frozenset((value - 2**63, (value ^ flip_mask) - 2**63)))
    fingerprints = [None, *set().union(*pairs)]
    edges_df = find_anchor_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
        max_distance,
    )
    assert (
        set(map(frozenset, edges_df.select("node", F.explode("neighbours")).collect()))
        == pairs
    )


def test_unrelated_fingerprints_produce_few_probes_and_candidate_pairs(
    spark, monkeypatch
):
    join_inputs = []

    def spy_compare_in_buckets(index_df, probe_df, radius):
        join_inputs.extend(
            (index_df.withColumnRenamed("fingerprint", "resident"), probe_df)
        )
        return hamming.compare_in_buckets(index_df, probe_df, radius)

    monkeypatch.setattr(near_duplicates, "compare_in_buckets", spy_compare_in_buckets)
    count = 50_000
    find_anchor_edges(spark.range(count).select(F.xxhash64("id").alias("fingerprint")))
    index_df, probe_df = join_inputs
    candidates_df = probe_df.join(index_df, "bucket").where("fingerprint != resident")
    assert index_df.count() + probe_df.count() < 42 * count
    assert candidates_df.count() < 50 * count**2 / 2**26


def test_connected_components_of_path_and_star_graphs_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "BLOCK_EDGES", 50)
    path = random.Random(0).sample(range(-9000, 9000), 2500)
    edges = [
        *zip(path, path[1:], strict=False),
        *((20_000, n) for n in range(19_900, 20_100)),
    ]
    edges = random.Random(1).sample(edges, len(edges) - 5)
    schema = "node bigint, neighbours array<bigint>"
    edges_df = create_local_dataframe(spark, [(a, [b]) for a, b in edges], schema)
    actual_df = connected_components(edges_df.repartition(8))
    assert sort_rows(actual_df) == sort_rows(reference_component_roots(edges).items())


def test_groups_match_brute_force_on_edge_case_rows(spark):
    rows = make_near_duplicates(40) + make_edge_case_rows() + [(77, prose(3, 150_000))]
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    expected = reference_groups(rows)
    assert sort_rows(
        groups_df.withColumn("fingerprint", hamming.to_hex("fingerprint"))
    ) == sort_rows(expected)
    assert len({fingerprint for _, fingerprint, group in expected if group == 0}) > 10


def test_groups_near_duplicates_with_null_or_duplicate_ids(spark):
    duplicates = [
        (doc_id % 7 or None, text) for doc_id, text in make_near_duplicates(30)
    ]
    rows = [
        *duplicates,
        *duplicates[:5],
        (None, None),
        (3, None),
        (50, ""),
        (None, prose(2, 40)),
    ]
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    hex_df = groups_df.withColumn("fingerprint", hamming.to_hex("fingerprint"))
    assert sort_rows(hex_df) == sort_rows(reference_groups(rows))


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, as_if_large):
    rows = (
        make_near_duplicates(12)
        + make_edge_case_rows()
        + [(n, "One and the same") for n in range(100, 140)]
    )
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    groups = zip(rows, reference_groups(rows), strict=True)
    assert deduplicated_df.columns == docs.columns
    representatives = {row for row, assignment in groups if row[0] == assignment[2]}
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        representatives
    )


def test_empty_tables(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample):
    expected = reference_groups([(doc.doc_id, doc.text) for doc in sample])
    assert sort_rows(simhash_dedup(spark, sample_dir)) == sort_rows(expected)
