import math
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import mixing
from starloom.llm.mixing import (
    assign_round_robin_weights,
    find_golden_ratio_stride,
    mix_sources,
)
from starloom.llm.queries import source_mix, plan_standard_mix
from starloom.runtime import create_local_dataframe
from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, prose, tokenize

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["web", "web", "web", "Books", None, "é", "", "😀", "￿"]
ROWS = [(n, prose(n, 5 + 7 * n % 90), SOURCES[n % len(SOURCES)]) for n in range(120)]
BLOCK_SIZE = 16


def reference_targets(rows) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        quotas = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in quotas if quotas[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return {
                source: (sizes[source], target)
                for source, target in (targets | quotas).items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_follows_targets(usage, rows):
    targets = reference_targets(rows)
    sampled_counts = Counter()
    assert sort_rows((u.doc_id, u.size, u.source) for u in usage) == sort_rows(
        (doc_id, len(tokenize(text)), source) for doc_id, text, source in rows
    )
    for row in usage:
        assert (row.source_size, row.target) == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5001
        for source, (_, target) in targets.items()
    )


@pytest.fixture(scope="module")
def mix(spark):
    docs = documents(spark, ROWS, SCHEMA)
    return mix_sources(
        docs, assign_round_robin_weights(docs, (3, 1, 2)), 1.5, 2, BLOCK_SIZE
    )


@pytest.fixture(scope="module")
def pieces(mix):
    return mix.texts().sort("slot", "position").collect()


@given(st.integers(1, 10**13))
def test_golden_ratio_stride_is_coprime_with_modulus(modulus):
    assert math.gcd(find_golden_ratio_stride(modulus), modulus) == 1


def test_sources_meet_their_targets(mix):
    assert_follows_targets(mix.usage().collect(), ROWS)


def test_slots_are_full_single_source_blocks(pieces):
    words_by_slot = Counter()
    sources_by_slot = defaultdict(set)
    for segment in pieces:
        assert segment.position == words_by_slot[segment.slot]
        words_by_slot[segment.slot] += segment.n_words
        sources_by_slot[segment.slot].add(segment.source)
    last_slots = {segment.source: segment.slot for segment in pieces}.values()
    assert list(words_by_slot) == list(range(len(words_by_slot)))
    assert all(len(sources) == 1 for sources in sources_by_slot.values())
    assert all(
        count == BLOCK_SIZE
        for slot, count in words_by_slot.items()
        if slot not in last_slots
    )


def test_every_schedule_prefix_approximates_source_proportions(pieces):
    schedule = list({segment.slot: segment.source for segment in pieces}.values())
    totals = Counter(schedule)
    running_counts = Counter()
    for length, source in enumerate(schedule, 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - n * length / len(schedule)) < 3
            for name, n in totals.items()
        )


def test_segments_reconstruct_document_prefixes(mix, pieces):
    reconstructed = defaultdict(list)
    sampled_counts = Counter()
    for segment in pieces:
        assert segment.first_word == len(reconstructed[segment.doc_id, segment.epoch])
        reconstructed[segment.doc_id, segment.epoch] += tokenize(segment.text)
    for (doc_id, _), words in reconstructed.items():
        assert words == tokenize(ROWS[doc_id][1])[: len(words)]
        sampled_counts[doc_id] += len(words)
    assert all(row.taken == sampled_counts[row.doc_id] for row in mix.usage().collect())


def test_mix_depends_on_seed_but_not_partitioning(spark, pieces, settings, as_if_large):
    settings({"spark.sql.shuffle.partitions": "3"})
    docs = documents(spark, ROWS[::-1], SCHEMA).repartition(5)
    weights = assign_round_robin_weights(docs, (3, 1, 2))
    assert sort_rows(
        mix_sources(docs, weights, 1.5, 2, BLOCK_SIZE).texts()
    ) == sort_rows(pieces)
    assert sort_rows(
        mix_sources(docs, weights, 1.5, 2, BLOCK_SIZE, seed=1).texts()
    ) != sort_rows(pieces)


def test_unweighted_sources_are_excluded_and_weighted_sources_are_capped(spark):
    weight_rows = [("web", 1.0), ("é", None), ("gone", 5.0)]
    weights = create_local_dataframe(spark, weight_rows, "source string, weight double")
    for row in (
        mix_sources(documents(spark, ROWS, SCHEMA), weights, volume=9).usage().collect()
    ):
        assert row.taken == (row.size if row.source == "web" else 0)


def test_duplicate_rows_are_distributed_evenly_within_source(spark, monkeypatch):
    rows = [(n, "other", "web") for n in range(2000)] + [(None, "same", "web")] * 1000
    docs = documents(spark, rows, SCHEMA)

    def get_duplicate_offsets():
        duplicates_df = plan_standard_mix(docs).placed.where("doc_id IS NULL")
        return sorted(row.offset for row in duplicates_df.collect())

    offsets = get_duplicate_offsets()
    decile_counts = Counter(offset // 300 for offset in set(offsets))
    assert decile_counts.total() == 1000 and all(
        60 < decile_counts[decile] < 140 for decile in range(10)
    )
    monkeypatch.setattr(mixing, "COPIES_AT_ONCE", 64)
    assert get_duplicate_offsets() == offsets


def test_edge_case_rows_and_empty_tables(spark):
    rows = [(*row, SOURCES[n % 5]) for n, row in enumerate(make_edge_case_rows())]
    rows += [(5, "same row", "web")] * 30 + [
        (6, None, "wordless"),
        (7, prose(7, 150_000), "long"),
    ]
    mix_plan = plan_standard_mix(documents(spark, rows, SCHEMA))
    usage = mix_plan.usage().collect()
    assert_follows_targets(usage, rows)
    output_word_count = sum(
        len(tokenize(segment.text)) for segment in mix_plan.texts().collect()
    )
    assert output_word_count == sum(row.taken for row in usage)
    empty_plan = plan_standard_mix(documents(spark, [], SCHEMA))
    assert empty_plan.usage().isEmpty() and empty_plan.texts().isEmpty()


def test_sample_corpus_meets_source_targets(spark, sample_dir, sample):
    rows = [(doc.doc_id, doc.text, doc.source) for doc in sample]
    assert_follows_targets(source_mix(spark, sample_dir).collect(), rows)
