import hashlib
import random
import re
import struct

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import chunks, repeats
from starloom.llm.queries import suffix_dedup
from starloom.llm.repeats import remove_duplicate_substrings
from starloom.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.conditions import work_done
from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, prose

REPETITIVE = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abc\0"]), st.integers(1, 90)
    ),
    max_size=6,
).map(lambda parts: b"".join(pattern * count for pattern, count in parts))


def document_order(row: tuple) -> tuple[int, int]:
    """Return a sort key that orders by ID (nulls last), then by the signed hash of ID and text."""
    doc_id, text = row
    digest = (
        42 if doc_id is None else xxhash.xxh64_intdigest(struct.pack("<q", doc_id), 42)
    )
    digest = digest if text is None else xxhash.xxh64_intdigest(text.encode(), digest)
    return 2**63 - 1 if doc_id is None else doc_id, (digest + 2**63) % 2**64


def reference_repeat_removal(rows, min_length: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=document_order):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id, text] = doc_id, len(data), spans, retained
    return [results[row] for row in rows]


def assert_equals_brute_force(spark, rows, min_length: int):
    result_rows = remove_duplicate_substrings(
        documents(spark, rows), min_length
    ).collect()
    actual = [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(reference_repeat_removal(rows, min_length))


def make_overlapping_texts(count: int) -> list[tuple[int, str]]:
    """Build texts from random substrings of one source, plus a line common to all of them."""
    rng = random.Random(0)
    source = prose(1, 900, "xb")

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(5, 300)]

    ids = rng.sample(range(500), count)
    return [
        (
            n,
            sample_substring()
            + prose(n, 8)
            + prose(9, 12, "xc")
            + sample_substring()
            + sample_substring(),
        )
        for n in ids
    ]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(REPETITIVE | st.binary(max_size=80), st.integers(1, 3))
def test_suffixes_are_sorted_within_each_bucket(text, bucket_count):
    suffixes = np.array(
        sorted(range(len(text)), key=lambda start: start % bucket_count), np.int64
    )
    order = SuffixSorter(np.frombuffer(text, np.uint8)).sort(
        suffixes, suffixes % bucket_count
    )
    expected = sorted(
        suffixes, key=lambda start: (start % bucket_count, text[start:] + b"\xff")
    )
    assert order.tolist() == expected


@pytest.mark.parametrize(
    "length, bucket_runs", [(100, 10_000), (100, 3), (8, 10_000), (21, 5)]
)
def test_substring_dedup_matches_brute_force(
    spark, monkeypatch, settings, length, bucket_runs
):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 4000)
    monkeypatch.setattr(repeats, "BUCKET_RUNS", bucket_runs)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    assert_equals_brute_force(
        spark, make_overlapping_texts(80) + make_edge_case_rows(), length
    )


def test_matches_respect_min_length_and_document_boundaries(spark):
    shared = prose(4, 40)[:100]
    texts = [
        f"1{shared}1",
        f"2{shared[:99]}2",
        f"3{shared}3",
        shared[:50],
        shared[50:],
        shared,
    ]
    result_rows = (
        remove_duplicate_substrings(documents(spark, list(enumerate(texts))))
        .sort("doc_id")
        .collect()
    )
    assert [row.spans for row in result_rows] == [
        [],
        [],
        [(1, 101)],
        [],
        [],
        [(0, 100)],
    ]


def test_long_periodic_and_heavily_duplicated_texts(spark, as_if_large):
    long_text = prose(5, 40_000)
    rows = [
        (1, long_text + long_text[1000:90_000]),
        (2, "z" * 80_000),
        (3, "la le " * 9000),
    ]
    assert_equals_brute_force(
        spark, rows + [(n, prose(6, 50)) for n in range(4, 200)], 100
    )


def make_near_duplicates(count: int) -> list[tuple[int, str]]:
    """Generate copies of one text, each with two random characters replaced."""
    rng = random.Random(2)
    source = prose(7, 150)
    rows = []
    for doc_id in range(count):
        chars = list(source)
        for index in rng.sample(range(len(source)), 2):
            chars[index] = "#"
        rows.append((doc_id, "".join(chars)))
    return rows


def test_shuffle_size_is_bounded_for_many_near_duplicates(spark):
    rows = make_near_duplicates(2 * repeats.BUCKET_RUNS)
    with work_done(spark) as metrics:
        assert_equals_brute_force(spark, rows, 100)
    assert metrics.rows_shuffled < 3 * len(rows)


def test_multi_wave_corpus_matches_brute_force(spark, monkeypatch, settings):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 4000)
    monkeypatch.setattr(chunks, "WAVE_CHUNKS", 9)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    assert_equals_brute_force(spark, make_overlapping_texts(80), 100)


def test_empty_tables_and_short_texts(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
    assert_equals_brute_force(spark, [(1, None), (2, "short")], 100)


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_repeat_removal(
            [(d.doc_id, d.text) for d in sample], 100
        )
    ]
    assert sort_rows(suffix_dedup(spark, sample_dir)) == sort_rows(expected)
