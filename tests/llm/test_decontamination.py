import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.arrays import splitmix64
from starloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    greedy_string_tiling,
)
from starloom.llm.documents import read_table
from starloom.llm.queries import benchmark_leaks
from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, prose

ITEM_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(1, 3), max_size=25)


def reference_tiles(
    item: list, document: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, document, tiles = list(item), list(document), []

    def get_match_length(item_start, doc_start):
        pairs = enumerate(
            zip(
                [*item[item_start:], "end"], [*document[doc_start:], None], strict=False
            )
        )
        return next(n for n, (left, right) in pairs if left != right)

    while True:
        starts = (
            (i, j) for i, a in enumerate(item) for j, b in enumerate(document) if a == b
        )
        neg_length, item_start, doc_start = min(
            ((-get_match_length(i, j), i, j) for i, j in starts), default=(0, 0, 0)
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((item_start, doc_start, -neg_length))
        item[item_start : item_start - neg_length] = ["marked in item"] * -neg_length
        document[doc_start : doc_start - neg_length] = [
            "marked in document"
        ] * -neg_length


def reference_words(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_greedy_string_tiling_matches_reference(item, document, min_match):
    hashes = (splitmix64(np.array(tokens, np.uint64)) for tokens in (item, document))
    assert greedy_string_tiling(*hashes, min_match) == reference_tiles(
        item, document, min_match
    )


@pytest.mark.parametrize("routes", ["spark", "as_if_large"])
def test_candidate_generation_has_no_false_negatives(spark, request, routes):
    request.getfixturevalue(routes)
    rng = random.Random(0)
    boilerplate = "which of the following is true"
    items = [(n, f"{boilerplate} {prose(n, 1 + n, 'xb')}") for n in range(25)]

    def sample_excerpt():
        words = rng.choice(items)[1].split()
        start = rng.randrange(len(words))
        return " ".join(words[start : start + rng.randint(3, 14)])

    rows = [
        (
            n,
            " ".join(
                [sample_excerpt(), prose(n, 5), sample_excerpt(), boilerplate * (n % 2)]
            ),
        )
        for n in range(40)
    ]
    coverages = [
        (doc_id, item_id, sum(tile[2] for tile in tiles) / len(reference_words(item)))
        for doc_id, text in rows
        for item_id, item in items
        for tiles in [reference_tiles(reference_words(item), reference_words(text), 4)]
    ]
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
    )
    pairs_df = result_df.selectExpr("doc_id", "inline(leaks)").drop("tiles")
    assert sort_rows(pairs_df) == sort_rows(
        pair for pair in coverages if pair[2] >= 0.5
    )


def test_prefix_shared_by_all_items_counts_towards_coverage(spark):
    prefix = "which of the following statements is most likely"
    suffixes = [prose(n, 12, "xb").split() for n in range(20)]
    items = [(n, " ".join([prefix, *suffix])) for n, suffix in enumerate(suffixes)]
    rows = [(0, items[0][1]), (1, " ".join([prefix, *suffixes[1][:3]])), (2, prefix)]
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
    )
    pairs_df = result_df.selectExpr("doc_id", "inline(leaks)").drop("tiles")
    assert sort_rows(pairs_df) == [(0, 0, 1.0), (1, 1, 0.55)]


def test_detects_reordered_item_at_end_of_long_text(spark):
    parts = [prose(n, 6, "xc") for n in range(4)]
    text = f"{prose(1, 150_000)} {parts[2].upper()} ka {parts[0]} ri “{parts[3]}” to {parts[1]}"
    benchmark_df = documents(spark, [(9, " ".join(parts))], ITEM_SCHEMA)
    (leak,) = (
        find_contamination(documents(spark, [(1, text)]), benchmark_df).first().leaks
    )
    assert (leak.item_id, leak.coverage) == (9, 1.0)
    assert leak.tiles == [
        (0, 150_007, 6),
        (6, 150_021, 6),
        (12, 150_000, 6),
        (18, 150_014, 6),
    ]


@pytest.mark.parametrize("routes", ["spark", "as_if_large"])
def test_flags_long_passage_regardless_of_item_length(spark, request, routes):
    request.getfixturevalue(routes)
    article = prose(1, 400, "xc").split()
    shared_prefix = prose(2, 60, "xb")
    questions = [(n, f"{shared_prefix} {prose(n, 90, 'xc')}") for n in range(10, 30)]
    benchmark_df = documents(spark, [(1, " ".join(article)), *questions], ITEM_SCHEMA)
    excerpts = [
        article[:50],
        article[-50:],
        article[1:50],
        article[:30] + article[31:61],
        [shared_prefix],
    ]
    rows = [(n, f"{prose(n, 9)} {' '.join(words)}") for n, words in enumerate(excerpts)]
    result_df = find_contamination(documents(spark, rows), benchmark_df).sort("doc_id")
    leaked_item_ids = [
        row.item_id for row in result_df.select("leaks.item_id").collect()
    ]
    assert leaked_item_ids == [[1], [1], [], [], list(range(10, 30))]


def test_edge_case_rows_items_and_ties(spark):
    item = prose(1, 20, "xc")
    items = [(5, item), (4, item), (3, item.upper()), (None, None), (6, ""), (7, "one")]
    benchmark_df = documents(spark, [*items, (None, prose(2, 9, "xc"))], ITEM_SCHEMA)
    docs_df = documents(
        spark, make_edge_case_rows() + [(1, item), (1, item), (None, prose(2, 9, "xc"))]
    )
    contaminated_df = find_contamination(docs_df, benchmark_df).where("size(leaks) > 0")
    assert sort_rows(contaminated_df.select("doc_id", "leaks.item_id")) == sort_rows(
        [(1, [3, 4])] * 2 + [(None, [None])]
    )
    assert sort_rows(drop_contaminated(docs_df, benchmark_df)) == sort_rows(
        documents(spark, make_edge_case_rows())
    )


def test_empty_tables(spark):
    docs_df = documents(spark, make_edge_case_rows())
    benchmark_df = documents(spark, [(1, prose(1, 9))], ITEM_SCHEMA)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(
        make_edge_case_rows()
    )
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()


def test_sample_contamination_matches_substring_search(spark, sample_dir, sample):
    items = [item.text for item in read_table(spark, sample_dir, "benchmark").collect()]
    actual = dict(
        benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated").collect()
    )
    assert actual == {
        doc.doc_id: any(item in doc.text for item in items) for doc in sample
    }
    assert any(actual.values())
