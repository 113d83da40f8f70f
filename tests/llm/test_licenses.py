import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.license_texts import get_default_templates
from starloom.llm.licenses import EDIT_COST, MATCH_SCORE, align_in_band, scan_licenses
from starloom.llm.queries import license_scan
from starloom.runtime import create_local_dataframe
from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, prose

MIT = " ".join(
    next(text for name, text in get_default_templates() if name == "MIT").split()
)
SEQUENCES = st.lists(st.integers(1, 3), min_size=1, max_size=10)


def collect_license_matches(spark, texts, **options) -> list[list]:
    result_df = scan_licenses(documents(spark, list(enumerate(texts))), **options)
    return [row.matches for row in result_df.sort("doc_id").collect()]


@given(SEQUENCES, SEQUENCES)
def test_banded_alignment_score_matches_reference(template, window_pattern):
    window = (window_pattern * 11)[: len(template) + len(window_pattern) - 1]
    scores = {}
    for i, word in enumerate(template):
        for j in range(i, i + len(window_pattern)):
            substitution_score = MATCH_SCORE if word == window[j] else -EDIT_COST
            gap_score = (
                max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) - EDIT_COST
            )
            scores[i, j] = max(
                0, scores.get((i - 1, j - 1), 0) + substitution_score, gap_score
            )
    alignment = align_in_band(np.array(template), np.array(window))
    assert alignment.score == max(scores.values())
    assert (
        alignment.score
        <= MATCH_SCORE * alignment.matched
        <= MATCH_SCORE * (alignment.end - alignment.start)
    )


def test_each_template_matches_only_its_own_license(spark):
    templates = get_default_templates()
    texts = [
        f"{prose(n, n)} {text} {prose(n, 9)}" for n, (_, text) in enumerate(templates)
    ]
    matches_per_doc = collect_license_matches(spark, texts)
    actual = [
        [(match.license, match.coverage) for match in matches]
        for matches in matches_per_doc
    ]
    assert actual == [[(name, 1.0)] for name, _ in templates]


def test_reports_coverage_and_code_point_span_for_edited_license(spark):
    # Deliberately edit the license text: two word substitutions, three deletions, four insertions.
    words = MIT.upper().split()
    words[10] = words[40] = "kari"
    edited_license = "\n * ".join(
        words[:20] + words[23:60] + ["to"] + ["muna"] * 3 + words[60:]
    )
    text = f"😀 é {prose(1, 200_000)} {edited_license} {prose(2, 30)}"
    ((match,),) = collect_license_matches(spark, [text])
    assert match.license == "MIT" and match.coverage == 1 - 5 / (len(words) + 1)
    assert text[match.start : match.end] == edited_license.rstrip(".")


def test_partial_and_similar_texts_do_not_match_by_default(spark):
    partial_license = MIT[: len(MIT) // 2]
    assert collect_license_matches(
        spark, [partial_license, "Released under the XYZ License.", "CC BY-NC 3.0"]
    ) == [[], [], []]
    assert [
        match.license
        for match in collect_license_matches(
            spark, [partial_license], min_coverage=0.4
        )[0]
    ] == ["MIT"]


def test_detects_all_adjacent_notices(spark, as_if_large):
    notice = "All rights reserved. "
    (matches,) = collect_license_matches(spark, [notice * 50])
    assert [match.start for match in matches] == list(
        range(0, 50 * len(notice), len(notice))
    )


def test_custom_templates_with_ties_and_nulls(spark):
    rows = [
        ("b", "use it well"),
        ("a", "Use it well!"),
        ("a", None),
        (None, "x y z"),
        ("c", "use"),
    ]
    templates_df = create_local_dataframe(
        spark, rows * 2, "license string, text string"
    )
    assert collect_license_matches(
        spark, ["so use it well x y z"], templates=templates_df
    ) == [[(3, 14, "a", 1.0)]]
    assert collect_license_matches(
        spark, ["use it well"], templates=templates_df.limit(0)
    ) == [[]]


def test_edge_case_rows_and_empty_tables(spark):
    result_df = scan_licenses(
        documents(spark, make_edge_case_rows() + [(None, "All rights reserved")] * 2)
    )
    expected = [(doc_id, 0) for doc_id, _ in make_edge_case_rows()] + [(None, 1)] * 2
    assert sort_rows(result_df.selectExpr("doc_id", "size(matches)")) == sort_rows(
        expected
    )
    assert collect_license_matches(spark, []) == []


def test_sample_licenses_match_substring_search(spark, sample_dir, sample):
    phrases = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    actual = license_scan(spark, sample_dir).collect()
    expected = {
        (doc.doc_id, name)
        for doc in sample
        for name, phrase in phrases.items()
        if phrase in doc.text
    }
    assert (
        {(row.doc_id, row.license) for row in actual if row.license}
        == expected
        != set()
    )
    assert {row.doc_id for row in actual} == {doc.doc_id for doc in sample}
