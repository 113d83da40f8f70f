from itertools import pairwise, product

import numpy as np
import pytest

from starloom.llm.arrays import concat_ranges
from starloom.llm.crf import LinearChainCRF, fit_crf
from starloom.llm.documents import read_table
from starloom.llm.line_quality import train_quality_model
from starloom.llm.queries import quality_scores
from starloom.runtime import create_local_dataframe
from tests.llm.corpus import (
    sort_rows,
    documents,
    assign_fold,
    make_edge_case_rows,
    prose,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(seed: int, words: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return prose(seed, words).upper().replace(" ", "$$ ")


def predict_line_quality(spark, model, texts) -> list:
    docs = documents(spark, list(enumerate(texts)))
    return [
        row[1]
        for row in docs.select("doc_id", model.judge("text")).sort("doc_id").collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (prose if n % 3 else junk)(n, 10 + n)) for n in range(150)]
    labels = [(n, int(n % 3 > 0)) for n in range(150)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 0),
        (4, 1),
        (5, 7),
        (999, 0),
        (1000, 1),
        (1001, 0),
    ]
    docs = documents(spark, rows + rows[:9] + make_edge_case_rows())
    return train_quality_model(
        docs, create_local_dataframe(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 7, 2, 5])
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(lengths.sum(), 3))
    marginals, log_partition = [], 0
    for emissions in np.split(features @ crf.weights, np.cumsum(lengths)[:-1]):
        label_sequences = np.array(list(product((0, 1), repeat=len(emissions))))
        transition_scores = [
            sum(crf.transitions[pair] for pair in pairwise(seq))
            for seq in label_sequences
        ]
        weights = np.exp(label_sequences @ emissions + transition_scores)
        marginals.extend(weights @ label_sequences / weights.sum())
        log_partition += np.log(weights.sum())
    assert crf.marginals(features, concat_ranges(0, lengths)) == pytest.approx(
        marginals
    )
    assert crf.forward_backward(features, concat_ranges(0, lengths))[
        1
    ] == pytest.approx(log_partition)


def test_crf_learns_label_transitions():
    rng = np.random.default_rng(0)
    labels = np.repeat(rng.integers(0, 2, 300), 10)
    features = np.column_stack(
        (labels + rng.normal(size=len(labels)), np.ones(len(labels)))
    )
    positions = concat_ranges(0, np.full(100, 30))
    predictions = (
        fit_crf(features, labels, positions).marginals(features, positions) > 0.5
    )
    assert np.mean(predictions == labels) > 0.1 + np.mean(
        (features[:, 0] > 0.5) == labels
    )


def test_bad_lines_are_reported_and_weighted_by_length(spark, model):
    lines = [
        make_text(n, 40).replace("\n", " ")
        for n, make_text in enumerate([prose] * 6 + [junk] * 3)
    ]
    (prediction,) = predict_line_quality(spark, model, ["\n".join(["", *lines])])
    assert (prediction.n_lines, prediction.bad_lines) == (9, [7, 8, 9])
    good_fraction = sum(map(len, lines[:6])) / sum(map(len, lines))
    assert prediction.score == pytest.approx(good_fraction, abs=0.03)


def test_long_text_is_scored_without_truncation(spark, model):
    text = prose(1, 20_000) + "\n" + junk(1, 180_000)
    full_result, prefix_result = predict_line_quality(
        spark, model, [text, text[:50_000]]
    )
    assert full_result.score < 0.2 < 0.9 < prefix_result.score


def test_score_is_independent_of_other_rows(spark, model):
    texts = [text for _, text in make_edge_case_rows()]
    predictions = predict_line_quality(spark, model, texts)
    assert predictions[::-1] == predict_line_quality(spark, model, texts[::-1])
    assert (
        predictions[:3]
        == [(0.0, 0, [])] * 3
        == predict_line_quality(spark, model, texts[:3])
    )
    assert all(0 <= prediction.score <= 1 for prediction in predictions)


def test_empty_tables(spark, model):
    untrained_model = train_quality_model(
        documents(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert predict_line_quality(spark, untrained_model, ["Some words."]) == [
        (0.5, 1, [])
    ]
    assert predict_line_quality(spark, model, []) == []


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = dict(
        read_table(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )
    scored_rows = quality_scores(spark, sample_dir).collect()
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert sum(
        row.predicted == labels[row.doc_id] for row in held_out_rows
    ) > 0.95 * len(held_out_rows)
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)

    flipped_labels = [
        (n, 1 - label if assign_fold(n, 4) == 2 else label)
        for n, label in labels.items()
    ]
    create_local_dataframe(spark, flipped_labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sort_rows(quality_scores(spark, str(tmp_path))) == sort_rows(scored_rows)
