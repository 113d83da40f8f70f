import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from starloom.llm import chunks
from starloom.llm.documents import in_fold
from starloom.llm.katz import KatzModel, train_and_score
from starloom.llm.queries import katz_scores
from tests.llm.corpus import (
    sort_rows,
    documents,
    assign_fold,
    tokenize_lowercase,
    make_edge_case_rows,
    prose,
)

START, END = "<start of text>", "<end of text>"


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [START] * (order - 1) + tokenize_lowercase(text) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def reference_scores(rows, order: int) -> list[tuple]:
    """Score rows with a dictionary-based reference implementation of standard Katz backoff."""
    ngram_counts = defaultdict(Counter)
    count_of_counts = defaultdict(Counter)
    for doc_id, text in rows:
        for ngram in extract_ngrams(text, order) if assign_fold(doc_id, 5) != 1 else ():
            for start in range(order):
                ngram_counts[ngram[start:-1]][ngram[-1]] += 1
    for context, counts in ngram_counts.items():
        count_of_counts[len(context)].update(counts.values())

    def discount_count(count, n):
        if count > 5 or 6 * n[6] >= n[1]:
            return count
        correction = 6 * n[6] / n[1]
        ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
            1 - correction
        )
        return count * ratio if 1e-12 < ratio < 1 else count

    @cache
    def get_probs_and_backoff(context):
        counts = ngram_counts[context]
        discounted_counts = {
            word: discount_count(count, count_of_counts[len(context)])
            for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == dict(counts))
        seen_probs = {word: count / total for word, count in discounted_counts.items()}
        lower_order_mass = (
            sum(get_probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def get_probability(context, word):
        seen_probs, backoff_weight = get_probs_and_backoff(context)
        if word in seen_probs:
            return seen_probs[word]
        unseen_words = max(
            count_of_counts[0][1]
            * (count_of_counts[0][1] - 1)
            / (2 * count_of_counts[0][2] + 2),
            1,
        )
        return backoff_weight * (
            get_probability(context[1:], word) if context else 1 / unseen_words
        )

    unigram_counts = ngram_counts[()]
    total_tokens = ngram_counts[()].total()
    smoothed_total = total_tokens + 0.5 * (len(unigram_counts) + 1)
    return [
        (
            doc_id,
            assign_fold(doc_id, 5) == 1,
            len(ngrams := extract_ngrams(text, order)),
            sum(ngram[-1] in unigram_counts for ngram in ngrams),
            total_tokens,
            sum(
                math.log10((unigram_counts[ngram[-1]] + 0.5) / smoothed_total)
                for ngram in ngrams
            ),
            sum(math.log10(get_probability(ngram[:-1], ngram[-1])) for ngram in ngrams),
        )
        for doc_id, text in rows
    ]


def assert_same_scores(actual, expected):
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_across_many_chunks(spark, monkeypatch, order):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(chunks, "WAVE_CHUNKS", 10)
    rows = [(n, prose(n, 3 * n)) for n in range(70)] + make_edge_case_rows()
    _, scores_df = train_and_score(documents(spark, rows), in_fold(5, 1), order)
    assert_same_scores(scores_df, reference_scores(rows, order))


def test_scores_match_reference_for_long_text_with_skewed_word_counts(spark):
    rows = [(2, prose(1, 100_000).replace(" ", " the ")), (3, "the the ka")]
    _, scores_df = train_and_score(documents(spark, rows), in_fold(5, 1))
    assert_same_scores(scores_df, reference_scores(rows, 2))


def test_conditional_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(30))
        for _ in range(40)
    ]
    model, _ = train_and_score(documents(spark, list(enumerate(texts))), F.lit(False))
    vocabulary = sorted({word for text in texts for word in text.split()})

    # x is out of vocabulary. P(x) and each word's end-of-text probability cancel in the ratios.
    probes = ["x", "x x", "x w1 x", *(f"x {word}" for word in vocabulary)]
    probes += [f"x w1 {word}" for word in vocabulary]
    scored_rows = model.score(documents(spark, list(enumerate(probes)))).collect()
    probe_probs = {probes[row.doc_id]: 10**row.score for row in scored_rows}
    unigram_model, _ = train_and_score(
        documents(spark, list(enumerate(texts))), F.lit(False), 1
    )
    unigram_scores_df = unigram_model.score(
        documents(spark, list(enumerate(["", "x", *vocabulary])))
    )
    end_prob, *one_word_text_probs = (
        10**row.score for row in unigram_scores_df.sort("doc_id").collect()
    )
    unigram_probs = dict(
        zip(
            ["x", *vocabulary],
            (prob / end_prob for prob in one_word_text_probs),
            strict=True,
        )
    )

    multiplicity = {"x": model.summary.unseen_words} | dict.fromkeys(vocabulary, 1)
    assert end_prob + sum(
        multiplicity[word] * unigram_probs[word] for word in multiplicity
    ) == pytest.approx(1, abs=1e-10)
    conditional_end_prob = probe_probs["x w1"] / (
        probe_probs["x"] / end_prob * unigram_probs["w1"]
    )
    next_word_probs = {
        w: probe_probs[f"x w1 {w}"]
        / probe_probs[f"x {w}"]
        * unigram_probs[w]
        / unigram_probs["w1"]
        for w in multiplicity
    }
    assert conditional_end_prob + sum(
        multiplicity[w] * next_word_probs[w] for w in multiplicity
    ) == pytest.approx(1, abs=1e-10)


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs_df = documents(spark, [(n, prose(n, 40)) for n in range(30)])
    model, scores_df = train_and_score(docs_df, in_fold(5, 1), order=3)
    model.save(str(tmp_path / "model"))
    reloaded_scores_df = KatzModel.load(spark, str(tmp_path / "model")).score(docs_df)
    assert sort_rows(reloaded_scores_df.drop("held_out")) == sort_rows(
        scores_df.drop("held_out")
    )


def test_empty_tables_and_empty_training_set(spark):
    assert train_and_score(documents(spark, []), F.lit(False))[1].isEmpty()
    _, scores_df = train_and_score(documents(spark, [(1, "some words")]), F.lit(True))
    assert sort_rows(scores_df) == [(1, True, 3, 0, 0, 0.0, 0.0)]


def test_sample_scores_match_reference(spark, sample_dir, sample):
    rows = [(doc.doc_id, doc.text) for doc in sample]
    assert_same_scores(katz_scores(spark, sample_dir), reference_scores(rows, 2))
