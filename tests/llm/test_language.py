import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import language
from starloom.llm.language import (
    WINDOW_BYTES,
    filter_by_language,
    train_language_model,
    build_suffix_automaton,
)
from starloom.llm.queries import language_id
from tests.llm.corpus import (
    SYLLABLES,
    sort_rows,
    documents,
    assign_fold,
    make_edge_case_rows,
    prose,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def predict_languages(spark, model, texts) -> list:
    docs_df = documents(spark, list(enumerate(texts)))
    return [
        row[1]
        for row in docs_df.select("doc_id", model.predict("text"))
        .sort("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, prose(n, 60, lang), lang) for lang in SYLLABLES for n in range(30)]
    edge_case_rows = [
        (None, None, "xa"),
        (1, "", "empty"),
        (2, "42", "digits"),
        (3, prose(3, 9), None),
    ]
    return train_language_model(
        documents(spark, rows + rows[:1] * 40 + edge_case_rows, LABELLED_SCHEMA)
    )


@given(st.text("ab", max_size=30), st.text("ab", max_size=6))
def test_suffix_automaton_matches_exactly_the_substrings(text, probe):
    transitions = build_suffix_automaton(text.encode())
    state = 0
    for symbol in probe.encode():
        state = None if state is None else transitions[state].get(symbol)
    assert (state is not None) == (probe in text)
    assert len(transitions) <= 2 * len(text) + 1


def test_bits_per_byte_matches_greedy_parse_of_full_text(spark):
    def normalize(text):
        return re.sub(r"[^a-z]+", " ", text.lower() + " ")

    def reference_bits_per_byte(text):
        phrase_count, phrase = 1, ""
        for letter in normalize(text):
            phrase += letter
            if phrase not in normalized_training_text:
                phrase_count, phrase = phrase_count + 1, letter
        return (
            phrase_count
            * math.log2(len(normalized_training_text) + 1)
            / len(normalize(text))
        )

    training_text = f"{prose(1, 120)} {'ka' * 7}"
    normalized_training_text = normalize(training_text)
    # Parses of periodic text never synchronize, and copied training text has very long phrases.
    texts = [
        prose(2, 900),
        "ka" * 3 * WINDOW_BYTES,
        "ri",
        training_text * 3,
        "to " * WINDOW_BYTES,
    ]
    model = train_language_model(
        documents(spark, [(1, training_text, "xa")], LABELLED_SCHEMA),
        excerpt_chars=2000,
    )
    actual = [
        prediction.bits_per_byte
        for prediction in predict_languages(spark, model, texts)
    ]
    assert actual == pytest.approx([reference_bits_per_byte(text) for text in texts])


def test_trains_only_on_labelled_texts_with_letters(model):
    assert [automaton.lang for automaton in model.automata] == list(SYLLABLES)


def test_prediction_uses_full_text_of_long_document(spark, model):
    text = prose(7, 20_000, "xa") + prose(7, 200_000, "xb")
    assert [
        prediction.lang
        for prediction in predict_languages(spark, model, [text, text[:9000]])
    ] == ["xb", "xa"]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(spark, model, [None, "", " 12 !", "😀 — ½"])
    assert set(predictions) == {("und", 0.0, None)}


def test_ties_split_score_and_resolve_alphabetically(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "ka ri", "zz"), (2, "ka ri", "aa")], LABELLED_SCHEMA)
    )
    assert predict_languages(spark, tied_model, ["ri ka"])[0][:2] == ("aa", 0.5)


def test_filter_drops_other_languages_and_texts_without_letters(spark, model):
    rows = [
        (1, prose(90, 30, "xa")),
        (2, prose(90, 30, "xc")),
        (3, "これは日本語です"),
        (4, None),
    ]
    docs_df = documents(spark, rows)
    assert sort_rows(filter_by_language(docs_df, model)) == sort_rows(
        docs_df.where("doc_id <= 2")
    )
    assert sort_rows(filter_by_language(docs_df, model, languages=["xc"])) == sort_rows(
        docs_df.where("doc_id = 2")
    )


def test_edge_case_rows_and_empty_tables(spark, model):
    predictions = predict_languages(
        spark, model, [text for _, text in make_edge_case_rows()]
    )
    assert all(0 <= prediction.score <= 1 for prediction in predictions)
    empty_model = train_language_model(documents(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, empty_model, ["word"]) == [("und", 0.0, None)]
    assert predict_languages(spark, model, []) == []
    assert (
        filter_by_language(
            documents(spark, [(1, "word"), (2, "1")]), empty_model
        ).count()
        == 1
    )


def test_training_samples_texts_with_lowest_hashes(spark):
    docs_df = documents(
        spark, [(n, prose(n % 900, 9), "xa") for n in range(1200)], LABELLED_SCHEMA
    )
    lowest_hash_df = (
        docs_df.select("text", "lang").distinct().orderBy(F.xxhash64("text")).limit(25)
    )
    actual, expected = (
        train_language_model(df, texts_per_language=25).automata
        for df in (docs_df, lowest_hash_df)
    )
    assert actual[0].symbols.tolist() == expected[0].symbols.tolist()


def test_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_SAMPLE_CHARS", 100)
    with pytest.raises(ValueError, match="too large"):
        train_language_model(
            documents(spark, [(1, "word")]).withColumn("lang", F.lit("xa"))
        )


def test_identifies_language_of_held_out_documents(spark, sample_dir, sample):
    predictions = {row.doc_id: row for row in language_id(spark, sample_dir).collect()}
    assert all(
        predictions[doc.doc_id].held_out == (assign_fold(doc.doc_id, 4) == 2)
        for doc in sample
    )
    held_out = [doc for doc in sample if predictions[doc.doc_id].held_out]
    is_correct = [predictions[doc.doc_id].lang_pred == doc.lang for doc in held_out]
    assert sum(is_correct) / len(is_correct) > 0.98
