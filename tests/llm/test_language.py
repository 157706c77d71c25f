"""Tests for language identification on held-out texts, including with saturated filters."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    make_document,
    create_documents_df,
    edge_case_documents,
    random_text,
    records,
    read_table_rows,
)
from txrisk.llm import queries
from txrisk.llm.language import identify_languages, fit_language_filters

# Ten synthetic languages, too many for a one-byte bitmask. Adjacent alphabets overlap by half.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzäöüñçéжя"[3 * n : 3 * n + 6] for n in range(10)
}


def make_training_documents(n_words: int = 3000) -> list[dict]:
    languages = enumerate(ALPHABETS.items())
    return [
        make_document(n, random_text(n, n_words, alphabet), lang=lang)
        for n, (lang, alphabet) in languages
    ]


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table_rows(data_dir)}
    predictions = records(queries.document_languages(spark, data_dir))
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(correct) > 100 and np.mean(correct) >= 0.97


def test_corrects_for_false_positives_in_saturated_filters(spark):
    filters = fit_language_filters(
        create_documents_df(spark, make_training_documents()), slot_bits=13
    )
    assert filters.false_positive_rates.min() > 0.3
    unseen_hit_rates, _ = filters.hit_shares(
        pa.array([random_text(50, 5000, "αβγδεζηθικλμνξ")])
    )
    assert unseen_hit_rates.max() < 0.06
    texts = [random_text(99, 200, alphabet).upper() for alphabet in ALPHABETS.values()]
    assert filters.predict(pa.array(texts)).field("lang_pred").to_pylist() == list(
        ALPHABETS
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_texts(spark):
    bilingual_doc = make_document(
        1,
        random_text(1, 20_000, ALPHABETS["l0"])
        + random_text(2, 60_000, ALPHABETS["l9"]),
    )
    rows = [
        *edge_case_documents(),
        bilingual_doc,
        make_document(2, "12 + 34 = 46 \U0001f600"),
    ]
    filters = fit_language_filters(
        create_documents_df(spark, make_training_documents() + edge_case_documents())
    )
    predictions = records(
        identify_languages(create_documents_df(spark, rows), filters).drop("text")
    )
    assert [row["doc_id"] for row in predictions] == [row["doc_id"] for row in rows]
    for row, prediction in zip(rows, predictions):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (prediction["lang_pred"] != "und") == has_letter and 0 <= prediction[
            "score"
        ] <= has_letter
    assert predictions[-2]["lang_pred"] == "l9"


def test_tie_break_prefers_language_with_more_training_text(spark):
    rows = [
        make_document(1, "same words", lang="a"),
        make_document(2, "same words " * 2, lang="b"),
    ]
    prediction = (
        fit_language_filters(create_documents_df(spark, rows))
        .predict(pa.array(["same"]))[0]
        .as_py()
    )
    assert prediction == {"lang_pred": "b", "score": pytest.approx(0.5)}


def test_predicts_undetermined_without_training_data(spark):
    filters = fit_language_filters(create_documents_df(spark, []))
    assert identify_languages(create_documents_df(spark, []), filters).isEmpty()
    assert (
        identify_languages(
            create_documents_df(spark, make_training_documents(5)), filters
        )
        .first()
        .lang_pred
        == "und"
    )
