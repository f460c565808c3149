"""Test held-out accuracy and rejection in language ID. The unit tests use synthetic languages."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from arbordex.llm import queries
from arbordex.llm.language_id import (
    NgramVectorizer,
    fit_language_model,
    filter_identified_documents,
)
from tests.helpers import collect_multiset
from tests.llm.corpus import make_documents, generate_words, with_clashing_columns

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Language `two` is written in either of two alphabets, so a single centroid cannot represent it.
ALPHABETS = [
    ("one", "aeioukt"),
    ("two", "aeiousrn"),
    ("two", "αβγδεζ"),
    ("three", "aeöüschz"),
]


def generate_labelled_rows(seed, rows_per_alphabet):
    rng = random.Random(seed)
    return [
        (
            doc_id,
            " ".join(generate_words(rng, rng.choice([8, 30, 200]), alphabet)),
            lang,
        )
        for doc_id, (lang, alphabet) in enumerate(rows_per_alphabet * ALPHABETS)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_rows(6, 60) + [
        (None, None, "one"),
        (None, "123", "four"),
        (None, "abc", None),
    ]
    return fit_language_model(
        spark.createDataFrame(2 * rows, LABELLED_SCHEMA), sample_per_language=50
    )


def predict_languages(spark, model, texts):
    rows = (
        make_documents(spark, texts)
        .select("doc_id", model.predict(col("text")))
        .collect()
    )
    return [prediction for _, prediction in sorted(rows)]


def test_ngram_counts_cover_each_full_text_independently():
    texts = ["Ab, ab", None, "", "xyz " * 400_000 + "q"]
    counts = NgramVectorizer(orders=(2,), bits=20).counts(pa.array(texts))
    for text, row in zip(texts, counts):
        padded = f" {(text or '').lower().replace(',', ' ')} "
        bigrams = Counter(a + b for a, b in zip(padded, padded[1:]) if a + b != "  ")
        assert sorted(row[np.flatnonzero(row)]) == sorted(bigrams.values())


def test_unseen_texts_are_identified_and_accepted(spark, model):
    _, texts, languages = zip(*generate_labelled_rows(7, 25))
    predictions = predict_languages(spark, model, texts)
    assert tuple(row.lang for row in predictions) == languages
    assert not any(row.rejected for row in predictions) and all(
        0 < row.score <= 1 for row in predictions
    )
    assert model.languages.count("two") > 1 and "four" not in model.languages


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    unknown_text = " ".join(generate_words(random.Random(8), 200, "жщяюдлbdfw"))
    unknown_pred, *no_letter_preds = predict_languages(
        spark, model, [unknown_text, None, "", "12 + 3 … 😀"]
    )
    assert unknown_pred.rejected and unknown_pred.lang in model.languages
    assert no_letter_preds == 3 * [("und", 0.0, True)]


def test_filter_preserves_columns_and_fills_null_languages(spark, model):
    text = generate_labelled_rows(9, 1)[0][1]
    rows = [
        (1, text, "given"),
        (1, text, "given"),
        (None, text, None),
        (3, None, "one"),
    ]
    documents = with_clashing_columns(
        spark.createDataFrame(rows, LABELLED_SCHEMA), "row", "found"
    )
    filtered = filter_identified_documents(documents, model)
    assert filtered.columns == documents.columns
    assert collect_multiset(filtered, "doc_id", "lang") == {
        (1, "given"): 2,
        (None, "one"): 1,
    }


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        spark.createDataFrame([(1, "abc", "y"), (2, "abc", "x")], LABELLED_SCHEMA)
    )
    assert predict_languages(spark, tied_model, ["abc"])[0].lang == "x"


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert predict_languages(spark, empty_model, ["text", "1"]) == [
        ("und", 0, False),
        ("und", 0, True),
    ]


def test_held_out_accuracy_on_sample_corpus(spark, larger_sample_dir):
    documents = queries.read_table(spark, larger_sample_dir, "documents")
    labels = queries.read_table(spark, larger_sample_dir, "labels")
    predictions = queries.centroid_languages(spark, larger_sample_dir)
    results = (
        predictions.join(documents, "doc_id").join(labels, "doc_id", "left").toPandas()
    )
    assert (results.lang == results.lang_pred)[results.held_out].mean() >= 0.98
    assert results.rejected[results.quality == 1].mean() <= 0.01
