"""Tests for document statistics and the quality model's accuracy and monotonic constraints."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from arbordex.llm import quality, queries
from arbordex.llm.boosted_trees import fit_forest
from tests.helpers import collect_multiset
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_clashing_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def noisy_points():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    signal = features[:, 0] - features[:, 1] + 0.3 * np.sin(9 * features).sum(axis=1)
    return features, (signal + rng.normal(0, 0.1, 4000) > 0.2).astype(int)


def test_statistics_match_python_reference(spark):
    rng = random.Random(11)
    fragments = ["a", "b", "A", "é#", "|", " ", " ", " ", "\n", "\n", "\r", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(300)] + EDGE_CASE_TEXTS
    texts += [" ".join(generate_words(rng, 150_000, "ab")), "a b c", "a b c"]
    rows = [*enumerate(texts), (None, "no id"), (0, "")]
    documents = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "n_words", "counts"
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = Counter((doc_id, *reference_statistics(text)) for doc_id, text in rows)
    assert (
        collect_multiset(quality.compute_document_statistics(documents), *columns)
        == expected
    )


def test_unconstrained_forest_is_accurate_on_held_out_rows(noisy_points):
    features, labels = noisy_points
    forest = fit_forest(features[:3000], labels[:3000], [0, 0, 0])
    assert np.mean((forest.probabilities(features[3000:]) > 0.5) == labels[3000:]) > 0.9


def test_monotonic_constraints_hold_on_non_monotonic_data(noisy_points):
    forest = fit_forest(*noisy_points, [1, -1, 0])

    def prediction_deltas(feature):
        grid = np.repeat(noisy_points[0][:60, None, :], 200, axis=1)
        grid[:, :, feature] = np.linspace(-0.1, 1.1, 200)
        return np.diff(forest.probabilities(grid.reshape(-1, 3)).reshape(60, 200))

    assert prediction_deltas(0).min() >= 0 < prediction_deltas(0).max()
    assert prediction_deltas(1).max() <= 0 > prediction_deltas(1).min()
    assert prediction_deltas(2).min() < 0 < prediction_deltas(2).max()


def test_falls_back_to_base_rules_without_valid_labels(spark):
    words = [f"w{n}" for n in range(50)]
    word_lists = [
        words,
        words[:49],
        words[:30] + 30 * ["x"],
        words[:29] + 31 * ["x"],
        [],
    ]
    statistics = quality.compute_document_statistics(
        make_documents(spark, map(" ".join, word_lists))
    )
    labels = spark.createDataFrame([(0, None), (None, 0), (99, 0)], LABELS_SCHEMA)
    scored = quality.score_quality(
        statistics, quality.fit_quality_model(statistics, labels)
    )
    assert [row.kept for row in sorted(scored.collect())] == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_empty_input_returns_no_scores(spark):
    statistics = quality.compute_document_statistics(make_documents(spark, []))
    forest = quality.fit_quality_model(
        statistics, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert quality.score_quality(statistics, forest).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, larger_sample_dir):
    documents = queries.read_table(spark, larger_sample_dir, "documents")
    labels = queries.read_table(spark, larger_sample_dir, "labels")
    statistics = quality.compute_document_statistics(documents)
    is_held_out = col("doc_id") % 3 == 0
    forest = quality.fit_quality_model(
        statistics, labels.union(labels).where(~is_held_out)
    )
    scored = quality.score_quality(statistics.where(is_held_out), forest)
    rows = scored.join(labels, "doc_id").toPandas()
    assert ((rows.score >= 0.5) == (rows.quality == 1)).mean() >= 0.97
