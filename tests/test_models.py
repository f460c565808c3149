"""Evaluate models on held-out articles or on synthetic data with known structure."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, transform, translate, when

from arbordex import schemas
from arbordex.models import (
    embeddings,
    fields,
    heading_suggestions,
    major_topics,
    topics,
)
from arbordex.models.subtree_classifier import classify_articles, subtree_classifier
from arbordex.sources.tables import Tables
from tests import brute_force
from tests.helpers import make_citation, collect_dict, make_vocabulary

THEMES = [[f"T{theme}D{number}" for number in range(10)] for theme in range(3)]


@pytest.fixture
def tables(spark, larger_sample_dir):
    return Tables(spark, larger_sample_dir)


@pytest.fixture
def themed(spark):
    """Return citations, each from one of three themes, and a vocabulary with a branch per descriptor."""
    rng = random.Random(0)
    rows = [make_citation(pmid, rng.sample(THEMES[pmid % 3], 5)) for pmid in range(600)]
    vocabulary_rows = [
        (descriptor, None, f"{descriptor}.1")
        for theme in THEMES
        for descriptor in theme
    ]
    return spark.createDataFrame(rows, schemas.CITATIONS), make_vocabulary(
        spark, *vocabulary_rows
    )


def read_quality_metrics(store):
    return collect_dict(store.read("quality"), "measure", "value")


def test_subtree_classifier_auc_on_held_out_articles(store, tables):
    rows = classify_articles(store, tables.citations, tables.vocabulary).collect()
    auc = brute_force.area_under_roc([row for row in rows if row.data_split == "test"])
    assert auc > 0.75
    assert read_quality_metrics(store) == {
        "area_under_roc": pytest.approx(auc, abs=0.005)
    }


def test_subtree_classifier_labels_and_scores_all_edge_case_articles(
    spark, awkward_dir
):
    edition = brute_force.Edition.read(awkward_dir, "vocabulary")
    expected = Counter()
    for pmid, descriptors in brute_force.article_descriptors(awkward_dir).items():
        label = any(node.startswith("A11.") for node in edition.nodes_of(descriptors))
        split = "train" if pmid % 5 else "test"
        expected[(pmid, split, label) if descriptors else (pmid, "unindexed", None)] = 1
    rows = subtree_classifier(spark, awkward_dir).collect()
    assert Counter(row[:3] for row in rows) == expected
    assert all(0 <= row.score <= 1 for row in rows)


def test_suggestions_outperform_most_frequent_descriptor_baseline(store, tables):
    articles = brute_force.article_descriptors(tables.folder)
    train_counts = Counter(
        d for pmid, descriptors in articles.items() if pmid % 5 for d in descriptors
    )
    most_frequent = {descriptor for descriptor, _ in train_counts.most_common(5)}
    baseline_hits = sum(
        len(descriptors & most_frequent)
        for pmid, descriptors in articles.items()
        if pmid % 5 == 0
    )
    suggestions = heading_suggestions.suggest_headings(
        store, tables.citations, tables.vocabulary
    )
    rows = suggestions.collect()
    hits = sum(row.descriptor_ui in articles[row.pmid] for row in rows)
    assert hits > 2 * baseline_hits
    assert {row.descriptor_ui for row in rows} <= train_counts.keys()
    metrics = read_quality_metrics(store)
    assert metrics["hit_rate"] / metrics["baseline_hit_rate"] == pytest.approx(
        hits / baseline_hits
    )


def test_word_with_high_document_frequency_still_predicts_descriptor(
    spark, store, themed
):
    def make_article(pmid):
        has_keyword = pmid % 4 == 0
        descriptors = THEMES[0][:6] + has_keyword * ["T1D0"]
        return make_citation(
            pmid, descriptors, title="planted" if has_keyword else "other"
        )

    citations = spark.createDataFrame(
        list(map(make_article, range(200))), schemas.CITATIONS
    )
    suggestions = heading_suggestions.suggest_headings(
        store, citations, themed[1], limit=7
    )
    scores = collect_dict(suggestions.filter("descriptor_ui = 'T1D0'"), "pmid", "score")
    assert {pmid for pmid, score in scores.items() if score > 0.9} == set(
        range(0, 200, 20)
    )


def test_edge_case_articles_get_five_distinct_ranked_suggestions(spark, awkward_dir):
    suggestions = defaultdict(list)
    for row in (
        heading_suggestions.heading_suggestions(spark, awkward_dir)
        .sort("place")
        .collect()
    ):
        suggestions[row.pmid].append(row)
    articles = brute_force.article_descriptors(awkward_dir)
    assert suggestions.keys() == {
        pmid
        for pmid, descriptors in articles.items()
        if pmid % 5 == 0 or not descriptors
    }
    for rows in suggestions.values():
        assert [row.place for row in rows] == [1, 2, 3, 4, 5]
        assert len({row.descriptor_ui for row in rows}) == 5
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_major_topic_model_auc_on_held_out_headings(store, tables):
    rows = major_topics.score_major_topics(
        store, tables.citations, tables.vocabulary
    ).collect()
    auc = brute_force.area_under_roc([row for row in rows if row.data_split == "test"])
    assert auc > 0.7
    assert read_quality_metrics(store) == {
        "area_under_roc": pytest.approx(auc, abs=0.005)
    }


def test_held_out_labels_do_not_leak_into_major_topic_scores(spark, store, awkward_dir):
    tables = Tables(spark, awkward_dir)
    flipped_headings = transform(
        "headings",
        lambda h: h.withField("major_topic", translate(h["major_topic"], "YN", "NY")),
    )
    headings = when(col("pmid") % 5 == 0, flipped_headings).otherwise(col("headings"))
    flipped_citations = tables.citations.withColumn("headings", headings)

    def compute_scores(citations):
        rows = major_topics.score_major_topics(
            store, citations, tables.vocabulary
        ).collect()
        assert all(
            (row.data_split == "unflagged") == (row.label is None) for row in rows
        )
        return {row[:2]: row.score for row in rows}

    assert compute_scores(flipped_citations) == pytest.approx(
        compute_scores(tables.citations)
    )


@pytest.mark.parametrize("name", ["awkward_dir", "larger_sample_dir"])
def test_subject_clusters_are_compact_with_exact_centroid_distances(
    spark, request, name
):
    folder = request.getfixturevalue(name)
    edition = brute_force.Edition.read(folder, "vocabulary")
    nodes = {
        p: edition.nodes_of(descriptors)
        for p, descriptors in brute_force.article_descriptors(folder).items()
    }
    branches = sorted(
        {
            node
            for article_nodes in nodes.values()
            for node in article_nodes
            if "." not in node
        }
    )
    rows = fields.article_subject_clusters(spark, folder).collect()
    assert sorted(row.pmid for row in rows) == sorted(
        p for p in nodes if nodes[p] & set(branches)
    )

    vectors = np.array(
        [[branch in nodes[row.pmid] for branch in branches] for row in rows], float
    )
    cluster_ids, assignments = np.unique(
        [row.cluster_no for row in rows], return_inverse=True
    )
    centroids = np.array(
        [vectors[assignments == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]
    assert set(cluster_ids) <= set(range(20))
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) > 0.95
    assert (
        assigned_distances.sum() < 0.88 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_embeddings_group_descriptors_by_theme(themed):
    citations, vocabulary = themed
    vectors = embeddings.fit_embeddings(citations, vocabulary, dimensions=4)
    assert [
        np.linalg.norm(row.embedding) for row in vectors.collect()
    ] == pytest.approx([1] * 30)
    for descriptor, *expected_neighbors in THEMES:
        related = embeddings.find_related_subjects(
            vectors, vocabulary, descriptor, limit=9
        )
        assert {row.descriptor_ui for row in related.collect()} == set(
            expected_neighbors
        )


def test_topic_model_separates_themes(store, themed):
    topics.fit_topics(store, *themed, topics=6)
    rows = topics.get_article_topics(store).collect()
    assert [sum(row.mixture) for row in rows] == pytest.approx([1] * 600)
    assert all(
        set(row.topic_descriptors.split()) <= set(THEMES[row.pmid % 3]) for row in rows
    )


@pytest.mark.parametrize(
    "model",
    [
        subtree_classifier,
        heading_suggestions.heading_suggestions,
        major_topics.major_topic_model,
        fields.article_subject_clusters,
        embeddings.descriptor_embeddings,
        topics.heading_topic_model,
    ],
)
def test_empty_catalogue_returns_empty_result(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []
