"""Tests for the LDA topic model, using MLlib as the reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from arbordex import schemas
from arbordex.models import lda, topic_inference, topics
from arbordex.models.lda import TopicModel
from arbordex.models.topic_inference import TermSets, infer_mixtures
from arbordex.storage.workspace import materialize
from tests.helpers import make_citation, collect_dict, make_vocabulary

N_TERMS = 120


def generate_term_sets(count):
    """Generate term sets. The first has all terms but one; the rest each sample from a third."""
    rng = random.Random(0)
    samples = (
        rng.sample(range(n % 3, N_TERMS - 1, 3), rng.randint(1, 12))
        for n in range(1, count)
    )
    return [list(range(N_TERMS - 1)), *map(sorted, samples)]


@pytest.mark.parametrize("count", [1, 400])
def test_model_and_topic_mixtures_match_mllib(spark, count):
    rows = [
        (pmid, terms, Vectors.sparse(N_TERMS, dict.fromkeys(terms, 1.0)))
        for pmid, terms in enumerate(generate_term_sets(count))
    ]
    corpus_df = materialize(
        spark.createDataFrame(rows, ["pmid", "terms", "features"]).coalesce(3)
    )
    mllib_model = LDA(
        k=5, maxIter=6, subsamplingRate=1.0, learningOffset=1, seed=0
    ).fit(corpus_df)
    terms_df = corpus_df.select("pmid", "terms")
    model = TopicModel.fit(terms_df, N_TERMS, topics=5, passes=6)
    assert model.term_counts == pytest.approx(
        mllib_model.topicsMatrix().toArray(), rel=1e-9
    )
    assert model.prior == pytest.approx(
        mllib_model.estimatedDocConcentration().toArray(), rel=1e-9
    )
    expected_mixtures = collect_dict(
        mllib_model.transform(corpus_df), "pmid", "topicDistribution"
    )
    assert collect_dict(model.mixtures(terms_df), "pmid", "mixture") == {
        pmid: pytest.approx(list(mixture), rel=1e-9)
        for pmid, mixture in expected_mixtures.items()
    }


def test_batch_inference_is_vectorized_and_matches_per_document_inference(monkeypatch):
    rng = np.random.default_rng(0)
    term_sets = generate_term_sets(2000)
    params = (
        rng.gamma(0.3, size=(N_TERMS, 20)),
        np.full(20, 0.05),
        rng.gamma(100, 0.01, 20),
    )
    unbatched = [
        infer_mixtures(TermSets.of(pa.array([terms])), *params)[0]
        for terms in term_sets[:100]
    ]
    batch_sizes = []
    exp_digamma = topic_inference._exp_digamma
    monkeypatch.setattr(
        topic_inference,
        "_exp_digamma",
        lambda x: batch_sizes.append(len(x)) or exp_digamma(x),
    )
    batched = infer_mixtures(TermSets.of(pa.array(term_sets)), *params)
    assert batched[:100] == pytest.approx(np.array(unbatched), rel=1e-9)
    assert np.mean(batch_sizes) > 50


def test_coalesce_batches_preserves_rows_and_bounds_chunk_size(monkeypatch):
    monkeypatch.setattr(lda, "_CHUNK_ROWS", 10)
    batches = pa.table({"pmid": range(27)}).to_batches(max_chunksize=4)
    chunks = [
        chunk["pmid"].to_pylist() for chunk in lda._coalesce_batches(iter(batches))
    ]
    assert chunks == [list(range(12)), list(range(12, 24)), [24, 25, 26]]


def test_training_passes_and_final_inference_use_arrow_batches(
    spark, store, monkeypatch
):
    citations = spark.createDataFrame(
        [make_citation(n, ["D1"]) for n in range(50)], schemas.CITATIONS
    )
    row_counts = []
    map_in_arrow = type(citations).mapInArrow

    def map_in_arrow_spy(df, *args):
        row_counts.append(df.count())
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(citations), "mapInArrow", map_in_arrow_spy)
    topics.fit_topics(
        store, citations, make_vocabulary(spark, ("D1", None, "A.1")), passes=2
    )
    assert row_counts == [pytest.approx(50, abs=25), pytest.approx(50, abs=25), 50]
    assert topics.get_article_topics(store).count() == 50
