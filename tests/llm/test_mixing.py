"""Tests that raking matches the target marginals and sampling follows its probabilities."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from arbordex.llm.mixing import (
    MixtureConfig,
    compute_sampling_decisions,
    sample_mixture,
)
from arbordex.llm.raking import Raking, compute_feasible_targets
from tests.helpers import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    with_clashing_columns,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
TARGETS = {
    "source": {"hot": 1, "b": 1, "c": 1, None: 1},
    "lang": {"x": 0.6, "y": 0.4},
    "topic": {0: 0.5, 1: 0.3, 2: 0.2},
}

rake = Raking().rake


def test_raking_matches_marginals_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    rows = np.array([0, 0, 1, 1])
    columns = np.array([0, 1, 0, 1])
    sampled = tokens * rake(
        tokens, [rows, columns], [np.array([30, 70]), np.array([50, 50])]
    )
    assert np.bincount(rows, sampled) == pytest.approx([30, 70])
    assert np.bincount(columns, sampled) == pytest.approx([50, 50])
    assert sampled[0] * sampled[3] / (sampled[1] * sampled[2]) == pytest.approx(6)


def test_raking_redistributes_shortfall_of_saturated_cell():
    tokens = np.array([10.0, 1000, 1000, 1000])
    rows = np.array([0, 0, 1, 1])
    columns = np.array([0, 1, 0, 1])
    probabilities = rake(tokens, [rows, columns], 2 * [np.array([800, 1000])])
    assert probabilities[0] == 1
    assert np.bincount(rows, tokens * probabilities) == pytest.approx([800, 1000])


def test_conflicting_targets_are_logged(caplog):
    groups = np.array([0, 1])
    probabilities = rake(
        np.array([9.0, 9]), [groups, groups], [np.array([1, 3]), np.array([3, 1])]
    )
    assert probabilities == pytest.approx([3 / 9, 1 / 9])
    assert "conflict" in caplog.text


def test_feasible_targets_are_capped_at_available_tokens():
    targets = compute_feasible_targets(
        np.array([1.0, 1, 2, 0]), np.array([10.0, 500, 500, 500]), 310
    )
    assert targets == pytest.approx([10, 100, 200, 0])


def test_sample_matches_target_shares(spark, without_broadcasts):
    documents = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "if(pmod(hash(id, 1), 4) = 0, 'y', 'x') AS lang",
        "array('hot', 'hot', 'hot', 'b', 'c', NULL, 'unwanted')[pmod(hash(id, 2), 7)] AS source",
    )
    overrides = {"n_tokens": col("doc_id") % 7 + 1, "topic": col("doc_id") % 3}
    decisions = compute_sampling_decisions(
        documents, MixtureConfig(0.2, TARGETS), **overrides
    ).toPandas()
    budget = 0.2 * decisions.n_tokens.sum()
    for dimension, shares in TARGETS.items():
        for value, share in shares.items():
            group = decisions[decisions[dimension].isin([value])]
            target_tokens = budget * share / sum(shares.values())
            assert (group.n_tokens * group.probability).sum() == pytest.approx(
                target_tokens
            )
            assert group.n_tokens[group.sampled].sum() == pytest.approx(
                target_tokens, rel=0.07
            )
    assert not decisions.sampled[decisions.source == "unwanted"].any()


def test_topics_cluster_by_subject_not_language(spark):
    rng = random.Random(4)
    subjects, languages = ([generate_words(rng, n) for _ in range(2)] for n in (30, 90))
    rows = [
        (
            n,
            " ".join(rng.sample(subjects[n % 2], 20) + languages[n // 50]),
            str(n // 50),
            "s",
        )
        for n in range(100)
    ]
    decisions = compute_sampling_decisions(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), MixtureConfig(n_topics=2)
    )
    assert sorted(collect_multiset(decisions, col("doc_id") % 2, "topic")) in (
        [(0, 0), (1, 1)],
        [(0, 1), (1, 0)],
    )


def test_sampling_edge_case_rows_is_independent_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 300_000]
    rows = [
        (n, text, [None, "x"][n % 2], [None, "a", "b"][n % 3])
        for n, text in enumerate(texts)
    ]
    rows = 2 * [*rows, (None, None, None, None)]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    documents = with_clashing_columns(documents, "topic", "draw", "row")
    decisions = compute_sampling_decisions(documents).collect()
    assert sorted(row.n_tokens for row in decisions) == sorted(
        len(split_words(r[1])) for r in rows
    )
    assert all(0 <= row.probability <= 1 for row in decisions)
    sample = sample_mixture(documents.repartition(2))
    assert sample.columns == documents.columns
    assert collect_multiset(sample, "doc_id") == {
        (row.doc_id,): 2 for row in decisions if row.sampled
    }


def test_distributed_raking_matches_local_raking(spark, caplog):
    rng = random.Random(5)
    sizes = {"hot": 9000, "b": 900, "c": 9, None: 700, "unwanted": 500, "empty": 0}
    rows = [
        (source, lang, rng.randint(size // 9, size))
        for source, size in sizes.items()
        for lang in ("x", "y", None)
    ]
    cells = spark.createDataFrame(rows, "source string, lang string, n_tokens bigint")
    targets = {"source": TARGETS["source"] | {"empty": 1, "absent": 5}, "lang": 0.3}
    local, distributed = (
        {
            row[:3]: row.probability
            for row in raking.calibrate(cells, targets, 0.2).collect()
        }
        for raking in (Raking(max_sweeps=3), Raking(max_sweeps=3, local_cells=4))
    )
    assert {0, 1} < set(local.values())
    assert distributed == pytest.approx(local, rel=1e-12)
    assert len(caplog.messages) == 2 and len(set(caplog.messages)) == 1


def test_mixing_handles_more_sources_than_local_cell_limit(spark, without_broadcasts):
    documents = spark.createDataFrame(
        [(n, "", "x", str(n)) for n in range(5)], DOCUMENTS_SCHEMA
    )
    config = MixtureConfig(0.5, {"source": 0}, raking=Raking(local_cells=4))
    decisions = compute_sampling_decisions(
        documents, config, 2 ** col("doc_id"), topic=lit(0)
    )
    weighted_tokens = [
        row.n_tokens * row.probability for row in decisions.orderBy("doc_id").collect()
    ]
    assert weighted_tokens == pytest.approx([1, 2, 4, 4.25, 4.25])


def test_empty_input_returns_empty_sample(spark):
    assert sample_mixture(spark.createDataFrame([], DOCUMENTS_SCHEMA)).isEmpty()
