"""Tests for Hamming search and cosine nearest neighbours against brute-force references."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from arbordex.llm.binary_codes import MultiIndex, hamming_distances, fit_rotation
from arbordex.llm.neighbours import HammingIndex

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize("n_codes", [0, 3, 700, 9000])
def test_multi_index_finds_all_codes_within_radius(n_codes):
    rng = np.random.default_rng(n_codes)
    flips = rng.random((n_codes, 128)) < rng.random((n_codes, 1))
    query = rng.integers(0, 1 << 63, 2).view(np.uint64)
    codes = np.packbits(flips, axis=1).view(np.uint64).reshape(-1, 2) ^ query
    index = MultiIndex(codes)
    distances = flips.sum(axis=1)
    assert hamming_distances(codes, query).tolist() == distances.tolist()
    for radius in (0, 1, 10, 11, 12, 37, 64, 128):
        assert (
            index.within(query, radius).tolist()
            == np.flatnonzero(distances <= radius).tolist()
        )
    search_radius = np.sort(distances)[4] + 9 if n_codes > 4 else 128
    assert (
        sorted(index.near(query, 5, 9))
        == np.flatnonzero(distances <= search_radius).tolist()
    )


def test_learned_rotation_quantizes_better_than_random_rotation():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2000, 8)) * np.arange(1, 9)
    learned = fit_rotation(points, rng)
    baseline = np.linalg.qr(rng.random((8, 8))).Q
    assert learned @ learned.T == pytest.approx(np.eye(8))
    assert np.abs(points @ learned).sum() > np.abs(points @ baseline).sum()


@pytest.mark.parametrize("cluster_spread", [0, 2])
def test_recall_against_brute_force(spark, cluster_spread):
    rng = np.random.default_rng(1)
    centroids = cluster_spread * (1 + rng.standard_normal((40, 48)))
    matrix = rng.standard_normal((4000, 48)) + centroids[np.arange(4000) % 40]
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    index = HammingIndex.build(vectors, shard_rows=1500)
    results = index.search(vectors.filter(col("vec_id") % 37 == 0)).collect()

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(4000)
    expected = {
        (q, v)
        for q in range(0, 4000, 37)
        for v in np.argsort(-similarities[q])[:5].tolist()
    }
    assert index.table.count() == 4000 and len(results) == len(expected)
    assert len(
        expected & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.95 * len(expected)
    assert [row.score for row in results] == pytest.approx(
        [similarities[row.query_id, row.vec_id] for row in results], abs=1e-14
    )
    assert results == sorted(results, key=lambda row: (row.query_id, -row.score))


def test_reported_recall_matches_brute_force(spark):
    matrix = np.random.default_rng(2).standard_normal((300, 32))
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    index = HammingIndex.build(vectors)
    zero_margin_index = replace(index, model=replace(index.model, margin=0))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = np.argsort(3 * np.eye(300) - unit_vectors @ unit_vectors.T)[:, :5]
    hits = sum(
        row.vec_id in expected[row.query_id]
        for row in zero_margin_index.search(vectors).collect()
    )
    assert hits < expected.size
    assert zero_margin_index.recall(vectors) == pytest.approx(hits / expected.size)


def test_index_deduplicates_heavily_repeated_id(spark):
    vectors = spark.range(3000).selectExpr(
        "if(id < 9, id, 9) AS vec_id", "array(cast(id AS double), 1d) AS embedding"
    )
    indexed = (
        HammingIndex.build(vectors, shard_rows=64).table.orderBy("vec_id").collect()
    )
    assert [row.vector for row in indexed] == [[n, 1] for n in range(10)]


def test_identical_vectors_are_ranked_by_id(spark):
    rows = [
        (n, [1.0, 2.0, 3.0] if n % 3 == 0 else [float(n), -1.0, 0.5])
        for n in range(300)
    ]
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    results = (
        HammingIndex.build(vectors, shard_rows=64)
        .search(vectors.filter("vec_id = 6"))
        .collect()
    )
    assert [(row["rank"], row.vec_id) for row in results] == list(
        enumerate([0, 3, 9, 12, 15], 1)
    )


def test_invalid_vectors_are_ignored(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [-inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        (2, [-1e-300, 0.0]),
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS vector", "1 AS code"
    )
    results = HammingIndex.build(vectors).search(vectors).collect()
    assert [row[:3] for row in results if row.query_id == 0] == [(0, 1, 1), (0, 2, 2)]
    assert [row.score for row in results[:2]] == pytest.approx([0.5**0.5, -1])
    assert [row.query_id for row in results] == [0, 0, 1, 1, 2, 2]


def test_empty_input_returns_no_neighbours(spark):
    vectors = spark.createDataFrame([], VECTORS_SCHEMA)
    assert HammingIndex.build(vectors).search(vectors).isEmpty()
