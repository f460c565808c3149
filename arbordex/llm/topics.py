"""Clusters an unlabelled corpus into topics so that a data mixture can be balanced across them.

Each document's content words are feature-hashed into a short signed vector, and the vectors are
clustered by cosine similarity (spherical k-means). Vectors are mean-centred per language first;
otherwise the clusters would just reproduce the languages. Vectors and sums are integer-valued, so
the result is independent of partitioning.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, xxhash64

from arbordex.llm.batches import (
    Batches,
    count_per_row,
    distinct_per_row,
    flatten_binary_column,
    to_list_column,
    map_text_slices,
    matrix_to_binary_column,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from arbordex.llm.words import Words
from arbordex.session import task_count_for

_DIMENSIONS = 64
_VECTOR_LENGTH = 127
_MIN_CONTENT_WORD_LENGTH = 5
_MAX_CENTRED_LANGUAGES = 4096

# Maps a batch's languages and vectors to each row's grouping key and the vector to aggregate.
_KeyFn = Callable[[pa.Array, pa.Array], tuple[pa.Array, np.ndarray]]


def word_profile(text: Column) -> Column:
    """Return a struct of the text's `n_words` and hashed word `vector`. Null text has no words."""
    profile_udf = arrow_udf(
        lambda texts: map_text_slices(_compute_word_profiles, texts, max_bytes=1 << 20),
        "struct<n_words: bigint, vector: binary>",
    )
    return profile_udf(text.cast("string"))


def fit_topic_column(profiles: DataFrame, n_topics: int, iterations: int = 4) -> Column:
    """Cluster all of `profiles` (lang, vector) and return a column that assigns each row a topic.

    Every iteration scans `profiles`, so it should be materialized. Only the 4096 most frequent
    languages are mean-centred; rows in other languages are clustered without centring.
    """
    n_tasks = task_count_for(profiles)
    profiles = profiles.select("lang", "vector")
    totals = _sum_vectors(
        profiles, _key_by_language, "string", _MAX_CENTRED_LANGUAGES, n_tasks
    )
    means = {lang: np.rint(total / count) for lang, (count, total) in totals.items()}
    seed_candidates = (
        profiles.distinct().coalesce(n_tasks).orderBy(xxhash64("lang", "vector"))
    )
    model = _TopicModel(means, np.zeros((1, _DIMENSIONS)))
    if not totals:
        return model.column()
    seeds = seed_candidates.limit(n_topics).toArrow()
    model = replace(model, centroids=model.centred(seeds["lang"], seeds["vector"]))
    for _ in range(iterations):
        totals = _sum_vectors(
            profiles, model.assign, "int", n_topics, min(n_tasks, n_topics)
        )
        model = replace(
            model, centroids=np.array([totals[key][1] for key in sorted(totals)])
        )
    return model.column()


@dataclass(frozen=True)
class _TopicModel:
    language_means: dict[str | None, np.ndarray]
    centroids: np.ndarray

    def centred(self, languages: pa.Array, vectors: pa.Array) -> np.ndarray:
        unique_langs = pc.unique(languages)
        default_mean = np.zeros(_DIMENSIONS)
        means = np.array(
            [
                self.language_means.get(lang, default_mean)
                for lang in unique_langs.to_pylist()
            ]
        )
        return (
            _to_matrix(vectors) - means[pc.index_in(languages, unique_langs).to_numpy()]
        )

    def assign(
        self, languages: pa.Array, vectors: pa.Array
    ) -> tuple[pa.Array, np.ndarray]:
        centred = self.centred(languages, vectors)
        topic_ids = (centred @ _quantize_rows(self.centroids, 1 << 20).T).argmax(axis=1)
        return pa.array(topic_ids, pa.int32()), centred

    def column(self) -> Column:
        topic_udf = arrow_udf(
            lambda languages, vectors: self.assign(languages, vectors)[0], "int"
        )
        return topic_udf("lang", "vector")


def _key_by_language(
    languages: pa.Array, vectors: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    return languages, _to_matrix(vectors)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return (
        flatten_binary_column(vectors, np.int8)[0]
        .reshape(-1, _DIMENSIONS)
        .astype(np.float64)
    )


def _quantize_rows(matrix: np.ndarray, target_norm: int) -> np.ndarray:
    """Scale each row to the target L2 norm and round to integers. Zero rows are unchanged."""
    return np.rint(
        matrix
        * target_norm
        / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    )


def _compute_word_profiles(texts: pa.Array) -> pa.StructArray:
    words = Words.of(pc.ascii_lower(texts))
    is_content = words.lengths >= _MIN_CONTENT_WORD_LENGTH
    content_offsets = lengths_to_offsets(count_per_row(is_content, words.offsets))
    hashes, offsets = distinct_per_row(
        words.hashes[is_content].view(np.int64), content_offsets
    )
    flat_indices = offsets_to_row_indices(offsets) * _DIMENSIONS + (
        hashes & (_DIMENSIONS - 1)
    )
    sums = np.bincount(flat_indices, np.sign(hashes), len(texts) * _DIMENSIONS).reshape(
        -1, _DIMENSIONS
    )
    vectors = matrix_to_binary_column(
        _quantize_rows(sums, _VECTOR_LENGTH).astype(np.int8)
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), vectors], ["n_words", "vector"]
    )


def _sum_vectors(
    profiles: DataFrame, key_fn: _KeyFn, key_type: str, limit: int, n_reducers: int
) -> dict[object, tuple[int, np.ndarray]]:
    """Return the row count and vector sum for each of the `limit` most frequent keys.

    Keys and sums are computed in one step because two Python steps need two workers per task.
    """

    def sum_batches(batches: Batches) -> Batches:
        for batch in batches:
            row_keys, matrix = key_fn(batch["lang"], batch["vector"])
            keys = pc.unique(row_keys)
            codes = pc.index_in(row_keys, keys).to_numpy()
            sums = np.column_stack(
                [np.bincount(codes, weights) for weights in (None, *matrix.T)]
            )
            offsets = np.arange(len(keys) + 1) * sums.shape[1]
            yield pa.record_batch(
                {"key": keys, "sums": to_list_column(sums.ravel(), offsets)}
            )

    totals = array(*(F.sum(col("sums")[i]) for i in range(1 + _DIMENSIONS)))
    rows = (
        profiles.mapInArrow(sum_batches, f"key {key_type}, sums array<double>")
        .groupBy("key")
        .agg(totals.alias("sums"))
        .coalesce(n_reducers)
        .orderBy(col("sums")[0].desc(), "key")
        .take(limit)
    )
    return {row.key: (int(row.sums[0]), np.array(row.sums[1:])) for row in rows}
