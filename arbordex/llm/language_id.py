"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented by an L2-normalized TF-IDF vector of hashed byte n-grams. The vectors are
clustered per language, so different registers and spellings get their own centroids. A text is
*rejected* if it is much farther from its nearest centroid than labelled texts of that language and
similar length are, which indicates an unknown language or non-linguistic content.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    length,
    lit,
    nullif,
    octet_length,
    struct,
)

from arbordex.llm.batches import (
    Batches,
    flatten_binary_column,
    map_text_slices,
    matrix_to_binary_column,
    iter_text_slices,
)
from arbordex.llm.sampling import bounded_sample_per_group, in_one_wave

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = "struct<lang: string, score: double, rejected: boolean>"
_LENGTH_BUCKETS = 33
_CLUSTERING_STEPS = 10
_DENSE_CELLS = 1 << 20
_HASHING_BYTES = 1 << 18
_PADDING = "   "


@dataclass(frozen=True)
class NgramVectorizer:
    """Hashes the byte n-grams (n <= 4) of lowercased UTF-8 text into 2 ** `bits` count features.

    ASCII characters other than letters are treated as spaces, and all-space n-grams are ignored.
    """

    orders: tuple[int, ...] = (2, 3, 4)
    bits: int = 14

    @property
    def size(self) -> int:
        return 1 << self.bits

    @property
    def run_bounds(self) -> dict[str, int]:
        """The row and byte limits for each slice of texts to vectorize."""
        return {
            "max_rows": max(_DENSE_CELLS >> self.bits, 1),
            "max_bytes": _HASHING_BYTES,
        }

    def counts(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the n-gram count matrix, with one row per text."""
        # Padding ensures that any n-gram spanning two texts contains only spaces.
        lowercased = pc.utf8_lower(texts.cast(pa.string()))
        data, offsets = flatten_binary_column(
            pc.binary_join_element_wise(_PADDING, lowercased, _PADDING, "")
        )
        keep_mask = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
        data = np.append(
            np.where(keep_mask, data, ord(" ")), np.full(4, ord(" "), np.uint8)
        )
        byte_windows = np.ndarray(len(data) - 4, "<u4", data, strides=1)
        row_starts = np.arange(len(texts)) << self.bits
        counts = np.zeros(len(texts) << self.bits, np.float32)
        for start in range(0, len(byte_windows), 2 * _HASHING_BYTES):
            ngrams = byte_windows[start : start + 2 * _HASHING_BYTES].copy()
            row_offsets = np.repeat(
                row_starts, np.diff(offsets.clip(start, start + len(ngrams)))
            )
            counts += np.bincount(
                (self._features(ngrams) + row_offsets).ravel(), minlength=len(counts)
            )
        counts = counts.reshape(-1, self.size)
        counts[:, self._features(np.frombuffer(b"    ", "<u4")).ravel()] = 0
        return counts

    def _features(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a multiplicative hash of the first n bytes of each 4-gram, for each order n."""
        masks = np.array([[(1 << 8 * order) - 1] for order in self.orders], np.uint32)
        return ((ngrams & masks) * np.uint32(0x9E3779B1)) >> np.uint32(32 - self.bits)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages and minimum cosine similarity per text length bucket."""

    space: NgramVectorizer
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least_cosines: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the nearest `lang`, its cosine `score` in [0, 1], and `rejected`.

        Texts are never truncated. A null text or one without letters is `und`, scores 0 and is
        rejected. Ties are broken by language name. A model fitted on no data predicts `und` for
        every text and rejects only those without letters.
        """
        predict_udf = arrow_udf(
            lambda texts: map_text_slices(
                self._predict, texts, **self.space.run_bounds
            ),
            _PREDICTION_SCHEMA,
        )
        # Mark as nondeterministic, or Spark would run it for a filter and again for each field read.
        return predict_udf.asNondeterministic()(text.cast("string"))

    def vectors(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return L2-normalized TF-IDF vectors, using square-root term frequencies."""
        weights = np.sqrt(self.space.counts(texts))
        weights *= self.idf
        return _normalize_rows(weights)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        has_letter = has_letter.to_numpy(zero_copy_only=False)
        cosines = self.vectors(texts) @ self.centroids.T
        nearest = cosines.argmax(axis=1)
        scores = cosines.max(axis=1).astype(np.float64).clip(0, 1) * has_letter
        _, length_buckets = np.frexp(pc.binary_length(texts).fill_null(0).to_numpy())
        return pa.StructArray.from_arrays(
            [
                pc.if_else(
                    has_letter, pa.array(self.languages).take(nearest), UNDETERMINED
                ),
                scores,
                ~has_letter | (scores < self.least_cosines[nearest, length_buckets]),
            ],
            ["lang", "score", "rejected"],
        )


def fit_language_model(
    labelled: DataFrame,
    vectorizer: NgramVectorizer = NgramVectorizer(),
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    rejection_ratio: float = 0.5,
    max_languages: int = 1000,
) -> LanguageModel:
    """Fit a model on the rows of `labelled` (text, lang) with a language and at least one letter.

    Document frequencies and rejection thresholds use all such rows, including duplicates. Only the
    centroids are fitted on a sample, of at most `sample_per_language` distinct texts. A text is
    rejected below `rejection_ratio` times the mean cosine similarity for its language and length.
    To bound the model size, more than `max_languages` distinct labels raise a ValueError.
    """
    labelled = labelled.select(col("text").cast("string"), col("lang").cast("string"))
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    zero_centroid = np.zeros((1, vectorizer.size), np.float32)
    zero_thresholds = np.zeros((1, _LENGTH_BUCKETS))
    model = LanguageModel(
        vectorizer,
        _compute_idf(labelled, vectorizer),
        [UNDETERMINED],
        zero_centroid,
        zero_thresholds,
    )

    max_centroids = max_languages * centroids_per_language
    fit_centroids = partial(
        _fit_centroids, model=model, n_centroids=centroids_per_language
    )
    centroids = (
        bounded_sample_per_group(labelled, "lang", sample_per_language)
        .groupBy("lang")
        .applyInArrow(
            lambda sample: fit_centroids(sample), "lang string, centroid binary"
        )
        .transform(in_one_wave)
        .orderBy("lang", "centroid")
        .limit(max_centroids + 1)
        .toArrow()
    )
    languages = centroids["lang"].to_pylist()
    if len(set(languages)) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not languages:
        return model
    model = replace(
        model,
        languages=languages,
        centroids=flatten_binary_column(centroids["centroid"], np.float32)[0].reshape(
            -1, vectorizer.size
        ),
        least_cosines=np.zeros((len(languages), _LENGTH_BUCKETS)),
    )
    return replace(
        model, least_cosines=rejection_ratio * _compute_mean_cosines(labelled, model)
    )


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel
) -> DataFrame:
    """Drop rejected rows from `documents` (text, lang) and fill null langs with the prediction."""
    predictions = documents.select(
        struct("*").alias("row"), model.predict(col("text")).alias("found")
    )
    lang = coalesce("row.lang", nullif("found.lang", lit(UNDETERMINED)))
    accepted = predictions.filter(~col("found.rejected"))
    return accepted.select(col("row").withField("lang", lang).alias("row")).select(
        "row.*"
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-30)[:, None]
    return matrix


def _compute_idf(labelled: DataFrame, vectorizer: NgramVectorizer) -> np.ndarray:
    def count_documents(batches: Batches) -> Batches:
        # An extra trailing feature holds the total document count.
        frequencies = np.zeros(vectorizer.size + 1, np.int64)
        for batch in batches:
            frequencies[-1] += batch.num_rows
            for text_slice in iter_text_slices(batch["text"], **vectorizer.run_bounds):
                frequencies[:-1] += (
                    vectorizer.counts(batch["text"][text_slice]) > 0
                ).sum(0, dtype=np.int32)
        features = np.flatnonzero(frequencies)
        yield pa.record_batch({"feature": features, "documents": frequencies[features]})

    counts = labelled.select("text").mapInArrow(
        count_documents, "feature long, documents long"
    )
    features, doc_counts = (
        in_one_wave(counts.groupBy("feature").sum("documents")).toArrow().columns
    )
    frequencies = np.bincount(
        features.to_numpy(), doc_counts.to_numpy(), vectorizer.size + 1
    )
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _fit_centroids(
    sample: pa.Table, model: LanguageModel, n_centroids: int
) -> pa.Table:
    """Run spherical k-means on one language's sample, taken in pseudo-random order."""
    texts = sample.sort_by("place")["text"]
    vectors = np.empty((len(texts), model.space.size), np.float32)
    for text_slice in iter_text_slices(texts, **model.space.run_bounds):
        vectors[text_slice] = model.vectors(texts[text_slice])
    # Move the seeds halfway to the mean, or every text would be assigned to the longest seed text.
    centroids = _normalize_rows(
        vectors[:n_centroids] + _normalize_rows(vectors.sum(axis=0, keepdims=True))
    )
    for _ in range(_CLUSTERING_STEPS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        membership = (nearest == np.unique(nearest)[:, None]).astype(np.float32)
        centroids = _normalize_rows(membership @ vectors)
    languages = sample["lang"][: len(centroids)]
    return pa.table({"lang": languages, "centroid": matrix_to_binary_column(centroids)})


def _compute_mean_cosines(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the mean cosine score of each centroid's language per log2 byte-length bucket."""
    length_bucket = length(F.bin(octet_length("text"))).alias("band")
    bucket_means = (
        labelled.select(
            "lang", length_bucket, model.predict(col("text")).alias("found")
        )
        .groupBy("lang", "band")
        .agg(avg(F.round("found.score", 4).cast("decimal(5, 4)")))
        .transform(in_one_wave)
        .collect()
    )
    mean_cosines = np.zeros_like(model.least_cosines)
    for lang, bucket_index, mean in sorted(bucket_means):
        # Forward-fill empty buckets from the nearest shorter bucket, defaulting to 0.
        mean_cosines[np.array(model.languages) == lang, bucket_index:] = mean
    # Enforce monotonicity so that shorter texts never get a higher threshold than longer ones.
    return np.minimum.accumulate(mean_cosines[:, ::-1], axis=1)[:, ::-1]
