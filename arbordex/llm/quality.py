"""Document quality filtering with two fixed rules and boosted trees trained on quality labels.

Features are ratios such as symbols per character and the fraction of duplicate lines. Features
that signal low quality have monotonic constraints, so increasing them can never raise the score,
even in regions of the feature space with no labeled examples.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, greatest, lit

from arbordex.llm.batches import (
    count_per_row,
    flatten_binary_column,
    map_text_slices,
    offsets_to_row_indices,
)
from arbordex.llm.boosted_trees import BoostingParams, Forest, fit_forest
from arbordex.llm.sampling import bounded_sample
from arbordex.llm.words import Words, is_whitespace, mix64
from arbordex.storage.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_REPEAT_NGRAM_SIZE = 3
_COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!?",
}
_STATISTICS = [
    *("n_words", "word_chars", "n_repeat_words", "n_lines", "n_dup_lines"),
    *_COUNTED_CHARACTERS,
]
# (numerator, denominator, monotonic constraint). With -1, a higher ratio never raises the score.
_FEATURES = [
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_digits", "word_chars", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
]


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return doc_id and counts over the full text for each row of `documents` (doc_id, text).

    `word_chars` counts code points in words. `n_lines` counts non-blank lines, and `n_dup_lines`
    counts those that duplicate an earlier line. `n_repeat_words` counts words covered by a repeated
    word trigram, including its first occurrence. All counts are 0 for null or empty text.
    """
    statistics_udf = arrow_udf(
        lambda texts: map_text_slices(
            _compute_text_statistics, texts, max_bytes=1 << 19, max_rows=1024
        ),
        "struct<{}>".format(", ".join(f"{name}: bigint" for name in _STATISTICS)),
    )
    counts = statistics_udf(col("text").cast("string")).alias("counts")
    return documents.select("doc_id", counts).select("doc_id", "counts.*")


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit the model on a sample of at most `max_rows` documents with `labels` (doc_id, quality).

    Quality is 1 for good and 0 for bad. Null labels are ignored, and a document with multiple
    labels gets the lowest one. If there are no labels, the model accepts every document.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.min(col("quality").cast("int") > 0).alias("is_good")
    )
    labeled_df = statistics.join(doc_labels.dropna(), "doc_id").select(
        "doc_id", "is_good", _features()
    )
    sample = bounded_sample(materialize(labeled_df), max_rows).toArrow()
    constraints = [constraint for *_, constraint in _FEATURES]
    features = _to_feature_matrix(sample["features"].combine_chunks())
    return fit_forest(
        features, sample["is_good"].to_numpy().astype(int), constraints, boosting_params
    )


def score_quality(
    statistics: DataFrame, forest: Forest, min_score: float = 0.5
) -> DataFrame:
    """Add `base_failed`, `score` and `kept` to the output of `compute_document_statistics`.

    A document fails the base rules if it has fewer than 50 words or more than half of its words are
    in repeated trigrams. It is kept if it passes both and scores at least `min_score`. Rows are
    scored independently, even with a null or duplicate doc_id. Empty input gives an empty result.
    """
    score_udf = arrow_udf(
        lambda features: pa.array(forest.probabilities(_to_feature_matrix(features))),
        "double",
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    scored_df = statistics.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
            "score": score_udf(_features()),
        }
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("score") >= min_score)
    )


def _features() -> Column:
    ratios = (
        col(numerator) / greatest(denominator, lit(1))
        for numerator, denominator, _ in _FEATURES
    )
    return array(*ratios).alias("features")


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(_FEATURES))


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    data, offsets = flatten_binary_column(texts)
    bin_indices = (offsets_to_row_indices(offsets) << 8) + data
    byte_counts = np.bincount(bin_indices, minlength=len(texts) << 8).reshape(-1, 256)
    byte_values = np.arange(256)
    is_word_char_start = ~is_whitespace(byte_values) & (byte_values >> 6 != 0b10)
    words = Words.of(texts)
    lines_per_doc = [
        _get_nonblank_lines(text) for text in texts.cast(pa.binary()).to_pylist()
    ]
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": byte_counts[:, is_word_char_start].sum(axis=1),
        "n_repeat_words": count_per_row(_repeated_ngram_mask(words), words.offsets),
        "n_lines": [len(lines) for lines in lines_per_doc],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
    }
    for name, characters in _COUNTED_CHARACTERS.items():
        counts[name] = byte_counts[:, list(characters)].sum(axis=1)
    columns = [pa.array(counts[name], pa.int64()) for name in _STATISTICS]
    return pa.StructArray.from_arrays(columns, _STATISTICS)


def _get_nonblank_lines(text: bytes | None) -> list[bytes]:
    return [line for line in (text or b"").split(b"\n") if line and not line.isspace()]


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    hashes, is_full_ngram = words.windows(_REPEAT_NGRAM_SIZE)
    doc_salted_hashes = hashes + mix64(
        offsets_to_row_indices(words.offsets).astype(np.uint64)
    )
    codes = (
        pa.array(doc_salted_hashes[is_full_ngram])
        .dictionary_encode()
        .indices.to_numpy()
    )
    starts = np.flatnonzero(is_full_ngram)[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        is_covered[starts + offset] = True
    return is_covered
