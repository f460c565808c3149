"""Stratified sampling of a corpus to meet target token shares by source, language and topic at once.

Documents with the same values in all three dimensions form a *cell* (stratum), so even a heavily
skewed source aggregates to a few rows. `raking` computes each cell's sampling probability.
Probabilities are capped at 1, so documents are never upsampled.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64, zeroifnull

from arbordex.llm.raking import Raking, Target
from arbordex.llm.sampling import hash_to_uniform
from arbordex.llm.topics import fit_topic_column, word_profile
from arbordex.operators.joins import join_lookup
from arbordex.session import task_count_for
from arbordex.storage.workspace import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling `token_share` of all tokens according to per-dimension `targets`.

    Shares need not sum to 1, and values missing from a mapping get a share of 0. Null is treated as
    a regular value. A value with too few tokens is kept in full, and its shortfall is redistributed
    to the other values.
    """

    token_share: float = 0.6
    targets: Mapping[str, Target] = field(
        default_factory=lambda: {"source": 0.5, "lang": 0.7, "topic": 0.5}
    )
    n_topics: int = 8
    seed: int = 0
    raking: Raking = Raking()

    def __post_init__(self):
        if not 0 < self.token_share <= 1:
            raise ValueError(
                f"token_share lies above 0 and up to 1, not {self.token_share}"
            )


def calibrate(df: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return n_tokens and sampling probability per cell of `df` (mixture dimensions, n_tokens)."""
    cells = df.groupBy(*mixture.targets).agg(
        zeroifnull(F.sum("n_tokens")).alias("n_tokens")
    )
    return mixture.raking.calibrate(cells, mixture.targets, mixture.token_share)


def compute_sampling_decisions(
    documents: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    n_tokens: Column | None = None,
    topic: Column | None = None,
) -> DataFrame:
    """Decide whether to sample each row of `documents` (doc_id, text, lang, source).

    Returns doc_id, source, lang, topic, n_tokens, draw, probability and sampled. `n_tokens` defaults
    to the word count and `topic` to the result of `topics.fit_topic_column`. Texts are never
    truncated. A null or empty text has no tokens but is sampled with its cell's probability. The
    draw is a hash of the four input columns and the seed, so it is stable across retries and
    duplicate rows get the same decision. Empty input produces an empty result.
    """
    keys = ["doc_id", "source", "lang", "draw"]
    overrides = {"n_tokens": n_tokens, "topic": topic}
    overrides = {
        name: column for name, column in overrides.items() if column is not None
    }
    rows = materialize(
        documents.select(
            "doc_id",
            col("source").cast("string"),
            col("lang").cast("string"),
            _sampling_hash(mixture).alias("draw"),
            *(column.alias(name) for name, column in overrides.items()),
            *(
                [word_profile(col("text")).alias("profile")]
                if len(overrides) < 2
                else []
            ),
        )
    )
    if n_tokens is None:
        rows = rows.withColumn("n_tokens", col("profile.n_words"))
    if topic is None:
        rows = rows.withColumn("vector", col("profile.vector"))
        topics = fit_topic_column(rows, mixture.n_topics).alias("topic")
        rows = materialize(rows.select(*keys, "n_tokens", topics))

    # Use a struct as a null-safe join key: structs compare equal even when fields are null.
    cell_key = struct(*mixture.targets).alias("cell")
    probabilities = calibrate(rows, mixture).select(cell_key, "probability")
    is_sampled = (hash_to_uniform(col("draw")) < col("probability")).alias("sampled")
    return join_lookup(
        rows.select(*keys, "topic", "n_tokens", cell_key), probabilities, ["cell"]
    ).select(
        "doc_id",
        "source",
        "lang",
        "topic",
        "n_tokens",
        "draw",
        "probability",
        is_sampled,
    )


def sample_mixture(
    documents: DataFrame, mixture: MixtureConfig = MixtureConfig(), **overrides: Column
) -> DataFrame:
    """Return the rows of `documents` selected by `compute_sampling_decisions`."""
    sampled = compute_sampling_decisions(documents, mixture, **overrides).filter(
        "sampled"
    )
    sampled_hashes = materialize(
        sampled.select("draw").distinct().coalesce(task_count_for(sampled))
    )
    rows = documents.select(
        _sampling_hash(mixture).alias("draw"), struct("*").alias("row")
    )
    return join_lookup(rows, sampled_hashes, ["draw"], "left_semi").select("row.*")


def _sampling_hash(mixture: MixtureConfig) -> Column:
    # xxhash64 skips nulls, so include null flags to distinguish (a, null) from (null, a).
    null_flags = col("source").isNull(), col("lang").isNull()
    return xxhash64(lit(mixture.seed), "doc_id", "source", "lang", "text", *null_flags)
