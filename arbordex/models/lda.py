"""Latent Dirichlet allocation over term sets, by online variational Bayes (Hoffman et al. 2010).

The updates, constants and random sampling match MLlib's `LDA(subsamplingRate=1.0,
learningOffset=1)`, so both learn the same model. MLlib spends nearly all its time running inference
on one document (term set) at a time; here inference is vectorized within each task. Spark sums the
per-task counts, and the driver holds only the model, a term-by-topic matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from arbordex.models.topic_inference import (
    TermSets,
    compute_expected_term_counts,
    dirichlet_expectation,
    infer_mixtures,
    compute_prior_newton_step,
)

_LEARNING_OFFSET = 1
_LEARNING_DECAY = 0.51
_INIT_GAMMA_SHAPE = 100.0
# A fitted MLlib model uses this seed for inference, regardless of its training seed.
_MIXTURE_SEED = 1421925485
_CHUNK_ROWS = 50_000

_COUNTS_SCHEMA = "term int, values array<double>, draws bigint"
_NO_TERM = -1


@dataclass(frozen=True)
class TopicModel:
    """Dirichlet parameters: the term-by-topic `term_counts` and the document-topic `prior`."""

    term_counts: np.ndarray
    prior: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, n_terms: int, topics: int, passes: int, seed: int = 0
    ) -> "TopicModel":
        """Fit the model on a materialized DataFrame of (pmid, terms) rows.

        `terms` must be a non-empty set of term indices below `n_terms`. Each pass samples the
        documents with replacement, using a sampling fraction of 1.
        """
        spark = docs.sparkSession
        seeds = spark._jvm.java.util.Random(seed)
        (init_counts,) = _sample_initial_values(
            spark, [seeds.nextLong()], topics * n_terms
        )
        model = cls(init_counts.reshape(topics, n_terms).T, np.full(topics, 1 / topics))
        partitions = range(docs.rdd.getNumPartitions())
        learning_rates = (
            (_LEARNING_OFFSET + t) ** -_LEARNING_DECAY for t in range(1, passes + 1)
        )
        for _ in range(passes):
            sample = docs.sample(
                withReplacement=True, fraction=1.0, seed=seeds.nextLong()
            )
            if sample.isEmpty():
                continue
            base_seed = seeds.nextLong()
            init_gammas = _sample_initial_values(
                spark, [base_seed + i for i in partitions], topics
            )
            model = model._updated(sample, init_gammas, next(learning_rates))
        return model

    def mixtures(self, docs: DataFrame) -> DataFrame:
        """Return each pmid with its `mixture`, the topic distribution inferred from its `terms`."""
        spark, prior = docs.sparkSession, self.prior
        weights = spark.sparkContext.broadcast(self._term_weights())
        (start,) = _sample_initial_values(spark, [_MIXTURE_SEED], len(prior))

        def infer_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _coalesce_batches(batches):
                gamma = infer_mixtures(
                    TermSets.of(chunk["terms"]), weights.value, prior, start
                )
                proportions = _to_list_array(gamma / gamma.sum(axis=1, keepdims=True))
                yield pa.record_batch({"pmid": chunk["pmid"], "mixture": proportions})

        return docs.mapInArrow(infer_partition, "pmid bigint, mixture array<double>")

    def _term_weights(self) -> np.ndarray:
        return np.ascontiguousarray(np.exp(dirichlet_expectation(self.term_counts.T)).T)

    def _updated(
        self, sample: DataFrame, init_gammas: np.ndarray, learning_rate: float
    ) -> "TopicModel":
        """Return the model after one online variational update on `sample`."""
        prior, topics = self.prior, len(self.prior)
        weights = sample.sparkSession.sparkContext.broadcast(self._term_weights())

        def compute_partition_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _counts(
                batches,
                weights.value,
                prior,
                init_gammas[TaskContext.get().partitionId()],
            )

        sums = array(*(F.sum(col("values")[i]) for i in range(topics))).alias("values")
        by_term = sample.mapInArrow(compute_partition_stats, _COUNTS_SCHEMA).groupBy(
            "term"
        )
        try:
            totals = by_term.agg(sums, F.sum("draws").alias("draws")).toArrow()
        finally:
            weights.destroy()
        terms = totals["term"].to_numpy()
        values = (
            totals["values"].combine_chunks().flatten().to_numpy().reshape(-1, topics)
        )
        is_term = terms != _NO_TERM
        counts = np.full(self.term_counts.shape, 1 / topics)
        counts[terms[is_term]] += values[is_term]
        mean_log_theta = values[~is_term][0] / totals["draws"].to_numpy().sum()
        new_prior = prior + learning_rate * compute_prior_newton_step(
            prior, mean_log_theta
        )
        new_counts = (1 - learning_rate) * self.term_counts + learning_rate * counts
        return TopicModel(new_counts, new_prior if (new_prior > 0).all() else prior)


def _counts(
    batches: Iterator[pa.RecordBatch],
    weights: np.ndarray,
    prior: np.ndarray,
    start: np.ndarray,
) -> pa.RecordBatch:
    """Compute the expected term-by-topic counts for one partition.

    A final sentinel row (`_NO_TERM`) holds the number of sampled documents and the sum of their
    expected log topic proportions.
    """
    counts = np.zeros(weights.shape)
    log_theta_sum = np.zeros(len(prior))
    n_samples = 0
    for chunk in _coalesce_batches(batches):
        _, unique_idx, doc_counts = np.unique(
            chunk["pmid"], return_index=True, return_counts=True
        )
        docs = TermSets.of(chunk["terms"].take(unique_idx))
        gamma = infer_mixtures(docs, weights, prior, start)
        elog_theta = dirichlet_expectation(gamma)
        counts += compute_expected_term_counts(
            docs, weights, np.exp(elog_theta), doc_counts
        )
        log_theta_sum += (doc_counts[:, None] * elog_theta).sum(axis=0)
        n_samples += len(chunk)
    observed_terms = np.flatnonzero(counts.any(axis=1))
    return pa.record_batch(
        {
            "term": np.append(observed_terms, _NO_TERM).astype(np.int32),
            "values": _to_list_array(
                np.vstack([counts[observed_terms], log_theta_sum])
            ),
            "draws": np.append(np.zeros_like(observed_terms), n_samples),
        }
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that the few slowly converging documents can still fill a block."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _CHUNK_ROWS:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer = []
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _sample_initial_values(
    spark: SparkSession, seeds: list[int], count: int
) -> np.ndarray:
    """Sample `count` gamma-distributed values near 1 per seed, using the same RNG as MLlib."""
    distributions = spark._jvm.breeze.stats.distributions
    gamma_cls = distributions.Gamma
    basis_cls = distributions.RandBasis
    rng_cls = spark._jvm.org.apache.commons.math3.random.MersenneTwister
    # Pass the seed as two 32-bit halves: Py4J would send a small seed as an int rather than a
    # long, which produces a different sequence.
    seed_parts = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    rows = []
    for seed in seeds:
        seed_parts[0], seed_parts[1] = (
            np.array(divmod(seed, 2**32)).astype(np.int32).tolist()
        )
        values = gamma_cls(
            _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, basis_cls(rng_cls(seed_parts))
        ).sample(count)
        rows.append(np.fromstring(values.mkString(" "), sep=" "))
    return np.array(rows)
