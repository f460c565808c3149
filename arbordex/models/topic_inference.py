"""Numerical routines for `arbordex.models.lda`, vectorized over documents (term sets).

`weights` is always the term-by-topic matrix exp(E[log p(term | topic)]). As in Hoffman et al.
(2010), theta denotes a document's topic proportions and gamma their variational parameters.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_TOLERANCE = 1e-3
_EPSILON = 1e-100
# A block with this many elements stays in the CPU cache across iterations.
_BLOCK_CELLS = 200_000
_WORKING_ROWS = 8
# Series coefficients of digamma(y) - log(y) + 1 / (2 y), in descending powers of 1 / y^2.
_DIGAMMA_COEFFICIENTS = (
    3617 / 8160,
    -1 / 12,
    691 / 32760,
    -1 / 132,
    1 / 240,
    -1 / 252,
    1 / 120,
    -1 / 12,
)
_MLLIB_SERIES_THRESHOLD = 49


class TermSets(NamedTuple):
    """A ragged array of term sets: flattened `terms`, start offsets (`firsts`) and `sizes`."""

    terms: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, term_lists: pa.ListArray) -> "TermSets":
        """Build from an Arrow array with one list of term indices per document."""
        sizes = term_lists.value_lengths().to_numpy()
        return cls(
            term_lists.flatten().to_numpy().astype(np.intp),
            np.cumsum(sizes) - sizes,
            sizes,
        )


def infer_mixtures(
    docs: TermSets, weights: np.ndarray, prior: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Infer each document's Dirichlet parameters (gamma), iterating from `start` to convergence.

    Documents of similar length are processed in blocks. Once at least half of a block has
    converged, the rest are regrouped into new blocks, so each document goes through exactly the
    same updates as it would if processed individually.
    """
    gamma = np.tile(start, (len(docs.sizes), 1))
    pending = np.argsort(-docs.sizes, kind="stable")
    while len(pending):
        unconverged = []
        while len(pending):
            width = docs.sizes[pending[0]]
            n_rows = max(1, _BLOCK_CELLS // (len(prior) * (width + _WORKING_ROWS)))
            block = pending[:n_rows]
            pending = pending[n_rows:]
            positions = np.arange(width)
            terms = docs.terms.take(docs.firsts[block, None] + positions, mode="clip")
            term_mask = (positions < docs.sizes[block, None]).astype(float)
            block_weights = weights.take(terms, axis=0)
            gamma[block], active = _refine_block(
                gamma[block], block_weights, term_mask, prior
            )
            unconverged.append(block[active])
        pending = np.concatenate(unconverged)
    return gamma


def _refine_block(
    gamma: np.ndarray, weights: np.ndarray, term_mask: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until at least half the rows converge; return gamma and the unconverged-row mask."""
    result = np.empty_like(gamma)
    active = np.ones(len(gamma), dtype=bool)
    mean_weights = np.full(len(prior), 1 / len(prior))
    priors = np.tile(prior, (len(gamma), 1))
    while 2 * np.count_nonzero(active) > len(active):
        updated = _exp_digamma(gamma)
        normalizer = (weights @ updated[:, :, None])[:, :, 0] + _EPSILON
        updated *= ((term_mask / normalizer)[:, None] @ weights)[:, 0]
        updated += priors
        converged = np.flatnonzero(
            active & ~(np.abs(updated - gamma) @ mean_weights > _TOLERANCE)
        )
        result[converged], active[converged] = updated[converged], False
        gamma = updated
    result[active] = gamma[active]
    return result, active


def compute_expected_term_counts(
    docs: TermSets,
    weights: np.ndarray,
    exp_elog_theta: np.ndarray,
    doc_counts: np.ndarray,
) -> np.ndarray:
    """Compute expected term-by-topic counts, weighting each document by `doc_counts`."""
    by_topic = list(zip(weights.T.copy(), exp_elog_theta.T.copy(), strict=True))
    normalizer = sum(
        weight[docs.terms] * theta.repeat(docs.sizes) for weight, theta in by_topic
    )
    scale = doc_counts.repeat(docs.sizes) / (normalizer + _EPSILON)
    counts = [
        weight * np.bincount(docs.terms, scale * theta.repeat(docs.sizes), len(weight))
        for weight, theta in by_topic
    ]
    return np.column_stack(counts)


def dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return E[log X] for X ~ Dirichlet(alpha), with the parameters along the last axis."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=-1, keepdims=True))


def compute_prior_newton_step(
    prior: np.ndarray, mean_log_theta: np.ndarray
) -> np.ndarray:
    """Return the Newton step for solving `dirichlet_expectation(prior) == mean_log_theta`."""
    gradient = mean_log_theta - dirichlet_expectation(prior)
    hess_diag = -_trigamma(prior)
    correction = (gradient / hess_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hess_diag).sum()
    )
    return (correction - gradient) / hess_diag


def _digamma(x: np.ndarray) -> np.ndarray:
    y, remainder = _digamma_parts(x)
    return np.log(y) + remainder


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    y, remainder = _digamma_parts(x)
    y *= np.exp(remainder, out=remainder)
    return y


def _digamma_parts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (y, remainder) such that digamma(x) = log(y) + remainder.

    Evaluates the asymptotic series at x + 6 and subtracts 1/x + ... + 1/(x + 5). The results match
    MLlib's, which are up to 3e-9 below the true values. Training amplifies even that difference,
    so the two models would otherwise agree to only about six digits.
    """
    y = x + 6
    inverse = 1 / y
    inv_square = inverse * inverse
    remainder = _DIGAMMA_COEFFICIENTS[0] * inv_square
    for coefficient in _DIGAMMA_COEFFICIENTS[1:]:
        remainder += coefficient
        remainder *= inv_square
    product = x * (x + 5)
    remainder -= 0.5 * inverse + (2 * x + 5) * (
        1 / product + 1 / (product + 4) + 1 / (product + 6)
    )
    inv_square = 1 / np.square(x + np.ceil(np.maximum(_MLLIB_SERIES_THRESHOLD - x, 0)))
    remainder -= inv_square * inv_square * (1 / 60 - inv_square * (1 / 126))
    return y, remainder


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 10
    series = (
        1 / y
        + 0.5 / y**2
        - 2 * np.polyval(np.polyder([*_DIGAMMA_COEFFICIENTS, 0]), y**-2) / y**3
    )
    return series + sum((x + step) ** -2 for step in range(10))
