"""Statistical expressions that avoid overflow and underflow for counts in the billions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    factorial,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
)

_LARGEST_EXACT_FACTORIAL = 20


def exact_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two counts as decimals to avoid bigint overflow."""
    left, right = (
        col(value) if isinstance(value, str) else value for value in (left, right)
    )
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def log_factorial(n: Column) -> Column:
    """Compute ln(n!), using the exact factorial for small n and Stirling's series otherwise."""
    x = n.cast("double")
    correction = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    stirling = (x + 0.5) * log(x) - x + math.log(2 * math.pi) / 2 + correction
    return when(n <= _LARGEST_EXACT_FACTORIAL, log(factorial(n))).otherwise(stirling)


def log_binomial(n: Column, k: Column) -> Column:
    """Compute the natural logarithm of n choose k."""
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def log10_hypergeometric_tail(
    observed: Column, successes: Column, draws: Column, population: Column
) -> Column:
    """Compute log10 of the hypergeometric upper-tail probability, P(X >= observed).

    `successes` is the number of successes in the population, and `draws` is the sample size.
    `observed` must exceed the expected count. The first term is computed in log space and the rest
    as ratios to it, so the result stays finite for arbitrarily small probabilities. Above the mean
    the terms decay like a Gaussian, so the sum is truncated where they no longer affect a double.
    """
    log_first_term = (
        log_binomial(successes, observed)
        + log_binomial(population - successes, draws - observed)
        - log_binomial(population, draws)
    )
    upper_bound = least(successes, draws, observed + ceil(10 * sqrt(observed)) + 50)

    def add_next_term(acc: Column, k: Column) -> Column:
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        term = acc["term"] * ratio
        return struct(term.alias("term"), (acc["total"] + term).alias("total"))

    initial = struct(lit(1.0).alias("term"), lit(1.0).alias("total"))
    total = aggregate(sequence(observed, upper_bound), initial, add_next_term)["total"]
    return (log_first_term + log(total)) / math.log(10)
