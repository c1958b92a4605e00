"""Statistical expressions that are not built into Spark."""

import operator
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, log

# Enough terms of the series below for double precision up to four standard deviations.
_SERIES_TERMS = 48


def normal_loss(z: str) -> Column:
    """Return the standard normal loss ``E[max(X - z, 0)]`` for a column ``z`` in [-4, 4].

    Uses the series P(X <= z) = 1/2 + density(z) * (z + z³/3 + z⁵/(3·5) + ...).
    """
    divisors = accumulate(range(1, 2 * _SERIES_TERMS, 2), operator.mul)
    series = " + ".join(
        f"pow({z}, {2 * n}) / {d:.17e}" for n, d in enumerate(divisors, start=1)
    )
    return expr(f"exp(-{z} * {z} / 2) / sqrt(2 * pi()) * (1 + {series}) - {z} / 2")


def log_odds(probability: Column) -> Column:
    """Return the log-odds (logit) of a probability."""
    return log(probability / (1 - probability))


def pinball_loss(actual: Column, predicted: Column, quantile: float) -> Column:
    """Return the pinball (quantile) loss, which the true quantile minimises in expectation."""
    error = actual - predicted
    return greatest(error * quantile, error * (quantile - 1))
