"""Probability distribution functions used to calibrate the operators."""

import itertools
import math
from statistics import NormalDist


def binomial_quantile(n_trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the largest count k such that P(X < k) <= ``tail_prob`` for a binomial variable X."""
    pmf = (
        math.comb(n_trials, k) * success_prob**k * (1 - success_prob) ** (n_trials - k)
        for k in range(n_trials)
    )
    return sum(
        cumulative_prob <= tail_prob for cumulative_prob in itertools.accumulate(pmf)
    )


def chi_squared_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-squared quantile using the Wilson-Hilferty cube-root approximation."""
    return (
        degrees_of_freedom
        * _wilson_hilferty_normal(degrees_of_freedom).inv_cdf(probability) ** 3
    )


def chi_squared_cdf(value: float, degrees_of_freedom: int) -> float:
    """Return the approximate chi-squared CDF, the inverse of :func:`chi_squared_quantile`."""
    return _wilson_hilferty_normal(degrees_of_freedom).cdf(
        (value / degrees_of_freedom) ** (1 / 3)
    )


def _wilson_hilferty_normal(degrees_of_freedom: int) -> NormalDist:
    variance = 2 / (9 * degrees_of_freedom)
    return NormalDist(1 - variance, math.sqrt(variance))
