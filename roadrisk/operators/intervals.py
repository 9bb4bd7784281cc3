"""Exact Poisson intervals of accident counts and rates.

The limits of a count's mean are quantiles of gamma distributions. They are found
by Newton steps on the distribution function, which is integrated numerically in
a form that keeps its precision for counts of any size."""

from __future__ import annotations

import math
import sys
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.operators.rates import rate_per_1000

# Python workers get these functions by value, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COVERAGE = 0.95


def _log_density(shape: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma density, from its value at ``t = shape``."""
    small = np.minimum(shape, 1000.0)
    exact = (small - 1) * np.log(small) - small - np.array([math.lgamma(a) for a in small.ravel()]).reshape(small.shape)
    series = -0.5 * np.log(2 * np.pi * shape) - 1 / (12 * shape)
    away = t / shape - 1
    with np.errstate(divide="ignore"):
        return np.where(shape < 1000, exact, series) + shape * (np.log1p(away) - away) - np.log1p(away)


def _tail(shape: np.ndarray, x: np.ndarray, upper: bool) -> np.ndarray:
    """Probability beyond ``x`` on one side, by Gauss-Legendre quadrature."""
    nodes, weights = np.polynomial.legendre.leggauss(80)
    # Nine deviations and a few units hold all but a vanishing part of a tail.
    width = 9 * np.sqrt(shape) + 40
    start, end = (x, x + width) if upper else (np.maximum(x - width, 0), x)
    half = (end - start) / 2
    t = start[:, None] + half[:, None] * (nodes + 1)
    return half * (np.exp(_log_density(np.broadcast_to(shape[:, None], t.shape), t)) @ weights)


def _quantile(shape: np.ndarray, p: float, upper: bool) -> np.ndarray:
    """Where a tail of the gamma distribution has probability ``p``."""
    # The cube root of a gamma variable is nearly normal.
    z = NormalDist().inv_cdf(1 - p if upper else p)
    x = shape * np.maximum(1 - 1 / (9 * shape) + z / (3 * np.sqrt(shape)), 0.05) ** 3
    for _ in range(60):
        miss = np.log(_tail(shape, x, upper) / p)
        slope = np.exp(_log_density(shape, x)) / _tail(shape, x, upper)
        step = np.clip(miss / slope * (1 if upper else -1), -x / 2, x)
        x = x + step
        if np.all(np.abs(step) <= 1e-13 * x):
            break
    return x


def poisson_limits(counts: np.ndarray, coverage: float = COVERAGE) -> tuple[np.ndarray, np.ndarray]:
    """Exact lower and upper limits of the mean behind each count."""
    counts, tail = np.asarray(counts, dtype=float), (1 - coverage) / 2
    lower = np.where(counts > 0, _quantile(np.maximum(counts, 1), tail, upper=False), 0.0)
    return lower, _quantile(counts + 1, tail, upper=True)


def rate_intervals(rates: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Each rate row with ``rate_low`` and ``rate_high``, the limits of its
    accidents per 1,000 adults when the count is taken as a Poisson number.

    The limits are worked out once per distinct count."""

    @F.pandas_udf("struct<low:double,high:double>")
    def limits(counts: pd.Series) -> pd.DataFrame:
        low, high = poisson_limits(counts.to_numpy(), coverage) if len(counts) else ([], [])
        return pd.DataFrame({"low": low, "high": high})

    by_count = rates.where("total_accidents is not null").select("total_accidents").distinct().withColumn("_limits", limits("total_accidents"))
    return rates.join(by_count, "total_accidents", "left").select(
        *rates.columns,
        rate_per_1000("_limits.low", "adult_population").alias("rate_low"),
        rate_per_1000("_limits.high", "adult_population").alias("rate_high"),
    )
