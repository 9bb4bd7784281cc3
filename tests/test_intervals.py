"""Poisson limits against tables and against sums of probabilities."""

from __future__ import annotations

import math

import numpy as np
import pytest

from roadrisk.operators.intervals import poisson_limits, rate_intervals


def _at_most(k: int, mean: float) -> float:
    return sum(math.exp(i * math.log(mean) - mean - math.lgamma(i + 1)) for i in range(k + 1))


def test_limits_have_the_right_tails():
    counts = np.array([1, 2, 7, 10, 50, 999, 1000, 20_000])
    for k, low, high in zip(counts.tolist(), *poisson_limits(counts), strict=True):
        assert 1 - _at_most(k - 1, low) == pytest.approx(0.025, rel=1e-6)
        assert _at_most(k, high) == pytest.approx(0.025, rel=1e-6)


def test_very_large_counts_are_nearly_normal():
    (low,), (high,) = poisson_limits(np.array([10**12]))
    assert low - 10**12 == pytest.approx(-1.959964e6, rel=1e-5) and high - 10**12 == pytest.approx(1.959964e6, rel=1e-5)


def test_rate_intervals(spark):
    rows = [("Ohio", "Elm", 0, 1000.0, 0.0), ("Ohio", "Oak", 10, 1000.0, 10.0), ("Ohio", "Oak", 10, 2000.0, 5.0), ("Ohio", "Ash", 3, 0.0, None)]
    rates = spark.createDataFrame(rows, "state string, county string, total_accidents bigint, adult_population double, accidents_per_1000 double")
    got = sorted((r["county"], r["adult_population"], r["rate_low"], r["rate_high"]) for r in rate_intervals(rates).collect())
    near = lambda x: pytest.approx(x, abs=1e-6)
    assert got == [("Ash", 0.0, None, None), ("Elm", 1000.0, 0.0, near(3.688879)), ("Oak", 1000.0, near(4.795389), near(18.390356)), ("Oak", 2000.0, near(4.795389 / 2), near(18.390356 / 2))]
