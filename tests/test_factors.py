"""What goes with high rates: against MLlib's regression, and cases without an answer."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from roadrisk.operators.factors import FACTORS, rate_factors

KIND = ", ".join(["total_accidents bigint", "adult_population double", *(f"{c} double" for c in FACTORS)])


def _counties(size=200, seed=5):
    """Made-up counties; severity raises the rate and visibility lowers it."""
    random = np.random.default_rng(seed)
    features = random.normal(3, 2, (size, len(FACTORS)))
    adults = random.integers(500, 90_000, size).astype(float)
    mean = adults * np.exp(-6 + 0.3 * features[:, 0] - 0.2 * features[:, 3])
    return [(int(n), float(a), *map(float, x)) for n, a, x in zip(random.poisson(mean), adults, features, strict=True)]


def _found(spark, rows):
    return {r["feature"]: tuple(r)[1:] for r in rate_factors(spark.createDataFrame(rows, KIND)).collect()}


def test_equals_mllib(spark):
    rows = _counties()
    features = np.array(rows)[:, 2:]
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    table = spark.createDataFrame([(float(r[0]), float(np.log(r[1])), *map(float, x)) for r, x in zip(rows, scaled, strict=True)], ["n", "offset", *FACTORS])
    vectors = VectorAssembler(inputCols=list(FACTORS), outputCol="features").transform(table)
    model = GeneralizedLinearRegression(family="poisson", link="log", labelCol="n", offsetCol="offset", tol=1e-12, maxIter=100).fit(vectors)
    mean = np.array([r[0] for r in model.transform(vectors).select("prediction").collect()])
    counts = np.array([r[0] for r in rows])
    spread = ((counts - mean) ** 2 / mean).sum() / (len(rows) - len(FACTORS) - 1)
    found = _found(spark, rows)
    for i, name in enumerate(FACTORS):
        error = model.summary.coefficientStandardErrors[i] * np.sqrt(spread)
        assert found[name] == pytest.approx((model.coefficients[i], np.exp(model.coefficients[i]), error), rel=1e-6, abs=1e-9)
    assert found["avg_severity"][0] > 0 > found["avg_visibility_mi"][0]


def test_a_feature_that_never_changes_is_left_out(spark):
    found = _found(spark, [(*r[:3], 0.1, *r[4:]) for r in _counties()])
    assert found.pop("avg_distance_mi") == (None, None, None)
    assert all(None not in values for values in found.values())


@pytest.mark.parametrize(
    "change",
    [
        lambda rows: rows[: len(FACTORS) + 1],  # as many counties as fitted values
        lambda rows: [],
        lambda rows: [(0, *r[1:]) for r in rows],  # no accident at all
        lambda rows: [(*r[:3], 2 * r[2] + 1, *r[4:]) for r in rows],  # two features say the same
        lambda rows: [(r[0] if r[2] > 3 else 0, r[1], float(r[2] > 3), *r[3:]) for r in rows],  # accidents only where a feature is 1
    ],
)
def test_without_a_single_best_fit_all_are_null(spark, change):
    assert _found(spark, change(_counties())) == dict.fromkeys(FACTORS, (None, None, None))
