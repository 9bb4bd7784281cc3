"""Which county conditions go with higher or lower accident rates.

A Poisson regression of accident counts with the adult population as exposure. Each
step of Newton's method is one aggregation over the county table; the driver holds
a matrix with one row per feature."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.operators.features import MEAN_FEATURES
from roadrisk.operators.lineage import materialize

FACTORS = tuple(name for name, _ in MEAN_FEATURES)
STEPS, CLOSE, SINGULAR = 60, 1e-9, 1e-10
_RESULT = "feature string, coefficient double, rate_ratio double, std_error double"


def _sums(rows: DataFrame, columns: list[Column], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, float]:
    """Log-likelihood (without its constant), gradient, information and Pearson's
    statistic of the model with these weights."""
    log_mean = sum((F.lit(float(w)) * c for w, c in zip(weights, columns, strict=True)), F.log("adult_population"))
    fitted = rows.select(F.col("total_accidents").cast("double").alias("n"), log_mean.alias("log_mean"), F.exp(log_mean).alias("mean"), *[c.alias(f"x{i}") for i, c in enumerate(columns)])
    size = len(columns)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    likelihood = F.sum(F.col("n") * F.col("log_mean") - F.col("mean"))
    pearson = F.sum(F.try_divide((F.col("n") - F.col("mean")) ** 2, "mean"))
    gradient = [F.sum((F.col("n") - F.col("mean")) * F.col(f"x{i}")) for i in range(size)]
    products = [F.sum(F.col("mean") * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]
    values = [math.nan if v is None else v for v in fitted.agg(likelihood, pearson, *gradient, *products).first()]
    information = np.zeros((size, size))
    for (i, j), value in zip(pairs, values[2 + size :], strict=True):
        information[i, j] = information[j, i] = value
    return values[0], np.array(values[2 : 2 + size]), information, values[1]


def _is_singular(information: np.ndarray) -> bool:
    scale = np.sqrt(np.diag(information))
    if not np.all(np.isfinite(information)) or not np.all(scale > 0):
        return True
    return bool(np.linalg.eigvalsh(information / np.outer(scale, scale))[0] < SINGULAR)


def _fit(rows: DataFrame, columns: list[Column], start: float) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Weights of the greatest likelihood, their variances and Pearson's statistic;
    None if no finite weights are the only best ones."""
    weights = np.array([start, *[0.0] * (len(columns) - 1)])
    likelihood, gradient, information, pearson = _sums(rows, columns, weights)
    for _ in range(STEPS):
        if _is_singular(information):
            return None
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < CLOSE:
            return weights, np.diag(np.linalg.inv(information)), pearson
        # The likelihood has one peak: a step that overshoots it is halved.
        while True:
            after = _sums(rows, columns, weights + step)
            if after[0] >= likelihood - 1e-12 * abs(likelihood) or np.abs(step).max() < CLOSE:
                break
            step = step / 2
        weights = weights + step
        likelihood, gradient, information, pearson = after
    return None


def rate_factors(rates: DataFrame) -> DataFrame:
    """Per county feature: ``coefficient``, the factor on the rate for each standard
    deviation (``rate_ratio``), and ``std_error``, widened by how much more the
    counts scatter than Poisson numbers do.

    All are null for a feature that is equal in all counties, and for every feature
    when there are too few counties or no single best fit."""
    rows = materialize(rates.select("total_accidents", "adult_population", *FACTORS))
    measures = [f(c).alias(f"{c}_{f.__name__}") for c in FACTORS for f in (F.min, F.max, F.avg, F.stddev_pop)]
    known = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("total_accidents").alias("accidents"), F.sum("adult_population").alias("adults"), *measures).first()
    varying = [c for c in FACTORS if known["n"] and known[f"{c}_min"] != known[f"{c}_max"]]
    columns = [F.lit(1.0), *[(F.col(c) - known[f"{c}_avg"]) / known[f"{c}_stddev_pop"] for c in varying]]
    free = known["n"] - len(columns)
    fit = _fit(rows, columns, math.log(known["accidents"] / known["adults"])) if free > 0 and known["accidents"] else None
    found = {}
    if fit:
        weights, variances, pearson = fit
        errors = np.sqrt(pearson / free * variances)
        found = {c: (float(b), math.exp(b), float(e)) for c, b, e in zip(varying, weights[1:], errors[1:], strict=True)}
    return rates.sparkSession.createDataFrame([(c, *found.get(c, (None, None, None))) for c in FACTORS], _RESULT)
