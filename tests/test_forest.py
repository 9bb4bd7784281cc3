"""The forest: the size of a task never changes it, and it can be kept. All rows are made up."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadrisk.operators import forest


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    made = [[rnd.random(), float(rnd.randrange(3)), rnd.gauss(0, 1)] for _ in range(300)]
    rows = [("Ohio", f"C{i}", f, 8.0 * (f[0] > 0.5) + 3.0 * f[1] + f[2] ** 2) for i, f in enumerate(made)]
    return spark.createDataFrame(rows, "state string, county string, features array<double>, label double")


def _predicted(model, rows):
    return {r["county"]: r["prediction"] for r in model.predict(rows).collect()}


def test_large_nodes_are_split_by_several_tasks_into_the_same_trees(spark, rows, scratch_dir):
    one = forest.fit(rows, 300, trees=4, levels=30, bins=64, seed=1, partitions=2)
    several = forest.fit(rows, 300, trees=4, levels=30, bins=64, seed=1, partitions=3, rows_per_task=40)
    assert not one.splits and len(several.splits) > 1
    assert several.branches.count() > 4
    expected = _predicted(one, rows)
    assert len(expected) == 300 and _predicted(several, rows) == pytest.approx(expected)
    assert several.featureImportances.toArray() == pytest.approx(one.featureImportances.toArray())
    several.save(scratch_dir)
    assert _predicted(forest.load_forest(spark, scratch_dir), rows) == _predicted(several, rows)


def test_trees_fit_their_sample_and_know_the_labels(rows):
    model = forest.fit(rows, 300, trees=20, levels=30, bins=64, seed=1, partitions=2)
    errors = model.predict(rows).agg(F.avg(F.abs(F.col("label") - F.col("prediction"))), F.stddev("label")).first()
    assert errors[0] < 0.1 * errors[1]


def test_leaves_are_pure():
    rnd = np.random.default_rng(3)
    codes = np.unique(rnd.integers(0, 64, (500, 3)), axis=0)
    labels, n = rnd.random(len(codes)), rnd.integers(1, 4, len(codes)).astype(float)
    nodes = forest.grow(codes, n, labels * n, bins=64, levels=60)
    assert forest.leaf_values(codes, *nodes[:4]) == pytest.approx(labels)
    assert len(forest.grow(codes, n, 0.1 * n, bins=64, levels=60)[0]) == 1
    assert len(forest.grow(codes, n, labels * n, bins=64, levels=1)[0]) == 3


def test_many_small_nodes_take_little_memory():
    rnd = np.random.default_rng(5)
    codes = np.unique(rnd.integers(0, 64, (20_000, 3)), axis=0).astype(np.int16)
    labels = rnd.random(len(codes))
    tracemalloc.start()
    forest.grow(codes, np.ones(len(codes)), labels, bins=64, levels=30)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400 * len(codes)
