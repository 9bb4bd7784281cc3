"""The search for the greatest inner products against all products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadrisk.llm import maxscore
from roadrisk.llm.maxscore import top_scores, whole_numbers

SCHEMA = "vec_id bigint, vector array<bigint>"


def _plain(queries, vectors, k):
    out = set()
    for own, q in queries:
        if own is not None and q is not None:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in vectors if i is not None and v is not None and i != own)
            out |= {(own, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize("size", [1, 1000, 1_000_000_000])
def test_equals_all_products(spark, monkeypatch, size):
    """Several shards and blocks; sums in each of the three types of number."""
    monkeypatch.setattr(maxscore, "SHARD", 40)
    monkeypatch.setattr(maxscore, "BLOCK", 9)
    monkeypatch.setattr(maxscore, "STEP", 8)
    random = np.random.default_rng(5)
    rows = [(i, (random.integers(-9, 9, 6) * size // 9).tolist()) for i in range(150)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = top_scores(vectors.where("vec_id % 7 = 0"), vectors, k=4).collect()
    assert len(got) == 22 * 4
    assert {tuple(r) for r in got} == _plain([r for r in rows if r[0] % 7 == 0], rows, 4)


def test_odd_vectors(spark):
    """Equal, zero, empty, short and missing vectors, and clashing columns."""
    rows = [(1, [2, 2]), (2, [2, 2]), (3, [2, 2]), (4, [0, 0]), (5, []), (6, [5]), (7, None), (None, [9, 9])]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("clash") for c in ("id", "shard", "block", "score")})
    assert {tuple(r) for r in top_scores(vectors, vectors, k=3).collect()} == _plain(rows, rows, 3)
    assert top_scores(vectors, vectors.limit(0)).collect() == top_scores(vectors.limit(0), vectors).collect() == []


def test_equal_vectors_fill_several_steps(spark, monkeypatch):
    monkeypatch.setattr(maxscore, "STEP", 4)
    vectors = spark.createDataFrame([(i, [3, -1]) for i in range(30)], SCHEMA)
    got = top_scores(vectors.where("vec_id = 2"), vectors).collect()
    assert [tuple(r) for r in got] == [(2, rank + 1, i, 10) for rank, i in enumerate([0, 1, 3, 4, 5])]


def test_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([math.nan],), ([math.inf],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(whole_numbers(F.col("v"), 256).alias("w")).collect()
    assert [r["w"] for r in got] == [[128, -1], None, None, None, None, []]
