"""Top-k, full ranking, min-max scores, percentile caps and intensities."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from roadrisk.operators.ranking import (
    quantile_classes,
    clip_intensity,
    minmax_score,
    percentile_cap,
    rank_all,
    top_by_rate,
)


def test_minmax_constant_and_range(spark):
    same = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "p double")
    assert [r["score"] for r in minmax_score(same, "p").collect()] == [0.0, 0.0, 0.0]
    spread = spark.createDataFrame([(1.0,), (3.0,)], "p double")
    scores = sorted(r["score"] for r in minmax_score(spread, "p").collect())
    assert scores[0] == 0.0 and 99.9999 < scores[1] < 100.0


def test_percentile_cap(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 10.0, 20.0, 100.0)], "s double")
    r = percentile_cap(df, "s").collect()[0]
    assert r["n"] == 4 and abs(r["cap"] - 97.6) < 1e-9


def test_intensity(spark):
    df = spark.createDataFrame([(-5.0, 10.0), (5.0, 10.0), (50.0, 10.0), (None, 10.0), (3.0, 0.0)], "s double, c double")
    got = [r[0] for r in df.select(clip_intensity("s", "c")).collect()]
    assert got == [0.0, 0.5, 1.0, None, 0.0]


def test_top_ties_and_size(spark):
    rows = [("B", "x", 1, 10.0, 5.0), ("A", "y", 1, 10.0, 5.0), ("A", "x", 1, 20.0, 5.0), ("A", "x", 1, 10.0, 5.0), ("C", "z", 1, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "state string, county string, total_accidents bigint, adult_population double, accidents_per_1000 double")
    got = [(r["rank"], r["state"], r["county"], r["adult_population"]) for r in top_by_rate(df, 3).collect()]
    assert got == [(1, "A", "x", 10.0), (2, "A", "x", 20.0), (3, "A", "y", 10.0)]


def test_rank_all_matches_python_sort(spark):
    rnd = random.Random(7)
    rows = [(f"s{rnd.randint(0, 5)}", f"c{i}", float(rnd.randint(0, 30))) for i in range(300)]
    df = spark.createDataFrame(rows, "state string, county string, score double").repartition(7)
    order = [F.desc("score"), F.asc("state"), F.asc("county")]
    got = [(r["rank"], r["county"]) for r in rank_all(df, order, ("state", "county", "score")).orderBy("rank").collect()]
    expected = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))
    assert got == [(i + 1, r[1]) for i, r in enumerate(expected)]


def _interpolated(sorted_values, p):
    pos = (len(sorted_values) - 1) * p
    lo = int(pos)
    hi = min(lo + 1, len(sorted_values) - 1)
    return sorted_values[lo] + (sorted_values[hi] - sorted_values[lo]) * (pos - lo)


def test_quantile_classes_match_brute_force(spark):
    rng = random.Random(7)
    values = [float(rng.randint(0, 30)) for _ in range(200)] + [None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r["id"]: r["rate_class"] for r in quantile_classes(df, "v").collect()}
    present = sorted(v for v in values if v is not None)
    cuts = [_interpolated(present, p) for p in (0.2, 0.4, 0.6, 0.8)]
    for i, v in enumerate(values):
        want = None if v is None else 1 + sum(v > c for c in cuts)
        assert got[i] == want
    by_value = {}
    for i, v in enumerate(values):
        if v is not None:
            by_value.setdefault(v, set()).add(got[i])
    assert all(len(classes) == 1 for classes in by_value.values())


def test_quantile_classes_without_values(spark):
    df = spark.createDataFrame([(1, None)], "id int, v double")
    assert quantile_classes(df, "v").collect()[0]["rate_class"] is None
