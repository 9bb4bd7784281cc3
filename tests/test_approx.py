"""Sketch summaries stay within their stated error of exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from roadrisk.functions.text import hours_between, month_text
from roadrisk.operators.cleaning import clean_accidents
from roadrisk.plans import accidents
from roadrisk.sources.tables import read_accidents


def _rank_ok(values, estimate, q, tolerance):
    """True when some position of ``estimate`` in the sorted values lies
    within ``tolerance`` ranks of q * n."""
    vs = sorted(values)
    n = len(vs)
    lo = sum(1 for v in vs if v < estimate)
    hi = sum(1 for v in vs if v <= estimate)
    target = q * n
    return lo - tolerance <= target <= hi + tolerance


def test_distance_quantiles_rank_error(spark, sf_mid):
    clean = accidents.accident_ingest(spark, sf_mid)
    exact = {}
    for r in clean.select("state", "distance_mi").collect():
        exact.setdefault(r["state"], []).append(r["distance_mi"])
    for r in accidents.approx_distance_quantiles_by_state(spark, sf_mid).collect():
        vals = exact[r["state"]]
        assert r["rows"] == len(vals)
        tol = 0.01 * len(vals) + 1
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert _rank_ok(vals, est, q, tol)


def test_distinct_ids_within_five_percent(spark, sf_mid):
    clean = accidents.accident_ingest(spark, sf_mid)
    exact = {r["state"]: r["n"] for r in clean.groupBy("state").agg(F.countDistinct("id").alias("n")).collect()}
    for r in accidents.approx_distinct_ids_by_state(spark, sf_mid).collect():
        assert abs(r["distinct_ids"] - exact[r["state"]]) <= 0.05 * exact[r["state"]]


def test_top_counties_are_the_busiest(spark, sf_mid):
    clean = accidents.accident_ingest(spark, sf_mid)
    counts = sorted((r["n"] for r in clean.groupBy("state", "county").agg(F.count("*").alias("n")).collect()), reverse=True)
    got = accidents.approx_top_counties(spark, sf_mid).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    assert [r["accidents"] for r in got] == counts[:20]


def test_lag_quantiles_rank_error(spark, data_root):
    sf = os.path.join(data_root, "odd")
    kept = clean_accidents(read_accidents(spark, sf), carry=("source",))
    lags = {}
    rows = kept.select("source", month_text("start_time").alias("m"), hours_between("start_time", "ingested_at").alias("lag")).collect()
    for r in rows:
        lags.setdefault((r["source"], r["m"]), []).append(r["lag"])
    got = accidents.arrival_lag_quantiles_by_source(spark, sf).collect()
    assert len(got) == len(lags)
    for r in got:
        vals = lags[(r["source"], r["month"])]
        assert r["rows"] == len(vals)
        tol = math.ceil(len(vals) / 10_000) + 1
        for q, est in ((0.5, r["p50_hours"]), (0.9, r["p90_hours"]), (0.99, r["p99_hours"])):
            assert _rank_ok(vals, est, q, tol)
