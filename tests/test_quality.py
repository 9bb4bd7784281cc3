"""Re-deliveries, versions, the latest-version merge and exact medians."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from builders import accidents
from pyspark.sql import functions as F

from roadrisk.operators.profiles import exact_median_by
from roadrisk.operators.quality import (
    duplicate_ids,
    exact_dedup,
    latest_versions,
    measure_quality,
    merge_latest,
    source_profile,
)
from roadrisk.operators.cleaning import clean_accidents

T0 = dt.datetime(2020, 1, 3, 12, 0)
T1 = dt.datetime(2020, 1, 9, 12, 0)
T2 = dt.datetime(2020, 2, 1, 12, 0)


def deliveries(spark):
    return accidents(spark, [
        {"id": "A-1", "ingested_at": T0},
        {"id": "A-1", "ingested_at": T0},
        {"id": "A-1", "ingested_at": T1, "severity": "3"},
        {"id": "A-2", "ingested_at": T0},
        {"id": "A-2", "ingested_at": T2, "severity": "high"},
        {"id": None, "ingested_at": T0},
        {"id": None, "ingested_at": T0},
    ])


def test_dedup_and_duplicates(spark):
    raw = deliveries(spark)
    copies = sorted(r["copies"] for r in exact_dedup(raw).collect())
    assert copies == [1, 1, 1, 2, 2]
    got = {r["id"]: (r["n_rows"], r["n_versions"], r["first_ingested_at"], r["last_ingested_at"])
           for r in duplicate_ids(raw).collect()}
    assert got == {"A-1": (3, 2, T0, T1), "A-2": (2, 2, T0, T2)}


def test_latest_version_ignores_invalid_resend(spark):
    latest = {r["id"]: (r["severity"], r["ingested_at"]) for r in latest_versions(clean_accidents(deliveries(spark))).collect()}
    assert latest == {"A-1": (3.0, T1), "A-2": (2.0, T0)}


def test_merge_is_idempotent(spark):
    raw = deliveries(spark)
    clean = clean_accidents(raw)
    first = latest_versions(clean.where(F.col("ingested_at") == T0))
    once = merge_latest(first, clean.where(F.col("ingested_at") > T0))
    twice = merge_latest(once, clean.where(F.col("ingested_at") > T0))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, latest_versions(clean).collect()))


def test_source_profile(spark):
    r = source_profile(deliveries(spark)).collect()[0]
    assert (r["raw_rows"], r["clean_rows"], r["rejected_rows"], r["repeat_rows"], r["null_ids"]) == (7, 6, 1, 2, 2)


def test_measure_quality_sums(spark):
    raw = accidents(spark, [{"severity": "1"}, {"severity": "high"}, {"severity": None}, {"severity": "NA"}, {"severity": "4"}])
    r = {x["measure"]: x for x in measure_quality(raw).collect()}["severity"]
    assert (r["missing"], r["unparseable"], r["parsed"], r["min_value"], r["max_value"]) == (2, 1, 2, 1.0, 4.0)


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(f"k{rnd.randint(0, 3)}", float(rnd.randint(-20, 40)) / 4) for _ in range(500)]
    rows += [("hot", 1.5)] * 200 + [("hot", 2.5)] * 199 + [("one", 7.0), ("two", 1.0), ("two", 4.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = {r["k"]: r["m"] for r in exact_median_by(df, "k", "v", "m").collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert got == {k: statistics.median(vs) for k, vs in groups.items()}


def test_fingerprint_tells_null_positions_apart(spark):
    raw = accidents(spark, [
        {"id": "A-1", "end_lat": None, "end_lng": 5.0},
        {"id": "A-1", "end_lat": 5.0, "end_lng": None},
        {"id": "A-1", "end_lat": 5.0, "end_lng": None},
    ])
    r = source_profile(raw).collect()[0]
    assert (r["raw_rows"], r["repeat_rows"]) == (3, 1)
    d = duplicate_ids(raw).collect()[0]
    assert (d["n_rows"], d["n_versions"]) == (3, 2)


def test_exact_median_with_a_hot_key_over_many_partitions(spark):
    rnd = random.Random(5)
    rows = [("hot", rnd.random() * 1000) for _ in range(3000)] + [("cold", float(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["m"] for r in exact_median_by(df, "k", "v", "m").collect()}
    hot = sorted(v for k, v in rows if k == "hot")
    assert got == {"hot": statistics.median(hot), "cold": 3.0}


def test_rows_of_an_id_are_aggregated_before_the_shuffle(spark):
    raw = deliveries(spark)
    for found in (duplicate_ids(raw), latest_versions(clean_accidents(raw))):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in plan.split("Exchange")[-1]
