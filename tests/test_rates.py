"""Rate join: match keys, repeated matches, unmatched rows and coverage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadrisk.operators.rates import (
    county_rates,
    join_coverage,
    population_key_collisions,
    rate_change,
    state_rates,
    unmatched_counties,
)
from roadrisk.plans import rates as plans

FEATURE_SCHEMA = (
    "state string, county string, total_accidents bigint, avg_severity double, "
    "avg_distance_mi double, avg_temperature_f double, avg_visibility_mi double, "
    "avg_precipitation_in double, night_share double, weekend_share double"
)


def features(spark, rows):
    return spark.createDataFrame(
        [(s, c, n, 1.0, 1.0, 1.0, 1.0, 1.0, 0.5, 0.5) for s, c, n in rows], FEATURE_SCHEMA
    )


def population(spark, rows):
    return spark.createDataFrame(rows, "state string, county string, adult_population double")


def test_keys_and_multiplication(spark):
    f = features(spark, [
        ("Ohio", "Elm", 10), ("Ohio", "\tElm County ", 4), ("Ohio", "elm", 3),
        ("Louisiana", "Bay", 2), ("Ohio", "A County Line", 1),
    ])
    p = population(spark, [
        ("Ohio", "Elm", 1000.0), ("Ohio", "Elm County", 2000.0),
        ("Louisiana", "Bay Parish", 50.0), ("Ohio", "A Line", 10.0),
    ])
    got = sorted((r["county"], r["adult_population"], r["accidents_per_1000"]) for r in county_rates(f, p).collect())
    assert got == sorted([
        ("Elm", 1000.0, 10.0), ("Elm", 2000.0, 5.0),
        ("\tElm County ", 1000.0, 4.0), ("\tElm County ", 2000.0, 2.0),
        ("A County Line", 10.0, 100.0),
    ])
    unmatched = sorted(r["county"] for r in unmatched_counties(f, p).collect())
    assert unmatched == ["Bay", "elm"]
    cov = join_coverage(f, p).collect()[0].asDict()
    assert cov == {"feature_rows": 5, "joined_rows": 7, "matched_rows": 5, "unmatched_rows": 2, "multi_matched": 2}
    collisions = [tuple(r) for r in population_key_collisions(p).collect()]
    assert collisions == [("Ohio", "Elm", 2, 3000.0)]


def test_rate_change_needs_one_row_each_year(spark):
    rows = [
        (2019, "Ohio", "Elm", 1.0), (2020, "Ohio", "Elm", 1.5),
        (2019, "Ohio", "Oak", 1.0), (2020, "Ohio", "Oak", 2.0), (2020, "Ohio", "Oak", 3.0),
        (2020, "Ohio", "Ash", 1.0),
    ]
    by_year = spark.createDataFrame(rows, "year int, state string, county string, accidents_per_1000 double")
    got = [tuple(r) for r in rate_change(by_year, 2019, 2020).collect()]
    assert got == [("Ohio", "Elm", 1.0, 1.5, 0.5, 50.0)]


def test_state_rollup_by_year_against_brute_force(spark):
    rows = [
        (2019, "Ohio", "A", 10, 1000.0),
        (2019, "Ohio", "B", 5, 500.0),
        (2020, "Ohio", "A", 7, 1000.0),
        (2020, "Ohio", "A", 3, 1000.0),  # a repeated match counts twice
        (2020, "Iowa", "C", 0, 250.0),
        (None, "Iowa", "C", 2, 250.0),
    ]
    rates = spark.createDataFrame(
        rows, "year int, state string, county string, total_accidents bigint, adult_population double"
    )
    got = {
        (r["year"], r["state"]): (r["counties"], r["total_accidents"], r["adult_population"], r["accidents_per_1000"])
        for r in state_rates(rates, ("year", "state")).collect()
    }
    want = {}
    for y, st, _, n, pop in rows:
        c, a, p = want.get((y, st), (0, 0, 0.0))[:3]
        want[(y, st)] = (c + 1, a + n, p + pop)
    want = {k: (c, a, p, a / p * 1000) for k, (c, a, p) in want.items()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:3] == want[k][:3]
        assert abs(got[k][3] - want[k][3]) < 1e-9


def test_reports_follow_changed_input(spark, sf_small, scratch_dir):
    for name in ("population_cells", "county_shapes"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    raw = spark.read.parquet(f"{sf_small}/accident_reports.parquet")
    totals = []
    for rows in (raw, raw.where("source = 'Source1'")):
        rows.write.mode("overwrite").parquet(f"{scratch_dir}/accident_reports.parquet")
        report = plans.county_rate_report(spark, scratch_dir).where("period = 'all'").agg({"total_accidents": "sum"}).first()[0]
        scored = plans.rate_scaled_score(spark, scratch_dir).count()
        now = plans.county_rates(spark, scratch_dir)
        assert (report, scored) == (now.agg({"total_accidents": "sum"}).first()[0], now.count())
        totals.append(report)
    assert totals[0] > totals[1]


def test_report_without_matching_county_fails(spark, sf_small, scratch_dir):
    spark.read.parquet(f"{sf_small}/population_cells.parquet").write.parquet(f"{scratch_dir}/population_cells.parquet")
    raw = spark.read.parquet(f"{sf_small}/accident_reports.parquet")
    raw.withColumn("county", F.lit("Nowhere")).write.parquet(f"{scratch_dir}/accident_reports.parquet")
    with pytest.raises(ValueError, match="no county matched"):
        plans.county_rate_report(spark, scratch_dir)
