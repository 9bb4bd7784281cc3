"""Risk model: split sizes and stability, planted signal, metrics rules."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadrisk.operators import model as m
from roadrisk.plans import risk


def county_rows(spark, n, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        feats = [rnd.random() for _ in range(8)]
        # The label is planted on the weekend share (feature 7 of 8).
        label = 10.0 * feats[6] + 0.01 * rnd.random()
        rows.append(("S" + str(i % 5), f"County {i}", feats, label))
    return spark.createDataFrame(rows, "state string, county string, features array<double>, label double")


def test_split_size_and_stability(spark):
    fv = county_rows(spark, 11)
    split = m.holdout_split(fv)
    assert split.where("is_test").count() == 3
    assert split.where("not is_test").count() == 8
    fv200 = county_rows(spark, 200)
    a = {(r["county"]) for r in m.holdout_split(fv200).where("is_test").collect()}
    b = {(r["county"]) for r in m.holdout_split(fv200.repartition(7).orderBy(F.rand(5))).where("is_test").collect()}
    assert a == b and len(a) == math.ceil(0.2 * 200)


def test_split_keeps_identical_rows_apart(spark):
    rows = [("S", "Same", [1.0] * 8, 2.0)] * 6
    fv = spark.createDataFrame(rows, "state string, county string, features array<double>, label double")
    split = m.holdout_split(fv)
    assert split.count() == 6 and split.where("is_test").count() == math.ceil(0.2 * 6)


def test_planted_feature_ranks_first_and_predictions_in_range(spark):
    fv = county_rows(spark, 150)
    split = m.holdout_split(fv)
    model = m.fit_forest(split.where(~F.col("is_test")), num_trees=20)
    imp = m.feature_importance(spark, model).collect()
    assert imp[0]["feature"] == "weekend_share"
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert all(r["importance"] >= 0 for r in imp)
    train = split.where(~F.col("is_test"))
    lo, hi = train.agg(F.min("label"), F.max("label")).collect()[0]
    scores = m.risk_scores(model, fv).collect()
    assert all(lo - 1e-9 <= r["predicted_rate"] <= hi + 1e-9 for r in scores)
    assert all(0.0 <= r["risk_score"] < 100.0 for r in scores)
    metrics = m.holdout_metrics(model, split).collect()[0]
    assert metrics["n_test"] == 30 and metrics["n_train"] == 120
    assert metrics["r2"] > 0.5


def test_fit_is_repeatable(spark):
    fv = county_rows(spark, 60)
    train = m.holdout_split(fv).where("not is_test")
    a = m.fit_forest(train, num_trees=5).featureImportances.toArray().tolist()
    b = m.fit_forest(train.repartition(3).orderBy(F.rand(1)), num_trees=5).featureImportances.toArray().tolist()
    assert a == b


def test_metrics_edge_cases(spark):
    rows = [("S", "a", [0.0] * 8, 2.0, True), ("S", "b", [0.0] * 8, 2.0, True), ("S", "c", [0.0] * 8, 9.0, False)]
    split = spark.createDataFrame(rows, "state string, county string, features array<double>, label double, is_test boolean")
    perfect = split.withColumn("prediction", F.col("label"))
    off = split.withColumn("prediction", F.col("label") + 1)
    m_predict = m.predict
    try:
        m.predict = lambda model, df: perfect if model == "perfect" else off
        r_perfect = m.holdout_metrics("perfect", split).collect()[0]
        r_off = m.holdout_metrics("off", split).collect()[0]
        one = split.where("county <> 'b'")
        m.predict = lambda model, df: one.withColumn("prediction", F.col("label"))
        r_one = m.holdout_metrics("one", one).collect()[0]
    finally:
        m.predict = m_predict
    assert (r_perfect["r2"], r_perfect["mae"]) == (1.0, 0.0)
    assert (r_off["r2"], r_off["mae"]) == (0.0, 1.0)
    assert r_one["r2"] is None and r_one["n_test"] == 1


def test_empty_training_set_fails(spark):
    fv = county_rows(spark, 5).where("false")
    try:
        m.fit_forest(fv, num_trees=2)
    except ValueError as exc:
        assert "no training rows" in str(exc)
    else:
        raise AssertionError("expected ValueError")


def _counties(spark, n, partitions=3):
    """Made-up county rows whose rate follows the first feature."""
    rows = [("Ohio", f"C{i}", [float(i % 9), *[1.0] * 6, 1000.0 + i], float(i % 9)) for i in range(n)]
    return spark.createDataFrame(rows, "state string, county string, features array<double>, label double").repartition(partitions)


def test_folds_do_not_depend_on_layout(spark):
    folds = {p: {r["county"]: r["fold"] for r in m.cross_validation_folds(_counties(spark, 53, p)).collect()} for p in (1, 5)}
    assert folds[1] == folds[5] and len(folds[1]) == 53
    assert sorted(Counter(folds[1].values()).values()) == [10, 10, 11, 11, 11]
    assert sorted(r["fold"] for r in m.cross_validation_folds(_counties(spark, 3)).collect()) == [1, 2, 3]
    with pytest.raises(ValueError, match="two rows"):
        m.cross_validation_folds(_counties(spark, 1))


def test_every_county_is_tested_once(spark, sf_small):
    rows = risk.risk_model_folds(spark, sf_small, num_trees=3).collect()
    n = risk.feature_vectors(spark, sf_small).count()
    assert [r["fold"] for r in rows] == list(range(1, len(rows) + 1)) and sum(r["n_test"] for r in rows) == n
    assert all(r["n_train"] + r["n_test"] == n for r in rows)


def test_year_pairs(spark):
    """Elm has a rate in three years, Oak twice in one of them, Ash with a gap."""
    rates = [(2017, "Elm", 1.0), (2018, "Elm", 2.0), (2019, "Elm", 4.0), (2017, "Oak", 1.0), (2018, "Oak", 1.0), (2018, "Oak", 3.0), (2017, "Ash", 1.0), (2019, "Ash", 1.0)]
    by_year = spark.createDataFrame(rates, "year int, county string, accidents_per_1000 double")
    by_year = by_year.withColumns({"state": F.lit("Ohio"), **{c: F.col("accidents_per_1000") * 10 for c in m.FEATURE_NAMES}})
    got = {(r["year"], r["county"], r["features"][0], r["last_rate"], r["label"]) for r in m.year_pairs(by_year).collect()}
    assert got == {(2018, "Elm", 10.0, 1.0, 2.0), (2019, "Elm", 20.0, 2.0, 4.0)}


def test_backtest_learns_from_earlier_years_only(spark, sf_mid):
    rows = risk.risk_forecast_backtest(spark, sf_mid, num_trees=3).orderBy("year").collect()
    assert len(rows) >= 3
    for before, after in zip(rows, rows[1:]):
        assert after["n_train"] == before["n_train"] + before["n_test"]


def test_more_training_rows_do_not_add_partitions_without_end():
    assert [m.training_partitions(n) for n in (1, 400, 401, 3200)] == [1, 1, 2, 8]
    assert m.training_partitions(1_000_000) == m.training_partitions(10_000) == 8
