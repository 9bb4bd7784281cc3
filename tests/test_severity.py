"""The classifier of severe accidents and its exact measures."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from roadrisk.operators.severity import fit_severity, severe_chances, severity_metrics, split_by_start

SCHEMA = "state string, hour int, day_of_week int, start_lat double, start_lng double, temperature_f double, visibility_mi double, precipitation_in double, severity double, start_time timestamp_ntz"


def _accidents(spark, severity_of, n=1500):
    """Made-up accidents over two years."""
    pick = random.Random(4)
    rows = []
    for i in range(n):
        hour = pick.randrange(24)
        start = dt.datetime(2021, 1, 1) + dt.timedelta(days=730 * i / n)
        rows.append((pick.choice("ABC"), hour, pick.randrange(7), *(pick.gauss(40, 9) for _ in range(5)), severity_of(hour, pick), start))
    return spark.createDataFrame(rows, SCHEMA)


def _measured(clean):
    train, test = split_by_start(clean, dt.datetime(2022, 1, 1))
    scored = severe_chances(fit_severity(train), test)
    return severity_metrics(scored, train).first(), scored.collect(), train


def test_finds_severe_hours(spark):
    """Severity follows the hour, but neither early nor late hours as a whole."""
    clean = _accidents(spark, lambda hour, pick: 3.0 if hour in (2, 9, 10, 17) else 2.0)
    row, scored, _ = _measured(clean)
    assert (row["n_train"], row["n_test"]) == (750, 750)
    assert row["auc"] > 0.99 and row["log_loss"] < row["base_log_loss"]


def test_measures_equal_plain_ones(spark):
    clean = _accidents(spark, lambda hour, pick: pick.choice([2.0, 2.0, 4.0] if hour < 12 else [2.0, 3.0]), n=600)
    row, scored, train = _measured(clean)
    severe, other = ([r["chance"] for r in scored if r["severe"] == kind] for kind in (1, 0))
    assert row["severe_share"] == len(severe) / len(scored)
    assert row["auc"] == pytest.approx(sum((a > b) + (a == b) / 2 for a in severe for b in other) / len(severe) / len(other))
    assert row["log_loss"] == pytest.approx(-(sum(map(math.log, severe)) + sum(math.log(1 - p) for p in other)) / len(scored))
    share = train.where("severity >= 3").count() / train.count()
    assert row["base_log_loss"] == pytest.approx(-(len(severe) * math.log(share) + len(other) * math.log(1 - share)) / len(scored))


def test_ties_across_partitions_count_half(spark):
    scored = spark.createDataFrame([(float(i % 2), 0.1 * (i % 7)) for i in range(700)], "severe double, chance double").repartition(7)
    train = spark.createDataFrame([(3.0,), (1.0,)], "severity double")
    assert severity_metrics(scored, train).first()["auc"] == pytest.approx(0.5)


@pytest.mark.parametrize("severity", [2.0, 3.0])
def test_one_kind_only(spark, severity):
    row, *_ = _measured(_accidents(spark, lambda hour, pick: severity, n=100))
    assert row["auc"] is None and row["log_loss"] == pytest.approx(0, abs=0.01) and row["base_log_loss"] == pytest.approx(0, abs=1e-9)


def test_empty_periods(spark):
    clean = _accidents(spark, lambda hour, pick: 3.0 if hour < 5 else 1.0, n=100)
    with pytest.raises(ValueError, match="training period"):
        fit_severity(clean.limit(0))
    row = severity_metrics(severe_chances(fit_severity(clean), clean.limit(0)), clean).first()
    assert tuple(row) == (100, 0, None, None, None, None)
