"""Reports of several feeds against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from roadrisk.operators.crossfeed import EARTH_RADIUS_M, cross_feed_duplicates

SCHEMA = "id string, source string, start_time timestamp_ntz, start_lat double, start_lng double"
NOON = dt.datetime(2022, 1, 1, 12)


def _metres(a, b):
    (p, q), (r, s) = (map(math.radians, x[3:5]) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))


def _plain(rows):
    rows, out = sorted(rows, key=lambda r: (r[2], r[0])), {}
    for i, b in enumerate(rows):
        for a in rows[:i]:
            if a[1] != b[1] and b[2] - a[2] <= dt.timedelta(minutes=10) and _metres(a, b) <= 250:
                out[b[0]] = (b[1], a[0], (b[2] - a[2]).total_seconds() / 60, pytest.approx(_metres(a, b), abs=1e-6))
                break
    return out


@pytest.mark.parametrize("lat, lng", [(40.0, -80.0), (89.9995, 10.0), (0.0, 179.9995), (-33.0, 0.0)])
def test_equals_comparison_of_all_pairs(spark, lat, lng):
    """Made-up reports around one place, also at a pole and at the date line."""
    pick = random.Random(int(lat))
    wide = 0.004 / max(math.cos(math.radians(lat)), 0.0002)
    rows = []
    for i in range(400):
        east = lng + pick.uniform(-wide, wide)
        east -= 360 * (east > 180)
        rows.append((f"A-{i}", pick.choice("XYZ"), NOON + dt.timedelta(minutes=pick.randrange(240)), lat + pick.uniform(-0.004, 0.0004), east))
    rows += [(f"B-{i}", pick.choice("XY"), rows[0][2], *rows[0][3:]) for i in range(50)]  # one time and place
    got = {r["id"]: tuple(r)[1:] for r in cross_feed_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _plain(rows) and got


def test_limits_and_missing_values(spark):
    step = math.degrees(250 / EARTH_RADIUS_M)
    rows = [
        ("1", "X", NOON, 10.0, 10.0), ("2", "Y", NOON + dt.timedelta(minutes=10), 10.0, 10.0), ("3", "Y", NOON + dt.timedelta(minutes=10, microseconds=1), 10.0, 10.0),
        ("4", "X", NOON, 20.0, 10.0), ("5", "Y", NOON, 20.0 + step * 0.999999, 10.0), ("6", "Y", NOON, 20.0 + step * 1.000001, 10.0),
        (None, "Z", NOON, 10.0, 10.0), ("7", "Z", None, 10.0, 10.0), ("8", "Z", NOON, None, 10.0), ("9", "Z", NOON, float("nan"), 10.0),
    ]
    reports = spark.createDataFrame(rows, SCHEMA)
    assert {(r["id"], r["duplicate_of"]) for r in cross_feed_duplicates(reports).collect()} == {("2", "1"), ("5", "4")}
    assert cross_feed_duplicates(reports.limit(0)).collect() == []
