"""Neighbouring shapes and clusters on maps drawn by hand."""

from __future__ import annotations

import math

import pytest

from roadrisk.operators.clusters import neighbouring_shapes, rate_clusters
from test_boundaries import multipolygon, polygon


def box(x, y, width=1.0, height=1.0):
    return [(x, y), (x + width, y), (x + width, y + height), (x, y + height), (x, y)]


def _pairs(spark, shapes):
    found = neighbouring_shapes(spark.createDataFrame(list(shapes.items()), "geoid string, geometry binary")).collect()
    assert {(r["other"], r["geoid"]) for r in found} == {(r["geoid"], r["other"]) for r in found}
    return {"".join(sorted(r)) for r in found}


def test_shapes_that_share_a_point(spark):
    shapes = {
        "a": polygon(box(0, 0)), "b": polygon(box(1, 0.3)),  # a side in part
        "c": polygon(box(2, 1.3)),  # a corner of b
        "d": polygon(box(10, 10, 3, 3), box(11, 11)), "e": polygon(box(11, 11)), "f": polygon(box(11.2, 11.2, 0.1, 0.1)),  # e fills the hole of d
        "g": polygon(box(10.2, 10.2, 0.1, 0.1)),  # within d
        "h": multipolygon(polygon(box(-5, 0)), polygon(box(0.5, -1))),  # its second part touches a
        "i": polygon([(-4, 1), (-1.0, 4.0), (-4, 4), (-4, 1)]), "j": polygon([(-2.5, 2.5), (-2, 1), (-1, 1), (-2.5, 2.5)]),  # on a slanted side
        "k": polygon(box(3.001, 0)), "x": b"junk", "y": None,
    }
    assert _pairs(spark, shapes) == {"ab", "bc", "de", "ef", "dg", "ah", "hi", "ij"}


def test_crossing_edges_without_corners_inside(spark):
    assert _pairs(spark, {"a": polygon(box(0, 1, 9, 1)), "b": polygon(box(4, 0, 1, 9))}) == {"ab"}


def test_high_and_low_groups(spark):
    """A strip of 30 squares: the first three have high rates, the last three low ones."""
    rates = [90.0] * 3 + [50.0] * 24 + [10.0] * 3
    shapes = spark.createDataFrame([(f"{i:02}", polygon(box(i, 0))) for i in range(30)], "geoid string, geometry binary")
    table = spark.createDataFrame([(f"{i:02}", f"N{i}", r) for i, r in enumerate(rates)] + [("99", "no rate", None)], "geoid string, name string, accidents_per_1000 double")
    got = {r["geoid"]: r for r in rate_clusters(table, shapes).collect()}
    mean = sum(rates) / 30
    spread = math.sqrt(sum((r - mean) ** 2 for r in rates) / 30)
    for i in range(30):
        near = rates[max(0, i - 1) : i + 2]
        k = len(near)
        z = (sum(near) - k * mean) / (spread * math.sqrt((30 * k - k * k) / 29))
        row = got[f"{i:02}"]
        assert (row["neighbours"], row["z"]) == (k - 1, pytest.approx(z, abs=1e-9))
        assert row["cluster"] == ("high" if i < 3 else "low" if i > 26 else "none")
    assert len(got) == 30


def test_no_score_without_differences(spark):
    shapes = spark.createDataFrame([(g, polygon(box(i, 0))) for i, g in enumerate("ab")], "geoid string, geometry binary")
    schema = "geoid string, name string, accidents_per_1000 double"
    for rows in ([("a", "A", 1.0), ("b", "B", 2.0)], [("a", "A", 1.0), ("a", "A", 1.0), ("c", "C", 1.0)], []):
        got = rate_clusters(spark.createDataFrame(rows, schema), shapes).collect()
        assert [(r["z"], r["cluster"]) for r in got] == [(None, "none")] * len(rows)
