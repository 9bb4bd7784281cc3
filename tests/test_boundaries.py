"""Points in shapes, on shapes drawn by hand."""

from __future__ import annotations

import struct

import pytest

from roadrisk.operators.boundaries import boundary_rates, points_in_shapes, polygons

SQUARE = [(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)]
HOLE = [(0.5, 0.5), (1.5, 0.5), (1.5, 1.5), (0.5, 1.5), (0.5, 0.5)]
TRIANGLE = [(10, 10), (11, 10), (10, 11), (10, 10)]


def polygon(*rings, order="<", code=3, more=()):
    data = struct.pack(f"{order}BII", order == "<", code, len(rings))
    for ring in rings:
        data += struct.pack(f"{order}I", len(ring)) + b"".join(struct.pack(f"{order}{2 + len(more)}d", *p, *more) for p in ring)
    return data


def multipolygon(*parts):
    return struct.pack("<BII", 1, 6, len(parts)) + b"".join(parts)


def test_reads_well_known_binary():
    square = [[[tuple(map(float, p)) for p in SQUARE]]]
    assert polygons(polygon(SQUARE)) == polygons(polygon(SQUARE, order=">")) == polygons(polygon(SQUARE, code=1003, more=(7,))) == square
    assert polygons(multipolygon(polygon(SQUARE), polygon(TRIANGLE)))[0] == square[0]
    point = struct.pack("<BIdd", 1, 1, 0.0, 0.0)
    assert polygons(None) == polygons(b"") == polygons(b"junk") == polygons(point) == polygons(polygon(SQUARE)[:-5]) == []


@pytest.fixture(scope="module")
def shapes(spark):
    rows = [
        ("ring", "39", "Ring", polygon(SQUARE, HOLE)), ("island", "39", "Island", polygon(HOLE)),
        ("two", "39", "Two", multipolygon(polygon(SQUARE), polygon(TRIANGLE))), ("bad", "39", "Bad", b"\x01"),
    ]
    return spark.createDataFrame(rows, "geoid string, statefp string, name string, geometry binary")


@pytest.mark.parametrize("x, y, inside", [
    (0.25, 0.25, {"ring", "two"}),  # between outline and hole, on a cell's corner
    (1.0, 1.0, {"island", "two"}),  # in the hole
    (0.5, 1.0, {"ring", "island", "two"}),  # on the outline of the hole
    (2.0, 2.0, {"ring", "two"}), (0.0, 1.1, {"ring", "two"}), (1.3, 0.0, {"ring", "two"}),  # corner and sides
    (2.001, 1.0, set()), (-0.001, 0.0, set()), (1.0, 2.0001, set()),
    (10.2, 10.3, {"two"}), (10.5, 10.5, {"two"}), (10.6, 10.5, set()),  # a slanted side
])
def test_points(spark, shapes, x, y, inside):
    points = spark.createDataFrame([("A", x, y)], "id string, start_lng double, start_lat double")
    assert {r["geoid"] for r in points_in_shapes(points, shapes).collect()} == inside


def test_cells_inside_a_shape(spark):
    """A wide square has cells that no edge crosses."""
    wide = [(-100.1, 30.1), (-95.1, 30.1), (-95.1, 35.1), (-100.1, 35.1), (-100.1, 30.1)]
    shapes = spark.createDataFrame([("wide", polygon(wide))], "geoid string, geometry binary")
    rows = [(str(i), -101 + i % 30 * 0.25, 29.5 + i // 30 * 0.25) for i in range(900)]
    points = spark.createDataFrame([*rows, ("far", 1e300, 0.0), ("nan", float("nan"), 0.0), ("null", None, None)], "id string, start_lng double, start_lat double")
    got = {r["id"] for r in points_in_shapes(points, shapes).collect()}
    assert got == {i for i, x, y in rows if -100.1 <= x <= -95.1 and 30.1 <= y <= 35.1}


def test_rates(spark, shapes):
    accidents = spark.createDataFrame([("A", 0.1, 0.1), ("A", 0.1, 0.1), (None, 0.1, 0.1), ("B", 1.0, 1.0)], "id string, start_lng double, start_lat double")
    pop = spark.createDataFrame([("Ohio", "Ring County", 500.0), ("OH", "ring", 400.0), ("Ohio", "Bad Parish", 100.0)], "state string, county string, adult_population double")
    got = {r["geoid"]: tuple(r)[3:] for r in boundary_rates(accidents, pop, shapes).collect()}
    assert got == {"ring": (2, 500.0, 4.0), "island": (1, None, None), "two": (3, None, None), "bad": (0, 100.0, 0.0)}
