"""Hotspots against a plain version that compares all pairs."""

from __future__ import annotations

import math
import random

import pytest

from roadrisk.operators import hotspots
from roadrisk.operators.crossfeed import EARTH_RADIUS_M
from roadrisk.operators.hotspots import accident_hotspots, connected_groups

SCHEMA = "id string, start_lat double, start_lng double, severity double"
METRE = math.degrees(1 / EARTH_RADIUS_M)


def _metres(a, b):
    (p, q), (r, s) = (map(math.radians, x[1:3]) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))


def _plain(rows, metres=150, least=10):
    near = [[j for j, b in enumerate(rows) if _metres(a, b) <= metres] for a in rows]
    cores = {i for i, found in enumerate(near) if len(found) >= least}
    out, seen = {}, set()
    for start in sorted(cores, key=lambda i: rows[i][0]):
        if start in seen:
            continue
        group, todo = {start}, [start]
        while todo:
            new = cores.intersection(near[todo.pop()]) - group
            group |= new
            todo += new
        seen |= group
        members = {j for i in group for j in near[i]}
        mean = lambda k: pytest.approx(sum(rows[j][k] for j in members) / len(members), abs=1e-9)
        out[rows[start][0]] = (len(group), len(members), mean(3), mean(1), mean(2))
    return out


@pytest.mark.parametrize("lat, lng", [(40.0, -80.0), (89.9, 10.0)])
def test_equals_comparison_of_all_pairs(spark, lat, lng):
    """Made-up accidents: thin and crowded spots, a street, and one place with many."""
    pick = random.Random(int(lat))
    at = lambda north, east: (lat + north * METRE, lng + east * METRE / math.cos(math.radians(lat)))
    spots = [at(pick.uniform(0, 2500), pick.uniform(0, 2500)) for _ in range(250)]
    for width, size in ((60, 40), (200, 60), (90, 12), (120, 9)):
        north, east = pick.uniform(0, 2500), pick.uniform(0, 2500)
        spots += [at(north + pick.gauss(0, width), east + pick.gauss(0, width)) for _ in range(size)]
    spots += [at(3000, 40 * i) for i in range(60)] + [at(1000, 3100)] * 30
    # Two crowded spots whose nearest accidents are within reach, and two that just miss it.
    for north, gap in ((4000, 149.5), (5000, 150.5)):
        spots += [at(north + 20 * (i % 5), -8 * (i // 5)) for i in range(30)] + [at(north + 20 * (i % 5), gap + 8 * (i // 5)) for i in range(30)]
    rows = [(f"A-{i}", *spot, float(pick.randrange(1, 5))) for i, spot in enumerate(spots)]
    got = {r["hotspot"]: tuple(r)[1:] for r in accident_hotspots(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = _plain(rows)
    assert got == want and len(want) > 4


def test_missing_values_and_empty_tables(spark):
    rows = [(f"{i}", 10.0, 20.0, None) for i in range(10)] + [(None, 10.0, 20.0, 1.0), ("a", None, 20.0, 1.0), ("b", 95.0, 20.0, 1.0), ("c", float("nan"), 20.0, 1.0)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in accident_hotspots(table).collect()] == [("0", 10, 10, None, 10.0, 20.0)]
    assert accident_hotspots(table.limit(0)).collect() == accident_hotspots(table, least_accidents=11).collect() == []


def test_groups_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 200)] + [(300, 301), (305, 301), (7, 7)]
    got = {r["node"]: r["first"] for r in connected_groups(spark.createDataFrame(links, "a int, b int")).collect()}
    assert got == {i: 1 for i in range(2, 201)} | {301: 300, 305: 300}


def test_cells_of_one_group_are_not_cut_finer(spark, monkeypatch):
    """A made-up street: cells next to each other settle that all of it is one hotspot."""
    rows = [(f"A-{i:03}", 45 * (i // 10) * METRE, 0.0, 2.0) for i in range(200)]
    cell, sides = hotspots._cell, []
    monkeypatch.setattr(hotspots, "_cell", lambda side: sides.append(side) or cell(side))
    got = [tuple(r)[:4] for r in accident_hotspots(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [("A-000", 200, 200, 2.0)] and len(sides) == 1


def test_repeated_ids(spark):
    """Rows that share an id count one by one."""
    rows = [(f"A-{i // 2}", 40.0 + 30 * i * METRE, -80.0, 2.0) for i in range(20)]
    got = accident_hotspots(spark.createDataFrame(rows, SCHEMA), least_accidents=5).collect()
    assert [tuple(r)[:4] for r in got] == [("A-0", 20, 20, 2.0)]


def test_only_the_cells_near_points_are_copied(spark):
    box = "struct<low_x double, high_x double, low_y double, high_y double, low_z double, high_z double>".replace(" double", ": double")
    table = lambda name, places: spark.createDataFrame([(x, (x, x, 0.0, 0.0, 0.0, 0.0)) for x in places], f"{name} double, box {box}")
    near = hotspots._near(table("point", [0.0, 799.0, 5000.0]), table("cell", [-100.0, 0.0, 101.0, 850.0]), 100.0, widest=0.0)
    assert {(r["point"], r["cell"]) for r in near.collect()} == {(0.0, -100.0), (0.0, 0.0), (799.0, 850.0)}
    copies = [line for line in near._jdf.queryExecution().analyzed().toString().splitlines() if "Generate explode" in line]
    assert len(copies) == 3 and all("other_box" in line for line in copies)
