"""Suggested county names against a comparison with every known name."""

from __future__ import annotations

import random

from roadrisk.operators.misspellings import closest_names, county_name_suggestions


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_equals_comparison_with_every_name(spark):
    """Made-up names over few letters, so that many are near each other."""
    pick = random.Random(3)
    name = lambda: "".join(pick.choice("abé😀 ") for _ in range(pick.randrange(0, 9)))
    known = {(pick.choice("XY"), name()) for _ in range(150)}
    names = {(pick.choice("XYZ"), name()) for _ in range(150)}
    want = {}
    for state, county in names:
        near = [(_edits(county, other), other) for s, other in known if s == state]
        least = min(near, default=(9, ""))[0]
        if least <= 2:
            want[state, county] = sorted(o for d, o in near if d == least), least
    schema = "state string, county string"
    got = closest_names(spark.createDataFrame(sorted(names), schema), spark.createDataFrame(sorted(known), schema))
    assert {(r["state"], r["county"]): (r["suggestions"], r["distance"]) for r in got.collect()} == want


def test_places_without_population(spark):
    pop = spark.createDataFrame(
        [("Ohio", "Marlow County", 10.0), ("OH", " marlow ", 9.0), ("Ohio", "Harlow", 5.0), ("Iowa", "Barlow", 5.0)],
        "state string, county string, adult_population double",
    )
    rows = [("OHIO", "MARLOW"), *[("OHIO", "MRALOW")] * 2, ("OHIO", "BARLOW"), ("OHIO", "FAR AWAY"), ("UTAH", "MARLOW"), ("OHIO", "X" * 5000), (None, "A"), ("OHIO", None)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in county_name_suggestions(spark.createDataFrame(rows, "state string, county string"), pop).collect()}
    assert got == {
        ("OHIO", "MRALOW"): (2, ["MARLOW"], 2), ("OHIO", "BARLOW"): (1, ["HARLOW", "MARLOW"], 1),
        ("OHIO", "FAR AWAY"): (1, [], None), ("UTAH", "MARLOW"): (1, [], None), ("OHIO", "X" * 5000): (1, [], None),
    }
