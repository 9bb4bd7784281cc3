"""Map-layer rules on small hand-built tables. All values are made up."""

from __future__ import annotations

from roadrisk.operators.layers import bubble_layer, choropleth_layer, unmapped_scores

SHAPES = "statefp string, countyfp string, geoid string, name string, lsad string, aland bigint, geometry binary"
SCORES = "state string, county string, accidents_per_1000 double, score double"


def test_choropleth_rules(spark):
    shapes = spark.createDataFrame([
        ("39", "001", "39001", "Elm", "County", 1, b"\x01"),
        ("39", "003", "39003", " OAK ", "County", 1, b"\x02"),
        ("02", "005", "02005", "Ice", "Borough", 1, b"\x03"),
        ("66", "007", "66007", "Elm", "County", 1, b"\x04"),
        ("39", "009", "39009", "Ash", "County", 1, b"\x05"),
    ], SHAPES)
    scores = spark.createDataFrame([
        ("Ohio", "Elm", 1.0, 10.0),
        ("ohio ", "ELM", 2.0, 30.0),
        ("Ohio", "Oak", 3.0, -5.0),
        ("Alaska", "Ice", 4.0, 100.0),
        ("Ohio", "Ash County", 5.0, 50.0),
    ], SCORES)
    rows = choropleth_layer(shapes, scores, "score").collect()
    by_geo = {}
    for r in rows:
        by_geo.setdefault(r["geoid"], []).append(r)
    assert set(by_geo) == {"39001", "39003", "66007", "39009"}
    assert sorted(r["score"] for r in by_geo["39001"]) == [10.0, 30.0]
    assert by_geo["66007"][0]["has_data"] is False and by_geo["66007"][0]["intensity"] is None
    assert by_geo["39009"][0]["has_data"] is False
    cap = 50.0 + 0.96 * 50.0  # 99th percentile of -5, 10, 30, 50, 100, Alaska included
    elm = {r["score"]: r["intensity"] for r in by_geo["39001"]}
    assert abs(elm[30.0] - 30.0 / cap) < 1e-12 and by_geo["39003"][0]["intensity"] == 0.0
    assert by_geo["39001"][0]["geometry"] in (b"\x01", bytearray(b"\x01"))
    lost = sorted((r["state"], r["county"]) for r in unmapped_scores(shapes, scores, "score").collect())
    assert lost == [("Ohio", "Ash County")]


def test_bubble_exact_keys_and_zero_cap(spark):
    centroids = spark.createDataFrame(
        [("Ohio", "Elm", 40.0, -80.0), ("Ohio", "Elm County", 41.0, -81.0)],
        "state string, county string, start_lat double, start_lng double",
    )
    scores = spark.createDataFrame([("Ohio", "Elm", 1.0, 0.0), ("Ohio", "elm", 1.0, 5.0)], SCORES)
    rows = bubble_layer(centroids, scores, "score").collect()
    assert [(r["county"], r["score"], r["intensity"]) for r in rows] == [("Elm", 0.0, 0.0)]
