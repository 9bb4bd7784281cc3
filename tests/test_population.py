"""Header discovery, band sums and county population rules."""

from __future__ import annotations

import pytest
from builders import grid

from roadrisk.operators.population import (
    describe_population,
    header_map,
    population_cell_issues,
    population_ingest,
    population_rows,
)

BAND_ROW_A = [None, None, "18 to 24 years", None, "Under 18 years", None, "25 to 34 years", None]
KEY_ROW_A = ["State", "County", "Population", "Percent", "Population", "Percent", "Population", "Percent"]
SUB_ROW = ["Geographic Area", None, "Estimate", None, "Estimate", None, "Estimate", None]


def sheet_a():
    return [
        BAND_ROW_A,
        KEY_ROW_A,
        SUB_ROW,
        ["Ohio", "Elm County", "100", "1", "999", "1", "50", "1"],
        ["Ohio", "Elm County", "100", "1", "999", "1", "50", "1"],  # repeated data row
        [" OH ", " Oak County", "(X)", "1", "5", "1", "1234.0", "1"],
        ["Ohio", "nan", "10", "1", None, None, "10", "1"],
        ["Ohio", "Zero County", "-", "1", "7", "1", None, "1"],
        [None, None, None, None, None, None, None, None],
        ["Source: made-up note", None, None, None, None, None, None, None],
    ]


def sheet_b():
    # County before State, and a band missing.
    return [
        [None, None, "25 to 34 years", None],
        ["County", "State", "Population", "Percent"],
        [None, None, "Estimate", None],
        ["Elm", "Ohio", "7", "1"],
    ]


def test_header_map(spark):
    got = sorted(tuple(r) for r in header_map(grid(spark, {"a": sheet_a(), "b": sheet_b()})).collect())
    assert got == sorted([
        ("a", "State", 0), ("a", "County", 1), ("a", "18 to 24 years", 2), ("a", "25 to 34 years", 6),
        ("b", "State", 1), ("b", "County", 0), ("b", "25 to 34 years", 2),
    ])


def test_rows_sum_counted_bands_only(spark):
    rows = {(r["file"], r["row_idx"]): r for r in population_rows(grid(spark, {"a": sheet_a()})).collect()}
    assert rows[("a", 3)]["adult_population"] == 150.0  # the Under-18 band is not counted
    assert rows[("a", 5)]["adult_population"] == 1234.0  # '(X)' counts 0
    assert rows[("a", 7)]["adult_population"] == 0.0
    assert rows[("a", 8)]["state"] is None
    assert len(rows) == 7


def test_cell_issues(spark):
    got = sorted(tuple(r) for r in population_cell_issues(grid(spark, {"a": sheet_a()})).collect())
    assert got == [("a", 5, "18 to 24 years", "(X)"), ("a", 7, "18 to 24 years", "-")]


def test_ingest_groups_trims_and_expands(spark):
    got = sorted(tuple(r) for r in population_ingest(grid(spark, {"a": sheet_a(), "b": sheet_b()})).collect())
    assert got == sorted([
        ("Ohio", "Elm County", 300.0),
        ("Ohio", "Oak County", 1234.0),
        ("Ohio", "Elm", 7.0),
    ])


def test_missing_key_label_names_the_file(spark):
    bad = [[None, "18 to 24 years"], ["Place", "Population"], [None, None], ["Elm", "5"]]
    with pytest.raises(ValueError, match="broken.xlsx"):
        population_ingest(grid(spark, {"broken.xlsx": bad, "a": sheet_a()}))


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 10.0, 20.0, 100.0)], "adult_population double")
    r = describe_population(df).collect()[0]
    assert (r["n"], r["min"], r["p25"], r["p50"], r["p75"], r["max"]) == (4, 0.0, 7.5, 15.0, 40.0, 100.0)
    one = describe_population(df.limit(1)).collect()[0]
    assert one["stddev"] is None
