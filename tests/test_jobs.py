"""Write jobs: ingest with quarantine, the rate report and the risk report."""

from __future__ import annotations

import datetime as dt
import os

from builders import accidents

from roadrisk.plans import accidents as aq
from roadrisk.plans import jobs
from roadrisk.plans import rates as rq


def _rows(spark, path):
    return spark.read.parquet(path)


def test_ingest_rerun_replaces_output(spark, sf_small, scratch_dir):
    paths = jobs.ingest_accidents(spark, sf_small, scratch_dir)
    n_clean = _rows(spark, paths["clean"]).count()
    n_rej = _rows(spark, paths["quarantine"]).count()
    jobs.ingest_accidents(spark, sf_small, scratch_dir)
    assert _rows(spark, paths["clean"]).count() == n_clean
    assert _rows(spark, paths["quarantine"]).count() == n_rej
    assert n_clean == aq.accident_ingest(spark, sf_small).count()
    assert n_clean + n_rej == spark.read.parquet(os.path.join(sf_small, "accident_reports.parquet")).count()
    years = {r["start_year"] for r in _rows(spark, paths["clean"]).select("start_year").distinct().collect()}
    assert 2020 in years


def test_risk_report_tables(spark, sf_small, scratch_dir):
    paths = jobs.risk_report(spark, sf_small, scratch_dir, num_trees=10)
    assert _rows(spark, paths["rates_all"]).count() == rq.county_rates(spark, sf_small).count()
    assert _rows(spark, paths["rates_2020"]).count() == rq.county_rates_2020(spark, sf_small).count()
    assert _rows(spark, paths["importance"]).count() == 8
    top = _rows(spark, paths["top_counties"]).orderBy("rank").collect()
    expected = rq.top_counties_by_rate(spark, sf_small).collect()
    assert [(r["state"], r["county"]) for r in top] == [(r["state"], r["county"]) for r in expected]
    assert os.path.isdir(paths["model"])
    layers = jobs.map_layers(spark, sf_small, scratch_dir, os.path.join(scratch_dir, "maps"))
    from roadrisk.plans import maps
    assert _rows(spark, layers["choropleth_rate"]).count() == maps.rate_choropleth_layer(spark, sf_small).count()
    assert _rows(spark, layers["bubble_rate"]).count() == maps.rate_bubble_layer(spark, sf_small).count()


def test_population_from_workbooks(spark, sf_small, scratch_dir):
    import pyarrow.parquet as pq
    from test_sources import _xlsx  # small workbook builder of the source tests

    grid = pq.read_table(os.path.join(sf_small, "population_cells.parquet")).to_pylist()
    folder = os.path.join(scratch_dir, "books")
    os.makedirs(folder)
    by_file = {}
    for r in grid:
        by_file.setdefault(r["file"], []).append((r["row_idx"], r["cells"]))
    for name, rows in by_file.items():
        xml = "".join(
            f'<row r="{i + 1}">' + "".join(
                f'<c r="{chr(65 + j) if j < 26 else "A" + chr(65 + j - 26)}{i + 1}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
                for j, v in enumerate(cells) if v is not None
            ) + "</row>"
            for i, cells in sorted(rows)
        )
        with open(os.path.join(folder, name), "wb") as f:
            f.write(_xlsx(xml))
    out = os.path.join(scratch_dir, "population")
    jobs.ingest_population_workbooks(spark, folder, out)
    got = sorted(map(tuple, _rows(spark, out).collect()))
    assert got == sorted(map(tuple, rq.population_ingest(spark, sf_small).collect()))


def test_merge_deliveries_versions(spark, sf_small, scratch_dir):
    from pyspark.sql import functions as F

    from roadrisk.operators.cleaning import clean_accidents
    from roadrisk.operators.quality import latest_versions
    from roadrisk.sources.tables import read_accidents

    raw = read_accidents(spark, sf_small)
    cut = raw.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    first, second = raw.where(F.col("ingested_at") <= cut), raw.where(F.col("ingested_at") > cut)
    v1, v2 = os.path.join(scratch_dir, "v1"), os.path.join(scratch_dir, "v2")
    jobs.merge_deliveries(spark, first, None, v1)
    jobs.merge_deliveries(spark, second, v1, v2)
    expected = sorted(map(tuple, latest_versions(clean_accidents(raw)).collect()), key=str)
    assert sorted(map(tuple, _rows(spark, v2).collect()), key=str) == expected
    jobs.merge_deliveries(spark, second, v1, v2)  # a rerun of the same merge
    assert sorted(map(tuple, _rows(spark, v2).collect()), key=str) == expected


def test_reliable_ranking(spark, scratch_dir):
    """Made-up counties: Elm's rate rests on one accident, and half of Oak's reports are double."""
    from test_boundaries import polygon

    square = lambda x: polygon([(x, 0), (x + 1, 0), (x + 1, 1), (x, 1), (x, 0)])
    shapes = spark.createDataFrame([("1", "39", "Elm", square(0)), ("2", "39", "Oak", square(2)), ("3", "39", "Ash", square(4))], "geoid string, statefp string, name string, geometry binary")
    population = spark.createDataFrame([("Ohio", "Elm County", 100.0), ("OH", "OAK", 4000.0)], "state string, county string, adult_population double")
    day = lambda d: dt.datetime(2022, 1, 1 + d % 28, d // 28)
    rows = [(f"{feed}-{i}", feed, day(i), 0.5, 2.5) for i in range(40) for feed in "AB"] + [("A-elm", "A", day(0), 0.5, 0.5)]
    reports = spark.createDataFrame(rows, "id string, source string, start_time timestamp_ntz, start_lat double, start_lng double")
    paths = jobs.reliable_county_ranking(reports, population, shapes, scratch_dir)
    got = [tuple(r)[:7] for r in _rows(spark, paths["county_ranking"]).orderBy("rank").collect()]
    assert got == [(1, "2", "39", "Oak", 40, 4000.0, 10.0), (2, "1", "39", "Elm", 1, 100.0, 10.0)]
    assert {r["id"] for r in _rows(spark, paths["removed_duplicates"]).collect()} == {f"B-{i}" for i in range(40)}


def test_csv_files_are_parsed_once(spark, scratch_dir, monkeypatch):
    """Made-up deliveries: an accident that comes twice, one without an id and one without a state."""
    folder, seen = os.path.join(scratch_dir, "csv"), spark.sparkContext.accumulator(0)
    rows = [{"id": "A-1"}, {"id": "A-1"}, {"id": None}, {"id": "A-2", "state": None}]
    accidents(spark, rows).write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(folder)
    read = jobs.read_accident_csv

    def counted(*args, **options):
        table = read(*args, **options)
        return spark.createDataFrame(table.rdd.map(lambda row: seen.add(1) or row), table.schema)

    monkeypatch.setattr(jobs, "read_accident_csv", counted)
    paths = jobs.ingest_accident_csv(spark, folder, os.path.join(scratch_dir, "tables"))
    assert sorted((r["id"] or "" for r in _rows(spark, paths["clean"]).collect())) == ["", "A-1", "A-1"]
    assert [(r["id"], r["reason"]) for r in _rows(spark, paths["quarantine"]).collect()] == [("A-2", "missing_location")]
    assert seen.value == len(rows)
