"""Batch jobs that write tables: accident ingest with quarantine, the county
rate report, the risk report and the id-keyed merge of accident deliveries.

Every job takes its input folder and an output folder. Outputs are written
with ``overwrite``, so a rerun after a failure replaces what a stopped run left
behind, without extra or lost rows. Later steps read the tables earlier steps
wrote, which cuts lineage: the clean accident table is partitioned by start
year, so a one-year report reads one partition only.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators import model as m
from roadrisk.operators.boundaries import boundary_rates
from roadrisk.operators.cleaning import CLEAN_COLUMNS, RAW_COLUMNS, accident_rejects, clean_accidents
from roadrisk.operators.crossfeed import cross_feed_duplicates
from roadrisk.operators.features import county_features
from roadrisk.operators.intervals import rate_intervals
from roadrisk.operators.lineage import materialize
from roadrisk.operators.population import population_ingest
from roadrisk.operators.quality import latest_versions
from roadrisk.operators.ranking import rank_all, safest_by_rate, top_by_rate
from roadrisk.operators.rates import county_rates, join_coverage, unmatched_counties
from roadrisk.operators.features import county_centroids
from roadrisk.operators.layers import bubble_layer, choropleth_layer
from roadrisk.operators.ranking import minmax_score
from roadrisk.sources.csv import read_accident_csv
from roadrisk.sources.tables import read_accidents, read_county_shapes, read_population_cells
from roadrisk.sources.workbooks import read_workbooks

FOCUS_YEAR = 2020


def _write(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ingest_accidents(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Validate raw accident records; write clean rows partitioned by start
    year and every rejected row, with its reason, to the quarantine."""
    return _write_accidents(read_accidents(spark, data_dir), out_dir)


def ingest_accident_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> dict[str, str]:
    """The same for a folder of CSV deliveries. Their files may differ in columns
    and in the order of them; a file without a column that the clean table needs
    stops the job, which names the file.

    The files are parsed once: the columns that both tables need are kept on disk
    until both are written."""
    raw = read_accident_csv(spark, csv_dir, required=RAW_COLUMNS).select(*RAW_COLUMNS).persist(StorageLevel.DISK_ONLY)
    try:
        return _write_accidents(raw, out_dir)
    finally:
        raw.unpersist()


def _write_accidents(raw: DataFrame, out_dir: str) -> dict[str, str]:
    paths = {
        "clean": os.path.join(out_dir, "clean_accidents"),
        "quarantine": os.path.join(out_dir, "accident_quarantine"),
    }
    # Rebalance on the partition column before the write: adaptive execution
    # splits a year that holds many rows into tasks of the advisory size and
    # merges small ones, so each year gets files of about that size instead of
    # one small file per input task and year. The rejects are rebalanced
    # without keys for the same reason.
    clean = clean_accidents(raw).withColumn("start_year", F.year("start_time"))
    _write(clean.hint("rebalance", "start_year"), paths["clean"], ("start_year",))
    _write(accident_rejects(raw).hint("rebalance"), paths["quarantine"])
    return paths


def read_clean_table(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    if year is not None:
        df = df.where(F.col("start_year") == year)
    return df.select(*CLEAN_COLUMNS)


def rate_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Accidents and workbooks to county rates for all years and the focus
    year, with the population table, unmatched counties and join coverage.

    Raises ValueError when no county matches a population row."""
    paths = ingest_accidents(spark, data_dir, out_dir)
    pop_path = os.path.join(out_dir, "county_population")
    _write(population_ingest(read_population_cells(spark, data_dir)), pop_path)
    pop = spark.read.parquet(pop_path)

    periods = {"all": None, str(FOCUS_YEAR): FOCUS_YEAR}
    for period, year in periods.items():
        feats_path = os.path.join(out_dir, f"county_features_{period}")
        _write(county_features(read_clean_table(spark, paths["clean"], year)), feats_path)
        feats = spark.read.parquet(feats_path)
        rates_path = os.path.join(out_dir, f"county_rates_{period}")
        _write(county_rates(feats, pop), rates_path)
        paths[f"features_{period}"] = feats_path
        paths[f"rates_{period}"] = rates_path
        if period == "all":
            if spark.read.parquet(rates_path).limit(1).count() == 0:
                raise ValueError("no county matched a population row; check state and county names")
            paths["unmatched"] = os.path.join(out_dir, "unmatched_counties")
            _write(unmatched_counties(feats, pop), paths["unmatched"])
            paths["coverage"] = os.path.join(out_dir, "join_coverage")
            _write(join_coverage(feats, pop), paths["coverage"])
    paths["population"] = pop_path
    return paths


def risk_report(spark: SparkSession, data_dir: str, out_dir: str, **forest) -> dict[str, str]:
    """The rate report, then the forest: fit on the training counties, save
    the model, write scores for both periods, importances, hold-out metrics
    and the top and safest 20 counties with their scores."""
    paths = rate_report(spark, data_dir, out_dir)
    rates_all = spark.read.parquet(paths["rates_all"])
    fv = m.feature_vectors(rates_all).persist()
    try:
        split = m.holdout_split(fv)
        split_path = os.path.join(out_dir, "holdout_split")
        _write(split, split_path)
        split = spark.read.parquet(split_path)
        model = m.fit_forest(split.where(~F.col("is_test")), **forest)
        paths["model"] = os.path.join(out_dir, "risk_model")
        model.save(paths["model"])

        outputs = {
            "importance": m.feature_importance(spark, model),
            "holdout_metrics": m.holdout_metrics(model, split),
            "risk_scores_all": m.risk_scores(model, fv),
            f"risk_scores_{FOCUS_YEAR}": m.risk_scores(
                model, m.feature_vectors(spark.read.parquet(paths[f"rates_{FOCUS_YEAR}"]))
            ),
        }
        for name, df in outputs.items():
            paths[name] = os.path.join(out_dir, name)
            _write(df, paths[name])
    finally:
        fv.unpersist()

    scores = spark.read.parquet(paths["risk_scores_all"]).groupBy(
        "state", "county", "adult_population"
    ).agg(F.max("risk_score").alias("risk_score"))
    for name, ranked in (("top_counties", top_by_rate(rates_all)), ("safest_counties", safest_by_rate(rates_all))):
        paths[name] = os.path.join(out_dir, name)
        _write(ranked.join(scores, ["state", "county", "adult_population"], "left"), paths[name])
    return paths


def merge_deliveries(
    spark: SparkSession, batch: DataFrame, current_path: str | None, out_path: str
) -> None:
    """Merge one delivery of raw records into the current-version table.

    The batch is validated; its clean rows with an id are merged with the
    current table (one row per id) and the latest arrival per id wins, so a
    re-sent record that fails validation never replaces a valid one. The
    result goes to a new version folder, so rerunning a merge from the same
    current version gives the same table."""
    incoming = clean_accidents(batch)
    if current_path is None:
        merged = latest_versions(incoming)
    else:
        current = spark.read.parquet(current_path).select(*CLEAN_COLUMNS)
        merged = latest_versions(current.unionByName(incoming.select(*CLEAN_COLUMNS)))
    _write(merged, out_path)


def ingest_population_workbooks(spark: SparkSession, workbook_dir: str, out_path: str) -> None:
    """Read a folder of age-band workbooks (in parallel per file) and write the
    adult population per (state, county). Fails naming any file whose header
    lacks State or County."""
    grid_path = out_path.rstrip("/") + "_cells"
    _write(read_workbooks(spark, workbook_dir), grid_path)
    _write(population_ingest(spark.read.parquet(grid_path)), out_path)


def map_layers(spark: SparkSession, data_dir: str, report_dir: str, out_dir: str) -> dict[str, str]:
    """Map-ready tables from a finished risk report: choropleth and point
    layers for the model scores (both periods) and for the rescaled observed
    rate."""
    shapes = read_county_shapes(spark, data_dir)
    clean = read_clean_table(spark, os.path.join(report_dir, "clean_accidents"))
    centroids_path = os.path.join(out_dir, "county_centroids")
    _write(county_centroids(clean), centroids_path)
    centroids = spark.read.parquet(centroids_path)
    rate_scores = minmax_score(
        spark.read.parquet(os.path.join(report_dir, "county_rates_all")).select(
            "state", "county", "accidents_per_1000"
        ),
        "accidents_per_1000",
        "score",
    )
    scores = {
        "risk": (spark.read.parquet(os.path.join(report_dir, "risk_scores_all")), "risk_score"),
        f"risk_{FOCUS_YEAR}": (
            spark.read.parquet(os.path.join(report_dir, f"risk_scores_{FOCUS_YEAR}")),
            "risk_score",
        ),
        "rate": (rate_scores, "score"),
    }
    paths = {}
    for name, (table, col) in scores.items():
        paths[f"choropleth_{name}"] = os.path.join(out_dir, f"choropleth_{name}")
        _write(choropleth_layer(shapes, table, col), paths[f"choropleth_{name}"])
        if name != f"risk_{FOCUS_YEAR}":
            paths[f"bubble_{name}"] = os.path.join(out_dir, f"bubble_{name}")
            _write(bubble_layer(centroids, table, col), paths[f"bubble_{name}"])
    return paths


def reliable_county_ranking(reports: DataFrame, population: DataFrame, shapes: DataFrame, out_dir: str) -> dict[str, str]:
    """Ranks counties so that double reports, name spellings and small numbers do
    not decide the order.

    Reports that another feed made before are listed and left out, accidents count
    where they started, and counties are ranked by the lower limit of their rate: a
    few accidents among few people prove little. Only counties with a population
    take part."""
    paths = {name: os.path.join(out_dir, name) for name in ("removed_duplicates", "county_ranking")}
    _write(cross_feed_duplicates(reports), paths["removed_duplicates"])
    removed = reports.sparkSession.read.parquet(paths["removed_duplicates"])
    rates = boundary_rates(reports.join(removed, "id", "left_anti"), population, shapes).where("adult_population is not null")
    order = [F.col("rate_low").desc_nulls_last(), F.asc("geoid")]
    columns = ("geoid", "statefp", "name", "total_accidents", "adult_population", "accidents_per_1000", "rate_low", "rate_high")
    _write(rank_all(rate_intervals(materialize(rates)), order, columns), paths["county_ranking"])
    return paths
