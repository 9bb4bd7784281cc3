"""Shared building blocks of the query plans: each returns a lazy DataFrame
read from a data folder holding the four input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators.cleaning import clean_accidents, year_slice
from roadrisk.operators.features import county_features
from roadrisk.operators.lineage import materialize
from roadrisk.operators.population import population_ingest
from roadrisk.operators.quality import latest_versions
from roadrisk.operators.rates import county_rates
from roadrisk.sources.tables import (
    read_accidents,
    read_population_cells,
    read_county_shapes,
    read_registrations,
)

FOCUS_YEAR = 2020


def raw_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_accidents(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_accidents(read_accidents(spark, data_dir))


def clean_in_year(spark: SparkSession, data_dir: str, year: int = FOCUS_YEAR) -> DataFrame:
    return year_slice(clean(spark, data_dir), year)


def population(spark: SparkSession, data_dir: str) -> DataFrame:
    return population_ingest(read_population_cells(spark, data_dir))


def features(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    rows = clean(spark, data_dir) if year is None else clean_in_year(spark, data_dir, year)
    return county_features(rows)


def rates(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    return county_rates(features(spark, data_dir, year), population(spark, data_dir))


def rate_table(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """County rates computed and checkpointed now, for plans that read them
    several times. Every call reads the input as it is; a plan calls this once
    and hands the table on."""
    return materialize(rates(spark, data_dir, year))


def current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_versions(clean(spark, data_dir))
    return county_rates(county_features(latest), population(spark, data_dir))


def shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_county_shapes(spark, data_dir)


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_registrations(spark, data_dir)
