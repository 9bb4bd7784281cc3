"""Declared schemas and readers for the four input tables.

Every reader passes its schema to ``spark.read`` so no inference pass runs, and
selects only by column name. Reading is lazy: Catalyst prunes the columns and
pushes filters into the Parquet scan of whatever query is built on top.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lng", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lng", T.DoubleType()),
        T.StructField("distance_mi", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("weather_timestamp", T.StringType()),
        T.StructField("temperature_f", T.StringType()),
        T.StructField("humidity_pct", T.StringType()),
        T.StructField("visibility_mi", T.StringType()),
        T.StructField("wind_speed_mph", T.StringType()),
        T.StructField("precipitation_in", T.StringType()),
        T.StructField("weather_condition", T.StringType()),
        T.StructField("sunrise_sunset", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

POPULATION_CELL_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

COUNTY_SHAPE_SCHEMA = T.StructType(
    [
        T.StructField("statefp", T.StringType()),
        T.StructField("countyfp", T.StringType()),
        T.StructField("geoid", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("lsad", T.StringType()),
        T.StructField("aland", T.LongType()),
        T.StructField("geometry", T.BinaryType()),
    ]
)

REGISTRATION_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("report_month", T.StringType()),
        T.StructField("transaction_county", T.StringType()),
        T.StructField("residential_county", T.StringType()),
        T.StructField("vehicle_class", T.StringType()),
        T.StructField("fuel_type", T.StringType()),
        T.StructField("vehicle_count", T.LongType()),
    ]
)

ACCIDENTS = "accident_reports"
POPULATION_CELLS = "population_cells"
COUNTY_SHAPES = "county_shapes"
REGISTRATIONS = "vehicle_registrations"


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered accident records (all text as delivered)."""
    return _read(spark, table_path(data_dir, ACCIDENTS), ACCIDENT_SCHEMA)


def read_population_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population workbooks as a cell grid: one row per sheet row."""
    return _read(spark, table_path(data_dir, POPULATION_CELLS), POPULATION_CELL_SCHEMA)


def read_county_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """County boundaries; geometry is well-known binary, passed through."""
    return _read(spark, table_path(data_dir, COUNTY_SHAPES), COUNTY_SHAPE_SCHEMA)


def read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly vehicle registration counts."""
    return _read(spark, table_path(data_dir, REGISTRATIONS), REGISTRATION_SCHEMA)
