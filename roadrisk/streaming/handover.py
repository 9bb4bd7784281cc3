"""One clean accident table that a batch fills first and a stream keeps filling.

A record belongs to the backlog or to the stream by its time of arrival alone, so
both may read the same folder and none is taken twice. The table is partitioned by
start year, and below that by load: the backlog, or one micro-batch. A load that is
repeated after a stop replaces what it wrote before, so no row is lost or doubled.
The quarantine of rejected records works the same way."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadrisk.operators.cleaning import CLEAN_COLUMNS, accident_rejects, clean_accidents
from roadrisk.streaming.accidents import QUARANTINE_COLUMNS, read_accident_stream

YEAR, LOAD = "start_year", "load"
#: Number of the backlog among the loads; micro-batches count from 0.
BACKLOG = -1


def _write(rows: DataFrame, load: int, path: str, partitions: tuple[str, ...]) -> None:
    """Replaces the partitions of one load; those of other loads stay."""
    numbered = rows.withColumn(LOAD, F.lit(load).cast("bigint")).hint("rebalance", *partitions)
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def _store(raw: DataFrame, load: int, table: str, quarantine: str) -> None:
    _write(clean_accidents(raw).withColumn(YEAR, F.year("start_time")), load, table, (YEAR, LOAD))
    _write(accident_rejects(raw), load, quarantine, (LOAD,))


def load_backlog(raw: DataFrame, cut: dt.datetime, table: str, quarantine: str) -> None:
    """Loads the records that arrived before ``cut``."""
    _store(raw.where(F.col("ingested_at") < F.lit(cut).cast("timestamp_ntz")), BACKLOG, table, quarantine)


def start_appending(
    spark: SparkSession, source: str, cut: dt.datetime, table: str, quarantine: str, checkpoint: str, files_per_batch: int = 1, processing_time: str | None = None
) -> StreamingQuery:
    """Appends the records that arrive from ``cut`` on, which has to be that of
    the backlog. The checkpoint belongs to the table: a restart continues from it.
    Without a ``processing_time`` the stream ends when it has read all files."""

    def append(batch: DataFrame, number: int) -> None:
        kept = batch.persist()
        try:
            _store(kept, number, table, quarantine)
        finally:
            kept.unpersist()

    arrived = read_accident_stream(spark, source, files_per_batch).where(F.col("ingested_at") >= F.lit(cut).cast("timestamp_ntz"))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return arrived.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append).trigger(**trigger).start()


def _read(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*columns.fields, T.StructField(LOAD, T.LongType())])).parquet(path).drop(LOAD)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean rows with their ``start_year``; a filter on it reads that year only."""
    kinds = {"id": "string", "state": "string", "county": "string", "hour": "int", "is_night": "int", "day_of_week": "int", "is_weekend": "int"}
    kinds |= dict.fromkeys(("start_time", "end_time", "ingested_at"), "timestamp_ntz")
    return _read(spark, table, T.StructType.fromDDL(", ".join(f"{c} {kinds.get(c, 'double')}" for c in CLEAN_COLUMNS) + f", {YEAR} int"))


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The rejected records, each with the first rule it breaks."""
    return _read(spark, quarantine, T.StructType.fromDDL(", ".join(f"{c} {'timestamp_ntz' if c == 'ingested_at' else 'string'}" for c in QUARANTINE_COLUMNS)))
