"""Structured Streaming jobs over arriving accident records.

Sources are folders of Parquet files that grow as deliveries arrive, read with
the declared accident schema. Every job keeps a checkpoint, so a restart
resumes after the last committed micro-batch, and every sink write is keyed by
the micro-batch id so a batch replayed after a failure replaces its own output
instead of adding to it:

* ingest: clean rows and quarantined rows are written per batch with dynamic
  partition overwrite on ``batch_id``;
* county tables: a stateful aggregation in update mode emits the new totals of
  the groups a batch touched; they are appended to a change log keyed by
  ``batch_id`` (again with partition overwrite), and the current table is the
  latest row per key. No job rewrites a whole table per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadrisk.functions.text import micros_between
from roadrisk.operators.cleaning import CLEAN_COLUMNS, RAW_COLUMNS, accident_rejects, clean_accidents
from roadrisk.operators.features import MEAN_FEATURES
from roadrisk.operators.lineage import materialize
from roadrisk.operators.quality import latest_versions
from roadrisk.operators.rates import county_rates
from roadrisk.sources.tables import ACCIDENT_SCHEMA

BATCH = "batch_id"
QUARANTINE_COLUMNS = ("id", "state", "county", "start_time", "ingested_at", "reason")


def read_accident_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Accident files as a stream, oldest files first, with a declared schema."""
    return (
        spark.readStream.schema(ACCIDENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ingest(
    spark: SparkSession,
    source: str,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
    **trigger,
) -> StreamingQuery:
    """Validate arriving records as the batch ingest does; append clean rows
    and quarantined rows (with reasons) per micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one cached copy of the columns they need, so
        # the files of the micro-batch are read once.
        cached = batch.persist()
        try:
            write_batch(clean_accidents(cached), clean_path, batch_id)
            write_batch(accident_rejects(cached), quarantine_path, batch_id)
        finally:
            cached.unpersist()

    arrived = read_accident_stream(spark, source, files_per_batch).select(*RAW_COLUMNS)
    return start_batches(arrived, handle, checkpoint, **trigger)


def read_batches(spark: SparkSession, path: str, columns) -> DataFrame:
    """Rows written by the per-batch sinks, without the batch column."""
    return spark.read.parquet(path).select(*columns)


def current_versions(spark: SparkSession, clean_path: str) -> DataFrame:
    """Current version of every accident id over the clean rows an ingest
    stream has committed: the latest arrival per id wins.

    The ingest output is an append-only log keyed by batch id, so a replayed
    batch never duplicates a version; the merge happens on read as one
    partially aggregated group-by over ids, instead of rewriting a table per
    batch."""
    return latest_versions(read_batches(spark, clean_path, CLEAN_COLUMNS))


def _county_aggregates(clean: DataFrame, keys) -> DataFrame:
    return clean.groupBy(*keys).agg(
        F.count("id").alias("total_accidents"),
        *[F.avg(src).alias(name) for name, src in MEAN_FEATURES],
    )


def start_county_features(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    files_per_batch: int = 1, **trigger,
) -> StreamingQuery:
    """County counts and means kept current as records arrive. Late records
    update their county like any other; nothing is dropped for lateness (the
    state is one row per county, bounded by the number of counties)."""
    clean = clean_accidents(read_accident_stream(spark, source, files_per_batch))
    updates = _county_aggregates(clean, ("state", "county"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id)

    return start_batches(updates, handle, checkpoint, output_mode="update", **trigger)


def start_daily_county_counts(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    files_per_batch: int = 1, **trigger,
) -> StreamingQuery:
    """Accidents per county and start day; a late record corrects its own day.

    No watermark: days stay open so records up to months late still count.
    State holds one row per (county, day) seen."""
    clean = clean_accidents(read_accident_stream(spark, source, files_per_batch))
    updates = clean.groupBy("state", "county", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("accidents")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id)

    return start_batches(updates, handle, checkpoint, output_mode="update", **trigger)


def start_rate_refresh(
    spark: SparkSession, source: str, population: DataFrame, table_path: str, checkpoint: str,
    files_per_batch: int = 1, **trigger,
) -> StreamingQuery:
    """Rewrite the rates of the counties each batch touched, against a fixed
    population table (county grain, materialized once at start and joined per
    batch)."""
    population = materialize(population)
    clean = clean_accidents(read_accident_stream(spark, source, files_per_batch))
    updates = _county_aggregates(clean, ("state", "county"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A county whose match key has no population row gets a marker row
        # with a null rate, so an earlier rate of that county is superseded
        # too; marker rows are dropped when the table is read.
        rates = county_rates(batch, population)
        touched = batch.select("state", "county").join(
            rates.select("state", "county").distinct(), ["state", "county"], "left_anti"
        )
        markers = touched.select(
            "state", "county",
            *[F.lit(None).cast(t).alias(c) for c, t in rates.dtypes if c not in ("state", "county")],
        )
        write_batch(rates.unionByName(markers), table_path, batch_id)

    return start_batches(updates, handle, checkpoint, output_mode="update", **trigger)


def current_rows(spark: SparkSession, table_path: str, keys) -> DataFrame:
    """Latest rows per key from a per-batch change log: for every key, all
    rows written by the highest batch that touched it."""
    log = spark.read.parquet(table_path)
    latest = log.groupBy(*keys).agg(F.max(BATCH).alias("_latest"))
    return (
        log.join(latest, list(keys))
        .where(F.col(BATCH) == F.col("_latest"))
        .drop(BATCH, "_latest")
    )


def current_rates(spark: SparkSession, table_path: str) -> DataFrame:
    return current_rows(spark, table_path, ("state", "county")).where(
        F.col("adult_population").isNotNull()
    )


def _as_instant(ntz: str):
    """Local time read as a UTC instant (zone-independent), for event time."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(micros_between(epoch, ntz))


def _as_local(instant):
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def start_hourly_counts_watermarked(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    lateness: str = "2 hours", files_per_batch: int = 1, **trigger,
) -> StreamingQuery:
    """Hourly accident counts by start time that close each hour once the
    watermark (latest start seen minus ``lateness``) passes it; records
    arriving after their hour closed are dropped. Append mode: each hour is
    written once, when final."""
    clean = clean_accidents(read_accident_stream(spark, source, files_per_batch))
    counts = (
        clean.withColumn("_event", _as_instant("start_time"))
        .withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("accidents"))
        .select(
            _as_local(F.col("w.start")).alias("hour_start"),
            _as_local(F.col("w.end")).alias("hour_end"),
            "accidents",
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id)

    return start_batches(counts, handle, checkpoint, output_mode="append", **trigger)
