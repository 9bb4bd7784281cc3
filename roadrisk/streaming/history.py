"""The history of accident versions, kept while reports arrive.

Each micro-batch adds its reports to a log and replaces only what it wrote itself
before a stop. The history is worked out from the whole log, so it is the same for
any split into batches, for reports that arrive late, and after restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadrisk.operators.cleaning import clean_accidents
from roadrisk.operators.history import VALUES, sightings, version_history
from roadrisk.streaming.accidents import read_accident_stream, read_batches, start_batches, write_batch


def start_recording(spark: SparkSession, source: str, log: str, checkpoint: str, files_per_batch: int = 1, **trigger) -> StreamingQuery:
    """Adds the valid reports that arrive in ``source`` to the log."""

    def record(batch: DataFrame, number: int) -> None:
        write_batch(sightings(clean_accidents(batch)), log, number)

    return start_batches(read_accident_stream(spark, source, files_per_batch), record, checkpoint, **trigger)


def write_history(spark: SparkSession, log: str, path: str) -> None:
    """Writes the history table of all reports in the log."""
    version_history(read_batches(spark, log, ("id", *VALUES, "ingested_at"))).write.mode("overwrite").parquet(path)
