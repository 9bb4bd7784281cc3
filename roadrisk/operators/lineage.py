"""Cutting lineage of small derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute a derived table once and cut its lineage, so several uses of it
    (a count, a check, two branches of one plan) see the same rows and
    partitions and do not recompute everything before it.

    Uses a reliable checkpoint in ``spark.checkpoint.dir``, which survives the
    loss of executors; where no checkpoint folder is configured the table is
    cached instead.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    cached = df.persist()
    cached.count()
    return cached
