"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The application's checkpoint folder (``spark.checkpoint.dir``).

    Without that setting a local session gets a temporary folder; a cluster,
    whose machines do not see each other's disks, gets an error."""
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="corpus-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """The same rows, written as Parquet and read again: computed once, safe
    from lost executors, and of a size that the optimizer knows."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: Rows of an intermediate table up to which every executor may hold a copy.
BROADCAST_ROWS = 200_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """A hint to broadcast a stored table whose rows were counted and are few;
    a larger table keeps the join that the optimizer picks."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
