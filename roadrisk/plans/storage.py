"""Where jobs keep intermediate tables, streaming checkpoints and models.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (every executor can reach it, so lineage can be cut by
writing a table there and a restarted job finds its checkpoint). Each run takes
a fresh sub-folder; nothing is ever cleared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession



def shared_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder path under the shared root (created on write)."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
