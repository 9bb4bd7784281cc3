"""What the recurrent network learns from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from roadrisk.llm.recurrent import Vocabulary, fit


def test_the_network_learns_from_every_text(texts_table):
    docs = texts_table([(i, " ".join("ab"[i >> k & 1] for k in range(11))) for i in range(2001)])
    vocabulary = Vocabulary([(b"a", 11_000), (b"b", 11_011), (b"\n", 2001)], 24_012, 3)
    for order in (F.asc, F.desc):
        left_out = docs.withColumn("h", F.xxhash64("text")).orderBy(order("h")).first()["doc_id"]
        one, other = fit(docs, vocabulary), fit(docs.where(F.col("doc_id") != left_out), vocabulary)
        assert any(not np.array_equal(one.w[k], other.w[k]) for k in one.w)
