from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

LONG = " ".join(f"w{i % 977}x{i // 977}" for i in range(30_000))
PASSAGE = " ".join(f"term{i}" for i in range(60))

#: Made-up rows: null, empty and blank texts, ties, copies in another case, near copies, and very long texts.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (6, "a b c d"), (7, LONG), (8, LONG + " tail"),
    (9, PASSAGE), (10, PASSAGE.upper()), (11, PASSAGE.replace("term59", "other")), (12, "!!! ... ???"),
    (13, "Straße in 東京   wörter"), (14, "x y z " * 40), (15, "# a line\n# a line\n\nanother | line"),
]
#: Column names that operators use themselves.
CLASHING = ["doc", "copy", "words", "node", "key", "n", "at", "kept", "n_words", "language", "row", "piece", "label", "component", "_text"]


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts_table(spark):
    """Makes a documents table of (doc_id, text) rows."""

    def make(rows, more: str = ""):
        return spark.createDataFrame(rows, "doc_id bigint, text string" + more)

    return make


@pytest.fixture(scope="session")
def odd_docs(texts_table):
    return texts_table(ODD)


@pytest.fixture(scope="session")
def odder_docs(texts_table):
    """The odd rows, some of them twice, rows without an id, and clashing columns."""
    docs = texts_table([*ODD, ODD[8], ODD[0], (None, PASSAGE), (None, None)])
    return docs.withColumns({name: F.lit("clash") for name in CLASHING})
