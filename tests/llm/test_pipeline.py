"""The stages from crawled documents to packed sequences, on made-up documents."""

from __future__ import annotations

import itertools
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "river engine garden letter market signal window bridge doctor summer castle forest the of and to in a was with from that".split()


def prose(seed: int, words: int = 120) -> str:
    """English-looking text, different for each seed."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def make(spark):
    return lambda rows: spark.createDataFrame([(i, text, "en", "made-up", len(text or "")) for i, text in rows], SCHEMA)


def _ids(table):
    return sorted((r["doc_id"] for r in table.select("doc_id").collect()), key=str)


def test_low_quality_goes(spark, make):
    docs = make([(1, prose(1)), (2, "too short"), (3, "again and again " * 50), (4, None), (5, ""), (None, prose(2)), (1, prose(1))])
    kept = pipeline.drop_low_quality(spark, docs, "")
    assert kept.columns == docs.columns and _ids(kept) == [1, 1, None]


def test_one_of_each_group_of_copies_stays(spark, make):
    near = prose(3) + " Really."
    docs = make([(5, prose(3)), (2, prose(3).upper()), (9, near), (4, prose(4)), (7, None), (8, None), (4, prose(4)), (None, prose(3))])
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and _ids(kept) == [2, 4, 7, 8, None]


def test_benchmark_passages_go(spark, make, scratch_dir):
    item = " ".join(f"question{i}" for i in range(12))
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = make([(1, prose(5)), (2, f"{prose(6)} {item.upper()}, {prose(7)}"), (3, " ".join(item.split()[:9])), (4, None), (None, prose(8)), (None, item)])
    kept = pipeline.drop_contaminated(spark, docs, scratch_dir)
    assert kept.columns == docs.columns and _ids(kept) == [1, 3, 4, None]


def test_secrets_are_replaced(spark, make):
    """The password is invented."""
    docs = make([(1, "before password=Xy12345678zz after"), (2, prose(9)), (3, None), (3, "")])
    got = pipeline.redact_secrets(spark, docs, "")
    texts = {(r["doc_id"], r["text"]) for r in got.collect()}
    assert got.columns == docs.columns and (2, prose(9)) in texts and len(texts) >= 3
    changed = next(text for i, text in texts if i == 1)
    assert "Xy12345678zz" not in changed and changed.startswith("before ") and changed.endswith(" after")
    assert all(r["n_chars"] == len(r["text"]) for r in got.collect() if r["text"] is not None)


def test_whole_run(spark, sf_small):
    """All pieces lie in sequences without gaps, with their token ids."""
    rows = pipeline.run(spark, sf_small).collect()
    assert rows
    for _, pieces in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), key=lambda r: r["sequence_id"]):
        end = 0
        for piece in pieces:
            assert piece["offset"] == end and len(piece["ids"]) == 4 * piece["length"]
            end += piece["length"]
        assert end <= 1024
