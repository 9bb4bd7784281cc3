"""The operators against plain versions in Python, on documents and on odd rows."""

from __future__ import annotations

import hashlib
import os

import brute
import pytest

from roadrisk.llm import queries


@pytest.fixture(scope="module")
def docs(spark, sf_small):
    return dict(spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text").collect())


def _sha(parts) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_near_duplicate_groups(spark, sf_small, docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in queries.near_duplicate_groups(spark, sf_small).collect()}
    assert got == brute.near_duplicate_groups(docs)


def test_repeated_passages(spark, sf_small, docs):
    found = {}
    for r in queries.repeated_passage_list(spark, sf_small).collect():
        assert r["source_doc_id"] < r["doc_id"] and r["similarity"] >= 0.8
        found.setdefault(r["doc_id"], []).append((r["start_word"], r["end_word"]))
    want = brute.repeated_runs(docs)
    assert want
    for doc, starts in want.items():
        assert all(any(a < i + 50 and i < b for a, b in found.get(doc, [])) for i in starts), doc


def test_quality_measures(spark, sf_small, docs):
    for r in queries.document_quality(spark, sf_small).collect():
        assert tuple(r)[1:6] == brute.quality(docs[r["doc_id"]])


def test_contamination(spark, sf_small, docs):
    items = [tuple(r) for r in spark.read.parquet(os.path.join(sf_small, "benchmark.parquet")).select("item_id", "text").collect()]
    rows = queries.contaminated_documents(spark, sf_small).collect()
    assert len(rows) == len(docs)
    for r in rows:
        n_words, n_hit, found = brute.contamination(docs[r["doc_id"]], items)
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == (n_words, n_hit, len(found), _sha(found))


def test_license_phrases(spark, sf_small, docs):
    for r in queries.license_scan(spark, sf_small).collect():
        *counts, labels = brute.phrases(docs[r["doc_id"]])
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (*counts, ",".join(labels))
        assert set(labels) <= set(r["labels"].split(","))


def test_secret_spans(spark, sf_small, docs):
    kinds = ["assign", "access", "hex"]
    for r in queries.document_secrets(spark, sf_small).collect():
        spans = [f"{kinds[k]}:{a}:{b}" for a, k, b in brute.secrets(docs[r["doc_id"]])]
        assert r["base_sha256"] == _sha(spans)
        assert set(spans) <= set(r["spans"].split(",")) | {""}


def test_likelihoods(spark, sf_small, docs):
    rows = queries.document_likelihoods(spark, sf_small).collect()
    want, total = brute.unigram_scores(docs, [r["doc_id"] for r in rows if not r["held_out"]])
    for r in rows:
        n_tokens, n_known, score = want[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (n_tokens, n_known, total)
        assert r["base_score"] == pytest.approx(score)
    held_out = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_held_out_languages(spark, sf_small):
    truth = dict(spark.read.parquet(os.path.join(sf_small, "documents.parquet")).where("lang is not null").select("doc_id", "lang").collect())
    rows = [r for r in queries.document_languages(spark, sf_small).collect() if r["held_out"] and r["doc_id"] in truth]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in rows) >= 0.95 * len(rows) > 0
