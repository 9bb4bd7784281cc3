"""Every operator on null, empty, long and repeated texts, missing ids, clashing
column names and empty tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadrisk.llm.decontamination import find_contamination
from roadrisk.llm.jaccard import near_duplicates
from roadrisk.llm.language import fit_languages, identify_language
from roadrisk.llm.licenses import scan_licenses
from roadrisk.llm.packing import cut_documents, pack
from roadrisk.llm.passages import repeated_passages
from roadrisk.llm.quality import score_quality
from roadrisk.llm.recurrent import score_documents
from roadrisk.llm.secrets import find_secrets
from roadrisk.llm.storage import stored
from roadrisk.llm.warc import plan_records, read_archives, write_archives


def _languages(docs):
    model = fit_languages(docs.withColumn("lang", F.lit("xx")))
    return identify_language(docs, model).select("doc_id", "language.*")


def _contamination(docs):
    items = docs.where("doc_id in (6, 9)").select(F.col("doc_id").alias("item_id"), "text")
    return find_contamination(docs, items)


def _archive(docs):
    pages = docs.withColumnsRenamed({"doc_id": "page_id", "text": "html"}).withColumn("url", F.lit("http://a.example/"))
    return read_archives(write_archives(plan_records(pages))).drop("payload")


#: name -> (operator, whether rows that are equal in id and text give one row)
OPERATORS = {
    "archive": (_archive, False),
    "licenses": (scan_licenses, True),
    "near duplicates": (near_duplicates, False),
    "languages": (_languages, False),
    "secrets": (lambda docs: find_secrets(docs).select("doc_id", "secrets"), False),
    "likelihoods": (lambda docs: score_documents(docs, F.lit(True)).select("doc", "n_tokens"), False),
    "quality": (lambda docs: score_quality(docs.select("doc_id", "text")).drop("text"), False),
    "packing": (lambda docs: pack(stored(cut_documents(docs))).where("piece = 0").select("doc_id", "start"), False),
    "decontamination": (_contamination, True),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_a_row_for_every_document(odd_docs, odder_docs, name):
    operator, merges = OPERATORS[name]
    for docs in (odd_docs, odder_docs):
        ids = docs.select("doc_id", "text").distinct() if merges else docs.select("doc_id")
        assert Counter(r[0] for r in ids.collect()) == Counter(
            int(r[0].removeprefix("urn:page:")) if isinstance(r[0], str) and r[0] != "urn:page:none" else None if isinstance(r[0], str) else r[0]
            for r in operator(docs).collect()
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(odd_docs, name):
    assert OPERATORS[name][0](odd_docs.where("false")).collect() == []


def test_passages_of_odd_rows(odd_docs, odder_docs):
    want = {(8, 7), (10, 9), (11, 9)}
    for docs in (odd_docs, odder_docs):
        assert {(r["doc"], r["source"]) for r in repeated_passages(docs).collect()} == want
    assert repeated_passages(odd_docs.where("false")).collect() == []


def test_passage_whose_shingles_stand_apart_in_an_earlier_text(texts_table):
    passage = [f"term{i}" for i in range(60)]
    apart = " ".join(" ".join([*passage[i : i + 5], *(f"gap{i}x{k}" for k in range(60))]) for i in range(56))
    around = lambda name: " ".join([*(f"{name}{k}" for k in range(30)), *passage, *(f"{name}{k}" for k in range(30, 90))])
    docs = texts_table([(1, apart), (2, around("a")), (3, around("b"))])
    assert [tuple(r)[:4] for r in repeated_passages(docs).select("doc", "source", "start_word", "end_word").collect()] == [(3, 2, 30, 90)]


def test_passages_of_texts_that_repeat_few_words(texts_table):
    docs = texts_table([(1, "x y z " * 100_000), (2, "x y z " * 50_000), (2, "x y"), (3, "p q r " * 100_000)])
    assert {(r["doc"], r["source"]) for r in repeated_passages(docs).collect()} <= {(2, 1)}
