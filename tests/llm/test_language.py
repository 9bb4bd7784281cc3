"""Sums over all splits of a word against a list of them, for short and long words."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadrisk.llm import language
from roadrisk.llm.language import UNKNOWN, Segmentations, fit_languages, identify_language

PIECES = ["▁", "▁a", "a", "b", "ab", "ba", "bab", "▁ab"]
CHANCES = np.random.default_rng(2).dirichlet(np.ones(len(PIECES)), 2).T


def _splits(word):
    """All ways to cut a word into pieces; a single letter may also be unknown (None)."""
    if not word:
        yield []
    for i in range(1, len(word) + 1):
        options = [PIECES.index(word[:i])] if word[:i] in PIECES else []
        for piece in [*options, *([None] if i == 1 else [])]:
            yield from ([piece, *rest] for rest in _splits(word[i:]))


@pytest.mark.parametrize("short", [24, 0])
def test_all_splits(monkeypatch, short):
    monkeypatch.setattr(language, "SHORT", short)
    sums, words = Segmentations(PIECES), ["▁a", "▁abab", "▁xba", "▁babba", "▁"]
    chance = lambda split, lang: np.prod([UNKNOWN if p is None else CHANCES[p, lang] for p in split])
    want = [[np.log(sum(chance(s, lang) for s in _splits(w))) for lang in (0, 1)] for w in words]
    np.testing.assert_allclose(sums.log_chances(words, CHANCES), want)
    used, weights = np.zeros(len(PIECES)), np.arange(1.0, 6.0)
    for word, weight in zip(words, weights, strict=True):
        splits = [(s, chance(s, 0)) for s in _splits(word)]
        for split, p in splits:
            for piece in split:
                if piece is not None:
                    used[piece] += weight * p / sum(p for _, p in splits)
    np.testing.assert_allclose(sums.expected_counts(words, weights, CHANCES[:, 0]), used)


def test_long_unknown_words(spark, texts_table):
    """Made-up training texts with 39 and with 10,000 letters in a row that the vocabulary lacks."""
    strange = "\U00010400"
    rows = [(1, "the cat and the dog"), (2, strange * 39), (3, strange * 10_000), (4, "der Hund und die Katze")]
    docs = texts_table(rows).withColumn("lang", F.when(F.col("doc_id") < 4, "en").otherwise("de"))
    got = {r["doc_id"]: r["language"] for r in identify_language(docs, fit_languages(docs)).collect()}
    assert (got[1]["lang"], got[4]["lang"]) == ("en", "de")
    assert all(0 < r["score"] <= 1 for r in got.values())
