"""Passages that are repeated with small changes."""

from __future__ import annotations

import numpy as np
import pytest

from roadrisk.llm import passages
from roadrisk.llm.passages import repeated_passages, repeated_stretches
from roadrisk.llm.shingles import Shingler


@pytest.mark.parametrize("length", [60, 70, 120])
def test_a_passage_with_one_changed_word_is_found_whole(length):
    shingler = Shingler()
    passage = [f"term{i}" for i in range(length)]
    text = lambda name, words: " ".join([*(f"{name}{i}" for i in range(40)), *words, *(f"{name}{i}" for i in range(40, 80))])
    one = shingler.windows(shingler.words(text("a", passage)))
    for at in range(length):
        two = shingler.windows(shingler.words(text("b", [*passage[:at], "changed", *passage[at + 1 :]])))
        whole = np.array([[0, len(one) - 1, 0, len(two) - 1]])
        [(start, end, start2, end2, similarity)] = repeated_stretches(one, two, whole, 46)
        # A change within the first or last five words leaves no shingle outside it.
        first, last = at + 1 if at < 5 else 0, at if at >= length - 5 else length
        assert (start, end + 4, start2, end2 + 4) == (40 + first, 40 + last, 40 + first, 40 + last)
        assert similarity >= 0.8


def test_a_passage_that_an_earlier_text_holds_in_part(texts_table):
    passage = [f"term{i}" for i in range(60)]
    around = lambda name, words: " ".join([*(f"{name}{k}" for k in range(30)), *words, *(f"{name}{k}" for k in range(30, 90))])
    # Each earlier text holds too few of the words for a passage, but most minima of its shingles.
    parts = [(i, around(f"part{i}x", passage[i : i + 49])) for i in range(12)]
    docs = texts_table([*parts, (50, around("b", passage)), (90, around("c", passage))])
    found = repeated_passages(docs).select("doc", "source", "start_word", "end_word").collect()
    assert [tuple(r) for r in found] == [(90, 50, 30, 90)]


def test_texts_around_a_common_line_take_few_comparisons(texts_table, monkeypatch):
    tables = []
    stored = passages.stored
    monkeypatch.setattr(passages, "stored", lambda df, name: tables.append(name) or stored(df, name))
    line = [f"term{i}" for i in range(30)]
    text = lambda i, more: " ".join([*(f"text{i}x{k}" for k in range(60)), *line, *more, *(f"text{i}y{k}" for k in range(60))])
    repeated = [f"more{i}" for i in range(30)]
    docs = texts_table([*((i, text(i, [])) for i in range(40)), (50, text(50, repeated)), (90, text(90, repeated[:24] + ["changed"] + repeated[25:]))])
    found = repeated_passages(docs).select("doc", "source", "start_word", "end_word").collect()
    assert [tuple(r) for r in found] == [(90, 50, 60, 120)]
    # Each text shares the line with all others, but not one round goes by for each.
    assert tables.count("compared") <= 4
