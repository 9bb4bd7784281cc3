"""Repaired conversations against a plain search for the cheapest edits."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import brute
from pyspark.sql import functions as F

from roadrisk.llm.repair import cheapest_edits, repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def _check(spark, rows, turns=None):
    """Compares the edits and the report of (conv_id, turn, role, text) rows with the plain search."""
    edits = repair_conversations(turns if turns is not None else spark.createDataFrame(rows, SCHEMA))
    got, conversations = defaultdict(list), defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn, role or "", text or ""))
    for conv, _, letter, cost, fault, _, role, text in edits.collect():
        got[conv].append((letter, cost, fault, role, text))
    report = {r["conv"]: r for r in repair_report(edits).collect()}
    assert set(report) == set(got) == set(conversations)
    for conv, own in conversations.items():
        faults, cost, audit, out = brute.repaired(own)
        assert "".join(letter for letter, *_ in got[conv]) == report[conv]["audit"] == audit
        assert sum(c for _, c, *_ in got[conv]) == report[conv]["cost"] == cost
        assert [fault for letter, _, fault, *_ in got[conv] if letter != "I"] == faults
        assert [(role, text) for letter, *_, role, text in got[conv] if letter != "D"] == out
        assert report[conv]["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return report


def test_random_conversations(spark):
    """Made-up turns with every kind of fault and role."""
    pick = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "it stops", " \n", "", "One. ", "Two?\t"]
    rows = [(conv, turn, pick.choice(["system", "user", "user", "assistant", "assistant", "tool"]), pick.choice(texts)) for conv in range(300) for turn in range(pick.randrange(1, 9))]
    _check(spark, rows)


def test_faults_and_gaps(spark):
    rows = [(1, None, "system", "Be kind."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "Hel")]
    report = _check(spark, rows)[1].asDict()
    assert {k: report[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")} == {
        "gaps": 2, "blank": 0, "duplicate": 1, "truncated": 1, "illegal": 1, "cost": 4, "audit": "KKDK",
    }


def test_odd_turns(spark):
    """Null roles and texts, no conversation id, a long text, clashing columns, and no turns at all."""
    rows = [(None, 1, "user", "x. " * 100_000), (2, None, None, None), (3, 1, "", "Hm."), (3, 2, "assistant", None)]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("clash") for c in ("conv", "pass", "mark", "one", "edit")})
    _check(spark, rows, turns)
    nothing = repair_conversations(turns.limit(0))
    assert nothing.collect() == repair_report(nothing).collect() == []


def test_long_conversation():
    """The search takes time in proportion to the turns, faults at the end included."""
    user, assistant = b"\2", b"\3"
    turns = (user + assistant) * 20_000 + user + user + assistant
    assert cheapest_edits(turns) == "K" * 40_001 + "IKK"
