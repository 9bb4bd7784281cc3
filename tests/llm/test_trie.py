"""The prefix tree of conversations against a plain version."""

from __future__ import annotations

import random

import brute
import pytest
from pyspark.sql import functions as F

from roadrisk.llm import trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("shard_turns", [7, 1_000_000])
def test_shared_beginnings(spark, monkeypatch, shard_turns):
    """Made-up conversations of few different turns; small shards cut groups of equal ones."""
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    pick = random.Random(1)
    conversations = {conv: tuple((r, pick.choice(["Yes.", "No, not now."])) for r in ["user", "assistant"] * pick.randrange(3)) for conv in range(60)}
    conversations |= {conv: (("user", "Hello there!"), ("assistant", "Hello.")) for conv in range(60, 110)}
    rows = [(conv, turn, *one) for conv, turns in conversations.items() for turn, one in enumerate(turns)]
    rows += [(conv, None, None, None) for conv in conversations]
    got = trie.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == brute.prefix_nodes(conversations)


def test_odd_turns(spark):
    """Null roles and texts, a long text and a long conversation, a row without a
    conversation, clashing columns, and no turns at all."""
    many = tuple(("user", str(i % 5)) for i in range(3000))
    conversations = {1: (("", ""),), 2: (("", ""), ("user", "x " * 100_000)), 3: many, 4: many[:2000]}
    rows = [(conv, turn, role or None, text or None) for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's")], SCHEMA).withColumns({c: F.lit("clash") for c in ("conv", "place", "one", "id", "key")})
    got = trie.prefix_tree(turns).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == brute.prefix_nodes(conversations)
    assert trie.prefix_tree(turns.limit(0)).collect() == []
