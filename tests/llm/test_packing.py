"""Token ids of packed documents."""

from __future__ import annotations

import os
import zlib

import corpus_pipeline
import numpy as np

from roadrisk.llm.packing import ChunkIds


def test_added_tokens_keep_their_ids(tokenizers):
    ids = ChunkIds(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    read = lambda text: np.frombuffer(ids.encode(text), dtype="<u4").tolist()
    assert read("a <|endoftext|> b") == [64, 220, 50256, 275]
    assert read("<|endoftext|><|endoftext|>x  <|endoftext|>\n\n y") == [50256, 50256, 87, 220, 220, 50256, 628, 331]


def test_packed_sequences_hold_the_token_ids(spark, odder_docs):
    rows = corpus_pipeline.pack_sequences(spark, odder_docs.select("doc_id", "text"), "").collect()
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in odder_docs.select("doc_id").collect()}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
