"""Finding word sequences in texts through their rarest word.

A join on every word of a sequence would meet mostly common words. Here the
words are ordered by how often they stand in the whole corpus, a sequence is
looked up by the rarest ones only, and each place found is then checked word
by word. The texts are read twice, to count and to look up, and not shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.storage import broadcast_if_small, stored
from roadrisk.llm.text import PUNCTUATION, ascii_lower, words


def keyed_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``copy`` and ``words`` of each row; ``copy``, a hash of the
    text, tells rows apart that share an id."""
    text = F.col(text_col)
    return docs.select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("copy"), words(text, PUNCTUATION).alias("words"))


def word_counts(texts: DataFrame, sequences: DataFrame) -> DataFrame:
    """How often each word of the ``sequence`` arrays stands in all texts (``word``, ``n``)."""
    wanted = broadcast_if_small(stored(sequences.select(F.explode("sequence").alias("w")).select(F.lower("w").alias("word")).distinct()))
    found = texts.select(F.explode("words").alias("w")).select(F.lower("w").alias("word"))
    counts = found.join(wanted, "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    return stored(wanted.join(stored(counts), "word", "left").select("word", F.coalesce("n", F.lit(0)).alias("n")))


def by_rarity(sequences: DataFrame, counts: DataFrame) -> DataFrame:
    """Each row of ``sequences`` (with a unique ``key``) and ``rarity``: its
    distinct words as (n, word, offset of the first place), rarest first."""
    spread = sequences.select("key", F.posexplode("sequence").alias("offset", "w")).withColumn("word", F.lower("w"))
    first = spread.groupBy("key", "word").agg(F.min("offset").alias("offset"))
    ranked = first.join(counts, "word").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("n", "word", "offset"))).alias("rarity"))
    return sequences.join(ranked, "key")


def _marked(texts: DataFrame, anchors: DataFrame, most_listed: int) -> DataFrame:
    """The texts with ``places``, the positions of words that are anchors.

    A list of anchors that was counted and is short becomes part of the
    expression; a longer one is joined with the words of all texts."""
    anchor = anchors.select("anchor").distinct()
    if anchor.count() <= most_listed:
        listed = [row["anchor"] for row in anchor.collect()]
        return texts.withColumn("places", F.array_compact(F.transform("words", lambda w, i: F.when(F.lower(w).isin(listed), i))))
    spread = texts.select("doc", "copy", F.posexplode("words").alias("at", "w")).withColumn("anchor", F.lower("w"))
    met = spread.join(anchor, "anchor").groupBy("doc", "copy").agg(F.collect_set("at").alias("places"))
    same = texts["doc"].eqNullSafe(met["doc"]) & (texts["copy"] == met["copy"])
    return texts.join(met, same, "left").select(texts["*"], F.coalesce("places", F.array().cast("array<int>")).alias("places"))


def look_up(texts: DataFrame, anchors: DataFrame, check: Column, most_listed: int = 20_000) -> DataFrame:
    """Places ``at`` where a word of the texts equals ``anchor`` of a stored
    table and ``check`` holds, with the anchor's columns; and for each text one
    row more, without an anchor, whose ``at`` is its number of words."""
    marked = _marked(texts, anchors, most_listed)
    places = marked.select("doc", "copy", "words", F.explode(F.concat("places", F.array(F.size("words")))).alias("at"))
    met = places.join(broadcast_if_small(anchors), F.lower(F.get("words", "at")) == F.col("anchor"), "left")
    return met.where((F.col("at") == F.size("words")) | (F.col("anchor").isNotNull() & check))


def same_words() -> Column:
    """Whether the words around ``at`` are those of ``sequence``, A-Z in either case."""
    start, length = F.col("at") - F.col("offset"), F.size("sequence")
    there = F.slice("words", F.greatest(start, F.lit(0)) + 1, length)
    fits = (start >= 0) & (start + length <= F.size("words"))
    return fits & (ascii_lower(F.array_join(there, " ")) == F.array_join("sequence", " "))
