"""Benchmark passages in training documents: a prefix-filtered join.

A benchmark item's windows of consecutive words must stand in a document whole,
so of a window's words, ordered by rarity, the first alone is a sufficient
prefix to join on. Bounds on position and length drop places where the window
would not fit, and the rest are verified word by word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.rarest import by_rarity, keyed_words, look_up, same_words, word_counts
from roadrisk.llm.storage import stored
from roadrisk.llm.text import PUNCTUATION, ascii_lower, words


def item_windows(items: DataFrame, item_id_col: str, item_text_col: str, window: int) -> DataFrame:
    """``item`` and ``sequence``: every run of ``window`` consecutive words, or
    all words of an item that has fewer."""
    own = items.select(F.col(item_id_col).alias("item"), words(ascii_lower(F.col(item_text_col)), PUNCTUATION).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return own.where(F.size("words") > 0).select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("sequence")).distinct()


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Per document ``doc``, ``copy`` (hash of its text), ``n_words``, ``n_hit``
    (words inside an occurrence of an item's window) and ``items`` (ids of those
    items as sorted strings).

    A null or empty text has no words and no hits, as does every text when
    there are no items. Rows equal in id and text give one row."""
    texts = keyed_words(docs, id_col, text_col)
    windows = stored(item_windows(items, item_id_col, item_text_col, window).withColumn("key", F.xxhash64("sequence")))
    distinct = windows.select("key", "sequence").distinct()
    ranked = by_rarity(distinct, word_counts(texts, distinct))
    # A window with a word that no document has cannot occur.
    anchors = ranked.where(F.col("rarity")[0]["n"] > 0).select(
        "key", "sequence", F.col("rarity")[0]["word"].alias("anchor"), F.col("rarity")[0]["offset"].alias("offset")
    )
    places = stored(look_up(texts, stored(anchors), same_words()).select(
        "doc", "copy", "at", "key", (F.col("at") - F.col("offset")).alias("start"), F.size("sequence").alias("length")
    ))
    found = places.where("key is not null")
    hit = (
        found.select("doc", "copy", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("place"))
        .distinct().groupBy("doc", "copy").agg(F.count("*").alias("n_hit"))
    )
    named = (
        found.select("doc", "copy", "key").distinct().join(windows.select("key", "item"), "key")
        .groupBy("doc", "copy").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    )
    both = hit.join(named, hit["doc"].eqNullSafe(named["doc"]) & (hit["copy"] == named["copy"])).select(hit["doc"], hit["copy"], "n_hit", "items")
    sizes = places.where("key is null").select("doc", "copy", F.col("at").cast("long").alias("n_words")).distinct()
    return sizes.join(both, sizes["doc"].eqNullSafe(both["doc"]) & (sizes["copy"] == both["copy"]), "left").select(
        sizes["doc"], sizes["copy"], "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
