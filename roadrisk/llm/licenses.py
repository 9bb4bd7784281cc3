"""Licence notices in documents: an exact set-similarity join with templates.

Phrases must stand word for word. Notices may be reworded: a block of text
matches when it contains enough of the notice's distinct words. Both are looked
up by their globally rarest words: a block that contains ``need`` of a notice's
``size`` words has one of the ``size - need + 1`` rarest (prefix filter); blocks
too short to hold ``need`` words are skipped (length filter); and a word of
rank r in the prefix can only be the first one shared when the words from r on
still suffice (positional filter)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.rarest import by_rarity, keyed_words, look_up, same_words, word_counts
from roadrisk.llm.storage import stored
from roadrisk.llm.text import PUNCTUATION, ascii_lower, words

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Customary notices of public licences.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
}


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for label, text in notices.items()]
    table = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(text).alias("text"), F.lit(label).alias("label"), F.lit(exact).alias("exact")) for text, label, exact in rows
    ])))
    return table.select("label", "exact", words(ascii_lower(F.col("text")), PUNCTUATION).alias("sequence")).withColumn("key", F.xxhash64("sequence", "exact"))


def _block_start() -> Column:
    """Where the block begins that is looked at for a word at ``at``: the last
    multiple of the notice's length, or the one before it."""
    return ((F.floor(F.col("at") / F.size("sequence")) - F.col("step")) * F.size("sequence")).cast("int")


def _overlap() -> Column:
    """How many of a notice's distinct words the block holds."""
    block = F.slice("words", F.greatest(_block_start(), F.lit(0)) + 1, 2 * F.size("sequence"))
    return F.size(F.array_intersect(F.transform(block, F.lower), F.array_distinct("sequence")))


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.9,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """Per document ``doc``, ``copy`` (hash of its text), ``n_words``, the places
    of phrases (``n_phrases``, ``first_word``, ``last_word``), their labels
    (``phrase_labels``), all labels (``labels``, both sorted) and ``score``, the
    best containment of any template.

    A text block is a run of twice a notice's length that starts at a multiple
    of that length, so a notice always lies within one. A null or empty text
    has no words and no labels. Rows equal in id and text give one row."""
    spark = docs.sparkSession
    texts = keyed_words(docs, id_col, text_col)
    templates = stored(_templates(spark, phrases, notices))
    ranked = by_rarity(templates, word_counts(texts, templates)).withColumn("need", F.ceil(threshold * F.size("rarity")).cast("int"))
    prefix = F.when(F.col("exact"), 1).otherwise(F.size("rarity") - F.col("need") + 1)
    steps = F.when(F.col("exact"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    anchors = stored(
        ranked.withColumn("step", F.explode(steps))
        .select("*", F.explode(F.slice("rarity", 1, prefix)).alias("rare"))
        .select("label", "exact", "sequence", "rarity", "need", "step", F.col("rare.word").alias("anchor"), F.col("rare.offset").alias("offset"))
    )
    long_enough = (_block_start() >= 0) & (F.size("words") - _block_start() >= F.col("need"))
    places = look_up(texts, anchors, F.when(F.col("exact"), same_words()).otherwise(long_enough & (_overlap() >= F.col("need"))))
    score = F.when(F.col("exact"), 1.0).when(F.col("anchor").isNotNull(), _overlap() / F.size("rarity"))
    size = F.when(F.col("anchor").isNull(), F.col("at"))
    start = F.when(F.col("exact"), F.col("at") - F.col("offset"))
    found = stored(places.select("doc", "copy", "label", "exact", size.alias("size"), start.alias("start"), score.alias("score")).distinct())
    return found.groupBy("doc", "copy").agg(
        F.max("size").cast("long").alias("n_words"),
        F.count("start").alias("n_phrases"),
        F.min("start").cast("long").alias("first_word"),
        F.max("start").cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.coalesce(F.max("score"), F.lit(0.0)).alias("score"),
    )
