"""Names that a misspelled county may stand for.

An accident whose county has no population row drops out of every rate. This
operator finds the known counties of the same state within a few edits. Known names
are indexed by parts: with one part more than edits allowed, at least one part of the
right name is untouched in the misspelled one, at most that many places away. Only
names that share such a part are compared, so the work grows with the names and not
with their square, and a name has a bounded number of keys however long it is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.operators.places import PLACE_SUFFIXES, population_by_place

MOST_EDITS = 2


def _cut(size: Column, part: Column, parts: int) -> Column:
    """Where a part of a name of this size begins, from 0."""
    return F.floor(size * part / parts).cast("int")


def _known_parts(known: DataFrame, most_edits: int) -> DataFrame:
    """``state``, ``size`` of the name, number of the ``part`` and its ``piece`` of text."""
    parts, size = most_edits + 1, F.char_length("name")
    cut = known.select("state", "name", size.alias("size"), F.explode(F.sequence(F.lit(0), F.lit(most_edits))).alias("part"))
    start, end = _cut(F.col("size"), F.col("part"), parts), _cut(F.col("size"), F.col("part") + 1, parts)
    return cut.select("state", "name", "size", "part", F.substring("name", start + 1, end - start).alias("piece"))


def _searched_parts(names: DataFrame, most_edits: int) -> DataFrame:
    """The pieces of each name that a part of a known name can have become."""
    parts, own = most_edits + 1, F.char_length("county")
    shifts = F.sequence(F.lit(-most_edits), F.lit(most_edits))
    out = names.select("state", "county", F.explode(F.transform(shifts, lambda d: own + d)).alias("size")).where("size >= 0")
    out = out.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(most_edits))))
    first, end = _cut(F.col("size"), F.col("part"), parts), _cut(F.col("size"), F.col("part") + 1, parts)
    out = out.select("*", (end - first).alias("width"), F.explode(F.transform(shifts, lambda d: first + d)).alias("start"))
    out = out.where((F.col("start") >= 0) & (F.col("start") + F.col("width") <= own))
    return out.select("state", "county", "size", "part", F.substring("county", F.col("start") + 1, F.col("width")).alias("piece")).distinct()


def closest_names(names: DataFrame, known: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """For each distinct ``state`` and ``county`` of ``names`` the counties of the
    same state in ``known`` that take the fewest single characters to insert, delete
    or replace: ``suggestions``, sorted, and their ``distance``. Names without a known
    one within ``most_edits`` have no row."""
    index = _known_parts(known.select("state", F.col("county").alias("name")).dropna().distinct(), most_edits)
    met = _searched_parts(names.select("state", "county").dropna().distinct(), most_edits).join(index, ["state", "size", "part", "piece"])
    met = met.select("state", "county", "name").distinct().withColumn("distance", F.levenshtein("county", "name")).where(F.col("distance") <= most_edits)
    at_distance = met.groupBy("state", "county", "distance").agg(F.array_sort(F.collect_list("name")).alias("suggestions"))
    best = at_distance.groupBy("state", "county").agg(F.min_by("suggestions", "distance").alias("suggestions"), F.min("distance").alias("distance"))
    return best


def county_name_suggestions(keyed: DataFrame, pop: DataFrame, suffixes: tuple[str, ...] = PLACE_SUFFIXES, most_edits: int = MOST_EDITS) -> DataFrame:
    """One row per place of the accidents that has no population: ``state``,
    ``county``, its number of ``accidents``, ``suggestions`` and their ``distance``
    (an empty list and null if no known name is near).

    ``keyed`` holds accidents whose state and county are place keys already (see
    ``places``); rows without either have no place and are left out."""
    known = population_by_place(pop, suffixes).select("state", "county")
    counts = keyed.groupBy("state", "county").agg(F.count("*").alias("accidents")).dropna(subset=["state", "county"])
    unknown = counts.join(known, ["state", "county"], "left_anti")
    found = unknown.join(closest_names(unknown, known, most_edits), ["state", "county"], "left")
    return found.select("state", "county", "accidents", F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions"), "distance")
