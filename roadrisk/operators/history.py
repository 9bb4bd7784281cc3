"""Every version of each accident with the time during which it was current.

A version lasts from the arrival that brought it to the arrival that changed it.
The history depends only on which reports arrived and when, not on the order in
which they are processed: a late report can split a version in two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.operators.cleaning import MEASURES

#: What can change between two reports of an accident.
VALUES = ("state", "county", "start_lat", "start_lng", "start_time", "end_time", *MEASURES)
HISTORY_COLUMNS = ("id", *VALUES, "valid_from", "valid_to")


def sightings(clean: DataFrame) -> DataFrame:
    """One row per id and time of arrival. Of different rows that arrived together
    the one with the greatest values stands, as in the table of latest versions.
    Rows without an id are left out."""
    seen = clean.where("id is not null").groupBy("id", "ingested_at").agg(F.max(F.struct(*VALUES)).alias("seen"))
    return seen.select("id", "seen.*", "ingested_at")


def _with_neighbour(rows: DataFrame, name: str, value: Column, before: bool) -> DataFrame:
    """Adds ``value`` of the row of the same id that arrived before (or after) each row.

    Rows are compared within a day of arrival, and each day with the nearest other
    one. An id with very many rows is thus spread over as many tasks as it has days."""
    direction = F.asc if before else F.desc
    last = F.max_by if before else F.min_by
    within = Window.partitionBy("id", "_day").orderBy(direction("ingested_at"))
    days = rows.groupBy("id", "_day").agg(last(value, F.col("ingested_at")).alias("_edge"))
    nearest = F.lag("_edge").over(Window.partitionBy("id").orderBy(direction("_day")))
    near = days.select("id", "_day", nearest.alias("_edge"))
    beside = rows.withColumn(name, F.lag(value).over(within)).join(near, ["id", "_day"])
    return beside.withColumn(name, F.coalesce(name, "_edge")).drop("_edge")


def version_history(clean: DataFrame) -> DataFrame:
    """One row per version of each accident: its values, ``valid_from`` and
    ``valid_to``, which is null for the current version.

    Reports that repeat the version before them begin none; a return to earlier
    values does. Versions are told apart by a 64-bit hash of their values."""
    marked = [part for c in VALUES for part in (F.col(c), F.col(c).isNull())]
    rows = sightings(clean).withColumns({"_day": F.to_date("ingested_at"), "_hash": F.xxhash64(*marked)})
    # The joins on the day drop rows without one anyway. Said here, it holds for all
    # branches of the plan, which can then share one scan and one shuffle of the reports.
    rows = rows.where("_day is not null")
    begun = _with_neighbour(rows, "_before", F.col("_hash"), before=True).where("_before is null or _before <> _hash")
    ended = _with_neighbour(begun, "valid_to", F.col("ingested_at"), before=False)
    return ended.withColumnRenamed("ingested_at", "valid_from").select(*HISTORY_COLUMNS)
