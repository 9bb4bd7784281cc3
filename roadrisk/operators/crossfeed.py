"""Accidents that several feeds report, found by when and where they started.

A near join: reports are put into cells of time and space, and a later report is
compared with the earlier ones of the cells that its reach touches. Places are
points in space, so neither the poles nor the date line need special cases. Reports
of one feed with equal time and place are compared as one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.text import micros_between

EARTH_RADIUS_M = 6_371_000.0
MOST_MINUTES, MOST_METRES = 10, 250.0


def metres_between(lat: Column, lng: Column, lat2: Column, lng2: Column) -> Column:
    """Length of the great circle between two points, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2.0))
    h = half(lat, lat2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * half(lng, lng2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _in_space(lat: Column, lng: Column) -> dict[str, Column]:
    """A place as a point on the sphere, in metres from its centre."""
    return {
        "x": EARTH_RADIUS_M * F.cos(F.radians(lat)) * F.cos(F.radians(lng)),
        "y": EARTH_RADIUS_M * F.cos(F.radians(lat)) * F.sin(F.radians(lng)),
        "z": EARTH_RADIUS_M * F.sin(F.radians(lat)),
    }


def cross_feed_duplicates(reports: DataFrame, most_minutes: float = MOST_MINUTES, most_metres: float = MOST_METRES) -> DataFrame:
    """One row per report that matches an earlier one of another feed: ``id``,
    ``source``, ``duplicate_of`` (the first such report, by start time and id),
    ``minutes_apart`` and ``metres_apart``.

    Reports match when they start at most so many minutes and metres apart. They
    need an id, a time and a place."""
    micros = int(most_minutes * 60_000_000)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    own = reports.select("id", "source", "start_lat", "start_lng", micros_between(epoch, "start_time").alias("at")).dropna()
    place = ["source", "at", "start_lat", "start_lng"]
    points = own.groupBy(*place).agg(F.min("id").alias("first_id")).withColumns(_in_space(F.col("start_lat"), F.col("start_lng")))

    # Cells four times as wide as the reach: most reports touch few of them.
    slot = lambda value: F.floor(value / (2 * micros + 1))
    cell = lambda value: F.floor(value / (4 * most_metres + 1))
    reach = most_metres + 0.001  # more than rounding can move a point
    earlier = points.select(slot(F.col("at")).alias("slot"), *(cell(F.col(c)).alias(f"cell_{c}") for c in "xyz"), F.struct(*place, "first_id").alias("one"))
    later = points.select(F.struct(*place).alias("two"), "x", "y", "z", F.explode(F.sequence(slot(F.col("at") - micros), slot(F.col("at")))).alias("slot"))
    for c in "xyz":
        later = later.withColumn(f"cell_{c}", F.explode(F.sequence(cell(F.col(c) - reach), cell(F.col(c) + reach))))
    apart = metres_between(F.col("one.start_lat"), F.col("one.start_lng"), F.col("two.start_lat"), F.col("two.start_lng"))
    gap = F.col("two.at") - F.col("one.at")
    met = later.join(earlier, ["slot", "cell_x", "cell_y", "cell_z"]).where((F.col("one.source") != F.col("two.source")) & gap.between(0, micros))
    met = met.select("two", gap.alias("gap"), "one.at", "one.first_id", apart.alias("metres")).where(F.col("metres") <= most_metres)
    # Of reports that start together, the smaller id comes first.
    first = F.min(F.when(F.col("gap") > 0, F.struct("at", "first_id", "gap", "metres"))).alias("before")
    same = F.min(F.when(F.col("gap") == 0, F.struct("at", "first_id", "gap", "metres"))).alias("same")
    best = met.groupBy("two").agg(first, same).select("two.*", "before", "same")
    match = F.coalesce("before", F.when(F.col("same.first_id") < F.col("id"), F.col("same")))
    found = own.join(best, place).select("id", "source", match.alias("match")).where("match is not null")
    return found.select("id", "source", F.col("match.first_id").alias("duplicate_of"), (F.col("match.gap") / 60_000_000.0).alias("minutes_apart"), F.col("match.metres").alias("metres_apart"))
