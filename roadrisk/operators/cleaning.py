"""Validation of delivered accident records.

One pass over the raw rows computes the parsed values and the first rule a row
breaks. ``clean_accidents`` keeps the rows that break none; ``accident_rejects``
keeps the others with their reason, so the two always add up to the input.
Both are narrow transformations: no shuffle, and Catalyst prunes the columns a
downstream query does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.states import expand_state_code
from roadrisk.functions.text import (
    is_missing_double,
    is_missing_text,
    parse_number,
    parse_timestamp,
)

# Measures that must parse as finite numbers for a row to be kept.
MEASURES = ("severity", "distance_mi", "temperature_f", "visibility_mi", "precipitation_in")

REASON_MISSING_LOCATION = "missing_location"
REASON_BAD_TIME = "bad_time"
REASON_BAD_MEASURE = "bad_measure"

#: What validation reads of a raw record.
RAW_COLUMNS = ("id", "state", "county", "start_lat", "start_lng", "start_time", "end_time", *MEASURES, "ingested_at")

CLEAN_COLUMNS = (
    "id", "state", "county", "start_lat", "start_lng", "start_time", "end_time",
    *MEASURES,
    "hour", "is_night", "day_of_week", "is_weekend", "ingested_at",
)


def reject_reason(df: DataFrame) -> Column:
    """First validation rule the raw row breaks, or null when it passes."""
    location_missing = (
        is_missing_text("state")
        | is_missing_text("county")
        | is_missing_double("start_lat")
        | is_missing_double("start_lng")
    )
    time_bad = parse_timestamp("start_time").isNull() | parse_timestamp("end_time").isNull()
    measure_bad = F.lit(False)
    for m in MEASURES:
        measure_bad = measure_bad | parse_number(m).isNull()
    return (
        F.when(location_missing, F.lit(REASON_MISSING_LOCATION))
        .when(time_bad, F.lit(REASON_BAD_TIME))
        .when(measure_bad, F.lit(REASON_BAD_MEASURE))
    )


def with_time_flags(df: DataFrame, ts: str = "start_time") -> DataFrame:
    """Add hour, is_night (before 06:00 or from 20:00), day_of_week (Monday 0)
    and is_weekend (Saturday, Sunday)."""
    hour = F.hour(ts)
    dow = F.weekday(ts)
    return (
        df.withColumn("hour", hour.cast("int"))
        .withColumn("is_night", ((hour < 6) | (hour >= 20)).cast("int"))
        .withColumn("day_of_week", dow.cast("int"))
        .withColumn("is_weekend", (dow >= 5).cast("int"))
    )


def validate_accidents(raw: DataFrame) -> DataFrame:
    """Raw rows with a ``reason`` column (null for rows that pass)."""
    return raw.withColumn("reason", reject_reason(raw))


def clean_accidents(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed, validated accident rows with time flags and full state names.

    One output row per kept input row; repeated deliveries stay. ``carry``
    names raw columns to keep, unchanged, after the clean ones.

    Each raw row is parsed exactly once. The parsed values are produced by a
    one-element ``inline`` and validation then filters on them; written as a
    projection followed by a filter, the optimizer would copy every parser
    into the filter and evaluate it twice per row.
    """
    location_missing = (
        is_missing_text("state")
        | is_missing_text("county")
        | is_missing_double("start_lat")
        | is_missing_double("start_lng")
    )
    parsed = F.struct(
        F.col("id").alias("id"),
        expand_state_code("state").alias("state"),
        F.col("county").alias("county"),
        F.col("start_lat").alias("start_lat"),
        F.col("start_lng").alias("start_lng"),
        parse_timestamp("start_time").alias("start_time"),
        parse_timestamp("end_time").alias("end_time"),
        *[parse_number(m).alias(m) for m in MEASURES],
        F.col("ingested_at").alias("ingested_at"),
        *[F.col(c).alias(c) for c in carry],
        location_missing.alias("_location_missing"),
    )
    rows = raw.select(F.inline(F.array(parsed)))
    valid = ~F.col("_location_missing") & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    for m in MEASURES:
        valid = valid & F.col(m).isNotNull()
    kept = rows.where(valid).drop("_location_missing")
    return with_time_flags(kept).select(*CLEAN_COLUMNS, *carry)


def accident_rejects(raw: DataFrame) -> DataFrame:
    """Rows that fail validation, raw key values and the first broken rule."""
    return (
        validate_accidents(raw)
        .where(F.col("reason").isNotNull())
        .select("id", "state", "county", "start_time", "ingested_at", "reason")
    )


def year_slice(clean: DataFrame, year: int, ts: str = "start_time") -> DataFrame:
    """Rows whose start lies in one calendar year, as a half-open range so the
    bounds can be pushed down when the column is stored typed."""
    lo = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return clean.where((F.col(ts) >= lo) & (F.col(ts) < hi))
