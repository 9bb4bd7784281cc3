"""Descriptive tables over clean accident rows: profiles, calendars, mixes.

Each is one hash aggregation (partial aggregation before the shuffle absorbs
hot counties and states), sometimes followed by a window over the already
aggregated, county-grain result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.states import is_full_state_name
from roadrisk.functions.text import hours_between, minutes_between, month_text, ustrip
from roadrisk.operators.lineage import materialize

LATE_AFTER_HOURS = 24


def is_late():
    """ingested_at more than 24 hours after start_time."""
    return hours_between("start_time", "ingested_at") > LATE_AFTER_HOURS


def dataset_profile(clean: DataFrame, focus_year: int = 2020) -> DataFrame:
    """Row count, first and last start, rows starting in the focus year."""
    lo = F.make_timestamp_ntz(F.lit(focus_year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(focus_year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    ts = F.col("start_time")
    return clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.min(ts).alias("first_start"),
        F.max(ts).alias("last_start"),
        F.count_if((ts >= lo) & (ts < hi)).alias(f"rows_{focus_year}"),
    )


def years_present(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy(F.year("start_time").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def hourly_weekday_profile(clean: DataFrame) -> DataFrame:
    """Accidents per (weekday, hour) and their share of all clean rows. The
    share's total is a window over the aggregated table, at most 7 x 24 rows."""
    counts = clean.groupBy("day_of_week", "hour").agg(F.count(F.lit(1)).alias("accidents"))
    total = F.sum("accidents").over(Window.partitionBy())
    return counts.select("day_of_week", "hour", "accidents", (F.col("accidents") / total).alias("share"))


def monthly_state_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("state", month_text("start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(is_late()).alias("late"),
    )


def monthly_county_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("state", "county", month_text("start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.avg("severity").alias("avg_severity"),
    )


def severity_mix_by_county(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("state", "county", "severity").agg(
        F.count(F.lit(1)).alias("accidents")
    )
    w = Window.partitionBy("state", "county")
    return counts.withColumn("share", F.col("accidents") / F.sum("accidents").over(w))


def county_share_of_state(features: DataFrame) -> DataFrame:
    """Share of the state's accidents and rank within the state, over the
    county-grain features table."""
    w = Window.partitionBy("state")
    total = F.sum("total_accidents").over(w)
    ranked = Window.partitionBy("state").orderBy(F.desc("total_accidents"))
    return features.select(
        "state",
        "county",
        "total_accidents",
        F.when(total != 0, F.col("total_accidents") / total).alias("share"),
        F.rank().over(ranked).cast("int").alias("state_rank"),
    )


def county_name_variants(clean: DataFrame) -> DataFrame:
    """(state, name_key) groups spelled two or more ways. name_key is the
    county trimmed, lower-cased and without one final ' county'."""
    key = F.regexp_replace(F.lower(ustrip("county")), " county$", "")
    spellings = clean.groupBy("state", key.alias("name_key"), "county").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        spellings.groupBy("state", "name_key")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("_rows").alias("rows"),
            F.array_sort(F.collect_list("county")).alias("spellings"),
        )
        .where(F.col("variants") >= 2)
    )


def state_value_issues(clean: DataFrame) -> DataFrame:
    return (
        clean.where(~is_full_state_name("state"))
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def arrival_lag_by_month(clean: DataFrame) -> DataFrame:
    lag = hours_between("start_time", "ingested_at")
    return clean.groupBy(month_text("start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > LATE_AFTER_HOURS).alias("late_rows"),
        F.max(lag).alias("max_lag_hours"),
    )


def location_grid_counts(clean: DataFrame) -> DataFrame:
    """Counts on a tenth-of-a-degree grid of start points."""
    return clean.groupBy(
        F.floor(F.col("start_lat") * 10).cast("bigint").alias("lat_cell"),
        F.floor(F.col("start_lng") * 10).cast("bigint").alias("lng_cell"),
    ).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.avg("severity").alias("avg_severity"),
        F.avg("is_night").alias("night_share"),
    )


def weather_condition_severity(raw_kept: DataFrame) -> DataFrame:
    """Counts and mean severity per trimmed weather condition ('' is null).

    ``raw_kept`` carries the raw weather_condition next to the clean columns."""
    cond = F.nullif(ustrip("weather_condition"), F.lit(""))
    return raw_kept.groupBy(cond.alias("condition")).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.avg("severity").alias("avg_severity"),
        F.avg("is_night").alias("night_share"),
    )


def exact_median_by(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Exact median of ``value`` per ``key``, interpolated between the two
    middle values, without gathering any group into one task.

    1. Rows are reduced to (key, value, count) with partial aggregation, so
       repeated values cost one row.
    2. That table is range-partitioned on (key, value), which splits a hot
       key's values over many partitions, and cut from its lineage so both
       uses below see the same partitions.
    3. Per (partition, key) totals (a table of partitions x keys) give each
       partition's offset within its key; with a running count inside the
       partition, every distinct value gets its global position range.
    4. The values covering the two middle positions are kept and averaged.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(
        F.count(F.lit(1)).alias("_c")
    )
    ranged = materialize(
        counts.repartitionByRange(key, value).withColumn("_part", F.spark_partition_id())
    )
    totals = ranged.groupBy("_part", key).agg(F.sum("_c").alias("_t"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        key,
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_offset"),
        F.sum("_t").over(Window.partitionBy(key)).alias("_n"),
    )
    inside = Window.partitionBy("_part", key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    positioned = (
        ranged.withColumn("_run", F.sum("_c").over(inside))
        .join(offsets, ["_part", key])
        .withColumn("_end", F.col("_offset") + F.col("_run"))
        .withColumn("_start", F.col("_end") - F.col("_c"))
    )
    # 0-based positions of the two middle values.
    lo_pos = F.floor((F.col("_n") - 1) / 2)
    hi_pos = F.ceil((F.col("_n") - 1) / 2)

    def covers(p):
        return (F.col("_start") <= p) & (p < F.col("_end"))

    picked = (
        positioned.where(covers(lo_pos) | covers(hi_pos))
        .groupBy(key)
        .agg(
            F.max(F.when(covers(lo_pos), F.col(value))).alias("_lo"),
            F.max(F.when(covers(hi_pos), F.col(value))).alias("_hi"),
        )
    )
    mid = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * 0.5
    return picked.select(key, mid.alias(out))


def accident_duration_by_state(clean: DataFrame) -> DataFrame:
    dur = clean.select("state", minutes_between("start_time", "end_time").alias("duration"))
    stats = dur.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("duration") < 0).alias("negative_rows"),
        F.avg("duration").alias("avg_minutes"),
    )
    median = exact_median_by(dur, "state", "duration", "p50_minutes")
    return stats.join(median, "state", "left").select(
        "state", "rows", "negative_rows", "avg_minutes", "p50_minutes"
    )


def county_severity_by_year(clean: DataFrame, severe_from: float = 3.0) -> DataFrame:
    """Per calendar year and (state, county): accidents, mean severity and the
    share of accidents at or above ``severe_from``."""
    sev = F.col("severity")
    return clean.groupBy(
        F.year("start_time").cast("int").alias("year"), "state", "county"
    ).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.avg(sev).alias("avg_severity"),
        F.avg((sev >= severe_from).cast("double")).alias("severe_share"),
    )


def arrival_lag_quantiles_by_source(raw_clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival lag in hours
    per reporting feed and start month (mergeable quantile sketches; rank
    error at most rows / accuracy)."""
    lag = hours_between("start_time", "ingested_at")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        raw_clean.groupBy("source", month_text("start_time").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "source", "month", "rows",
            F.col("_q")[0].alias("p50_hours"),
            F.col("_q")[1].alias("p90_hours"),
            F.col("_q")[2].alias("p99_hours"),
        )
    )
