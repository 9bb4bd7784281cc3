"""Top-k rankings and min-max rescaling.

Rankings never sort the whole table into one partition: ``orderBy(...).limit(k)``
plans as ``TakeOrderedAndProject`` (each partition keeps its own k best, the
driver merges k x partitions rows), and the rank number is attached to those k
rows only. A full ranking (``rank_all``) uses a global range-partitioned sort
and per-partition offsets instead of an unpartitioned window.

Global scalars (a range, a cap) are computed by a one-row aggregate whose
values reach the driver as plain numbers and enter the output as literals.
Callers pass county-grain tables that are already materialized, so that small
job does not recompute anything upstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.text import as_col
from roadrisk.operators.lineage import materialize

TIE_BREAK = ("state", "county", "adult_population")
TOP_COLUMNS = ("state", "county", "total_accidents", "adult_population", "accidents_per_1000")


def top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The first k rows in ``order`` with a ``rank`` 1..k (k rows at most)."""
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # The window runs over at most k rows.
    return best.select(F.row_number().over(w).cast("int").alias("rank"), *columns)


def top_by_rate(rates: DataFrame, k: int = 20) -> DataFrame:
    """The k highest accident rates; ties by state, county, population."""
    order = [F.col("accidents_per_1000").desc_nulls_last(), *[F.col(c).asc() for c in TIE_BREAK]]
    return top_k(rates, order, k, TOP_COLUMNS)


def safest_by_rate(rates: DataFrame, k: int = 20) -> DataFrame:
    """The k lowest accident rates; ties by state, county, population."""
    order = [F.col("accidents_per_1000").asc_nulls_last(), *[F.col(c).asc() for c in TIE_BREAK]]
    return top_k(rates, order, k, TOP_COLUMNS)


def rank_all(df: DataFrame, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Every row numbered 1..n in ``order``, without an unpartitioned window.

    The rows are range-partitioned and sorted by ``order``; each partition
    numbers its rows locally, and a per-partition count table (one row per
    partition) gives each partition its offset.
    """
    # After the sort, monotonically_increasing_id numbers rows consecutively
    # within each partition from (partition id << 33). The numbered table is
    # materialized so the counts below see exactly these partitions.
    local = F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33) + 1
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn("_local", local)
    )
    numbered = sorted_df
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .select((F.col("_offset") + F.col("_local")).cast("int").alias("rank"), *columns)
    )


def minmax_score(df: DataFrame, value: str, out: str = "score") -> DataFrame:
    """100 * (v - lo) / (hi - lo + 1e-9) with lo, hi over all rows: the top
    value scores just under 100, the least 0, and constant input gives 0."""
    lo, hi = df.agg(F.min(value), F.max(value)).first()
    if lo is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    scaled = F.lit(100.0) * (F.col(value) - F.lit(lo)) / (F.lit(hi) - F.lit(lo) + F.lit(1e-9))
    return df.withColumn(out, scaled)


def percentile_cap(df: DataFrame, value: str, q: float = 0.99) -> DataFrame:
    """One row: n and the linearly interpolated q-th percentile of ``value``.

    Used on county-grain tables (bounded by the number of counties)."""
    return df.agg(
        F.count(value).alias("n"),
        F.percentile(value, q).alias("cap"),
    )


def cap_value(df: DataFrame, value: str, q: float = 0.99) -> float | None:
    """The q-th percentile of ``value`` as a number (None without values)."""
    return percentile_cap(df, value, q).first()["cap"]


def clip_intensity(score: Column | str, cap: Column | str | float | None) -> Column:
    """min(max(score, 0), cap) / cap; 0 when the cap is 0, null without a score."""
    s = as_col(score)
    c = F.lit(cap).cast("double") if cap is None or isinstance(cap, (int, float)) else as_col(cap)
    clipped = F.when(s < 0, F.lit(0.0)).when(s > c, c).otherwise(s)
    return F.when(s.isNull(), F.lit(None).cast("double")).when(
        c == 0, F.lit(0.0)
    ).otherwise(clipped / c)


def quantile_classes(df: DataFrame, value: str, k: int = 5, out: str = "rate_class") -> DataFrame:
    """Equal-count classes 1..k of ``value`` for a choropleth legend.

    The cut points are the linearly interpolated 1/k, ..., (k-1)/k percentiles
    of ``value``; a value falls in the first class whose upper cut is not below
    it (class = 1 + number of cuts below the value), so equal values always
    share a class. Rows without a value get no class.
    """
    probs = [i / k for i in range(1, k)]
    cuts = df.agg(F.percentile(value, probs).alias("cuts")).first()["cuts"]
    if cuts is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    v = F.col(value)
    above = [F.when(v > F.lit(c), 1).otherwise(0) for c in cuts]
    return df.withColumn(out, F.when(v.isNotNull(), sum(above, F.lit(1))).cast("int"))
