"""County accident rates: features joined to adult population.

Match keys: the state trimmed of Unicode white space, the county trimmed and
with every case-sensitive " County" removed; "Parish" and "Borough" stay.
Both sides are already aggregated to county grain before the join, so the join
moves a few thousand rows per side however large the accident table is; Spark
(with adaptive execution) broadcasts the population side once its size is
known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.text import as_col, ustrip
from roadrisk.operators.features import FEATURE_COLUMNS

COUNTY_SUFFIX = " County"

RATE_COLUMNS = (
    "state", "county", *FEATURE_COLUMNS, "adult_population", "accidents_per_1000",
)


def match_state(c: Column | str) -> Column:
    return ustrip(c)


def match_county(c: Column | str, suffixes: Sequence[str] = (COUNTY_SUFFIX,)) -> Column:
    out = ustrip(c)
    for s in suffixes:
        out = F.replace(out, F.lit(s), F.lit(""))
    return out


def with_match_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("_mstate", match_state(as_col("state"))).withColumn(
        "_mcounty", match_county(as_col("county"))
    )


def _population_keys(pop: DataFrame) -> DataFrame:
    return with_match_keys(pop).select("_mstate", "_mcounty", "adult_population")


def rate_per_1000(accidents: Column | str, population: Column | str) -> Column:
    """accidents / population * 1000, in that order; null for a zero divisor."""
    return F.try_divide(as_col(accidents).cast("double"), as_col(population)) * F.lit(1000.0)


def county_rates(features: DataFrame, pop: DataFrame) -> DataFrame:
    """One row per pair of a features row and a population row with equal
    match keys; unmatched features rows are dropped, and a county matching two
    population rows appears twice."""
    joined = with_match_keys(features).join(
        _population_keys(pop), ["_mstate", "_mcounty"], "inner"
    )
    extra = [c for c in features.columns if c not in RATE_COLUMNS]
    return joined.select(
        *extra,
        *[c for c in RATE_COLUMNS if c not in ("adult_population", "accidents_per_1000")],
        "adult_population",
        rate_per_1000("total_accidents", "adult_population").alias("accidents_per_1000"),
    )


def unmatched_counties(features: DataFrame, pop: DataFrame) -> DataFrame:
    """Features rows whose match key equals no population key."""
    return (
        with_match_keys(features)
        .join(_population_keys(pop).select("_mstate", "_mcounty"), ["_mstate", "_mcounty"], "left_anti")
        .select("state", "county", "total_accidents")
    )


def join_coverage(features: DataFrame, pop: DataFrame) -> DataFrame:
    """One row: features rows, rows of the rate join, unmatched rows, their
    sum, and features rows matching two or more population rows."""
    key_counts = (
        _population_keys(pop).groupBy("_mstate", "_mcounty").agg(F.count(F.lit(1)).alias("_n"))
    )
    matched = with_match_keys(features).join(key_counts, ["_mstate", "_mcounty"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return matched.agg(
        F.count(F.lit(1)).alias("feature_rows"),
        F.sum(F.greatest(n, F.lit(1))).cast("bigint").alias("joined_rows"),
        F.sum(n).cast("bigint").alias("matched_rows"),
        F.count_if(n == 0).alias("unmatched_rows"),
        F.count_if(n >= 2).alias("multi_matched"),
    ).select(
        "feature_rows",
        F.coalesce("joined_rows", F.lit(0)).alias("joined_rows"),
        F.coalesce("matched_rows", F.lit(0)).alias("matched_rows"),
        "unmatched_rows",
        "multi_matched",
    )


def population_key_collisions(pop: DataFrame) -> DataFrame:
    """Match keys held by two or more population rows."""
    return (
        _population_keys(pop)
        .groupBy("_mstate", "_mcounty")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("adult_population").alias("adult_population"),
        )
        .where(F.col("rows") >= 2)
        .select(
            F.col("_mstate").alias("state"),
            F.col("_mcounty").alias("county"),
            "rows",
            "adult_population",
        )
    )


def state_rates(rates: DataFrame, by: Sequence[str] = ("state",)) -> DataFrame:
    """County rates rolled up to states (or to states and any further keys of
    the rate table, such as year), repeated matches included."""
    return (
        rates.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("counties"),
            F.sum("total_accidents").alias("total_accidents"),
            F.sum("adult_population").alias("adult_population"),
        )
        .withColumn(
            "accidents_per_1000", rate_per_1000("total_accidents", "adult_population")
        )
    )


def rate_change(by_year: DataFrame, y0: int, y1: int) -> DataFrame:
    """Rate change between two years for (state, county) pairs with exactly
    one rate row in each year."""
    rows = by_year.where(F.col("year").isin(y0, y1))
    per = rows.groupBy("state", "county").agg(
        F.count_if(F.col("year") == y0).alias("_n0"),
        F.count_if(F.col("year") == y1).alias("_n1"),
        F.max(F.when(F.col("year") == y0, F.col("accidents_per_1000"))).alias("rate_0"),
        F.max(F.when(F.col("year") == y1, F.col("accidents_per_1000"))).alias("rate_1"),
    )
    change = F.col("rate_1") - F.col("rate_0")
    return per.where((F.col("_n0") == 1) & (F.col("_n1") == 1)).select(
        "state",
        "county",
        F.col("rate_0").alias(f"rate_{y0}"),
        F.col("rate_1").alias(f"rate_{y1}"),
        change.alias("change"),
        (F.try_divide(change, F.col("rate_0")) * 100).alias("pct_change"),
    )


def rate_summary(rates: DataFrame) -> DataFrame:
    """Number of rows, least, greatest and unweighted mean rate."""
    r = F.col("accidents_per_1000")
    return rates.agg(
        F.count(F.lit(1)).alias("counties"),
        F.min(r).alias("min_rate"),
        F.max(r).alias("max_rate"),
        F.avg(r).alias("mean_rate"),
    )
