"""Sketch-based summaries: distinct ids, distance quantiles and the busiest
counties.

The sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries
for quantiles) are mergeable aggregation buffers, so each partition builds a
small sketch and only sketches cross the shuffle: a state holding a third of
all rows costs one sketch per partition, never its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.operators.ranking import top_k

# Relative standard deviation of the distinct-count sketch; 1% keeps every
# estimate well inside a 5% band.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_ids_by_state(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return clean.groupBy("state").agg(
        F.approx_count_distinct("id", rsd).alias("distinct_ids"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_distance_quantiles_by_state(
    clean: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    q = F.percentile_approx("distance_mi", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.groupBy("state")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "state",
            "rows",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def top_counties_by_count(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k counties with the most clean rows.

    Counting per (state, county) is itself a partially aggregated hash
    aggregation whose output is bounded by the number of counties, so the
    counts are exact (any error bound is met); the top k are taken with a
    distributed top-k, not a global sort."""
    counts = clean.groupBy("state", "county").agg(F.count(F.lit(1)).alias("accidents"))
    order = [F.desc("accidents"), F.asc("state"), F.asc("county")]
    return top_k(counts, order, k, ("state", "county", "accidents"))
