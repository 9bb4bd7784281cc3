"""Per-county accident features: the aggregation every rate and model builds on.

``county_features`` is a single hash aggregation. Spark computes it in two
phases (partial aggregation before the shuffle, final after), so a county that
holds a large share of all rows is reduced to one partial row per input
partition before anything crosses the network: the hot key costs no more than a
small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("state", "county")

# Mean features: output name -> clean column.
MEAN_FEATURES = (
    ("avg_severity", "severity"),
    ("avg_distance_mi", "distance_mi"),
    ("avg_temperature_f", "temperature_f"),
    ("avg_visibility_mi", "visibility_mi"),
    ("avg_precipitation_in", "precipitation_in"),
    ("night_share", "is_night"),
    ("weekend_share", "is_weekend"),
)

FEATURE_COLUMNS = ("total_accidents", *[name for name, _ in MEAN_FEATURES])


def county_features(clean: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Count of non-null ids and means of the measures and time flags per
    group, keys exactly as cleaned (no trimming, folding or suffix removal).

    Means run over every row of the group, null-id rows and repeats included.
    """
    return clean.groupBy(*keys).agg(
        F.count("id").alias("total_accidents"),
        *[F.avg(src).alias(name) for name, src in MEAN_FEATURES],
    )


def county_centroids(clean: DataFrame) -> DataFrame:
    """Mean accident start point per (state, county): where a county is drawn
    on a point map. Not the centre of the county's shape."""
    return clean.groupBy(*KEYS).agg(
        F.avg("start_lat").alias("start_lat"),
        F.avg("start_lng").alias("start_lng"),
        F.count(F.lit(1)).alias("rows"),
    )
