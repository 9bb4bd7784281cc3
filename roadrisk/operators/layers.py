"""Map-ready tables: county boundaries with scores (choropleth) and mean
accident points with scores (bubble map).

Shapes and scores are both county-grain tables, so the joins are small. The
colour cap is one number, computed from the (materialized) score table and
applied as a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.states import OFF_MAP_FIPS, fips_state_name
from roadrisk.functions.text import ustrip
from roadrisk.operators.lineage import materialize
from roadrisk.operators.ranking import cap_value, clip_intensity

LAYER_COLUMNS = (
    "geoid", "statefp", "name", "geometry", "state", "county", "score",
    "accidents_per_1000", "has_data", "intensity",
)


def shape_keys(shapes: DataFrame) -> DataFrame:
    """Shapes with match keys: upper-case state name from the FIPS code and the
    trimmed, upper-cased county name."""
    return shapes.withColumn("_kstate", fips_state_name("statefp")).withColumn(
        "_kcounty", F.upper(ustrip("name"))
    )


def score_keys(scores: DataFrame) -> DataFrame:
    """Scores with match keys: state and county trimmed and upper-cased
    (" County" is kept)."""
    return scores.withColumn("_kstate", F.upper(ustrip("state"))).withColumn(
        "_kcounty", F.upper(ustrip("county"))
    )


def choropleth_layer(shapes: DataFrame, scores: DataFrame, score_col: str) -> DataFrame:
    """Every boundary of the lower 48 states and DC with the scores that match
    it by name (null keys never match), a has-data flag and a colour intensity
    capped at the 99th percentile of all scores, off-map states included."""
    s = score_keys(scores).select(
        "_kstate", "_kcounty", "state", "county",
        F.col(score_col).alias("score"), "accidents_per_1000",
    )
    joined = shape_keys(shapes).join(s, ["_kstate", "_kcounty"], "left")
    on_map = joined.where(~F.coalesce(F.col("statefp").isin(*OFF_MAP_FIPS), F.lit(False)))
    cap = cap_value(scores, score_col)
    return on_map.select(
        "geoid", "statefp", "name", "geometry", "state", "county", "score",
        "accidents_per_1000",
        F.col("score").isNotNull().alias("has_data"),
        clip_intensity("score", cap).alias("intensity"),
    )


def bubble_layer(centroids: DataFrame, scores: DataFrame, score_col: str) -> DataFrame:
    """Mean accident points joined exactly (no trimming or folding) to scores,
    with an intensity capped at the 99th percentile of the joined scores."""
    s = scores.select("state", "county", F.col(score_col).alias("score"), "accidents_per_1000")
    joined = materialize(
        centroids.select("state", "county", "start_lat", "start_lng").join(s, ["state", "county"], "inner")
    )
    cap = cap_value(joined, "score")
    return joined.select(
        "state", "county", "start_lat", "start_lng", "score", "accidents_per_1000",
        clip_intensity("score", cap).alias("intensity"),
    )


def unmapped_scores(shapes: DataFrame, scores: DataFrame, score_col: str) -> DataFrame:
    """Score rows whose keys match no boundary, whatever the state."""
    k = shape_keys(shapes).select("_kstate", "_kcounty").where(
        F.col("_kstate").isNotNull() & F.col("_kcounty").isNotNull()
    )
    return (
        score_keys(scores)
        .join(k, ["_kstate", "_kcounty"], "left_anti")
        .select("state", "county", F.col(score_col).alias("score"))
    )


def map_coverage(shapes: DataFrame, layer: DataFrame, unmapped: DataFrame) -> DataFrame:
    """One row: boundaries, layer rows, scored and unscored layer rows, and
    scores that found no boundary."""
    n_shapes = shapes.count()
    b = layer.agg(
        F.count(F.lit(1)).alias("layer_rows"),
        F.count_if(F.col("has_data")).alias("scored_rows"),
        F.count_if(~F.col("has_data")).alias("unscored_rows"),
    ).first()
    n_unmatched = unmapped.count()
    row = (n_shapes, b["layer_rows"], b["scored_rows"], b["unscored_rows"], n_unmatched)
    return shapes.sparkSession.createDataFrame(
        [row],
        "shapes bigint, layer_rows bigint, scored_rows bigint, unscored_rows bigint, unmatched_scores bigint",
    )


def state_fips_names(shapes: DataFrame) -> DataFrame:
    """Distinct boundary state codes with their upper-case names."""
    return (
        shapes.groupBy("statefp")
        .agg(F.count(F.lit(1)).alias("shapes"))
        .select(
            "statefp",
            fips_state_name("statefp").alias("state_name"),
            "shapes",
            (~F.coalesce(F.col("statefp").isin(*OFF_MAP_FIPS), F.lit(False))).alias("in_lower_48"),
        )
    )
