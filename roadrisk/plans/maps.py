"""Queries producing map-ready tables: boundaries, choropleth and point
layers, and what the maps lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators import layers
from roadrisk.operators.boundaries import boundary_rates
from roadrisk.operators.cleaning import clean_accidents
from roadrisk.operators.clusters import rate_clusters
from roadrisk.operators.features import county_centroids
from roadrisk.plans import inputs, risk
from roadrisk.plans.rates import rate_scaled_score
from roadrisk.operators.lineage import materialize
from roadrisk.operators.ranking import quantile_classes
from roadrisk.plans.sql_parts import FIPS_CTE, INTENSITY, RATES_CTE, SCALED_CTE, SHAPE_KEYS_CTE, with_ctes


def boundary_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """County boundaries with codes and names; geometry untouched."""
    return inputs.shapes(spark, data_dir)


BOUNDARY_INGEST_SQL = "SELECT statefp, countyfp, geoid, name, lsad, aland, geometry FROM county_shapes"


def state_fips_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary state codes with their upper-case names."""
    return layers.state_fips_names(inputs.shapes(spark, data_dir))


STATE_FIPS_NAMES_SQL = with_ctes(
    FIPS_CTE,
    "SELECT s.statefp, f.state_name, COUNT(*) AS shapes, s.statefp NOT IN ('02', '15', '72') AS in_lower_48 "
    "FROM county_shapes s LEFT JOIN fips_names f USING (statefp) GROUP BY s.statefp, f.state_name",
)


def rate_choropleth_layer(spark: SparkSession, data_dir: str, scores: DataFrame | None = None) -> DataFrame:
    """Boundaries coloured by the rescaled observed rate."""
    scores = rate_scaled_score(spark, data_dir) if scores is None else scores
    return layers.choropleth_layer(inputs.shapes(spark, data_dir), scores, "score")


RATE_CHOROPLETH_LAYER_SQL = with_ctes(
    f"{SCALED_CTE},\n{FIPS_CTE},\n{SHAPE_KEYS_CTE}",
    f"""SELECT s.geoid, s.statefp, s.name, s.geometry, k.state, k.county, k.score, k.accidents_per_1000,
  k.score IS NOT NULL AS has_data,
  CASE WHEN k.score IS NULL THEN NULL WHEN c.cap = 0 THEN 0.0
    ELSE least(greatest(k.score, 0), c.cap) / c.cap END AS intensity
FROM shape_keys s LEFT JOIN score_keys k ON s.kstate = k.kstate AND s.kcounty = k.kcounty
CROSS JOIN (SELECT quantile_cont(score, 0.99) AS cap FROM scaled) c
WHERE s.statefp NOT IN ('02', '15', '72')""",
)


def county_rate_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """County rates in five equal-count classes (1 lowest, 5 highest), cut at
    the 20th, 40th, 60th and 80th percentiles of the rate, so a map legend
    colours the same number of counties per class; ties share a class."""
    rates = inputs.rate_table(spark, data_dir)
    return quantile_classes(
        rates.select("state", "county", "total_accidents", "adult_population", "accidents_per_1000"),
        "accidents_per_1000",
    )


COUNTY_RATE_QUINTILES_SQL = with_ctes(
    RATES_CTE,
    """SELECT state, county, total_accidents, adult_population, accidents_per_1000,
  CASE WHEN accidents_per_1000 IS NOT NULL THEN CAST(1 + (accidents_per_1000 > q[1])::INT
    + (accidents_per_1000 > q[2])::INT + (accidents_per_1000 > q[3])::INT
    + (accidents_per_1000 > q[4])::INT AS INTEGER) END AS rate_class
FROM rates CROSS JOIN (SELECT quantile_cont(accidents_per_1000, [0.2, 0.4, 0.6, 0.8]) AS q FROM rates) c""",
)


def choropleth_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundaries coloured by the model risk score, all years."""
    return layers.choropleth_layer(
        inputs.shapes(spark, data_dir), risk.county_risk_scores(spark, data_dir), "risk_score"
    )


def choropleth_layer_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundaries coloured by the 2020 model risk score."""
    return layers.choropleth_layer(
        inputs.shapes(spark, data_dir), risk.county_risk_scores_2020(spark, data_dir), "risk_score"
    )


def rate_bubble_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean accident points with the rescaled observed rate."""
    return layers.bubble_layer(
        county_centroids(inputs.clean(spark, data_dir)), rate_scaled_score(spark, data_dir), "score"
    )


RATE_BUBBLE_LAYER_SQL = with_ctes(
    SCALED_CTE,
    f"""j AS (
  SELECT c.state, c.county, c.start_lat, c.start_lng, s.score, s.accidents_per_1000
  FROM (SELECT state, county, AVG(start_lat) AS start_lat, AVG(start_lng) AS start_lng
        FROM clean GROUP BY state, county) c
  JOIN scaled s ON c.state = s.state AND c.county = s.county
)
SELECT j.*, {INTENSITY} AS intensity
FROM j CROSS JOIN (SELECT quantile_cont(score, 0.99) AS cap FROM j) q""",
)


def bubble_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean accident points with the model risk score."""
    return layers.bubble_layer(
        county_centroids(inputs.clean(spark, data_dir)),
        risk.county_risk_scores(spark, data_dir),
        "risk_score",
    )


def unmapped_counties(spark: SparkSession, data_dir: str, scores: DataFrame | None = None) -> DataFrame:
    """Scored counties that match no boundary."""
    scores = rate_scaled_score(spark, data_dir) if scores is None else scores
    return layers.unmapped_scores(inputs.shapes(spark, data_dir), scores, "score")


UNMAPPED_COUNTIES_SQL = with_ctes(
    f"{SCALED_CTE},\n{FIPS_CTE},\n{SHAPE_KEYS_CTE}",
    "SELECT state, county, score FROM score_keys k WHERE NOT EXISTS ("
    "SELECT 1 FROM shape_keys s WHERE s.kstate = k.kstate AND s.kcounty = k.kcounty)",
)


def map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundaries with and without a score, and scores without a boundary."""
    scores = materialize(rate_scaled_score(spark, data_dir))
    return layers.map_coverage(
        inputs.shapes(spark, data_dir),
        rate_choropleth_layer(spark, data_dir, scores),
        unmapped_counties(spark, data_dir, scores),
    )


MAP_COVERAGE_SQL = with_ctes(
    f"{SCALED_CTE},\n{FIPS_CTE},\n{SHAPE_KEYS_CTE},\n"
    f"layer AS (SELECT s.statefp, k.score FROM shape_keys s LEFT JOIN score_keys k "
    f"ON s.kstate = k.kstate AND s.kcounty = k.kcounty WHERE s.statefp NOT IN ('02', '15', '72'))",
    "SELECT (SELECT COUNT(*) FROM county_shapes) AS shapes, (SELECT COUNT(*) FROM layer) AS layer_rows, "
    "(SELECT COUNT(*) FROM layer WHERE score IS NOT NULL) AS scored_rows, "
    "(SELECT COUNT(*) FROM layer WHERE score IS NULL) AS unscored_rows, "
    "(SELECT COUNT(*) FROM score_keys k WHERE NOT EXISTS (SELECT 1 FROM shape_keys s "
    "WHERE s.kstate = k.kstate AND s.kcounty = k.kcounty)) AS unmatched_scores",
)


def boundary_rates_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates per boundary, counted by where accidents started. The state and
    county that a record names play no part, so records without them count too."""
    raw = inputs.raw_accidents(spark, data_dir).withColumns({"state": F.lit("any"), "county": F.lit("any")})
    return boundary_rates(clean_accidents(raw), inputs.population(spark, data_dir), inputs.shapes(spark, data_dir))


def rate_spatial_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundaries that have high or low rates together with their neighbours."""
    return rate_clusters(boundary_rates_by_location(spark, data_dir), inputs.shapes(spark, data_dir))
