"""Queries over accident records: ingest, quarantine, re-deliveries, profiles.

Every function takes a SparkSession and the folder holding the input tables and
returns a lazy DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators import approx, completeness, profiles, quality
from roadrisk.operators.cleaning import accident_rejects as rejects_of
from roadrisk.operators.cleaning import clean_accidents
from roadrisk.operators.features import county_centroids as centroids_of
from roadrisk.operators.history import VALUES, version_history
from roadrisk.plans import inputs
from roadrisk.plans.sql_parts import CLEAN_COLS, CLEAN_CTE, DURATION_MINUTES, IN_2020, LAG_HOURS, LATEST_CTE, QUALITY_MEASURES, RAW_COLS, STATE_NAME_LIST, TIE_ORDER, VALIDATED_CTE, features_cte, missing, num, quote, ustrip, with_ctes


def accident_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated accident rows with time flags and full state names."""
    return inputs.clean(spark, data_dir)


ACCIDENT_INGEST_SQL = with_ctes(CLEAN_CTE, f"SELECT {CLEAN_COLS} FROM clean")


def accident_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing validation with the first rule each breaks."""
    return rejects_of(inputs.raw_accidents(spark, data_dir))


ACCIDENT_REJECTS_SQL = with_ctes(
    VALIDATED_CTE,
    "SELECT id, state, county, start_time, ingested_at, reason FROM flagged WHERE reason IS NOT NULL",
)


def accident_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows with the number of copies delivered."""
    return quality.exact_dedup(inputs.raw_accidents(spark, data_dir))


ACCIDENT_EXACT_DEDUP_SQL = (
    f"SELECT {RAW_COLS}, COUNT(*) AS copies FROM accident_reports GROUP BY ALL"
)


def accident_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once, with their distinct versions."""
    return quality.duplicate_ids(inputs.raw_accidents(spark, data_dir))


ACCIDENT_DUPLICATES_SQL = f"""WITH v AS (
  SELECT {RAW_COLS}, COUNT(*) AS copies FROM accident_reports WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, CAST(SUM(copies) AS BIGINT) AS n_rows, COUNT(*) AS n_versions,
  MIN(ingested_at) AS first_ingested_at, MAX(ingested_at) AS last_ingested_at
FROM v GROUP BY id HAVING SUM(copies) > 1"""


def accident_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every accident id: latest valid arrival wins."""
    return quality.latest_versions(inputs.clean(spark, data_dir))


ACCIDENT_UPSERT_SQL = with_ctes(f"{CLEAN_CTE},\n{LATEST_CTE}", "SELECT * FROM latest")


def accident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each accident with the time it was current."""
    return version_history(inputs.clean(spark, data_dir))


_VALUES = ", ".join(VALUES)
ACCIDENT_HISTORY_SQL = with_ctes(
    f"""{CLEAN_CTE},
arrivals AS (
  SELECT id, ingested_at, {_VALUES}, row({_VALUES}) AS seen FROM clean WHERE id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id, ingested_at ORDER BY {TIE_ORDER}) = 1
),
versions AS (
  SELECT * FROM arrivals WINDOW w AS (PARTITION BY id ORDER BY ingested_at)
  QUALIFY ROW_NUMBER() OVER w = 1 OR seen IS DISTINCT FROM LAG(seen) OVER w
)""",
    f"SELECT id, {_VALUES}, ingested_at AS valid_from, LEAD(ingested_at) OVER (PARTITION BY id ORDER BY ingested_at) AS valid_to FROM versions",
)


def county_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident count and means per (state, county), all years."""
    return inputs.features(spark, data_dir)


COUNTY_FEATURES_SQL = with_ctes(f"{CLEAN_CTE},\n{features_cte('features')}", "SELECT * FROM features")


def county_features_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident count and means per (state, county) for 2020 starts."""
    return inputs.features(spark, data_dir, inputs.FOCUS_YEAR)


COUNTY_FEATURES_2020_SQL = with_ctes(
    f"{CLEAN_CTE},\n{features_cte('features', IN_2020)}", "SELECT * FROM features"
)


def county_features_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten county feature rows in key order."""
    return (
        inputs.features(spark, data_dir)
        .orderBy("state", "county")
        .limit(10)
        .select("state", "county", "total_accidents")
    )


COUNTY_FEATURES_PREVIEW_SQL = with_ctes(
    f"{CLEAN_CTE},\n{features_cte('features')}",
    "SELECT state, county, total_accidents FROM features ORDER BY state, county LIMIT 10",
)


def county_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean accident location per (state, county)."""
    return centroids_of(inputs.clean(spark, data_dir))


COUNTY_CENTROIDS_SQL = with_ctes(
    CLEAN_CTE,
    "SELECT state, county, AVG(start_lat) AS start_lat, AVG(start_lng) AS start_lng, "
    "COUNT(*) AS rows FROM clean GROUP BY state, county",
)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean row count, first and last start, rows in 2020."""
    return profiles.dataset_profile(inputs.clean(spark, data_dir), inputs.FOCUS_YEAR)


DATASET_PROFILE_SQL = with_ctes(
    CLEAN_CTE,
    f"SELECT COUNT(*) AS clean_rows, MIN(start_time) AS first_start, MAX(start_time) AS last_start, "
    f"COUNT(*) FILTER (WHERE {IN_2020}) AS rows_2020 FROM clean",
)


def years_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar years with clean accidents and their row counts."""
    return profiles.years_present(inputs.clean(spark, data_dir))


YEARS_PRESENT_SQL = with_ctes(
    CLEAN_CTE,
    "SELECT CAST(year(start_time) AS INTEGER) AS year, COUNT(*) AS rows FROM clean GROUP BY 1",
)


def hourly_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per weekday and hour and their share of all."""
    return profiles.hourly_weekday_profile(inputs.clean(spark, data_dir))


HOURLY_WEEKDAY_PROFILE_SQL = with_ctes(
    CLEAN_CTE,
    "SELECT day_of_week, hour, COUNT(*) AS accidents, "
    "COUNT(*) / (SELECT COUNT(*) FROM clean) AS share FROM clean GROUP BY day_of_week, hour",
)


def monthly_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and late arrivals per state and month."""
    return profiles.monthly_state_counts(inputs.clean(spark, data_dir))


MONTHLY_STATE_COUNTS_SQL = with_ctes(
    CLEAN_CTE,
    f"SELECT state, strftime(start_time, '%Y-%m') AS month, COUNT(*) AS accidents, "
    f"COUNT(*) FILTER (WHERE {LAG_HOURS} > 24) AS late FROM clean GROUP BY 1, 2",
)


def monthly_county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and mean severity per county and month."""
    return profiles.monthly_county_counts(inputs.clean(spark, data_dir))


MONTHLY_COUNTY_COUNTS_SQL = with_ctes(
    CLEAN_CTE,
    "SELECT state, county, strftime(start_time, '%Y-%m') AS month, COUNT(*) AS accidents, "
    "AVG(severity) AS avg_severity FROM clean GROUP BY 1, 2, 3",
)


def severity_mix_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per severity level per county, with shares."""
    return profiles.severity_mix_by_county(inputs.clean(spark, data_dir))


SEVERITY_MIX_BY_COUNTY_SQL = with_ctes(
    CLEAN_CTE,
    "SELECT state, county, severity, COUNT(*) AS accidents, "
    "COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY state, county) AS share "
    "FROM clean GROUP BY state, county, severity",
)


def county_share_of_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's share of its state's accidents and its rank."""
    return profiles.county_share_of_state(inputs.features(spark, data_dir))


COUNTY_SHARE_OF_STATE_SQL = with_ctes(
    f"{CLEAN_CTE},\n{features_cte('features')}",
    "SELECT state, county, total_accidents, "
    "CASE WHEN SUM(total_accidents) OVER (PARTITION BY state) <> 0 THEN "
    "total_accidents / SUM(total_accidents) OVER (PARTITION BY state) END AS share, "
    "CAST(RANK() OVER (PARTITION BY state ORDER BY total_accidents DESC) AS INTEGER) AS state_rank "
    "FROM features",
)


def county_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties spelled several ways within a state."""
    return profiles.county_name_variants(inputs.clean(spark, data_dir))


COUNTY_NAME_VARIANTS_SQL = with_ctes(
    CLEAN_CTE,
    f"""SELECT state, name_key, COUNT(DISTINCT county) AS variants, COUNT(*) AS rows,
  list_sort(list_distinct(list(county))) AS spellings
FROM (SELECT state, county, regexp_replace(lower({ustrip('county')}), ' county$', '') AS name_key FROM clean)
GROUP BY state, name_key HAVING COUNT(DISTINCT county) >= 2""",
)


def state_value_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """State texts that are not a full state name after code expansion."""
    return profiles.state_value_issues(inputs.clean(spark, data_dir))


STATE_VALUE_ISSUES_SQL = with_ctes(
    CLEAN_CTE,
    f"SELECT state, COUNT(*) AS rows FROM clean WHERE state NOT IN ({STATE_NAME_LIST}) GROUP BY state",
)


def arrival_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals and the longest delay per start month."""
    return profiles.arrival_lag_by_month(inputs.clean(spark, data_dir))


ARRIVAL_LAG_BY_MONTH_SQL = with_ctes(
    CLEAN_CTE,
    f"SELECT strftime(start_time, '%Y-%m') AS month, COUNT(*) AS rows, "
    f"COUNT(*) FILTER (WHERE {LAG_HOURS} > 24) AS late_rows, MAX({LAG_HOURS}) AS max_lag_hours "
    f"FROM clean GROUP BY 1",
)


def location_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents on a tenth-of-a-degree grid."""
    return profiles.location_grid_counts(inputs.clean(spark, data_dir))


LOCATION_GRID_COUNTS_SQL = with_ctes(
    CLEAN_CTE,
    "SELECT CAST(floor(start_lat * 10) AS BIGINT) AS lat_cell, "
    "CAST(floor(start_lng * 10) AS BIGINT) AS lng_cell, COUNT(*) AS accidents, "
    "AVG(severity) AS avg_severity, AVG(is_night) AS night_share FROM clean GROUP BY 1, 2",
)


def weather_condition_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and mean severity per reported weather condition."""
    kept = clean_accidents(inputs.raw_accidents(spark, data_dir), carry=("weather_condition",))
    return profiles.weather_condition_severity(kept)


WEATHER_CONDITION_SEVERITY_SQL = with_ctes(
    CLEAN_CTE,
    f"SELECT NULLIF({ustrip('raw_weather_condition')}, '') AS condition, COUNT(*) AS accidents, "
    f"AVG(severity) AS avg_severity, AVG(is_night) AS night_share FROM clean GROUP BY 1",
)


def accident_duration_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident duration per state: mean, exact median, negative durations."""
    return profiles.accident_duration_by_state(inputs.clean(spark, data_dir))


ACCIDENT_DURATION_BY_STATE_SQL = with_ctes(
    CLEAN_CTE,
    f"SELECT state, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {DURATION_MINUTES} < 0) AS negative_rows, "
    f"AVG({DURATION_MINUTES}) AS avg_minutes, quantile_cont({DURATION_MINUTES}, 0.5) AS p50_minutes FROM clean GROUP BY state",
)


def measure_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unparseable and parsed values per raw measure."""
    return quality.measure_quality(inputs.raw_accidents(spark, data_dir))


MEASURE_QUALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT {quote(m)} AS measure, COUNT(*) FILTER (WHERE {missing(m)}) AS missing, "
    f"COUNT(*) FILTER (WHERE NOT {missing(m)} AND {num(m)} IS NULL) AS unparseable, "
    f"COUNT({num(m)}) AS parsed, MIN({num(m)}) AS min_value, MAX({num(m)}) AS max_value "
    f"FROM accident_reports"
    for m in QUALITY_MEASURES
)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, clean, rejected, repeated and id-less rows per feed."""
    return quality.source_profile(inputs.raw_accidents(spark, data_dir))


SOURCE_PROFILE_SQL = with_ctes(
    VALIDATED_CTE,
    f"""d AS (SELECT {RAW_COLS}, COUNT(*) AS copies FROM accident_reports GROUP BY ALL),
counts AS (SELECT source, COUNT(*) AS raw_rows,
    COUNT(*) FILTER (WHERE reason IS NULL) AS clean_rows,
    COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows,
    COUNT(*) FILTER (WHERE id IS NULL) AS null_ids
  FROM flagged GROUP BY source)
SELECT c.source, c.raw_rows, c.clean_rows, c.rejected_rows,
  CAST(c.raw_rows - (SELECT COUNT(*) FROM d WHERE d.source IS NOT DISTINCT FROM c.source) AS BIGINT) AS repeat_rows,
  c.null_ids
FROM counts c""",
)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per feed and reason."""
    return quality.reject_summary(inputs.raw_accidents(spark, data_dir))


REJECT_SUMMARY_SQL = with_ctes(
    VALIDATED_CTE,
    "SELECT source, reason, COUNT(*) AS rows FROM flagged WHERE reason IS NOT NULL GROUP BY 1, 2",
)


def daily_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows received, kept, rejected and late per arrival day."""
    return quality.daily_ingest_counts(inputs.raw_accidents(spark, data_dir))


DAILY_INGEST_COUNTS_SQL = with_ctes(
    VALIDATED_CTE,
    "SELECT CAST(ingested_at AS DATE) AS ingest_date, COUNT(*) AS received, "
    "COUNT(*) FILTER (WHERE reason IS NULL) AS clean, "
    "COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected, "
    "COUNT(*) FILTER (WHERE reason IS NULL AND "
    "(epoch_us(ingested_at) - epoch_us(t_start)) / 3600000000.0 > 24) AS late "
    "FROM flagged GROUP BY 1",
)


def approx_distinct_ids_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct accident ids per state."""
    return approx.approx_distinct_ids_by_state(inputs.clean(spark, data_dir))


def approx_distance_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distance quantiles per state."""
    return approx.approx_distance_quantiles_by_state(inputs.clean(spark, data_dir))


def approx_top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 counties with the most clean accidents."""
    return approx.top_counties_by_count(inputs.clean(spark, data_dir))




def county_severity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, mean severity and severe share per county and year."""
    return profiles.county_severity_by_year(inputs.clean(spark, data_dir))


COUNTY_SEVERITY_BY_YEAR_SQL = with_ctes(
    CLEAN_CTE,
    "SELECT CAST(year(start_time) AS INTEGER) AS year, state, county, COUNT(*) AS accidents, "
    "AVG(severity) AS avg_severity, AVG(CASE WHEN severity >= 3 THEN 1.0 ELSE 0.0 END) AS severe_share "
    "FROM clean GROUP BY 1, 2, 3",
)


def arrival_lag_quantiles_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles of arrival lag per feed and start month."""
    kept = clean_accidents(inputs.raw_accidents(spark, data_dir), carry=("source",))
    return profiles.arrival_lag_quantiles_by_source(kept)


def recent_month_estimates(spark: SparkSession, data_dir: str, until: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Estimated final accidents per state of the six months before ``until``."""
    return completeness.recent_month_estimates(inputs.clean(spark, data_dir), until)


RECENT_MONTH_ESTIMATES_SQL = with_ctes(
    f"""{CLEAN_CTE},
monthly AS (
  SELECT state, ingested_at, date_trunc('month', start_time) AS month, ingested_at < DATE '2023-01-01' AS known FROM clean
),
shares AS (
  SELECT age, COUNT(*) FILTER (WHERE ingested_at < month + to_months(CAST(age AS INTEGER))) / NULLIF(COUNT(month), 0) AS share
  FROM range(1, 7) ages(age) LEFT JOIN monthly ON known AND month >= DATE '2020-01-01' AND month < DATE '2022-01-01'
  GROUP BY age
)""",
    "SELECT state, strftime(month, '%Y-%m') AS month, COUNT(*) FILTER (WHERE known) AS arrived, ANY_VALUE(share) AS share, "
    "COUNT(*) FILTER (WHERE known) / NULLIF(ANY_VALUE(share), 0) AS estimated, COUNT(*) AS final "
    "FROM monthly JOIN shares ON month = DATE '2023-01-01' - to_months(CAST(age AS INTEGER)) GROUP BY state, month",
)
