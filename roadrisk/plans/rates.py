"""Queries over population and county accident rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators import population as popops
from roadrisk.operators.population import ADULT_BANDS
from roadrisk.operators import rates as rateops
from roadrisk.operators.features import county_features
from roadrisk.operators.factors import rate_factors
from roadrisk.operators.intervals import rate_intervals
from roadrisk.operators.places import rates_by_place
from roadrisk.operators.ranking import minmax_score, percentile_cap, safest_by_rate, top_by_rate
from roadrisk.plans import inputs
from roadrisk.sources.tables import read_population_cells
from roadrisk.plans.sql_parts import BY_YEAR_CTE, CLEAN_CTE, FEATURE_AGGS, LATEST_CTE, POPULATION_CTE, RATES_CTE, SCALED_CTE, STATE_CODES_CTE, band_col, num, quote, ranked_twenty, rate_stats, rates_cte, state_rollup, strip_county, ustrip, with_ctes


def population_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult population per (state, county) from the workbook cell grid."""
    return inputs.population(spark, data_dir)


POPULATION_INGEST_SQL = with_ctes(f"{STATE_CODES_CTE},\n{POPULATION_CTE}", "SELECT * FROM population")


def population_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column of State, County and each age band per workbook."""
    return popops.header_map(read_population_cells(spark, data_dir))


POPULATION_HEADER_MAP_SQL = with_ctes(
    f"{STATE_CODES_CTE},\n{POPULATION_CTE}",
    "SELECT file, label, CAST(pos - 1 AS INTEGER) AS column_index FROM ("
    + " UNION ALL ".join(
        [f"SELECT file, 'State' AS label, p_state AS pos FROM headers",
         f"SELECT file, 'County', p_county FROM headers"]
        + [f"SELECT file, {quote(b)}, {band_col(b)} FROM headers" for b in ADULT_BANDS]
    )
    + ") WHERE pos > 0",
)


def population_cell_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band cells that are not numbers and count as zero."""
    return popops.population_cell_issues(read_population_cells(spark, data_dir))


POPULATION_CELL_ISSUES_SQL = with_ctes(
    f"{STATE_CODES_CTE},\n{POPULATION_CTE}",
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT c.file, c.row_idx, {quote(b)} AS band, "
        f"CASE WHEN h.{band_col(b)} > 0 THEN c.cells[h.{band_col(b)}] END AS cell "
        f"FROM population_cells c JOIN headers h USING (file) WHERE c.row_idx >= 3"
        for b in ADULT_BANDS
    )
    + f") WHERE cell IS NOT NULL AND {num('cell')} IS NULL",
)


def population_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult population of every workbook data row, before grouping."""
    return popops.population_rows(read_population_cells(spark, data_dir))


POPULATION_ROWS_SQL = with_ctes(f"{STATE_CODES_CTE},\n{POPULATION_CTE}", "SELECT * FROM pop_rows")


def population_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match keys held by several population rows."""
    return rateops.population_key_collisions(inputs.population(spark, data_dir))


POPULATION_KEY_COLLISIONS_SQL = with_ctes(
    f"{STATE_CODES_CTE},\n{POPULATION_CTE}",
    "SELECT mstate AS state, mcounty AS county, COUNT(*) AS rows, "
    "SUM(adult_population) AS adult_population FROM pop_keys GROUP BY 1, 2 HAVING COUNT(*) >= 2",
)


def population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min, quartiles and max of adult population."""
    return popops.describe_population(inputs.population(spark, data_dir))


POPULATION_SUMMARY_SQL = with_ctes(
    f"{STATE_CODES_CTE},\n{POPULATION_CTE}",
    "SELECT COUNT(adult_population) AS n, AVG(adult_population) AS mean, "
    "STDDEV_SAMP(adult_population) AS stddev, MIN(adult_population) AS min, "
    "quantile_cont(adult_population, 0.25) AS p25, quantile_cont(adult_population, 0.5) AS p50, "
    "quantile_cont(adult_population, 0.75) AS p75, MAX(adult_population) AS max FROM population",
)


def county_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per 1,000 adults per county, all years."""
    return inputs.rates(spark, data_dir)


COUNTY_RATES_SQL = with_ctes(RATES_CTE, "SELECT * FROM rates")


def county_rates_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per 1,000 adults per county, 2020 starts."""
    return inputs.rates(spark, data_dir, inputs.FOCUS_YEAR)


COUNTY_RATES_2020_SQL = with_ctes(RATES_CTE, "SELECT * FROM rates_2020")


def county_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """County rates for all years and for 2020 in one table with a period."""
    all_years = inputs.rate_table(spark, data_dir)
    if all_years.limit(1).count() == 0:
        raise ValueError("no county matched a population row; check state and county names")
    focus = inputs.rates(spark, data_dir, inputs.FOCUS_YEAR)
    return all_years.select(F.lit("all").alias("period"), "*").unionByName(
        focus.select(F.lit(str(inputs.FOCUS_YEAR)).alias("period"), "*")
    )


COUNTY_RATE_REPORT_SQL = with_ctes(
    RATES_CTE,
    "SELECT 'all' AS period, * FROM rates UNION ALL SELECT '2020' AS period, * FROM rates_2020",
)


def county_rates_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """County rates per calendar year of start, one table."""
    clean = inputs.clean(spark, data_dir).withColumn("year", F.year("start_time").cast("int"))
    feats = county_features(clean, ("year", "state", "county"))
    return rateops.county_rates(feats, inputs.population(spark, data_dir))


COUNTY_RATES_BY_YEAR_SQL = with_ctes(BY_YEAR_CTE, "SELECT * FROM rates_y")


def county_rate_change_2019_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in county rate from 2019 to 2020."""
    return rateops.rate_change(county_rates_by_year(spark, data_dir), 2019, 2020)


COUNTY_RATE_CHANGE_2019_2020_SQL = with_ctes(
    BY_YEAR_CTE,
    """SELECT state, county, r19 AS rate_2019, r20 AS rate_2020, r20 - r19 AS change,
  (r20 - r19) / r19 * 100 AS pct_change
FROM (SELECT state, county,
    COUNT(*) FILTER (WHERE year = 2019) AS n19, COUNT(*) FILTER (WHERE year = 2020) AS n20,
    MAX(accidents_per_1000) FILTER (WHERE year = 2019) AS r19,
    MAX(accidents_per_1000) FILTER (WHERE year = 2020) AS r20
  FROM rates_y WHERE year IN (2019, 2020) GROUP BY state, county)
WHERE n19 = 1 AND n20 = 1""",
)


def county_rates_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """County rates counting each accident id once, latest version."""
    return inputs.current_rates(spark, data_dir)


COUNTY_RATES_CURRENT_SQL = with_ctes(
    f"""{CLEAN_CTE},
{LATEST_CTE},
{POPULATION_CTE},
features_latest AS (SELECT state, county, {FEATURE_AGGS} FROM latest GROUP BY state, county),
{rates_cte('rates_latest', 'features_latest')}""",
    "SELECT * FROM rates_latest",
)


def unmatched_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties with accidents but no population row."""
    return rateops.unmatched_counties(inputs.features(spark, data_dir), inputs.population(spark, data_dir))


UNMATCHED_COUNTIES_SQL = with_ctes(
    RATES_CTE,
    f"SELECT f.state, f.county, f.total_accidents FROM features f WHERE NOT EXISTS ("
    f"SELECT 1 FROM pop_keys p WHERE p.mstate = {ustrip('f.state')} "
    f"AND p.mcounty = {strip_county('f.county')})",
)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched, unmatched and multiply matched county feature rows."""
    return rateops.join_coverage(inputs.features(spark, data_dir), inputs.population(spark, data_dir))


JOIN_COVERAGE_SQL = with_ctes(
    RATES_CTE,
    f"""m AS (SELECT f.state, f.county, (SELECT COUNT(*) FROM pop_keys p
      WHERE p.mstate = {ustrip('f.state')} AND p.mcounty = {strip_county('f.county')}) AS n
    FROM features f)
SELECT COUNT(*) AS feature_rows, CAST(COALESCE(SUM(greatest(n, 1)), 0) AS BIGINT) AS joined_rows,
  CAST(COALESCE(SUM(n), 0) AS BIGINT) AS matched_rows,
  COUNT(*) FILTER (WHERE n = 0) AS unmatched_rows, COUNT(*) FILTER (WHERE n >= 2) AS multi_matched
FROM m""",
)


def top_counties_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest county rates, all years."""
    return top_by_rate(inputs.rates(spark, data_dir))


TOP_COUNTIES_BY_RATE_SQL = with_ctes(RATES_CTE, ranked_twenty("rates", "DESC"))


def top_counties_by_rate_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest county rates in 2020."""
    return top_by_rate(inputs.rates(spark, data_dir, inputs.FOCUS_YEAR))


TOP_COUNTIES_BY_RATE_2020_SQL = with_ctes(RATES_CTE, ranked_twenty("rates_2020", "DESC"))


def safest_counties_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 lowest county rates, all years."""
    return safest_by_rate(inputs.rates(spark, data_dir))


SAFEST_COUNTIES_BY_RATE_SQL = with_ctes(RATES_CTE, ranked_twenty("rates", "ASC"))


def safest_counties_by_rate_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 lowest county rates in 2020."""
    return safest_by_rate(inputs.rates(spark, data_dir, inputs.FOCUS_YEAR))


SAFEST_COUNTIES_BY_RATE_2020_SQL = with_ctes(RATES_CTE, ranked_twenty("rates_2020", "ASC"))


def state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """County rates rolled up to states, all years."""
    return rateops.state_rates(inputs.rates(spark, data_dir))


STATE_RATES_SQL = with_ctes(RATES_CTE, state_rollup("rates"))


def state_rates_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """County rates rolled up to states, 2020."""
    return rateops.state_rates(inputs.rates(spark, data_dir, inputs.FOCUS_YEAR))


STATE_RATES_2020_SQL = with_ctes(RATES_CTE, state_rollup("rates_2020"))


def state_rates_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """County rates per start year rolled up to states: accidents per 1,000
    adults in each state and year, over the counties matched to a population
    row, to follow a state's rate from year to year."""
    return rateops.state_rates(county_rates_by_year(spark, data_dir), ("year", "state"))


STATE_RATES_BY_YEAR_SQL = with_ctes(BY_YEAR_CTE, state_rollup("rates_y", "year, state"))


def rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and unweighted mean of county rates, all years."""
    return rateops.rate_summary(inputs.rates(spark, data_dir))


RATE_SUMMARY_SQL = with_ctes(RATES_CTE, rate_stats("rates"))


def rate_summary_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and unweighted mean of county rates, 2020."""
    return rateops.rate_summary(inputs.rates(spark, data_dir, inputs.FOCUS_YEAR))


RATE_SUMMARY_2020_SQL = with_ctes(RATES_CTE, rate_stats("rates_2020"))


def map_caption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties with data and their mean rate, per map period."""
    def caption(period: str, rates: DataFrame) -> DataFrame:
        return rates.agg(
            F.count(F.lit(1)).alias("counties"),
            F.avg("accidents_per_1000").alias("mean_rate"),
        ).select(F.lit(period).alias("period"), "counties", "mean_rate")

    return caption("all", inputs.rates(spark, data_dir)).unionByName(
        caption(str(inputs.FOCUS_YEAR), inputs.rates(spark, data_dir, inputs.FOCUS_YEAR))
    )


MAP_CAPTION_SQL = with_ctes(
    RATES_CTE,
    "SELECT 'all' AS period, COUNT(*) AS counties, AVG(accidents_per_1000) AS mean_rate FROM rates "
    "UNION ALL SELECT '2020', COUNT(*), AVG(accidents_per_1000) FROM rates_2020",
)


def rate_scaled_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed county rates rescaled to 0-100.

    The range and the rows both read the checkpointed county table."""
    rates = inputs.rate_table(spark, data_dir).select("state", "county", "accidents_per_1000")
    return minmax_score(rates, "accidents_per_1000", "score")


RATE_SCALED_SCORE_SQL = with_ctes(SCALED_CTE, "SELECT * FROM scaled")


def score_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """99th percentile of the rescaled rate scores."""
    return percentile_cap(rate_scaled_score(spark, data_dir), "score")


SCORE_CAP_SQL = with_ctes(SCALED_CTE, "SELECT COUNT(score) AS n, quantile_cont(score, 0.99) AS cap FROM scaled")


def county_rates_merged_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rate per real county, however records and workbooks spell its name."""
    return rates_by_place(inputs.clean(spark, data_dir), inputs.population(spark, data_dir))


def _place_sql(state: str, county: str) -> str:
    stripped = ustrip(f"regexp_replace(upper({ustrip(county)}), '( COUNTY| PARISH| BOROUGH)$', '')")
    return f"upper(coalesce((SELECT name FROM state_codes WHERE code = upper({ustrip(state)})), {ustrip(state)})) AS state, {stripped} AS county"


COUNTY_RATES_MERGED_NAMES_SQL = with_ctes(
    f"""{CLEAN_CTE},
{POPULATION_CTE},
placed AS (SELECT * REPLACE ({_place_sql('state', 'county')}) FROM clean),
places AS (SELECT state, county, {FEATURE_AGGS} FROM placed GROUP BY state, county),
adults AS (SELECT state, county, MAX(adult_population) AS adult_population
  FROM (SELECT {_place_sql('state', 'county')}, adult_population FROM population) GROUP BY state, county)""",
    "SELECT places.*, adult_population, total_accidents / adult_population * 1000 AS accidents_per_1000 FROM places JOIN adults USING (state, county)",
)


def county_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """County rates with the limits between which chance alone would move them."""
    rates = inputs.rate_table(spark, data_dir)
    return rate_intervals(rates.select("state", "county", "total_accidents", "adult_population", "accidents_per_1000"))


def county_rate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """County conditions that go with higher or lower rates, and how surely."""
    return rate_factors(county_rates_merged_names(spark, data_dir))
