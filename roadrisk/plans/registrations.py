"""Vehicle registration queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators import registrations as regops
from roadrisk.plans import inputs
from roadrisk.plans.sql_parts import CLEAN_CTE, REGISTRATION_CTE, ustrip, with_ctes


def registration_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration rows with a positive count and both counties."""
    return regops.clean_registrations(inputs.registrations(spark, data_dir))


REGISTRATION_INGEST_SQL = with_ctes(REGISTRATION_CTE, "SELECT * FROM reg")


def registration_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped registration rows per reason."""
    return regops.registration_rejects(inputs.registrations(spark, data_dir))


REGISTRATION_REJECTS_SQL = (
    "SELECT reason, COUNT(*) AS rows FROM (SELECT CASE WHEN vehicle_count IS NULL OR vehicle_count <= 0 "
    "THEN 'bad_count' WHEN transaction_county IS NULL OR residential_county IS NULL THEN 'missing_county' "
    "END AS reason FROM vehicle_registrations) WHERE reason IS NOT NULL GROUP BY reason"
)


def registrations_by_county_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles and rows per county and month."""
    return regops.registrations_by_county_month(registration_ingest(spark, data_dir))


REGISTRATIONS_BY_COUNTY_MONTH_SQL = with_ctes(
    REGISTRATION_CTE,
    f"SELECT {ustrip('transaction_county')} AS county, report_month, "
    f"CAST(SUM(vehicle_count) AS BIGINT) AS vehicles, COUNT(*) AS rows FROM reg GROUP BY 1, 2",
)


def registration_fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of vehicles per fuel type within each county."""
    return regops.fuel_mix(registration_ingest(spark, data_dir))


REGISTRATION_FUEL_MIX_SQL = with_ctes(
    REGISTRATION_CTE,
    f"SELECT county, fuel_type, vehicles, vehicles / SUM(vehicles) OVER (PARTITION BY county) AS share "
    f"FROM (SELECT {ustrip('transaction_county')} AS county, fuel_type, "
    f"CAST(SUM(vehicle_count) AS BIGINT) AS vehicles FROM reg GROUP BY 1, 2)",
)


def county_registration_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per 1,000 registered vehicles per Texas county."""
    return regops.county_registration_rates(
        inputs.clean(spark, data_dir), registration_ingest(spark, data_dir)
    )


COUNTY_REGISTRATION_RATES_SQL = with_ctes(
    f"""{CLEAN_CTE},
{REGISTRATION_CTE},
acc AS (
  SELECT regexp_replace(upper({ustrip('county')}), ' COUNTY$', '') AS county, COUNT(*) AS accidents
  FROM clean WHERE upper({ustrip('state')}) IN ('TEXAS', 'TX') GROUP BY 1
),
veh AS (
  SELECT regexp_replace(upper({ustrip('transaction_county')}), ' COUNTY$', '') AS county,
    CAST(SUM(vehicle_count) AS BIGINT) AS vehicles
  FROM reg GROUP BY 1
)""",
    "SELECT acc.county, accidents, vehicles, CAST(accidents AS DOUBLE) / vehicles * 1000 AS accidents_per_1000_vehicles "
    "FROM acc JOIN veh USING (county)",
)
