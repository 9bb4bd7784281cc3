"""Every query with an SQL statement of its result matches DuckDB on the
test tables, at two scale factors and on the table copy with odd rows."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from roadrisk.plans import accidents, maps, rates, registrations, risk

CASES = {
    "accident_ingest": (accidents.accident_ingest, accidents.ACCIDENT_INGEST_SQL),
    "accident_rejects": (accidents.accident_rejects, accidents.ACCIDENT_REJECTS_SQL),
    "accident_exact_dedup": (accidents.accident_exact_dedup, accidents.ACCIDENT_EXACT_DEDUP_SQL),
    "accident_duplicates": (accidents.accident_duplicates, accidents.ACCIDENT_DUPLICATES_SQL),
    "accident_upsert": (accidents.accident_upsert, accidents.ACCIDENT_UPSERT_SQL),
    "accident_history": (accidents.accident_history, accidents.ACCIDENT_HISTORY_SQL),
    "recent_month_estimates": (accidents.recent_month_estimates, accidents.RECENT_MONTH_ESTIMATES_SQL),
    "county_rates_current": (rates.county_rates_current, rates.COUNTY_RATES_CURRENT_SQL),
    "county_features": (accidents.county_features, accidents.COUNTY_FEATURES_SQL),
    "county_features_2020": (accidents.county_features_2020, accidents.COUNTY_FEATURES_2020_SQL),
    "county_features_preview": (accidents.county_features_preview, accidents.COUNTY_FEATURES_PREVIEW_SQL),
    "county_centroids": (accidents.county_centroids, accidents.COUNTY_CENTROIDS_SQL),
    "county_severity_by_year": (accidents.county_severity_by_year, accidents.COUNTY_SEVERITY_BY_YEAR_SQL),
    "dataset_profile": (accidents.dataset_profile, accidents.DATASET_PROFILE_SQL),
    "years_present": (accidents.years_present, accidents.YEARS_PRESENT_SQL),
    "hourly_weekday_profile": (accidents.hourly_weekday_profile, accidents.HOURLY_WEEKDAY_PROFILE_SQL),
    "monthly_state_counts": (accidents.monthly_state_counts, accidents.MONTHLY_STATE_COUNTS_SQL),
    "monthly_county_counts": (accidents.monthly_county_counts, accidents.MONTHLY_COUNTY_COUNTS_SQL),
    "severity_mix_by_county": (accidents.severity_mix_by_county, accidents.SEVERITY_MIX_BY_COUNTY_SQL),
    "county_share_of_state": (accidents.county_share_of_state, accidents.COUNTY_SHARE_OF_STATE_SQL),
    "county_name_variants": (accidents.county_name_variants, accidents.COUNTY_NAME_VARIANTS_SQL),
    "state_value_issues": (accidents.state_value_issues, accidents.STATE_VALUE_ISSUES_SQL),
    "arrival_lag_by_month": (accidents.arrival_lag_by_month, accidents.ARRIVAL_LAG_BY_MONTH_SQL),
    "location_grid_counts": (accidents.location_grid_counts, accidents.LOCATION_GRID_COUNTS_SQL),
    "weather_condition_severity": (accidents.weather_condition_severity, accidents.WEATHER_CONDITION_SEVERITY_SQL),
    "accident_duration_by_state": (accidents.accident_duration_by_state, accidents.ACCIDENT_DURATION_BY_STATE_SQL),
    "measure_quality": (accidents.measure_quality, accidents.MEASURE_QUALITY_SQL),
    "source_profile": (accidents.source_profile, accidents.SOURCE_PROFILE_SQL),
    "reject_summary": (accidents.reject_summary, accidents.REJECT_SUMMARY_SQL),
    "daily_ingest_counts": (accidents.daily_ingest_counts, accidents.DAILY_INGEST_COUNTS_SQL),
    "population_ingest": (rates.population_ingest, rates.POPULATION_INGEST_SQL),
    "population_rows": (rates.population_rows, rates.POPULATION_ROWS_SQL),
    "population_header_map": (rates.population_header_map, rates.POPULATION_HEADER_MAP_SQL),
    "population_cell_issues": (rates.population_cell_issues, rates.POPULATION_CELL_ISSUES_SQL),
    "population_key_collisions": (rates.population_key_collisions, rates.POPULATION_KEY_COLLISIONS_SQL),
    "population_summary": (rates.population_summary, rates.POPULATION_SUMMARY_SQL),
    "county_rates": (rates.county_rates, rates.COUNTY_RATES_SQL),
    "county_rates_2020": (rates.county_rates_2020, rates.COUNTY_RATES_2020_SQL),
    "county_rate_report": (rates.county_rate_report, rates.COUNTY_RATE_REPORT_SQL),
    "county_rates_by_year": (rates.county_rates_by_year, rates.COUNTY_RATES_BY_YEAR_SQL),
    "county_rate_change_2019_2020": (rates.county_rate_change_2019_2020, rates.COUNTY_RATE_CHANGE_2019_2020_SQL),
    "county_rates_merged_names": (rates.county_rates_merged_names, rates.COUNTY_RATES_MERGED_NAMES_SQL),
    "unmatched_counties": (rates.unmatched_counties, rates.UNMATCHED_COUNTIES_SQL),
    "join_coverage": (rates.join_coverage, rates.JOIN_COVERAGE_SQL),
    "top_counties_by_rate": (rates.top_counties_by_rate, rates.TOP_COUNTIES_BY_RATE_SQL),
    "top_counties_by_rate_2020": (rates.top_counties_by_rate_2020, rates.TOP_COUNTIES_BY_RATE_2020_SQL),
    "safest_counties_by_rate": (rates.safest_counties_by_rate, rates.SAFEST_COUNTIES_BY_RATE_SQL),
    "safest_counties_by_rate_2020": (rates.safest_counties_by_rate_2020, rates.SAFEST_COUNTIES_BY_RATE_2020_SQL),
    "state_rates": (rates.state_rates, rates.STATE_RATES_SQL),
    "state_rates_2020": (rates.state_rates_2020, rates.STATE_RATES_2020_SQL),
    "state_rates_by_year": (rates.state_rates_by_year, rates.STATE_RATES_BY_YEAR_SQL),
    "rate_summary": (rates.rate_summary, rates.RATE_SUMMARY_SQL),
    "rate_summary_2020": (rates.rate_summary_2020, rates.RATE_SUMMARY_2020_SQL),
    "map_caption": (rates.map_caption, rates.MAP_CAPTION_SQL),
    "rate_scaled_score": (rates.rate_scaled_score, rates.RATE_SCALED_SCORE_SQL),
    "score_cap": (rates.score_cap, rates.SCORE_CAP_SQL),
    "boundary_ingest": (maps.boundary_ingest, maps.BOUNDARY_INGEST_SQL),
    "state_fips_names": (maps.state_fips_names, maps.STATE_FIPS_NAMES_SQL),
    "rate_choropleth_layer": (maps.rate_choropleth_layer, maps.RATE_CHOROPLETH_LAYER_SQL),
    "county_rate_quintiles": (maps.county_rate_quintiles, maps.COUNTY_RATE_QUINTILES_SQL),
    "rate_bubble_layer": (maps.rate_bubble_layer, maps.RATE_BUBBLE_LAYER_SQL),
    "unmapped_counties": (maps.unmapped_counties, maps.UNMAPPED_COUNTIES_SQL),
    "map_coverage": (maps.map_coverage, maps.MAP_COVERAGE_SQL),
    "feature_vectors": (risk.feature_vectors, risk.FEATURE_VECTORS_SQL),
    "registration_ingest": (registrations.registration_ingest, registrations.REGISTRATION_INGEST_SQL),
    "registration_rejects": (registrations.registration_rejects, registrations.REGISTRATION_REJECTS_SQL),
    "registrations_by_county_month": (registrations.registrations_by_county_month, registrations.REGISTRATIONS_BY_COUNTY_MONTH_SQL),
    "registration_fuel_mix": (registrations.registration_fuel_mix, registrations.REGISTRATION_FUEL_MIX_SQL),
    "county_registration_rates": (registrations.county_registration_rates, registrations.COUNTY_REGISTRATION_RATES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    plan, sql = CASES[name]
    assert_same(plan(spark, data_dir), duck(data_dir), sql)
