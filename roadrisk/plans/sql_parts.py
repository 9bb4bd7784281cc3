"""Building blocks for DuckDB statements of what the queries return.

Each query's statement sits beside the query's code and is built from the
steps here, over views named after the input tables
(``accident_reports``, ``population_cells``, ``county_shapes``,
``vehicle_registrations``). They restate the rules of the Spark plans in plain
SQL so tests can compare the two engines row for row. Shared steps (cleaning,
population, rates) are common table expressions composed below.
"""

from __future__ import annotations

from roadrisk.functions.states import FIPS_TO_STATE, POSTAL_TO_STATE, STATE_NAMES

from roadrisk.functions.text import MISSING_TEXTS

from roadrisk.operators.population import ADULT_BANDS

def quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"

_MISSING = ", ".join(quote(t) for t in MISSING_TEXTS)

# Unicode White_Space, spelled out for RE2.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_NUM_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_ISO_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,9}))?$"

_US_RE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"

_POSTAL_VALUES = ", ".join(f"({quote(k)}, {quote(v)})" for k, v in POSTAL_TO_STATE.items())

_FIPS_VALUES = ", ".join(f"({quote(k)}, {quote(v)})" for k, v in FIPS_TO_STATE.items())

STATE_NAME_LIST = ", ".join(quote(n) for n in STATE_NAMES)

def missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_MISSING}))"

def num(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '{_NUM_RE}') "
        f"AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END)"
    )

def ts(x: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({x}, '{_ISO_RE}', {i})"

    iso_text = (
        f"{g(1)} || '-' || {g(2)} || '-' || {g(3)} || ' ' || {g(4)} || ':' || {g(5)} || ':' || {g(6)}"
        f" || '.' || rpad(substr({g(8)}, 1, 6), 6, '0')"
    )
    return (
        f"(CASE WHEN regexp_matches({x}, '{_ISO_RE}') AND TRY_CAST({g(6)} AS INTEGER) < 60 "
        f"THEN try_strptime({iso_text}, '%Y-%m-%d %H:%M:%S.%f') "
        f"WHEN regexp_matches({x}, '{_US_RE}') THEN try_strptime({x}, '%m/%d/%Y %H:%M') END)"
    )

def ustrip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"

def strip_county(x: str) -> str:
    return f"replace({ustrip(x)}, ' County', '')"

STATE_CODES_CTE = f"state_codes(code, name) AS (VALUES {_POSTAL_VALUES})"

FIPS_CTE = f"fips_names(statefp, state_name) AS (VALUES {_FIPS_VALUES})"

_MEASURES = ("severity", "distance_mi", "temperature_f", "visibility_mi", "precipitation_in")

VALIDATED_CTE = f"""validated AS (
  SELECT r.*,
    {ts('r.start_time')} AS t_start,
    {ts('r.end_time')} AS t_end,
    {', '.join(f"{num('r.' + m)} AS n_{m}" for m in _MEASURES)}
  FROM accident_reports r
),
flagged AS (
  SELECT *,
    CASE
      WHEN {missing('state')} OR {missing('county')}
        OR start_lat IS NULL OR isnan(start_lat) OR start_lng IS NULL OR isnan(start_lng)
        THEN 'missing_location'
      WHEN t_start IS NULL OR t_end IS NULL THEN 'bad_time'
      WHEN {' OR '.join(f'n_{m} IS NULL' for m in _MEASURES)} THEN 'bad_measure'
    END AS reason
  FROM validated
)"""

CLEAN_CTE = f"""{STATE_CODES_CTE},
{VALIDATED_CTE},
clean AS (
  SELECT f.id, COALESCE(sc.name, f.state) AS state, f.county, f.start_lat, f.start_lng,
    f.t_start AS start_time, f.t_end AS end_time,
    {', '.join(f'f.n_{m} AS {m}' for m in _MEASURES)},
    CAST(hour(f.t_start) AS INTEGER) AS hour,
    CAST(CASE WHEN hour(f.t_start) < 6 OR hour(f.t_start) >= 20 THEN 1 ELSE 0 END AS INTEGER) AS is_night,
    CAST(isodow(f.t_start) - 1 AS INTEGER) AS day_of_week,
    CAST(CASE WHEN isodow(f.t_start) - 1 >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
    f.ingested_at,
    f.weather_condition AS raw_weather_condition
  FROM flagged f LEFT JOIN state_codes sc ON f.state = sc.code
  WHERE f.reason IS NULL
)"""

CLEAN_COLS = (
    "id, state, county, start_lat, start_lng, start_time, end_time, severity, distance_mi, "
    "temperature_f, visibility_mi, precipitation_in, hour, is_night, day_of_week, is_weekend, ingested_at"
)

FEATURE_AGGS = """COUNT(id) AS total_accidents,
    AVG(severity) AS avg_severity, AVG(distance_mi) AS avg_distance_mi,
    AVG(temperature_f) AS avg_temperature_f, AVG(visibility_mi) AS avg_visibility_mi,
    AVG(precipitation_in) AS avg_precipitation_in,
    AVG(is_night) AS night_share, AVG(is_weekend) AS weekend_share"""

FEATURE_COLS = (
    "total_accidents, avg_severity, avg_distance_mi, avg_temperature_f, avg_visibility_mi, "
    "avg_precipitation_in, night_share, weekend_share"
)

def _pos(label: str, row: int) -> str:
    return f"COALESCE(MAX(CASE WHEN row_idx = {row} THEN list_position(cells, {quote(label)}) END), 0)"

def band_col(b: str) -> str:
    return "b_" + "".join(ch if ch.isalnum() else "_" for ch in b)

_BAND_POS = ",\n    ".join(f"{_pos(b, 0)} AS {band_col(b)}" for b in ADULT_BANDS)

_BAND_SUM = " + ".join(
    f"COALESCE({num(f'(CASE WHEN h.{band_col(b)} > 0 THEN c.cells[h.{band_col(b)}] END)')}, 0)"
    for b in ADULT_BANDS
)

POPULATION_CTE = f"""headers AS (
  SELECT file, {_pos('State', 1)} AS p_state, {_pos('County', 1)} AS p_county,
    {_BAND_POS}
  FROM population_cells GROUP BY file
),
pop_rows AS (
  SELECT c.file, c.row_idx,
    CASE WHEN h.p_state > 0 THEN c.cells[h.p_state] END AS state,
    CASE WHEN h.p_county > 0 THEN c.cells[h.p_county] END AS county,
    CAST({_BAND_SUM} AS DOUBLE) AS adult_population
  FROM population_cells c JOIN headers h USING (file)
  WHERE c.row_idx >= 3
),
pop_grouped AS (
  SELECT state, county, SUM(adult_population) AS adult_population
  FROM pop_rows WHERE state IS NOT NULL AND county IS NOT NULL
  GROUP BY state, county HAVING SUM(adult_population) > 0
),
pop_trimmed AS (
  SELECT {ustrip('state')} AS state, {ustrip('county')} AS county, adult_population
  FROM pop_grouped
),
population AS (
  SELECT COALESCE(pc.name, t.state) AS state, t.county, t.adult_population
  FROM pop_trimmed t LEFT JOIN state_codes pc ON t.state = pc.code
  WHERE t.state NOT IN ('', 'nan') AND t.county NOT IN ('', 'nan')
),
pop_keys AS (
  SELECT {ustrip('state')} AS mstate, {strip_county('county')} AS mcounty, adult_population
  FROM population
)"""

def features_cte(name: str, where: str = "TRUE", keys: str = "state, county") -> str:
    return f"""{name} AS (
  SELECT {keys}, {FEATURE_AGGS}
  FROM clean WHERE {where} GROUP BY {keys}
)"""

def rates_cte(name: str, features: str, extra: str = "") -> str:
    return f"""{name} AS (
  SELECT {extra}f.state, f.county, {', '.join('f.' + c.strip() for c in FEATURE_COLS.split(','))},
    p.adult_population,
    CAST(f.total_accidents AS DOUBLE) / p.adult_population * 1000 AS accidents_per_1000
  FROM {features} f JOIN pop_keys p
    ON {ustrip('f.state')} = p.mstate AND {strip_county('f.county')} = p.mcounty
)"""

IN_2020 = "start_time >= TIMESTAMP '2020-01-01' AND start_time < TIMESTAMP '2021-01-01'"

RATES_CTE = f"""{CLEAN_CTE},
{POPULATION_CTE},
{features_cte('features')},
{features_cte('features_2020', IN_2020)},
{rates_cte('rates', 'features')},
{rates_cte('rates_2020', 'features_2020')}"""

def with_ctes(ctes: str, body: str) -> str:
    """WITH ctes body; a body that starts with more named steps continues the
    WITH list."""
    sep = "\n" if body.lstrip().upper().startswith("SELECT") else ",\n"
    return f"WITH {ctes}{sep}{body}"

RAW_COLS = (
    "id, source, severity, start_time, end_time, start_lat, start_lng, end_lat, end_lng, "
    "distance_mi, description, street, city, county, state, zipcode, timezone, weather_timestamp, "
    "temperature_f, humidity_pct, visibility_mi, wind_speed_mph, precipitation_in, "
    "weather_condition, sunrise_sunset, ingested_at"
)

LAG_HOURS = "(epoch_us(ingested_at) - epoch_us(start_time)) / 3600000000.0"

DURATION_MINUTES = "(epoch_us(end_time) - epoch_us(start_time)) / 60000000.0"

QUALITY_MEASURES = ("severity", "distance_mi", "temperature_f", "humidity_pct", "visibility_mi",
            "wind_speed_mph", "precipitation_in")

BY_YEAR_CTE = f"""{CLEAN_CTE},
{POPULATION_CTE},
features_y AS (
  SELECT CAST(year(start_time) AS INTEGER) AS year, state, county, {FEATURE_AGGS}
  FROM clean GROUP BY 1, 2, 3
),
{rates_cte('rates_y', 'features_y', 'f.year, ')}"""

def ranked_twenty(source: str, direction: str) -> str:
    return (
        f"SELECT CAST(ROW_NUMBER() OVER (ORDER BY accidents_per_1000 {direction}, state, county, "
        f"adult_population) AS INTEGER) AS rank, state, county, total_accidents, adult_population, "
        f"accidents_per_1000 FROM {source} ORDER BY rank LIMIT 20"
    )

def state_rollup(source: str, keys: str = "state") -> str:
    return (
        f"SELECT {keys}, COUNT(*) AS counties, CAST(SUM(total_accidents) AS BIGINT) AS total_accidents, "
        f"SUM(adult_population) AS adult_population, "
        f"SUM(total_accidents) / SUM(adult_population) * 1000 AS accidents_per_1000 "
        f"FROM {source} GROUP BY {keys}"
    )

def rate_stats(source: str) -> str:
    return (
        f"SELECT COUNT(*) AS counties, MIN(accidents_per_1000) AS min_rate, "
        f"MAX(accidents_per_1000) AS max_rate, AVG(accidents_per_1000) AS mean_rate FROM {source}"
    )

SCALED_CTE = f"""{RATES_CTE},
scaled AS (
  SELECT state, county, accidents_per_1000,
    100 * (accidents_per_1000 - MIN(accidents_per_1000) OVER ())
      / (MAX(accidents_per_1000) OVER () - MIN(accidents_per_1000) OVER () + 1e-9) AS score
  FROM rates
)"""

SHAPE_KEYS_CTE = f"""shape_keys AS (
  SELECT s.*, f.state_name AS kstate, upper({ustrip('s.name')}) AS kcounty
  FROM county_shapes s LEFT JOIN fips_names f USING (statefp)
),
score_keys AS (
  SELECT *, upper({ustrip('state')}) AS kstate, upper({ustrip('county')}) AS kcounty FROM scaled
)"""

INTENSITY = (
    "CASE WHEN score IS NULL THEN NULL WHEN cap = 0 THEN 0.0 "
    "ELSE least(greatest(score, 0), cap) / cap END"
)

REGISTRATION_COLS = (
    "record_id, report_month, transaction_county, residential_county, vehicle_class, fuel_type, vehicle_count"
)

REGISTRATION_CTE = (
    f"reg AS (SELECT {REGISTRATION_COLS} FROM vehicle_registrations WHERE vehicle_count > 0 "
    "AND transaction_county IS NOT NULL AND residential_county IS NOT NULL)"
)

TEXT_COLS = [c.strip() for c in RAW_COLS.split(",")]

# Latest clean version per id; equal arrivals resolved by the remaining
# columns, greatest first with nulls lowest, as the Spark plan does.
TIE_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("ingested_at", "state", "county", "start_lat", "start_lng", "start_time", "end_time",
              "severity", "distance_mi", "temperature_f", "visibility_mi", "precipitation_in",
              "hour", "is_night", "day_of_week", "is_weekend")
)

LATEST_CTE = f"""latest AS (
  SELECT {CLEAN_COLS} FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY {TIE_ORDER}) AS rn
    FROM clean WHERE id IS NOT NULL
  ) WHERE rn = 1
)"""
