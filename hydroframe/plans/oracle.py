"""DuckDB SQL stating what each job returns, for checking the Spark jobs.

Each constant is one self-contained query over the raw tables registered as
views under their own names.  Common table expressions restate the
cleaning rules (plain-decimal text, NaN to NULL, bands) in SQL, independent
of the Spark expressions.  Jobs with no exact answer (approximate
quantiles, k-means, forecasts) have no entry.
"""

from __future__ import annotations

from hydroframe.schemas import RAW_SCHEMAS, TABLE_NAMES, TEXT_MEASURES

_RE = r"'^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_RE}) THEN CAST(trim({c}) AS DOUBLE) END"


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _bad(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT regexp_matches({c}, {_RE}))"


_RISK = ("CASE WHEN capacity_percent >= 0 AND capacity_percent <= 30 THEN 'Critical' "
         "WHEN capacity_percent > 30 AND capacity_percent <= 60 THEN 'Moderate' "
         "WHEN capacity_percent > 60 AND capacity_percent <= 100 THEN 'Good' END")
_STRESS = ("CASE WHEN avg_depth_meters > 0 AND avg_depth_meters <= 20 THEN 'Low' "
           "WHEN avg_depth_meters > 20 AND avg_depth_meters <= 40 THEN 'Moderate' "
           "WHEN avg_depth_meters > 40 AND avg_depth_meters <= 100 THEN 'High' END")
_CATEGORY = ("CASE WHEN rainfall_cm > 0 AND rainfall_cm <= 50 THEN 'Low' "
             "WHEN rainfall_cm > 50 AND rainfall_cm <= 150 THEN 'Moderate' "
             "WHEN rainfall_cm > 150 AND rainfall_cm <= 300 THEN 'High' "
             "WHEN rainfall_cm > 300 THEN 'Extreme' END")

# Ties on the latest delivery resolve by the other columns, greatest first.
_LATEST_ALERT_ORDER = ("received_at DESC, station_id DESC NULLS LAST, source_id DESC NULLS LAST, "
                       "alert_type DESC NULLS LAST, alert_status DESC NULLS LAST, alert_value DESC NULLS LAST, "
                       "message DESC NULLS LAST, raised_at DESC NULLS LAST")

PREPARED_CTES = f"""
src AS (
  SELECT source_id, source_name, state, district, source_type,
         {_num('capacity_percent')} AS capacity_percent,
         {_nn('latitude')} AS latitude, {_nn('longitude')} AS longitude, updated_at
  FROM water_sources),
srcp AS (SELECT *, {_RISK} AS risk_level FROM src),
fsrc AS (SELECT * FROM srcp WHERE capacity_percent BETWEEN 0 AND 100),
gw AS (
  SELECT well_code, district_name, assessment_year, {_num('avg_depth_meters')} AS avg_depth_meters,
         {_nn('extraction_pct')} AS extraction_pct, {_nn('recharge_rate_mcm')} AS recharge_rate_mcm, loaded_at
  FROM groundwater_levels),
gwp AS (SELECT *, {_STRESS} AS stress_level FROM gw),
fgw AS (SELECT * FROM gwp WHERE avg_depth_meters BETWEEN 0 AND 100 AND extraction_pct BETWEEN 0 AND 100
        AND recharge_rate_mcm BETWEEN 0 AND 1000),
rain AS (
  SELECT rainfall_id, district_name, record_year, season, {_num('rainfall_cm')} AS rainfall_cm, updated_at
  FROM rainfall_history),
rainp AS (SELECT *, {_CATEGORY} AS rainfall_category FROM rain),
frain AS (SELECT * FROM rainp WHERE rainfall_cm BETWEEN 0 AND 500),
st AS (
  SELECT station_id, station_name, state_name, district_name, {_num('ph_level')} AS ph_level,
         {_num('dissolved_oxygen_mg_l')} AS dissolved_oxygen_mg_l, {_nn('turbidity_ntu')} AS turbidity_ntu,
         status, last_reading_at
  FROM water_monitoring_stations),
fst AS (SELECT * FROM st WHERE ph_level BETWEEN 0 AND 14 AND dissolved_oxygen_mg_l BETWEEN 0 AND 15
        AND turbidity_ntu BETWEEN 0 AND 100),
gwl AS (
  SELECT well_code, district_name, assessment_year, {_num('avg_depth_meters')} AS avg_depth_meters,
         {_nn('extraction_pct')} AS extraction_pct, {_nn('recharge_rate_mcm')} AS recharge_rate_mcm, loaded_at
  FROM groundwater_levels
  QUALIFY row_number() OVER (PARTITION BY well_code, assessment_year
                             ORDER BY loaded_at DESC, district_name DESC NULLS LAST, avg_depth_meters DESC NULLS LAST,
                                      extraction_pct DESC NULLS LAST, recharge_rate_mcm DESC NULLS LAST) = 1),
rdd AS (
  SELECT min(rainfall_id) AS rainfall_id, district_name, record_year, season, rainfall_cm,
         arg_min(updated_at, rainfall_id) AS updated_at, count(*) AS copies
  FROM rainfall_history GROUP BY district_name, record_year, season, rainfall_cm),
latest_alert AS (
  SELECT * FROM active_alerts
  QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY {_LATEST_ALERT_ORDER}) = 1)
"""


def _with(body: str) -> str:
    return f"WITH {PREPARED_CTES}\n{body}"


def _order_all(cols: list[str], leading: list[str]) -> str:
    rest = [f"{c} ASC NULLS LAST" for c in cols if c not in [x.split()[0] for x in leading]]
    return ", ".join(leading + rest)


_SRC_COLS = ["source_id", "source_name", "state", "district", "source_type", "capacity_percent", "latitude",
             "longitude", "updated_at", "risk_level"]
_GW_COLS = ["well_code", "district_name", "assessment_year", "avg_depth_meters", "extraction_pct",
            "recharge_rate_mcm", "loaded_at", "stress_level"]
_RAIN_COLS = ["rainfall_id", "district_name", "record_year", "season", "rainfall_cm", "updated_at",
              "rainfall_category"]
_ST_COLS = ["station_id", "station_name", "state_name", "district_name", "ph_level", "dissolved_oxygen_mg_l",
            "turbidity_ntu", "status", "last_reading_at"]


def _cells(cell_px: int) -> str:
    w = 256 * 2 ** 6
    lat = "least(greatest(latitude, -85.05112878), 85.05112878)"
    return (f"CAST(floor((longitude + 180.0) / 360.0 * {w}.0 / {cell_px}) AS BIGINT) AS cell_x, "
            f"CAST(floor((1.0 - ln(tan(pi() / 4 + radians({lat}) / 2.0)) / pi()) / 2.0 * {w}.0 / {cell_px}) AS BIGINT) AS cell_y")


def _histogram(table: str, col: str, bins: int, lo: float, hi: float) -> str:
    width = (hi - lo) / bins
    return _with(f"""
SELECT CAST(b.bin AS INTEGER) AS bin, {lo} + (b.bin - 1) * {width!r} AS bin_lo,
       {lo} + (b.bin - 1) * {width!r} + {width!r} AS bin_hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {bins + 1})) b
LEFT JOIN (SELECT CAST(least(floor({bins} * ({col} - {lo}) / ({hi} - {lo})) + 1, {bins}) AS INTEGER) AS bin,
                  count(*) AS n
           FROM {table} WHERE {col} BETWEEN {lo} AND {hi} GROUP BY 1) c USING (bin)""")


def _band_counts(table: str, col: str, labels: list[str]) -> str:
    values = ", ".join(f"('{x}')" for x in labels)
    return _with(f"""
SELECT l.{col}, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (VALUES {values}) l({col})
LEFT JOIN (SELECT {col}, count(*) AS n FROM {table} WHERE {col} IS NOT NULL GROUP BY 1) c USING ({col})""")


def _quality_report() -> str:
    parts = []
    for name in TABLE_NAMES:
        for f in RAW_SCHEMAS[name].fields:
            c = f.name
            is_double = f.dataType.typeName() == "double"
            nan = f"count(*) FILTER (WHERE isnan({c}))" if is_double else "0"
            bad = f"count(*) FILTER (WHERE {_bad(c)})" if c in TEXT_MEASURES.get(name, ()) else "0"
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, CAST({nan} AS BIGINT) AS n_nan, "
                         f"CAST({bad} AS BIGINT) AS n_bad_text FROM {name}")
    return "\nUNION ALL\n".join(parts)


def _quarantine() -> str:
    parts = []
    for name, cols in TEXT_MEASURES.items():
        for c in cols:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, {c} AS raw_value, count(*) AS n "
                         f"FROM {name} WHERE {_bad(c)} GROUP BY {c}")
    return "\nUNION ALL\n".join(parts)


DASHBOARD_KPIS_SQL = _with("""
SELECT (SELECT count(*) FROM fsrc) AS total_sources,
       coalesce((SELECT avg(capacity_percent) FROM fsrc), 0.0) AS avg_capacity,
       (SELECT count(*) FROM fsrc WHERE capacity_percent < 30) AS critical_sources,
       coalesce((SELECT sum(rainfall_cm) FROM frain), 0.0) AS total_rainfall,
       coalesce((SELECT avg(avg_depth_meters) FROM fgw), 0.0) AS avg_groundwater_depth""")

KPI_DISPLAY_TEXT_SQL = _with("""
SELECT format('{:,}', (SELECT count(*) FROM fsrc)) AS total_sources_text,
       printf('%.1f', coalesce((SELECT avg(capacity_percent) FROM fsrc), 0.0)) || '%' AS avg_capacity_text,
       CAST((SELECT count(*) FROM fsrc WHERE capacity_percent < 30) AS VARCHAR) AS critical_sources_text,
       printf('%.0f', coalesce((SELECT sum(rainfall_cm) FROM frain), 0.0)) || ' cm' AS total_rainfall_text,
       printf('%.1f', coalesce((SELECT avg(avg_depth_meters) FROM fgw), 0.0)) || ' m' AS avg_depth_text""")

SOURCE_TYPE_COUNTS_SQL = _with("""
SELECT source_type, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM fsrc WHERE source_type IS NOT NULL GROUP BY source_type""")

STRESS_COUNTS_SQL = _band_counts("fgw", "stress_level", ["Low", "Moderate", "High"])
RISK_COUNTS_SQL = _band_counts("fsrc", "risk_level", ["Critical", "Moderate", "Good"])

RAINFALL_BY_SEASON_SQL = _with("""
SELECT season, avg(rainfall_cm) AS avg_rainfall_cm, count(*) AS n
FROM frain WHERE season IS NOT NULL GROUP BY season""")

RAINFALL_TREND_SQL = _with("""
SELECT record_year, avg(rainfall_cm) AS avg_rainfall_cm FROM frain WHERE record_year IS NOT NULL
GROUP BY record_year""")

GROUNDWATER_TREND_SQL = _with("""
SELECT assessment_year, avg(avg_depth_meters) AS avg_depth_meters FROM fgw WHERE assessment_year IS NOT NULL
GROUP BY assessment_year""")

CAPACITY_HISTOGRAM_SQL = _histogram("fsrc", "capacity_percent", 20, 0.0, 100.0)
PH_HISTOGRAM_SQL = _histogram("fst", "ph_level", 20, 0.0, 14.0)

WATER_QUALITY_SUMMARY_SQL = _with("""
SELECT count(*) AS n_stations, avg(ph_level) AS avg_ph, avg(dissolved_oxygen_mg_l) AS avg_dissolved_oxygen,
       count(*) FILTER (WHERE status = 'Active') AS active_stations FROM fst""")

ALERT_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE alert_status = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE alert_status = 'WARNING') AS warning, count(*) AS total
FROM active_alerts"""

FILTER_SOURCES_SQL = _with("SELECT * FROM fsrc")
FILTER_RAINFALL_SQL = _with("SELECT * FROM frain")
FILTER_GROUNDWATER_SQL = _with("SELECT * FROM fgw")
FILTER_STATIONS_SQL = _with("SELECT * FROM fst")

SEARCH_SOURCES_SQL = _with(f"""
SELECT row_number() OVER (ORDER BY {_order_all(_SRC_COLS, ['capacity_percent DESC NULLS FIRST'])}) AS row_num, *
FROM srcp""")
SEARCH_RAINFALL_SQL = _with(f"""
SELECT row_number() OVER (ORDER BY {_order_all(_RAIN_COLS, ['record_year DESC NULLS FIRST', 'rainfall_cm DESC NULLS FIRST'])}) AS row_num, *
FROM rainp""")
SEARCH_GROUNDWATER_SQL = _with(f"""
SELECT row_number() OVER (ORDER BY {_order_all(_GW_COLS, ['assessment_year DESC NULLS FIRST', 'avg_depth_meters DESC NULLS FIRST'])}) AS row_num, *
FROM gwp""")
SEARCH_STATIONS_SQL = _with(f"""
SELECT row_number() OVER (ORDER BY {_order_all(_ST_COLS, ['station_name ASC NULLS LAST'])}) AS row_num, *
FROM st""")

TOP_STATES_BY_CAPACITY_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY avg_capacity DESC, state ASC) AS INTEGER) AS rank, state, avg_capacity
FROM (SELECT state, avg(capacity_percent) AS avg_capacity FROM fsrc WHERE state IS NOT NULL GROUP BY state)
QUALIFY rank <= 10""")

STATION_PREVIEW_SQL = _with(f"""
SELECT row_number() OVER (ORDER BY {_order_all(_ST_COLS, ['station_name ASC NULLS LAST'])}) AS row_num, *
FROM fst QUALIFY row_num <= 50""")

FILTER_SUMMARY_SQL = _with("""
SELECT 'water_sources' AS table_name, '' AS active_filters, 0 AS n_filters,
       (SELECT count(*) FROM water_sources) AS total_rows, (SELECT count(*) FROM fsrc) AS matched_rows
UNION ALL SELECT 'rainfall_history', '', 0, (SELECT count(*) FROM rainfall_history), (SELECT count(*) FROM frain)
UNION ALL SELECT 'groundwater_levels', '', 0, (SELECT count(*) FROM groundwater_levels), (SELECT count(*) FROM fgw)
UNION ALL SELECT 'water_monitoring_stations', '', 0, (SELECT count(*) FROM water_monitoring_stations),
                 (SELECT count(*) FROM fst)""")

GEOLOCATED_SOURCES_SQL = _with("SELECT * FROM fsrc WHERE latitude IS NOT NULL AND longitude IS NOT NULL")

NEAREST_BACKUP_SOURCE_SQL = _with("""
, placed AS (SELECT * FROM fsrc WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT c.source_id, g.source_id AS backup_source_id, g.capacity_percent AS backup_capacity_percent,
         12742.0 * asin(sqrt(least(1.0, pow(sin(radians(g.latitude - c.latitude) / 2), 2)
           + cos(radians(c.latitude)) * cos(radians(g.latitude)) * pow(sin(radians(g.longitude - c.longitude) / 2), 2)
         ))) AS distance_km
  FROM placed c LEFT JOIN placed g ON g.risk_level = 'Good' WHERE c.risk_level = 'Critical')
SELECT source_id, backup_source_id, distance_km, backup_capacity_percent FROM pairs
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY round(distance_km, 9), backup_source_id) = 1""")

MAP_MARKERS_SQL = _with("""
SELECT source_id, latitude, longitude,
       CASE WHEN capacity_percent < 30 THEN 'red' WHEN capacity_percent < 60 THEN 'orange' ELSE 'green' END AS color,
       coalesce(source_name, 'Unknown') || chr(10) || 'Type: ' || coalesce(source_type, 'Unknown') || chr(10)
       || 'Location: ' || coalesce(district, 'Unknown') || chr(10) || 'Capacity: ' || printf('%.1f', capacity_percent)
       || '%' AS label
FROM fsrc WHERE latitude IS NOT NULL AND longitude IS NOT NULL""")

MAP_CENTER_SQL = _with("""
SELECT avg(latitude) AS center_lat, avg(longitude) AS center_lon, count(*) AS n_points
FROM fsrc WHERE latitude IS NOT NULL AND longitude IS NOT NULL""")

MAP_COVERAGE_SQL = _with("""
SELECT on_map AS sources_on_map, total AS total_filtered,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(on_map AS DOUBLE) * 100.0 / total END AS coverage_pct
FROM (SELECT count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS on_map, count(*) AS total
      FROM fsrc)""")

MARKER_CLUSTERS_SQL = _with(f"""
SELECT cell_x, cell_y, count(*) AS n, avg(latitude) AS avg_lat, avg(longitude) AS avg_lon
FROM (SELECT {_cells(80)}, latitude, longitude FROM fsrc WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
GROUP BY cell_x, cell_y""")

DENSITY_GRID_SQL = _with(f"""
SELECT cell_x, cell_y, count(*) AS n
FROM (SELECT {_cells(15)} FROM fsrc WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
GROUP BY cell_x, cell_y""")

EXTRACTION_VS_RECHARGE_SQL = _with("SELECT recharge_rate_mcm, extraction_pct, district_name FROM fgw")

LIST_ALERTS_SQL = "SELECT * FROM active_alerts"


def _menu(table: str, col: str, out: str = "value", order: str = "ASC") -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS {out}, "
            f"CAST(row_number() OVER (ORDER BY {col} {order}) AS INTEGER) AS position "
            f"FROM (SELECT DISTINCT {col} FROM {table} WHERE {col} IS NOT NULL)")


FILTER_OPTIONS_SQL = "\nUNION ALL\n".join(_menu(t, c) for t, c in (
    ("water_sources", "state"), ("water_sources", "district"), ("water_sources", "source_type"),
    ("rainfall_history", "district_name"), ("groundwater_levels", "district_name"),
    ("water_monitoring_stations", "state_name"), ("water_monitoring_stations", "district_name")))

DISTINCT_YEARS_SQL = f"""
SELECT table_name, CAST(value AS INTEGER) AS year, position FROM ({_menu('rainfall_history', 'record_year', order='DESC')})
UNION ALL
SELECT table_name, CAST(value AS INTEGER) AS year, position FROM ({_menu('groundwater_levels', 'assessment_year', order='DESC')})"""

DISTRICTS_IN_STATE_SQL = f"""
SELECT table_name, value AS district, position FROM ({_menu('water_sources', 'district')})
UNION ALL
SELECT table_name, value AS district, position FROM ({_menu('water_monitoring_stations', 'district_name')})"""

SCAN_TABLE_SQL = "SELECT * FROM groundwater_levels"

LOAD_ALL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, {len(RAW_SCHEMAS[t].fields)} AS n_columns FROM {t}"
    for t in TABLE_NAMES)

PREPARE_WATER_SOURCES_SQL = _with("SELECT * FROM srcp")
PREPARE_GROUNDWATER_SQL = _with("SELECT * FROM gwp")
PREPARE_RAINFALL_SQL = _with("SELECT * FROM rainp")
PREPARE_STATIONS_SQL = _with("SELECT * FROM st")

GROUNDWATER_LATEST_SQL = _with("""
SELECT well_code, assessment_year, district_name, avg_depth_meters, extraction_pct, recharge_rate_mcm, loaded_at
FROM gwl""")

RAINFALL_DEDUPE_SQL = _with("SELECT * FROM rdd")

QUARANTINE_BAD_MEASURES_SQL = _quarantine()

ALERT_FEED_VALIDATION_SQL = """
SELECT alert_id, received_at, reason FROM (
  SELECT a.alert_id, a.received_at,
    CASE WHEN a.station_id IS NULL AND a.source_id IS NULL THEN 'no_target'
         WHEN a.station_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM water_monitoring_stations s WHERE s.station_id = a.station_id) THEN 'unknown_station'
         WHEN a.source_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM water_sources w WHERE w.source_id = a.source_id) THEN 'unknown_source'
         WHEN a.alert_status IS NULL OR a.alert_status NOT IN ('CRITICAL', 'WARNING', 'INFO', 'RESOLVED') THEN 'bad_status'
         WHEN a.received_at < a.raised_at THEN 'clock_skew' END AS reason
  FROM active_alerts a)
WHERE reason IS NOT NULL"""

WRITE_HISTORY_BY_YEAR_SQL = """
SELECT 'groundwater_levels' AS table_name, assessment_year AS year, count(*) AS n_rows FROM groundwater_levels GROUP BY 2
UNION ALL
SELECT 'rainfall_history', record_year, count(*) FROM rainfall_history GROUP BY 2"""

WELL_DEPTH_SLOPE_SQL = _with("""
SELECT well_code, count(*) AS n_years, min(assessment_year) AS first_year, max(assessment_year) AS last_year,
       CASE WHEN count(DISTINCT assessment_year) >= 2 THEN regr_slope(avg_depth_meters, assessment_year) END AS slope_m_per_year
FROM gwl WHERE assessment_year IS NOT NULL AND avg_depth_meters BETWEEN 0 AND 100 GROUP BY well_code""")

GROUNDWATER_YEAR_CHANGE_SQL = _with("""
SELECT district_name, assessment_year, avg_depth_m,
       lag(assessment_year) OVER w AS prev_year, lag(avg_depth_m) OVER w AS prev_avg_depth_m,
       avg_depth_m - lag(avg_depth_m) OVER w AS change_m
FROM (SELECT district_name, assessment_year, avg(avg_depth_meters) AS avg_depth_m FROM gwl
      WHERE district_name IS NOT NULL AND assessment_year IS NOT NULL AND avg_depth_meters BETWEEN 0 AND 100
      GROUP BY 1, 2)
WINDOW w AS (PARTITION BY district_name ORDER BY assessment_year)""")

DISTRICT_YEAR_WATER_BALANCE_SQL = _with(f"""
SELECT coalesce(g.district_name, r.district_name) AS district_name, CAST(coalesce(g.year, r.year) AS INTEGER) AS year,
       coalesce(g.n_wells, 0) AS n_wells, g.avg_depth_m, g.avg_extraction_pct, g.avg_recharge_mcm,
       coalesce(r.n_reports, 0) AS n_reports, r.total_rainfall_cm
FROM (SELECT district_name, assessment_year AS year, count(*) AS n_wells, avg(avg_depth_meters) AS avg_depth_m,
             avg(extraction_pct) AS avg_extraction_pct, avg(recharge_rate_mcm) AS avg_recharge_mcm
      FROM gwl WHERE district_name IS NOT NULL AND assessment_year IS NOT NULL GROUP BY 1, 2) g
FULL OUTER JOIN
     (SELECT district_name, record_year AS year, count(*) AS n_reports, sum({_num('rainfall_cm')}) AS total_rainfall_cm
      FROM rdd WHERE district_name IS NOT NULL AND record_year IS NOT NULL GROUP BY 1, 2) r
ON g.district_name = r.district_name AND g.year = r.year""")

RAINFALL_ANOMALY_SQL = _with(f"""
SELECT district_name, record_year, season, avg_cm, long_term_cm,
       CASE WHEN long_term_cm <> 0 THEN 100.0 * (avg_cm - long_term_cm) / long_term_cm END AS anomaly_pct
FROM (SELECT district_name, record_year, season, s / n AS avg_cm,
             sum(s) OVER (PARTITION BY district_name, season) / sum(n) OVER (PARTITION BY district_name, season) AS long_term_cm
      FROM (SELECT district_name, record_year, season, sum(cm) AS s, count(*) AS n
            FROM (SELECT district_name, record_year, season, {_num('rainfall_cm')} AS cm FROM rdd)
            WHERE district_name IS NOT NULL AND season IS NOT NULL AND cm BETWEEN 0 AND 500
            GROUP BY 1, 2, 3))
WHERE record_year IS NOT NULL""")

RAINFALL_SEASON_PIVOT_SQL = _with("""
SELECT district_name, record_year,
       avg(rainfall_cm) FILTER (WHERE season = 'Winter') AS winter_cm,
       avg(rainfall_cm) FILTER (WHERE season = 'Summer') AS summer_cm,
       avg(rainfall_cm) FILTER (WHERE season = 'Monsoon') AS monsoon_cm,
       avg(rainfall_cm) FILTER (WHERE season = 'Post-Monsoon') AS post_monsoon_cm
FROM rain WHERE district_name IS NOT NULL AND record_year IS NOT NULL GROUP BY 1, 2""")

STRESS_BY_DISTRICT_YEAR_SQL = _with("""
SELECT district_name, assessment_year,
       count(*) FILTER (WHERE stress_level = 'Low') AS n_low,
       count(*) FILTER (WHERE stress_level = 'Moderate') AS n_moderate,
       count(*) FILTER (WHERE stress_level = 'High') AS n_high,
       count(*) FILTER (WHERE stress_level IS NULL) AS n_unbanded
FROM gwp WHERE district_name IS NOT NULL AND assessment_year IS NOT NULL GROUP BY 1, 2""")

ALERTS_BY_STATION_SQL = _with("""
SELECT s.station_id, s.station_name, s.state_name, a.n_alerts, a.n_critical, a.last_raised_at
FROM water_monitoring_stations s
JOIN (SELECT station_id, count(*) AS n_alerts, count(*) FILTER (WHERE alert_status = 'CRITICAL') AS n_critical,
             max(raised_at) AS last_raised_at
      FROM latest_alert WHERE station_id IS NOT NULL GROUP BY station_id) a USING (station_id)""")

TOP_ALERTING_STATIONS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, c.station_id, s.station_name, c.n_alerts FROM (
  SELECT station_id, count(DISTINCT alert_id) AS n_alerts,
         row_number() OVER (ORDER BY count(DISTINCT alert_id) DESC, station_id ASC) AS rank
  FROM active_alerts WHERE station_id IS NOT NULL GROUP BY station_id) c
LEFT JOIN water_monitoring_stations s USING (station_id)
WHERE rank <= 20"""

CRITICAL_ESCALATIONS_SQL = """
SELECT alert_id, f.alert_type, f.alert_status AS first_status, f.received_at AS first_received_at,
       min(e.received_at) AS escalated_at,
       CAST(floor((epoch_us(min(e.received_at)) - epoch_us(f.received_at)) / 60000000) AS BIGINT) AS minutes_to_escalate
FROM (SELECT * FROM active_alerts
      QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY received_at, alert_status NULLS FIRST) = 1) f
JOIN (SELECT alert_id, received_at FROM active_alerts WHERE alert_status = 'CRITICAL') e USING (alert_id)
WHERE (f.alert_status IS NULL OR f.alert_status <> 'CRITICAL') AND e.received_at > f.received_at
GROUP BY alert_id, f.alert_type, f.alert_status, f.received_at"""

LATE_ALERTS_SQL = """
SELECT alert_id, raised_at, first_received_at,
       CAST(trunc((epoch_us(first_received_at) - epoch_us(raised_at)) / 1000000) AS BIGINT) AS delay_seconds,
       epoch_us(first_received_at) - epoch_us(raised_at) > 3600000000 AS is_late,
       epoch_us(first_received_at) - epoch_us(raised_at) < 0 AS is_skewed,
       n_deliveries
FROM (SELECT alert_id, arg_min(raised_at, received_at) AS raised_at, min(received_at) AS first_received_at,
             count(*) AS n_deliveries
      FROM active_alerts GROUP BY alert_id)"""

LOW_STORAGE_ALERT_CHECK_SQL = _with(f"""
SELECT a.alert_id, a.source_id, a.alert_status, s.capacity_percent, s.risk_level,
       (a.alert_status = 'CRITICAL' AND (s.risk_level IS NULL OR s.risk_level <> 'Critical')) IS TRUE AS mismatch
FROM (SELECT * FROM active_alerts WHERE alert_type = 'LOW_STORAGE'
      QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY {_LATEST_ALERT_ORDER}) = 1) a
JOIN srcp s ON a.source_id = s.source_id""")

STATE_SCORECARD_SQL = _with("""
SELECT states.state,
       coalesce(a.n_sources, 0) AS n_sources, a.avg_capacity, coalesce(a.critical_sources, 0) AS critical_sources,
       coalesce(b.n_stations, 0) AS n_stations, coalesce(b.active_stations, 0) AS active_stations, b.avg_ph,
       coalesce(c.critical_alerts, 0) AS critical_alerts
FROM (SELECT state FROM water_sources WHERE state IS NOT NULL
      UNION SELECT state_name FROM water_monitoring_stations WHERE state_name IS NOT NULL) states
LEFT JOIN (SELECT state, count(*) AS n_sources, avg(capacity_percent) AS avg_capacity,
                  count(*) FILTER (WHERE capacity_percent < 30) AS critical_sources
           FROM src GROUP BY state) a ON a.state = states.state
LEFT JOIN (SELECT state_name, count(*) AS n_stations, count(*) FILTER (WHERE status = 'Active') AS active_stations,
                  avg(ph_level) AS avg_ph FROM st GROUP BY state_name) b ON b.state_name = states.state
LEFT JOIN (SELECT s.state_name, count(*) AS critical_alerts
           FROM latest_alert l JOIN water_monitoring_stations s ON l.station_id = s.station_id
           WHERE l.alert_status = 'CRITICAL' GROUP BY s.state_name) c ON c.state_name = states.state""")

QUALITY_REPORT_SQL = _quality_report()

DUPLICATE_LOADS_REPORT_SQL = """
SELECT 'groundwater_levels' AS table_name, (SELECT count(*) FROM groundwater_levels) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM groundwater_levels)) AS n_distinct,
       (SELECT count(*) FROM groundwater_levels) - (SELECT count(*) FROM (SELECT DISTINCT * FROM groundwater_levels)) AS n_extra
UNION ALL
SELECT 'rainfall_history', count(*), count(DISTINCT (district_name, record_year, season, rainfall_cm)),
       count(*) - count(DISTINCT (district_name, record_year, season, rainfall_cm)) FROM rainfall_history
UNION ALL
SELECT 'active_alerts', count(*), count(DISTINCT alert_id), count(*) - count(DISTINCT alert_id) FROM active_alerts"""

CAPACITY_ROLLUP_STATE_TYPE_SQL = _with("""
SELECT CASE grouping(state, source_type) WHEN 0 THEN 'state_type' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, source_type, count(*) AS n, avg(capacity_percent) AS avg_capacity
FROM fsrc GROUP BY ROLLUP (state, source_type)""")

RISK_BY_STATE_SQL = _with("""
SELECT s.state, l.risk_level, count(f.source_id) AS n, count(f.source_id) / max(s.total) AS share
FROM (SELECT state, count(*) AS total FROM fsrc WHERE state IS NOT NULL GROUP BY state) s
CROSS JOIN (VALUES ('Critical'), ('Moderate'), ('Good')) l(risk_level)
LEFT JOIN fsrc f ON f.state = s.state AND f.risk_level = l.risk_level
GROUP BY s.state, l.risk_level""")

UNSAFE_PH_STATIONS_SQL = _with("""
SELECT station_id, station_name, state_name, district_name, ph_level,
       CASE WHEN ph_level < 6.5 THEN 'low' ELSE 'high' END AS side
FROM st WHERE ph_level < 6.5 OR ph_level > 8.5""")

STATION_READING_STALENESS_SQL = """
SELECT station_id, station_name, state_name, status, last_reading_at,
       CAST(trunc((epoch_us(n) - epoch_us(last_reading_at)) / 86400000000) AS BIGINT) AS days_since_reading,
       epoch_us(n) - epoch_us(last_reading_at) > 30 * 86400000000 AS is_stale
FROM water_monitoring_stations, (SELECT max(last_reading_at) AS n FROM water_monitoring_stations)"""

EXTRACTION_STAGE_BY_DISTRICT_SQL = _with("""
SELECT district_name, assessment_year, n_wells, avg_extraction_pct,
       CASE WHEN avg_extraction_pct >= 0 AND avg_extraction_pct <= 70 THEN 'Safe'
            WHEN avg_extraction_pct > 70 AND avg_extraction_pct <= 90 THEN 'Semi-critical'
            WHEN avg_extraction_pct > 90 AND avg_extraction_pct <= 100 THEN 'Critical'
            WHEN avg_extraction_pct > 100 THEN 'Over-exploited' END AS stage
FROM (SELECT district_name, assessment_year, count(*) AS n_wells, avg(extraction_pct) AS avg_extraction_pct
      FROM gwl WHERE district_name IS NOT NULL AND assessment_year IS NOT NULL AND extraction_pct IS NOT NULL
      GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY district_name ORDER BY assessment_year DESC) = 1""")

OPEN_ALERTS_BY_TYPE_SQL = _with("""
SELECT alert_type, count(*) AS n_open, count(*) FILTER (WHERE alert_status = 'CRITICAL') AS n_open_critical,
       min(raised_at) AS oldest_open_raised_at
FROM latest_alert WHERE alert_status IS NULL OR alert_status <> 'RESOLVED' GROUP BY alert_type""")

ALERT_RESOLUTION_TIMES_SQL = """
SELECT alert_type, count(*) AS n_alerts, count(resolved_at) AS n_resolved,
       1.0 - count(resolved_at) / count(*) AS unresolved_share,
       avg((epoch_us(resolved_at) - epoch_us(raised_at)) / 60000000.0) AS avg_minutes_to_resolve,
       max((epoch_us(resolved_at) - epoch_us(raised_at)) / 60000000.0) AS max_minutes_to_resolve
FROM (SELECT alert_id, arg_min(alert_type, received_at) AS alert_type, arg_min(raised_at, received_at) AS raised_at,
             min(received_at) FILTER (WHERE alert_status = 'RESOLVED') AS resolved_at
      FROM active_alerts GROUP BY alert_id)
GROUP BY alert_type"""

MONSOON_DEPARTURE_SQL = _with(f"""
SELECT district_name, record_year, avg_cm AS monsoon_cm, long_term_cm AS long_term_monsoon_cm,
       anomaly_pct AS departure_pct,
       CASE WHEN anomaly_pct IS NULL THEN NULL WHEN avg_cm = 0 THEN 'No rain'
            WHEN anomaly_pct >= 60 THEN 'Large excess' WHEN anomaly_pct >= 20 THEN 'Excess'
            WHEN anomaly_pct > -20 THEN 'Normal' WHEN anomaly_pct > -60 THEN 'Deficient'
            ELSE 'Large deficient' END AS departure_class
FROM (SELECT district_name, record_year, avg_cm, long_term_cm,
             CASE WHEN long_term_cm <> 0 THEN 100.0 * avg_cm / long_term_cm - 100.0 END AS anomaly_pct
      FROM (SELECT district_name, record_year, s / n AS avg_cm,
                   sum(s) OVER (PARTITION BY district_name) / sum(n) OVER (PARTITION BY district_name) AS long_term_cm
            FROM (SELECT district_name, record_year, sum(cm) AS s, count(*) AS n
                  FROM (SELECT district_name, record_year, season, {_num('rainfall_cm')} AS cm FROM rdd)
                  WHERE district_name IS NOT NULL AND season = 'Monsoon'
                        AND cm BETWEEN 0 AND 500
                  GROUP BY 1, 2)))
WHERE record_year IS NOT NULL""")

SOURCES_UPSERT_SQL = PREPARE_WATER_SOURCES_SQL

ALERTS_STREAM_INGEST_SQL = _with("SELECT * FROM latest_alert")

ALERT_STATUS_STREAM_COUNTS_SQL = _with(
    "SELECT alert_status, count(*) AS n_alerts FROM latest_alert GROUP BY alert_status")

ALERTS_HOURLY_STREAM_SQL = """
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, alert_type, count(DISTINCT alert_id) AS n_alerts
FROM (SELECT date_trunc('hour', raised_at AT TIME ZONE 'UTC') AS window_start, alert_type, alert_id FROM active_alerts)
GROUP BY window_start, alert_type"""


_SNAPSHOT_CTE = """WITH counted AS (
  SELECT * REPLACE (CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
                    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude)
  FROM water_source_snapshots
  QUALIFY row_number() OVER (PARTITION BY source_id, snapshot_at ORDER BY updated_at DESC, snapshot_id DESC) = 1)"""

SOURCE_HISTORY_SQL = f"""{_SNAPSHOT_CTE}, flagged AS (
  SELECT *, row_number() OVER w = 1 OR source_name IS DISTINCT FROM lag(source_name) OVER w
            OR state IS DISTINCT FROM lag(state) OVER w OR district IS DISTINCT FROM lag(district) OVER w
            OR source_type IS DISTINCT FROM lag(source_type) OVER w OR latitude IS DISTINCT FROM lag(latitude) OVER w
            OR longitude IS DISTINCT FROM lag(longitude) OVER w AS starts
  FROM counted WINDOW w AS (PARTITION BY source_id ORDER BY snapshot_at)),
starts AS (
  SELECT *, lead(snapshot_at) OVER (PARTITION BY source_id ORDER BY snapshot_at) AS valid_to FROM flagged WHERE starts)
SELECT s.source_id, s.snapshot_at AS valid_from, s.valid_to, s.source_name, s.state, s.district, s.source_type,
       s.latitude, s.longitude, count(*) AS n_snapshots
FROM starts s JOIN counted c ON c.source_id = s.source_id AND c.snapshot_at >= s.snapshot_at
     AND (s.valid_to IS NULL OR c.snapshot_at < s.valid_to)
GROUP BY ALL"""

SOURCE_CAPACITY_CHANGE_SQL = f"""{_SNAPSHOT_CTE}, measured AS (
  SELECT source_id, snapshot_at, {_num('capacity_percent')} AS capacity_percent FROM counted)
SELECT *, lag(snapshot_at) OVER w AS prev_snapshot_at, lag(capacity_percent) OVER w AS prev_capacity_percent,
       capacity_percent - lag(capacity_percent) OVER w AS capacity_change
FROM measured WINDOW w AS (PARTITION BY source_id ORDER BY snapshot_at)"""

ALERT_INCIDENTS_SQL = """WITH deliveries AS (
  SELECT *, CASE WHEN station_id IS NOT NULL THEN 'station' ELSE 'source' END AS target_type,
         coalesce(station_id, source_id) AS target_id
  FROM active_alerts WHERE station_id IS NOT NULL OR source_id IS NOT NULL),
raised AS (SELECT target_type, target_id, alert_id, min(raised_at) AS first_raised FROM deliveries GROUP BY ALL),
flagged AS (
  SELECT *, CASE WHEN first_raised <= lag(first_raised) OVER w + INTERVAL 24 HOUR THEN 0 ELSE 1 END AS starts
  FROM raised WINDOW w AS (PARTITION BY target_type, target_id ORDER BY first_raised, alert_id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY target_type, target_id ORDER BY first_raised, alert_id
                              ROWS UNBOUNDED PRECEDING) AS incident FROM flagged)
SELECT target_type, target_id, min(first_raised) AS started_at, max(first_raised) AS ended_at,
       count(DISTINCT alert_id) AS n_alerts, count(DISTINCT alert_type) AS n_types,
       count(DISTINCT CASE WHEN alert_status = 'CRITICAL' THEN alert_id END) AS n_critical
FROM numbered JOIN deliveries USING (target_type, target_id, alert_id)
GROUP BY target_type, target_id, incident"""

RAINFALL_DEPTH_RESPONSE_SQL = _with("""
, depth AS (SELECT district_name, assessment_year AS year, avg(avg_depth_meters) AS depth FROM fgw
            WHERE district_name IS NOT NULL AND assessment_year IS NOT NULL GROUP BY ALL),
wet AS (SELECT district_name, record_year AS year, avg(rainfall_cm) AS cm FROM frain
        WHERE district_name IS NOT NULL AND record_year IS NOT NULL GROUP BY ALL),
changes AS (SELECT a.district_name, cm, a.depth - b.depth AS change FROM depth a
            JOIN depth b ON b.district_name = a.district_name AND b.year = a.year - 1
            JOIN wet ON wet.district_name = a.district_name AND wet.year = a.year)
SELECT district_name, count(*) AS n_years,
       CASE WHEN count(*) >= 3 AND min(cm) < max(cm) AND min(change) < max(change) THEN corr(change, cm) END AS correlation,
       CASE WHEN count(*) >= 3 AND min(cm) < max(cm) THEN regr_slope(change, cm) END AS slope_m_per_cm
FROM changes GROUP BY district_name""")

_MEASURED_SNAPSHOTS = f"""{_SNAPSHOT_CTE}, measured AS (
  SELECT source_id, snapshot_at, {_num('capacity_percent')} AS capacity_percent FROM counted)"""

ALERT_CAPACITY_AT_RAISE_SQL = f"""{_MEASURED_SNAPSHOTS}, raised AS (
  SELECT alert_id, source_id, min(raised_at) AS raised_at FROM active_alerts
  WHERE alert_type = 'LOW_STORAGE' AND source_id IS NOT NULL GROUP BY ALL)
SELECT alert_id, r.source_id, raised_at, snapshot_at, capacity_percent, {_RISK} AS risk_level
FROM raised r ASOF LEFT JOIN measured m ON r.source_id = m.source_id AND r.raised_at >= m.snapshot_at"""

STORAGE_OUTLOOK_SQL = f"""{_MEASURED_SNAPSHOTS},
dates AS (SELECT snapshot_at, lead(snapshot_at) OVER (ORDER BY snapshot_at) AS following
          FROM (SELECT DISTINCT snapshot_at FROM water_source_snapshots)),
held AS (SELECT *, CASE WHEN capacity_percent = 100 THEN 90 ELSE CAST(floor(capacity_percent / 10) * 10 AS INTEGER) END AS level
         FROM measured JOIN dates USING (snapshot_at) WHERE capacity_percent BETWEEN 0 AND 100),
cases AS (SELECT a.level, b.capacity_percent <= 30 AS critical
          FROM held a JOIN held b ON a.source_id = b.source_id AND a.following = b.snapshot_at)
SELECT source_id, capacity_percent, level, (SELECT count(*) FROM cases c WHERE c.level = h.level) AS n_cases,
       (SELECT avg(CAST(critical AS INTEGER)) FROM cases c WHERE c.level = h.level) AS chance_critical
FROM held h WHERE following IS NULL"""

ALERT_SURVIVAL_CURVE_SQL = """WITH alerts AS (
  SELECT alert_type, min(raised_at) AS raised, min(received_at) FILTER (alert_status = 'RESOLVED') AS resolved
  FROM active_alerts GROUP BY alert_id, alert_type),
timed AS (SELECT alert_type, resolved, greatest(CAST(floor((epoch_us(coalesce(resolved, (SELECT max(received_at) FROM active_alerts)))
                 - epoch_us(raised)) / 3600000000) AS BIGINT), 0) AS hours FROM alerts),
steps AS (SELECT alert_type, hours, count(*) AS n_resolved FROM timed WHERE resolved IS NOT NULL GROUP BY ALL),
risks AS (SELECT s.*, (SELECT count(*) FROM timed t WHERE t.alert_type = s.alert_type AND t.hours >= s.hours) AS n_at_risk FROM steps s)
SELECT alert_type, hours, n_at_risk, n_resolved,
       (SELECT product(1 - r.n_resolved / r.n_at_risk) FROM risks r WHERE r.alert_type = s.alert_type AND r.hours <= s.hours) AS share_open
FROM risks s"""

DEPTH_SERIES_FILLED_SQL = _with("""
, yearly AS (SELECT district_name, assessment_year AS year, count(*) AS n, avg(avg_depth_meters) AS depth FROM fgw
             WHERE district_name IS NOT NULL AND assessment_year IS NOT NULL GROUP BY ALL),
years AS (SELECT district_name, CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year FROM yearly GROUP BY district_name)
SELECT y.district_name, y.year AS assessment_year, coalesce(o.n, 0) AS n_rows,
       coalesce(o.depth, a.depth + (b.depth - a.depth) * (y.year - a.year) / (b.year - a.year)) AS avg_depth_m
FROM years y LEFT JOIN yearly o ON o.district_name = y.district_name AND o.year = y.year
ASOF LEFT JOIN yearly a ON a.district_name = y.district_name AND a.year <= y.year
ASOF LEFT JOIN yearly b ON b.district_name = y.district_name AND b.year >= y.year""")

_DEPTH_READ = f"""SELECT well_code, assessment_year, loaded_at, {_num('avg_depth_meters')} AS depth_m
  FROM groundwater_levels WHERE assessment_year IS NOT NULL"""

GROUNDWATER_REVISIONS_SQL = f"""WITH loads AS ({_DEPTH_READ}),
reports AS (SELECT unnest(range(year(min(loaded_at)), year(max(loaded_at)) + 1)) AS report_year FROM groundwater_levels),
known AS (SELECT * FROM reports JOIN loads ON year(loaded_at) <= report_year
          QUALIFY row_number() OVER (PARTITION BY report_year, well_code, assessment_year
                                     ORDER BY loaded_at DESC, depth_m DESC NULLS LAST) = 1),
means AS (SELECT CAST(report_year AS INTEGER) AS report_year, assessment_year, count(*) AS n_wells, avg(depth_m) AS avg_depth_m
          FROM known WHERE depth_m BETWEEN 0 AND 100 GROUP BY ALL)
SELECT m.*, p.avg_depth_m AS prev_avg_depth_m
FROM means m LEFT JOIN means p ON p.assessment_year = m.assessment_year AND p.report_year = m.report_year - 1"""

SUSPECT_WELL_READINGS_SQL = f"""WITH loads AS ({_DEPTH_READ}),
last AS (SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY well_code, assessment_year
                                                        ORDER BY loaded_at DESC, depth_m DESC NULLS LAST) = 1),
middles AS (SELECT *, median(depth_m) OVER w AS median_m, count(*) OVER w AS n FROM last WHERE depth_m IS NOT NULL
            WINDOW w AS (PARTITION BY well_code)),
spreads AS (SELECT *, median(abs(depth_m - median_m)) OVER (PARTITION BY well_code) AS spread_m FROM middles)
SELECT well_code, assessment_year, depth_m, median_m, spread_m FROM spreads
WHERE n >= 5 AND 0.6745 * abs(depth_m - median_m) > 3.5 * spread_m"""


def load_all() -> dict[str, str]:
    """Oracle SQL by job name."""
    return {
        name[: -len("_SQL")].lower(): sql for name, sql in globals().items()
        if name.endswith("_SQL") and isinstance(sql, str)
    }
