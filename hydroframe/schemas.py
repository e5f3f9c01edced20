"""Declared schemas of the raw tables and the constants the jobs share."""

from __future__ import annotations

from pyspark.sql import types as T

WATER_SOURCES = "water_sources"
GROUNDWATER = "groundwater_levels"
RAINFALL = "rainfall_history"
STATIONS = "water_monitoring_stations"
ALERTS = "active_alerts"
SNAPSHOTS = "water_source_snapshots"

# The tables behind the dashboard; snapshots of the inventory only feed reports.
TABLE_NAMES = (WATER_SOURCES, GROUNDWATER, RAINFALL, STATIONS, ALERTS)


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()

# Raw layouts as an operational database delivers them.  Measures that the
# jobs coerce arrive as text.
RAW_SCHEMAS: dict[str, T.StructType] = {
    WATER_SOURCES: _fields(
        ("source_id", L), ("source_name", S), ("state", S), ("district", S),
        ("source_type", S), ("capacity_percent", S), ("latitude", D),
        ("longitude", D), ("updated_at", TS),
    ),
    GROUNDWATER: _fields(
        ("well_code", S), ("district_name", S), ("assessment_year", I),
        ("avg_depth_meters", S), ("extraction_pct", D), ("recharge_rate_mcm", D),
        ("loaded_at", TS),
    ),
    RAINFALL: _fields(
        ("rainfall_id", L), ("district_name", S), ("record_year", I),
        ("season", S), ("rainfall_cm", S), ("updated_at", TS),
    ),
    STATIONS: _fields(
        ("station_id", L), ("station_name", S), ("state_name", S),
        ("district_name", S), ("ph_level", S), ("dissolved_oxygen_mg_l", S),
        ("turbidity_ntu", D), ("status", S), ("last_reading_at", TS),
    ),
    ALERTS: _fields(
        ("alert_id", L), ("station_id", L), ("source_id", L), ("alert_type", S),
        ("alert_status", S), ("alert_value", D), ("message", S),
        ("raised_at", TS), ("received_at", TS),
    ),
    SNAPSHOTS: _fields(
        ("snapshot_id", L), ("source_id", L), ("snapshot_at", TS), ("source_name", S), ("state", S),
        ("district", S), ("source_type", S), ("capacity_percent", S), ("latitude", D), ("longitude", D),
        ("updated_at", TS),
    ),
}

# Measures stored as text that every job reads as numbers.
TEXT_MEASURES: dict[str, tuple[str, ...]] = {
    WATER_SOURCES: ("capacity_percent",),
    GROUNDWATER: ("avg_depth_meters",),
    RAINFALL: ("rainfall_cm",),
    STATIONS: ("ph_level", "dissolved_oxygen_mg_l"),
}

# Band edges (right-closed intervals) and their labels.
RISK_EDGES = (0.0, 30.0, 60.0, 100.0)
RISK_LABELS = ("Critical", "Moderate", "Good")
STRESS_EDGES = (0.0, 20.0, 40.0, 100.0)
STRESS_LABELS = ("Low", "Moderate", "High")
RAINFALL_EDGES = (0.0, 50.0, 150.0, 300.0, float("inf"))
RAINFALL_LABELS = ("Low", "Moderate", "High", "Extreme")

# Canonical menu values of the enumerations.
SEASONS = ("Winter", "Summer", "Monsoon", "Post-Monsoon")
STATION_STATUSES = ("Active", "Maintenance", "Inactive")
ALERT_STATUSES = ("CRITICAL", "WARNING", "INFO", "RESOLVED")

# Lines drawn on charts: capacity thresholds and the safe pH band.
CAPACITY_CRITICAL_LINE = 30.0
CAPACITY_WARNING_LINE = 60.0
PH_SAFE_LOW = 6.5
PH_SAFE_HIGH = 8.5

# Marker colours by capacity: below 30 red, below 60 orange, else green.
MARKER_RED_BELOW = 30.0
MARKER_ORANGE_BELOW = 60.0

# Default zoom of the map and the Web Mercator latitude limit.
DEFAULT_ZOOM = 6
MERCATOR_MAX_LAT = 85.05112878

# Seconds between automatic dashboard reloads.
REFRESH_SECONDS = 300
