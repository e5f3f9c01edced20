"""Reporting jobs over the raw tables: history, alerts, quality and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe import schemas
from hydroframe.operators import alerts as A
from hydroframe.operators import allocation, drought, hotspots, names, outlines, wells
from hydroframe.operators import history as H
from hydroframe.operators import quality as Q
from hydroframe.operators import snapshots as P
from hydroframe.operators import summaries as S
from hydroframe.plans import common
from hydroframe.plans.dashboard import filtered_groundwater, filtered_rainfall, filtered_sources
from hydroframe.functions import coerce_measure


def _latest(spark: SparkSession, d: str, latest_path: str | None = None) -> DataFrame:
    """De-duplicated groundwater: a published table if given, else derived from the raw loads."""
    if latest_path:
        return spark.read.parquet(latest_path).select(*H.GROUNDWATER_LATEST_COLUMNS)
    return H.groundwater_latest(common.raw(spark, d, schemas.GROUNDWATER))


def _rain_dedup(spark: SparkSession, d: str, dedup_path: str | None = None) -> DataFrame:
    """De-duplicated rainfall: a published table if given, else derived from the raw reports."""
    if dedup_path:
        return spark.read.parquet(dedup_path).select(*H.RAINFALL_DEDUP_COLUMNS)
    return H.rainfall_dedupe(common.raw(spark, d, schemas.RAINFALL))


def well_depth_slope(spark: SparkSession, d: str, latest_path: str | None = None) -> DataFrame:
    """Depth trend per observation well."""
    return H.well_depth_slope(_latest(spark, d, latest_path))


def groundwater_year_change(spark: SparkSession, d: str, latest_path: str | None = None) -> DataFrame:
    """Year-on-year change in mean depth per district."""
    return H.groundwater_year_change(_latest(spark, d, latest_path))


def district_year_water_balance(spark: SparkSession, d: str, latest_path: str | None = None,
        dedup_path: str | None = None) -> DataFrame:
    """Groundwater means beside rainfall totals per district and year."""
    return H.district_year_water_balance(_latest(spark, d, latest_path), _rain_dedup(spark, d, dedup_path))


def rainfall_anomaly(spark: SparkSession, d: str, dedup_path: str | None = None) -> DataFrame:
    """Seasonal rainfall against the district's long-term seasonal mean."""
    return H.rainfall_anomaly(_rain_dedup(spark, d, dedup_path))


def rainfall_season_pivot(spark: SparkSession, d: str) -> DataFrame:
    """Mean rainfall per district and year, one column per season."""
    return H.rainfall_season_pivot(common.raw(spark, d, schemas.RAINFALL))


def stress_by_district_year(spark: SparkSession, d: str) -> DataFrame:
    """Stress band counts per district and year."""
    return H.stress_by_district_year(common.raw(spark, d, schemas.GROUNDWATER))


def depth_forecast(spark: SparkSession, d: str, latest_path: str | None = None,
        dedup_path: str | None = None) -> DataFrame:
    """Next year's mean depth per district."""
    return H.depth_forecast(_latest(spark, d, latest_path), _rain_dedup(spark, d, dedup_path))


def alerts_by_station(spark: SparkSession, d: str) -> DataFrame:
    """Alert load per known station."""
    return A.alerts_by_station(common.alerts(spark, d), common.raw(spark, d, schemas.STATIONS))


def top_alerting_stations(spark: SparkSession, d: str) -> DataFrame:
    """The twenty stations with the most distinct alerts."""
    return A.top_alerting_stations(common.alerts(spark, d), common.raw(spark, d, schemas.STATIONS))


def critical_escalations(spark: SparkSession, d: str) -> DataFrame:
    """Alerts escalated to CRITICAL after a lower first status."""
    return A.critical_escalations(common.alerts(spark, d))


def late_alerts(spark: SparkSession, d: str) -> DataFrame:
    """Delay of each alert's first delivery."""
    return A.late_alerts(common.alerts(spark, d))


def low_storage_alert_check(spark: SparkSession, d: str) -> DataFrame:
    """Low-storage alerts against their source's current capacity."""
    return A.low_storage_alert_check(common.alerts(spark, d), common.sources(spark, d))


def state_scorecard(spark: SparkSession, d: str) -> DataFrame:
    """Storage, quality and critical alerts per state."""
    return A.state_scorecard(common.raw(spark, d, schemas.WATER_SOURCES), common.raw(spark, d, schemas.STATIONS),
                             common.alerts(spark, d))


def quality_report(spark: SparkSession, d: str) -> DataFrame:
    """NULL, NaN and unreadable-text counts per table and column."""
    out = None
    for name in schemas.TABLE_NAMES:
        one = Q.column_profile(common.raw(spark, d, name), name, schemas.TEXT_MEASURES.get(name, ()))
        out = one if out is None else out.unionByName(one)
    return out


def bad_measures(spark: SparkSession, d: str) -> DataFrame:
    """Every unreadable measure cell of the four measured tables."""
    out = None
    for name, measures in schemas.TEXT_MEASURES.items():
        _, bad = Q.split_measures(common.raw(spark, d, name), name, measures)
        out = bad if out is None else out.unionByName(bad)
    return out


def duplicate_loads_report(spark: SparkSession, d: str) -> DataFrame:
    """Rows stored more than once per table."""
    gw = common.raw(spark, d, schemas.GROUNDWATER)
    rain = common.raw(spark, d, schemas.RAINFALL)
    al = common.alerts(spark, d)
    return (Q.repeat_profile(gw, schemas.GROUNDWATER)
            .unionByName(Q.repeat_profile(rain, schemas.RAINFALL,
                                          ["district_name", "record_year", "season", "rainfall_cm"]))
            .unionByName(Q.repeat_profile(al, schemas.ALERTS, ["alert_id"])))


def district_name_variants(spark: SparkSession, d: str) -> DataFrame:
    """District spellings grouped by normal form."""
    names = None
    for table, col in ((schemas.WATER_SOURCES, "district"), (schemas.GROUNDWATER, "district_name"),
                       (schemas.RAINFALL, "district_name"), (schemas.STATIONS, "district_name")):
        one = common.raw(spark, d, table).select(F.col(col).alias("name"))
        names = one if names is None else names.unionByName(one)
    return Q.name_variants(names)


def capacity_rollup_state_type(spark: SparkSession, d: str) -> DataFrame:
    """Counts and mean capacity by state and type with subtotals."""
    return S.capacity_rollup_state_type(filtered_sources(spark, d))


def risk_by_state(spark: SparkSession, d: str) -> DataFrame:
    """Risk band counts and shares per state."""
    return S.risk_by_state(filtered_sources(spark, d))


def approx_capacity_median_by_state(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median capacity per state."""
    return S.approx_median_by(filtered_sources(spark, d), "state", "capacity_percent")


def approx_depth_quantiles_by_year(spark: SparkSession, d: str) -> DataFrame:
    """Approximate depth deciles per assessment year."""
    gw = common.raw(spark, d, schemas.GROUNDWATER)
    depth = coerce_measure(gw, "avg_depth_meters")
    rows = gw.select("assessment_year", depth.alias("depth")).where((F.col("depth") >= 0.0) & (F.col("depth") <= 100.0))
    return S.approx_quantiles_by(rows, "assessment_year", "depth")


def approx_wells_per_district(spark: SparkSession, d: str) -> DataFrame:
    """Approximate distinct wells per district."""
    return S.approx_distinct_by(common.raw(spark, d, schemas.GROUNDWATER), "district_name", "well_code", "n_wells")


def unsafe_ph_stations(spark: SparkSession, d: str) -> DataFrame:
    """Stations outside the safe pH band."""
    return S.unsafe_ph_stations(common.stations(spark, d))


def source_regions_kmeans(spark: SparkSession, d: str, k: int = 8) -> DataFrame:
    """Located filtered sources assigned to ``k`` regions."""
    from hydroframe.operators.regions import source_regions
    from hydroframe.plans.dashboard import geolocated_sources
    return source_regions(geolocated_sources(spark, d), k=k)


# Caller SQL of the sample report below: sources of one type per state, fuller than a bound.
SOURCES_OF_TYPE_BY_STATE_SQL = """
SELECT state, count(*) AS n_sources, avg(capacity_percent) AS avg_capacity
FROM water_sources
WHERE source_type = ? AND capacity_percent >= ?
GROUP BY state
"""


def run_sql_report(spark: SparkSession, d: str, source_type: str = "Reservoir", min_capacity: float = 0.0) -> DataFrame:
    """Caller SQL with positional parameters over the prepared tables."""
    from hydroframe.sources.sql import run_sql
    tables = {schemas.WATER_SOURCES: common.sources(spark, d), schemas.GROUNDWATER: common.groundwater(spark, d),
              schemas.RAINFALL: common.rainfall(spark, d), schemas.STATIONS: common.stations(spark, d),
              schemas.ALERTS: common.alerts(spark, d)}
    return run_sql(spark, SOURCES_OF_TYPE_BY_STATE_SQL, [source_type, min_capacity], tables)


def station_reading_staleness(spark: SparkSession, d: str) -> DataFrame:
    """Days since each station's last reading."""
    return S.station_reading_staleness(common.raw(spark, d, schemas.STATIONS))


def extraction_stage_by_district(spark: SparkSession, d: str, latest_path: str | None = None) -> DataFrame:
    """Stage of groundwater extraction per district."""
    return S.extraction_stage_by_district(_latest(spark, d, latest_path))


def open_alerts_by_type(spark: SparkSession, d: str) -> DataFrame:
    """Open alerts per type."""
    return A.open_alerts_by_type(common.alerts(spark, d))


def alert_resolution_times(spark: SparkSession, d: str) -> DataFrame:
    """Resolution of alerts per type."""
    return A.alert_resolution_times(common.alerts(spark, d))


def monsoon_departure(spark: SparkSession, d: str, dedup_path: str | None = None) -> DataFrame:
    """Monsoon rainfall departure classes per district and year."""
    return H.monsoon_departure(_rain_dedup(spark, d, dedup_path))


def source_capacity_change(spark: SparkSession, d: str) -> DataFrame:
    """Change in each source's capacity between consecutive inventory snapshots."""
    return P.source_capacity_change(common.raw(spark, d, schemas.SNAPSHOTS))


def alert_incidents(spark: SparkSession, d: str) -> DataFrame:
    """Alerts of each station or source grouped into incidents."""
    return A.alert_incidents(common.alerts(spark, d))


def rainfall_depth_response(spark: SparkSession, d: str) -> DataFrame:
    """How strongly each district's water table responds to the year's rainfall."""
    return H.rainfall_depth_response(filtered_groundwater(spark, d), filtered_rainfall(spark, d))


def district_watchlist(spark: SparkSession, d: str) -> DataFrame:
    """Districts with their storage, depth to water, rainfall and number of warnings."""
    return S.district_watchlist(filtered_sources(spark, d), filtered_groundwater(spark, d), filtered_rainfall(spark, d))


def alert_capacity_at_raise(spark: SparkSession, d: str) -> DataFrame:
    """Low-storage alerts beside their source's capacity when they were raised."""
    return P.alert_capacity_at_raise(common.alerts(spark, d), common.raw(spark, d, schemas.SNAPSHOTS))


def storage_outlook(spark: SparkSession, d: str) -> DataFrame:
    """Each source's chance of being critically low at the next snapshot."""
    return P.storage_outlook(common.raw(spark, d, schemas.SNAPSHOTS))


def alert_survival_curve(spark: SparkSession, d: str) -> DataFrame:
    """Share of alerts still open after each number of hours, per type."""
    return A.alert_survival_curve(common.alerts(spark, d))


def drought_index(spark: SparkSession, d: str, dedup_path: str | None = None) -> DataFrame:
    """Standardised precipitation index of each district, season and year."""
    return drought.drought_index(H.rainfall_anomaly(_rain_dedup(spark, d, dedup_path)))


def depth_series_filled(spark: SparkSession, d: str) -> DataFrame:
    """Yearly depth to water of each district, without gaps."""
    return H.depth_series_filled(filtered_groundwater(spark, d))


def groundwater_revisions(spark: SparkSession, d: str) -> DataFrame:
    """Each assessment year's mean depth as known at the end of each year."""
    return wells.groundwater_revisions(common.raw(spark, d, schemas.GROUNDWATER))


def well_depth_changepoints(spark: SparkSession, d: str) -> DataFrame:
    """Years in which an observation well's depth shifted for good."""
    return wells.depth_changepoints(common.raw(spark, d, schemas.GROUNDWATER))


def state_outlines(spark: SparkSession, d: str) -> DataFrame:
    """The convex outline of each state's mapped sources."""
    from hydroframe.plans.dashboard import geolocated_sources
    return outlines.state_outlines(geolocated_sources(spark, d))


def capacity_hotspots(spark: SparkSession, d: str) -> DataFrame:
    """Sources whose surroundings hold unusually little or much water."""
    from hydroframe.plans.dashboard import geolocated_sources
    return hotspots.capacity_hotspots(geolocated_sources(spark, d))


def similar_source_names(spark: SparkSession, d: str) -> DataFrame:
    """Source names of one district that differ by few letters."""
    return names.similar_source_names(common.raw(spark, d, schemas.WATER_SOURCES))


def backup_allocation(spark: SparkSession, d: str) -> DataFrame:
    """Backups assigned to critically low sources, each to one only."""
    from hydroframe.plans.dashboard import geolocated_sources
    return allocation.backup_allocation(geolocated_sources(spark, d))
