"""Dashboard jobs: default-filtered KPIs, charts, map data, searches and menus.

Each job loads the raw tables it needs, prepares them (numeric measures and
bands) and applies the default dashboard filters unless its purpose says
otherwise.  Filters on different tables are independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydroframe import schemas
from hydroframe.functions import format_measure
from hydroframe.operators import geo, metrics, nearest
from hydroframe.operators.filters import (
    GroundwaterSpec,
    RainfallSpec,
    SourceSpec,
    StationSpec,
    apply_filter,
    distinct_values,
    districts_in_state,
    filter_summary,
    search_groundwater,
    search_rainfall,
    search_sources,
    search_stations,
)
from hydroframe.plans import common
from hydroframe.sources.sinks import job_output_dir, write_table
from hydroframe.sources.tables import load_tables


def filtered_sources(spark: SparkSession, d: str, spec: SourceSpec = SourceSpec()) -> DataFrame:
    """Prepared sources passing the dashboard filter ``spec``."""
    return apply_filter(common.prepared_where(spark, d, schemas.WATER_SOURCES, spec), spec)


def filtered_rainfall(spark: SparkSession, d: str, spec: RainfallSpec = RainfallSpec()) -> DataFrame:
    """Prepared rainfall reports passing the dashboard filter ``spec``."""
    return apply_filter(common.prepared_where(spark, d, schemas.RAINFALL, spec), spec)


def filtered_groundwater(spark: SparkSession, d: str, spec: GroundwaterSpec = GroundwaterSpec()) -> DataFrame:
    """Prepared groundwater rows passing the dashboard filter ``spec``."""
    return apply_filter(common.prepared_where(spark, d, schemas.GROUNDWATER, spec), spec)


def filtered_stations(spark: SparkSession, d: str, spec: StationSpec = StationSpec()) -> DataFrame:
    """Prepared stations passing the dashboard filter ``spec``."""
    return apply_filter(common.prepared_where(spark, d, schemas.STATIONS, spec), spec)


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five headline KPIs over the default-filtered tables (not written)."""
    return metrics.kpi_overview(filtered_sources(spark, tables_dir), filtered_rainfall(spark, tables_dir),
                                filtered_groundwater(spark, tables_dir))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship job: load, clean and filter the tables, publish the KPI row.

    The one-row table is written under the shared folder and returned as
    read back from storage.
    """
    return write_table(kpis(spark, tables_dir).coalesce(1), job_output_dir(spark, "dashboard_kpis"))


def kpi_display_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI row as the report text the dashboard shows."""
    return kpis(spark, tables_dir).select(
        format_measure("total_sources", 0, grouping=True).alias("total_sources_text"),
        format_measure("avg_capacity", 1, "%").alias("avg_capacity_text"),
        F.col("critical_sources").cast(T.StringType()).alias("critical_sources_text"),
        format_measure("total_rainfall", 0, " cm").alias("total_rainfall_text"),
        format_measure("avg_groundwater_depth", 1, " m").alias("avg_depth_text"),
    )


def source_type_counts(spark: SparkSession, d: str) -> DataFrame:
    """Source type pie: filtered sources per type with shares."""
    return metrics.source_type_counts(filtered_sources(spark, d))


def stress_counts(spark: SparkSession, d: str) -> DataFrame:
    """Filtered groundwater rows per stress band."""
    return metrics.stress_counts(filtered_groundwater(spark, d))


def risk_counts(spark: SparkSession, d: str) -> DataFrame:
    """Filtered sources per risk band."""
    return metrics.risk_counts(filtered_sources(spark, d))


def rainfall_by_season(spark: SparkSession, d: str) -> DataFrame:
    """Mean rainfall per season over filtered reports."""
    return metrics.rainfall_by_season(filtered_rainfall(spark, d))


def rainfall_trend(spark: SparkSession, d: str) -> DataFrame:
    """Mean rainfall per year over filtered reports."""
    return metrics.rainfall_trend(filtered_rainfall(spark, d))


def groundwater_trend(spark: SparkSession, d: str) -> DataFrame:
    """Mean depth per assessment year over filtered rows."""
    return metrics.groundwater_trend(filtered_groundwater(spark, d))


def capacity_histogram(spark: SparkSession, d: str) -> DataFrame:
    """Capacity distribution of filtered sources in twenty bins."""
    return metrics.capacity_histogram(filtered_sources(spark, d))


def ph_histogram(spark: SparkSession, d: str) -> DataFrame:
    """pH distribution of filtered stations in twenty bins."""
    return metrics.ph_histogram(filtered_stations(spark, d))


def water_quality_summary(spark: SparkSession, d: str) -> DataFrame:
    """Quality summary of filtered stations."""
    return metrics.water_quality_summary(filtered_stations(spark, d))


def alert_counts(spark: SparkSession, d: str) -> DataFrame:
    """CRITICAL and WARNING deliveries in the alert feed."""
    return metrics.alert_counts(common.alerts(spark, d))


def top_states_by_capacity(spark: SparkSession, d: str) -> DataFrame:
    """The ten states with the fullest filtered sources."""
    return metrics.top_states_by_capacity(filtered_sources(spark, d))


def station_preview(spark: SparkSession, d: str, n: int = 50) -> DataFrame:
    """The first ``n`` filtered stations by name."""
    return metrics.station_preview(filtered_stations(spark, d), n)


def extraction_vs_recharge(spark: SparkSession, d: str) -> DataFrame:
    """Extraction against recharge points of filtered groundwater rows."""
    return metrics.extraction_vs_recharge(filtered_groundwater(spark, d))


def list_alerts(spark: SparkSession, d: str) -> DataFrame:
    """The alert feed as stored."""
    return metrics.list_alerts(common.alerts(spark, d))


def filter_sources(spark: SparkSession, d: str) -> DataFrame:
    """Sources passing the default dashboard filter."""
    return filtered_sources(spark, d)


def filter_rainfall(spark: SparkSession, d: str) -> DataFrame:
    """Rainfall reports passing the default dashboard filter."""
    return filtered_rainfall(spark, d)


def filter_groundwater(spark: SparkSession, d: str) -> DataFrame:
    """Groundwater rows passing the default dashboard filter."""
    return filtered_groundwater(spark, d)


def filter_stations(spark: SparkSession, d: str) -> DataFrame:
    """Stations passing the default dashboard filter."""
    return filtered_stations(spark, d)


def search_sources_job(spark: SparkSession, d: str, spec: SourceSpec = SourceSpec(),
        limit: int | None = None) -> DataFrame:
    """Sources matching ``spec``, fullest first, numbered."""
    return search_sources(common.prepared_where(spark, d, schemas.WATER_SOURCES, spec, "search"), spec, limit)


def search_rainfall_job(spark: SparkSession, d: str, spec: RainfallSpec = RainfallSpec(),
        limit: int | None = None) -> DataFrame:
    """Rainfall reports matching ``spec``, newest and wettest first, numbered."""
    return search_rainfall(common.prepared_where(spark, d, schemas.RAINFALL, spec, "search"), spec, limit)


def search_groundwater_job(spark: SparkSession, d: str, spec: GroundwaterSpec = GroundwaterSpec(),
        limit: int | None = None) -> DataFrame:
    """Groundwater rows matching ``spec``, newest and deepest first, numbered."""
    return search_groundwater(common.prepared_where(spark, d, schemas.GROUNDWATER, spec, "search"), spec, limit)


def search_stations_job(spark: SparkSession, d: str, spec: StationSpec = StationSpec(),
        limit: int | None = None) -> DataFrame:
    """Stations matching ``spec`` by name, numbered."""
    return search_stations(common.prepared_where(spark, d, schemas.STATIONS, spec, "search"), spec, limit)


def filter_summary_job(spark: SparkSession, d: str, source_spec=SourceSpec(), rainfall_spec=RainfallSpec(),
                       groundwater_spec=GroundwaterSpec(), station_spec=StationSpec()) -> DataFrame:
    """Active filters and stored and matched rows of the four filtered tables."""
    return filter_summary([
        (schemas.WATER_SOURCES, common.sources(spark, d), source_spec),
        (schemas.RAINFALL, common.rainfall(spark, d), rainfall_spec),
        (schemas.GROUNDWATER, common.groundwater(spark, d), groundwater_spec),
        (schemas.STATIONS, common.stations(spark, d), station_spec),
    ])


def geolocated_sources(spark: SparkSession, d: str) -> DataFrame:
    """Filtered sources with both coordinates."""
    return geo.geolocated(filtered_sources(spark, d))


def nearest_backup_source(spark: SparkSession, d: str) -> DataFrame:
    """The nearest well-filled source of every critically low one."""
    return nearest.nearest_backup_source(geolocated_sources(spark, d))


def map_markers(spark: SparkSession, d: str) -> DataFrame:
    """One coloured, labelled marker per located filtered source."""
    return geo.map_markers(geolocated_sources(spark, d))


def map_center(spark: SparkSession, d: str) -> DataFrame:
    """Mean position of the located filtered sources."""
    return geo.map_center(geolocated_sources(spark, d))


def map_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Share of filtered sources that can be placed on the map."""
    return geo.map_coverage(filtered_sources(spark, d))


def marker_clusters(spark: SparkSession, d: str) -> DataFrame:
    """Located filtered sources per 80-pixel grid cell at zoom 6."""
    return geo.marker_clusters(geolocated_sources(spark, d))


def density_grid(spark: SparkSession, d: str) -> DataFrame:
    """Located filtered sources per 15-pixel heat cell at zoom 6."""
    return geo.density_grid(geolocated_sources(spark, d))


_MENUS = {
    schemas.WATER_SOURCES: ("state", "district", "source_type"),
    schemas.RAINFALL: ("district_name",),
    schemas.GROUNDWATER: ("district_name",),
    schemas.STATIONS: ("state_name", "district_name"),
}


def filter_options(spark: SparkSession, d: str) -> DataFrame:
    """Distinct stored values offered by every equality filter menu.

    One scan per table: the menu columns are stacked into (column, value)
    pairs, de-duplicated, and numbered within each column.
    """
    out = None
    for table, cols in _MENUS.items():
        raw = common.raw(spark, d, table)
        pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
        values = (raw.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, value)")
                  .where(F.col("value").isNotNull()).distinct())
        w = Window.partitionBy("column_name").orderBy("value")
        one = values.select(F.lit(table).alias("table_name"), "column_name", "value",
                            F.row_number().over(w).cast(T.IntegerType()).alias("position"))
        out = one if out is None else out.unionByName(one)
    return out


def distinct_years(spark: SparkSession, d: str) -> DataFrame:
    """Years offered by the two year menus, newest first."""
    out = None
    for table, col in ((schemas.RAINFALL, "record_year"), (schemas.GROUNDWATER, "assessment_year")):
        one = distinct_values(common.raw(spark, d, table), col, descending=True).select(
            F.lit(table).alias("table_name"), F.col("value").cast(T.IntegerType()).alias("year"), "position")
        out = one if out is None else out.unionByName(one)
    return out


def districts_in_state_job(spark: SparkSession, d: str, state: str | None = None) -> DataFrame:
    """Districts offered for sources and for stations once ``state`` is chosen."""
    out = None
    for table, scol, dcol in ((schemas.WATER_SOURCES, "state", "district"),
                              (schemas.STATIONS, "state_name", "district_name")):
        one = districts_in_state(common.raw(spark, d, table), scol, dcol, state).select(
            F.lit(table).alias("table_name"), F.col("value").alias("district"), "position")
        out = one if out is None else out.unionByName(one)
    return out


def scan_groundwater(spark: SparkSession, d: str) -> DataFrame:
    """The groundwater table exactly as stored."""
    from hydroframe.sources.tables import scan_table
    return scan_table(spark, d, schemas.GROUNDWATER)


def load_all_tables(spark: SparkSession, d: str, on_error: str = "raise") -> DataFrame:
    """Row and column counts of the five tables loaded as one set."""
    tables = load_tables(spark, d, on_error=on_error)
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast(T.IntegerType()).alias("n_columns"))
        out = one if out is None else out.unionByName(one)
    return out
