"""Catalogue of the jobs by name, and a command line to run one.

    python -m hydroframe NAME TABLES_DIR [OUTPUT_DIR]

runs job NAME over the Parquet tables in TABLES_DIR and writes its result
to OUTPUT_DIR (or shows the first rows).

    python -m hydroframe --refresh-every SECONDS TABLES_DIR OUTPUT_DIR

rebuilds every dashboard result from the tables every SECONDS seconds and
writes each under OUTPUT_DIR/<result>, until stopped.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hydroframe.plans import dashboard, maintenance, prepare, refresh, reports, streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "dashboard_kpis": dashboard.dashboard_kpis,
    "kpi_display_text": dashboard.kpi_display_text,
    "source_type_counts": dashboard.source_type_counts,
    "stress_counts": dashboard.stress_counts,
    "risk_counts": dashboard.risk_counts,
    "rainfall_by_season": dashboard.rainfall_by_season,
    "rainfall_trend": dashboard.rainfall_trend,
    "groundwater_trend": dashboard.groundwater_trend,
    "capacity_histogram": dashboard.capacity_histogram,
    "ph_histogram": dashboard.ph_histogram,
    "water_quality_summary": dashboard.water_quality_summary,
    "alert_counts": dashboard.alert_counts,
    "filter_sources": dashboard.filter_sources,
    "filter_rainfall": dashboard.filter_rainfall,
    "filter_groundwater": dashboard.filter_groundwater,
    "filter_stations": dashboard.filter_stations,
    "search_sources": dashboard.search_sources_job,
    "search_rainfall": dashboard.search_rainfall_job,
    "search_groundwater": dashboard.search_groundwater_job,
    "search_stations": dashboard.search_stations_job,
    "top_states_by_capacity": dashboard.top_states_by_capacity,
    "station_preview": dashboard.station_preview,
    "filter_summary": dashboard.filter_summary_job,
    "geolocated_sources": dashboard.geolocated_sources,
    "map_markers": dashboard.map_markers,
    "nearest_backup_source": dashboard.nearest_backup_source,
    "map_center": dashboard.map_center,
    "map_coverage": dashboard.map_coverage,
    "marker_clusters": dashboard.marker_clusters,
    "density_grid": dashboard.density_grid,
    "extraction_vs_recharge": dashboard.extraction_vs_recharge,
    "list_alerts": dashboard.list_alerts,
    "filter_options": dashboard.filter_options,
    "distinct_years": dashboard.distinct_years,
    "districts_in_state": dashboard.districts_in_state_job,
    "scan_table": dashboard.scan_groundwater,
    "load_all_tables": dashboard.load_all_tables,
    "prepare_water_sources": prepare.prepare_water_sources,
    "prepare_groundwater": prepare.prepare_groundwater,
    "prepare_rainfall": prepare.prepare_rainfall,
    "prepare_stations": prepare.prepare_stations,
    "groundwater_latest": maintenance.groundwater_latest,
    "rainfall_dedupe": maintenance.rainfall_dedupe,
    "quarantine_bad_measures": maintenance.quarantine_bad_measures,
    "alert_feed_validation": maintenance.alert_feed_validation,
    "sources_upsert": maintenance.sources_upsert,
    "write_history_by_year": maintenance.write_history_by_year,
    "well_depth_slope": reports.well_depth_slope,
    "groundwater_year_change": reports.groundwater_year_change,
    "district_year_water_balance": reports.district_year_water_balance,
    "rainfall_anomaly": reports.rainfall_anomaly,
    "rainfall_season_pivot": reports.rainfall_season_pivot,
    "stress_by_district_year": reports.stress_by_district_year,
    "depth_forecast": reports.depth_forecast,
    "alerts_by_station": reports.alerts_by_station,
    "top_alerting_stations": reports.top_alerting_stations,
    "critical_escalations": reports.critical_escalations,
    "late_alerts": reports.late_alerts,
    "low_storage_alert_check": reports.low_storage_alert_check,
    "state_scorecard": reports.state_scorecard,
    "quality_report": reports.quality_report,
    "duplicate_loads_report": reports.duplicate_loads_report,
    "district_name_variants": reports.district_name_variants,
    "capacity_rollup_state_type": reports.capacity_rollup_state_type,
    "risk_by_state": reports.risk_by_state,
    "approx_capacity_median_by_state": reports.approx_capacity_median_by_state,
    "approx_depth_quantiles_by_year": reports.approx_depth_quantiles_by_year,
    "approx_wells_per_district": reports.approx_wells_per_district,
    "unsafe_ph_stations": reports.unsafe_ph_stations,
    "station_reading_staleness": reports.station_reading_staleness,
    "extraction_stage_by_district": reports.extraction_stage_by_district,
    "open_alerts_by_type": reports.open_alerts_by_type,
    "alert_resolution_times": reports.alert_resolution_times,
    "monsoon_departure": reports.monsoon_departure,
    "source_regions_kmeans": reports.source_regions_kmeans,
    "run_sql": reports.run_sql_report,
    "alerts_stream_ingest": streams.alerts_stream_ingest,
    "alert_status_stream_counts": streams.alert_status_stream_counts,
    "alerts_hourly_stream": streams.alerts_hourly_stream,
    "dashboard_refresh": refresh.dashboard_refresh,
    "source_history": maintenance.source_history,
    "source_capacity_change": reports.source_capacity_change,
    "alert_incidents": reports.alert_incidents,
    "rainfall_depth_response": reports.rainfall_depth_response,
    "district_watchlist": reports.district_watchlist,
    "dashboard_values": refresh.dashboard_values,
    "alert_capacity_at_raise": reports.alert_capacity_at_raise,
    "backup_allocation": reports.backup_allocation,
    "drought_index": reports.drought_index,
    "well_depth_changepoints": reports.well_depth_changepoints,
    "capacity_hotspots": reports.capacity_hotspots,
    "alert_survival_curve": reports.alert_survival_curve,
    "similar_source_names": reports.similar_source_names,
    "state_outlines": reports.state_outlines,
    "wells_seen_between": maintenance.wells_seen_between,
    "depth_series_filled": reports.depth_series_filled,
    "groundwater_revisions": reports.groundwater_revisions,
    "storage_outlook": reports.storage_outlook,
    "suspect_well_readings": maintenance.suspect_well_readings,
}


def main(argv: list[str]) -> int:
    """Run the command line; returns the exit status."""
    if len(argv) == 4 and argv[0] == "--refresh-every":
        from hydroframe.session import build_session
        refresh.refresh_forever(build_session(), argv[2], argv[3], float(argv[1]))
        return 0
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__)
        print("jobs:", ", ".join(sorted(JOBS)))
        return 2
    from hydroframe.session import build_session
    spark = build_session()
    result = JOBS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        result.write.mode("overwrite").parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


def cli() -> None:
    """Console entry point."""
    sys.exit(main(sys.argv[1:]))


if __name__ == "__main__":
    cli()
