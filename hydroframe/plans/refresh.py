"""The dashboard refresh loop: reload every table and recompute every result.

A reload re-resolves the table files, so rows added, changed or deleted since
the last load show in the next results.  Results are lazy DataFrames; a
caller collects or writes the ones it displays.
"""

from __future__ import annotations

import functools
import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.functions import add_report_stamp
from hydroframe.operators import geo, metrics
from hydroframe.plans import common, dashboard
from hydroframe.schemas import REFRESH_SECONDS
from hydroframe.sources.sinks import job_output_dir, write_table

# The results the dashboard shows.
DASHBOARD_RESULTS = (
    "kpis", "source_type_counts", "stress_counts", "risk_counts", "rainfall_by_season", "rainfall_trend",
    "groundwater_trend", "capacity_histogram", "ph_histogram", "water_quality_summary", "alert_counts",
    "top_states_by_capacity", "station_preview", "filter_summary", "map_markers", "map_center", "map_coverage",
    "marker_clusters", "density_grid", "extraction_vs_recharge", "list_alerts",
)


def build_results(spark: SparkSession, tables_dir: str, sources: DataFrame | None = None,
                  stations: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every dashboard result, from default-filtered tables.

    ``sources`` and ``stations`` (default-filtered) may be passed in already
    persisted: a dozen results read them.
    """
    src = sources if sources is not None else dashboard.filtered_sources(spark, tables_dir)
    wq = stations if stations is not None else dashboard.filtered_stations(spark, tables_dir)
    rain = dashboard.filtered_rainfall(spark, tables_dir)
    gw = dashboard.filtered_groundwater(spark, tables_dir)
    alerts = common.alerts(spark, tables_dir)
    located = geo.geolocated(src)
    return {
        "kpis": metrics.kpi_overview(src, rain, gw),
        "source_type_counts": metrics.source_type_counts(src),
        "stress_counts": metrics.stress_counts(gw),
        "risk_counts": metrics.risk_counts(src),
        "rainfall_by_season": metrics.rainfall_by_season(rain),
        "rainfall_trend": metrics.rainfall_trend(rain),
        "groundwater_trend": metrics.groundwater_trend(gw),
        "capacity_histogram": metrics.capacity_histogram(src),
        "ph_histogram": metrics.ph_histogram(wq),
        "water_quality_summary": metrics.water_quality_summary(wq),
        "alert_counts": metrics.alert_counts(alerts),
        "top_states_by_capacity": metrics.top_states_by_capacity(src),
        "station_preview": metrics.station_preview(wq),
        "filter_summary": dashboard.filter_summary_job(spark, tables_dir),
        "map_markers": geo.map_markers(located),
        "map_center": geo.map_center(located),
        "map_coverage": geo.map_coverage(src),
        "marker_clusters": geo.marker_clusters(located),
        "density_grid": geo.density_grid(located),
        "extraction_vs_recharge": metrics.extraction_vs_recharge(gw),
        "list_alerts": metrics.list_alerts(alerts),
    }


class DashboardRefresher:
    """Recomputes the dashboard results on demand or every ``interval_s`` seconds.

    The filtered source and station tables feed most results, so each cycle
    persists them (memory, spilling to disk) and releases the previous
    cycle's copies; nothing else in the session's cache is touched.  The
    large groundwater and rainfall tables are not cached.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, interval_s: float = REFRESH_SECONDS):
        self.spark = spark
        self.tables_dir = tables_dir
        self.interval_s = interval_s
        self.loaded_at: float | None = None
        self.refreshed_at_utc: datetime | None = None
        self._results: dict[str, DataFrame] = {}
        self._persisted: list[DataFrame] = []

    def close(self) -> None:
        """Release the tables this refresher persisted."""
        for df in self._persisted:
            df.unpersist()
        self._persisted = []

    def refresh(self) -> dict[str, DataFrame]:
        """Reload the tables and rebuild every result now."""
        self.close()
        src = dashboard.filtered_sources(self.spark, self.tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
        wq = dashboard.filtered_stations(self.spark, self.tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted = [src, wq]
        self._results = build_results(self.spark, self.tables_dir, src, wq)
        self.loaded_at = time.monotonic()
        self.refreshed_at_utc = datetime.now(timezone.utc)
        return self._results

    def results(self) -> dict[str, DataFrame]:
        """Current results, reloaded first if older than the interval."""
        if self.loaded_at is None or time.monotonic() - self.loaded_at >= self.interval_s:
            return self.refresh()
        return self._results

    def run(self, publish: Callable[[dict[str, DataFrame]], None], cycles: int | None = None) -> None:
        """Refresh and ``publish`` every interval; stop after ``cycles`` if given."""
        done, due = 0, time.monotonic()
        try:
            while cycles is None or done < cycles:
                publish(self.refresh())
                done += 1
                if cycles is None or done < cycles:
                    due += self.interval_s
                    time.sleep(max(0.0, due - time.monotonic()))
        finally:
            self.close()


def result_sizes(results: dict[str, DataFrame]) -> DataFrame:
    """One row per result: its name and row count, computed on the cluster."""
    out = None
    for name, df in results.items():
        one = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("result"), "n_rows")
        out = one if out is None else out.unionByName(one)
    return out


def publish_results(results: dict[str, DataFrame], out_dir: str) -> None:
    """Write every result under ``out_dir/<name>``, replacing the previous cycle's."""
    for name, df in results.items():
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")


def refresh_forever(spark: SparkSession, tables_dir: str, out_dir: str, interval_s: float = REFRESH_SECONDS,
                    cycles: int | None = None) -> None:
    """Entry point of a dashboard backend: rebuild and publish every result each interval."""
    DashboardRefresher(spark, tables_dir, interval_s).run(lambda r: publish_results(r, out_dir), cycles)


# The small results with one row per key: the result, its key column and its value.
KEYED_VALUES = (
    ("source_type_counts", "source_type", "n"), ("risk_counts", "risk_level", "n"), ("stress_counts", "stress_level", "n"),
    ("rainfall_by_season", "season", "avg_rainfall_cm"), ("rainfall_trend", "record_year", "avg_rainfall_cm"),
    ("groundwater_trend", "assessment_year", "avg_depth_meters"), ("top_states_by_capacity", "state", "avg_capacity"),
    ("capacity_histogram", "bin", "n"), ("ph_histogram", "bin", "n"),
)
# The results of one row, whose columns are the keys.
ONE_ROW_VALUES = ("kpis", "water_quality_summary", "alert_counts", "map_center", "map_coverage")


def result_values(results: dict[str, DataFrame]) -> DataFrame:
    """The small dashboard results as one table of result, key and value."""
    parts = [results[name].select(F.lit(name).alias("result"), F.col(key).cast("string").alias("key"),
                                  F.col(value).cast("double").alias("value")) for name, key, value in KEYED_VALUES]
    for name in ONE_ROW_VALUES:
        one = results[name]
        cells = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("double").alias("value")) for c in one.columns])
        parts.append(one.select(F.lit("dashboard_kpis" if name == "kpis" else name).alias("result"), F.inline(cells)))
    return functools.reduce(DataFrame.unionByName, parts)


def dashboard_values(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reload the tables and publish every small dashboard result as result, key and value.

    The table is written to ``out_dir`` (a new folder by default), replacing the one before.
    """
    refresher = DashboardRefresher(spark, tables_dir)
    try:
        values = result_values(refresher.refresh())
        return write_table(values.coalesce(1), out_dir or job_output_dir(spark, "dashboard_values"))
    finally:
        refresher.close()


def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One on-demand refresh: every dashboard result rebuilt and published.

    Each result is written under ``out_dir`` (a new folder by default).  Returns
    the small ones' values and every result's number of rows, as result, key
    and value, with the time of the refresh.
    """
    out_dir = out_dir or job_output_dir(spark, "dashboard_refresh")
    refresher = DashboardRefresher(spark, tables_dir)
    refresher.run(lambda results: publish_results(results, out_dir), cycles=1)
    published = {name: spark.read.parquet(f"{out_dir.rstrip('/')}/{name}") for name in DASHBOARD_RESULTS}
    sizes = result_sizes(published).select("result", F.lit("n_rows").alias("key"), F.col("n_rows").cast("double").alias("value"))
    return add_report_stamp(result_values(published).unionByName(sizes), refresher.refreshed_at_utc, "refreshed_at")
