"""Jobs that write maintained tables: de-duplicated history, quarantines, partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydroframe import schemas
from hydroframe.operators import alerts as A
from hydroframe.operators import history as H
from hydroframe.operators import quality as Q
from hydroframe.operators.maintenance import (
    KeyedUpsertTable,
    merge_into_year_partitions,
    rows_per_year,
    write_by_year,
)
from hydroframe.operators.prepare import prepare_water_sources
from hydroframe.operators.snapshots import source_history as history_of_sources
from hydroframe.operators.well_counts import daily_summaries, wells_by_month
from hydroframe.operators.wells import judged_readings
from hydroframe.plans import common
from hydroframe.plans.reports import bad_measures
from hydroframe.sources.sinks import job_output_dir, write_table


def groundwater_latest(spark: SparkSession, d: str) -> DataFrame:
    """Write the de-duplicated groundwater table (one row per well and year)."""
    latest = H.groundwater_latest(common.raw(spark, d, schemas.GROUNDWATER))
    # partitioned by year, so year filters prune and later loads rewrite only their years
    return write_table(latest, job_output_dir(spark, "groundwater_latest"), ["assessment_year"])


def merge_groundwater_loads_into(spark: SparkSession, table_path: str, raw_loads: DataFrame) -> DataFrame:
    """Merge a batch of raw groundwater loads into a published de-duplicated table.

    Only the assessment years present in the batch are read and rewritten; the
    later load of a well and year wins.
    """
    incoming = H.groundwater_latest(raw_loads)
    return merge_into_year_partitions(spark, table_path, incoming, ["well_code", "assessment_year"], "loaded_at",
                                      "assessment_year")


def rainfall_dedupe(spark: SparkSession, d: str) -> DataFrame:
    """Write rainfall reports with copies loaded under new ids removed."""
    dedup = H.rainfall_dedupe(common.raw(spark, d, schemas.RAINFALL))
    return write_table(dedup, job_output_dir(spark, "rainfall_dedupe"), ["record_year"])


def validated_measures(spark: SparkSession, d: str, out_dir: str | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """The measured tables with numeric measures, and a table of the texts that are no numbers.

    An unreadable or missing measure is NULL in the first.  Everything is
    written under ``out_dir`` (a new folder by default) and returned as read back.
    """
    base = out_dir or job_output_dir(spark, "measure_quarantine")
    good = {name: write_table(Q.split_measures(common.raw(spark, d, name), name, measures)[0], f"{base}/{name}")
            for name, measures in schemas.TEXT_MEASURES.items()}
    return good, write_table(bad_measures(spark, d), f"{base}/quarantine")


def quarantine_bad_measures(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Set unreadable measures aside and pass the rest on as numbers; return the bad texts with their counts."""
    _, quarantine = validated_measures(spark, d, out_dir)
    return Q.bad_value_counts(quarantine)


def validated_alert_feed(spark: SparkSession, d: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split the feed into (accepted deliveries, quarantined deliveries with reason).

    Both are written under ``out_dir`` (a new folder by default) and returned
    as read back.
    """
    judged = A.validate_alert_feed(common.alerts(spark, d), common.raw(spark, d, schemas.STATIONS),
                                   common.raw(spark, d, schemas.WATER_SOURCES))
    base = out_dir or job_output_dir(spark, "alert_feed_validation")
    # Rebalanced on the reason, so the large group of accepted rows is split
    # into files of the advisory size and each reason gets few files.
    judged.hint("rebalance", "reason").write.mode("overwrite").partitionBy("reason").parquet(f"{base}/judged")
    stored = spark.read.parquet(f"{base}/judged")
    accepted = stored.where(stored.reason.isNull()).drop("reason")
    quarantined = stored.where(stored.reason.isNotNull())
    return accepted, quarantined


def alert_feed_validation(spark: SparkSession, d: str) -> DataFrame:
    """Quarantined alert deliveries with the reason they failed."""
    _, quarantined = validated_alert_feed(spark, d)
    return quarantined.select("alert_id", "received_at", "reason")


def write_history_by_year(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Write prepared groundwater and rainfall partitioned by year; rows per year."""
    base = out_dir or job_output_dir(spark, "history_by_year")
    gw_path, rain_path = f"{base}/{schemas.GROUNDWATER}", f"{base}/{schemas.RAINFALL}"
    write_by_year(common.groundwater(spark, d), gw_path, "assessment_year")
    write_by_year(common.rainfall(spark, d), rain_path, "record_year")
    return (rows_per_year(spark, gw_path, "assessment_year", schemas.GROUNDWATER)
            .unionByName(rows_per_year(spark, rain_path, "record_year", schemas.RAINFALL)))


def source_upsert_table(spark: SparkSession, path: str) -> KeyedUpsertTable:
    """The prepared source table, merged by ``source_id`` with the newest update winning."""
    return KeyedUpsertTable(spark, path, "source_id", "updated_at")


def merge_source_batch(table: KeyedUpsertTable, raw_batch: DataFrame, batch_id: int) -> None:
    """Prepare a raw batch of ``water_sources`` rows and merge it into ``table``."""
    table.merge(prepare_water_sources(raw_batch), batch_id)


def sources_upsert(spark: SparkSession, d: str, out_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Merge the stored sources as one batch into the source table under ``out_dir``; return the table."""
    table = source_upsert_table(spark, out_dir or job_output_dir(spark, "sources_upsert"))
    merge_source_batch(table, common.raw(spark, d, schemas.WATER_SOURCES), batch_id)
    return table.read()


def read_history(spark: SparkSession, history_dir: str, table: str) -> DataFrame:
    """A prepared history table written by :func:`write_history_by_year`.

    Its rows are already numeric and banded, and filters on the year column
    prune whole partitions, so dashboard filters over it read only the years
    they ask for.
    """
    return spark.read.parquet(f"{history_dir.rstrip('/')}/{table}")


def filtered_groundwater_history(spark: SparkSession, history_dir: str, spec) -> DataFrame:
    """The dashboard groundwater filter over the year-partitioned prepared history."""
    from hydroframe.operators.filters import apply_filter
    return apply_filter(read_history(spark, history_dir, schemas.GROUNDWATER), spec)


def source_history(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Write the dated versions of every source's name, place, type and position."""
    history = history_of_sources(common.raw(spark, d, schemas.SNAPSHOTS))
    return write_table(history, out_dir or job_output_dir(spark, "source_history"))


def checked_readings(spark: SparkSession, d: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Well readings that fit the well's other years, and a quarantine table of those that don't.

    Both are written under ``out_dir`` (a new folder by default) and returned
    as read back.
    """
    base = out_dir or job_output_dir(spark, "well_readings")
    judged = write_table(judged_readings(common.raw(spark, d, schemas.GROUNDWATER)), base, ["suspect"])
    suspect = judged["suspect"].cast("boolean")
    return judged.where(~suspect).drop("suspect"), judged.where(suspect).drop("suspect")


def suspect_well_readings(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Set aside depth readings that hardly fit the same well's other years."""
    return checked_readings(spark, d, out_dir)[1]


def wells_seen_between(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Write a summary per load date, and count each month's and year's distinct wells from the summaries."""
    summaries = daily_summaries(common.raw(spark, d, schemas.GROUNDWATER))
    return wells_by_month(write_table(summaries, out_dir or job_output_dir(spark, "daily_wells")))
