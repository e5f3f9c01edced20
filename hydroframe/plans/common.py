"""Shared steps of the jobs: loading and preparing each table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydroframe import schemas
from hydroframe.operators.prepare import (
    prepare_groundwater,
    prepare_rainfall,
    prepare_stations,
    prepare_water_sources,
)
from hydroframe.sources.tables import read_table

_PREPARE = {
    schemas.WATER_SOURCES: prepare_water_sources,
    schemas.GROUNDWATER: prepare_groundwater,
    schemas.RAINFALL: prepare_rainfall,
    schemas.STATIONS: prepare_stations,
}


def raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` as stored, conformed to its declared schema."""
    return read_table(spark, tables_dir, name)


def prepared(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` cleaned and banded."""
    df = raw(spark, tables_dir, name)
    return _PREPARE[name](df) if name in _PREPARE else df


def prepared_where(spark: SparkSession, tables_dir: str, name: str, spec, mode: str = "dashboard") -> DataFrame:
    """Prepared table with the spec's raw-column predicates pushed into the scan.

    The caller still applies the exact filter or search on the result.
    """
    from hydroframe.operators.filters import raw_prefilter
    df = raw_prefilter(raw(spark, tables_dir, name), spec, mode)
    return _PREPARE[name](df) if name in _PREPARE else df


def sources(spark: SparkSession, d: str) -> DataFrame:
    """Prepared water sources."""
    return prepared(spark, d, schemas.WATER_SOURCES)


def groundwater(spark: SparkSession, d: str) -> DataFrame:
    """Prepared groundwater assessments."""
    return prepared(spark, d, schemas.GROUNDWATER)


def rainfall(spark: SparkSession, d: str) -> DataFrame:
    """Prepared rainfall reports."""
    return prepared(spark, d, schemas.RAINFALL)


def stations(spark: SparkSession, d: str) -> DataFrame:
    """Prepared quality stations."""
    return prepared(spark, d, schemas.STATIONS)


def alerts(spark: SparkSession, d: str) -> DataFrame:
    """The alert feed as stored."""
    return raw(spark, d, schemas.ALERTS)
