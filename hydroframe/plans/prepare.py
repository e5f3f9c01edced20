"""Jobs that publish the prepared (cleaned and banded) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydroframe import schemas
from hydroframe.plans import common
from hydroframe.sources.sinks import job_output_dir, write_table


def _publish(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return write_table(common.prepared(spark, tables_dir, name), job_output_dir(spark, f"prepared_{name}"))


def prepare_water_sources(spark: SparkSession, d: str) -> DataFrame:
    """Publish the cleaned source table."""
    return _publish(spark, d, schemas.WATER_SOURCES)


def prepare_groundwater(spark: SparkSession, d: str) -> DataFrame:
    """Publish the cleaned groundwater table."""
    return _publish(spark, d, schemas.GROUNDWATER)


def prepare_rainfall(spark: SparkSession, d: str) -> DataFrame:
    """Publish the cleaned rainfall table."""
    return _publish(spark, d, schemas.RAINFALL)


def prepare_stations(spark: SparkSession, d: str) -> DataFrame:
    """Publish the cleaned station table."""
    return _publish(spark, d, schemas.STATIONS)
