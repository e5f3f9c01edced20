"""Scanning the five water tables with declared schemas."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydroframe.schemas import RAW_SCHEMAS, TABLE_NAMES

log = logging.getLogger(__name__)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Declared columns first, cast to their declared types; extra columns follow.

    A declared column missing from the data is left out rather than invented,
    so that jobs skip predicates on it instead of comparing against NULLs.
    """
    present = set(df.columns)
    declared = [f.name for f in schema.fields]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in present]
    extra = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols, *extra)


def scan_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Every row and column of one stored table, unchanged."""
    return spark.read.parquet(table_path(base_dir, name))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table conformed to its declared schema."""
    return conform(scan_table(spark, base_dir, name), RAW_SCHEMAS[name])


def load_tables(spark: SparkSession, base_dir: str, on_error: str = "raise",
                names: Iterable[str] = TABLE_NAMES) -> dict[str, DataFrame]:
    """The tables as one set, as a dashboard refresh loads them.

    ``on_error='raise'`` fails on the first table that cannot be resolved;
    ``'empty'`` logs the failure and substitutes an empty table with the full
    declared schema.  Spark reads lazily, so only errors raised while the
    source is resolved (missing path, unreadable footer) can be caught here.
    Every call re-resolves the files, so a reload sees updates and deletions.
    """
    if on_error not in ("raise", "empty"):
        raise ValueError("on_error must be 'raise' or 'empty'")
    tables: dict[str, DataFrame] = {}
    for name in names:
        try:
            # Drop any cached data and file listing of this path before reading.
            spark.catalog.refreshByPath(table_path(base_dir, name))
            if on_error == "empty":
                # Reads the footer of every file, so one damaged file is noticed here and not in a later job.
                spark.read.option("mergeSchema", "true").parquet(table_path(base_dir, name))
            tables[name] = read_table(spark, base_dir, name)
        except Exception as exc:
            if on_error == "raise":
                raise
            log.warning("table %s could not be read (%s); using an empty table", name,
                        type(exc).__name__)
            tables[name] = spark.createDataFrame([], RAW_SCHEMAS[name])
    return tables
