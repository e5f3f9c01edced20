"""Running caller SQL over the loaded water tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, query: str, params: Sequence[Any] | Mapping[str, Any] | None = None,
            tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run ``query`` with parameters bound as values.

    A sequence binds ``?`` placeholders in order; a mapping binds ``:name``
    markers.  ``tables`` are registered as temporary views under their names
    first.  Spark binds parameters as literals, never splicing them into the
    text, so a value holding a quote is plain data.
    """
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    if params:
        return spark.sql(query, args=dict(params) if isinstance(params, Mapping) else list(params))
    return spark.sql(query)
