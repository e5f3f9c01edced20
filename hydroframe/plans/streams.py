"""Streaming jobs run to completion over the alert feed currently stored.

Each job starts its stream with an available-now trigger (process every
file present, then stop), waits for it, and returns the maintained table.
Run again with the same folder, a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydroframe import schemas
from hydroframe.sources.sinks import job_output_dir
from hydroframe.sources.tables import table_path
from hydroframe.streaming import alerts as S


def _feed(spark: SparkSession, d: str) -> DataFrame:
    return S.alert_feed_stream(spark, table_path(d, schemas.ALERTS))


def alerts_stream_ingest(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into the alert table; return the table."""
    base = out_dir or job_output_dir(spark, "alerts_stream_ingest")
    q = S.start_alert_ingest(_feed(spark, d), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return S.alert_table(spark, f"{base}/table").read()


def alert_status_stream_counts(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into the alert table; return its alerts per current status."""
    base = out_dir or job_output_dir(spark, "alert_status_stream_counts")
    alerts_stream_ingest(spark, d, base)
    return S.alert_status_counts(spark, f"{base}/table")


def alerts_hourly_stream(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into hourly counts per alert type; return the counts."""
    base = out_dir or job_output_dir(spark, "alerts_hourly_stream")
    q = S.start_hourly_counts(_feed(spark, d), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return S.read_hourly_counts(spark, f"{base}/table")
