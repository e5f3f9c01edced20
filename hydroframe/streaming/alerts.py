"""The alert feed as a stream: upserted alert table, live status counts, hourly counts.

All three jobs read the feed with a declared schema and checkpoint their
progress and state, so a restart resumes after the last committed batch.
Their sinks write each micro-batch to its own ``batch_id=<id>`` partition
with overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it.

Deliveries can be late by days or arrive before they were raised; the jobs
order by ``received_at`` (latest delivery wins) or count distinct alert ids,
so neither lateness nor redelivery changes the result.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hydroframe.operators.maintenance import KeyedUpsertTable
from hydroframe.schemas import ALERTS, RAW_SCHEMAS


def stream_location(path: str) -> tuple[str, str | None]:
    """(folder, file glob) to stream ``path``: a folder as is, a local file by name."""
    parsed = urlparse(path)
    local = parsed.scheme in ("", "file")
    if local and os.path.isfile(parsed.path or path):
        p = parsed.path or path
        return os.path.dirname(p), os.path.basename(p)
    return path, None


def alert_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """The alert feed read as a stream of Parquet files with the declared schema.

    ``max_files_per_trigger`` bounds each micro-batch, so a backfill of a long
    history runs as a series of bounded batches (also under an available-now
    trigger) instead of one batch holding every file.
    """
    folder, glob = stream_location(path)
    reader = spark.readStream.schema(RAW_SCHEMAS[ALERTS])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _start(df: DataFrame, handler, checkpoint: str, output_mode: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


# --- latest delivery per alert --------------------------------------------------------

def alert_table(spark: SparkSession, table_path: str) -> KeyedUpsertTable:
    """The alert table: one row per ``alert_id``, the delivery with the greatest ``received_at``."""
    return KeyedUpsertTable(spark, table_path, "alert_id", "received_at")


def start_alert_ingest(feed: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Upsert every micro-batch of ``feed`` into the alert table by ``alert_id``."""
    table = alert_table(feed.sparkSession, table_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    return _start(feed, upsert, checkpoint, "append", available_now, processing_time)


def alert_status_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Alerts per current status (exact text; NULL is its own row), from the maintained alert table."""
    return (alert_table(spark, table_path).read().groupBy("alert_status")
            .agg(F.count(F.lit(1)).cast(T.LongType()).alias("n_alerts")))


# --- alerts raised per hour and type ---------------------------------------------------

def start_hourly_counts(feed: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Distinct alerts per tumbling UTC hour of ``raised_at`` and alert type.

    Repeated deliveries of an alert are dropped per (hour, type, alert) in
    checkpointed state, then counted.  Every late delivery counts, so no
    watermark discards state.  Updated counts are upserted per window and type.
    """
    hourly = (feed.select(F.window("raised_at", "1 hour").alias("w"), "alert_type", "alert_id")
              .dropDuplicates(["w", "alert_type", "alert_id"])
              .groupBy("w", "alert_type").agg(F.count(F.lit(1)).alias("n_alerts")))
    table = KeyedUpsertTable(feed.sparkSession, table_path, ["window_start", "alert_type"], "_batch")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            "alert_type", "n_alerts", F.lit(int(batch_id)).alias("_batch"))
        table.merge(rows, batch_id)

    return _start(hourly, upsert, checkpoint, "update", available_now, processing_time)


def read_hourly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Current distinct alerts per hour and alert type."""
    table = KeyedUpsertTable(spark, table_path, ["window_start", "alert_type"], "_batch")
    return table.read().select("window_start", "window_end", "alert_type", "n_alerts")


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk) for large state.

    The hourly and status jobs keep one state entry per distinct alert, with
    no watermark to expire them, so at volume the default in-memory store
    would hold every alert on the executor heap.  Call before the first start
    of a query; the choice is recorded in its checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
