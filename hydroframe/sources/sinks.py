"""Where jobs write their tables.

Jobs that publish a table write it under the shared folder the session names
in ``spark.checkpoint.dir``, the same folder Spark uses to cut lineage with
``checkpoint()``.  On a cluster that folder must be shared storage, so it has
to be configured; only a local-mode session without one gets a fresh private
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, also registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="hydroframe-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/tables/{job}/run-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back, columns in their order.

    A partitioned write is rebalanced on the partition columns first, so each
    partition gets a few files of the advisory size rather than one small
    file per task.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)
