"""Table maintenance: partitioned history writes and keyed upserts.

Without a transactional table format, an upsert is kept as merge-on-read:
each batch is written to its own ``batch_id=<id>`` partition (rewriting the
same batch replaces only that partition, so a rerun changes nothing) and a
read resolves every key to its newest row with one keyed aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydroframe.operators.history import latest_by


def write_by_year(df: DataFrame, path: str, year_col: str) -> None:
    """Write ``df`` partitioned by ``year_col``, replacing only the years present.

    Dynamic partition overwrite leaves partitions of other years untouched, so
    writing the same batch twice gives the same table.  A NULL year is its own
    partition.

    The rows are first rebalanced on the year: adaptive execution then gives
    each write task rows of few years, splitting a large year over several
    tasks and merging small ones, so each year gets a handful of files of
    the advisory size instead of one small file per task and year.
    """
    (df.hint("rebalance", year_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(year_col).parquet(path))


def rows_per_year(spark: SparkSession, path: str, year_col: str, table_name: str) -> DataFrame:
    """Rows stored per year partition of a table written by :func:`write_by_year`."""
    return (spark.read.parquet(path).groupBy(year_col).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table_name).alias("table_name"), F.col(year_col).cast(T.IntegerType()).alias("year"),
                    "n_rows"))


class KeyedUpsertTable:
    """A table keyed by ``key`` where the row with the greatest ``order_col`` wins.

    It is a folder of Parquet batches, ``log/batch_id=<id>``, each reduced to
    one row per key.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] | str, order_col: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = [key] if isinstance(key, str) else list(key)
        self.order_col = order_col

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch; rerunning the same ``batch_id`` replaces it, not adds it."""
        newest = latest_by(batch, self.key, self.order_col)
        newest.write.mode("overwrite").parquet(f"{self.path}/log/batch_id={int(batch_id)}")

    def read(self) -> DataFrame:
        """Current table: one row per key, the newest across all merged batches."""
        return latest_by(self.spark.read.parquet(f"{self.path}/log/batch_id=*"), self.key, self.order_col)


def merge_into_year_partitions(spark: SparkSession, path: str, incoming: DataFrame, keys: Sequence[str],
                               order_col: str, year_col: str) -> DataFrame:
    """Upsert ``incoming`` into a table partitioned by ``year_col``, rewriting only its years.

    The stored rows of the years the batch touches are read (partition
    pruning keeps the others out), resolved together with the batch so the
    greatest ``order_col`` per key wins, materialised with ``checkpoint()`` to
    cut the lineage back to the files about to be replaced, and written with
    dynamic partition overwrite.  Other years are not read or rewritten.  The
    list of touched years is bounded by the calendar, so it is collected.
    Returns the whole table as read back.
    """
    from hydroframe.sources.sinks import shared_dir

    shared_dir(spark)
    years = [r[0] for r in incoming.select(year_col).distinct().collect()]
    stored = spark.read.parquet(path).select(*incoming.columns)
    known = [y for y in years if y is not None]
    touched = F.col(year_col).isin(known) if known else F.lit(False)
    if len(known) < len(years):
        touched = touched | F.col(year_col).isNull()
    merged = latest_by(stored.where(touched).unionByName(incoming), list(keys), order_col).checkpoint(eager=True)
    write_by_year(merged, path, year_col)
    return spark.read.parquet(path).select(*incoming.columns)
