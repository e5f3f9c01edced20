"""Helpers that the corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.sources.sinks import shared_dir

T = TypeVar("T")


def read_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``, to be worked on in small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def row_key() -> Column:
    """What tells documents apart: a hash of doc_id and text, so that NULL and repeated ids are no trouble."""
    return F.xxhash64("doc_id", "text")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; NULL becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


TEXTS_PER_BATCH = 500


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of ``TEXTS_PER_BATCH``, from now on in this session.

    Spark's default of 10,000 rows suits numbers.  Texts of many kilobytes
    would take hundreds of megabytes in each Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


_kept_in_worker: dict[str, object] = {}


def kept_in_worker(name: str, make: Callable[[], T]) -> T:
    """An object that the tasks of one Python worker share, such as a memo of words.

    A worker keeps only the last one asked for, so the memos of several jobs
    never fill its memory together.
    """
    if name not in _kept_in_worker:
        _kept_in_worker.clear()
        _kept_in_worker[name] = make()
    return _kept_in_worker[name]


def forget_kept() -> None:
    """Free what earlier jobs kept in this Python worker."""
    _kept_in_worker.clear()


RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Use it where a costly result is read more than once.  The files survive
    lost executors, and Spark's context cleaner removes them once the result
    is no longer referenced (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    Shuffle files of the computation are released as soon as it ends.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(RELEASE_SHUFFLES, "false")
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)


HOT_KEYS = 1000
HOT_ROWS = 1000
COPIES = 64


def hottest(counted: DataFrame, key: str) -> list:
    """The keys of ``counted`` that may hold over a thousandth of all rows, by their numbers of rows ``n``.

    There can be no more than ``HOT_KEYS`` such keys, however large the table.
    """
    often = counted.where(F.col("n") > HOT_ROWS).orderBy(F.desc("n"), key).limit(HOT_KEYS)
    return [row[0] for row in often.select(key).collect()]


def spread_join(many: DataFrame, few: DataFrame, key: str, by: Column, hot: list, how: str = "inner") -> DataFrame:
    """``many`` joined on ``key`` with ``few``, which has one row per key, with the rows of ``hot`` keys over many tasks.

    The hash ``by`` deals the rows of a hot key to ``COPIES`` copies of its row in ``few``.
    """
    is_hot = F.col(key).isin(hot)
    left = many.withColumn("copy", F.when(is_hot, F.pmod(by, F.lit(COPIES))).otherwise(0))
    right = few.withColumn("copy", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(COPIES - 1))).otherwise(F.array(F.lit(0)))))
    return left.join(right, [key, "copy"], how).drop("copy")
