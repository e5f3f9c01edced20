"""Total orders and 1-based positions over whole tables.

A position over a whole table cannot come from an unpartitioned window,
which would pull every row into one task.  Instead the table is sorted
(range-partitioned across tasks), materialised once with ``checkpoint()`` so
both passes below see the same partitions, and each row's position is its
offset inside its partition plus the row count of all earlier partitions.
The per-partition counts are one row per task, so joining them back is a
broadcast of a bounded table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydroframe.sources.sinks import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def tie_break_order(df: DataFrame, leading: Sequence[Column], exclude: Sequence[str]) -> list[Column]:
    """``leading`` keys, then every other column in schema order, ascending, NULLs last."""
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in exclude]
    return [*leading, *rest]


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "row_num") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based position column first.

    A seeded random number is the last sort key.  It changes nothing visible
    (it only orders rows equal on every other key), but it lets the range
    partitioner split a large group of identical rows over several tasks
    instead of sending all copies to one.
    """
    spark = df.sparkSession
    shared_dir(spark)
    spread = F.rand(seed=17)
    sorted_df = (df.orderBy(*order, spread).withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    part = F.shiftright("_mid", _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    numbered = (sorted_df.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast(T.LongType())))
    # Partitions of the checkpoint are already in global order; keep it without another shuffle.
    return numbered.select(name, *df.columns).sortWithinPartitions(name)


def top_positions(df: DataFrame, order: Sequence[Column], k: int, name: str = "row_num") -> DataFrame:
    """The first ``k`` rows by ``order`` with positions 1..k (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast(T.LongType()).alias(name), *df.columns)
