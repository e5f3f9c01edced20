"""Distinct wells of any range of load dates, from one stored summary per date.

A summary holds the number of rows and a HyperLogLog sketch of the well codes.
Sketches merge, so a range is answered by merging those of its days; the
assessments are never read again, and a well loaded on several days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.operators.wells import utc_date

#: 2**14 registers: counts are off by 0.8 % (one standard deviation).
SKETCH_BITS = 14


def daily_summaries(loads: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """load_date, n_rows and the sketch ``wells`` of every UTC date on which rows were loaded."""
    return loads.groupBy(utc_date(F.col("loaded_at")).alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg("well_code", F.lit(sketch_bits)).alias("wells"))


def wells_between(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """n_rows and n_wells of each range of dates in ``ranges`` (first_date and last_date, both included).

    Ranges without a load are left out.
    """
    days = ranges.distinct().select("first_date", "last_date", F.explode(F.sequence("first_date", "last_date")).alias("load_date"))
    return days.join(summaries, "load_date").groupBy("first_date", "last_date").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("wells")).alias("n_wells"))


def wells_by_month(summaries: DataFrame) -> DataFrame:
    """Per calendar month with loads: rows, distinct wells, and distinct wells of the twelve months up to it."""
    months = summaries.select(F.trunc("load_date", "month").alias("month")).distinct()
    last = F.last_day("month").alias("last_date")
    own = wells_between(summaries, months.select(F.col("month").alias("first_date"), last))
    year = wells_between(summaries, months.select(F.add_months("month", -11).alias("first_date"), last))
    return own.join(year.select("last_date", F.col("n_wells").alias("n_wells_12_months")), "last_date").select(
        F.col("first_date").alias("month"), "n_rows", "n_wells", "n_wells_12_months")
