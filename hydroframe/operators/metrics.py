"""Dashboard KPIs, distributions, trends, histograms and top lists.

Every function takes a prepared (and usually filtered) table and returns a
small aggregate.  Aggregates are partial per task and final after one shuffle
on the group key, so a hot key never gathers its rows in one task.  Groups
with a NULL key are dropped before grouping, and band counts list every band,
with 0 for an empty one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydroframe import schemas


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0.0))


def kpi_overview(src: DataFrame, rain: DataFrame, gw: DataFrame) -> DataFrame:
    """The five headline KPIs as one row; a KPI over no rows is 0.

    The three tables are stacked as (tag, value) and aggregated once, so the
    job is three scans and one global aggregate, with no join.
    """
    stacked = (src.select(F.lit(1).alias("t"), F.col("capacity_percent").alias("x"))
               .unionByName(rain.select(F.lit(2).alias("t"), F.col("rainfall_cm").alias("x")))
               .unionByName(gw.select(F.lit(3).alias("t"), F.col("avg_depth_meters").alias("x"))))
    t, x = F.col("t"), F.col("x")
    return stacked.agg(
        F.count_if(t == 1).cast(T.LongType()).alias("total_sources"),
        _zero_if_null(F.avg(F.when(t == 1, x))).alias("avg_capacity"),
        F.count_if((t == 1) & (x < schemas.CAPACITY_CRITICAL_LINE)).cast(T.LongType()).alias("critical_sources"),
        _zero_if_null(F.sum(F.when(t == 2, x))).alias("total_rainfall"),
        _zero_if_null(F.avg(F.when(t == 3, x))).alias("avg_groundwater_depth"),
    )


def total_sources(src: DataFrame) -> DataFrame:
    """Number of sources."""
    return src.agg(F.count(F.lit(1)).alias("total_sources"))


def avg_capacity(src: DataFrame) -> DataFrame:
    """Mean capacity; 0 over no rows."""
    return src.agg(_zero_if_null(F.avg("capacity_percent")).alias("avg_capacity"))


def critical_sources(src: DataFrame) -> DataFrame:
    """Sources strictly below 30 % (a source at exactly 30 is not counted)."""
    return src.agg(F.count_if(F.col("capacity_percent") < schemas.CAPACITY_CRITICAL_LINE)
                   .cast(T.LongType()).alias("critical_sources"))


def total_rainfall(rain: DataFrame) -> DataFrame:
    """Total rainfall in cm; 0 over no rows."""
    return rain.agg(_zero_if_null(F.sum("rainfall_cm")).alias("total_rainfall"))


def avg_groundwater_depth(gw: DataFrame) -> DataFrame:
    """Mean depth to water; 0 over no rows."""
    return gw.agg(_zero_if_null(F.avg("avg_depth_meters")).alias("avg_groundwater_depth"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-NULL value of ``col`` and each value's share, largest first."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct value: the window over the whole result is bounded
    # by the number of categories, not by the table.
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return (counts.select(col, "n", (F.col("n") / total).alias("share"))
            .orderBy(F.desc("n"), F.asc(col)))


def source_type_counts(src: DataFrame) -> DataFrame:
    """Sources per type as stored, with shares, largest first."""
    return value_counts(src, "source_type")


def _labels(spark: SparkSession, name: str, labels: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(i, label) for i, label in enumerate(labels)],
                                 T.StructType([T.StructField("_i", T.IntegerType()),
                                               T.StructField(name, T.StringType())]))


def band_counts(df: DataFrame, col: str, labels: Sequence[str]) -> DataFrame:
    """Rows per band, every band listed (0 when empty), NULL band omitted."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    all_bands = _labels(df.sparkSession, col, labels)
    return (F.broadcast(all_bands).join(counts, col, "left")
            .select(col, F.coalesce("n", F.lit(0)).cast(T.LongType()).alias("n"))
            .orderBy(F.desc("n"), F.asc(col)))


def stress_counts(gw: DataFrame) -> DataFrame:
    """Rows per stress band, all three listed."""
    return band_counts(gw, "stress_level", schemas.STRESS_LABELS)


def risk_counts(src: DataFrame) -> DataFrame:
    """Sources per risk band, all three listed."""
    return band_counts(src, "risk_level", schemas.RISK_LABELS)


def mean_by(df: DataFrame, key: str, value: str, out: str, with_count: bool = False) -> DataFrame:
    """Unweighted mean of ``value`` per non-NULL ``key``, ascending by key."""
    aggs = [F.avg(value).alias(out)]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n"))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs).orderBy(key)


def rainfall_by_season(rain: DataFrame) -> DataFrame:
    """Mean rainfall and report count per season as stored."""
    return mean_by(rain, "season", "rainfall_cm", "avg_rainfall_cm", with_count=True)


def rainfall_trend(rain: DataFrame) -> DataFrame:
    """Mean (not total) rainfall per year."""
    return mean_by(rain, "record_year", "rainfall_cm", "avg_rainfall_cm")


def groundwater_trend(gw: DataFrame) -> DataFrame:
    """Mean depth to water per assessment year."""
    return mean_by(gw, "assessment_year", "avg_depth_meters", "avg_depth_meters")


def histogram(df: DataFrame, col: str, bins: int, lo: float, hi: float) -> DataFrame:
    """``bins`` equal left-closed bins over [lo, hi] (hi in the last bin).

    Values outside [lo, hi] and NULLs are ignored; empty bins report 0.
    """
    x = F.col(col)
    width = (hi - lo) / bins
    b = F.least(F.floor(F.lit(float(bins)) * (x - lo) / (hi - lo)) + 1, F.lit(bins)).cast(T.IntegerType())
    counts = (df.where((x >= lo) & (x <= hi)).groupBy(b.alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast(T.IntegerType()).alias("bin"))
    return (F.broadcast(all_bins).join(counts, "bin", "left")
            .select("bin",
                    (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
                    (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width) + F.lit(width)).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast(T.LongType()).alias("n"))
            .orderBy("bin"))


def capacity_histogram(src: DataFrame, bins: int = 20, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Twenty equal capacity bins over [0, 100] %."""
    return histogram(src, "capacity_percent", bins, lo, hi)


def ph_histogram(wq: DataFrame, bins: int = 20, lo: float = 0.0, hi: float = 14.0) -> DataFrame:
    """Twenty equal pH bins over [0, 14]."""
    return histogram(wq, "ph_level", bins, lo, hi)


def _col_or_null(df: DataFrame, name: str, dtype: T.DataType):
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def water_quality_summary(wq: DataFrame) -> DataFrame:
    """Station count, mean pH and oxygen, and stations exactly 'Active'.

    A missing measure column gives a NULL mean and a missing status column a
    count of 0, rather than failing the report.
    """
    return wq.agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.avg(_col_or_null(wq, "ph_level", T.DoubleType())).alias("avg_ph"),
        F.avg(_col_or_null(wq, "dissolved_oxygen_mg_l", T.DoubleType())).alias("avg_dissolved_oxygen"),
        F.count_if(_col_or_null(wq, "status", T.StringType()) == "Active").cast(T.LongType()).alias("active_stations"),
    )


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Rows exactly 'CRITICAL' and exactly 'WARNING' (case-sensitive), and all rows.

    Without an ``alert_status`` column both status counts are 0.
    """
    s = _col_or_null(alerts, "alert_status", T.StringType())
    return alerts.agg(
        F.count_if(s == "CRITICAL").cast(T.LongType()).alias("critical"),
        F.count_if(s == "WARNING").cast(T.LongType()).alias("warning"),
        F.count(F.lit(1)).alias("total"),
    )


def top_states_by_capacity(src: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with the highest mean capacity, ties by state name."""
    means = src.where(F.col("state").isNotNull()).groupBy("state").agg(F.avg("capacity_percent").alias("avg_capacity"))
    order = [F.desc("avg_capacity"), F.asc("state")]
    top = means.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()).alias("rank"),
                      "state", "avg_capacity")


def station_preview(wq: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` stations by name (NULLs last), ties by the other columns."""
    from hydroframe.operators.ordering import tie_break_order, top_positions
    order = tie_break_order(wq, [F.col("station_name").asc_nulls_last()], ["station_name"])
    return top_positions(wq, order, n)


def extraction_vs_recharge(gw: DataFrame) -> DataFrame:
    """Unaggregated (recharge, extraction, district) points for a scatter plot."""
    cols = ["recharge_rate_mcm", "extraction_pct"] + (["district_name"] if "district_name" in gw.columns else [])
    return gw.select(*cols)


def list_alerts(alerts: DataFrame) -> DataFrame:
    """Every alert row with every column."""
    return alerts.select("*")
