"""Reports over the yearly readings of single observation wells.

Loads are first reduced to the reading that counts per well and year, a keyed
aggregate.  After that a well has at most one row per year, so what is
gathered per well stays small however often it was loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydroframe.functions import coerce_measure

MICROS_PER_DAY = 86_400_000_000
#: Fewest readings of a well that can tell one that does not fit.
FEWEST_READINGS = 5
#: A reading is suspect beyond so many robust standard deviations from the median.
SUSPECT_DEVIATIONS = 3.5
#: Turns a standard deviation into the median of absolute differences, for normal values.
MAD_OF_NORMAL = 0.6745
#: What a further stretch has to save in squared metres.
SHIFT_COST = 100.0
SHORTEST_STRETCH = 2


def last_readings(loads: DataFrame, *also_by: Column) -> DataFrame:
    """well_code, assessment_year and depth_m of the load that counts: the last, and of equal times the deepest.

    ``also_by`` are further keys, such as the year of the load.  An unreadable
    depth is NULL and replaces an earlier readable one.
    """
    depth = coerce_measure(loads, "avg_depth_meters")
    return (loads.where("assessment_year is not null").groupBy("well_code", "assessment_year", *also_by)
            .agg(F.max(F.struct("loaded_at", depth.alias("depth_m"))).alias("last"))
            .withColumn("depth_m", F.col("last.depth_m")).drop("last"))


def utc_date(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(MICROS_PER_DAY)).cast("int"))


def groundwater_revisions(loads: DataFrame) -> DataFrame:
    """Mean depth of each assessment year as known at the end of each calendar year.

    A reading is known from the year it was loaded until the year before its
    replacement.  Readings are added up by these two years first, and only the
    sums, a few per assessment year, are repeated for every report.
    """
    loaded_in = F.year(utc_date(F.col("loaded_at")))
    first, last = F.min(loaded_in).alias("first"), F.max(loaded_in).alias("last")
    replaced = F.lead("loaded_in").over(Window.partitionBy("well_code", "assessment_year").orderBy("loaded_in"))
    known = (last_readings(loads, loaded_in.alias("loaded_in")).withColumn("replaced_in", replaced)
             .where("depth_m between 0 and 100")
             .groupBy("assessment_year", "loaded_in", "replaced_in")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("depth_m").alias("metres")))
    reports = known.crossJoin(F.broadcast(loads.agg(first, last))).select(
        "assessment_year", "n", "metres",
        F.explode(F.sequence("loaded_in", F.coalesce(F.col("replaced_in") - 1, "last"))).alias("report_year"))
    yearly = reports.groupBy("report_year", "assessment_year").agg(
        F.sum("n").alias("n_wells"), (F.sum("metres") / F.sum("n")).alias("avg_depth_m"))
    by_report = Window.partitionBy("assessment_year").orderBy("report_year")
    before = F.when(F.lag("report_year").over(by_report) == F.col("report_year") - 1, F.lag("avg_depth_m").over(by_report))
    return yearly.withColumn("prev_avg_depth_m", before)


def _median(values: Column) -> Column:
    """The median of a sorted array."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2


def judged_readings(loads: DataFrame) -> DataFrame:
    """Every readable reading with median_m and spread_m of its well, and whether it is suspect.

    spread_m is the median of the absolute differences from the median.  Wells
    with fewer than :data:`FEWEST_READINGS` readings have no suspects.
    """
    wells = (last_readings(loads).where("depth_m is not null").groupBy("well_code")
             .agg(F.collect_list(F.struct("assessment_year", "depth_m")).alias("readings")))
    wells = wells.withColumn("median_m", _median(F.sort_array(F.col("readings.depth_m"))))
    apart = F.transform("readings.depth_m", lambda d: F.abs(d - F.col("median_m")))
    wells = wells.withColumn("spread_m", _median(F.sort_array(apart)))
    far = MAD_OF_NORMAL * F.abs(F.col("depth_m") - F.col("median_m")) > SUSPECT_DEVIATIONS * F.col("spread_m")
    return (wells.select("well_code", F.size("readings").alias("n"), "median_m", "spread_m", F.inline("readings"))
            .select("well_code", "assessment_year", "depth_m", "median_m", "spread_m",
                    ((F.col("n") >= FEWEST_READINGS) & far).alias("suspect")))


def stretches(depths: Sequence[float], shift_cost: float = SHIFT_COST) -> list[int]:
    """Where each stretch of ``depths`` starts, for the cut of least cost.

    The cost is the sum of squared differences from each stretch's mean, plus
    ``shift_cost`` for each stretch after the first.  Equal costs go to the
    fewest stretches, then to the earliest cuts.
    """
    n = len(depths)
    sums, squares = [0.0], [0.0]
    for d in depths:
        sums.append(sums[-1] + d - depths[0])
        squares.append(squares[-1] + (d - depths[0]) ** 2)
    # best[i]: cost, number of stretches and first cut for the depths from i on.
    best: list[tuple[float, int, int]] = [(float("inf"), 0, n)] * n + [(-shift_cost, 0, n)]
    for i in range(n - SHORTEST_STRETCH, -1, -1):
        for j in range(i + SHORTEST_STRETCH, n + 1):
            inside = squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)
            cost, count = inside + shift_cost + best[j][0], best[j][1] + 1
            if cost < best[i][0] - 1e-9 or (cost < best[i][0] + 1e-9 and count < best[i][1]):
                best[i] = cost, count, j
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = best[at][2]
    return starts


def depth_changepoints(loads: DataFrame, shift_cost: float = SHIFT_COST) -> DataFrame:
    """Years in which a well's depth shifted for good, with the mean depth before and after.

    Wells whose depths vary too little to pay for a shift, most of them, are
    ruled out before any search.
    """

    @F.pandas_udf("array<struct<shift_year: int, depth_before_m: double, depth_after_m: double>>")
    def shifts(years: pd.Series, depths: pd.Series) -> pd.Series:
        found = []
        for year, depth in zip(years, depths, strict=True):
            edges = [*stretches(depth.tolist(), shift_cost), len(depth)]
            means = [float(depth[a:b].mean()) for a, b in zip(edges, edges[1:])]
            found.append([{"shift_year": int(year[at]), "depth_before_m": before, "depth_after_m": after}
                          for at, before, after in zip(edges[1:], means, means[1:])])
        return pd.Series(found, dtype=object)

    wells = (last_readings(loads).where("depth_m between 0 and 100").groupBy("well_code")
             .agg(F.sort_array(F.collect_list(F.struct("assessment_year", "depth_m"))).alias("readings"),
                  (F.var_pop("depth_m") * F.count(F.lit(1))).alias("squares"))
             .where((F.size("readings") >= 2 * SHORTEST_STRETCH) & (F.col("squares") > shift_cost - 1e-6)))
    return wells.select("well_code", F.inline(shifts("readings.assessment_year", "readings.depth_m")))
