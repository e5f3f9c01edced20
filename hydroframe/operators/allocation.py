"""Assigns well-filled backups to critically low sources, nearest pairs first, each backup once.

Pairs are made in order of distance over all sources.  That order needs no
single task: a pair that is the nearest for both its ends is made whatever
happens elsewhere.  So all such pairs are made at once, their ends leave, and
the search goes on among the rest, first within a small radius, then within
twice that.

Sources at one position are interchangeable but for their ids, which they give
up in ascending order.  So positions are paired, not sources, and a crowded
position costs no more than a lonely one.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroframe.operators.nearest import EARTH_RADIUS_KM, HALVINGS, cube, great_circle_km, on_the_globe, with_cube
from hydroframe.operators.ordering import with_positions
from hydroframe.sources.sinks import job_output_dir, write_table

#: Once no more possible pairs than this are left, one task makes the rest.
LAST_PAIRS = 4_000_000
PLACE = ["latitude", "longitude"]


def _numbered(sources: DataFrame) -> DataFrame:
    """``sources`` with their number by position and id, so that those of one position follow each other."""
    return with_positions(sources, [*map(F.col, PLACE), F.col("source_id")], "number")


def _stock(numbered: DataFrame) -> DataFrame:
    """The numbers still free at each position: from ``next`` to ``last``; and the id of the next."""
    return numbered.groupBy(*PLACE).agg(F.min("number").alias("next"), F.max("number").alias("last"),
                                        F.min("source_id").alias("id"))


def _side(stock: DataFrame, name: str) -> DataFrame:
    """A position as the struct ``name``, and what is free there with the prefix ``name``."""
    return stock.select(F.struct(*PLACE).alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("next", "last", "id")])


def _within(low: DataFrame, full: DataFrame, size: int) -> DataFrame:
    """Pairs of positions at most one cube of ``size`` apart, with their distance."""
    steps = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    around = F.array(*[F.struct(*[(F.shiftright(c, size) + s).alias(c) for c, s in zip("xyz", step)]) for step in steps])
    asking = low.select(F.struct(*PLACE).alias("low"), F.explode(around).alias("cube"))
    held = full.select(F.struct(*PLACE).alias("full"), cube("", size).alias("cube"))
    km = great_circle_km(F.col("low.latitude"), F.col("low.longitude"), F.col("full.latitude"), F.col("full.longitude"))
    widest = 2 * EARTH_RADIUS_KM / (1 << (HALVINGS - size)) if size < HALVINGS else float("inf")
    return asking.join(held.hint("merge"), "cube").select("low", "full", F.round(km, 9).alias("km")).where(F.col("km") <= widest)


def _live(pairs: DataFrame, low: DataFrame, full: DataFrame) -> DataFrame:
    """The ``pairs`` whose ends are both free, with what is free there.

    Rounds are many, so their joins are merged in tasks: a broadcast would take each side through the driver every time.
    """
    return pairs.join(_side(low, "low").hint("merge"), "low").join(_side(full, "full").hint("merge"), "full")


def _mutual(live: DataFrame) -> DataFrame:
    """The pairs that are first for both ends, with the numbers of the sources that they take and how many.

    Where another position is just as near, ids decide after every single
    source, so only one is taken.
    """
    order = F.struct("km", "low_id", "full_id")
    ends = {end: Window.partitionBy(end) for end in ("low", "full")}
    ranked = live.withColumn("order", order)
    for end, window in ends.items():
        ranked = ranked.withColumn(f"{end}_first", F.min("order").over(window))
        ranked = ranked.withColumn(f"{end}_rivals", F.count_if(F.col("km") == F.col(f"{end}_first.km")).over(window))
    free = F.least(F.col("low_last") - F.col("low_next"), F.col("full_last") - F.col("full_next")) + 1
    alone = (F.col("low_rivals") == 1) & (F.col("full_rivals") == 1)
    return (ranked.where((F.col("order") == F.col("low_first")) & (F.col("order") == F.col("full_first")))
            .select("low", "full", "low_next", "full_next", F.when(alone, free).otherwise(1).alias("n")))


def _later(numbered: DataFrame, stock: DataFrame) -> DataFrame:
    """The number, as ``next``, and id of every source that is not the first of its position."""
    return (numbered.join(stock.select(*PLACE, "next"), PLACE).where("number > next")
            .select(F.col("number").alias("next"), F.col("source_id").alias("id")))


def _left(stock: DataFrame, made: DataFrame, end: str, later: DataFrame) -> DataFrame:
    """``stock`` without the sources that the pairs ``made`` take at their ``end``."""
    taken = made.select(f"{end}.*", F.col("n").alias("taken"))
    after = stock.join(taken.hint("merge"), PLACE, "left").withColumn("next", F.col("next") + F.coalesce("taken", F.lit(0)))
    moved = after.where("taken is not null and next <= last").drop("id", "taken").join(later.hint("merge"), "next")
    return after.where("taken is null").drop("taken").unionByName(moved)


def _free(numbered: DataFrame, stock: DataFrame) -> DataFrame:
    """The sources that are still free."""
    return numbered.join(stock.select(*PLACE, "next"), PLACE).where("number >= next").select("number", "source_id", *PLACE)


def _last_pairs(low: DataFrame, full: DataFrame) -> DataFrame:
    """low_number and full_number of all pairs among the few sources left, made one by one in a single task."""

    def make(low: pd.DataFrame, full: pd.DataFrame) -> pd.DataFrame:
        (lat1, lon1), (lat2, lon2) = (np.radians(side[PLACE].to_numpy(float)).T for side in (low, full))
        half = (np.sin((lat2 - lat1[:, None]) / 2) ** 2
                + np.cos(lat1)[:, None] * np.cos(lat2) * np.sin((lon2 - lon1[:, None]) / 2) ** 2)
        km = np.round(2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1.0))), 9)
        a, b = (i.ravel() for i in np.indices(km.shape))
        order = np.lexsort((full["source_id"].to_numpy()[b], low["source_id"].to_numpy()[a], km.ravel()))
        found, taken_a, taken_b = [], set(), set()
        for i, j in zip(a[order].tolist(), b[order].tolist()):
            if i not in taken_a and j not in taken_b:
                taken_a.add(i)
                taken_b.add(j)
                found.append((low["number"].iloc[i], full["number"].iloc[j]))
                if len(found) == min(km.shape):
                    break
        return pd.DataFrame(found, columns=["low_number", "full_number"], dtype="int64")

    one = F.lit(True)
    return low.groupBy(one).cogroup(full.groupBy(one)).applyInPandas(make, "low_number long, full_number long")


def _first_size(stock: DataFrame) -> int:
    """The smallest size at which a cube holds two positions on average, to begin with about as many pairs as positions."""
    counts = stock.agg(F.count(F.lit(1)), *[F.approx_count_distinct(cube("", s)) for s in range(HALVINGS)]).first()
    return next((s for s, n in enumerate(counts[1:]) if 2 * n <= counts[0]), HALVINGS)


def backup_allocation(located: DataFrame, last_pairs: int = LAST_PAIRS) -> DataFrame:
    """Per source with risk_level Critical, the source with risk_level Good that is set aside for it.

    Of all pairs whose ends are both free, that of least distance is made first;
    equal distances (to a thousandth of a millimetre) go to the smaller id of
    the low source, then of the backup.  No backup serves twice.  Sources for
    which none is left have NULLs.  Takes prepared sources with both
    coordinates; positions outside the usual degrees are left out.
    """
    spark = located.sparkSession
    folder, steps = job_output_dir(spark, "backup_allocation"), itertools.count()

    def stored(df: DataFrame) -> DataFrame:
        """``df`` as a table.  Unlike a checkpoint it tells Spark its true size, so plans stay small over many rounds."""
        return write_table(df, f"{folder}/{next(steps)}")

    placed = on_the_globe(located).select(
        "source_id", "capacity_percent", "risk_level", *[(F.col(c) + 0.0).alias(c) for c in PLACE])
    lows, fulls = (stored(_numbered(placed.where(F.col("risk_level") == risk))) for risk in ("Critical", "Good"))
    low, full = (stored(with_cube(_stock(numbered))) for numbered in (lows, fulls))
    later_low, later_full = stored(_later(lows, low)), stored(_later(fulls, full))
    made = []
    for size in range(_first_size(full), HALVINGS + 1):
        free = [stock.agg(F.sum(F.col("last") - F.col("next") + 1)).first()[0] or 0 for stock in (low, full)]
        if free[0] * free[1] <= last_pairs:
            break
        live = stored(_live(_within(low, full, size), low, full))
        while not (best := stored(_mutual(live))).isEmpty():
            made.append(best)
            low, full = stored(_left(low, best, "low", later_low)), stored(_left(full, best, "full", later_full))
            live = stored(_live(live.select("low", "full", "km"), low, full))
    pairs = _last_pairs(_free(lows, low), _free(fulls, full))
    for best in made:
        pairs = pairs.unionByName(best.select(F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"), "*").select(
            (F.col("low_next") + F.col("i")).alias("low_number"), (F.col("full_next") + F.col("i")).alias("full_number")))

    backups = fulls.select(F.col("number").alias("full_number"), F.col("source_id").alias("backup_source_id"),
                           F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"),
                           F.col("capacity_percent").alias("backup_capacity_percent"))
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("to_lat"), F.col("to_lon"))
    return (lows.join(pairs.join(backups, "full_number"), F.col("number") == F.col("low_number"), "left")
            .select("source_id", "backup_source_id", F.when(F.col("backup_source_id").isNotNull(), km).alias("distance_km"),
                    "backup_capacity_percent"))
