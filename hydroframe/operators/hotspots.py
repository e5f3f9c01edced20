"""Sources whose surroundings hold unusually little or much water (Getis-Ord statistic).

Positions are dealt to square tiles at least as wide as the radius.  Each tile
also gets the positions around it that the radius reaches, so every position
travels a few times, however many neighbours it has.  Where very many meet,
they are dealt to several tasks, whose sums are added.

Within a task positions form small cells.  A cell wholly within the radius of
another adds its sum, and one wholly beyond it is passed over.  Distances are
taken only between positions of cells that the radius cuts.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydroframe.operators.nearest import EARTH_RADIUS_KM, HALVINGS, on_the_globe, with_cube

RADIUS_KM = 25.0
LEAST_SCORE = 1.96
#: Tiles are at least 2**7 of the smallest cubes wide, about 100 km.
LEAST_SIZE = 7
#: Where more positions than this meet in a tile, several tasks share them.
CROWD = 250_000
CELL = 16
TASK = ["tile", "part", "held_part"]


class _Cells:
    """Positions in cells of ``CELL`` neighbours each, with the centre and the reach of every cell."""

    def __init__(self, rows: pd.DataFrame) -> None:
        n = len(rows)
        lat, lon = rows["latitude"].to_numpy(float), rows["longitude"].to_numpy(float)
        strips = max(1, math.isqrt(n // CELL))
        strip = np.empty(n, np.int64)
        strip[np.argsort(lat)] = np.arange(n) * strips // n
        self.order = np.lexsort((lon, strip))
        lat, lon = np.radians(lat[self.order]), np.radians(lon[self.order])
        self.points = np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
        self.starts = np.arange(0, n, CELL)
        self.sizes = np.diff(self.starts, append=n)
        self.centres = np.add.reduceat(self.points, self.starts) / self.sizes[:, None]
        self.squares = (self.centres * self.centres).sum(1)
        off = np.linalg.norm(self.points - np.repeat(self.centres, self.sizes, axis=0), axis=1)
        self.reach = np.maximum.reduceat(off, self.starts)


def sums_within(asking: pd.DataFrame, held: pd.DataFrame, straight: float) -> np.ndarray:
    """Per row of ``asking`` the sums of n and total over the rows of ``held`` at most ``straight`` Earth radii away."""
    ask, have = _Cells(asking), _Cells(held)
    values = held[["n", "total"]].fillna(0).to_numpy(float)[have.order]
    cell_sums = np.add.reduceat(values, have.starts)
    sums = np.empty((len(asking), 2))
    for start, size, centre, reach in zip(ask.starts, ask.sizes, ask.centres, ask.reach, strict=True):
        apart = np.sqrt(np.maximum(have.squares + centre @ centre - 2 * have.centres @ centre, 0))
        slack = have.reach + reach + 1e-7
        within = apart + slack <= straight
        cut = np.flatnonzero(~within & (apart - slack <= straight))
        rows = (have.starts[cut, None] + np.arange(CELL)).ravel()
        rows = rows[rows < len(values)]
        # Near the origin, products of coordinates keep their precision.
        a, b = ask.points[start:start + size] - centre, have.points[rows] - centre
        squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
        sums[ask.order[start:start + size]] = within @ cell_sums + (squares <= straight**2) @ values[rows]
    return sums


def dealt(positions: DataFrame, straight: float, crowd: int = CROWD) -> tuple[DataFrame, DataFrame]:
    """``positions`` dealt to tasks by ``TASK``: those that ask, and those held ready up to ``straight`` Earth radii around."""
    placed = with_cube(positions)
    cubes = straight / 2 * (1 << HALVINGS)
    size = min(HALVINGS, max(LEAST_SIZE, math.ceil(math.log2(cubes))))

    def tile(steps: tuple[int, int, int] = (0, 0, 0)) -> Column:
        """The number of the tile that is ``steps`` away from a position's own."""
        return sum((F.shiftright(c, size) + step + 1) * (1 << 20 * i) for i, (c, step) in enumerate(zip("xyz", steps)))

    def gap(c: str, step: int) -> Column:
        """How many of the smallest cubes lie between a position and the tile ``step`` away."""
        inside = F.col(c) % (1 << size)
        return {-1: inside, 0: F.lit(0), 1: (1 << size) - 1 - inside}[step]

    reached = F.array_compact(F.array(*[
        F.when(F.sqrt(sum(F.pow(gap(c, step), 2) for c, step in zip("xyz", steps))) <= cubes + 0.01, tile(steps))
        for steps in ((i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1))]))
    own = placed.withColumn("tile", tile())
    around = placed.withColumn("tile", F.explode(reached))
    tiles = (around.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / crowd).alias("parts"))
             .join(own.select("tile").distinct(), "tile", "left_semi"))
    part, each = F.pmod(F.xxhash64("latitude", "longitude"), "parts"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    asking = own.join(tiles, "tile").select("tile", part.alias("part"), each.alias("held_part"), "latitude", "longitude")
    # Aliases tell these columns from those of the same table in ``asking``.
    held = around.join(tiles, "tile").select("tile", each.alias("part"), part.alias("held_part"),
                                             *[F.col(c).alias(c) for c in ("latitude", "longitude", "n", "total")])
    return asking, held


def neighbourhoods(positions: DataFrame, radius_km: float = RADIUS_KM, crowd: int = CROWD) -> DataFrame:
    """latitude, longitude, and the sums of n and total over all ``positions`` within ``radius_km``, itself included.

    ``positions`` are distinct, within the usual degrees, with columns n and total.
    """
    straight = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    asking, held = dealt(positions, straight, crowd)

    def add(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = asking[["latitude", "longitude"]]
        n, total = sums_within(asking, held, straight).T if len(asking) and len(held) else np.zeros((2, len(asking)))
        return found.assign(n=n.astype(np.int64), total=total)

    sums = asking.groupBy(*TASK).cogroup(held.groupBy(*TASK)).applyInPandas(add, "latitude double, longitude double, n long, total double")
    return sums.groupBy("latitude", "longitude").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def capacity_hotspots(located: DataFrame, radius_km: float = RADIUS_KM, least_score: float = LEAST_SCORE) -> DataFrame:
    """Sources with an unusual mean capacity within ``radius_km``, by their score.

    Takes prepared sources with both coordinates; positions outside the usual
    degrees are left out.  The score compares the sum of capacities around a
    source with what as many sources taken anywhere would hold.
    """
    placed = on_the_globe(located)
    by_position = placed.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n"), F.sum("capacity_percent").alias("total"))
    capacity = F.col("capacity_percent")
    whole = placed.agg(F.count(F.lit(1)).alias("all"), F.avg(capacity).alias("mean"),
                       F.when(F.min(capacity) < F.max(capacity), F.stddev_pop(capacity)).alias("deviation"))
    k, n = F.col("n"), F.col("all")
    score = F.try_divide(F.col("total") - k * F.col("mean"), F.col("deviation") * F.sqrt(F.try_divide(n * k - k * k, n - 1)))
    scored = (neighbourhoods(by_position, radius_km).crossJoin(F.broadcast(whole)).withColumn("z_score", score)
              .where(F.abs("z_score") >= least_score))
    return placed.select("source_id", "latitude", "longitude").join(scored, ["latitude", "longitude"]).select(
        "source_id", k.alias("n_neighbours"), (F.col("total") / k).alias("avg_capacity_percent"), "z_score",
        F.when(F.col("z_score") < 0, "low").otherwise("high").alias("kind"))
