"""Convex outlines of groups of points on the map.

The outline of a set is that of its parts' outlines.  So each task reduces its
points to the corners of its own outlines, and only corners are shuffled and
merged, first in many groups per state, then in one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Point = tuple[float, float]
#: Points of one state that a task holds before it reduces them to their corners.
HELD_POINTS = 10_000
FIRST_MERGES = 64


def _turn(a: Point, b: Point, c: Point) -> float:
    """Positive if the way from ``a`` over ``b`` to ``c`` turns left, 0 if it is straight."""
    left, right = (b[0] - a[0]) * (c[1] - a[1]), (b[1] - a[1]) * (c[0] - a[0])
    if abs(left - right) > 1e-12 * (abs(left) + abs(right)):
        return left - right
    (ax, ay), (bx, by), (cx, cy) = ((Fraction(x), Fraction(y)) for x, y in (a, b, c))
    return float((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def outline(points: Iterable[Point]) -> list[Point]:
    """Corners (x, y) of the smallest convex shape around ``points``, counterclockwise from the least x, then y."""
    ordered = sorted(set(points))
    if len(ordered) < 3:
        return ordered

    def half(path: Iterable[Point]) -> list[Point]:
        corners: list[Point] = []
        for p in path:
            while len(corners) > 1 and _turn(corners[-2], corners[-1], p) <= 0:
                corners.pop()
            corners.append(p)
        return corners[:-1]

    return half(ordered) + half(reversed(ordered))


def _corners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The corners of each state's points in one task."""
    held: dict[str, set[Point]] = defaultdict(set)
    for batch in batches:
        for state, rows in batch.groupby("state"):
            held[state].update(zip(rows["longitude"].tolist(), rows["latitude"].tolist(), strict=True))
            if len(held[state]) > HELD_POINTS:
                held[state] = set(outline(held[state]))
    for state, points in held.items():
        corners = outline(points)
        yield pd.DataFrame({"state": state, "longitude": [x for x, _ in corners], "latitude": [y for _, y in corners]})


def state_outlines(located: DataFrame) -> DataFrame:
    """Corners of the outline of each state's sources, numbered counterclockwise.

    Takes rows with both coordinates.  Longitude and latitude are taken as flat
    x and y.  Points on a side between two corners are no corners.
    """

    def numbered(rows: pd.DataFrame) -> pd.DataFrame:
        corners = outline(zip(rows["longitude"].tolist(), rows["latitude"].tolist(), strict=True))
        return pd.DataFrame({"state": rows["state"].iloc[0], "corner_no": range(1, len(corners) + 1),
                             "latitude": [y for _, y in corners], "longitude": [x for x, _ in corners]})

    # -0.0 and 0.0 are one position.
    points = located.where("state is not null").select("state", *[(F.col(c) + 0.0).alias(c) for c in ("longitude", "latitude")])
    schema = "state string, longitude double, latitude double"
    merged = (points.mapInPandas(_corners, schema).repartition("state", F.pmod(F.spark_partition_id(), F.lit(FIRST_MERGES)))
              .mapInPandas(_corners, schema))
    return merged.groupBy("state").applyInPandas(numbered, "state string, corner_no int, latitude double, longitude double")
