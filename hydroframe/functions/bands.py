"""Banding measures into ordered classes.

Bands are right-closed intervals ``(lo, hi]``; only when ``include_lowest`` is
set does the first band also take its lower edge.  A value on no interval,
including NULL, gets a NULL band.  (Spark ML's ``Bucketizer`` closes bins on
the left, which would move every edge value into the next band.)
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydroframe import schemas


def band(col: Column | str, edges: Sequence[float], labels: Sequence[str],
         include_lowest: bool = False) -> Column:
    """Label of the right-closed interval of ``edges`` holding ``col``."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need exactly one more edge than labels")
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        lower = (c >= lo) if (i == 0 and include_lowest) else (c > lo)
        cond = lower if math.isinf(hi) else lower & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def risk_level(capacity: Column | str) -> Column:
    """Critical for [0, 30], Moderate for (30, 60], Good for (60, 100]."""
    return band(capacity, schemas.RISK_EDGES, schemas.RISK_LABELS, include_lowest=True)


def stress_level(depth: Column | str) -> Column:
    """Low for (0, 20], Moderate for (20, 40], High for (40, 100] metres."""
    return band(depth, schemas.STRESS_EDGES, schemas.STRESS_LABELS)


def rainfall_category(rain: Column | str) -> Column:
    """Low (0, 50], Moderate (50, 150], High (150, 300], Extreme above 300 cm."""
    return band(rain, schemas.RAINFALL_EDGES, schemas.RAINFALL_LABELS)


def marker_color(capacity: Column | str) -> Column:
    """Map marker colour: red below 30, orange below 60, green otherwise.

    This differs from :func:`risk_level` on purpose: a capacity of exactly 30
    is a Critical source but an orange marker.
    """
    c = F.col(capacity) if isinstance(capacity, str) else capacity
    return (F.when(c < schemas.MARKER_RED_BELOW, F.lit("red"))
            .when(c < schemas.MARKER_ORANGE_BELOW, F.lit("orange"))
            .otherwise(F.lit("green")))
