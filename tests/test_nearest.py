"""Nearest backup sources against a comparison of all pairs."""

import math
import random

import pytest

from hydroframe.operators.nearest import nearest_backup_source

SCHEMA = "source_id long, latitude double, longitude double, capacity_percent double, risk_level string"


def _km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_all_over_the_globe_as_by_all_pairs(spark):
    rng = random.Random(5)
    places = [(0.0, 0.0), (90.0, 10.0), (-90.0, 0.0), (10.0, 180.0), (10.0, -180.0), (10.0, -179.9)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(20 + rng.random() / 50, 78 + rng.random() / 50) for _ in range(60)]
    rows = []
    for i in range(400):
        risk, capacity = rng.choice([("Critical", 10.0), ("Good", 61.0 + i / 20), ("Moderate", 45.0)])
        rows.append((i, *rng.choice(places), capacity, risk))
    good = [r for r in rows if r[4] == "Good"]
    found = {r.source_id: r for r in nearest_backup_source(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {r[0] for r in rows if r[4] == "Critical"}
    for i, lat, lon, _, risk in rows:
        if risk == "Critical":
            km, backup, capacity = min((round(_km((lat, lon), g[1:3]), 9), g[0], g[3]) for g in good)
            assert found[i].distance_km == pytest.approx(km, abs=1e-6)
            assert (found[i].backup_source_id, found[i].backup_capacity_percent) == (backup, capacity)


def test_without_backup_and_outside_the_map(spark):
    rows = [(1, 5.0, 5.0, 3.0, "Critical"), (1, 5.0, 5.0, 3.0, "Critical"), (2, 95.0, 5.0, 3.0, "Critical"),
            (3, 5.0, 181.0, 99.0, "Good")]
    found = nearest_backup_source(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(1, None, None, None)] * 2
