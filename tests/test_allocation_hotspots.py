"""Backup allocation and capacity hotspots against a comparison of all pairs."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from hydroframe.operators import allocation
from hydroframe.operators.allocation import backup_allocation
from hydroframe.operators.hotspots import capacity_hotspots, dealt, neighbourhoods
from hydroframe.sources.sinks import write_table
from tests.test_nearest import SCHEMA, _km

RISKS = [("Critical", 10.0), ("Good", 90.0), ("Moderate", 45.0)]


def sources(seed, n, places):
    rng = random.Random(seed)
    return [(i, *rng.choice(places), capacity + rng.random(), risk)
            for i in rng.sample(range(10 * n), n) for risk, capacity in [rng.choice(RISKS)]]


def globe(seed, n):
    """Places all over the globe, the poles and the date line, a cluster, and one that many sources share."""
    rng = random.Random(seed)
    places = [(0.0, 0.0), (90.0, 10.0), (-90.0, 0.0), (10.0, 180.0), (10.0, -180.0), (10.0, -179.9)] + [(5.0, 5.0)] * (n // 3)
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(n // 2)]
    return places + [(20 + rng.random(), 78 + rng.random()) for _ in range(n // 2)]


def plain_allocation(rows):
    low, full = ([r for r in rows if r[4] == risk] for risk in ("Critical", "Good"))
    pairs = sorted((round(_km(a[1:3], b[1:3]), 9), a[0], b[0]) for a in low for b in full)
    found, taken = {}, set()
    for km, a, b in pairs:
        if a not in found and b not in taken:
            found[a] = b, km
            taken.add(b)
    return {r[0]: found.get(r[0], (None, None)) for r in low}


#: Places on a line of equal steps, where many distances are equal.
EVEN = [(0.0, float(i)) for i in range(12)]


@pytest.mark.parametrize(("last_pairs", "places"), [(10**9, globe(1, 60)), (0, globe(1, 60)), (50, globe(2, 60)), (0, EVEN)])
def test_allocation_makes_the_nearest_pair_first(spark, last_pairs, places):
    """The same in one task, in rounds to the end, and with the last ones in one task."""
    rows = sources(4, 130, places)
    found = backup_allocation(spark.createDataFrame(rows, SCHEMA), last_pairs).collect()
    expected = plain_allocation(rows)
    assert len(found) == len(expected)
    capacity = {r[0]: r[3] for r in rows}
    for r in found:
        backup, km = expected[r.source_id]
        assert (r.backup_source_id, r.backup_capacity_percent) == (backup, capacity.get(backup)), r
        assert r.distance_km == (None if km is None else pytest.approx(km, abs=1e-6))


def test_rounds_of_the_allocation_broadcast_nothing(spark, monkeypatch):
    """A round's joins stay in the tasks, so the driver does not receive the sources again in each round."""
    plans = []

    def write(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_table(df, path)

    monkeypatch.setattr(allocation, "write_table", write)
    backup_allocation(spark.createDataFrame(sources(4, 40, globe(1, 20)), SCHEMA), 0)
    rounds = [p for p in plans if "km#" in p or "taken#" in p]
    assert len(rounds) > 10
    assert not [p for p in rounds if "Broadcast" in p]


def test_allocation_without_backups(spark):
    rows = [(1, 5.0, 5.0, 3.0, "Critical"), (2, 95.0, 5.0, 99.0, "Good")]
    for last_pairs in (0, 100):
        assert [tuple(r) for r in backup_allocation(spark.createDataFrame(rows, SCHEMA), last_pairs).collect()] == [(1, None, None, None)]
        assert backup_allocation(spark.createDataFrame([], SCHEMA), last_pairs).count() == 0


@pytest.mark.parametrize("radius", [0.5, 25.0, 900.0])
def test_hotspots_match_all_pairs(spark, radius):
    rows = sources(7, 400, globe(3, 100))
    mean, deviation = statistics.fmean(r[3] for r in rows), statistics.pstdev(r[3] for r in rows)
    expected, n = {}, len(rows)
    for r in rows:
        near = [s[3] for s in rows if _km(r[1:3], s[1:3]) <= radius]
        k = len(near)
        if k < n:
            score = (sum(near) - k * mean) / (deviation * math.sqrt((n * k - k * k) / (n - 1)))
            if abs(score) >= 1.0:
                expected[r[0]] = k, statistics.fmean(near), score, "low" if score < 0 else "high"
    found = {r.source_id: tuple(r)[1:] for r in capacity_hotspots(spark.createDataFrame(rows, SCHEMA), radius, 1.0).collect()}
    assert found.keys() == expected.keys() and len(found) > 10
    for i, (k, average, score, kind) in expected.items():
        assert found[i] == (k, pytest.approx(average), pytest.approx(score), kind)


@pytest.mark.parametrize("crowd", [10**6, 200])
def test_neighbourhoods_of_a_crowded_area(spark, crowd):
    """The same sums whether one task or several share an area."""
    rng = random.Random(5)
    rows = [(20 + rng.random(), 78 + rng.random(), rng.randint(1, 3), rng.random()) for _ in range(600)]
    found = neighbourhoods(spark.createDataFrame(rows, "latitude double, longitude double, n long, total double"), 25.0, crowd)
    sums = {(r.latitude, r.longitude): (r.n, r.total) for r in found.collect()}
    assert len(sums) == len(rows)
    for r in rows:
        near = [s for s in rows if _km(r[:2], s[:2]) <= 25.0]
        assert sums[r[:2]] == (sum(s[2] for s in near), pytest.approx(sum(s[3] for s in near)))


def test_positions_travel_a_few_times_however_crowded(spark):
    """2,000 positions on a few square kilometres have 2,000 neighbours each."""
    crowded = spark.range(2000).select((20 + F.rand(1) / 50).alias("latitude"), (78 + F.rand(2) / 50).alias("longitude"),
                                       F.lit(1).alias("n"), F.lit(0.5).alias("total"))
    asking, held = dealt(crowded, 25.0 / 6371)
    assert asking.count() == 2000
    assert held.count() <= 8 * 2000


def test_hotspots_without_differences(spark):
    same = [(i, 5.0 + i, 5.0, 0.1, "Critical") for i in range(5)]
    for rows in (same, same[:1], []):
        assert capacity_hotspots(spark.createDataFrame(rows, SCHEMA)).count() == 0
