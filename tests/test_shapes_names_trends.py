"""Outlines, similar names, shifts, drought index and stored well counts against plain Python."""

import math
import random
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from itertools import combinations
from statistics import NormalDist, fmean

import pytest

from hydroframe.operators import drought, names, outlines, well_counts, wells


def turn(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def plain_outline(points):
    """Corners of whole-number points: those that lie on no line between others and inside no triangle of them."""
    points, corners = sorted(set(points)), []
    for p in points:
        # A corner has a line through it with all other points on one side, and on the line all in one direction.
        others = [q for q in points if q != p]
        ahead = [q for q in others if all(turn(p, q, r) >= 0 for r in others)]
        if not others or (ahead and not any((q[0] - p[0]) * (r[0] - p[0]) + (q[1] - p[1]) * (r[1] - p[1]) < 0
                                            for q in ahead for r in others if turn(p, q, r) == 0)):
            corners.append(p)
    return corners


@pytest.mark.parametrize("held", [10_000, 5])
def test_state_outlines(spark, monkeypatch, held):
    monkeypatch.setattr(outlines, "HELD_POINTS", held)
    rng = random.Random(2)
    states = {f"s{i}": [(rng.randrange(-4, 5), rng.randrange(-4, 5)) for _ in range(n)] for i, n in enumerate([1, 2, 3, 5, 9, 40, 200])}
    states["line"] = [(i, 2 * i) for i in range(9)]
    states["same"] = [(3, 3)] * 20
    rows = [(state, float(y), float(x)) for state, points in states.items() for x, y in points] + [(None, 1.0, 1.0)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "state string, latitude double, longitude double").repartition(5)
    found = defaultdict(list)
    for r in sorted(outlines.state_outlines(table).collect(), key=lambda r: r.corner_no):
        found[r.state].append((r.longitude, r.latitude))
    assert found.keys() == states.keys()
    for state, points in states.items():
        corners = found[state]
        assert sorted(corners) == plain_outline(points) and corners[0] == min(points), state
        assert len(corners) < 3 or all(turn(*(corners * 2)[i:i + 3]) > 0 for i in range(len(corners)))


def test_corners_of_a_nearly_straight_side():
    """0.1 + 0.2 is not 0.3: these points are told apart exactly."""
    assert outlines.outline([(0.1, 0.1), (0.2, 0.2), (0.3, 0.3)]) == [(0.1, 0.1), (0.3, 0.3)]
    assert len(outlines.outline([(0.1, 0.1), (0.2, 0.2), (0.1 + 0.2, 0.3)])) == 3


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_source_names(spark):
    rng = random.Random(8)
    words = ["abcab", "abcabcabcabc", "ünder", "x", "ab", "lake no. 31", "lake no. 32", "long name " * 30]
    stored = []
    for _ in range(250):
        name = list(rng.choice(words))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name[at:at + rng.randrange(2)] = rng.choice(["", "a", "é", "1", "ß"])
        stored.append((rng.choice(["North", "north ", "South"]), "".join(name)))
    stored += [(None, "abcab"), ("North", None), ("North", "  "), ("South", "ABCAB "), ("South", unicodedata.normalize("NFD", "ÜNDER"))]
    normal = lambda s: unicodedata.normalize("NFC", s.strip()).casefold()
    counted = Counter((normal(d), normal(n)) for d, n in stored if d is not None and n is not None and normal(n))
    expected = set()
    for (d, a), (e, b) in combinations(sorted(counted), 2):
        if d == e and [c for c in a if c in "0123456789"] == [c for c in b if c in "0123456789"] and edits(a, b) <= 2:
            expected.add((d, a, b, edits(a, b), counted[d, a], counted[d, b]))
    found = names.similar_source_names(spark.createDataFrame(stored, "district string, source_name string")).collect()
    assert len(found) == len(expected) > 100 and {tuple(r) for r in found} == expected


def plain_cut(depths, cost=100.0):
    """The best of all ways to cut ``depths`` into stretches of two at least."""
    n, ways = len(depths), []
    for k in range(n // 2):
        for cuts in combinations(range(2, n - 1), k):
            edges = [0, *cuts, n]
            parts = [depths[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) > 1:
                ways.append((round(sum((d - fmean(p)) ** 2 for p in parts for d in p) + cost * k, 7), k, list(cuts)))
    return min(ways)[2]


def test_depth_changepoints(spark):
    rng = random.Random(6)
    wells_ = {f"w{i}": [float(rng.choice([10, 10, 12, 20, 25, 40])) for _ in range(rng.randrange(1, 10))] for i in range(150)}
    day = datetime(2020, 1, 1, tzinfo=timezone.utc)
    rows = [(w, 2000 + 2 * i, str(d), day) for w, depths in wells_.items() for i, d in enumerate(depths)]
    # Replaced, unreadable and impossible readings do not count.
    rows += [("w0", 2000, "99", day - timedelta(days=1)), ("w1", 1990, "dry", day), ("w2", 1991, "-5", day), ("w3", None, "50", day)] + rows[:30]
    table = spark.createDataFrame(rows, "well_code string, assessment_year int, avg_depth_meters string, loaded_at timestamp")
    found = {(r.well_code, r.shift_year): (r.depth_before_m, r.depth_after_m) for r in wells.depth_changepoints(table).collect()}
    expected = {}
    for w, depths in wells_.items():
        edges = [0, *(plain_cut(depths) if len(depths) > 3 else []), len(depths)]
        means = [fmean(depths[a:b]) for a, b in zip(edges, edges[1:])]
        expected |= {(w, 2000 + 2 * at): pytest.approx(m) for at, m in zip(edges[1:-1], zip(means, means[1:]))}
    assert found == expected and len(found) > 50


def gamma_below(shape, x, steps=20_000):
    """Share of a gamma distribution below x, by adding up its density; even steps of a power keep it finite at 0."""
    power = min(shape, 1.0)
    places = ((i + 0.5) / steps * x ** power for i in range(steps))
    return sum(math.exp(-u ** (1 / power)) * u ** (shape / power - 1) for u in places) * x ** power / steps / power / math.gamma(shape)


def test_drought_index(spark):
    rng = random.Random(4)
    rain = {("wet", "Monsoon"): [rng.gammavariate(3, 40) for _ in range(25)],
            ("dry", "Winter"): [0.0] * 6 + [rng.gammavariate(0.8, 9) for _ in range(14)],
            ("few", "Winter"): [0.0] * 20 + [5.0 + i for i in range(9)], ("even", "Winter"): [7.5] * 15}
    rows = [(*k, 2000 + i, cm) for k, values in rain.items() for i, cm in enumerate(values)]
    found = defaultdict(list)
    table = spark.createDataFrame(rows, "district_name string, season string, record_year int, avg_cm double")
    for r in drought.drought_index(table).collect():
        assert r.n_years == len(rain[r.district_name, r.season])
        found[r.district_name, r.season].append((r.avg_cm, r.spi))
    assert all(spi is None for k in (("few", "Winter"), ("even", "Winter")) for _, spi in found[k])
    for key in (("wet", "Monsoon"), ("dry", "Winter")):
        wet = [cm for cm in rain[key] if cm > 0]
        mean, logs = fmean(wet), fmean(map(math.log, wet))
        fit = lambda k: k * math.log(k / mean) - math.lgamma(k) + (k - 1) * logs - k
        low, high = 0.05, 100.0
        for _ in range(200):
            a, b = low + (high - low) / 3, high - (high - low) / 3
            low, high = (a, high) if fit(a) < fit(b) else (low, b)
        dry = 1 - len(wet) / len(rain[key])
        for cm, spi in found[key]:
            rank = dry + (1 - dry) * gamma_below(low, cm / mean * low) if cm else dry
            assert spi == pytest.approx(max(-3, min(3, NormalDist().inv_cdf(rank))), abs=2e-4)
        assert [s for _, s in sorted(found[key])] == sorted(s for _, s in found[key])


def test_stored_summaries_answer_any_range(spark, tmp_path):
    rng = random.Random(9)
    day = datetime(2021, 1, 1, tzinfo=timezone.utc)
    rows = [(f"w{rng.randrange(3000)}", day + timedelta(days=rng.randrange(500), hours=rng.randrange(24))) for _ in range(20_000)]
    well_counts.daily_summaries(spark.createDataFrame(rows, "well_code string, loaded_at timestamp")).write.parquet(f"{tmp_path}/days")
    stored = spark.read.parquet(f"{tmp_path}/days")
    ranges = [(date(2021, 1, 1), date(2021, 1, 1)), (date(2021, 2, 10), date(2021, 7, 3)), (date(2000, 1, 1), date(2030, 1, 1))]
    found = well_counts.wells_between(stored, spark.createDataFrame(ranges, "first_date date, last_date date")).collect()
    assert len(found) == 3
    for r in found:
        inside = [w for w, at in rows if r.first_date <= at.date() <= r.last_date]
        assert r.n_rows == len(inside) and r.n_wells == pytest.approx(len(set(inside)), rel=0.05)
    for r in well_counts.wells_by_month(stored).collect():
        own = {w for w, at in rows if (at.year, at.month) == (r.month.year, r.month.month)}
        year = {w for w, at in rows if 0 <= (r.month.year - at.year) * 12 + r.month.month - at.month < 12}
        assert (r.n_wells, r.n_wells_12_months) == (pytest.approx(len(own), rel=0.05), pytest.approx(len(year), rel=0.05))
