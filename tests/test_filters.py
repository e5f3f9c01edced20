"""Dashboard filters, searches and the filter summary on small tables."""

import gc
import time
from datetime import datetime
from pathlib import Path

import pytest

from hydroframe.operators.filters import (
    GroundwaterSpec,
    SourceSpec,
    StationSpec,
    apply_filter,
    districts_in_state,
    filter_summary,
    predicate,
    search_groundwater,
    search_sources,
)
from hydroframe.operators.prepare import prepare_groundwater, prepare_stations, prepare_water_sources
from hydroframe.schemas import RAW_SCHEMAS
from hydroframe.sources.sinks import shared_dir

T0 = datetime(2024, 1, 1)


@pytest.fixture()
def sources(spark):
    rows = [
        (1, "A", "S1", "D1", "Tank", "10", 20.0, 80.0, T0),
        (2, "B", "S1", "D2", "Lake", "30", 21.0, 81.0, T0),
        (3, "C", "S2", "D3", "Tank", "60", None, 82.0, T0),
        (4, "D", "S2", "D3", "TANK", "n/a", 22.0, 83.0, T0),
        (5, "E", "S'Q", "D4", "Pond", "104", 23.0, 84.0, T0),
        (6, "F", None, None, None, None, 24.0, 85.0, T0),
        (7, "G", "S1", "D1", "Tank", " 95.5 ", 25.0, 86.0, T0),
    ]
    return prepare_water_sources(spark.createDataFrame(rows, RAW_SCHEMAS["water_sources"]))


def ids(df, col="source_id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_default_dashboard_filter_drops_null_and_out_of_range(sources):
    assert ids(apply_filter(sources, SourceSpec())) == [1, 2, 3, 7]


def test_search_keeps_null_and_out_of_range_until_narrowed(sources):
    assert ids(search_sources(sources, SourceSpec())) == [1, 2, 3, 4, 5, 6, 7]
    assert ids(search_sources(sources, SourceSpec(min_cap=20))) == [2, 3, 7]


def test_equalities_are_exact_and_quote_is_data(sources):
    assert ids(apply_filter(sources, SourceSpec(source_type="Tank"))) == [1, 3, 7]
    assert ids(apply_filter(sources, SourceSpec(state="S1", risk="Critical"))) == [1, 2]
    assert ids(search_sources(sources, SourceSpec(state="S'Q"))) == [5]


def test_min_above_max_gives_no_rows(sources):
    assert ids(apply_filter(sources, SourceSpec(min_cap=80, max_cap=20))) == []


def test_narrowing_never_adds_rows_and_filter_within_search(sources):
    specs = [SourceSpec(), SourceSpec(state="S1"), SourceSpec(state="S1", min_cap=15), SourceSpec(max_cap=50)]
    for spec in specs:
        assert set(ids(apply_filter(sources, spec))) <= set(ids(search_sources(sources, spec)))
    assert set(ids(apply_filter(sources, specs[2]))) <= set(ids(apply_filter(sources, specs[1])))


def test_predicate_on_missing_column_is_skipped(sources):
    trimmed = sources.drop("district")
    assert ids(apply_filter(trimmed, SourceSpec(district="nowhere"))) == [1, 2, 3, 7]


def test_search_order_and_positions(sources):
    out = search_sources(sources, SourceSpec()).collect()
    assert [r.row_num for r in out] == list(range(1, 8))
    # NULL capacities first, then descending; ties broken by the remaining columns
    assert [r.source_id for r in out] == [4, 6, 5, 7, 3, 2, 1]
    top = search_sources(sources, SourceSpec(), limit=3).collect()
    assert [(r.row_num, r.source_id) for r in top] == [(1, 4), (2, 6), (3, 5)]


def test_groundwater_extraction_above_100_dropped_by_filter_kept_by_search(spark):
    rows = [("W1", "D1", 2020, "10", 120.0, 5.0, T0), ("W2", "D1", 2021, "0", 50.0, 5.0, T0),
            ("W3", None, None, None, float("nan"), 5.0, T0)]
    gw = prepare_groundwater(spark.createDataFrame(rows, RAW_SCHEMAS["groundwater_levels"]))
    assert ids(apply_filter(gw, GroundwaterSpec()), "well_code") == ["W2"]
    ordered = [r.well_code for r in search_groundwater(gw, GroundwaterSpec()).collect()]
    assert ordered == ["W3", "W2", "W1"]


def test_station_status_is_case_sensitive(spark):
    rows = [(1, "a", "S", "D", "7", "8", 5.0, "Active", T0), (2, "b", "S", "D", "7", "8", 5.0, "active", T0),
            (3, "c", "S", "D", "14.2", "8", 5.0, "Active", T0), (4, "d", "S", "D", "7", "8", -1.0, "Active", T0)]
    st = prepare_stations(spark.createDataFrame(rows, RAW_SCHEMAS["water_monitoring_stations"]))
    assert ids(apply_filter(st, StationSpec(status="Active")), "station_id") == [1]


def test_filter_summary_counts_and_labels(sources):
    spec = SourceSpec(state="S1", min_cap=5)
    row = filter_summary([("water_sources", sources, spec)]).first()
    assert row.n_filters == 2 and row.total_rows == 7
    assert row.matched_rows == len(ids(apply_filter(sources, spec)))
    assert row.active_filters == "State: S1; Capacity: 5% - 100%"
    assert predicate(sources, SourceSpec(), "search") is not None


def test_districts_in_state(sources):
    got = districts_in_state(sources, "state", "district", "S1").collect()
    assert [(r.value, r.position) for r in got] == [("D1", 1), ("D2", 2)]
    assert districts_in_state(sources, "state", "district", "unknown").count() == 0


def test_positions_are_consecutive_across_many_partitions(spark):
    from pyspark.sql import functions as F

    from hydroframe.operators.ordering import with_positions

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(i % 37, None if i % 11 == 0 else float(i % 13), f"k{i % 7}") for i in range(3000)]
        df = spark.createDataFrame(rows, "a int, b double, c string").repartition(5)
        order = [F.col("b").desc_nulls_first(), F.col("a").asc_nulls_last(), F.col("c").asc_nulls_last()]
        out = with_positions(df, order)
        assert out.rdd.getNumPartitions() > 1
        got = out.collect()
        assert [r.row_num for r in got] == list(range(1, 3001))
        expected = sorted(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0], r[2]))
        assert [(r.a, r.b, r.c) for r in got] == expected
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_identical_rows_spread_over_tasks_and_stay_together(spark):
    from pyspark.sql import functions as F

    from hydroframe.operators.ordering import with_positions

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # a third of the rows are copies of one row
        rows = [(1, "same")] * 1000 + [(i, f"v{i}") for i in range(2000)]
        df = spark.createDataFrame(rows, "a int, b string").repartition(4)
        out = with_positions(df, [F.col("a").asc(), F.col("b").asc()])
        sizes = [n for n in out.rdd.glom().map(len).collect() if n]
        assert max(sizes) < 1000
        got = [(r.a, r.b) for r in out.collect()]
        assert got == sorted(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_spec_from_widget_selection():
    spec = SourceSpec.from_selection(state="All States", district="D1", source_type="All Types", min_cap=10)
    assert spec == SourceSpec(district="D1", min_cap=10)
    assert GroundwaterSpec.from_selection(year="All Years", stress="High").set_equalities() == [
        ("stress_level", "High", "Stress")]


def test_band_filters_ignore_a_stored_band(spark):
    """A band column that the stored table brings along is worked out anew before and after the scan."""
    from hydroframe.operators.filters import SourceSpec, apply_filter, raw_prefilter
    from hydroframe.operators.prepare import prepare_water_sources

    raw = spark.createDataFrame([(1, "12", "Good"), (2, "90", "Critical"), (3, "15\n", "Critical")],
                                "source_id long, capacity_percent string, risk_level string")
    raw = raw.selectExpr("*", "cast(null as double) latitude", "cast(null as double) longitude")
    spec = SourceSpec(risk="Critical")
    found = apply_filter(prepare_water_sources(raw_prefilter(raw, spec)), spec)
    assert [r["source_id"] for r in found.collect()] == [1]


def test_released_search_leaves_no_files(spark, sources):
    copies = lambda: set(Path(shared_dir(spark).removeprefix("file:")).glob("rdd-*"))
    before = copies()
    found = search_sources(sources, SourceSpec())
    assert found.count() == 7
    own = copies() - before
    assert own
    del found
    for _ in range(60):
        gc.collect()
        spark._jvm.System.gc()
        if not own & copies():
            break
        time.sleep(0.5)
    assert not own & copies()
