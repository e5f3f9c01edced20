"""KPIs, counts, histograms, history de-duplication and trends on small tables."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from hydroframe.operators import history as H
from hydroframe.operators import metrics as M
from hydroframe.operators.filters import SourceSpec, apply_filter
from hydroframe.operators.prepare import prepare_groundwater, prepare_rainfall, prepare_water_sources
from hydroframe.schemas import RAW_SCHEMAS

T0 = datetime(2024, 1, 1)


def src_df(spark, caps, states=None):
    states = states or ["S1"] * len(caps)
    rows = [(i, f"n{i}", s, "D", "Tank", c, 1.0, 2.0, T0) for i, (c, s) in enumerate(zip(caps, states))]
    return prepare_water_sources(spark.createDataFrame(rows, RAW_SCHEMAS["water_sources"]))


def test_kpis_are_zero_when_nothing_matches(spark):
    src = apply_filter(src_df(spark, ["10", "50"]), SourceSpec(min_cap=90, max_cap=10))
    rain = prepare_rainfall(spark.createDataFrame([], RAW_SCHEMAS["rainfall_history"]))
    gw = prepare_groundwater(spark.createDataFrame([], RAW_SCHEMAS["groundwater_levels"]))
    row = M.kpi_overview(src, rain, gw).first()
    assert tuple(row) == (0, 0.0, 0, 0.0, 0.0)


def test_critical_kpi_skips_exactly_30(spark):
    src = apply_filter(src_df(spark, ["0", "29.75", "30", "30.25", "100"]), SourceSpec())
    row = M.kpi_overview(src, src.select("capacity_percent").withColumnRenamed("capacity_percent", "rainfall_cm"),
                         src.select("capacity_percent").withColumnRenamed("capacity_percent", "avg_depth_meters"))
    assert row.first().critical_sources == 2
    counts = {r.risk_level: r.n for r in M.risk_counts(src).collect()}
    assert counts == {"Critical": 3, "Moderate": 1, "Good": 1}


def test_band_counts_list_empty_bands(spark):
    counts = {r.risk_level: r.n for r in M.risk_counts(apply_filter(src_df(spark, ["70"]), SourceSpec())).collect()}
    assert counts == {"Critical": 0, "Moderate": 0, "Good": 1}


def test_top_states_tie_breaks_on_name_and_drops_null(spark):
    src = apply_filter(src_df(spark, ["50", "50", "40", "90"], ["B", "A", "C", None]), SourceSpec())
    got = [(r.rank, r.state) for r in M.top_states_by_capacity(src, k=2).collect()]
    assert got == [(1, "A"), (2, "B")]


def test_histogram_includes_hi_and_empty_bins(spark):
    src = apply_filter(src_df(spark, ["0", "4.99", "5", "100", "100", "n/a"]), SourceSpec())
    rows = M.capacity_histogram(src).collect()
    assert len(rows) == 20 and sum(r.n for r in rows) == 5
    assert (rows[0].n, rows[1].n, rows[19].n, rows[10].n) == (2, 1, 2, 0)
    assert (rows[19].bin_lo, rows[19].bin_hi) == (95.0, 100.0)


def test_value_counts_drop_null_types_and_share_sums_to_one(spark):
    src = src_df(spark, ["1", "2", "3"])
    src = src.withColumn("source_type", F.when(F.col("source_id") == 0, None).otherwise(F.col("source_type")))
    rows = M.source_type_counts(src).collect()
    assert [(r.source_type, r.n) for r in rows] == [("Tank", 2)] and rows[0].share == 1.0


def gw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["groundwater_levels"])


def test_groundwater_latest_keeps_newest_load_and_null_year_key(spark):
    rows = [
        ("W1", "D", 2020, "10", 50.0, 5.0, T0),
        ("W1", "D", 2020, "10", 50.0, 5.0, T0),                      # double load
        ("W1", "D", 2020, "12", 50.0, 5.0, T0 + timedelta(days=3)),  # correction
        ("W1", "D", None, "7", float("nan"), 5.0, T0),
        ("W1", "D", None, "8", 1.0, 5.0, T0 - timedelta(days=1)),
    ]
    out = {(r.well_code, r.assessment_year): (r.avg_depth_meters, r.extraction_pct)
           for r in H.groundwater_latest(gw_rows(spark, rows)).collect()}
    assert out == {("W1", 2020): (12.0, 50.0), ("W1", None): (7.0, None)}


def test_merge_later_loads(spark):
    first = H.groundwater_latest(gw_rows(spark, [("W1", "D", 2020, "10", 1.0, 1.0, T0)]))
    later = gw_rows(spark, [("W1", "D", 2020, "11", 1.0, 1.0, T0 + timedelta(days=1)),
                            ("W1", "D", 2020, "9", 1.0, 1.0, T0 - timedelta(days=1))])
    merged = H.merge_groundwater_loads(first, later).collect()
    assert [r.avg_depth_meters for r in merged] == [11.0]


def test_rainfall_dedupe_keeps_smallest_id(spark):
    rows = [(5, "D", 2020, "Winter", "10", T0), (3, "D", 2020, "Winter", "10", T0 + timedelta(days=1)),
            (4, "D", 2020, "Winter", " 10", T0), (6, None, None, None, None, T0), (7, None, None, None, None, T0)]
    out = H.rainfall_dedupe(spark.createDataFrame(rows, RAW_SCHEMAS["rainfall_history"]))
    got = sorted((r.rainfall_id, r.copies, r.updated_at) for r in out.collect())
    assert got == [(3, 2, T0 + timedelta(days=1)), (4, 1, T0), (6, 2, T0)]


def test_well_slope_matches_least_squares(spark):
    years = [2001, 2003, 2004, 2010]
    depths = [10.0, 11.5, 11.0, 15.25]
    rows = [("W1", "D", y, str(d), 1.0, 1.0, T0) for y, d in zip(years, depths)]
    rows += [("W2", "D", 2001, "5", 1.0, 1.0, T0), ("W2", "D", 2002, "150", 1.0, 1.0, T0)]
    out = {r.well_code: r for r in H.well_depth_slope(H.groundwater_latest(gw_rows(spark, rows))).collect()}
    assert abs(out["W1"].slope_m_per_year - np.polyfit(years, depths, 1)[0]) < 1e-9
    assert (out["W1"].n_years, out["W1"].first_year, out["W1"].last_year) == (4, 2001, 2010)
    assert out["W2"].slope_m_per_year is None and out["W2"].n_years == 1


def test_year_change_uses_previous_year_present(spark):
    rows = [("W1", "D", 2001, "10", 1.0, 1.0, T0), ("W2", "D", 2001, "20", 1.0, 1.0, T0),
            ("W1", "D", 2005, "16", 1.0, 1.0, T0)]
    out = {r.assessment_year: r for r in H.groundwater_year_change(H.groundwater_latest(gw_rows(spark, rows))).collect()}
    assert out[2001].prev_year is None and out[2001].avg_depth_m == 15.0
    assert (out[2005].prev_year, out[2005].change_m) == (2001, 1.0)


def test_depth_forecast_follows_linear_trend(spark):
    rows = [(f"W{y}", "D", y, str(10 + 0.5 * (y - 2000)), 1.0, 1.0, T0) for y in range(2000, 2006)]
    rain = spark.createDataFrame([], RAW_SCHEMAS["rainfall_history"])
    out = H.depth_forecast(H.groundwater_latest(gw_rows(spark, rows)), H.rainfall_dedupe(rain)).first()
    assert out.forecast_year == 2006 and abs(out.forecast_depth_m - 13.0) < 1e-9


def test_depth_forecast_recovers_rainfall_effect(spark):
    # depth = 5 + 0.3 (year - 2000) - 0.01 rainfall, with rainfall varying by year
    rain_by_year = {2000 + i: 100.0 + 37.0 * ((i * 5) % 7) for i in range(8)}
    gw = [(f"W{y}", "D", y, repr(5 + 0.3 * (y - 2000) - 0.01 * r), 1.0, 1.0, T0) for y, r in rain_by_year.items()]
    rain = [(i, "D", y, "Monsoon", repr(r), T0) for i, (y, r) in enumerate(rain_by_year.items())]
    out = H.depth_forecast(H.groundwater_latest(gw_rows(spark, gw)),
                           H.rainfall_dedupe(spark.createDataFrame(rain, RAW_SCHEMAS["rainfall_history"]))).first()
    mean_rain = sum(rain_by_year.values()) / len(rain_by_year)
    assert out.method == "year+rainfall"
    assert abs(out.forecast_depth_m - (5 + 0.3 * 8 - 0.01 * mean_rain)) < 1e-6


def test_depth_forecast_beats_last_year_and_stays_positive(spark, sf001):
    latest = H.groundwater_latest(spark.read.parquet(f"{sf001}/groundwater_levels.parquet"))
    rain = H.rainfall_dedupe(spark.read.parquet(f"{sf001}/rainfall_history.parquet"))
    depth = H.district_year_depth(latest)
    last = depth.groupBy("district_name").agg(F.max("assessment_year").alias("last"), F.count("*").alias("n")).where("n > 1")
    before = latest.join(last, "district_name").where("assessment_year < last").drop("last", "n")
    known = depth.join(last, "district_name").where("assessment_year = last").select("district_name", "avg_depth_m")
    errors = H.depth_forecast(before, rain).join(known, "district_name").agg(
        F.avg(F.abs(F.col("forecast_depth_m") - F.col("avg_depth_m"))).alias("forecast"),
        F.avg(F.abs(F.col("last_avg_depth_m") - F.col("avg_depth_m"))).alias("same")).first()
    assert errors.forecast < errors.same
    assert H.depth_forecast(latest, rain).where("forecast_depth_m < 0").count() == 0


def test_depth_forecast_of_two_years_is_not_carried_on(spark):
    rows = [(f"{d}{y}", d, y, str(20 + (y * 7 + i * 5) % 4), 1.0, 1.0, T0) for i, d in enumerate("ABC") for y in range(2000, 2010)]
    rows += [("S0", "S", 2000, "30", 1.0, 1.0, T0), ("S1", "S", 2001, "10", 1.0, 1.0, T0)]
    rain = H.rainfall_dedupe(spark.createDataFrame([], RAW_SCHEMAS["rainfall_history"]))
    found = {r.district_name: r for r in H.depth_forecast(H.groundwater_latest(gw_rows(spark, rows)), rain).collect()}
    assert 10 < found["S"].forecast_depth_m <= 20


def test_missing_columns_give_null_or_zero(spark):
    wq = spark.createDataFrame([(1, "x")], "station_id long, station_name string")
    row = M.water_quality_summary(wq).first()
    assert tuple(row) == (1, None, None, 0)
    al = spark.createDataFrame([(1,), (2,)], "alert_id long")
    assert tuple(M.alert_counts(al).first()) == (0, 0, 2)


def test_monsoon_departure_classes(spark):
    # district D: yearly monsoon means 0, 50, 100, 150, 200 cm around a long-term mean of 100
    rows = [(i, "D", 2000 + i, "Monsoon", str(v), T0) for i, v in enumerate([0, 50, 100, 150, 200])]
    rows += [(9, "D", 2001, "monsoon", "999", T0), (10, "D", 2002, "Monsoon", "n/a", T0)]
    rain = spark.createDataFrame(rows, RAW_SCHEMAS["rainfall_history"])
    out = {r.record_year: (r.departure_pct, r.departure_class)
           for r in H.monsoon_departure(H.rainfall_dedupe(rain)).collect()}
    assert out == {2000: (-100.0, "No rain"), 2001: (-50.0, "Deficient"), 2002: (0.0, "Normal"),
                   2003: (50.0, "Excess"), 2004: (100.0, "Large excess")}
