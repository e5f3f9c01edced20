"""k-means regions, approximate summaries against exact answers, and physical plans."""

import math

from pyspark.sql import functions as F

from hydroframe.jobs import JOBS
from hydroframe.operators.filters import SourceSpec, apply_filter
from hydroframe.operators.regions import source_regions
from hydroframe.plans import common, dashboard
from hydroframe.schemas import GROUNDWATER


def test_regions_assign_every_point_to_its_nearest_centre(spark, sf001):
    located = dashboard.geolocated_sources(spark, sf001)
    out = source_regions(located, k=5).collect()
    assert len(out) == located.count()
    centres = {r.region: (r.center_lat, r.center_lon) for r in out}
    assert len(centres) == 5
    shrink = math.cos(math.radians(sum(r.latitude for r in out) / len(out)))

    def km(r, c):
        return math.dist((r.latitude, r.longitude * shrink), (c[0], c[1] * shrink)) * 111.195

    for r in out:
        best = min(km(r, c) for c in centres.values())
        assert abs(r.distance_km - best) < 1e-6


def test_approx_quantiles_within_rank_error(spark, sf001):
    out = JOBS["approx_depth_quantiles_by_year"](spark, sf001).collect()
    gw = common.raw(spark, sf001, GROUNDWATER)
    from hydroframe.functions import coerce_measure
    depth = gw.select("assessment_year", coerce_measure(gw, "avg_depth_meters").alias("d")).where(
        (F.col("d") >= 0) & (F.col("d") <= 100)).toPandas()
    for r in out:
        values = sorted(depth.loc[depth.assessment_year == r.assessment_year, "d"])
        n = len(values)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_approx_wells_within_five_percent(spark, sf001):
    out = {r.district_name: r for r in JOBS["approx_wells_per_district"](spark, sf001).collect()}
    exact = (common.raw(spark, sf001, GROUNDWATER).where(F.col("district_name").isNotNull())
             .groupBy("district_name").agg(F.countDistinct("well_code").alias("w"), F.count("*").alias("n")).collect())
    for r in exact:
        assert out[r.district_name].n_rows == r.n
        assert abs(out[r.district_name].n_wells - r.w) <= 0.05 * r.w


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_equality_filters_reach_the_parquet_scan(spark, sf001):
    df = apply_filter(common.sources(spark, sf001), SourceSpec(state="S1", source_type="Tank"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(state), IsNotNull(source_type), EqualTo(state,S1), EqualTo(source_type,Tank)" in plan


def test_kpis_prune_columns_and_stay_on_the_jvm(spark, sf001):
    plan = _plan(dashboard.kpis(spark, sf001))
    assert "ReadSchema: struct<capacity_percent:string>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan


def test_top_k_does_not_sort_everything(spark, sf001):
    plan = _plan(dashboard.station_preview(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_numeric_ranges_reach_the_parquet_scan(spark, sf001):
    from hydroframe.operators.filters import GroundwaterSpec
    df = dashboard.filtered_groundwater(spark, sf001, GroundwaterSpec(district="X", min_ext=10.0))
    plan = _plan(df)
    assert "GreaterThanOrEqual(extraction_pct,10.0)" in plan and "LessThanOrEqual(recharge_rate_mcm,1000.0)" in plan
    assert "EqualTo(district_name,X)" in plan


def test_raw_prefilter_keeps_exactly_the_filtered_rows(spark, sf001):
    from hydroframe.operators.filters import GroundwaterSpec, StationSpec
    for spec in (GroundwaterSpec(), GroundwaterSpec(min_ext=20.0, max_recharge=500.0)):
        exact = apply_filter(common.groundwater(spark, sf001), spec)
        assert dashboard.filtered_groundwater(spark, sf001, spec).exceptAll(exact).count() == 0
        assert exact.exceptAll(dashboard.filtered_groundwater(spark, sf001, spec)).count() == 0
    spec = StationSpec(min_turb=5.0)
    assert (dashboard.filtered_stations(spark, sf001, spec).count()
            == apply_filter(common.stations(spark, sf001), spec).count())


def test_approx_median_within_rank_error(spark, sf001):
    from hydroframe.plans.dashboard import filtered_sources
    out = JOBS["approx_capacity_median_by_state"](spark, sf001).collect()
    src = filtered_sources(spark, sf001).select("state", "capacity_percent").toPandas()
    for r in out:
        values = sorted(src.loc[src.state == r.state, "capacity_percent"])
        n = len(values)
        ranks = [i + 1 for i, x in enumerate(values) if x == r.median_capacity]
        assert r.n == n and ranks and min(abs(k - 0.5 * n) for k in ranks) <= 0.01 * n + 1
