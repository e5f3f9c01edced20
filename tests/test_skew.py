"""Jobs stay exact when one key holds a third of all rows."""

import tempfile

import pytest
from pyspark.sql import functions as F

from hydroframe.jobs import JOBS
from hydroframe.plans.oracle import load_all
from hydroframe.schemas import ALERTS, GROUNDWATER, RAINFALL, SNAPSHOTS, STATIONS, WATER_SOURCES
from tests.compare import compare

ORACLE = load_all()


@pytest.fixture(scope="module")
def skewed_dir(spark, sf001):
    out = tempfile.mkdtemp(prefix="hydroframe-skew-")
    for name in (WATER_SOURCES, RAINFALL, STATIONS, SNAPSHOTS):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    gw = spark.read.parquet(f"{sf001}/{GROUNDWATER}.parquet")
    # half as many extra rows again, all in one district, one well and one year: a third of the table
    hot = (gw.sample(fraction=0.5, seed=3)
           .withColumn("district_name", F.lit("Hot District"))
           .withColumn("well_code", F.lit("GW-HOT-0001"))
           .withColumn("assessment_year", F.lit(2020)))
    gw.unionByName(hot).write.parquet(f"{out}/{GROUNDWATER}.parquet")
    al = spark.read.parquet(f"{sf001}/{ALERTS}.parquet")
    station = al.where(F.col("station_id").isNotNull()).select("station_id").first()[0]
    hot_alerts = al.sample(fraction=0.5, seed=5).withColumn("station_id", F.lit(station)).withColumn(
        "alert_id", F.lit(1)).withColumn("source_id", F.lit(None).cast("long"))
    al.unionByName(hot_alerts).write.parquet(f"{out}/{ALERTS}.parquet")
    return out


@pytest.mark.parametrize("name", ["groundwater_latest", "stress_by_district_year", "district_year_water_balance",
                                  "groundwater_year_change", "well_depth_slope", "duplicate_loads_report",
                                  "alerts_by_station", "top_alerting_stations", "late_alerts",
                                  "alert_feed_validation", "state_scorecard", "search_groundwater",
                                  "groundwater_revisions", "suspect_well_readings", "alert_survival_curve",
                                  "depth_series_filled"])
def test_exact_under_skew(spark, skewed_dir, name):
    compare(JOBS[name](spark, skewed_dir), skewed_dir, ORACLE[name])


def test_rows_without_a_target_are_spread(spark, skewed_dir):
    """No task gets most of the deliveries though most of them name no source."""
    from hydroframe.operators.alerts import with_known_id

    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        alerts = spark.read.parquet(f"{skewed_dir}/{ALERTS}.parquet").repartition(8)
        checked = with_known_id(alerts, spark.read.parquet(f"{skewed_dir}/{WATER_SOURCES}.parquet"), "source_id", "known")
        sizes = [r["n"] for r in checked.withColumn("task", F.spark_partition_id()).groupBy("task")
                 .agg(F.count(F.lit(1)).alias("n"), F.count("known")).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8
