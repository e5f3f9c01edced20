"""Partitioned history writes, keyed upserts and the streaming alert jobs."""

import tempfile
from datetime import datetime, timedelta


from pyspark.sql import functions as F

from hydroframe.operators.maintenance import KeyedUpsertTable, rows_per_year, write_by_year
from hydroframe.schemas import RAW_SCHEMAS
from hydroframe.streaming import alerts as S

T0 = datetime(2024, 1, 1, 10, 0, 0)


def _scratch():
    return tempfile.mkdtemp(prefix="hydroframe-test-")


def test_write_by_year_replaces_only_years_in_batch(spark):
    path = f"{_scratch()}/gw"
    schema = "well string, year int, depth double"
    write_by_year(spark.createDataFrame([("a", 2020, 1.0), ("b", 2021, 2.0), ("c", None, 3.0)], schema), path, "year")
    batch = spark.createDataFrame([("d", 2021, 4.0), ("e", 2021, 5.0)], schema)
    write_by_year(batch, path, "year")
    write_by_year(batch, path, "year")
    got = {r.year: r.n_rows for r in rows_per_year(spark, path, "year", "t").collect()}
    assert got == {2020: 1, 2021: 2, None: 1}
    assert sorted(r.well for r in spark.read.parquet(path).collect()) == ["a", "c", "d", "e"]


def test_upsert_newest_wins_and_replay_is_idempotent(spark):
    table = KeyedUpsertTable(spark, f"{_scratch()}/t", "id", "updated_at")
    schema = "id long, v string, updated_at timestamp"
    new = spark.createDataFrame([(1, "new", T0 + timedelta(days=1)), (2, "only", T0)], schema)
    old = spark.createDataFrame([(1, "old", T0)], schema)
    table.merge(new, 1)
    table.merge(old, 2)
    table.merge(new, 1)
    got = sorted((r.id, r.v) for r in table.read().collect())
    assert got == [(1, "new"), (2, "only")]


def _alert_rows(rows):
    return [(a, 10, None, "PH_OUT_OF_RANGE", s, 1.0, "msg", raised, rec) for a, s, raised, rec in rows]


def test_stream_jobs_resume_and_follow_updates(spark):
    base = _scratch()
    feed = f"{base}/feed"
    schema = RAW_SCHEMAS["active_alerts"]
    # made-up deliveries: alert 1 first WARNING, later escalated; alert 2 raised in another hour
    first = _alert_rows([(1, "WARNING", T0, T0 + timedelta(minutes=1)),
                         (2, "INFO", T0 + timedelta(hours=1, minutes=5), T0 + timedelta(hours=1, minutes=6))])
    second = _alert_rows([(1, "CRITICAL", T0, T0 + timedelta(hours=5)),
                          (1, "WARNING", T0, T0 + timedelta(minutes=2))])
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{feed}/part=1")

    def run_all():
        stream = S.alert_feed_stream(spark, f"{feed}/*")
        for q in (S.start_alert_ingest(stream, f"{base}/table", f"{base}/ck1"),
                  S.start_hourly_counts(stream, f"{base}/hourly", f"{base}/ck3")):
            q.awaitTermination()

    run_all()
    counts = {r.alert_status: r.n_alerts for r in S.alert_status_counts(spark, f"{base}/table").collect()}
    assert counts == {"WARNING": 1, "INFO": 1}
    run_all()  # restart with nothing new changes nothing
    assert S.alert_table(spark, f"{base}/table").read().count() == 2

    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{feed}/part=2")
    run_all()
    table = {r.alert_id: r.alert_status for r in S.alert_table(spark, f"{base}/table").read().collect()}
    assert table == {1: "CRITICAL", 2: "INFO"}
    counts = {r.alert_status: r.n_alerts for r in S.alert_status_counts(spark, f"{base}/table").collect()}
    assert counts == {"CRITICAL": 1, "INFO": 1}
    hourly = sorted((r.window_start, r.n_alerts) for r in S.read_hourly_counts(spark, f"{base}/hourly").collect())
    assert hourly == [(T0, 1), (T0 + timedelta(hours=1), 1)]


def test_history_by_year_reads_back_the_prepared_rows(spark, sf001):
    from hydroframe.plans import common
    from hydroframe.plans.maintenance import write_history_by_year

    base = _scratch()
    first = sorted((tuple(r) for r in write_history_by_year(spark, sf001, base).collect()), key=str)
    again = sorted((tuple(r) for r in write_history_by_year(spark, sf001, base).collect()), key=str)
    assert first == again
    prepared = common.groundwater(spark, sf001)
    stored = spark.read.parquet(f"{base}/groundwater_levels").select(*prepared.columns)
    assert stored.exceptAll(prepared).count() == 0 and prepared.exceptAll(stored).count() == 0
    assert sum(n for t, _, n in first if t == "groundwater_levels") == prepared.count()


def test_merging_loads_in_two_batches_equals_one_pass(spark, sf001):
    from hydroframe.operators import history as H
    from hydroframe.plans import common

    raw = common.raw(spark, sf001, "groundwater_levels")
    cut = raw.selectExpr("percentile_approx(unix_micros(loaded_at), 0.5)").first()[0]
    early = raw.where(F.unix_micros("loaded_at") <= cut)
    late = raw.where(F.unix_micros("loaded_at") > cut)
    merged = H.merge_groundwater_loads(H.groundwater_latest(early), late)
    whole = H.groundwater_latest(raw)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_year_filter_over_history_prunes_partitions(spark, sf001):
    from hydroframe.operators.filters import GroundwaterSpec, apply_filter
    from hydroframe.plans import common
    from hydroframe.plans.maintenance import filtered_groundwater_history, write_history_by_year

    base = _scratch()
    write_history_by_year(spark, sf001, base)
    spec = GroundwaterSpec(year=2010, min_ext=10.0)
    df = filtered_groundwater_history(spark, base, spec)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(assessment_year" in plan and "(assessment_year" in plan
    exact = apply_filter(common.groundwater(spark, sf001), spec)
    assert df.select(*exact.columns).exceptAll(exact).count() == 0 and df.count() == exact.count()


def test_out_of_order_deliveries_over_many_batches(spark):
    base = _scratch()
    feed_dir = f"{base}/feed"
    schema = RAW_SCHEMAS["active_alerts"]
    # made-up deliveries; the newest delivery of alert 1 arrives in the first file
    files = [
        _alert_rows([(1, "CRITICAL", T0, T0 + timedelta(hours=3)), (2, "INFO", T0, T0 + timedelta(minutes=1))]),
        _alert_rows([(1, "WARNING", T0, T0 + timedelta(hours=1)), (2, "RESOLVED", T0, T0 + timedelta(hours=2))]),
        _alert_rows([(3, None, T0, T0 + timedelta(minutes=5)), (2, "WARNING", T0, T0 + timedelta(hours=1))]),
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{feed_dir}/part={i}")
    stream = S.alert_feed_stream(spark, f"{feed_dir}/*", max_files_per_trigger=1)
    S.start_alert_ingest(stream, f"{base}/table", f"{base}/ck2").awaitTermination()
    counts = {r.alert_status: r.n_alerts for r in S.alert_status_counts(spark, f"{base}/table").collect()}
    assert counts == {"CRITICAL": 1, "RESOLVED": 1, None: 1}
    table = {r.alert_id: r.alert_status for r in S.alert_table(spark, f"{base}/table").read().collect()}
    assert table == {1: "CRITICAL", 2: "RESOLVED", 3: None}
    assert spark.read.parquet(f"{base}/table/log").select("batch_id").distinct().count() == 3


def test_batches_in_any_order_and_written_again(spark):
    table = KeyedUpsertTable(spark, f"{_scratch()}/t", "id", "updated_at")

    def merge(batch_id, *rows):
        table.merge(spark.createDataFrame([(i, v, T0 + timedelta(days=d)) for i, v, d in rows],
                                          "id long, v string, updated_at timestamp"), batch_id)

    def now():
        return sorted((r.id, r.v) for r in table.read().collect())

    merge(5, (1, "a", 0), (2, "b", 0))
    assert now() == [(1, "a"), (2, "b")]
    merge(4, (1, "newer", 1), (3, "late", 0))  # a smaller id comes later
    assert now() == [(1, "newer"), (2, "b"), (3, "late")]
    merge(5, (1, "a", 0), (2, "corrected", 2))  # a batch written again
    assert now() == [(1, "newer"), (2, "corrected"), (3, "late")]


def test_merge_into_year_partitions_rewrites_only_touched_years(spark, sf001):
    import os

    from hydroframe.operators import history as H
    from hydroframe.plans import common
    from hydroframe.plans.maintenance import merge_groundwater_loads_into
    from hydroframe.sources.sinks import write_table

    raw = common.raw(spark, sf001, "groundwater_levels")
    cut = raw.selectExpr("percentile_approx(unix_micros(loaded_at), 0.8)").first()[0]
    early = raw.where(F.unix_micros("loaded_at") <= cut)
    late = raw.where((F.unix_micros("loaded_at") > cut) & (F.col("assessment_year") >= 2020))
    path = f"{_scratch()}/gw_latest"
    write_table(H.groundwater_latest(early), path, ["assessment_year"])
    untouched = f"{path}/assessment_year=2005"
    before = sorted(os.listdir(untouched))
    merged = merge_groundwater_loads_into(spark, path, late)
    assert sorted(os.listdir(untouched)) == before
    want = H.groundwater_latest(early.unionByName(late))
    assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0


def test_reports_read_published_history(spark, sf001):
    from hydroframe.plans import maintenance, reports

    latest = maintenance.groundwater_latest(spark, sf001)
    dedup = maintenance.rainfall_dedupe(spark, sf001)
    latest_path = latest.inputFiles()[0].rsplit("/assessment_year=", 1)[0]
    dedup_path = dedup.inputFiles()[0].rsplit("/record_year=", 1)[0]
    for job, kwargs in ((reports.well_depth_slope, {"latest_path": latest_path}),
                        (reports.district_year_water_balance, {"latest_path": latest_path, "dedup_path": dedup_path}),
                        (reports.monsoon_departure, {"dedup_path": dedup_path})):
        from tests.compare import assert_same_rows, rows_of
        a, b = job(spark, sf001), job(spark, sf001, **kwargs)
        assert_same_rows(rows_of(tuple(r) for r in a.collect()), rows_of(tuple(r) for r in b.collect()), a.columns)
