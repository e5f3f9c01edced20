"""Property tests: coercion against a Python reading, and job-level brute-force checks."""

import re
import unicodedata
from collections import Counter
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hydroframe.functions import parse_decimal_text, stamp_as_of
from hydroframe.jobs import JOBS
from hydroframe.plans import common
from hydroframe.plans.refresh import DASHBOARD_RESULTS, DashboardRefresher, result_sizes
from hydroframe.schemas import GROUNDWATER, RAINFALL, STATIONS, WATER_SOURCES

_PLAIN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def python_reading(text):
    if text is None or not _PLAIN.fullmatch(text):
        return None
    return float(text.strip(" "))


measure_text = st.one_of(
    st.none(),
    st.text(alphabet=" +-.eE0123456789,%naNd", max_size=9),
    st.text(alphabet=" 1.\t\u0661\u0662\uff11\u00a0", max_size=5),  # tabs, Arabic-Indic and full-width digits
    st.from_regex(r"\A *[+-]?[0-9]{1,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})? *\Z"),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(measure_text, min_size=1, max_size=40))
def test_coercion_matches_python_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal_text("t")).collect()]
    assert got == [python_reading(t) for t in texts]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_name_variants_job_matches_python(spark, data_root, which):
    sf001 = str(data_root / which)
    names = []
    for table, col in ((WATER_SOURCES, "district"), (GROUNDWATER, "district_name"), (RAINFALL, "district_name"),
                       (STATIONS, "district_name")):
        names += [r[0] for r in common.raw(spark, sf001, table).select(col).collect() if r[0] is not None]
    groups = {}
    for n in names:
        groups.setdefault(unicodedata.normalize("NFC", n.strip()).casefold(), []).append(n)
    out = {r.normal_name: r for r in JOBS["district_name_variants"](spark, sf001).collect()}
    assert set(out) == set(groups)
    for key, spellings in groups.items():
        counts = Counter(spellings)
        canonical = sorted(counts, key=lambda s: (-counts[s], s.encode()))[0]
        assert (out[key].n_variants, out[key].n_rows, out[key].canonical) == (len(counts), len(spellings), canonical)


def test_run_sql_job_matches_dataframe(spark, sf001):
    from pyspark.sql import functions as F
    got = sorted(tuple(r) for r in JOBS["run_sql"](spark, sf001).collect())
    src = common.sources(spark, sf001)
    want = (src.where((F.col("source_type") == "Reservoir") & (F.col("capacity_percent") >= 0.0))
            .groupBy("state").agg(F.count("*"), F.avg("capacity_percent")))
    assert got == sorted(tuple(r) for r in want.collect())


def test_refresh_rebuilds_every_result(spark, sf001):
    refresher = DashboardRefresher(spark, sf001, interval_s=3600)
    results = refresher.results()
    assert set(results) == set(DASHBOARD_RESULTS)
    assert refresher.results() is results  # within the interval nothing is reloaded
    sizes = {r.result: r.n_rows for r in result_sizes(results).collect()}
    assert sizes["risk_counts"] == 3 and sizes["capacity_histogram"] == 20
    assert sizes["map_markers"] == JOBS["geolocated_sources"](spark, sf001).count()
    published = []
    refresher.interval_s = 0
    refresher.run(published.append, cycles=2)
    assert len(published) == 2
    assert not any(df.is_cached for df in refresher._persisted)


def test_stamp_as_of_in_india_time(spark):
    at = datetime(2024, 3, 1, 18, 45, 30, tzinfo=timezone.utc)
    df = spark.createDataFrame([(at,)], "ts timestamp")
    assert df.select(stamp_as_of(df.ts)).first()[0] == "2024-03-02 00:15:30 IST"


def test_refresh_loop_publishes_every_result(spark, sf001, tmp_path):
    from hydroframe.plans.refresh import refresh_forever

    refresh_forever(spark, sf001, str(tmp_path / "out"), interval_s=0, cycles=1)
    published = sorted(p.name for p in (tmp_path / "out").iterdir())
    assert published == sorted(DASHBOARD_RESULTS)
    assert spark.read.parquet(str(tmp_path / "out" / "risk_counts")).count() == 3


def test_refresh_returns_new_values(spark, sf001, tmp_path):
    """A changed capacity shows in the next refresh."""
    from pyspark.sql import functions as F

    from hydroframe.plans.refresh import dashboard_refresh
    from hydroframe.schemas import TABLE_NAMES

    tables = str(tmp_path / "tables")
    for name in TABLE_NAMES:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")

    def values():
        return {(r.result, r.key): r.value for r in dashboard_refresh(spark, tables).collect()}

    before = values()
    assert before["map_markers", "n_rows"] == JOBS["geolocated_sources"](spark, sf001).count()
    stored = spark.read.parquet(f"{sf001}/water_sources.parquet")
    stored.withColumn("capacity_percent", F.lit("12.5")).write.mode("overwrite").parquet(f"{tables}/water_sources.parquet")
    after = values()
    assert after["dashboard_kpis", "avg_capacity"] == 12.5 != before["dashboard_kpis", "avg_capacity"]
    assert after["risk_counts", "Critical"] == after["dashboard_kpis", "total_sources"] == stored.count()
