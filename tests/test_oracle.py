"""Every job with oracle SQL returns the same rows as DuckDB over the same tables."""

import pytest

from hydroframe.jobs import JOBS
from hydroframe.plans.oracle import load_all
from tests.compare import compare

ORACLE = load_all()
NAMES = sorted(n for n in ORACLE if n in JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle(spark, sf001, name):
    compare(JOBS[name](spark, sf001), sf001, ORACLE[name])


@pytest.mark.parametrize("name", ["dashboard_kpis", "filter_sources", "search_groundwater", "groundwater_latest",
                                  "alerts_by_station", "quality_report", "district_year_water_balance",
                                  "alert_status_stream_counts"])
def test_matches_oracle_on_odd_rows(spark, odd_dir, name):
    compare(JOBS[name](spark, odd_dir), odd_dir, ORACLE[name])
