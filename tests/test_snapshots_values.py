"""Source versions, incidents, district warnings and published dashboard values."""

from datetime import datetime, timedelta, timezone

import pytest

from hydroframe.operators.alerts import alert_incidents
from hydroframe.operators.snapshots import source_capacity_change, source_history
from hydroframe.plans import dashboard
from hydroframe.plans.refresh import dashboard_values
from hydroframe.plans.reports import source_capacity_change as capacity_change_job
from hydroframe.schemas import RAW_SCHEMAS
from tests.compare import compare

DAY = datetime(2026, 1, 1, tzinfo=timezone.utc)


def at(hours: float) -> datetime:
    return DAY + timedelta(hours=hours)


@pytest.fixture
def snapshots(spark):
    def row(i, day, name, capacity, updated, lat=1.0):
        return (i, 7, at(24 * day), name, "S", None, "Lake", capacity, lat, 2.0, at(updated))

    return spark.createDataFrame([
        row(1, 0, "a", "10", 0), row(2, 0, "stale", "99", -5), row(3, 1, "a", "n/a", 1), row(4, 2, "b", "30", 2),
        row(5, 3, "a", "25.5", 3, float("nan")), row(6, 4, "a", "20", 4, None), row(7, 4, "a", "21", 4, None),
    ], RAW_SCHEMAS["water_source_snapshots"])


def test_a_returning_description_is_a_new_version(snapshots):
    rows = source_history(snapshots).orderBy("valid_from").collect()
    assert [(r.source_name, r.latitude, r.n_snapshots) for r in rows] == [("a", 1.0, 2), ("b", 1.0, 1), ("a", None, 2)]
    assert [r.valid_to for r in rows] == [rows[1].valid_from, rows[2].valid_from, None]


def test_capacity_changes_between_neighbouring_snapshots(snapshots):
    rows = source_capacity_change(snapshots).orderBy("snapshot_at").collect()
    assert [r.capacity_percent for r in rows] == [10.0, None, 30.0, 25.5, 21.0]
    assert [r.capacity_change for r in rows] == [None, None, None, -4.5, -4.5]


def test_alerts_exactly_one_gap_apart_stay_in_one_incident(spark):
    # Invented deliveries: alert 1 comes twice, alert 4 is out of reach, alert 5 has no target.
    rows = [(1, 9, None, "A", "INFO", 0.0, "", at(5), at(5)), (1, 9, None, "A", "CRITICAL", 0.0, "", at(5), at(9)),
            (2, 9, None, "B", "INFO", 0.0, "", at(29), at(29)), (3, 9, None, "B", None, 0.0, "", at(53), at(53)),
            (4, 9, None, "B", "INFO", 0.0, "", at(77.01), at(78)), (5, None, None, "B", "INFO", 0.0, "", at(5), at(5)),
            (6, None, 9, "C", "critical", 0.0, "", at(5), at(5))]
    found = alert_incidents(spark.createDataFrame(rows, RAW_SCHEMAS["active_alerts"])).collect()
    assert sorted((r.target_type, r.n_alerts, r.n_types, r.n_critical) for r in found) == [
        ("source", 1, 1, 0), ("station", 1, 1, 0), ("station", 3, 2, 1)]


def test_dashboard_values_are_those_of_the_single_results(spark, sf001, tmp_path):
    values = {(r.result, r.key): r.value for r in dashboard_values(spark, sf001, str(tmp_path / "values")).collect()}
    assert len({result for result, _ in values}) == 14
    for name, value in dashboard.dashboard_kpis(spark, sf001).first().asDict().items():
        assert values["dashboard_kpis", name] == pytest.approx(float(value))
    for row in dashboard.capacity_histogram(spark, sf001).collect():
        assert values["capacity_histogram", str(row["bin"])] == row["n"]


def test_capacity_changes_on_odd_rows(spark, odd_dir):
    from hydroframe.plans.oracle import SOURCE_CAPACITY_CHANGE_SQL
    compare(capacity_change_job(spark, odd_dir), odd_dir, SOURCE_CAPACITY_CHANGE_SQL)
