"""Alert reports, validation, quality profiles and name variants on small tables."""

import unicodedata
from collections import Counter
from datetime import datetime, timedelta

from hydroframe.operators import alerts as A
from hydroframe.operators import quality as Q
from hydroframe.plans.maintenance import validated_measures
from hydroframe.schemas import RAW_SCHEMAS, TEXT_MEASURES
from hydroframe.sources.tables import read_table

T0 = datetime(2024, 1, 1, 10, 0, 0)
M = timedelta(minutes=1)


def alert_df(spark, rows):
    full = [(a, st, so, t, s, 1.0, "msg", raised, rec) for a, st, so, t, s, raised, rec in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["active_alerts"])


def test_escalation_after_lower_first_status(spark):
    al = alert_df(spark, [
        (1, 10, None, "PH", "WARNING", T0, T0 + M),
        (1, 10, None, "PH", "CRITICAL", T0, T0 + 91 * M + timedelta(seconds=59)),
        (1, 10, None, "PH", "CRITICAL", T0, T0 + 200 * M),
        (2, 10, None, "PH", "CRITICAL", T0, T0 + M),
        (2, 10, None, "PH", "WARNING", T0, T0 + 2 * M),
        (3, 10, None, "PH", None, T0, T0 + M),
        (3, 10, None, "PH", "CRITICAL", T0, T0 + 3 * M),
        (4, 10, None, "PH", "critical", T0, T0 + 3 * M),
        (5, 10, None, "PH", None, T0, T0 + M),
        (5, 10, None, "PH", "CRITICAL", T0, T0 + M),
        (6, 10, None, "PH", None, T0, T0 + M),
        (6, 10, None, "PH", "CRITICAL", T0, T0 + M),
        (6, 10, None, "PH", "CRITICAL", T0, T0 + 5 * M),
    ])
    out = {r.alert_id: r for r in A.critical_escalations(al).collect()}
    assert sorted(out) == [1, 3, 6]
    assert out[6].minutes_to_escalate == 4
    assert out[1].minutes_to_escalate == 90 and out[1].first_status == "WARNING"
    assert out[3].first_status is None and out[3].minutes_to_escalate == 2


def test_late_and_skewed_first_delivery(spark):
    al = alert_df(spark, [
        (1, 10, None, "PH", "INFO", T0, T0 + timedelta(hours=2)),
        (1, 10, None, "PH", "INFO", T0, T0 + timedelta(hours=3)),
        (2, 10, None, "PH", "INFO", T0, T0 - timedelta(seconds=90, microseconds=500)),
        (3, 10, None, "PH", "INFO", T0, T0 + timedelta(hours=1)),
    ])
    out = {r.alert_id: r for r in A.late_alerts(al).collect()}
    assert (out[1].delay_seconds, out[1].is_late, out[1].n_deliveries) == (7200, True, 2)
    assert (out[2].delay_seconds, out[2].is_skewed, out[2].is_late) == (-90, True, False)
    assert (out[3].is_late, out[3].is_skewed) == (False, False)


def test_validation_reasons_first_match_wins(spark):
    stations = spark.createDataFrame([(10,)], "station_id long")
    sources = spark.createDataFrame([(20,)], "source_id long")
    al = alert_df(spark, [
        (1, None, None, "PH", "BAD", T0, T0 - M),
        (2, 99, None, "PH", "INFO", T0, T0),
        (3, None, 98, "PH", "INFO", T0, T0),
        (4, 10, None, "PH", " WARNING", T0, T0),
        (5, 10, None, "PH", None, T0, T0),
        (6, None, 20, "PH", "INFO", T0, T0 - M),
        (7, 10, 20, "PH", "RESOLVED", T0, T0),
    ])
    out = {r.alert_id: r.reason for r in A.validate_alert_feed(al, stations, sources).collect()}
    assert out == {1: "no_target", 2: "unknown_station", 3: "unknown_source", 4: "bad_status", 5: "bad_status",
                   6: "clock_skew", 7: None}


def test_latest_delivery_and_status_counts(spark):
    al = alert_df(spark, [
        (1, 10, None, "PH", "WARNING", T0, T0 + M), (1, 10, None, "PH", "CRITICAL", T0, T0 + 2 * M),
        (2, 10, None, "PH", "critical", T0, T0 + M), (3, 10, None, "PH", None, T0, T0 + M),
    ])
    counts = {r.alert_status: r.n_alerts for r in A.alert_status_counts(al).collect()}
    assert counts == {"CRITICAL": 1, "critical": 1, None: 1}


def test_column_profile_counts(spark):
    rows = [(1, None, "S", "D", "Tank", "n/a", float("nan"), 1.0, T0), (2, "x", None, "D", "Tank", "5", None, 1.0, T0),
            (3, "y", "S", "D", "Tank", None, 1.0, 1.0, T0)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["water_sources"])
    out = {r.column_name: r for r in Q.column_profile(df, "water_sources", ("capacity_percent",)).collect()}
    assert (out["capacity_percent"].n_null, out["capacity_percent"].n_bad_text) == (1, 1)
    assert (out["latitude"].n_null, out["latitude"].n_nan) == (1, 1)
    assert out["source_name"].n_bad_text == 0 and out["source_id"].n_rows == 3


def test_quarantine_keeps_exact_raw_text(spark):
    rows = [(1, "x", "S", "D", "T", " n/a", 1.0, 1.0, T0), (2, "x", "S", "D", "T", "n/a", 1.0, 1.0, T0),
            (3, "x", "S", "D", "T", "n/a", 1.0, 1.0, T0), (4, "x", "S", "D", "T", "7", 1.0, 1.0, T0),
            (5, "x", "S", "D", "T", None, 1.0, 1.0, T0)]
    good, bad = Q.split_measures(spark.createDataFrame(rows, RAW_SCHEMAS["water_sources"]), "water_sources",
                                 ("capacity_percent",))
    counts = {r.raw_value: r.n for r in Q.bad_value_counts(bad).collect()}
    assert counts == {" n/a": 1, "n/a": 2}
    assert sorted((r.source_id, r.capacity_percent) for r in good.collect())[3:] == [(4, 7.0), (5, None)]


def test_name_variants_against_python(spark):
    # made-up district spellings: case, outer blanks, decomposed accents, sharp s
    names = ["Gārh", "garh", " Gārh ", unicodedata.normalize("NFD", "Gārh"), "GĀRH", "Straße", "STRASSE",
             "Gārh", None, "Pūr\t"]
    out = {r.normal_name: r for r in Q.name_variants(spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    expected = {}
    for n in names:
        if n is not None:
            expected.setdefault(unicodedata.normalize("NFC", n.strip()).casefold(), []).append(n)
    assert set(out) == set(expected)
    for key, spellings in expected.items():
        counts = Counter(spellings)
        canonical = sorted(counts, key=lambda s: (-counts[s], s.encode()))[0]
        assert (out[key].n_variants, out[key].n_rows, out[key].canonical) == (len(counts), len(spellings), canonical)


def test_resolution_times_per_type(spark):
    al = alert_df(spark, [
        (1, 10, None, "PH", "WARNING", T0, T0 + M),
        (1, 10, None, "PH", "RESOLVED", T0, T0 + 30 * M),
        (1, 10, None, "PH", "RESOLVED", T0, T0 + 50 * M),
        (2, 10, None, "PH", "CRITICAL", T0, T0 + M),
        (3, None, 20, "LOW", "resolved", T0, T0 + M),
    ])
    out = {r.alert_type: r for r in A.alert_resolution_times(al).collect()}
    assert (out["PH"].n_alerts, out["PH"].n_resolved, out["PH"].unresolved_share) == (2, 1, 0.5)
    assert out["PH"].avg_minutes_to_resolve == 30.0 and out["PH"].max_minutes_to_resolve == 30.0
    assert (out["LOW"].n_resolved, out["LOW"].avg_minutes_to_resolve) == (0, None)


def test_validated_measures_pass_on_every_row(spark, odd_dir, tmp_path):
    good, bad = validated_measures(spark, odd_dir, str(tmp_path))
    for name, measures in TEXT_MEASURES.items():
        raw = read_table(spark, odd_dir, name)
        assert good[name].count() == raw.count()
        for measure in measures:
            assert dict(good[name].dtypes)[measure] == "double"
            lost = good[name].where(f"{measure} is null").count() - raw.where(f"{measure} is null").count()
            assert lost == bad.where((bad.table_name == name) & (bad.column_name == measure)).count()
