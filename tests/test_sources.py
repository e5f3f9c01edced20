"""Loading tables, caller SQL and JDBC option handling."""

import pytest

from hydroframe.plans.dashboard import load_all_tables
from hydroframe.schemas import RAW_SCHEMAS, TABLE_NAMES
from hydroframe.sources.jdbc import jdbc_options, read_jdbc, redacted
from hydroframe.sources.sql import run_sql
from hydroframe.sources.tables import load_tables


def test_missing_tables_raise_or_come_back_empty_with_full_schema(spark, tmp_path):
    with pytest.raises(Exception):
        load_tables(spark, str(tmp_path), on_error="raise")
    tables = load_tables(spark, str(tmp_path), on_error="empty")
    for name in TABLE_NAMES:
        assert tables[name].schema == RAW_SCHEMAS[name] and tables[name].count() == 0
    counts = {r.table_name: (r.n_rows, r.n_columns) for r in load_all_tables(spark, str(tmp_path), "empty").collect()}
    assert counts["water_sources"] == (0, 9)


def test_run_sql_binds_parameters_as_values(spark):
    df = spark.createDataFrame([("O'Neil", 1), ("x", 2)], "state string, v int")
    out = run_sql(spark, "SELECT v FROM t WHERE state = ?", ["O'Neil"], {"t": df}).collect()
    assert [r.v for r in out] == [1]


def test_jdbc_refuses_credentials_in_url_and_masks_secrets(spark):
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:postgresql://db/water?user=u&password=p", "water_sources")
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:postgresql://db/water", "water_sources", partition_column="source_id")
    assert redacted({"user": "u", "password": "p", "ssl": "true"}) == {"user": "***", "password": "***", "ssl": "true"}


def test_run_sql_binds_named_parameters(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "state string, v int")
    out = run_sql(spark, "SELECT v FROM t WHERE state = :s", {"s": "b"}, {"t": df}).collect()
    assert [r.v for r in out] == [2]


def test_reload_sees_rows_written_since(spark, tmp_path):
    path = tmp_path / "water_sources.parquet"
    schema = RAW_SCHEMAS["water_sources"]
    spark.createDataFrame([(1, "a", "S", "D", "Tank", "5", 1.0, 1.0, None)], schema).write.parquet(str(path))
    first = load_tables(spark, str(tmp_path), names=["water_sources"])["water_sources"].cache()
    assert first.count() == 1
    spark.createDataFrame([(2, "b", "S", "D", "Tank", "6", 1.0, 1.0, None)], schema).write.mode("append").parquet(str(path))
    again = load_tables(spark, str(tmp_path), names=["water_sources"])["water_sources"]
    assert again.count() == 2


def test_jdbc_options_partition_and_secure_defaults():
    # made-up connection details
    opts = jdbc_options("jdbc:postgresql://db.example:5432/water", "water_sources",
                        {"user": "reader", "password": "not-a-real-secret"}, "source_id", 1, 1000, 8)
    assert opts["sslmode"] == "require" and opts["connectTimeout"] == "10"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == (
        "source_id", "1", "1000", "8")
    assert "not-a-real-secret" not in opts["url"]
    plain = jdbc_options("jdbc:postgresql://db.example/water?sslmode=disable", "t", require_ssl=True)
    assert "sslmode" not in plain and "partitionColumn" not in plain


def test_command_line_writes_a_job_result(data_root, tmp_path):
    import os
    import subprocess
    import sys
    from pathlib import Path

    root = Path(__file__).resolve().parents[1]
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([str(root), os.environ.get("PYTHONPATH", "")])}
    out = tmp_path / "alert_counts"
    done = subprocess.run([sys.executable, "-m", "hydroframe", "alert_counts", str(data_root / "sf0.001"), str(out)],
                          env=env, cwd=str(tmp_path), capture_output=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(p.suffix == ".parquet" for p in out.iterdir())
    usage = subprocess.run([sys.executable, "-m", "hydroframe"], env=env, cwd=str(tmp_path), capture_output=True,
                           timeout=120)
    assert usage.returncode == 2 and b"dashboard_kpis" in usage.stdout


def test_conform_casts_declared_columns_and_keeps_extra_ones(spark):
    from datetime import datetime

    from hydroframe.operators.prepare import prepare_water_sources
    from hydroframe.sources.tables import conform

    # capacity stored as a number and an extra column the jobs do not know
    df = spark.createDataFrame([(1, "a", 30.0, "x", datetime(2024, 1, 1))],
                               "source_id int, source_name string, capacity_percent double, owner string, "
                               "updated_at timestamp")
    out = prepare_water_sources(conform(df, RAW_SCHEMAS["water_sources"]))
    assert out.columns == ["source_id", "source_name", "capacity_percent", "updated_at", "owner", "risk_level"]
    row = out.first()
    assert (row.capacity_percent, row.risk_level, row.owner) == (30.0, "Critical", "x")
    assert dict(out.dtypes)["source_id"] == "bigint"
