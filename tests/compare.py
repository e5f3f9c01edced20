"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb
import pandas as pd

from hydroframe.schemas import RAW_SCHEMAS


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        v = v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, "", 0))
        elif isinstance(v, bool):
            out.append((3, str(v), 0))
        elif isinstance(v, (int, float)):
            out.append((1, f"{float(v):.6g}", v if isinstance(v, int) else 0))
        else:
            out.append((2, str(v), 0))
    return out


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], columns: list[str]) -> None:
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}"
    for i, (x, y) in enumerate(zip(spark_rows, duck_rows)):
        for c, a, b in zip(columns, x, y):
            assert same(a, b), f"row {i} column {c}: spark {a!r} duckdb {b!r}\nspark {x}\nduckdb {y}"


def compare(df, tables_dir: str, sql: str) -> None:
    pdf = duck(tables_dir, sql)
    assert list(pdf.columns) == df.columns, f"columns differ: {df.columns} vs {list(pdf.columns)}"
    spark_rows = rows_of(tuple(r) for r in df.collect())
    duck_rows = rows_of(pdf.itertuples(index=False, name=None))
    assert_same_rows(spark_rows, duck_rows, df.columns)
