"""Run a reference SQL file with DuckDB over a table folder and compare it
with a Spark result as a bag of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

LIB = Path(__file__).resolve().parents[1] / "roadside"
TABLES = [
    "order_header", "order_detail", "truck", "franchise", "locations", "menu", "country",
    "postal_codes", "history_day", "customer_loyalty", "task_history", "query_history",
]


def sql_file(rel: str) -> str:
    return (LIB / rel).read_text()


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return 0.0 if f == 0 else float(f"{f:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def run_duckdb(table_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def assert_same_rows(spark_df, table_dir: str, sql: str) -> None:
    cols, rows = run_duckdb(table_dir, sql)
    assert sorted(spark_df.columns) == sorted(cols), (spark_df.columns, cols)
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    got = Counter(tuple(_norm(v) for v in r) for r in spark_df.select(*cols).collect())
    assert got == want, (
        f"spark {sum(got.values())} rows, duckdb {sum(want.values())}; "
        f"only spark {list((got - want).items())[:3]}; only duckdb {list((want - got).items())[:3]}"
    )
