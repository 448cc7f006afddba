"""DuckDB views over the tables, and row-by-row comparison with a Spark result."""

from __future__ import annotations

import math

import duckdb

TABLES = ["paper_labels", "paper_ids", "paper_features", "embedding_sets", "citations",
          "train_runs", "train_log", "run_logits"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def close(a, b, tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return close(float(a), float(b), tol)
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, con, sql, key=None, tol=1e-6):
    """Compare a Spark result with a DuckDB oracle as multisets of rows."""
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    rel = con.sql(sql)
    exp_cols = [c for c in rel.columns]
    assert [c.lower() for c in exp_cols] == [c.lower() for c in cols], (exp_cols, cols)
    want = rel.fetchall()
    assert len(got) == len(want), (len(got), len(want))

    def sort_key(row):
        return tuple(str(_norm(x)) for x in row)
    got_s = sorted(got, key=sort_key)
    want_s = sorted(want, key=sort_key)
    for g, w in zip(got_s, want_s):
        assert all(close(x, y, tol) for x, y in zip(g, w)), (g, w)
