"""Row-set comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

from nutriframe.sources.release import SCHEMAS


def run_reference(folder: str, sql: str):
    """Run ``sql`` in DuckDB with the release tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, folder: str, sql: str, rel_tol: float = 1e-9):
    """The Spark rows equal the SQL rows as multisets, floats within tolerance."""
    cols, expected = run_reference(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got_sorted = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    exp_sorted = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
