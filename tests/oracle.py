"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_rows(base: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat()
        except Exception:
            return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, cols):
    out = [tuple(_norm(r[c]) for c in cols) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, base: str, sql: str, cols=None):
    cols = cols or spark_df.columns
    got = rows_of([row.asDict() for row in spark_df.collect()], cols)
    exp = rows_of(duckdb_rows(base, sql), cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"{g} != {e}"


def assert_close(spark_df, base: str, sql: str, keys: list):
    """As :func:`assert_same` for large or summed numbers: rows are matched by ``keys``, floats to 9 digits."""
    got = {tuple(_norm(row[k]) for k in keys): row.asDict() for row in spark_df.collect()}
    rows = duckdb_rows(base, sql)
    exp = {tuple(_norm(row[k]) for k in keys): row for row in rows}
    assert len(exp) == len(rows) and got.keys() == exp.keys()
    for key, row in got.items():
        for name, value in row.items():
            other = exp[key][name]
            if isinstance(value, float) and isinstance(other, float):
                assert math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9), (key, name, value, other)
            else:
                assert _norm(value) == _norm(other), (key, name, value, other)
    return len(got)
