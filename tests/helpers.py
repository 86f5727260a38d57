"""Comparison of Spark results with DuckDB expected-result SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "payment_types",
          "ride_messages", "api_ride_pages"]


def data_dir(scale: str = "sf0.01") -> str:
    """The folder of one scale, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def compare(spark_df, con, sql: str, rel_tol: float = 1e-6) -> tuple[bool, str]:
    """Same column names, same row count and the same bag of rows (floats within tolerance)."""
    got_cols = [c.lower() for c in spark_df.columns]
    rel = con.sql(sql)
    want_cols = [c.lower() for c in rel.columns]
    if got_cols != want_cols:
        return False, f"columns differ: {got_cols} vs {want_cols}"
    got = normalised(spark_df.collect())
    want = normalised(rel.fetchall())
    if len(got) != len(want):
        return False, f"row count {len(got)} vs {len(want)}"
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6):
                    return False, f"value {a} vs {b}"
            elif x != y:
                return False, f"row {a} vs {b}"
    return True, f"{len(got)} rows"
