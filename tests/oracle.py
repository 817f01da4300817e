"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

TABLES = ("measuring_points", "traffic_history", "snapshot_docs", "portal_pages", "catalog_lines",
          "landed_files", "resource_probes", "documents")


def data_dir(sf: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / sf)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b, rel=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, sql_rows, columns=None):
    left, right = normalized(spark_rows), normalized(sql_rows)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b) and all(close(x, y) for x, y in zip(a, b)), \
            f"row {i} differs ({columns}):\n spark {a}\n sql   {b}"
