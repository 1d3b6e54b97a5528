"""Comparing a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb

from stockroom.tables import RAW_TABLES, table_path


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every raw table as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')"
        )
    return con


def _norm(v):
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v == 0:
        return 0.0
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = float(f"{x:.6g}")
        out.append((x is None, str(type(x)) if x is not None else "", x if x is not None else 0))
    return tuple(out)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def same_rows(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-9) -> tuple[bool, str]:
    """Rows equal as multisets (or as sequences), floats within ``rel``."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        a = sorted(a, key=_sort_key)
        b = sorted(b, key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return False, f"row {i} differs:\n spark  {x}\n duckdb {y}"
    return True, ""
