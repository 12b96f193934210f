"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["bills", "shops", "quotes", "patients", "vector_lines", "matrix_cells", "memos", "sheet_cells", "report_cells"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_equal(spark_rows, duck_rows, digits: int = 6, rel: float = 1e-9):
    """Multisets equal after rounding; floats also accepted within a relative tolerance."""
    a = sorted([tuple(_norm(x, 12) for x in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(x, 12) for x in r) for r in duck_rows], key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=10 ** -digits):
                    return False, f"{ra} vs {rb}"
            elif isinstance(x, tuple) and isinstance(y, tuple):
                if len(x) != len(y) or any(not math.isclose(p, q, rel_tol=rel, abs_tol=10 ** -digits)
                                           if isinstance(p, float) else p != q for p, q in zip(x, y)):
                    return False, f"{ra} vs {rb}"
            elif x != y:
                return False, f"{ra} vs {rb}"
    return True, ""
