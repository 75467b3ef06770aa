"""Helpers shared by the tests: DuckDB views over the tables and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["ads", "pro_sellers", "bulk_listings", "site_traffic", "site_leads", "content_daily", "event_counts",
          "kpi_history", "kpi_params", "job_history", "search_dumps", "config_lines", "stored_verdicts"]


def data_dir(scale: str) -> str:
    """Folder of the test tables at a scale (sf0.001, sf0.01, sf0.1) or the odd copy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def same_rows(actual, expected, rel: float = 1e-9, abs_tol: float = 1e-7) -> tuple[bool, str]:
    """Compares two row lists as multisets; floats compare with a tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    if len(a) != len(e):
        return False, f"{len(a)} rows against {len(e)} expected"
    for x, y in zip(a, e):
        if len(x) != len(y):
            return False, f"row widths differ: {x} / {y}"
        for u, w in zip(x, y):
            if isinstance(u, (int, float)) and isinstance(w, (int, float)) and not isinstance(u, bool):
                if not math.isclose(float(u), float(w), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{x} != {y}"
            elif u != w:
                return False, f"{x} != {y}"
    return True, ""
