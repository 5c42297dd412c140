"""Helpers shared by the tests: a DuckDB connection over the input tables and an
order-insensitive, tolerance-aware frame comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["ledger", "ledger_lines", "ingestion_manifest", "exchange_rates"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 6}g}")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    return _norm(x, 9) == _norm(y, 9)


def _sort_key(r: tuple):
    return tuple(
        (1, "") if v is None else (0, round(v, 2) if isinstance(v, float) and not math.isnan(v) else str(v))
        for v in r
        if not isinstance(v, float)
    )


def same_rows(a: list[tuple], b: list[tuple], digits: int = 6, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality; floats compare with a relative tolerance.

    Exact multiset equality is tried first; otherwise rows are sorted on their
    non-float values and compared pairwise, which suits keyed results.
    """
    ca = Counter(tuple(_norm(v, digits) for v in r) for r in a)
    cb = Counter(tuple(_norm(v, digits) for v in r) for r in b)
    if ca == cb:
        return True, ""
    if len(a) == len(b):
        sa, sb = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
        bad = [(x, y) for x, y in zip(sa, sb) if not all(_close(u, v, rel) for u, v in zip(x, y))]
        if not bad:
            return True, ""
        return False, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"{len(a)} vs {len(b)} rows; only left {only_a}; only right {only_b}"


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
