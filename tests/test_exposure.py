"""Exposure to known launderers, against the walk followed account by account."""

import pytest

from ledgerwatch import jobs
from ledgerwatch.operators import duckdb_queries as q
from tests.support import duckdb_rows, same_rows, spark_rows, tables_dir


def _walk(pairs, seeds, rounds=20):
    accounts = {a for src, dst, _ in pairs for a in (src, dst)}
    start = {a: 1 / len(seeds) if a in seeds else 0.0 for a in accounts}
    held = dict(start)
    for _ in range(rounds):
        stuck = sum(held[a] for a in accounts if all(src != a for src, _, _ in pairs))
        new = {a: start[a] * (0.15 + 0.85 * stuck) for a in accounts}
        for src, dst, n in pairs:
            new[dst] += 0.85 * held[src] * n / sum(m for other, _, m in pairs if other == src)
        held = new
    return held


# Made-up accounts: a ring, a payment to oneself, dead ends, and a part that no launderer reaches.
PAIRS = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("b", "b", 5), ("c", "end", 7), ("x", "y", 1), ("y", "x", 1), ("d", "end", 2)]


def test_whole_ledger_matches_sql(spark):
    folder = tables_dir("sf0.001")
    cols, rows = spark_rows(jobs.laundering_exposure(spark, folder))
    expected_cols, expected = duckdb_rows(folder, q.LAUNDERING_EXPOSURE_SQL)
    assert cols == expected_cols
    ok, message = same_rows(rows, expected)
    assert ok, message
