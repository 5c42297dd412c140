"""Transfers in dollars and the reports on them, against plain loops."""

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest
from ledgerwatch.operators import profiling

TRANSFER = "transaction_key string, customer_id string, counterparty_id string, event_time timestamp, feature_date date, amount double, receiving_currency string, amount_usd double"


def transfers(spark, rows):
    """(sender, receiver, hours since 1 May, dollars) as transfers made up for the test."""
    start = dt.datetime(2023, 5, 1)
    full = []
    for k, (sender, receiver, hours, usd) in enumerate(rows):
        at = start + dt.timedelta(hours=hours)
        full.append((f"t{k:05d}", sender, receiver, at, at.date(), 1.0, "Euro", None if usd is None else float(usd)))
    return spark.createDataFrame(full, TRANSFER)


def test_a_feature_that_others_add_up_to_is_redundant(spark):
    rng = np.random.default_rng(8)
    a, b, c, noise = rng.normal(size=(4, 3000))
    rows = np.stack([a, b, c, a + b - 2 * c, noise, a + 0.5 * noise + rng.normal(size=3000), np.full(3000, 0.1)], axis=1)
    names = ["a", "b", "c", "total", "noise", "partly", "constant"]
    table = spark.createDataFrame([tuple(map(float, r)) for r in rows] + [(None, *[9e9] * 6)], ", ".join(f"{n} double" for n in names))
    found = {r.feature: r for r in profiling.feature_redundancy(table, names).collect()}
    for k, name in enumerate(names[:-1]):
        others = np.column_stack([np.delete(rows, k, axis=1)])
        rest = rows[:, k] - others @ np.linalg.lstsq(others, rows[:, k], rcond=None)[0]
        assert abs(found[name].explained_share - (1 - rest.var() / rows[:, k].var())) < 1e-6
    assert {n for n, r in found.items() if r.redundant} == {"a", "b", "c", "total"}
    assert found["constant"].explained_share is None
    assert {r.explained_share for r in profiling.feature_redundancy(table.limit(0), names).collect()} == {None}
