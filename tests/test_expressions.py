"""Column helpers on small, odd inputs."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerwatch.functions.expressions import (
    amount_text,
    default_category,
    event_time_from_text,
    positive,
    round_half_up,
    strict_event_time_from_text,
    transaction_key,
)


def test_event_time_parsing(spark):
    # Made-up time texts covering every accepted layout and common faults.
    cases = [
        ("2023/05/02 13:50", dt.datetime(2023, 5, 2, 13, 50)),
        ("2023/5/2 9:05", dt.datetime(2023, 5, 2, 9, 5)),
        ("2023/5/2 9:05:33", dt.datetime(2023, 5, 2, 9, 5, 33)),
        ("2023-05-02 01:29:00", dt.datetime(2023, 5, 2, 1, 29)),
        ("2023/05/02 13:50 ", dt.datetime(2023, 5, 2, 13, 50)),
        ("2023/02/30 10:00", None),
        ("0000/00/00 00:00", None),
        ("2023-5-2 01:29:00", None),
        ("N/A", None),
        ("pending", None),
        ("", None),
        (" ", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(event_time_from_text("t")).collect()]
    assert got == [e for _, e in cases]
    strict = [r[0] for r in df.select(strict_event_time_from_text("t")).collect()]
    assert strict[0] == cases[0][1] and strict[1] == cases[1][1]
    assert strict[2] is None and strict[3] is None and strict[4] is None


def test_round_half_up(spark):
    df = spark.createDataFrame([(1.005,), (63.75,), (2.5,), (-0.0,), (0.125,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x", 2)).collect()] == [1.01, 63.75, 2.5, 0.0, 0.13, None]
    assert [r[0] for r in df.select(round_half_up("x", 1)).collect()][:3] == [1.0, 63.8, 2.5]


def test_default_category_trims_all_white_space(spark):
    df = spark.createDataFrame([(" ACH ",), ("\tWire\n",), ("",), ("   ",), (None,), ("cash",)], "c string")
    assert [r[0] for r in df.select(default_category("c")).collect()] == [
        "ACH", "Wire", "UNKNOWN", "UNKNOWN", "UNKNOWN", "cash"]


def test_positive_excludes_nan_zero_and_negative(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-2.0,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(positive("x")).collect()] == [True, False, False, False, None]


@pytest.mark.parametrize(
    "amount,text",
    [(779.4, "779.400000"), (156152966691.14, "156152966691.140000"), (0.1, "0.100000")],
)
def test_transaction_key_text(spark, amount, text):
    ts = dt.datetime(2023, 5, 2, 13, 50)
    df = spark.createDataFrame([("A", "B", amount, ts)], "f string, t string, a double, ts timestamp")
    got = df.select(transaction_key("f", "t", "a", "ts")).first()[0]
    assert got == hashlib.md5(f"A|B|{text}|2023-05-02 13:50:00.000000".encode()).hexdigest()
    assert df.select(F.length(transaction_key("f", "t", "a", "ts"))).first()[0] == 32


def test_amounts_equal_to_six_decimals_are_one_transaction(spark):
    from ledgerwatch.operators.cleaning import clean_transactions, cleaning_rejects
    from ledgerwatch.operators.facts import transaction_fact, transaction_fact_from_bronze

    amounts = [1.00000012, 1.00000011, 1.0000015, 156152966691.14, 1e31, 1.25e33, 1e300, float("inf")]
    row = ("2023/05/01 10:00", "1", "A", "2", "B")
    rows = [(*row, a, "Euro", 5.0, "Euro", "ACH", 0, "raw/a_Trans.csv", None) for a in amounts]
    bronze = spark.createDataFrame(
        rows,
        "timestamp string, from_bank string, from_id string, to_bank string, to_id string, amount_received double, "
        "receiving_currency string, amount_paid double, payment_currency string, payment_format string, "
        "is_laundering int, source_file string, loaded_at timestamp",
    )
    for fact in (transaction_fact(clean_transactions(bronze)), transaction_fact_from_bronze(bronze)):
        found = fact.collect()
        assert sorted(r.amount for r in found) == sorted(amounts[1:]) and len({r.transaction_key for r in found}) == 7
    assert [r.amount_received for r in cleaning_rejects(bronze).collect()] == [1.00000012]
    shown = [r[0] for r in bronze.select(amount_text("amount_received")).collect()]
    assert shown[:4] == ["1.000000", "1.000000", "1.000002", "156152966691.140000"]
    assert shown[4:7] == [f"{10**31}.000000", f"125{'0' * 31}.000000", f"{10**300}.000000"]
