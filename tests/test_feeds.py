"""Feed readers against a brute-force reading of the same lines with Python's csv
module, and a small dirty feed with known cleaning results."""

import csv
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerwatch.operators.cleaning import clean_transactions
from ledgerwatch.operators.facts import transaction_fact
from ledgerwatch.sources import feeds
from ledgerwatch.schemas import VALUE_COLUMNS
from tests.support import tables_dir

ALIASES = {
    "from_id": ["from_id", "from_account", "fromid", "account2", "account"],
    "to_id": ["to_id", "to_account", "toid", "account4", "account0"],
    "amount_paid": ["amount", "amount_paid", "usd_amount"],
    "timestamp": ["timestamp", "date_time", "transaction_date"],
}


def _files(folder):
    table = pq.read_table(os.path.join(folder, "ledger_lines.parquet")).to_pylist()
    files = {}
    for r in table:
        files.setdefault(r["file_path"], []).append((r["line_no"], r["line"]))
    return {k: [line for _, line in sorted(v)] for k, v in files.items()}


def _fields(text):
    return next(csv.reader([text]), [])


def _brute_bronze(folder, prefix="raw/"):
    good, bad = [], 0
    for path, lines in _files(folder).items():
        name = path.rsplit("/", 1)[-1]
        if not (path.startswith(prefix) and path.endswith(".csv") and "Trans" in name):
            continue
        for text in lines[1:]:
            text = text[:-1] if text.endswith("\r") else text
            if not text.strip():
                continue
            f = [v if v != "" else None for v in _fields(text)]
            if len(f) != 11:
                bad += 1
                continue
            try:
                ar = float(f[5]) if f[5] is not None else None
                ap = float(f[7]) if f[7] is not None else None
                lab = int(f[10]) if f[10] is not None else None
            except ValueError:
                bad += 1
                continue
            good.append((f[0], f[1], f[2], f[3], f[4], ar, f[6], ap, f[8], f[9], lab, path))
    return good, bad


def _key(row):
    return tuple("nan" if isinstance(v, float) and v != v else v for v in row)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_land_bronze_matches_brute_force(spark, scale):
    folder = tables_dir(scale)
    lines = spark.read.parquet(os.path.join(folder, "ledger_lines.parquet"))
    rows, quarantine = feeds.land_bronze(lines, "full")
    expected, bad = _brute_bronze(folder)
    got = [_key(tuple(r)) for r in rows.collect()]
    assert Counter(got) == Counter(_key(r) for r in expected)
    assert quarantine.count() == bad


def test_land_bronze_fails_without_files(spark):
    lines = spark.createDataFrame([("raw/notes.txt", 1, "x")], "file_path string, line_no long, line string")
    with pytest.raises(feeds.NoFeedFilesError):
        feeds.land_bronze(lines, "full")


def _brute_by_header(folder, prefix="raw/"):
    rows, skipped, bad = [], set(), 0
    for path, lines in _files(folder).items():
        if not (path.startswith(prefix) and path.endswith(".csv")):
            continue
        head = lines[0].rstrip("\r")
        head = head[1:] if head.startswith("﻿") else head
        names = [h.strip().lower().replace(" ", "_") for h in _fields(head)]
        names = [f"{n}{i}" if names.count(n) > 1 else n for i, n in enumerate(names)]
        pos = {}
        for c in VALUE_COLUMNS:
            hit = next((a for a in ALIASES.get(c, [c]) if a in names), None)
            pos[c] = names.index(hit) if hit is not None else None
        if pos["from_id"] is None or pos["to_id"] is None:
            skipped.add(path)
            continue
        for text in lines[1:]:
            text = text[:-1] if text.endswith("\r") else text
            if not text.strip():
                continue
            f = _fields(text)
            if len(f) != len(names):
                bad += 1
                continue
            vals = [f[pos[c]] if pos[c] is not None and f[pos[c]] != "" else None for c in VALUE_COLUMNS]
            rows.append((path, *vals))
    return rows, skipped, bad


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_read_by_header_matches_brute_force(spark, scale):
    folder = tables_dir(scale)
    lines = spark.read.parquet(os.path.join(folder, "ledger_lines.parquet"))
    rows, skipped, quarantine = feeds.read_feeds_by_header(lines)
    expected, exp_skipped, bad = _brute_by_header(folder)
    assert Counter(tuple(r) for r in rows.collect()) == Counter(expected)
    assert {r.file_path for r in skipped.collect()} == exp_skipped
    assert quarantine.count() == bad


def test_csv_column_profile_matches_brute_force(spark):
    folder = tables_dir("sf0.01")
    lines = spark.read.parquet(os.path.join(folder, "ledger_lines.parquet"))
    got = {r.file_path: (r.data_rows, r.non_blank, r.distinct_values)
           for r in feeds.csv_column_profile(lines, "Timestamp").collect()}
    expected = {}
    for path, file_lines in _files(folder).items():
        if not path.endswith(".csv"):
            continue
        head = file_lines[0].rstrip("\r")
        head = head[1:] if head.startswith("﻿") else head
        fields = [h.strip(" ") for h in _fields(head)]
        if "Timestamp" not in fields:
            continue
        i = fields.index("Timestamp")
        values = []
        for text in file_lines[1:]:
            text = text[:-1] if text.endswith("\r") else text
            if not text.strip():
                continue
            f = _fields(text)
            values.append(f[i] if i < len(f) else "")
        non_blank = [v for v in values if v.strip()]
        expected[path] = (len(values), len(non_blank), len(set(non_blank)))
    assert got == expected


# A feed file made up for the test: copies, a re-sent version, blank and junk times,
# a missing sender, negative and zero amounts and an empty currency.
DIRTY_FEED = [
    "Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,"
    "Amount Paid,Payment Currency,Payment Format,Is Laundering",
    "2022/09/01 00:20,010,A1,020,B1,100,USD,100,USD,ACH,0",
    "2022/09/01 00:20,010,A1,020,B1,100,USD,100,USD,ACH,0",
    "2022/09/01 00:20,010,A1,020,B1,100,USD,100,USD,Wire,0",
    "2022-09-02 08:00:00,010,A1,020,B2,50,EUR,55,USD,,1",
    "junk,010,A2,020,B1,10,USD,10,USD,ACH,0",
    "2022/09/03 09:00,010,,020,B1,10,USD,10,USD,ACH,0",
    "2022/09/03 09:01,010,A2,020,B1,10,USD,-10,USD,ACH,0",
    "2022/09/03 09:02,010,A2,020,B1,0,USD,10,USD,ACH,0",
    "2022/09/03 09:03,010,A3,020,B1,5,,5,USD,Cheque,",
]


def test_dirty_feed_cleaning(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    lines = spark.createDataFrame(
        [("raw/dirty_Trans.csv", i + 1, text) for i, text in enumerate(DIRTY_FEED)],
        "file_path string, line_no long, line string",
    )
    rows, quarantine = feeds.land_bronze(lines, "full")
    assert quarantine.count() == 0
    bronze = rows.withColumn("loaded_at", F.lit(dt.datetime(2022, 9, 4)))
    cleaned = clean_transactions(bronze)
    assert cleaned.count() == 6
    fact = {(r.customer_id, r.counterparty_id): r for r in transaction_fact(cleaned).collect()}
    assert set(fact) == {("A1", "B1"), ("A1", "B2"), ("A3", "B1")}
    assert fact[("A1", "B1")].payment_format == "ACH"
    assert fact[("A1", "B2")].payment_format == "UNKNOWN"
    assert fact[("A3", "B1")].receiving_currency == "UNKNOWN"
    assert fact[("A3", "B1")].is_laundering is None
    banks = {r.from_bank for r in cleaned.collect()}
    assert banks == {"010"}


def test_feed_files_read_from_storage_match_line_reader(spark, tmp_path):
    import datetime as dt

    # Made-up landing folder: a full-load feed, a daily drop, and files that are not feeds.
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "load_Trans.csv").write_text("\n".join(DIRTY_FEED) + "\n")
    (tmp_path / "raw" / "notes_Trans.txt").write_text("not a feed\n")
    (tmp_path / "raw" / "accounts_Summary.csv").write_text("Bank ID,Account\n010,A1\n")
    day = tmp_path / "partitions" / "2022-09-04"
    day.mkdir(parents=True)
    (day / "drop_Trans.csv").write_text(DIRTY_FEED[0] + "\n" + DIRTY_FEED[1] + "\n")
    full = feeds.read_feed_files(spark, str(tmp_path), "full")
    lines = spark.createDataFrame(
        [("raw/load_Trans.csv", i + 1, text) for i, text in enumerate(DIRTY_FEED)],
        "file_path string, line_no long, line string",
    )
    by_lines, _ = feeds.land_bronze(lines, "full")
    assert sorted(map(tuple, full.drop("source_file").collect()), key=str) == sorted(
        map(tuple, by_lines.drop("source_file").collect()), key=str)
    daily = feeds.read_feed_files(spark, str(tmp_path), "daily", [dt.date(2022, 9, 4), "2022-09-05"])
    assert daily.count() == 1
    with pytest.raises(feeds.NoFeedFilesError):
        feeds.read_feed_files(spark, str(tmp_path), "daily", ["2022-09-06"])


def test_quotes_count_as_the_csv_parser_reads_them(spark):
    long = "x" * 100_000 + ","
    header = "Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,Amount Paid,Payment Currency,Payment Format,Is Laundering"
    lines = [
        header,
        '2023/05/01 10:00,0"1,A,0"2,B,5.0,Euro,5.0,Euro,ACH,0',
        f'2023/05/01 10:00,001,"{long}",002,B,5.0,Euro,5.0,Euro,ACH,0',
        "2023/05/01 10:00,001,A,002,B,5.0,Euro,5.0,Euro,ACH",
        "2023/05/01 10:00,001,A,002,B,5.0,Euro,5.0,Euro,ACH,0,9",
    ]
    df = spark.createDataFrame([("raw/a_Trans.csv", k, x) for k, x in enumerate(lines, 1)], "file_path string, line_no long, line string").repartition(2)
    rows, bad = feeds.land_bronze(df, "full")
    assert sorted((r.from_bank, r.from_id) for r in rows.collect()) == [('0"1', "A"), ("001", long)]
    assert sorted(r.line_no for r in bad.collect()) == [4, 5]
    rows, _, bad = feeds.read_feeds_by_header(df)
    assert sorted((r.from_bank, r.from_id) for r in rows.collect()) == [('0"1', "A"), ("001", long)]
    assert sorted(r.line_no for r in bad.collect()) == [4, 5]
