"""Feed files that appear over several runs are each taken once."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators.cleaning import clean_transactions
from ledgerwatch.operators.facts import transaction_fact
from ledgerwatch.sources import feeds
from ledgerwatch.streaming import feed_files
from ledgerwatch.streaming.ledger_stream import StreamTables, read_stream_fact
from tests.support import same_rows, spark_rows

RUN_TS = dt.datetime(2023, 7, 4, 6, 0)
HEADER = "Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,Amount Paid,Payment Currency,Payment Format,Is Laundering"


def line(minute, receiver, kind="ACH"):
    """A transfer made up for the test."""
    return f"2023/05/01 10:{minute:02d},001,A,002,{receiver},5.0,Euro,5.0,Euro,{kind},0"


FILES = {
    "raw/a_Trans.csv": [line(1, "B"), line(2, "C", "Wire"), "broken"],
    "partitions/2023-05-02/b_Trans.csv": [line(2, "C", "Cash"), line(3, "D")],
    "partitions/2023-05-03/c_Trans.csv": [line(4, "E"), line(4, "E")],
    "partitions/2023-05-02/late_Trans.csv": [line(2, "C", "ACH"), line(5, "F"), "also,broken"],
}
OTHERS = {"raw/a_Summary.csv": ["x"], "raw/notes_Trans.txt": ["x"], "elsewhere/z_Trans.csv": [line(9, "Z")]}


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0)])
def test_late_files_are_taken_once_in_any_order(spark, monkeypatch, order):
    work = tempfile.mkdtemp(prefix="lw-new-files-")
    tables = StreamTables(f"{work}/tables")

    def land(files):
        for path, lines in files.items():
            os.makedirs(os.path.dirname(f"{work}/landing/{path}"), exist_ok=True)
            with open(f"{work}/landing/{path}", "w") as f:
                f.write("\n".join([HEADER, *lines]) + "\n")

    land(OTHERS)
    names = list(FILES)
    for k, place in enumerate(order):
        land({names[place]: FILES[names[place]]})
        if k == 2:
            merge = feed_files.upsert_facts

            def stopped(*args):
                merge(*args)
                raise InterruptedError

            monkeypatch.setattr(feed_files, "upsert_facts", stopped)
            with pytest.raises(Exception, match="InterruptedError"):
                feed_files.ingest_new_files(spark, f"{work}/landing", tables, RUN_TS)
            monkeypatch.setattr(feed_files, "upsert_facts", merge)
        feed_files.ingest_new_files(spark, f"{work}/landing", tables, RUN_TS)
    before = os.stat(f"{work}/tables/fact").st_mtime_ns
    feed_files.ingest_new_files(spark, f"{work}/landing", tables, RUN_TS)
    assert os.stat(f"{work}/tables/fact").st_mtime_ns == before

    lines = spark.createDataFrame([(p, n + 1, t) for p, ls in FILES.items() for n, t in enumerate([HEADER, *ls])], "file_path string, line_no long, line string")
    rows, quarantine = feeds.parse_feed_lines(lines)
    expected = transaction_fact(clean_transactions(rows.withColumn("loaded_at", F.lit(RUN_TS))))
    ok, msg = same_rows(spark_rows(read_stream_fact(spark, tables))[1], spark_rows(expected)[1])
    assert ok and expected.count() == 5, msg
    kept = spark.read.parquet(tables.quarantine).select(*quarantine.columns)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, quarantine.collect()))
