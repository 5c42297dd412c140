"""Full refresh and backfill runs end where a full build ends."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators.activity import daily_activity
from ledgerwatch.operators.cleaning import clean_transactions
from ledgerwatch.operators.facts import transaction_fact
from ledgerwatch.operators.pairs import pair_summary
from ledgerwatch.operators.serving import publish_features
from ledgerwatch.operators.windows import customer_features
from ledgerwatch.plans import refresh, runs
from ledgerwatch.sources import feeds
from tests.support import same_rows, tables_dir

RUN_TS = dt.datetime(2023, 7, 4, 6, 0)


def _rows(df, drop=()):
    return [tuple(r) for r in df.drop(*drop).collect()]


def test_full_refresh_from_feed_lines(spark):
    lines = spark.read.parquet(f"{tables_dir('sf0.001')}/ledger_lines.parquet")
    wh = refresh.Warehouse(tempfile.mkdtemp(prefix="lw-full-"))
    served = refresh.refresh_full(spark, lines, wh, RUN_TS)
    rows, _ = feeds.land_bronze(lines, "full")
    bronze = rows.withColumn("loaded_at", F.lit(RUN_TS))
    expected = publish_features(
        customer_features(daily_activity(transaction_fact(clean_transactions(bronze, RUN_TS))), RUN_TS)
    )
    ok, msg = same_rows(_rows(served), _rows(expected))
    assert ok, msg
    again = refresh.refresh_full(spark, lines, wh, RUN_TS + dt.timedelta(days=1))
    ok, msg = same_rows(_rows(again, ["feature_created_at"]), _rows(expected, ["feature_created_at"]))
    assert ok, msg
    assert {r[0] for r in again.select("feature_created_at").distinct().collect()} == {RUN_TS + dt.timedelta(days=1)}


def _ledger(spark):
    """A made-up ledger: a full load and three daily drops, one with a late row and
    one re-sending a transfer with another format."""
    def t(d, h):
        return f"2023/{d} {h}"

    rows = []
    load = dt.datetime(2023, 5, 2, 2, 0)
    for i in range(40):
        day = 1 + i % 20
        rows.append((t(f"04/{day:02d}", "10:00"), "001", f"A{i % 4}", "002", f"B{i % 7}", 100.0 + i,
                     "US Dollar", 100.0 + i, "Euro" if i % 3 == 0 else "US Dollar", "ACH", 0,
                     "raw/load_Trans.csv", load))
    for k, folder in enumerate(["2023-05-02", "2023-05-03", "2023-05-04"]):
        stamp = dt.datetime(2023, 5, 3 + k, 1, 30)
        path = f"partitions/{folder}/drop_Trans.csv"
        for j in range(5):
            rows.append((t(f"05/{2 + k:02d}", f"1{j}:00"), "001", f"A{j % 3}", "002", f"B{j}", 50.0 + j,
                         "US Dollar", 50.0 + j, "US Dollar", "Wire", int(j == 4), path, stamp))
        if k == 1:
            rows.append((t("04/03", "10:00"), "001", "A2", "002", "B9", 999.0, "Euro", 999.0,
                         "US Dollar", "Cash", 1, path, stamp))
        if k == 2:
            rows.append((t("05/02", "10:00"), "001", "A0", "002", "B0", 50.0, "US Dollar", 50.0,
                         "US Dollar", "Cheque", 0, path, stamp))
    schema = (
        "timestamp string, from_bank string, from_id string, to_bank string, to_id string, "
        "amount_received double, receiving_currency string, amount_paid double, payment_currency string, "
        "payment_format string, is_laundering int, source_file string, loaded_at timestamp"
    )
    return spark.createDataFrame(rows, schema)


def test_backfill_equals_full_build_and_runs_are_audited(spark):
    bronze = _ledger(spark)
    wh = refresh.Warehouse(tempfile.mkdtemp(prefix="lw-backfill-"))
    served = refresh.daily_backfill(spark, bronze, wh, folders_at_a_time=2)
    full = publish_features(customer_features(daily_activity(transaction_fact(clean_transactions(bronze))), RUN_TS))
    ok, msg = same_rows(_rows(served, ["feature_created_at"]), _rows(full, ["feature_created_at"]))
    assert ok, msg
    ok, msg = same_rows(_rows(served), _rows(runs.stamped_by_replay(full, bronze)))
    assert ok, msg
    # Brute-force run audit from the stamps.
    stamps = {}
    for r in served.collect():
        stamps.setdefault(r.feature_created_at, []).append(r)
    newest = sorted(stamps, reverse=True)[:2]
    recent = {r.run_rank: r for r in runs.recent_runs(served).collect()}
    assert [recent[k].run_ts for k in sorted(recent)] == newest
    for k, ts in enumerate(newest, start=1):
        rows = stamps[ts]
        assert recent[k].rows_touched == len(rows)
        assert recent[k].customers_touched == len({r.customer_id for r in rows})
        assert recent[k].affected_days == len({r.feature_date for r in rows})
    delta = {r.feature_date: r for r in runs.footprint_delta(runs.run_footprint(served)).collect()}
    for day, r in delta.items():
        latest = sum(1 for x in stamps[newest[0]] if x.feature_date == day)
        previous = sum(1 for x in stamps.get(newest[1], []) if x.feature_date == day) if len(newest) > 1 else 0
        assert (r.latest_rows, r.previous_rows, r.delta_rows) == (latest, previous, latest - previous)
    # A second replay finds every folder done and changes nothing.
    again = refresh.daily_backfill(spark, bronze, wh)
    assert sorted(map(str, _rows(again))) == sorted(map(str, _rows(served)))


def test_run_stamps_need_no_replay_and_a_stopped_run_is_finished(spark, monkeypatch):
    bronze = _ledger(spark)
    wh = refresh.Warehouse(tempfile.mkdtemp(prefix="lw-stamps-"))
    publish = refresh._publish

    def stopped(spark, draft, wh, dynamic=False):
        """The machine fails when a daily run has written one table of four."""
        if not dynamic:
            return publish(spark, draft, wh)
        spark.read.parquet(draft.pairs).write.mode("overwrite").parquet(wh.pairs)
        raise InterruptedError

    monkeypatch.setattr(refresh, "_publish", stopped)
    with pytest.raises(InterruptedError):
        refresh.daily_backfill(spark, bronze, wh, folders_at_a_time=1)
    monkeypatch.setattr(refresh, "_publish", publish)
    replayed = refresh.daily_backfill(spark, bronze, wh, folders_at_a_time=1)
    full = publish_features(customer_features(daily_activity(transaction_fact(clean_transactions(bronze))), RUN_TS))
    ok, msg = same_rows(_rows(runs.stamped_by_replay(full, bronze)), _rows(replayed))
    assert ok, msg
    done = sorted(r.partition_date for r in spark.read.parquet(wh.manifest).collect())
    assert done == ["2023-05-02", "2023-05-03", "2023-05-04", "raw"]


def test_failing_schema_test_leaves_the_tables_alone(spark, monkeypatch):
    bronze = _ledger(spark)
    wh = refresh.Warehouse(tempfile.mkdtemp(prefix="lw-failing-"))
    refresh.refresh_full_from_bronze(spark, bronze.filter(F.col("source_file").startswith("raw/")), wh, RUN_TS)
    before = {t: sorted(map(str, spark.read.parquet(wh.path(t)).collect())) for t in ("bronze", "cleaned", "fact", "pairs", "serving")}

    def failing(report):
        raise AssertionError("a schema test failed")

    monkeypatch.setattr(refresh.profiling, "assert_tests_pass", failing)
    for run in (refresh.refresh_full_from_bronze, lambda *a: refresh.refresh_daily(*a[:3], "2023-05-02", RUN_TS)):
        with pytest.raises(AssertionError):
            run(spark, bronze, wh, RUN_TS)
    assert before == {t: sorted(map(str, spark.read.parquet(wh.path(t)).collect())) for t in before}


def test_refresh_from_landed_files(spark):
    landing = tempfile.mkdtemp(prefix="lw-landing-")
    header = "Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,Amount Paid,Payment Currency,Payment Format,Is Laundering\n"
    for folder, day in (("raw", "01"), ("partitions/2023-05-02", "02")):
        os.makedirs(f"{landing}/{folder}")
        with open(f"{landing}/{folder}/a_Trans.csv", "w") as f:
            f.write(header + f"2023/05/{day} 10:00,001,A,002,B,5.0,Euro,5.0,Euro,ACH,0\n")
    wh = refresh.Warehouse(tempfile.mkdtemp(prefix="lw-files-"))
    assert refresh.refresh_full_from_files(spark, landing, wh, RUN_TS).count() == 1
    served = refresh.refresh_daily_from_files(spark, landing, wh, "2023-05-02", RUN_TS)
    assert sorted((str(r.feature_date), r.tx_count_7d) for r in served.collect()) == [("2023-05-01", 1), ("2023-05-02", 2)]
    # A later folder corrects the transfer; a made-up broken line goes to the quarantine.
    os.makedirs(f"{landing}/partitions/2023-05-03")
    with open(f"{landing}/partitions/2023-05-03/b_Trans.csv", "w") as f:
        f.write(header + "2023/05/02 10:00,001,A,002,B,5.0,Euro,5.0,Euro,Wire,0\nbroken\n")
    for _ in range(2):
        refresh.refresh_daily_from_files(spark, landing, wh, None, RUN_TS)
    assert {r.payment_format for r in refresh.read_fact(spark, wh).collect()} == {"ACH", "Wire"}
    assert [(r.file_path, r.line_no) for r in spark.read.parquet(wh.quarantine).collect()] == [("partitions/2023-05-03/b_Trans.csv", 3)]
    assert spark.read.parquet(wh.bronze).count() == 3


def test_lines_of_a_file_read_in_blocks_keep_their_numbers(spark):
    landing = tempfile.mkdtemp(prefix="lw-blocks-")
    os.makedirs(f"{landing}/raw")
    with open(f"{landing}/raw/a_Trans.csv", "w") as f:
        f.write("".join(f"line {k}\n" for k in range(1, 5001)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = feeds.read_feed_lines(spark, landing, "full").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(r.line_no for r in rows) == list(range(1, 5001))
    assert all(r.line == f"line {r.line_no}" for r in rows)


def test_overlapping_daily_requests_lose_no_folder(spark):
    # The made-up drops, all landed at the same moment.
    bronze = _ledger(spark).withColumn("loaded_at", F.lit(RUN_TS))
    first, second, third = "2023-05-02", "2023-05-03", "2023-05-04"
    wh = refresh.Warehouse(tempfile.mkdtemp(prefix="lw-overlap-"))
    refresh.write_cleaned(clean_transactions(bronze.filter(F.col("source_file").startswith("raw/"))), wh)
    # The first request stops before its manifest entry; later ones overlap it.
    refresh.clean_daily_partitions(spark, bronze, wh, [first], None)
    refresh.clean_daily_partitions(spark, bronze, wh, [first, second], None)
    _, done = refresh.clean_daily_partitions(spark, bronze, wh, [first, second, third], None, force=True)
    assert done == [first, second, third]
    expected = _rows(clean_transactions(bronze))
    for table in (refresh.read_cleaned(spark, wh), spark.read.parquet(wh.cleaned_copy).drop("_folder")):
        ok, msg = same_rows(_rows(table), expected)
        assert ok, msg


@pytest.mark.parametrize(("withdrawn", "first"), [("to_id in ('B1', 'B9')", "2023-04-03"), ("timestamp like '2023/05/03%'", "2023-05-03")])
def test_a_corrected_folder_replaces_its_rows_in_every_table(spark, monkeypatch, withdrawn, first):
    """Some transfers of a made-up drop are withdrawn, or all of one day; one of them came in
    another file as well and stays."""
    bronze = _ledger(spark)
    other = bronze.filter("to_id = 'B9'").withColumn("source_file", F.lit("raw/other_Trans.csv")).withColumn("payment_format", F.lit("Wire"))
    bronze = bronze.unionByName(other.withColumn("loaded_at", F.lit(dt.datetime(2023, 5, 2, 2, 0))))
    corrected = bronze.filter(f"not (source_file like 'partitions/2023-05-03/%' and {withdrawn})")
    wh = refresh.Warehouse(tempfile.mkdtemp(prefix="lw-corrected-"))
    refresh.refresh_full_from_bronze(spark, bronze, wh, RUN_TS)
    before = _rows(refresh.read_serving(spark, wh))
    publish = refresh._publish

    def stopped(*args, **kwargs):
        raise InterruptedError

    monkeypatch.setattr(refresh, "_publish", stopped)
    later = RUN_TS + dt.timedelta(days=1)
    with pytest.raises(InterruptedError):
        refresh.refresh_daily(spark, corrected, wh, "2023-05-03", later, force=True)
    monkeypatch.setattr(refresh, "_publish", publish)
    served = [_rows(refresh.refresh_daily(spark, corrected, wh, "2023-05-03", later + dt.timedelta(days=k), force=True)) for k in range(2)]
    assert sorted(map(str, served[0])) == sorted(map(str, served[1]))
    facts = transaction_fact(clean_transactions(corrected))
    full = publish_features(customer_features(daily_activity(facts), RUN_TS))
    ok, msg = same_rows([r[:-1] for r in served[0]], _rows(full, ["feature_created_at"]))
    assert ok and before != served[0], msg
    for table, expected in ((refresh.read_fact(spark, wh), facts), (spark.read.parquet(wh.pairs), pair_summary(facts)), (refresh.read_cleaned(spark, wh), clean_transactions(corrected))):
        ok, msg = same_rows(_rows(table.select(*expected.columns)), _rows(expected))
        assert ok, msg
    early = {r.feature_created_at for r in refresh.read_serving(spark, wh).filter(F.col("feature_date") < first).collect()}
    assert early == {RUN_TS}
