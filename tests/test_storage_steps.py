"""Table-level steps: bronze landing, strict rebuild and timestamp repair."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerwatch.operators import profiling
from ledgerwatch.plans import refresh, runs
from ledgerwatch.sources import feeds
from ledgerwatch.sources.tables import write_partitioned
from tests.support import tables_dir

RUN_TS = dt.datetime(2023, 7, 4, 6, 0)


def test_land_rebuild_and_repair(spark):
    lines = spark.read.parquet(f"{tables_dir('sf0.001')}/ledger_lines.parquet")
    wh = refresh.Warehouse(tempfile.mkdtemp(prefix="lw-steps-"))
    full = refresh.land_bronze_table(spark, lines, wh, "full", RUN_TS)
    n_full = full.count()
    daily = refresh.land_bronze_table(spark, lines, wh, "daily", RUN_TS, "2023-05-02")
    assert daily.count() > n_full
    assert spark.table(refresh.BRONZE_VIEW).count() == daily.count()
    report = refresh.rebuild_cleaned_table(spark, wh, RUN_TS)
    assert report["before"] is None
    assert report["after"]["total"] == report["after"]["ts_not_null"]
    assert report["unparsed_rows"] > 0
    cleaned = refresh.read_cleaned(spark, wh)
    n_cleaned = cleaned.count()
    assert n_cleaned == spark.read.parquet(wh.cleaned_copy).count()
    # Damage the table on purpose: blank every time of senders ending in '7'.
    damaged = cleaned.withColumn(
        "timestamp", F.when(F.col("from_id").endswith("7"), F.lit(None)).otherwise(F.col("timestamp")))
    staging = tempfile.mkdtemp(prefix="lw-damaged-")
    damaged.write.mode("overwrite").parquet(staging)
    refresh.write_cleaned(spark.read.parquet(staging), wh)
    repaired = refresh.repair_cleaned_table(spark, wh)
    assert repaired["before"]["ts_not_null"] < repaired["after"]["ts_not_null"]
    assert repaired["rows_changed"] > 0
    assert refresh.read_cleaned(spark, wh).count() == n_cleaned


def test_transaction_keys_are_stored_in_half_their_length(spark):
    folder, n = tempfile.mkdtemp(prefix="lw-keys-"), 40_000
    # Made-up keys: the last ones are not lower-case hexadecimal bytes and must stay as they are.
    odd = [None, "", "abc", "AB12", "key-1", "ab12\n"]
    facts = spark.range(n).select(F.md5(F.col("id").cast("string")).alias("transaction_key"), F.lit("2023-05-01").alias("feature_date"))
    facts = facts.unionByName(spark.createDataFrame([(k, "2023-05-02") for k in odd], "transaction_key string, feature_date string"))
    write_partitioned(facts, folder, "feature_date", ["transaction_key"])
    stored = spark.read.parquet(folder).select("transaction_key", F.col("feature_date").cast("string"))
    assert stored.exceptAll(facts).isEmpty() and facts.exceptAll(stored).isEmpty()
    files = [os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    assert sum(map(os.path.getsize, files)) < 0.7 * 32 * n


def test_lookups_skip_row_groups_without_the_account(spark):
    rows = spark.range(40_000).selectExpr("concat('A', id * 2) customer_id", "date'2023-05-01' day", "id n")
    folder = tempfile.mkdtemp(prefix="lw-bloom-")
    read = {}
    for name, column in (("plain", None), ("bloom", "customer_id")):
        write_partitioned(rows, f"{folder}/{name}", "day", ["n"], looked_up_by=column)
        found = spark.read.parquet(f"{folder}/{name}").filter("customer_id = 'A40001'")
        plan = found._jdf.queryExecution().executedPlan()
        assert plan.executeCollect() is not None
        scan = plan.collectLeaves().head()
        read[name] = scan.metrics().apply("numOutputRows").value()
    assert read["plain"] > 0 and read["bloom"] == 0
    size = {n: sum(os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(f"{folder}/{n}") for f in fs) for n in read}
    assert size["bloom"] < 1.6 * size["plain"]


def test_run_changes_previews_and_inferred_reads(spark):
    stamps = [dt.datetime(2023, 7, 2), dt.datetime(2023, 7, 1)]
    two = spark.createDataFrame([(1, stamps[0], 150, 30), (2, stamps[1], 100, 0)], "run_rank int, run_ts timestamp, rows_touched long, customers_touched long")
    assert [tuple(r) for r in runs.run_delta(two).collect()] == [(*stamps, 50, 50.0, 30, None)]
    assert runs.run_delta(two.limit(1)).count() == 0
    days = spark.createDataFrame([(dt.date(2023, 5, d), n) for d, n in ((1, 3), (2, -9), (3, 3), (4, 0))], "feature_date date, delta_rows long")
    assert [r.feature_date.day for r in runs.largest_daily_changes(days, 3).collect()] == [2, 3, 1]
    table = spark.createDataFrame([(1, None), (2, " "), (3, "x")], "id int, at string")
    assert profiling.preview_rows(table, 2).count() == 2
    assert [r.id for r in profiling.preview_rows(table, 5, "at").collect()] == [3]
    folder = tempfile.mkdtemp(prefix="lw-inferred-")
    os.makedirs(f"{folder}/inner")
    with open(f"{folder}/inner/a.csv", "w") as f:
        f.write('bank,amount,note\n0070,1.5,"a,b"\n12,2,\n')
    read = feeds.read_csv_inferred(spark, folder)
    assert read.dtypes == [("bank", "int"), ("amount", "double"), ("note", "string")]
    assert sorted(map(tuple, read.collect())) == [(12, 2.0, None), (70, 1.5, "a,b")]
