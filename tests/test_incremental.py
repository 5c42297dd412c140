"""Incremental maintenance and streaming must end where a full build ends."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerwatch import jobs
from ledgerwatch.operators.activity import daily_activity
from ledgerwatch.operators.cleaning import clean_transactions
from ledgerwatch.operators.facts import transaction_fact
from ledgerwatch.operators.pairs import pair_days, pair_summary
from ledgerwatch.operators.serving import publish_features
from ledgerwatch.operators.windows import customer_features
from ledgerwatch.plans import incremental as inc
from ledgerwatch.plans import refresh
from ledgerwatch.schemas import COMPUTED_COLUMNS, DAILY_FEATURES, FACT_COLUMNS, PAIR_COLUMNS
from ledgerwatch.sources.tables import latest_loaded_at, read_ledger, write_partitioned
from ledgerwatch.streaming import ledger_stream as ls
from tests.support import same_rows, tables_dir

SCALE = "sf0.001"


def _rows(df, drop=()):
    return [tuple(r) for r in df.drop(*drop).collect()]


def _split(spark, days_new=12):
    bronze = read_ledger(spark, tables_dir(SCALE))
    cutoff = latest_loaded_at(bronze) - dt.timedelta(days=days_new)
    return bronze, cutoff, bronze.filter(F.col("loaded_at") <= F.lit(cutoff))


def test_incremental_fact_pairs_and_features_equal_full_build(spark):
    bronze, cutoff, early = _split(spark)
    work = tempfile.mkdtemp(prefix="lw-inc-")
    facts_all = transaction_fact(clean_transactions(bronze))
    early_facts = transaction_fact(clean_transactions(early))
    new_facts = facts_all.filter(F.col("_ingested_at") > F.lit(cutoff))

    fact_path = os.path.join(work, "fact")
    write_partitioned(early_facts, fact_path, "feature_date", ["customer_id"])
    inc.incremental_fact(spark, fact_path, clean_transactions(bronze))
    got = spark.read.parquet(fact_path).select(*FACT_COLUMNS)
    ok, msg = same_rows(_rows(got), _rows(facts_all))
    assert ok, msg
    inc.incremental_fact(spark, fact_path, clean_transactions(bronze))
    ok, msg = same_rows(_rows(spark.read.parquet(fact_path).select(*FACT_COLUMNS)), _rows(facts_all))
    assert ok, "a rerun with nothing new changed the fact: " + msg

    pairs_path = os.path.join(work, "pairs")
    inc.build_pairs(early_facts, pairs_path, f"{work}/days")
    for _ in range(2):
        inc.incremental_pairs(spark, pairs_path, f"{work}/days", facts_all, new_facts)
        ok, msg = same_rows(_rows(spark.read.parquet(pairs_path).select(*PAIR_COLUMNS)), _rows(pair_summary(facts_all)))
        assert ok, msg

    computed_path = os.path.join(work, "computed")
    write_partitioned(customer_features(daily_activity(early_facts), cutoff), computed_path, "feature_date", ["customer_id"])
    start, _ = inc.incremental_features(spark, computed_path, facts_all, new_facts, latest_loaded_at(bronze))
    got = spark.read.parquet(computed_path).select(*COMPUTED_COLUMNS)
    full = customer_features(daily_activity(facts_all), latest_loaded_at(bronze))
    ok, msg = same_rows(_rows(got, ["feature_created_at"]), _rows(full, ["feature_created_at"]))
    assert ok, msg
    untouched = got.filter(F.col("feature_date") < F.lit(start)).select("feature_created_at").distinct().collect()
    assert [r[0] for r in untouched] == [cutoff]


def test_a_column_added_to_the_fact_survives_a_merge(spark):
    cleaned = clean_transactions(read_ledger(spark, tables_dir(SCALE)))
    path = os.path.join(tempfile.mkdtemp(prefix="lw-column-"), "fact")
    facts = transaction_fact(cleaned)
    write_partitioned(facts.withColumn("checked_by", F.lit("made up")), path, "feature_date", ["customer_id"])
    again = cleaned.filter(F.col("from_id").endswith("7"))
    n = inc.upsert_facts(spark, path, again).count()
    counts = spark.read.option("mergeSchema", True).parquet(path).groupBy("checked_by").count().collect()
    assert {r[0]: r[1] for r in counts} == {None: n, "made up": facts.count() - n}


def test_lookback_mode_differs_and_drift_is_reported(spark):
    bronze, cutoff, early = _split(spark)
    work = tempfile.mkdtemp(prefix="lw-look-")
    facts_all = transaction_fact(clean_transactions(bronze))
    early_facts = transaction_fact(clean_transactions(early))
    new_facts = facts_all.filter(F.col("_ingested_at") > F.lit(cutoff))
    computed_path = os.path.join(work, "computed")
    write_partitioned(customer_features(daily_activity(early_facts), cutoff), computed_path, "feature_date", ["customer_id"])
    inc.incremental_features(spark, computed_path, facts_all, new_facts, latest_loaded_at(bronze), inc.LOOKBACK)
    got = spark.read.parquet(computed_path).select(*COMPUTED_COLUMNS)
    full = customer_features(daily_activity(facts_all), latest_loaded_at(bronze))
    drift = {r.column_name: r for r in inc.lookback_drift_check(got, full).collect()}
    assert drift["tx_count_90d"].rows_different > 0
    assert drift["tx_count_1d"].rows_compared == drift["tx_count_90d"].rows_compared


def test_daily_refresh_is_restartable_and_replay_changes_nothing(spark):
    bronze = read_ledger(spark, tables_dir(SCALE))
    folder = "2023-06-20"
    folder_of = F.regexp_extract("source_file", r"^partitions/([^/]+)/", 1)
    prior = bronze.filter(F.col("source_file").startswith("raw/") | ((folder_of != "") & (folder_of < folder)))
    wh = refresh.Warehouse(tempfile.mkdtemp(prefix="lw-daily-"))
    refresh.refresh_full_from_bronze(spark, prior, wh, latest_loaded_at(prior))
    stamp = refresh.folder_rows(bronze, folder).agg(F.max("loaded_at")).first()[0]
    # A stop right after the cleaned rows were appended: the rerun must finish the job.
    refresh.clean_daily_partitions(spark, bronze, wh, [folder], None)
    served = refresh.refresh_daily(spark, bronze, wh, folder, stamp)
    upto = bronze.filter(F.col("source_file").startswith("raw/") | ((folder_of != "") & (folder_of <= folder)))
    expected = jobs._publish_features(customer_features(daily_activity(transaction_fact(clean_transactions(upto))), stamp))
    ok, msg = same_rows(_rows(served, ["feature_created_at"]), _rows(expected, ["feature_created_at"]))
    assert ok, msg
    before = _rows(served)
    again = refresh.refresh_daily(spark, bronze, wh, folder, stamp)
    assert sorted(map(str, _rows(again))) == sorted(map(str, before))
    done = spark.read.parquet(wh.manifest).collect()
    assert [r.partition_date for r in done] == [folder] and done[0].status == "SUCCESS"


def test_stream_keeps_the_version_the_batch_job_keeps(spark):
    # Made-up transfers: two versions with one landing time, in files a year apart.
    landed = dt.datetime(2023, 5, 2)
    values = ("2023/05/01 10:00", "001", "A", "002", "B", 5.0, "Euro", 5.0, "Euro")
    work = tempfile.mkdtemp(prefix="lw-versions-")
    tables = ls.StreamTables(os.path.join(work, "tables"))
    source, versions = os.path.join(work, "bronze"), []
    for k, kind in enumerate([None, "Wire"]):
        version = spark.createDataFrame([(*values, kind, 0, f"raw/{k}_Trans.csv", landed)], ls.BRONZE_SCHEMA)
        versions.append(version)
        version.coalesce(1).write.parquet(os.path.join(source, f"drop={k}"))
        if k:
            for name in os.listdir(os.path.join(source, f"drop={k}")):
                os.utime(os.path.join(source, f"drop={k}", name), (1_600_000_000, 1_600_000_000))
        ls.run_until_caught_up(spark, source, tables)
    expected = transaction_fact(clean_transactions(versions[0].union(versions[1])))
    assert _rows(ls.read_stream_fact(spark, tables)) == _rows(expected)
    assert expected.first().payment_format == "Wire"


def test_new_feature_columns_join_the_stored_table(spark):
    bronze = read_ledger(spark, tables_dir(SCALE))
    stamp = latest_loaded_at(bronze)
    facts = transaction_fact(clean_transactions(bronze))
    full = customer_features(daily_activity(facts), stamp)
    path = os.path.join(tempfile.mkdtemp(prefix="lw-columns-"), "computed")
    write_partitioned(full, path, "feature_date", ["customer_id"])
    for _ in range(2):
        start, _rewritten = inc.incremental_features(spark, path, facts, facts.limit(0), stamp, daily_columns=DAILY_FEATURES)
        table = inc.read_if_stored(spark, path).withColumn("feature_date", F.col("feature_date").cast("date"))
        ok, msg = same_rows(_rows(table.select(*COMPUTED_COLUMNS)), _rows(full))
        assert ok, msg
        assert table.filter((F.col("feature_date") < F.lit(start)) & F.col("tx_amount_sum_1d").isNotNull()).count() == 0
        got = table.filter(F.col("feature_date") >= F.lit(start)).select("customer_id", "feature_date", *DAILY_FEATURES)
        want = daily_activity(facts).filter(F.col("feature_date") >= F.lit(start)).select(*got.columns)
        ok, msg = same_rows(_rows(got), _rows(want))
        assert ok, msg


def test_stream_restart_equals_batch(spark):
    bronze = read_ledger(spark, tables_dir(SCALE))
    work = tempfile.mkdtemp(prefix="lw-stream-")
    source = os.path.join(work, "bronze")
    files = [r[0] for r in bronze.select("source_file", "loaded_at").distinct().orderBy("loaded_at").collect()]
    half = len(files) // 2
    for i, group in enumerate([files[:half], files[half:]]):
        bronze.filter(F.col("source_file").isin(group)).repartition(4).write.mode("append").parquet(
            os.path.join(source, f"drop={i}"))
        tables = ls.StreamTables(os.path.join(work, "tables"))
        ls.run_until_caught_up(spark, source, tables, max_files_per_trigger=3)
    fact = jobs.transaction_fact(spark, tables_dir(SCALE))
    ok, msg = same_rows(_rows(ls.read_stream_fact(spark, tables)), _rows(fact))
    assert ok, msg
    ok, msg = same_rows(_rows(ls.read_stream_daily(spark, tables)), _rows(jobs.daily_activity(spark, tables_dir(SCALE))))
    assert ok, msg
    alerts = jobs.risk_scores(spark, tables_dir(SCALE)).filter(F.col("risk_score") >= 70)
    ok, msg = same_rows(_rows(ls.read_stream_alerts(spark, tables)), _rows(alerts))
    assert ok, msg


def test_pairs_follow_changed_days_and_read_others_only_where_sums_shrink(spark):
    def facts(rows):
        typed = [(c, p, float(a), dt.datetime(2023, 5, d, 9), dt.date(2023, 5, d)) for c, p, a, d in rows]
        return spark.createDataFrame(typed, "customer_id string, counterparty_id string, amount double, event_time timestamp, feature_date date")

    old = [("a", "b", 5, 1), ("a", "b", 9, 2), ("a", "c", 1, 2), ("d", "e", 1e16, 2), ("d", "e", 3, 3), ("f", "g", 2, 2)]
    new = [("a", "b", 5, 1), ("a", "b", 9, 2), ("a", "c", 1, 2), ("a", "c", 8, 2), ("d", "e", 3, 3), ("h", "i", 4, 2)]
    today = [dt.date(2023, 5, 2)]
    new_days = pair_days(facts([r for r in new if r[3] == 2]))
    for afresh in (False, True):
        found = inc.changed_pairs(pair_summary(facts(old)), pair_days(facts(old)), new_days, today, afresh)
        ok, msg = same_rows(_rows(found), _rows(pair_summary(facts(new))))
        assert ok, msg
    # Stored days of other dates that are plainly wrong do no harm while days are only added.
    wrong = pair_days(facts([("a", "b", 777, 1)]))
    added = inc.changed_pairs(pair_summary(facts(old[:1])), wrong, pair_days(facts(old[1:2])), today)
    ok, msg = same_rows(_rows(added), _rows(pair_summary(facts(old[:2]))))
    assert ok, msg


def test_publishing_from_a_date_on_equals_a_full_publish(spark):
    cleaned = clean_transactions(read_ledger(spark, tables_dir(SCALE)))
    computed = customer_features(daily_activity(transaction_fact(cleaned)), dt.datetime(2023, 7, 4)).cache()
    path = os.path.join(tempfile.mkdtemp(prefix="lw-publish-"), "serving")
    start = dt.date(2023, 5, 1)
    stale = computed.withColumn("tx_count_7d", F.when(F.col("feature_date") >= F.lit(start), -1).otherwise(F.col("tx_count_7d")).cast("bigint"))
    inc.incremental_publish(spark, path, stale, None)
    inc.incremental_publish(spark, path, computed, start)
    full = publish_features(computed)
    ok, msg = same_rows(_rows(spark.read.parquet(path).select(*full.columns)), _rows(full))
    assert ok, msg
    computed.unpersist()
