"""Physical-plan shape: what Catalyst must do with the declared chains."""

import os
import tempfile

from ledgerwatch import jobs
from ledgerwatch.operators.scoring import latest_snapshot
from ledgerwatch.operators.windows import customer_features, risk_ratios
from ledgerwatch.plans import incremental as inc
from ledgerwatch.schemas import SERVING_COLUMNS
from ledgerwatch.sources.tables import write_partitioned
from tests.support import tables_dir

SCALE = "sf0.001"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_rolling_features_share_one_window_operator(spark):
    daily = jobs.daily_activity(spark, tables_dir(SCALE))
    plan = _plan(customer_features(daily, None).drop("feature_created_at"))
    windows = [line for line in plan.splitlines() if line.strip().startswith(("Window ", "+- Window "))]
    # One for the features; the other de-duplicates fact versions upstream.
    assert len(windows) == 2, plan


def test_core_chain_has_no_python_udf(spark):
    plan = _plan(jobs.top_suspicious_accounts(spark, tables_dir(SCALE)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = jobs.late_arrivals_report(spark, tables_dir(SCALE))._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<timestamp:string,source_file:string>" in scan
    assert "StringStartsWith(source_file,partitions/)" in scan
    fact_plan = _plan(jobs.transaction_fact(spark, tables_dir(SCALE)))
    assert "PushedFilters: [IsNotNull(amount_paid), IsNotNull(amount_received)" in fact_plan


def test_facts_shuffle_only_what_they_show(spark):
    plan = _plan(jobs.transaction_fact(spark, tables_dir(SCALE)))
    assert "from_id" in plan and "from_bank" not in plan


def test_latest_snapshot_prunes_date_partitions(spark):
    serving = jobs.publish_features(spark, tables_dir(SCALE))
    path = os.path.join(tempfile.mkdtemp(prefix="lw-plan-"), "serving")
    write_partitioned(serving, path, "feature_date", ["customer_id"])
    stored = spark.read.parquet(path)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = latest_snapshot(stored)._jdf.queryExecution().explainString(mode)
    assert "PartitionFilters: [isnotnull(feature_date" in plan and "= Subquery subquery" in plan
    assert latest_snapshot(stored).select("feature_date").distinct().count() == 1


def test_daily_distinct_counts_aggregate_before_shuffling(spark):
    plan = _plan(jobs.daily_activity(spark, tables_dir(SCALE)))
    assert "Expand" not in plan
    assert "partial_count" in plan


def test_statements_cluster_transfers_that_are_built_once(spark, monkeypatch):
    clustered = []
    write = jobs.statements.write_clustered_by_both
    monkeypatch.setattr(jobs.statements, "write_clustered_by_both", lambda df, path: clustered.append(_plan(df)) or write(df, path))
    assert jobs.account_statement(spark, tables_dir(SCALE)).count() > 0
    assert len(clustered) == 1 and "Exchange" not in clustered[0]


def test_serving_rows_keep_the_layout_of_the_computed_table(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="lw-layout-")
    computed = jobs.customer_features(spark, tables_dir(SCALE))
    inc.write_features(computed, f"{folder}/computed")
    stored = spark.read.parquet(f"{folder}/computed")
    shuffles = []
    reshuffle = type(stored).repartitionByRange
    monkeypatch.setattr(type(stored), "repartitionByRange", lambda df, *how: shuffles.append(df.columns) or reshuffle(df, *how))
    inc.incremental_publish(spark, f"{folder}/serving", stored, None, clustered=True)
    assert shuffles == []
    inc.incremental_publish(spark, f"{folder}/afresh", stored, None)
    assert len(shuffles) == 1 and not set(risk_ratios()) & set(shuffles[0])
    serving, afresh = (spark.read.parquet(f"{folder}/{name}").select(*SERVING_COLUMNS) for name in ("serving", "afresh"))
    assert serving.count() > 0 and serving.exceptAll(afresh).isEmpty() and afresh.exceptAll(serving).isEmpty()
