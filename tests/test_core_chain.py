"""The chain from bronze rows to scores, checked against independent DuckDB SQL."""

import pytest

from ledgerwatch import jobs
from ledgerwatch.operators import duckdb_queries as q
from tests.support import duckdb_rows, same_rows, spark_rows, tables_dir

CASES = [
    ("clean_transactions", q.CLEANED_TRANSACTIONS_SQL),
    ("transaction_fact", q.TRANSACTION_FACT_SQL),
    ("daily_activity", q.DAILY_ACTIVITY_SQL),
    ("customer_features", q.CUSTOMER_FEATURES_SQL),
    ("publish_features", q.SERVING_FEATURES_SQL),
    ("risk_scores", q.RISK_SCORES_SQL),
    ("top_suspicious_accounts", q.TOP_SUSPICIOUS_ACCOUNTS_SQL),
    ("alert_summary", q.ALERT_SUMMARY_SQL),
    ("pair_summary", q.PAIR_SUMMARY_SQL),
    ("fact_stats", q.FACT_STATS_SQL),
    ("feature_stats", q.FEATURE_STATS_SQL),
    ("rolling_window", q.ROLLING_WINDOW_SQL),
    ("alert_backtest", q.ALERT_BACKTEST_SQL),
    ("fact_null_rates", q.FACT_NULL_RATES_SQL),
    ("layer_row_counts", q.LAYER_ROW_COUNTS_SQL),
    ("cleaning_row_counts", q.CLEANING_ROW_COUNTS_SQL),
    ("legacy_staging", q.LEGACY_STAGING_SQL),
    ("resend_conflicts", q.RESEND_CONFLICTS_SQL),
    ("late_arrivals_report", q.LATE_ARRIVALS_REPORT_SQL),
    ("timestamp_coverage", q.TIMESTAMP_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb(spark, job, sql):
    folder = tables_dir("sf0.001")
    cols, rows = spark_rows(getattr(jobs, job)(spark, folder))
    dcols, drows = duckdb_rows(folder, sql)
    assert cols == dcols
    ok, msg = same_rows(rows, drows)
    assert ok, msg


@pytest.mark.parametrize(
    "job,sql",
    [CASES[1], CASES[4], CASES[6], CASES[15]],
    ids=["fact", "serving", "top", "cleaning_counts"],
)
def test_odd_rows_match_duckdb(spark, data_root, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    import os

    folder = os.path.join(data_root, "odd")
    cols, rows = spark_rows(getattr(jobs, job)(spark, folder))
    _, drows = duckdb_rows(folder, sql)
    ok, msg = same_rows(rows, drows)
    assert ok, msg


@pytest.mark.parametrize(
    "job,sql",
    [
        ("legacy_staging", q.LEGACY_STAGING_SQL),
        ("cleaning_rejects", q.CLEANING_REJECTS_SQL),
        ("resend_conflicts", q.RESEND_CONFLICTS_SQL),
        ("rolling_distinct_counterparties", q.ROLLING_DISTINCT_COUNTERPARTIES_SQL),
        ("schema_tests", q.SCHEMA_TESTS_SQL),
    ],
    ids=["legacy", "rejects", "resend", "distinct", "schema_tests"],
)
def test_more_odd_rows_match_duckdb(spark, data_root, job, sql):
    """Repeated rows and repeated keys in the small odd copy of the tables."""
    import os

    folder = os.path.join(data_root, "odd")
    cols, rows = spark_rows(getattr(jobs, job)(spark, folder))
    dcols, drows = duckdb_rows(folder, sql)
    assert cols == dcols
    ok, msg = same_rows(rows, drows)
    assert ok, msg
