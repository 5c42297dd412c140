"""Past features, past scores and round trips against independent answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerwatch import jobs
from ledgerwatch.operators import duckdb_queries as q
from ledgerwatch.operators import scoring
from ledgerwatch.operators.activity import daily_activity
from ledgerwatch.operators.facts import transaction_fact_from_bronze
from ledgerwatch.operators.serving import publish_features
from ledgerwatch.operators.windows import customer_features
from tests.support import duckdb_rows, same_rows, spark_rows, tables_dir


@pytest.mark.parametrize(
    "job,sql",
    [
        ("alert_precision_at_k", q.ALERT_PRECISION_SQL),
        ("point_in_time_features", q.POINT_IN_TIME_SQL),
        ("round_trip_cycles", q.ROUND_TRIPS_SQL),
    ],
)
def test_jobs_match_duckdb(spark, job, sql):
    folder = tables_dir("sf0.001")
    cols, rows = spark_rows(getattr(jobs, job)(spark, folder))
    dcols, drows = duckdb_rows(folder, sql)
    assert cols == dcols
    assert rows
    ok, msg = same_rows(rows, drows)
    assert ok, msg


def test_issued_scores_equal_a_run_over_the_rows_known_that_day(spark):
    folder = tables_dir("sf0.001")
    bronze = jobs.bronze_rows(spark, folder)
    got = jobs.scores_as_issued(spark, folder).persist()
    dates = sorted({r[0] for r in got.select("feature_date").distinct().collect()})
    part = F.regexp_extract("source_file", r"^partitions/([^/]+)/", 1)
    for day in (dates[0], dates[len(dates) // 2], dates[-1]):
        known = bronze.filter(F.col("source_file").startswith("raw/") | ((part != "") & (part <= str(day))))
        features = customer_features(daily_activity(transaction_fact_from_bronze(known)), dt.datetime(2023, 1, 1))
        scores = scoring.risk_scores(publish_features(features)).filter(F.col("feature_date") == F.lit(day))
        want = {(r.customer_id, r.risk_score, r.alert_level) for r in scores.collect()}
        rows = got.filter((F.col("feature_date") == F.lit(day)) & F.col("issued_level").isNotNull()).collect()
        assert {(r.customer_id, r.issued_score, r.issued_level) for r in rows} == want
    final = got.filter(F.col("final_level").isNotNull()).count()
    assert final == jobs.risk_scores(spark, folder).filter(F.col("feature_date").isin(dates)).count()


def _transfers(spark, rows):
    return spark.createDataFrame(
        [(a, b, dt.datetime(2023, 1, 1) + dt.timedelta(hours=h)) for a, b, h in rows],
        "customer_id string, counterparty_id string, event_time timestamp",
    )
