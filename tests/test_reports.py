"""Reports and approximations checked against exact or brute-force answers."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch import jobs
from ledgerwatch.operators import duckdb_queries as q
from ledgerwatch.operators import profiling
from ledgerwatch.schemas import COMPUTED_COLUMNS, FACT_COLUMNS, SERVING_COLUMNS
from tests.support import duckdb_rows, same_rows, spark_rows, tables_dir

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def fact_rows(spark):
    return [r.asDict() for r in jobs.transaction_fact(spark, tables_dir(SMALL)).collect()]


@pytest.mark.parametrize(
    "job,sql",
    [
        ("rolling_distinct_counterparties", q.ROLLING_DISTINCT_COUNTERPARTIES_SQL),
        ("pending_partitions", q.PENDING_PARTITIONS_SQL),
        ("rebuild_cleaned", q.REBUILD_CLEANED_SQL),
        ("cleaning_rejects", q.CLEANING_REJECTS_SQL),
        ("feature_correlation", q.FEATURE_CORRELATION_SQL),
        ("counterparty_fan_in", q.COUNTERPARTY_FAN_IN_SQL),
    ],
)
def test_more_jobs_match_duckdb(spark, job, sql):
    folder = tables_dir(SMALL)
    cols, rows = spark_rows(getattr(jobs, job)(spark, folder))
    dcols, drows = duckdb_rows(folder, sql)
    assert cols == dcols
    ok, msg = same_rows(rows, drows)
    assert ok, msg


def test_rejects_and_facts_account_for_every_ledger_row(spark):
    folder = tables_dir("sf0.01")
    ledger = jobs.bronze_rows(spark, folder).count()
    assert jobs.cleaning_rejects(spark, folder).count() + jobs.transaction_fact(spark, folder).count() == ledger


def test_rolling_distinct_laws(spark):
    folder = tables_dir(SMALL)
    exact = jobs.rolling_distinct_counterparties(spark, folder)
    feats = jobs.customer_features(spark, folder)
    j = exact.join(feats, ["customer_id", "feature_date"])
    bad = j.filter(
        (F.col("distinct_counterparties_7d") > F.col("distinct_counterparties_30d"))
        | (F.col("distinct_counterparties_30d") > F.col("distinct_counterparties_90d"))
        | (F.col("distinct_counterparties_7d") > F.col("unique_counterparties_7d"))
        | (F.col("distinct_counterparties_90d") > F.col("unique_counterparties_90d"))
    )
    assert bad.count() == 0
    assert exact.count() == feats.count()


def test_approx_distinct_within_bounds(spark):
    folder = tables_dir("sf0.01")
    exact = {(r[0], r[1]): r[2:] for r in jobs.rolling_distinct_counterparties(spark, folder).collect()}
    approx = {(r[0], r[1]): r[2:] for r in jobs.approx_rolling_distinct_counterparties(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    within5, total = 0, 0
    for k, ex in exact.items():
        for e, a in zip(ex, approx[k]):
            total += 1
            assert a >= 0
            within5 += abs(a - e) <= 0.05 * e
            assert abs(a - e) <= 0.2 * e or (e <= 10 and abs(a - e) <= 2)
    assert within5 / total >= 0.99


def test_fact_stats_approx_within_two_percent(spark):
    folder = tables_dir("sf0.01")
    exact = jobs.fact_stats(spark, folder).first()
    approx = jobs.fact_stats_approx(spark, folder).first()
    assert abs(approx.approx_unique_customers - exact.unique_customers) <= 0.02 * exact.unique_customers
    assert abs(approx.approx_unique_counterparties - exact.unique_counterparties) <= 0.02 * exact.unique_counterparties
    assert approx.row_count == exact.row_count


def test_amount_quantiles_rank_error(spark, fact_rows):
    groups = {}
    for r in fact_rows:
        groups.setdefault((r["payment_format"], r["payment_currency"]), []).append(r["amount"])
    got = {(r.payment_format, r.payment_currency): r for r in jobs.amount_quantiles_approx(spark, tables_dir(SMALL)).collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        v = np.sort(np.array(values))
        row = got[k]
        assert row.tx_count == len(v)
        for q_, est in ((0.5, row.p50_amount), (0.9, row.p90_amount), (0.99, row.p99_amount)):
            # Equal amounts share a range of ranks, which must reach the one asked for.
            below, upto = (np.searchsorted(v, est, side=s) / len(v) for s in ("left", "right"))
            slack = 0.01 + 1.0 / len(v)
            assert est in v and below <= q_ + slack and upto >= q_ - slack


def test_busiest_senders_bounds(spark, fact_rows):
    n = len(fact_rows)
    counts = {}
    for r in fact_rows:
        counts[r["customer_id"]] = counts.get(r["customer_id"], 0) + 1
    got = {r.customer_id: r.est_tx_count for r in jobs.busiest_senders_approx(spark, tables_dir(SMALL)).collect()}
    for c, k in counts.items():
        if k > 0.005 * n:
            assert c in got
        if k < 0.004 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.001 * n


def test_fact_sample_is_repeatable_and_order_free(spark):
    fact = jobs.transaction_fact(spark, tables_dir("sf0.01"))
    a = {r.transaction_key for r in profiling.fact_sample(fact, 0.05, 7).collect()}
    b = {r.transaction_key for r in profiling.fact_sample(fact.repartition(3).orderBy(F.rand(1)), 0.05, 7).collect()}
    assert a == b
    n = fact.count()
    assert abs(len(a) - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95) + 1
    assert a != {r.transaction_key for r in profiling.fact_sample(fact, 0.05, 8).collect()}


def test_schema_tests_pass_and_catch_planted_faults(spark):
    folder = tables_dir(SMALL)
    results = jobs.schema_tests(spark, folder).collect()
    assert len(results) == 13 and all(r.passed for r in results)
    fact = jobs.transaction_fact(spark, folder)
    # Made-up faults for the test: a repeated key and a missing customer.
    bad = fact.unionByName(fact.limit(1)).unionByName(fact.limit(1).withColumn("customer_id", F.lit(None).cast("string")))
    feats = jobs.customer_features(spark, folder)
    res = {(r.table_name, r.test_name, r.column_name): r.failures
           for r in profiling.schema_tests(bad, jobs.pair_summary(spark, folder), feats, jobs.publish_features(spark, folder)).collect()}
    assert res[("fact", "unique", "transaction_key")] == 1
    assert res[("fact", "not_null", "customer_id")] == 1
    with pytest.raises(profiling.SchemaTestError):
        profiling.assert_tests_pass(profiling.schema_tests(bad, jobs.pair_summary(spark, folder), feats, feats))


def test_layer_profile_shapes(spark):
    rows = jobs.layer_profile(spark, tables_dir(SMALL)).collect()
    by_layer = {}
    for r in rows:
        by_layer.setdefault(r.layer, []).append(r)
    assert {k: len(v) for k, v in by_layer.items()} == {"fact": 11, "computed": 34, "serving": 28}
    fact = sorted(by_layer["fact"], key=lambda r: r.column_position)
    assert [r.column_name for r in fact] == FACT_COLUMNS
    assert [r.data_type for r in fact][:7] == ["string", "string", "string", "double", "timestamp", "date", "bigint"]
    assert [r.column_name for r in sorted(by_layer["serving"], key=lambda r: r.column_position)] == SERVING_COLUMNS


def test_correlation_is_symmetric(spark):
    rows = {(r.feature_a, r.feature_b): r.correlation for r in jobs.feature_correlation(spark, tables_dir(SMALL)).collect()}
    assert len(rows) == 361
    for (a, b), r in rows.items():
        other = rows[(b, a)]
        assert (r is None and other is None) or abs(r - other) < 1e-12
        if a == b and r is not None:
            assert abs(r - 1.0) < 1e-9


def test_feature_selection_audit(spark):
    rows = {r.feature: r for r in jobs.feature_selection_audit(spark, tables_dir(SMALL)).collect()}
    assert len(rows) == len(COMPUTED_COLUMNS) - 5
    assert sum(r.published for r in rows.values()) == 23
    assert rows["tx_count_1d"].published is False and rows["tx_count_7d"].published is True
    for r in rows.values():
        assert 0.0 <= r.null_rate <= 1.0
        assert r.high_null == (r.null_rate > 0.30)
        assert r.most_correlated_with != r.feature


def test_active_alerts_and_history(spark):
    folder = tables_dir("sf0.01")
    top = jobs.top_suspicious_accounts(spark, folder).collect()
    alerts = jobs.active_alerts(spark, folder).collect()
    live = [r for r in top if r.risk_score is not None and r.risk_score >= 70][:5]
    assert [a.customer_id for a in alerts] == [r.customer_id for r in live]
    for a, r in zip(alerts, live):
        assert a.severity == ("error" if r.risk_score >= 85 else "warning")
        assert a.message.startswith(f"{r.alert_level} | score {r.risk_score:.1f} — Customer {r.customer_id} on ")
        assert f"7d activity={r.tx_count_7d:,}," in a.message
    hist = jobs.account_behaviour_history(spark, folder).collect()
    assert hist == sorted(hist, key=lambda r: r.feature_date)
    assert jobs.account_behaviour_history(spark, folder, "no such account").count() == 0


def test_transfer_networks_match_union_find(spark):
    folder = tables_dir(SMALL)
    pairs = [(r.customer_id, r.counterparty_id) for r in jobs.pair_summary(spark, folder).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    expected = {x: (min(m), len(m)) for m in members.values() for x in m}
    got = {r.account_id: (r.component_id, r.component_size) for r in jobs.transfer_network_components(spark, folder).collect()}
    assert got == expected


def test_components_of_a_small_graph(spark):
    from ledgerwatch.operators.network import transfer_network_components

    # Made-up edges: a chain, a separate pair, a self-transfer and a reversed edge.
    edges = spark.createDataFrame(
        [("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("z", "z"), ("y", "x")],
        "customer_id string, counterparty_id string",
    )
    got = {r.account_id: (r.component_id, r.component_size) for r in transfer_network_components(edges).collect()}
    assert got == {
        "a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4),
        "x": ("x", 2), "y": ("x", 2), "z": ("z", 1),
    }


def test_a_long_chain_is_one_component(spark, monkeypatch):
    from ledgerwatch.operators import network

    # Made-up edges: a chain whose smallest account sits at the far end, in mixed order.
    names = [f"n{(i * 7919) % 1000:04d}" for i in range(999)] + ["a"]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "customer_id string, counterparty_id string")
    rewrites = []
    hook = network._hook_larger
    monkeypatch.setattr(network, "_hook_larger", lambda links: (rewrites.append(1), hook(links))[1])
    got = network.transfer_network_components(edges).collect()
    assert {(r.component_id, r.component_size) for r in got} == {("a", len(set(names)))}
    assert len(got) == len(set(names)) and len(rewrites) <= 24
