"""Hand-made inputs with known answers: window edges and score branches."""

import datetime as dt

import pytest

from ledgerwatch.operators.activity import daily_activity
from ledgerwatch.operators.scoring import with_risk
from ledgerwatch.operators.serving import publish_features
from ledgerwatch.operators.windows import customer_features

RUN_TS = dt.datetime(2022, 5, 1)


def _fact(spark, rows):
    data = []
    for i, (cust, day, cp, amount, fx) in enumerate(rows):
        data.append(
            (
                f"k{i}",
                cust,
                cp,
                float(amount),
                dt.datetime.combine(day, dt.time(12, 0)),
                day,
                0,
                "ACH",
                "USD",
                "EUR" if fx else "USD",
                RUN_TS,
            )
        )
    schema = (
        "transaction_key string, customer_id string, counterparty_id string, amount double, "
        "event_time timestamp, feature_date date, is_laundering bigint, payment_format string, "
        "payment_currency string, receiving_currency string, _ingested_at timestamp"
    )
    return spark.createDataFrame(data, schema)


def test_window_edges(spark):
    d = dt.date
    fact = _fact(
        spark,
        [
            ("A", d(2022, 1, 1), "X", 100, False),
            ("A", d(2022, 1, 1), "X", 300, True),
            ("A", d(2022, 1, 7), "Y", 50, False),
            ("A", d(2022, 1, 8), "X", 400, True),
            ("A", d(2022, 1, 31), "X", 10, False),
            ("A", d(2022, 4, 1), "Z", 20, False),
            ("B", d(2022, 4, 1), "X", 70, True),
        ],
    )
    serving = publish_features(customer_features(daily_activity(fact), RUN_TS))
    got = {
        (r.customer_id, r.feature_date): r
        for r in with_risk(serving).collect()
    }
    expected = [
        ("A", d(2022, 1, 1), -1, (2, 2, 2), 200.0, 1, 30.0, 63.8),
        ("A", d(2022, 1, 7), 6, (3, 3, 3), 125.0, 2, 30.0, 59.3),
        ("A", d(2022, 1, 8), 1, (2, 4, 4), 225.0, 3, 15.0, 60.7),
        ("A", d(2022, 1, 31), 23, (1, 3, 5), 10.0, 3, 10.0, 50.8),
        ("A", d(2022, 4, 1), 60, (1, 1, 4), 20.0, 1, 30.0, 42.5),
        ("B", d(2022, 4, 1), -1, (1, 1, 1), 70.0, 1, 30.0, 67.5),
    ]
    assert len(got) == len(expected)
    for cust, day, recency, counts, avg7, cp30, velocity, score in expected:
        r = got[(cust, day)]
        assert r.days_since_last_tx == recency
        assert (r.tx_count_7d, r.tx_count_30d, r.tx_count_90d) == counts
        assert r.tx_amount_avg_7d == pytest.approx(avg7)
        assert r.unique_counterparties_30d == cp30
        assert r.velocity_spike_ratio_7d == pytest.approx(velocity)
        assert r.risk_score == pytest.approx(score)


SCORE_BRANCHES = [
    # velocity, cross-currency, max/avg, concentration, 7d, 90d, score, level, signal
    (10.0, 1.0, 8.0, 0.0, 1, 1, 100.0, "Critical", "Velocity spike and cross-currency activity"),
    (10.0, 1.0, 8.0, 1.0, 1, 1, 85.0, "Critical", "Velocity spike and cross-currency activity"),
    (10.0, 0.2, 4.0, 0.0, 1, 1, 70.0, "High", "Large transaction versus baseline"),
    (10.0, 0.0, 0.0, 0.0, 1, 1, 55.0, "Elevated", "Concentrated counterparty behaviour"),
    (None, None, None, None, 1, 180, 5.0, "Monitor", "Monitoring threshold exceeded"),
    (10.0, 1.0, 8.0, 0.0, 0, 0, None, "Monitor", "Velocity spike and cross-currency activity"),
]


def test_score_branches(spark):
    rows = [(f"c{i}", dt.date(2022, 1, 1), *b[:6]) for i, b in enumerate(SCORE_BRANCHES)]
    df = spark.createDataFrame(
        rows,
        "customer_id string, feature_date date, velocity_spike_ratio_7d double, "
        "cross_currency_ratio_30d double, amount_max_to_avg_ratio_7d double, "
        "counterparty_concentration_30d double, tx_count_7d bigint, tx_count_90d bigint",
    )
    got = {r.customer_id: r for r in with_risk(df).collect()}
    for i, b in enumerate(SCORE_BRANCHES):
        r = got[f"c{i}"]
        assert r.risk_score == (pytest.approx(b[6]) if b[6] is not None else None)
        assert r.alert_level == b[7]
        assert r.primary_signal == b[8]


def test_label_is_never_published(spark):
    from ledgerwatch.operators.serving import LabelLeakError

    df = spark.createDataFrame([("a", dt.date(2022, 1, 1), 1)], "customer_id string, feature_date date, is_laundering int")
    with pytest.raises(LabelLeakError):
        publish_features(df, ["customer_id", "feature_date", "is_laundering"])


def test_daily_activity_shuffles_each_transfer_once(spark):
    rows = [("a", "2023-05-01", cp, x, fmt, cur, "Euro") for cp, x, fmt, cur in (("b", 1.0, "Wire", "Euro"), ("c", 3.0, "Wire", "Yen"), ("c", 5.0, None, "Yen"))]
    fact = spark.createDataFrame(rows, "customer_id string, feature_date string, counterparty_id string, amount double, payment_format string, payment_currency string, receiving_currency string")
    daily = daily_activity(fact)
    row = daily.first()
    assert (row.tx_count_1d, row.tx_amount_sum_1d, row.cross_currency_tx_count_1d) == (3, 9.0, 2)
    assert (row.unique_counterparties_1d, row.unique_payment_formats_1d, row.unique_payment_currencies_1d) == (2, 1, 2)
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Expand" not in plan


def test_daily_activity_keeps_its_partitions_small(spark):
    daily = daily_activity(spark.createDataFrame([("a", "2023-05-01", "b", 1.0, "Wire", "Euro", "Euro")], "customer_id string, feature_date string, counterparty_id string, amount double, payment_format string, payment_currency string, receiving_currency string"))
    assert daily.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
