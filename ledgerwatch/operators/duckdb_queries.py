"""Independent DuckDB statements of what the jobs return.

They run over the input tables registered as views named ``ledger``,
``ledger_lines`` and ``ingestion_manifest`` and let the test-suite cross-check the
Spark plans against a second engine. Each constant is one complete statement, named
for what it computes; the shared steps are common-table expressions composed below.
"""

# Cleaned transactions: distinct value records stamped with their latest landing time,
# rows without parties or with a non-positive paid amount dropped, times parsed.
CLEANED_CTE = r"""
cleaned AS (
  SELECT
    try_strptime(trim(timestamp), ['%Y/%m/%d %H:%M', '%Y/%m/%d %H:%M:%S', '%Y-%m-%d %H:%M:%S'])
      AS timestamp,
    from_bank, from_id, to_bank, to_id, amount_received, receiving_currency, amount_paid,
    payment_currency, payment_format, is_laundering, _ingested_at
  FROM (
    SELECT timestamp, from_bank, from_id, to_bank, to_id, amount_received, receiving_currency,
           amount_paid, payment_currency, payment_format, is_laundering,
           max(CAST(loaded_at AS TIMESTAMP)) AS _ingested_at
    FROM ledger
    GROUP BY ALL
  ) d
  WHERE from_id IS NOT NULL AND to_id IS NOT NULL AND amount_paid IS NOT NULL
    AND amount_paid > 0 AND NOT isnan(amount_paid)
)"""

FACT_CTE = r"""
fact AS (
  SELECT
    md5(from_id || '|' || to_id || '|'
        || CAST(CAST(CAST(amount_received AS VARCHAR) AS DECIMAL(38, 6)) AS VARCHAR)
        || '|' || strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f')) AS transaction_key,
    from_id AS customer_id,
    to_id AS counterparty_id,
    amount_received AS amount,
    timestamp AS event_time,
    CAST(timestamp AS DATE) AS feature_date,
    CAST(is_laundering AS BIGINT) AS is_laundering,
    coalesce(nullif(regexp_replace(payment_format, '^\s+|\s+$', '', 'g'), ''), 'UNKNOWN')
      AS payment_format,
    coalesce(nullif(regexp_replace(payment_currency, '^\s+|\s+$', '', 'g'), ''), 'UNKNOWN')
      AS payment_currency,
    coalesce(nullif(regexp_replace(receiving_currency, '^\s+|\s+$', '', 'g'), ''), 'UNKNOWN')
      AS receiving_currency,
    _ingested_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY from_id, to_id, CAST(CAST(amount_received AS VARCHAR) AS DECIMAL(38, 6)), timestamp
      ORDER BY _ingested_at DESC NULLS LAST, payment_format ASC NULLS LAST,
               payment_currency ASC NULLS LAST, receiving_currency ASC NULLS LAST,
               is_laundering ASC NULLS LAST, amount_received) AS rn
    FROM cleaned
    WHERE amount_received > 0 AND NOT isnan(amount_received)
      AND from_id IS NOT NULL AND to_id IS NOT NULL AND timestamp IS NOT NULL
  ) r
  WHERE rn = 1
)"""

DAILY_CTE = r"""
daily AS (
  SELECT customer_id, feature_date,
    CAST(count(*) AS BIGINT) AS tx_count_1d,
    sum(amount) AS tx_amount_sum_1d,
    avg(amount) AS tx_amount_avg_1d,
    max(amount) AS tx_amount_max_1d,
    min(amount) AS tx_amount_min_1d,
    stddev_samp(amount) AS tx_amount_std_1d,
    CAST(count(DISTINCT counterparty_id) AS BIGINT) AS unique_counterparties_1d,
    CAST(count(DISTINCT payment_format) AS BIGINT) AS unique_payment_formats_1d,
    CAST(count_if(payment_currency <> receiving_currency) AS BIGINT) AS cross_currency_tx_count_1d,
    CAST(count(DISTINCT payment_currency) AS BIGINT) AS unique_payment_currencies_1d
  FROM fact
  GROUP BY customer_id, feature_date
)"""

COMPUTED_CTE = r"""
windowed AS (
  SELECT customer_id, feature_date, tx_count_1d,
    CAST(dn - lag(dn) OVER (PARTITION BY customer_id ORDER BY dn) AS BIGINT) AS days_since_last_tx,
    CAST(sum(tx_count_1d) OVER w7 AS BIGINT) AS tx_count_7d,
    CAST(sum(tx_count_1d) OVER w30 AS BIGINT) AS tx_count_30d,
    CAST(sum(tx_count_1d) OVER w90 AS BIGINT) AS tx_count_90d,
    sum(tx_amount_sum_1d) OVER w7 AS tx_amount_sum_7d,
    avg(tx_amount_avg_1d) OVER w7 AS tx_amount_avg_7d,
    max(tx_amount_max_1d) OVER w7 AS tx_amount_max_7d,
    sum(tx_amount_sum_1d) OVER w30 AS tx_amount_sum_30d,
    avg(tx_amount_avg_1d) OVER w30 AS tx_amount_avg_30d,
    max(tx_amount_max_1d) OVER w30 AS tx_amount_max_30d,
    sum(tx_amount_sum_1d) OVER w90 AS tx_amount_sum_90d,
    avg(tx_amount_avg_1d) OVER w90 AS tx_amount_avg_90d,
    max(tx_amount_max_1d) OVER w90 AS tx_amount_max_90d,
    unique_counterparties_1d,
    CAST(sum(unique_counterparties_1d) OVER w7 AS BIGINT) AS unique_counterparties_7d,
    CAST(sum(unique_counterparties_1d) OVER w30 AS BIGINT) AS unique_counterparties_30d,
    CAST(sum(unique_counterparties_1d) OVER w90 AS BIGINT) AS unique_counterparties_90d,
    CAST(sum(cross_currency_tx_count_1d) OVER w7 AS BIGINT) AS cross_currency_tx_count_7d,
    CAST(sum(cross_currency_tx_count_1d) OVER w30 AS BIGINT) AS cross_currency_tx_count_30d,
    CAST(sum(cross_currency_tx_count_1d) OVER w90 AS BIGINT) AS cross_currency_tx_count_90d,
    CAST(sum(unique_payment_currencies_1d) OVER w30 AS BIGINT) AS unique_payment_currencies_30d,
    CAST(sum(unique_payment_currencies_1d) OVER w90 AS BIGINT) AS unique_payment_currencies_90d,
    CAST(sum(unique_payment_formats_1d) OVER w90 AS BIGINT) AS unique_payment_formats_90d
  FROM (SELECT *, date_diff('day', DATE '1970-01-01', feature_date) AS dn FROM daily) d
  WINDOW
    w7 AS (PARTITION BY customer_id ORDER BY dn RANGE BETWEEN 6 PRECEDING AND CURRENT ROW),
    w30 AS (PARTITION BY customer_id ORDER BY dn RANGE BETWEEN 29 PRECEDING AND CURRENT ROW),
    w90 AS (PARTITION BY customer_id ORDER BY dn RANGE BETWEEN 89 PRECEDING AND CURRENT ROW)
),
computed AS (
  SELECT *,
    CAST(cross_currency_tx_count_30d AS DOUBLE) / nullif(tx_count_30d, 0) AS cross_currency_ratio_30d,
    CAST(cross_currency_tx_count_90d AS DOUBLE) / nullif(tx_count_90d, 0) AS cross_currency_ratio_90d,
    CAST(unique_counterparties_30d AS DOUBLE) / nullif(tx_count_30d, 0)
      AS counterparty_concentration_30d,
    tx_amount_max_7d / nullif(tx_amount_avg_7d, 0) AS amount_max_to_avg_ratio_7d,
    CAST(tx_count_7d AS DOUBLE) / nullif(tx_count_30d / 30.0::DOUBLE, 0) AS velocity_spike_ratio_7d,
    '1.0' AS feature_version,
    'mart_customer_features_gold' AS source_model,
    (SELECT max(CAST(loaded_at AS TIMESTAMP)) FROM ledger) AS feature_created_at
  FROM windowed
)"""

SERVING_CTE = r"""
serving AS (
  SELECT customer_id, feature_date, coalesce(days_since_last_tx, -1) AS days_since_last_tx,
    tx_count_7d, tx_count_30d, tx_count_90d, tx_amount_sum_7d, tx_amount_avg_7d, tx_amount_max_7d,
    tx_amount_sum_30d, tx_amount_avg_30d, tx_amount_sum_90d, tx_amount_avg_90d,
    unique_counterparties_7d, unique_counterparties_30d, unique_counterparties_90d,
    cross_currency_tx_count_30d, cross_currency_tx_count_90d, unique_payment_currencies_30d,
    unique_payment_formats_90d, cross_currency_ratio_30d, cross_currency_ratio_90d,
    counterparty_concentration_30d, amount_max_to_avg_ratio_7d, velocity_spike_ratio_7d,
    feature_version, source_model, feature_created_at
  FROM computed
)"""

SCORED_CTE = r"""
scored AS (
  SELECT *,
    CASE WHEN risk_score >= 85 THEN 'Critical' WHEN risk_score >= 70 THEN 'High'
         WHEN risk_score >= 55 THEN 'Elevated' ELSE 'Monitor' END AS alert_level,
    CASE WHEN velocity_spike_ratio_7d >= 5 AND cross_currency_ratio_30d >= 0.25
           THEN 'Velocity spike and cross-currency activity'
         WHEN amount_max_to_avg_ratio_7d >= 4 THEN 'Large transaction versus baseline'
         WHEN counterparty_concentration_30d <= 0.15 THEN 'Concentrated counterparty behaviour'
         ELSE 'Monitoring threshold exceeded' END AS primary_signal
  FROM (
    SELECT *,
      CASE WHEN tx_count_90d IS NULL OR tx_count_90d = 0 THEN NULL ELSE
        least(100.0::DOUBLE, floor(100.0::DOUBLE * (
            0.30::DOUBLE * least(coalesce(velocity_spike_ratio_7d, 0.0) / 10.0::DOUBLE, 1.0::DOUBLE)
          + 0.25::DOUBLE * least(coalesce(cross_currency_ratio_30d, 0.0), 1.0::DOUBLE)
          + 0.20::DOUBLE * least(coalesce(amount_max_to_avg_ratio_7d, 0.0) / 8.0::DOUBLE, 1.0::DOUBLE)
          + 0.15::DOUBLE * greatest(1.0::DOUBLE
                - least(coalesce(counterparty_concentration_30d, 1.0), 1.0::DOUBLE), 0.0::DOUBLE)
          + 0.10::DOUBLE * least(90.0::DOUBLE * tx_count_7d / tx_count_90d, 1.0::DOUBLE)
        ) * 10.0::DOUBLE + 0.500001::DOUBLE) / 10.0::DOUBLE)
      END AS risk_score
    FROM serving
  ) s
)"""

CHAIN = ",".join([CLEANED_CTE, FACT_CTE, DAILY_CTE, COMPUTED_CTE, SERVING_CTE, SCORED_CTE])

CLEANED_TRANSACTIONS_SQL = "WITH" + CLEANED_CTE + "\nSELECT * FROM cleaned"

TRANSACTION_FACT_SQL = "WITH" + CLEANED_CTE + "," + FACT_CTE + "\nSELECT * FROM fact"

DAILY_ACTIVITY_SQL = "WITH" + CLEANED_CTE + "," + FACT_CTE + "," + DAILY_CTE + "\nSELECT * FROM daily"

CUSTOMER_FEATURES_SQL = (
    "WITH" + ",".join([CLEANED_CTE, FACT_CTE, DAILY_CTE, COMPUTED_CTE]) + "\nSELECT * FROM computed"
)

SERVING_FEATURES_SQL = (
    "WITH" + ",".join([CLEANED_CTE, FACT_CTE, DAILY_CTE, COMPUTED_CTE, SERVING_CTE])
    + "\nSELECT * FROM serving"
)

RISK_SCORES_SQL = (
    "WITH" + CHAIN
    + "\nSELECT customer_id, feature_date, risk_score, alert_level, primary_signal FROM scored"
)

TOP_SUSPICIOUS_ACCOUNTS_SQL = "WITH" + CHAIN + r"""
SELECT customer_id, feature_date, risk_score, alert_level,
  floor(velocity_spike_ratio_7d * 100.0 + 0.500001) / 100.0 AS velocity_spike_ratio_7d,
  floor(cross_currency_ratio_30d * 100.0 + 0.500001) / 100.0 AS cross_currency_ratio_30d,
  floor(amount_max_to_avg_ratio_7d * 100.0 + 0.500001) / 100.0 AS amount_max_to_avg_ratio_7d,
  floor(counterparty_concentration_30d * 100.0 + 0.500001) / 100.0 AS counterparty_concentration_30d,
  tx_count_7d, tx_count_90d, days_since_last_tx, primary_signal
FROM scored
WHERE feature_date = (SELECT max(feature_date) FROM serving)
ORDER BY risk_score DESC NULLS LAST, velocity_spike_ratio_7d DESC NULLS LAST,
         tx_count_7d DESC, customer_id
LIMIT 20"""

ALERT_SUMMARY_SQL = "WITH" + CHAIN + r"""
SELECT max(feature_date) AS latest_feature_date,
  CAST(count_if(risk_score >= 85) AS BIGINT) AS critical_alerts,
  CAST(count_if(risk_score >= 70) AS BIGINT) AS active_alerts,
  CAST(count_if(risk_score >= 55) AS BIGINT) AS monitored_accounts,
  max(risk_score) AS max_risk_score,
  floor(avg(risk_score) * 10.0 + 0.500001) / 10.0 AS avg_risk_score
FROM scored
WHERE feature_date = (SELECT max(feature_date) FROM serving)"""

PAIR_SUMMARY_SQL = "WITH" + CLEANED_CTE + "," + FACT_CTE + r"""
SELECT customer_id, counterparty_id, CAST(count(*) AS BIGINT) AS transaction_count,
  sum(amount) AS total_amount, avg(amount) AS avg_amount, min(amount) AS min_amount,
  max(amount) AS max_amount, min(event_time) AS first_transaction_at,
  max(event_time) AS last_transaction_at
FROM fact GROUP BY customer_id, counterparty_id"""

FACT_STATS_SQL = "WITH" + CLEANED_CTE + "," + FACT_CTE + r"""
SELECT CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
  CAST(count(DISTINCT counterparty_id) AS BIGINT) AS unique_counterparties,
  min(feature_date) AS min_date, max(feature_date) AS max_date,
  avg(amount) AS avg_amount, stddev_samp(amount) AS std_amount
FROM fact"""

FEATURE_STATS_SQL = "WITH" + ",".join([CLEANED_CTE, FACT_CTE, DAILY_CTE, COMPUTED_CTE, SERVING_CTE]) + r"""
SELECT CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
  min(feature_date) AS min_date, max(feature_date) AS max_date
FROM serving"""

ROLLING_WINDOW_SQL = "WITH" + CLEANED_CTE + "," + FACT_CTE + "," + DAILY_CTE + r"""
SELECT customer_id, feature_date,
  CAST(sum(tx_amount_sum_1d) OVER (PARTITION BY customer_id
       ORDER BY date_diff('day', DATE '1970-01-01', feature_date)
       RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) AS window_value
FROM daily"""

ALERT_BACKTEST_SQL = "WITH" + CHAIN + r""",
labelled AS (SELECT DISTINCT customer_id, feature_date FROM fact WHERE is_laundering = 1),
levels AS (SELECT * FROM (VALUES ('Critical'), ('High'), ('Elevated'), ('Monitor')) v(alert_level)),
counts AS (
  SELECT s.alert_level, count(*) AS account_days, count(l.customer_id) AS labelled_days
  FROM scored s LEFT JOIN labelled l
    ON s.customer_id = l.customer_id AND s.feature_date = l.feature_date
  GROUP BY s.alert_level
)
SELECT v.alert_level, CAST(coalesce(account_days, 0) AS BIGINT) AS account_days,
  CAST(coalesce(labelled_days, 0) AS BIGINT) AS labelled_days,
  CAST(labelled_days AS DOUBLE) / nullif(account_days, 0) AS labelled_share
FROM levels v LEFT JOIN counts c ON v.alert_level = c.alert_level"""

FACT_NULL_RATES_SQL = "WITH" + CLEANED_CTE + "," + FACT_CTE + r"""
SELECT col, null_rate FROM (
  SELECT
    count_if(customer_id IS NULL) / nullif(count(*), 0) AS customer_id,
    count_if(counterparty_id IS NULL) / nullif(count(*), 0) AS counterparty_id,
    count_if(amount IS NULL) / nullif(count(*), 0) AS amount,
    count_if(event_time IS NULL) / nullif(count(*), 0) AS event_time,
    count_if(feature_date IS NULL) / nullif(count(*), 0) AS feature_date,
    count_if(is_laundering IS NULL) / nullif(count(*), 0) AS is_laundering,
    count_if(payment_format IS NULL) / nullif(count(*), 0) AS payment_format,
    count_if(payment_currency IS NULL) / nullif(count(*), 0) AS payment_currency,
    count_if(receiving_currency IS NULL) / nullif(count(*), 0) AS receiving_currency
  FROM fact
) UNPIVOT INCLUDE NULLS (null_rate FOR col IN (customer_id, counterparty_id, amount, event_time,
  feature_date, is_laundering, payment_format, payment_currency, receiving_currency))"""

LAYER_ROW_COUNTS_SQL = "WITH" + ",".join([CLEANED_CTE, FACT_CTE, DAILY_CTE, COMPUTED_CTE, SERVING_CTE]) + r""",
counts AS (
  SELECT 'Silver (transaction)' AS layer, count(*) AS row_count FROM fact
  UNION ALL SELECT 'Gold Compute (~40 cols)', count(*) FROM computed
  UNION ALL SELECT 'Gold Serving (~25 cols)', count(*) FROM serving
)
SELECT layer, CAST(row_count AS BIGINT) AS row_count,
  (SELECT count(*) FROM fact)::DOUBLE / nullif(row_count, 0) AS reduction_vs_fact
FROM counts"""

CLEANING_ROW_COUNTS_SQL = r"""
WITH g AS (
  SELECT timestamp, from_bank, from_id, to_bank, to_id, amount_received, receiving_currency,
         amount_paid, payment_currency, payment_format, is_laundering, count(*) AS copies
  FROM ledger GROUP BY ALL
)
SELECT CAST(sum(copies) AS BIGINT) AS rows_read,
  CAST(sum(copies) - count(*) AS BIGINT) AS duplicates_removed,
  CAST(count_if(from_id IS NULL OR to_id IS NULL OR amount_paid IS NULL) AS BIGINT)
    AS missing_critical_removed,
  CAST(count_if(from_id IS NOT NULL AND to_id IS NOT NULL AND amount_paid IS NOT NULL
                AND NOT (amount_paid > 0 AND NOT isnan(amount_paid))) AS BIGINT)
    AS non_positive_removed,
  CAST(count_if(from_id IS NOT NULL AND to_id IS NOT NULL AND amount_paid > 0
                AND NOT isnan(amount_paid)) AS BIGINT) AS rows_kept,
  CAST(count_if(from_id IS NOT NULL AND to_id IS NOT NULL AND amount_paid > 0
                AND NOT isnan(amount_paid)
                AND try_strptime(trim(timestamp), ['%Y/%m/%d %H:%M', '%Y/%m/%d %H:%M:%S',
                                                   '%Y-%m-%d %H:%M:%S']) IS NULL) AS BIGINT)
    AS null_timestamps
FROM g"""

LEGACY_STAGING_SQL = "WITH" + CLEANED_CTE + r"""
SELECT *, CAST(row_number() OVER (
    PARTITION BY from_bank, from_id, to_bank, to_id, amount_paid, timestamp
    ORDER BY _ingested_at DESC, amount_received ASC NULLS LAST, receiving_currency ASC NULLS LAST,
             payment_currency ASC NULLS LAST, payment_format ASC NULLS LAST,
             is_laundering ASC NULLS LAST) AS INTEGER) AS row_num
FROM cleaned WHERE amount_paid > 0 AND NOT isnan(amount_paid)"""

RESEND_CONFLICTS_SQL = "WITH" + CLEANED_CTE + r"""
SELECT from_id AS customer_id, to_id AS counterparty_id, amount_received AS amount,
  timestamp AS event_time, CAST(count(*) AS BIGINT) AS versions,
  CAST(count(DISTINCT payment_format) + max(CASE WHEN payment_format IS NULL THEN 1 ELSE 0 END)
       AS BIGINT) AS distinct_formats,
  min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM cleaned
WHERE amount_received > 0 AND NOT isnan(amount_received)
  AND from_id IS NOT NULL AND to_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY from_id, to_id, amount_received, timestamp
HAVING count(*) >= 2"""

LATE_ARRIVALS_REPORT_SQL = r"""
WITH r AS (
  SELECT try_strptime(regexp_extract(source_file, '^partitions/(\d{4}-\d{2}-\d{2})/', 1), '%Y-%m-%d')::DATE
           AS folder_date,
         CAST(try_strptime(trim(timestamp), ['%Y/%m/%d %H:%M', '%Y/%m/%d %H:%M:%S',
                                             '%Y-%m-%d %H:%M:%S']) AS DATE) AS event_date
  FROM ledger WHERE starts_with(source_file, 'partitions/')
)
SELECT folder_date, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count_if(event_date IS NULL) AS BIGINT) AS unparsed_rows,
  CAST(count_if(folder_date - event_date > 0) AS BIGINT) AS late_rows,
  CAST(max(CASE WHEN folder_date - event_date > 0 THEN folder_date - event_date END) AS INTEGER)
    AS max_days_late,
  CAST(count_if(folder_date - event_date > 90) AS BIGINT) AS beyond_90_days
FROM r WHERE folder_date IS NOT NULL GROUP BY folder_date"""

TIMESTAMP_COVERAGE_SQL = "WITH" + CLEANED_CTE + r"""
SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS total,
  CAST(count(timestamp) AS BIGINT) AS ts_not_null,
  CAST(count_if(timestamp IS NOT NULL AND trim(timestamp) <> '') AS BIGINT) AS ts_not_empty,
  min(try_strptime(trim(timestamp), ['%Y/%m/%d %H:%M', '%Y/%m/%d %H:%M:%S', '%Y-%m-%d %H:%M:%S']))
    AS min_ts,
  max(try_strptime(trim(timestamp), ['%Y/%m/%d %H:%M', '%Y/%m/%d %H:%M:%S', '%Y-%m-%d %H:%M:%S']))
    AS max_ts
FROM ledger
UNION ALL
SELECT 'cleaned', CAST(count(*) AS BIGINT), CAST(count(timestamp) AS BIGINT),
  CAST(count(timestamp) AS BIGINT), min(timestamp), max(timestamp)
FROM cleaned"""

_CORRELATION_FEATURES = [
    "tx_count_7d", "tx_count_30d", "tx_count_90d", "tx_amount_sum_7d", "tx_amount_avg_7d",
    "tx_amount_max_7d", "tx_amount_sum_30d", "tx_amount_avg_30d", "tx_amount_sum_90d",
    "tx_amount_avg_90d", "unique_counterparties_7d", "unique_counterparties_30d",
    "unique_counterparties_90d", "cross_currency_ratio_30d", "cross_currency_ratio_90d",
    "counterparty_concentration_30d", "amount_max_to_avg_ratio_7d", "velocity_spike_ratio_7d",
    "days_since_last_tx",
]

FEATURE_CORRELATION_SQL = (
    "WITH" + ",".join([CLEANED_CTE, FACT_CTE, DAILY_CTE, COMPUTED_CTE, SERVING_CTE])
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
        f"CASE WHEN count({a} * {b}) >= 2 AND var_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 "
        f"AND var_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
        f"THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS correlation FROM serving"
        for a in _CORRELATION_FEATURES
        for b in _CORRELATION_FEATURES
    )
)

_PARSED_TIME = (
    "try_strptime(trim(timestamp), ['%Y/%m/%d %H:%M', '%Y/%m/%d %H:%M:%S', '%Y-%m-%d %H:%M:%S'])"
)

ROLLING_DISTINCT_COUNTERPARTIES_SQL = "WITH" + CLEANED_CTE + "," + FACT_CTE + r"""
SELECT DISTINCT customer_id, feature_date,
  CAST(count(DISTINCT counterparty_id) OVER (PARTITION BY customer_id ORDER BY dn
       RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS distinct_counterparties_7d,
  CAST(count(DISTINCT counterparty_id) OVER (PARTITION BY customer_id ORDER BY dn
       RANGE BETWEEN 29 PRECEDING AND CURRENT ROW) AS BIGINT) AS distinct_counterparties_30d,
  CAST(count(DISTINCT counterparty_id) OVER (PARTITION BY customer_id ORDER BY dn
       RANGE BETWEEN 89 PRECEDING AND CURRENT ROW) AS BIGINT) AS distinct_counterparties_90d
FROM (SELECT *, date_diff('day', DATE '1970-01-01', feature_date) AS dn FROM fact) f"""

PENDING_PARTITIONS_SQL = r"""
WITH requested AS (
  SELECT DISTINCT regexp_extract(source_file, '^partitions/([^/]+)/', 1) AS partition_date
  FROM ledger WHERE regexp_extract(source_file, '^partitions/([^/]+)/', 1) <> ''
)
SELECT r.partition_date,
  CAST((SELECT count(*) FROM ingestion_manifest m WHERE m.partition_date = r.partition_date) AS BIGINT)
    AS attempts
FROM requested r
WHERE NOT EXISTS (SELECT 1 FROM ingestion_manifest m
                  WHERE m.partition_date = r.partition_date AND m.status = 'SUCCESS')"""

REBUILD_CLEANED_SQL = r"""
SELECT try_strptime(timestamp, '%Y/%m/%d %H:%M') AS timestamp, from_bank, from_id, to_bank, to_id,
  amount_received, receiving_currency, amount_paid, payment_currency, payment_format, is_laundering,
  (SELECT max(CAST(loaded_at AS TIMESTAMP)) FROM ledger) AS _ingested_at
FROM ledger
WHERE timestamp IS NOT NULL AND timestamp <> '' AND from_id IS NOT NULL AND to_id IS NOT NULL
  AND amount_received > 0 AND NOT isnan(amount_received)
  AND try_strptime(timestamp, '%Y/%m/%d %H:%M') IS NOT NULL
  AND regexp_matches(timestamp, '^\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{2}$')"""

CLEANING_REJECTS_SQL = r"""
WITH r AS (
  SELECT *,
    row_number() OVER (PARTITION BY timestamp, from_bank, from_id, to_bank, to_id, amount_received,
        receiving_currency, amount_paid, payment_currency, payment_format, is_laundering
        ORDER BY CAST(loaded_at AS TIMESTAMP) DESC NULLS LAST, source_file ASC NULLS LAST) AS copy_rank,
    max(CAST(loaded_at AS TIMESTAMP)) OVER (PARTITION BY timestamp, from_bank, from_id, to_bank, to_id,
        amount_received, receiving_currency, amount_paid, payment_currency, payment_format,
        is_laundering) AS ingested,
    """ + _PARSED_TIME + r""" AS event_time
  FROM ledger
),
reasons AS (
  SELECT *, CASE
    WHEN copy_rank > 1 THEN 'duplicate'
    WHEN from_id IS NULL OR to_id IS NULL OR amount_paid IS NULL THEN 'missing_party'
    WHEN NOT (amount_paid > 0 AND NOT isnan(amount_paid)) THEN 'non_positive_paid'
    WHEN NOT coalesce(amount_received > 0 AND NOT isnan(amount_received), false)
      THEN 'non_positive_received'
    WHEN event_time IS NULL THEN 'bad_timestamp'
  END AS reason
  FROM r
),
candidates AS (
  SELECT *, row_number() OVER (PARTITION BY from_id, to_id, CAST(CAST(amount_received AS VARCHAR) AS DECIMAL(38, 6)), event_time
      ORDER BY ingested DESC NULLS LAST, payment_format ASC NULLS LAST, payment_currency ASC NULLS LAST,
               receiving_currency ASC NULLS LAST, is_laundering ASC NULLS LAST, amount_received, from_bank ASC NULLS LAST,
               to_bank ASC NULLS LAST, amount_paid ASC NULLS LAST,
               CAST(loaded_at AS TIMESTAMP) DESC NULLS LAST, source_file ASC NULLS LAST,
               timestamp ASC NULLS LAST) AS rk
  FROM reasons WHERE reason IS NULL
)
SELECT timestamp, from_bank, from_id, to_bank, to_id, amount_received, receiving_currency, amount_paid,
  payment_currency, payment_format, is_laundering, source_file, CAST(loaded_at AS TIMESTAMP) AS loaded_at,
  reason
FROM reasons WHERE reason IS NOT NULL
UNION ALL
SELECT timestamp, from_bank, from_id, to_bank, to_id, amount_received, receiving_currency, amount_paid,
  payment_currency, payment_format, is_laundering, source_file, CAST(loaded_at AS TIMESTAMP),
  'superseded'
FROM candidates WHERE rk > 1"""

COUNTERPARTY_FAN_IN_SQL = "WITH" + CLEANED_CTE + "," + FACT_CTE + r""",
w AS (
  SELECT DISTINCT counterparty_id AS account_id, feature_date,
    CAST(count(DISTINCT customer_id) OVER win AS BIGINT) AS distinct_senders_7d,
    CAST(count(*) OVER win AS BIGINT) AS received_count_7d,
    sum(amount) OVER win AS received_amount_7d
  FROM (SELECT *, date_diff('day', DATE '1970-01-01', feature_date) AS dn FROM fact) f
  WINDOW win AS (PARTITION BY counterparty_id ORDER BY dn RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT account_id, feature_date, distinct_senders_7d, received_count_7d, received_amount_7d,
  distinct_senders_7d >= 10 AS fan_in_flag
FROM w"""

SCHEMA_TESTS_SQL = "WITH" + CHAIN + r""",
pairs AS (SELECT customer_id, counterparty_id FROM fact GROUP BY customer_id, counterparty_id)
SELECT table_name, test_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM (
  SELECT 'fact' AS table_name, 'not_null' AS test_name, 'transaction_key' AS column_name,
         count_if(transaction_key IS NULL) AS failures FROM fact
  UNION ALL SELECT 'fact', 'not_null', 'customer_id', count_if(customer_id IS NULL) FROM fact
  UNION ALL SELECT 'fact', 'not_null', 'counterparty_id', count_if(counterparty_id IS NULL) FROM fact
  UNION ALL SELECT 'fact', 'not_null', 'amount', count_if(amount IS NULL) FROM fact
  UNION ALL SELECT 'fact', 'not_null', 'event_time', count_if(event_time IS NULL) FROM fact
  UNION ALL SELECT 'fact', 'not_null', 'feature_date', count_if(feature_date IS NULL) FROM fact
  UNION ALL SELECT 'fact', 'unique', 'transaction_key',
    (SELECT count(*) FROM (SELECT transaction_key FROM fact GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'pairs', 'not_null', 'customer_id', count_if(customer_id IS NULL) FROM pairs
  UNION ALL SELECT 'pairs', 'not_null', 'counterparty_id', count_if(counterparty_id IS NULL) FROM pairs
  UNION ALL SELECT 'computed', 'not_null', 'customer_id', count_if(customer_id IS NULL) FROM computed
  UNION ALL SELECT 'computed', 'not_null', 'feature_date', count_if(feature_date IS NULL) FROM computed
  UNION ALL SELECT 'serving', 'not_null', 'customer_id', count_if(customer_id IS NULL) FROM serving
  UNION ALL SELECT 'serving', 'not_null', 'feature_date', count_if(feature_date IS NULL) FROM serving
) t"""

ACTIVE_ALERTS_SQL = "WITH" + CHAIN + r""",
top AS (
  SELECT customer_id, feature_date, risk_score, alert_level,
    floor(velocity_spike_ratio_7d * 100.0 + 0.500001) / 100.0 AS velocity_spike_ratio_7d,
    floor(cross_currency_ratio_30d * 100.0 + 0.500001) / 100.0 AS cross_currency_ratio_30d,
    tx_count_7d, primary_signal
  FROM scored
  WHERE feature_date = (SELECT max(feature_date) FROM serving)
  ORDER BY risk_score DESC NULLS LAST, velocity_spike_ratio_7d DESC NULLS LAST,
           tx_count_7d DESC, customer_id
  LIMIT 20
),
live AS (
  SELECT *, row_number() OVER (ORDER BY risk_score DESC NULLS LAST,
      velocity_spike_ratio_7d DESC NULLS LAST, tx_count_7d DESC, customer_id) AS r
  FROM top WHERE risk_score >= 70
)
SELECT CAST(r AS INTEGER) AS alert_rank, customer_id,
  CASE WHEN risk_score >= 85 THEN 'error' ELSE 'warning' END AS severity,
  alert_level || ' | score ' || printf('%.1f', risk_score) || ' — Customer ' || customer_id
    || ' on ' || strftime(feature_date, '%Y-%m-%d') || ': ' || primary_signal
    || '. 7d activity=' || format('{:,}', tx_count_7d) || ', cross-currency ratio 30d='
    || CASE WHEN cross_currency_ratio_30d IS NULL THEN 'nan'
            ELSE printf('%.2f', cross_currency_ratio_30d) END || '.' AS message
FROM live WHERE r <= 5"""

ACCOUNT_BEHAVIOUR_HISTORY_SQL = "WITH" + CHAIN + r""",
busiest AS (
  SELECT customer_id FROM serving GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1
)
SELECT feature_date, tx_count_7d,
  floor(tx_count_90d / 90.0 * 7.0 * 100.0 + 0.500001) / 100.0 AS tx_count_90d_baseline_7d,
  tx_amount_sum_7d,
  floor(tx_amount_sum_90d / 90.0 * 7.0 * 100.0 + 0.500001) / 100.0 AS tx_amount_90d_baseline_7d,
  cross_currency_ratio_30d, velocity_spike_ratio_7d, risk_score
FROM scored WHERE customer_id = (SELECT customer_id FROM busiest)
ORDER BY feature_date"""

BUSIEST_SENDERS_SQL = "WITH" + CLEANED_CTE + "," + FACT_CTE + r"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS est_tx_count
FROM fact GROUP BY customer_id
HAVING count(*) > (SELECT count(*) FROM fact) * 0.0045"""

CLEAN_DAILY_PARTITIONS_SQL = r"""
WITH pending AS (
  SELECT DISTINCT regexp_extract(source_file, '^partitions/([^/]+)/', 1) AS d
  FROM ledger
  WHERE regexp_extract(source_file, '^partitions/([^/]+)/', 1) <> ''
    AND regexp_extract(source_file, '^partitions/([^/]+)/', 1) NOT IN (
      SELECT partition_date FROM ingestion_manifest WHERE status = 'SUCCESS')
),
batch AS (
  SELECT * FROM ledger
  WHERE regexp_extract(source_file, '^partitions/([^/]+)/', 1) IN (SELECT d FROM pending)
)
SELECT
  try_strptime(trim(timestamp), ['%Y/%m/%d %H:%M', '%Y/%m/%d %H:%M:%S', '%Y-%m-%d %H:%M:%S'])
    AS timestamp,
  from_bank, from_id, to_bank, to_id, amount_received, receiving_currency, amount_paid,
  payment_currency, payment_format, is_laundering, _ingested_at
FROM (
  SELECT timestamp, from_bank, from_id, to_bank, to_id, amount_received, receiving_currency,
         amount_paid, payment_currency, payment_format, is_laundering,
         max(CAST(loaded_at AS TIMESTAMP)) AS _ingested_at
  FROM batch GROUP BY ALL
) d
WHERE from_id IS NOT NULL AND to_id IS NOT NULL AND amount_paid IS NOT NULL
  AND amount_paid > 0 AND NOT isnan(amount_paid)"""

ALERT_PRECISION_SQL = "WITH" + CHAIN + r""",
ranked AS (
  SELECT s.feature_date, l.customer_id IS NOT NULL AS labelled,
    row_number() OVER (PARTITION BY s.feature_date
      ORDER BY risk_score DESC NULLS LAST,
        floor(velocity_spike_ratio_7d * 100.0::DOUBLE + 0.500001::DOUBLE) DESC NULLS LAST,
        tx_count_7d DESC, s.customer_id) AS place
  FROM scored s
  LEFT JOIN (SELECT DISTINCT customer_id, feature_date FROM fact WHERE is_laundering = 1) l
    ON s.customer_id = l.customer_id AND s.feature_date = l.feature_date
)
SELECT feature_date,
  count_if(place <= 20)::BIGINT AS top_accounts,
  count_if(place <= 20 AND labelled)::BIGINT AS labelled_top_accounts,
  count_if(place <= 20 AND labelled)::DOUBLE / count_if(place <= 20) AS precision_at_k,
  count_if(labelled)::DOUBLE / count(*) AS labelled_share
FROM ranked GROUP BY feature_date"""

POINT_IN_TIME_SQL = "WITH" + ",".join([CLEANED_CTE, FACT_CTE, DAILY_CTE, COMPUTED_CTE, SERVING_CTE]) + r"""
SELECT f.transaction_key, f.customer_id, f.feature_date, f.is_laundering, s.feature_date AS as_of_date,
  s.* EXCLUDE (customer_id, feature_date, feature_version, source_model, feature_created_at)
FROM fact f
ASOF LEFT JOIN serving s ON f.customer_id = s.customer_id AND f.feature_date > s.feature_date"""

# All chains of transfers, one after another, and of these the ones that come back.
ROUND_TRIPS_SQL = "WITH RECURSIVE" + CLEANED_CTE + "," + FACT_CTE + r""",
chains AS (
  SELECT transaction_key AS first, event_time AS began, event_time AS ended, [customer_id] AS path, counterparty_id AS holder
  FROM fact WHERE customer_id <> counterparty_id
  UNION ALL
  SELECT first, began, event_time, list_append(path, customer_id), counterparty_id
  FROM chains JOIN fact ON customer_id = holder AND event_time > ended AND event_time <= began + INTERVAL 168 HOURS
  WHERE len(path) < 4 AND holder <> counterparty_id AND NOT list_contains(path, holder)
)
SELECT array_to_string(path, '|') AS path, path[1] AS start_account, len(path)::INTEGER AS account_count,
  count(DISTINCT first)::BIGINT AS round_trips, min(ended) AS first_completed_at, max(ended) AS last_completed_at
FROM chains WHERE len(path) > 1 AND holder = path[1]
GROUP BY chains.path"""

# The walk round by round, with every account in each.
LAUNDERING_EXPOSURE_SQL = "WITH RECURSIVE" + CLEANED_CTE + "," + FACT_CTE + r""",
pairs AS MATERIALIZED (
  SELECT customer_id AS src, counterparty_id AS dst, count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS share
  FROM fact GROUP BY customer_id, counterparty_id
),
seeds AS MATERIALIZED (SELECT DISTINCT customer_id FROM fact WHERE is_laundering = 1),
accounts AS MATERIALIZED (
  SELECT id, id IN (FROM seeds) AS is_seed, CASE WHEN id IN (FROM seeds) THEN 1.0::DOUBLE / (SELECT count(*) FROM seeds) ELSE 0 END AS start,
    id NOT IN (SELECT src FROM pairs) AS pays_nobody
  FROM (SELECT src AS id FROM pairs UNION SELECT dst FROM pairs)
),
walk AS (
  SELECT 0 AS round, id, start AS held FROM accounts
  UNION ALL
  SELECT any_value(r.round) + 1, a.id,
    any_value(a.start) * (0.15 + 0.85 * any_value(r.stuck)) + 0.85 * coalesce(sum(w.held * p.share), 0)
  FROM accounts a
  CROSS JOIN (SELECT max(round) AS round, coalesce(sum(held) FILTER (pays_nobody), 0) AS stuck FROM walk JOIN accounts USING (id)) r
  LEFT JOIN pairs p ON p.dst = a.id
  LEFT JOIN walk w ON w.id = p.src
  WHERE r.round < 20
  GROUP BY a.id
)
SELECT id AS account_id, is_seed, held AS exposure FROM walk JOIN accounts USING (id) WHERE round = 20"""
