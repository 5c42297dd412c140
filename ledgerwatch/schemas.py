"""Column lists and schemas of every table the pipeline reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The eleven value columns of a feed record, in file order.
VALUE_COLUMNS = [
    "timestamp",
    "from_bank",
    "from_id",
    "to_bank",
    "to_id",
    "amount_received",
    "receiving_currency",
    "amount_paid",
    "payment_currency",
    "payment_format",
    "is_laundering",
]

# Landed bronze rows: the value columns plus where and when they were landed.
BRONZE_COLUMNS = VALUE_COLUMNS + ["source_file", "loaded_at"]

# Reading a feed file by position. Bank codes and accounts stay text so that leading
# zeros survive; inference would turn "0070" into 70.
FEED_SCHEMA = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("from_bank", StringType()),
        StructField("from_id", StringType()),
        StructField("to_bank", StringType()),
        StructField("to_id", StringType()),
        StructField("amount_received", DoubleType()),
        StructField("receiving_currency", StringType()),
        StructField("amount_paid", DoubleType()),
        StructField("payment_currency", StringType()),
        StructField("payment_format", StringType()),
        StructField("is_laundering", IntegerType()),
    ]
)

CLEANED_COLUMNS = VALUE_COLUMNS + ["_ingested_at"]

FACT_COLUMNS = [
    "transaction_key",
    "customer_id",
    "counterparty_id",
    "amount",
    "event_time",
    "feature_date",
    "is_laundering",
    "payment_format",
    "payment_currency",
    "receiving_currency",
    "_ingested_at",
]

PAIR_COLUMNS = [
    "customer_id",
    "counterparty_id",
    "transaction_count",
    "total_amount",
    "avg_amount",
    "min_amount",
    "max_amount",
    "first_transaction_at",
    "last_transaction_at",
]

DAILY_COLUMNS = [
    "customer_id",
    "feature_date",
    "tx_count_1d",
    "tx_amount_sum_1d",
    "tx_amount_avg_1d",
    "tx_amount_max_1d",
    "tx_amount_min_1d",
    "tx_amount_std_1d",
    "unique_counterparties_1d",
    "unique_payment_formats_1d",
    "cross_currency_tx_count_1d",
    "unique_payment_currencies_1d",
]

COMPUTED_COLUMNS = [
    "customer_id",
    "feature_date",
    "tx_count_1d",
    "days_since_last_tx",
    "tx_count_7d",
    "tx_count_30d",
    "tx_count_90d",
    "tx_amount_sum_7d",
    "tx_amount_avg_7d",
    "tx_amount_max_7d",
    "tx_amount_sum_30d",
    "tx_amount_avg_30d",
    "tx_amount_max_30d",
    "tx_amount_sum_90d",
    "tx_amount_avg_90d",
    "tx_amount_max_90d",
    "unique_counterparties_1d",
    "unique_counterparties_7d",
    "unique_counterparties_30d",
    "unique_counterparties_90d",
    "cross_currency_tx_count_7d",
    "cross_currency_tx_count_30d",
    "cross_currency_tx_count_90d",
    "unique_payment_currencies_30d",
    "unique_payment_currencies_90d",
    "unique_payment_formats_90d",
    "cross_currency_ratio_30d",
    "cross_currency_ratio_90d",
    "counterparty_concentration_30d",
    "amount_max_to_avg_ratio_7d",
    "velocity_spike_ratio_7d",
    "feature_version",
    "source_model",
    "feature_created_at",
]

# Daily measures that the computed table can carry besides its own columns.
DAILY_FEATURES = [
    "tx_amount_sum_1d",
    "tx_amount_avg_1d",
    "tx_amount_max_1d",
    "tx_amount_min_1d",
    "tx_amount_std_1d",
    "unique_payment_formats_1d",
    "unique_payment_currencies_1d",
    "cross_currency_tx_count_1d",
]

# Computed columns that the serving table leaves out.
UNPUBLISHED_COLUMNS = [
    "tx_count_1d",
    "tx_amount_max_30d",
    "tx_amount_max_90d",
    "unique_counterparties_1d",
    "cross_currency_tx_count_7d",
    "unique_payment_currencies_90d",
]

SERVING_COLUMNS = [c for c in COMPUTED_COLUMNS if c not in UNPUBLISHED_COLUMNS]

# Columns that describe a row rather than an account's behaviour.
METADATA_COLUMNS = ["feature_version", "source_model", "feature_created_at"]
KEY_COLUMNS = ["customer_id", "feature_date"]

# Label columns that must never reach the serving table.
LABEL_COLUMNS = ["is_laundering", "laundering_label", "label"]
