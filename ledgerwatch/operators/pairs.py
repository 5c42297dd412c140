"""Directed sender-receiver pair summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.schemas import PAIR_COLUMNS


def pair_summary(fact: DataFrame) -> DataFrame:
    """One row per directed (customer, counterparty) pair. Plain aggregates with a
    partial step before the shuffle, so a busy sender's pairs spread by pair key."""
    return fact.groupBy("customer_id", "counterparty_id").agg(
        F.count(F.lit(1)).cast("long").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.min("event_time").alias("first_transaction_at"),
        F.max("event_time").alias("last_transaction_at"),
    ).select(*PAIR_COLUMNS)


def pair_days(fact: DataFrame) -> DataFrame:
    """What each day adds to a pair's summary. A day's rows depend on that day's facts alone,
    so they can be replaced when one of those changes."""
    return fact.groupBy("customer_id", "counterparty_id", "feature_date").agg(
        F.count(F.lit(1)).cast("long").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.min("event_time").alias("first_transaction_at"),
        F.max("event_time").alias("last_transaction_at"),
    )


def summed_pairs(parts: DataFrame) -> DataFrame:
    """The pair summary from :func:`pair_days`, or from summaries of separate facts."""
    total, count = F.sum("total_amount"), F.sum("transaction_count").cast("long")
    return parts.groupBy("customer_id", "counterparty_id").agg(
        count.alias("transaction_count"),
        total.alias("total_amount"),
        (total / count).alias("avg_amount"),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
        F.min("first_transaction_at").alias("first_transaction_at"),
        F.max("last_transaction_at").alias("last_transaction_at"),
    ).select(*PAIR_COLUMNS)
