"""Per-account daily sending activity, the input of every rolling feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.schemas import DAILY_COLUMNS


def is_cross_currency() -> Column:
    """A fact moves across currencies when its (defaulted) currencies differ, so one
    missing currency counts and two do not."""
    return F.col("payment_currency") != F.col("receiving_currency")


def daily_activity(fact: DataFrame) -> DataFrame:
    """One row per sender and day with at least one fact.

    The facts are dealt out by account and day once, and all aggregates work where the rows
    then are. Formats and currencies are few, so they are gathered as sets: Spark copies and
    shuffles every row again for each further ``count_distinct``. A sender with a large share
    of all rows still spreads over its days.

    Gathering sets takes much more memory than the rows take on disk. The number of partitions
    is therefore the session's: merged into fewer by their size on disk, they would spill.
    """
    partitions = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["customer_id", "feature_date", "counterparty_id", "amount", "payment_format", "payment_currency"]
    dealt = fact.select(*columns, is_cross_currency().alias("crosses")).repartition(partitions, "customer_id", "feature_date")
    return dealt.groupBy("customer_id", "feature_date").agg(
        F.count(F.lit(1)).cast("long").alias("tx_count_1d"),
        F.sum("amount").alias("tx_amount_sum_1d"),
        F.avg("amount").alias("tx_amount_avg_1d"),
        F.max("amount").alias("tx_amount_max_1d"),
        F.min("amount").alias("tx_amount_min_1d"),
        F.stddev_samp("amount").alias("tx_amount_std_1d"),
        F.count_distinct("counterparty_id").cast("long").alias("unique_counterparties_1d"),
        F.size(F.collect_set("payment_format")).cast("long").alias("unique_payment_formats_1d"),
        F.count_if("crosses").cast("long").alias("cross_currency_tx_count_1d"),
        F.size(F.collect_set("payment_currency")).cast("long").alias("unique_payment_currencies_1d"),
    ).select(*DAILY_COLUMNS)
