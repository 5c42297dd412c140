"""The transaction fact: one row per natural transaction with a stable hash key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.expressions import (
    amount_text,
    default_category,
    event_time_from_text,
    positive,
    transaction_key,
)
from ledgerwatch.schemas import FACT_COLUMNS

# After the newest ingestion, the smallest format, currencies, label and amount win, NULLs last.
TIE_BREAK_COLUMNS = ["payment_format", "payment_currency", "receiving_currency", "is_laundering", "amount_received"]

# Further columns that make the choice deterministic when all of the above tie.
FINAL_TIE_BREAK_COLUMNS = ["from_bank", "to_bank", "amount_paid"]


def natural_key(time: str = "timestamp") -> list[Column]:
    """Cleaned rows equal in these are one transaction: amounts that differ after the sixth
    decimal only have one key, as in :func:`transaction_key`."""
    return [F.col("from_id"), F.col("to_id"), amount_text("amount_received"), F.col(time)]


def fact_tie_break(columns: list[str] = TIE_BREAK_COLUMNS + FINAL_TIE_BREAK_COLUMNS) -> list:
    """Sort order that picks a natural transaction's surviving version."""
    return [F.col("_ingested_at").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in columns]]


def filter_valid_facts(cleaned: DataFrame) -> DataFrame:
    """Rows that can become facts: a positive received amount (NaN is not), both
    accounts and a parsed event time."""
    return cleaned.filter(
        positive("amount_received")
        & F.col("from_id").isNotNull()
        & F.col("to_id").isNotNull()
        & F.col("timestamp").isNotNull()
    )


def bronze_fact_day() -> Column:
    """The feature date of a bronze row; NULL if no fact can come of it."""
    valid = positive("amount_paid") & positive("amount_received") & F.col("from_id").isNotNull() & F.col("to_id").isNotNull()
    return F.when(valid, F.to_date(event_time_from_text("timestamp")))


def dedup_latest(rows: DataFrame, tie_break: list[str] = TIE_BREAK_COLUMNS + FINAL_TIE_BREAK_COLUMNS) -> DataFrame:
    """Keep the newest ingestion per natural transaction, the first by ``tie_break`` if several.

    ``row_number() == 1`` lets Catalyst add a partial top-1 (``WindowGroupLimit``)
    before the shuffle, so re-sent rows are dropped map-side.
    """
    w = Window.partitionBy(*natural_key()).orderBy(*fact_tie_break(tie_break))
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def to_fact_columns(rows: DataFrame, *kept: Column) -> DataFrame:
    """Project de-duplicated cleaned rows to the fact's eleven columns, and ``kept``."""
    return rows.select(
        transaction_key("from_id", "to_id", "amount_received", "timestamp").alias("transaction_key"),
        F.col("from_id").alias("customer_id"),
        F.col("to_id").alias("counterparty_id"),
        F.col("amount_received").alias("amount"),
        F.col("timestamp").alias("event_time"),
        F.to_date("timestamp").alias("feature_date"),
        F.col("is_laundering").cast("long").alias("is_laundering"),
        default_category("payment_format").alias("payment_format"),
        default_category("payment_currency").alias("payment_currency"),
        default_category("receiving_currency").alias("receiving_currency"),
        F.col("_ingested_at"),
        *kept,
    )


def transaction_fact(cleaned: DataFrame) -> DataFrame:
    """Cleaned transactions to the fact table (filter, de-duplicate, key, default).

    Versions that tie on :data:`TIE_BREAK_COLUMNS` make the same fact, so the columns that only
    tell such versions apart are not shuffled."""
    return to_fact_columns(dedup_latest(filter_valid_facts(cleaned), TIE_BREAK_COLUMNS)).select(*FACT_COLUMNS)


def transaction_fact_from_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows straight to the fact table with a single shuffle of the ledger.

    Equal to ``transaction_fact(clean_transactions(bronze))``. Of a row's exact copies the
    cleaning keeps the latest landing, and of a transaction's versions the fact keeps the
    latest ingestion, so one choice of the latest row does for both. Rows that no fact can come
    of are dropped first, and only what a fact shows is shuffled. Dealing the rows out by
    sender, receiver and time spreads a busy sender over its receivers and minutes.
    """
    valid = bronze.filter(positive("amount_paid") & positive("amount_received") & F.col("from_id").isNotNull() & F.col("to_id").isNotNull())
    rows = valid.select(
        "from_id", "to_id", *TIE_BREAK_COLUMNS,
        event_time_from_text("timestamp").alias("timestamp"),
        F.col("loaded_at").cast("timestamp").alias("_ingested_at"),
    ).filter(F.col("timestamp").isNotNull()).repartition("from_id", "to_id", "timestamp")
    return to_fact_columns(dedup_latest(rows, TIE_BREAK_COLUMNS)).select(*FACT_COLUMNS)
