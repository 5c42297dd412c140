"""Bounded samples of labelled documents for training small text models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(rows: DataFrame, id_col: str, most: int, seed: int = 5) -> DataFrame:
    """About ``most`` rows, chosen by a seeded hash of their id; all if there are fewer."""
    share = most / max(rows.count(), 1)
    if share >= 1:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1_000_000)) < int(share * 1_000_000))


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str, most: int) -> DataFrame:
    """(id, text, label) for about ``most`` documents with a label of 0 or 1."""
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = sampled(known, "id", most)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
