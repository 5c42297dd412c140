"""From raw documents to training shards.

Each stage takes the documents that the one before it kept, and its result is stored before
the next one starts, so a stopped run costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import decontamination, jobs, mixing, near_duplicates, quality, sharding
from ledgerwatch.session import remove_work_dir
from ledgerwatch.sources.tables import read_table, staged


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. It learns from documents that
    ``labels`` calls good, so there must be one, unless the table is empty."""
    if docs.isEmpty():
        return docs
    labels = read_table(spark, tables_dir, "labels")
    trusted = labels.filter(~jobs.held_out() & (F.col("quality") == 1))
    return quality.drop_poor(docs, quality.train_quality_model(docs, trusted), least=jobs.GOOD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_unseen_tests(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs, jobs.MIX_WEIGHTS, jobs.MIX_MOST)


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards of equal size."""
    return sharding.shuffled_shards(docs, 8)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", keep_unseen_tests),
    ("source mix", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the shards' rows."""
    docs, before = read_table(spark, tables_dir, "documents"), None
    for _, stage in STAGES:
        docs, path = staged(stage(spark, docs, tables_dir), "corpus")
        if before:
            remove_work_dir(spark, before)
        before = path
    return docs
