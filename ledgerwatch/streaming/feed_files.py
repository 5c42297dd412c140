"""Take in every feed file that appears in the landing folders exactly once.

Daily runs by folder date miss a file that reaches a folder after its run. Here the landing
root is a file stream instead: its checkpoint knows each file taken, whatever folder it lies
in. Each call takes what is new and ends, so it can run as often as a scheduler likes.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.session import new_work_dir, remove_work_dir, use_utc
from ledgerwatch.sources import feeds
from ledgerwatch.sources.tables import write_table
from ledgerwatch.streaming.ledger_stream import MAX_FILE_AGE, StreamTables, batch_facts, upsert_facts


def _take(spark: SparkSession, tables: StreamTables, lines: DataFrame, batch_id: int, run_ts: dt.datetime) -> None:
    """One batch of whole files. Repeating it after a stop leaves the same tables: facts are
    merged by key, and unreadable lines have a folder per batch."""
    if lines.isEmpty():
        return
    rows, quarantine = feeds.parse_feed_lines(feeds.numbered_lines(lines))
    write_table(quarantine, f"{tables.quarantine}/batch_id={batch_id}")
    folder = new_work_dir(spark, "new-files")
    write_table(batch_facts(rows.withColumn("loaded_at", F.lit(run_ts))), folder)
    upsert_facts(spark, tables, spark.read.parquet(folder))
    remove_work_dir(spark, folder)


def ingest_new_files(spark: SparkSession, landing: str, tables: StreamTables, run_ts: dt.datetime, files_at_a_time: int = 1000) -> None:
    """Bring the transactions of all feed files below ``<landing>/raw/`` and
    ``<landing>/partitions/`` that no earlier call took into the fact table of ``tables``,
    ingested at ``run_ts``.

    A call that was stopped is finished by the next one. The order in which files appear does
    not matter to calls of one ``run_ts``; of several versions of a transaction, later
    calls bring the newer one. Without new files nothing changes.
    """
    use_utc(spark)
    source = spark.readStream.option("lineSep", "\n").option("pathGlobFilter", "*Trans*.csv").option("recursiveFileLookup", True)
    text = source.option("maxFilesPerTrigger", files_at_a_time).option("maxFileAge", MAX_FILE_AGE).text(landing)
    # File paths are absolute and may be written in other ways than ``landing``, but end alike.
    below = re.escape(landing.rstrip("/").rsplit("/", 1)[-1])
    path = F.regexp_extract("_metadata.file_path", f"/{below}/((?:raw|partitions)/.*)$", 1)
    lines = text.select(path.alias("file_path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    writer = lines.filter("file_path != ''").writeStream.foreachBatch(lambda batch, batch_id: _take(spark, tables, batch, batch_id, run_ts))
    query = writer.option("checkpointLocation", tables.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
