"""Keep the fact, daily activity and live alerts current as bronze rows land.

The stream reads the bronze folder with the Parquet file source (new files are new
rows). Each micro-batch runs in ``foreachBatch``:

1. clean the batch and turn it into fact rows, exactly as the batch jobs do;
2. upsert the facts by transaction key into the date-partitioned fact table, the
   newest ingestion winning with the fact's tie-breakers, so a copy or a re-sent
   version is judged against everything seen so far; the stored facts keep the cleaned
   values that break ties, since a missing format ranks unlike its default;
3. recompute the daily activity of every (account, day) the batch touched from the
   fact table, so a replaced version counts only in its newest form;
4. recompute and rescore every account-day whose rolling windows can see a touched
   day (the same account, up to 89 days later), and replace those rows in the alert
   table: a day rising to 70 or more becomes an alert, one falling below is dropped.

Every write is a deterministic merge of staged rows, so re-running a batch after a
failure gives the same tables; the stream's checkpoint then commits the batch, which
makes each batch's effect land exactly once. The tables themselves are the state.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ledgerwatch.operators.activity import daily_activity
from ledgerwatch.operators.cleaning import clean_transactions
from ledgerwatch.operators.facts import FINAL_TIE_BREAK_COLUMNS, TIE_BREAK_COLUMNS, dedup_latest, filter_valid_facts, to_fact_columns
from ledgerwatch.operators.scoring import ALERT_THRESHOLD, risk_scores
from ledgerwatch.operators.serving import publish_features
from ledgerwatch.operators.windows import customer_features
from ledgerwatch.schemas import DAILY_COLUMNS, FACT_COLUMNS, FEED_SCHEMA
from ledgerwatch.session import new_work_dir, remove_work_dir, use_utc
from ledgerwatch.sources.tables import table_exists, write_partitioned, write_table

BRONZE_SCHEMA = StructType(
    list(FEED_SCHEMA.fields)
    + [StructField("source_file", StringType()), StructField("loaded_at", TimestampType())]
)

WINDOW_REACH_DAYS = 89

# The file source forgets files this much older than the newest one, and skips them if they
# arrive later still. A late file is data, so the age is beyond any feed's.
MAX_FILE_AGE = "36500d"

# Cleaned values that decide between versions of a transaction, as columns of stored facts.
VERSION_COLUMNS = {f"_cleaned_{c}": c for c in TIE_BREAK_COLUMNS + FINAL_TIE_BREAK_COLUMNS}


@dataclass(frozen=True)
class StreamTables:
    """Output tables and checkpoint of the ledger stream, below one root folder."""

    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/fact"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily_activity"

    @property
    def daily_updates(self) -> str:
        return f"{self.root}/daily_updates"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _typed(df: DataFrame, like: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in like.schema.fields])


def _stage(spark: SparkSession, df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    folder = new_work_dir(spark, purpose)
    write_table(df, folder)
    return spark.read.parquet(folder), folder


def _or(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def upsert_facts(spark: SparkSession, tables: StreamTables, new_facts: DataFrame) -> list[dt.date]:
    """Merge ``new_facts`` into the fact table by transaction key; returns the feature
    dates rewritten."""
    dates = sorted(r[0] for r in new_facts.select("feature_date").distinct().collect())
    if not dates:
        return []
    rows = new_facts
    if table_exists(spark, tables.fact):
        current = _typed(spark.read.parquet(tables.fact), new_facts).filter(F.col("feature_date").isin(dates))
        rows = current.unionByName(rows)
    order = Window.partitionBy("transaction_key").orderBy(
        F.col("_ingested_at").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in VERSION_COLUMNS]
    )
    best = rows.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1).drop("_r")
    staged, folder = _stage(spark, best, "stream-fact")
    write_partitioned(staged, tables.fact, "feature_date", ["customer_id", "payment_format"], dynamic=True)
    remove_work_dir(spark, folder)
    return dates


def refresh_daily_rows(
    spark: SparkSession, tables: StreamTables, touched: DataFrame, dates: list[dt.date], batch_id: int
) -> None:
    """Recompute the daily activity of the touched (account, day) keys from the fact
    table and replace them in the daily table; the batch's updated rows are also
    written to the updates folder under its batch id."""
    facts = spark.read.parquet(tables.fact).filter(F.col("feature_date").isin(dates))
    facts = facts.withColumn("feature_date", F.col("feature_date").cast("date"))
    fresh = daily_activity(facts.join(touched, ["customer_id", "feature_date"], "left_semi")).select(*DAILY_COLUMNS)
    rows = fresh
    if table_exists(spark, tables.daily):
        current = spark.read.parquet(tables.daily).withColumn("feature_date", F.col("feature_date").cast("date"))
        kept = current.filter(F.col("feature_date").isin(dates)).join(touched, ["customer_id", "feature_date"], "left_anti")
        rows = kept.select(*DAILY_COLUMNS).unionByName(fresh)
    staged, folder = _stage(spark, rows, "stream-daily")
    write_partitioned(staged, tables.daily, "feature_date", ["customer_id"], dynamic=True)
    fresh_staged = staged.join(touched, ["customer_id", "feature_date"], "left_semi")
    write_table(fresh_staged, f"{tables.daily_updates}/batch_id={batch_id}")
    remove_work_dir(spark, folder)


def rescore_alerts(spark: SparkSession, tables: StreamTables, touched: DataFrame, run_ts) -> None:
    """Recompute features and scores of every account-day whose windows can see a
    touched day, then replace those days in the alert table."""
    reach = touched.groupBy("customer_id").agg(F.min("feature_date").alias("_lo"), F.max("feature_date").alias("_hi"))
    daily = spark.read.parquet(tables.daily).withColumn("feature_date", F.col("feature_date").cast("date"))
    daily = daily.select(*DAILY_COLUMNS).join(reach, "customer_id")
    history = daily.filter(
        (F.col("feature_date") >= F.date_sub("_lo", WINDOW_REACH_DAYS))
        & (F.col("feature_date") <= F.date_add("_hi", WINDOW_REACH_DAYS))
    )
    # Recency of the first recomputed day needs the account's last day before the slice.
    anchors = (
        daily.filter(F.col("feature_date") < F.date_sub("_lo", WINDOW_REACH_DAYS))
        .groupBy("customer_id")
        .agg(F.max("feature_date").alias("feature_date"))
    )
    filler = [F.lit(None).cast(t).alias(c) for c, t in history.select(*DAILY_COLUMNS).dtypes
              if c not in ("customer_id", "feature_date")]
    slice_rows = history.select(*DAILY_COLUMNS).unionByName(anchors.select("customer_id", "feature_date", *filler))
    features = customer_features(slice_rows, run_ts).join(reach, "customer_id")
    affected = features.filter(
        (F.col("feature_date") >= F.col("_lo")) & (F.col("feature_date") <= F.date_add("_hi", WINDOW_REACH_DAYS))
    ).drop("_lo", "_hi")
    scored = risk_scores(publish_features(affected))
    keys = scored.select("customer_id", "feature_date")
    alerts = scored.filter(F.col("risk_score") >= ALERT_THRESHOLD)
    if table_exists(spark, tables.alerts):
        current = spark.read.parquet(tables.alerts).join(keys, ["customer_id", "feature_date"], "left_anti")
        alerts = current.select(*scored.columns).unionByName(alerts)
    staged, folder = _stage(spark, alerts, "stream-alerts")
    write_table(staged, tables.alerts, sort_cols=["customer_id", "feature_date"])
    remove_work_dir(spark, folder)


def batch_facts(batch: DataFrame) -> DataFrame:
    """Fact rows of new bronze rows, with the cleaned values that decide between versions."""
    versions = dedup_latest(filter_valid_facts(clean_transactions(batch)))
    return to_fact_columns(versions, *[F.col(c).alias(stored) for stored, c in VERSION_COLUMNS.items()])


def process_batch(spark: SparkSession, tables: StreamTables, batch: DataFrame, batch_id: int) -> None:
    """One micro-batch of bronze rows through fact, daily activity and alerts."""
    use_utc(spark)
    staged, folder = _stage(spark, batch_facts(batch), "stream-batch")
    dates = upsert_facts(spark, tables, staged)
    if dates:
        touched = staged.select("customer_id", "feature_date").distinct()
        refresh_daily_rows(spark, tables, touched, dates, batch_id)
        run_ts = staged.agg(F.max("_ingested_at")).first()[0]
        rescore_alerts(spark, tables, touched, run_ts)
    remove_work_dir(spark, folder)


def start_ledger_stream(
    spark: SparkSession,
    bronze_dir: str,
    tables: StreamTables,
    max_files_per_trigger: int = 8,
    available_now: bool = True,
):
    """Start the stream over ``bronze_dir``. With ``available_now`` it processes every
    file present, in micro-batches of at most ``max_files_per_trigger`` files, then
    stops; otherwise it keeps running. Restarting with the same ``tables`` resumes
    after the last committed batch."""
    use_utc(spark)
    source = (
        spark.readStream.schema(BRONZE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(bronze_dir)
    )
    writer = source.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(spark, tables, df, batch_id)
    ).option("checkpointLocation", tables.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(spark: SparkSession, bronze_dir: str, tables: StreamTables, max_files_per_trigger: int = 8) -> None:
    """Process every landed file and return when the stream has caught up."""
    query = start_ledger_stream(spark, bronze_dir, tables, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_stream_fact(spark: SparkSession, tables: StreamTables) -> DataFrame:
    df = spark.read.parquet(tables.fact)
    return df.withColumn("feature_date", F.col("feature_date").cast("date")).select(*FACT_COLUMNS)


def read_stream_daily(spark: SparkSession, tables: StreamTables) -> DataFrame:
    df = spark.read.parquet(tables.daily)
    return df.withColumn("feature_date", F.col("feature_date").cast("date")).select(*DAILY_COLUMNS)


def read_stream_alerts(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return spark.read.parquet(tables.alerts).select(
        "customer_id", "feature_date", "risk_score", "alert_level", "primary_signal"
    )
