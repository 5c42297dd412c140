"""Jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding ``ledger.parquet``,
``ledger_lines.parquet`` and ``ingestion_manifest.parquet`` and returns the job's
result as a DataFrame, built on the full tables. The chain from bronze rows to scores
is one lazy plan, so Catalyst prunes columns and pushes filters through all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import cleaning, dollars, profiling, scoring, statements
from ledgerwatch.operators.activity import daily_activity as _daily_activity
from ledgerwatch.operators.facts import bronze_fact_day
from ledgerwatch.operators.facts import transaction_fact_from_bronze as _fact_from_bronze
from ledgerwatch.operators.pairs import pair_summary as _pair_summary
from ledgerwatch.operators.serving import publish_features as _publish_features
from ledgerwatch.operators.windows import customer_features as _customer_features
from ledgerwatch.operators.windows import rolling_window_table
from ledgerwatch.plans.incremental import recompute_features_from
from ledgerwatch.schemas import COMPUTED_COLUMNS, FACT_COLUMNS, SERVING_COLUMNS
from ledgerwatch.session import new_work_dir, remove_work_dir
from ledgerwatch.sources.tables import latest_loaded_at, read_ledger, read_table, staged


def bronze_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed ledger as bronze rows."""
    return read_ledger(spark, tables_dir)


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned transactions over the whole ledger."""
    return cleaning.clean_transactions(bronze_rows(spark, tables_dir))


def transaction_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated transaction fact over the whole ledger, cleaned and
    de-duplicated with a single shuffle of the ledger."""
    return _fact_from_bronze(bronze_rows(spark, tables_dir))


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account daily sending activity."""
    return _daily_activity(transaction_fact(spark, tables_dir))


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The computed feature table, stamped with the ledger's latest landing time so a
    rebuild over the same rows gives the same table."""
    bronze = bronze_rows(spark, tables_dir)
    run_ts = latest_loaded_at(bronze)
    fact = _fact_from_bronze(bronze)
    return _customer_features(_daily_activity(fact), run_ts)


def publish_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving feature table."""
    return _publish_features(customer_features(spark, tables_dir))


def risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score, level and explanation for every account-day."""
    return scoring.risk_scores(publish_features(spark, tables_dir))


def latest_day_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving features of the latest day alone.

    Only accounts active on that day have a row there, so only their transfers of the
    90 days before are shuffled, plus the date of each one's last transfer before those.
    """
    bronze = bronze_rows(spark, tables_dir)
    days = bronze.select(F.col("from_id").alias("customer_id"), bronze_fact_day().alias("feature_date")).dropna()
    latest = days.agg(F.max("feature_date")).first()[0]
    if latest is None:
        return publish_features(spark, tables_dir)
    active = days.filter(F.col("feature_date") == F.lit(latest)).select("customer_id").distinct()
    fact = _fact_from_bronze(bronze.join(active.withColumnRenamed("customer_id", "from_id"), "from_id", "left_semi"))
    earlier = days.join(active, "customer_id", "left_semi")
    return _publish_features(recompute_features_from(fact, latest, latest_loaded_at(bronze), earlier))


def top_suspicious_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most suspicious accounts on the latest day."""
    return scoring.top_suspicious_accounts(latest_day_features(spark, tables_dir))


def alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline alert counts on the latest day."""
    return scoring.alert_summary(latest_day_features(spark, tables_dir))


def active_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five live alerts."""
    return scoring.active_alerts(top_suspicious_accounts(spark, tables_dir))


def account_behaviour_history(
    spark: SparkSession, tables_dir: str, customer_id: str | None = None
) -> DataFrame:
    """Day-by-day scored history of one account; by default the account with the
    most active days (ties to the smallest id)."""
    serving = publish_features(spark, tables_dir)
    if customer_id is None:
        customer_id = scoring.most_active_account(serving)
    return scoring.account_behaviour_history(serving, customer_id)


def alert_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert levels against laundering labels."""
    bronze = bronze_rows(spark, tables_dir)
    run_ts = latest_loaded_at(bronze)
    fact, _ = staged(_fact_from_bronze(bronze), "facts")
    serving = _publish_features(_customer_features(_daily_activity(fact), run_ts))
    return scoring.alert_backtest(scoring.risk_scores(serving), fact)


def pair_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed pair summary of the fact."""
    return _pair_summary(transaction_fact(spark, tables_dir))


# Defaults of the generic rolling-window job: 7-day sum of daily amounts.
ROLLING_MEASURE = "tx_amount_sum_1d"
ROLLING_AGGREGATE = "sum"
ROLLING_DAYS = 7


def rolling_window(
    spark: SparkSession,
    tables_dir: str,
    measure: str = ROLLING_MEASURE,
    agg: str = ROLLING_AGGREGATE,
    days: int = ROLLING_DAYS,
) -> DataFrame:
    """Any basic aggregate of a daily measure over the trailing ``days`` days."""
    return rolling_window_table(daily_activity(spark, tables_dir), measure, agg, days)


def legacy_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older staging view of cleaned rows."""
    return cleaning.legacy_staging(clean_transactions(spark, tables_dir))


def cleaning_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, removed per rule and kept by one full cleaning run."""
    return cleaning.cleaning_row_counts(bronze_rows(spark, tables_dir))


def cleaning_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows that never reach the fact, with the rule that removed each."""
    return cleaning.cleaning_rejects(bronze_rows(spark, tables_dir))


def timestamp_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable event times in bronze and in the cleaned table."""
    bronze = bronze_rows(spark, tables_dir)
    return cleaning.timestamp_coverage(bronze, "bronze", parse_text=True).unionByName(
        cleaning.timestamp_coverage(cleaning.clean_transactions(bronze), "cleaned")
    )


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rows per daily drop folder."""
    return profiling.late_arrivals_report(bronze_rows(spark, tables_dir))


def resend_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural transactions that arrived in several versions."""
    return profiling.resend_conflicts(clean_transactions(spark, tables_dir))


def fact_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the fact."""
    return profiling.fact_stats(transaction_fact(spark, tables_dir))


def fact_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact profile with approximate distinct counts."""
    return profiling.fact_stats_approx(transaction_fact(spark, tables_dir))


def feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the serving table."""
    return profiling.feature_stats(publish_features(spark, tables_dir))


def fact_null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL share of nine fact columns."""
    return profiling.fact_null_rates(transaction_fact(spark, tables_dir))


def _layers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fact, computed and serving rows; what reports read several times is stored once."""
    bronze = bronze_rows(spark, tables_dir)
    fact, _ = staged(_fact_from_bronze(bronze), "facts")
    computed, _ = staged(_customer_features(_daily_activity(fact), latest_loaded_at(bronze)), "features")
    return fact, computed, _publish_features(computed)


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of fact, computed and serving layers."""
    return profiling.layer_row_counts(*_layers(spark, tables_dir))


def layer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema and size of each published layer."""
    fact, computed, serving = _layers(spark, tables_dir)
    return profiling.layer_profile(
        {
            "fact": (fact, FACT_COLUMNS),
            "computed": (computed, COMPUTED_COLUMNS),
            "serving": (serving, SERVING_COLUMNS),
        }
    )


def schema_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen schema tests over the four built tables."""
    fact, computed, serving = _layers(spark, tables_dir)
    return profiling.schema_tests(fact, _pair_summary(fact), computed, serving)


def fact_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A few fact rows."""
    return profiling.fact_preview(transaction_fact(spark, tables_dir), n)


def fact_sample(
    spark: SparkSession, tables_dir: str, fraction: float = 0.001, seed: int = 42
) -> DataFrame:
    """Repeatable Bernoulli sample of fact rows."""
    return profiling.fact_sample(transaction_fact(spark, tables_dir), fraction, seed)


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix of the 19 main serving features."""
    return profiling.feature_correlation(publish_features(spark, tables_dir))


def feature_selection_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication audit of every computed feature."""
    return profiling.feature_selection_audit(customer_features(spark, tables_dir))


def amount_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount percentiles per format and currency."""
    return profiling.amount_quantiles_approx(transaction_fact(spark, tables_dir))


def busiest_senders_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders holding a large share of all facts."""
    return profiling.busiest_senders_approx(transaction_fact(spark, tables_dir))


def land_bronze(spark: SparkSession, tables_dir: str, mode: str = "full", folder_date: str | None = None) -> DataFrame:
    """Transaction feed lines parsed by position into bronze rows (full load by
    default, or one daily folder)."""
    from ledgerwatch.sources import feeds
    from ledgerwatch.sources.tables import read_ledger_lines

    rows, _ = feeds.land_bronze(read_ledger_lines(spark, tables_dir), mode, folder_date)
    return rows


def read_feeds_by_header(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Feed files read by their own headers into canonical text columns."""
    from ledgerwatch.sources import feeds
    from ledgerwatch.sources.tables import read_ledger_lines

    rows, _, _ = feeds.read_feeds_by_header(read_ledger_lines(spark, tables_dir), prefix)
    return rows


# Column profiled by default: the event time, the field most often malformed.
PROFILE_COLUMN = "Timestamp"


def csv_column_profile(spark: SparkSession, tables_dir: str, column: str = PROFILE_COLUMN) -> DataFrame:
    """Per-file profile of one named CSV column."""
    from ledgerwatch.sources import feeds
    from ledgerwatch.sources.tables import read_ledger_lines

    return feeds.csv_column_profile(read_ledger_lines(spark, tables_dir), column)


def read_csv_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw folder's CSV files read with headers and inferred types. The files are
    first written out from the line table to a fresh folder below the shared folder."""
    from ledgerwatch.session import new_work_dir
    from ledgerwatch.sources import feeds
    from ledgerwatch.sources.tables import read_ledger_lines

    lines = read_ledger_lines(spark, tables_dir).filter(
        F.col("file_path").startswith("raw/") & F.col("file_path").endswith(".csv")
    )
    folder = feeds.write_feed_files(lines, new_work_dir(spark, "raw-feeds"))
    return feeds.read_csv_inferred(spark, folder)


def rolling_distinct_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct counterparties per account over 7, 30 and 90 days."""
    from ledgerwatch.operators.distinct import rolling_distinct_counterparties as run

    return run(transaction_fact(spark, tables_dir))


def approx_rolling_distinct_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct counterparties per account over 7, 30 and 90 days."""
    from ledgerwatch.operators.distinct import approx_rolling_distinct_counterparties as run

    return run(transaction_fact(spark, tables_dir))


def pending_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily folders found in the ledger that the manifest has not marked done."""
    from ledgerwatch.sources import manifest
    from ledgerwatch.sources.tables import read_manifest

    requested = manifest.folder_dates(bronze_rows(spark, tables_dir))
    return manifest.pending_partitions(read_manifest(spark, tables_dir), requested)


def rebuild_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows recreated from bronze with the strict time parser."""
    bronze = bronze_rows(spark, tables_dir)
    rows, _ = cleaning.rebuild_cleaned(bronze, latest_loaded_at(bronze))
    return rows


def _warehouse(spark: SparkSession, purpose: str):
    from ledgerwatch.plans.refresh import Warehouse
    from ledgerwatch.session import new_work_dir

    return Warehouse(new_work_dir(spark, purpose))


def refresh_full(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Full refresh from the landed feed files into a fresh warehouse folder; returns
    the tested serving table. ``run_ts`` defaults to the current time."""
    import datetime as dt

    from ledgerwatch.plans.refresh import refresh_full as run
    from ledgerwatch.sources.tables import read_ledger_lines

    stamp = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return run(spark, read_ledger_lines(spark, tables_dir), _warehouse(spark, "refresh-full"), stamp)


def daily_backfill(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Full load, then every daily folder in date order; the final serving table. Given
    the ``warehouse_dir`` of a stopped backfill, it goes on from there; by default it
    builds a new one."""
    from ledgerwatch.plans.refresh import Warehouse
    from ledgerwatch.plans.refresh import daily_backfill as run

    wh = Warehouse(warehouse_dir) if warehouse_dir else _warehouse(spark, "backfill")
    return run(spark, bronze_rows(spark, tables_dir), wh)


def clean_daily_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended by cleaning every daily folder the ingestion manifest has not
    marked done, on top of a cleaned table holding the full load."""
    from ledgerwatch.plans.refresh import clean_daily_partitions as run
    from ledgerwatch.plans.refresh import write_cleaned
    from ledgerwatch.sources import manifest
    from ledgerwatch.sources.tables import read_manifest

    import datetime as dt

    bronze = bronze_rows(spark, tables_dir)
    wh = _warehouse(spark, "clean-daily")
    write_cleaned(cleaning.clean_transactions(bronze.filter(F.col("source_file").startswith("raw/"))), wh)
    dates = [r.partition_date for r in manifest.folder_dates(bronze).collect()]
    appended, processed = run(spark, bronze, wh, dates, read_manifest(spark, tables_dir))
    if processed:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        entries = manifest.manifest_entries(spark, processed, appended.count(), now)
        manifest.record_manifest(entries, wh.manifest)
    return appended


def transfer_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected transfer networks over the pair summary."""
    from ledgerwatch.operators.network import transfer_network_components as run
    from ledgerwatch.session import shared_dir

    shared_dir(spark)
    return run(pair_summary(spark, tables_dir))


def laundering_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laundering probabilities for the last 30 days from a model trained on the
    days before; the model and its report are saved below the shared folder."""
    import logging

    from ledgerwatch.operators.model import train_and_score
    from ledgerwatch.session import new_work_dir

    bronze = bronze_rows(spark, tables_dir)
    fact = _fact_from_bronze(bronze)
    serving = _publish_features(_customer_features(_daily_activity(fact), latest_loaded_at(bronze)))
    scores, report = train_and_score(serving, fact, new_work_dir(spark, "risk-model"))
    logging.getLogger(__name__).info("laundering model: %s", report)
    return scores


def counterparty_fan_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct senders, transfers and amount per receiving account over 7 days."""
    from ledgerwatch.operators.distinct import counterparty_fan_in as run

    return run(transaction_fact(spark, tables_dir))


def _stored_facts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The fact, stored once for the jobs that read it twice, and the serving rows from it."""
    bronze = bronze_rows(spark, tables_dir)
    fact, _ = staged(_fact_from_bronze(bronze), "facts")
    return fact, _publish_features(_customer_features(_daily_activity(fact), latest_loaded_at(bronze)))


def alert_precision_at_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Per day, the share of the top-scored accounts that carry a laundering label."""
    fact, serving = _stored_facts(spark, tables_dir)
    labelled, _ = staged(scoring.scored_with_labels(serving, fact), "labelled-scores")
    return scoring.alert_precision_at_k(labelled, k)


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transfer with its sender's features as they stood before that day."""
    from ledgerwatch.operators.point_in_time import point_in_time_features as run

    fact, serving = _stored_facts(spark, tables_dir)
    return run(fact, serving)


def scores_as_issued(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk scores from what was landed by their day, beside those after late rows."""
    from ledgerwatch.operators.point_in_time import scores_as_issued as run

    return run(bronze_rows(spark, tables_dir), risk_scores(spark, tables_dir))


def round_trip_cycles(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Paths of up to four accounts along which money returned to its sender in a week."""
    from ledgerwatch.operators.round_trips import round_trip_cycles as run

    fact, _ = staged(transaction_fact(spark, tables_dir), "facts")
    return run(fact, days)


def laundering_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts by how much of the money trail from known laundering senders reaches them."""
    from ledgerwatch.operators.exposure import laundering_exposure as run

    fact, _ = staged(transaction_fact(spark, tables_dir).select("customer_id", "counterparty_id", "amount", "event_time", "is_laundering"), "facts")
    return run(_pair_summary(fact), fact.filter("is_laundering = 1"))


def _transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with amounts in US dollars."""
    return dollars.in_dollars(transaction_fact(spark, tables_dir), read_table(spark, tables_dir, "exchange_rates"))


def transfers_in_dollars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transfer's amount in US dollars, at the rate in force on its day."""
    return _transfers(spark, tables_dir).select(*dollars.TRANSFER_COLUMNS)


def rolling_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and extreme transfer size per account over the trailing 30 and 90 days."""
    return dollars.rolling_amount_quantiles(_transfers(spark, tables_dir))


def structuring_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of transfers that stay just below the 10,000-dollar reporting limit."""
    return dollars.structuring_episodes(_transfers(spark, tables_dir))


def pass_through_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the money it received each account soon sent on."""
    return dollars.pass_through_accounts(_transfers(spark, tables_dir))


def account_statement(spark: SparkSession, tables_dir: str, account: str | None = None) -> DataFrame:
    """One account's transfers with running totals, by default of the account with the most.
    The transfer table is stored first, clustered by both accounts. Clustering reads its rows
    three times, so they are built once before."""
    path = new_work_dir(spark, "transfers")
    built, built_at = staged(_transfers(spark, tables_dir), "transfers-built")
    statements.write_clustered_by_both(built, path)
    remove_work_dir(spark, built_at)
    transfers = spark.read.parquet(path)
    return statements.account_statement(transfers, account if account is not None else statements.busiest_account(transfers) or "")


def feature_redundancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving features that several others explain together."""
    return profiling.feature_redundancy(staged(publish_features(spark, tables_dir), "serving")[0])


def features_in_dollars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount features and risk scores from amounts in dollars, beside the score from amounts
    as they are."""
    bronze = bronze_rows(spark, tables_dir)
    fact, _ = staged(_transfers(spark, tables_dir), "transfers")
    stamp = latest_loaded_at(bronze)

    def serving(facts: DataFrame) -> DataFrame:
        return _publish_features(_customer_features(_daily_activity(facts), stamp))

    return scoring.scores_in_dollars(serving(fact), serving(fact.withColumn("amount", F.col("amount_usd"))))
