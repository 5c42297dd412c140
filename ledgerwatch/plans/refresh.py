"""Whole refresh runs over a warehouse folder: full refresh, daily refresh, backfill.

Layout below the warehouse root, one folder per table:

- ``bronze``: landed feed rows (``loaded_at`` is the landing time); ``quarantine``
  holds unreadable feed lines.
- ``cleaned``: cleaned transactions partitioned by ``event_date``; ``cleaned_copy``
  holds the same rows unpartitioned.
- ``fact``, ``computed``, ``serving``: partitioned by ``feature_date``.
- ``pairs``: the pair summary, rewritten whole; ``pair_days``: the daily sums it is made of,
  partitioned by ``feature_date``.
- ``manifest``: one row per finished daily folder, written last in a run.
- ``journal``: tested daily runs, and which of them are in the tables.

Every run, full or daily, first builds all it will change in a folder of its own and runs
the schema tests there, so a failing test leaves all tables as they were. A daily run then
notes the folder in ``journal`` and carries its rows into the tables; the manifest entries
that mark its dates done come last. A run that is stopped before the note is simply started
again. One that is stopped after it is finished by the next run from the noted folder, which
stays complete whatever state the stop left the tables in.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.expressions import event_time_from_text
from ledgerwatch.operators import profiling
from ledgerwatch.operators.activity import daily_activity
from ledgerwatch.operators.cleaning import (
    clean_transactions,
    drop_missing_critical,
    filter_positive_amount,
    parse_timestamps,
)
from ledgerwatch.operators.facts import transaction_fact
from ledgerwatch.operators.pairs import pair_days, summed_pairs
from ledgerwatch.operators.serving import publish_features
from ledgerwatch.operators.windows import customer_features
from ledgerwatch.plans import incremental as inc
from ledgerwatch.plans.runs import replay_runs, stamped_by_runs
from ledgerwatch.schemas import (
    BRONZE_COLUMNS,
    CLEANED_COLUMNS,
    COMPUTED_COLUMNS,
    SERVING_COLUMNS,
    VALUE_COLUMNS,
)
from ledgerwatch.session import new_work_dir, remove_work_dir, use_utc
from ledgerwatch.sources import feeds, manifest
from ledgerwatch.sources.tables import latest_loaded_at, staged, table_exists, write_partitioned, write_table

log = logging.getLogger(__name__)

FACT_CLUSTER = ["customer_id", "payment_format"]
CLEANED_CLUSTER = ["from_id", "to_id"]
PAIR_CLUSTER = ["customer_id", "counterparty_id"]


@dataclass(frozen=True)
class Warehouse:
    """Paths of the pipeline's tables below one root folder."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def cleaned(self) -> str:
        return self.path("cleaned")

    @property
    def cleaned_copy(self) -> str:
        return self.path("cleaned_copy")

    @property
    def fact(self) -> str:
        return self.path("fact")

    @property
    def pairs(self) -> str:
        return self.path("pairs")

    @property
    def pair_days(self) -> str:
        return self.path("pair_days")

    @property
    def computed(self) -> str:
        return self.path("computed")

    @property
    def serving(self) -> str:
        return self.path("serving")

    @property
    def manifest(self) -> str:
        return self.path("manifest")

    @property
    def journal(self) -> str:
        return self.path("journal")


def _typed(df: DataFrame, like: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in like])


_FACT_TYPES = [
    ("transaction_key", "string"), ("customer_id", "string"), ("counterparty_id", "string"),
    ("amount", "double"), ("event_time", "timestamp"), ("feature_date", "date"),
    ("is_laundering", "bigint"), ("payment_format", "string"), ("payment_currency", "string"),
    ("receiving_currency", "string"), ("_ingested_at", "timestamp"),
]
_CLEANED_TYPES = [
    ("timestamp", "timestamp"), ("from_bank", "string"), ("from_id", "string"), ("to_bank", "string"),
    ("to_id", "string"), ("amount_received", "double"), ("receiving_currency", "string"),
    ("amount_paid", "double"), ("payment_currency", "string"), ("payment_format", "string"),
    ("is_laundering", "int"), ("_ingested_at", "timestamp"),
]


def read_cleaned(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return _typed(spark.read.parquet(wh.cleaned), _CLEANED_TYPES)


def read_fact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return _typed(spark.read.parquet(wh.fact), _FACT_TYPES)


def read_features(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    df = spark.read.parquet(path)
    types = dict(df.dtypes)
    return df.select(*[F.col(c).cast("date") if c == "feature_date" else F.col(c) for c in columns if c in types])


def read_serving(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_features(spark, wh.serving, SERVING_COLUMNS)


def read_computed(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_features(spark, wh.computed, COMPUTED_COLUMNS)


def _with_event_date(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("event_date", F.to_date("timestamp"))


def write_cleaned(cleaned: DataFrame, wh: Warehouse) -> None:
    """Replace the cleaned table (partitioned by event date, rows without a time in
    the default partition) and its unpartitioned Parquet copy with the same rows. Both
    also keep the date of the daily folder a row came from, if any."""
    write_partitioned(_with_event_date(_with_folder(cleaned)), wh.cleaned, "event_date", CLEANED_CLUSTER)
    _copy_cleaned(cleaned.sparkSession, wh)


def _with_folder(cleaned: DataFrame) -> DataFrame:
    folder = F.col("_folder") if "_folder" in cleaned.columns else F.lit(None).cast("string").alias("_folder")
    return cleaned.select(*[F.col(c).cast(t).alias(c) for c, t in _CLEANED_TYPES], folder)


def _copy_cleaned(spark: SparkSession, wh: Warehouse) -> None:
    write_table(spark.read.parquet(wh.cleaned).select(*CLEANED_COLUMNS, "_folder"), wh.cleaned_copy)


def _layer_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    counts = {name: df.count() for name, df in tables.items()}
    for name, n in counts.items():
        log.info("layer %s: %d rows", name, n)
    return counts


def _build(spark: SparkSession, draft: Warehouse, run_ts: dt.datetime) -> dict[str, int]:
    """Fact, pairs, computed and serving rows from the draft's cleaned ones, built in the
    draft and tested there. Returns the row count of every layer."""
    cleaned = _typed(spark.read.parquet(draft.cleaned), _CLEANED_TYPES)
    write_table(transaction_fact(cleaned), draft.fact)
    fact = read_fact(spark, draft)
    write_table(pair_days(fact), draft.pair_days)
    write_table(summed_pairs(spark.read.parquet(draft.pair_days)), draft.pairs)
    write_table(customer_features(daily_activity(fact), run_ts), draft.computed)
    computed = read_computed(spark, draft)
    pairs, serving = spark.read.parquet(draft.pairs), publish_features(computed)
    profiling.assert_tests_pass(profiling.schema_tests(fact, pairs, computed, serving))
    return _layer_counts({"cleaned": cleaned, "fact": fact, "pairs": pairs, "computed": computed, "serving": serving})


def _publish(spark: SparkSession, draft: Warehouse, wh: Warehouse, dynamic: bool = False) -> None:
    """Write the draft's built tables over those of ``wh``; with ``dynamic`` only the date
    folders that the draft holds. The serving rows are those of the computed table just written,
    whose layout they keep, so they need no shuffle."""
    for source, target, cluster in ((draft.fact, wh.fact, FACT_CLUSTER), (draft.pair_days, wh.pair_days, PAIR_CLUSTER)):
        write_partitioned(spark.read.parquet(source), target, "feature_date", cluster, dynamic=dynamic, looked_up_by="customer_id")
    computed = spark.read.parquet(draft.computed)
    inc.write_features(computed, wh.computed, dynamic, looked_up_by="customer_id")
    serving = publish_features(read_computed(spark, wh))
    if dynamic:
        serving = serving.filter(F.col("feature_date").isin([r[0] for r in computed.select("feature_date").distinct().collect()]))
    inc.write_features(serving, wh.serving, dynamic, clustered=True, looked_up_by="customer_id")
    write_table(spark.read.parquet(draft.pairs), wh.pairs, sort_cols=["customer_id", "counterparty_id"])


def refresh_full(spark: SparkSession, lines: DataFrame, wh: Warehouse, run_ts: dt.datetime) -> DataFrame:
    """Full refresh from landed feed lines to a tested serving table.

    Lands the full-load files as bronze (stamped ``run_ts``), cleans them with
    ``run_ts`` as every row's ingestion time, then builds and tests the fact, pair,
    computed and serving tables, and only then replaces the published ones. Returns the
    serving table.
    """
    use_utc(spark)
    draft = Warehouse(new_work_dir(spark, "refresh"))
    _land(lines, draft, "full", run_ts, None)
    quarantine = spark.read.parquet(draft.quarantine)
    return _refresh_full(spark, spark.read.parquet(draft.bronze), draft, wh, run_ts, run_ts, quarantine)


def refresh_full_from_bronze(spark: SparkSession, bronze: DataFrame, wh: Warehouse, run_ts: dt.datetime) -> DataFrame:
    """Full refresh from bronze rows that keep their own landing times."""
    use_utc(spark)
    return _refresh_full(spark, bronze.select(*BRONZE_COLUMNS), Warehouse(new_work_dir(spark, "refresh")), wh, run_ts)


def refresh_full_from_files(spark: SparkSession, landing: str, wh: Warehouse, run_ts: dt.datetime) -> DataFrame:
    """Full refresh from the CSV feed files below ``<landing>/raw/``, all landed at
    ``run_ts``."""
    return refresh_full(spark, feeds.read_feed_lines(spark, landing, "full"), wh, run_ts)


def _refresh_full(
    spark: SparkSession,
    bronze: DataFrame,
    draft: Warehouse,
    wh: Warehouse,
    run_ts: dt.datetime,
    ingested_at: dt.datetime | None = None,
    quarantine: DataFrame | None = None,
) -> DataFrame:
    write_table(clean_transactions(bronze, ingested_at) if ingested_at else _clean_by_folder(bronze), draft.cleaned)
    _build(spark, draft, run_ts)
    write_table(bronze, wh.bronze)
    if quarantine is not None:
        write_table(quarantine, wh.quarantine)
    write_cleaned(_with_folder(spark.read.parquet(draft.cleaned)), wh)
    _publish(spark, draft, wh)
    remove_work_dir(spark, draft.root)
    return read_serving(spark, wh)


def _clean_by_folder(batch: DataFrame) -> DataFrame:
    """:func:`clean_transactions`, with the date of the daily folder that delivered each row
    last; NULL for the full load."""
    folder = F.regexp_extract("source_file", r"^partitions/([^/]+)/", 1)
    last = F.max(F.struct(F.col("loaded_at").cast("timestamp").alias("stamp"), folder.alias("folder"))).alias("last")
    rows = batch.groupBy(*VALUE_COLUMNS).agg(last)
    rows = rows.select(*VALUE_COLUMNS, F.col("last.stamp").alias("_ingested_at"), F.nullif("last.folder", F.lit("")).alias("_folder"))
    return parse_timestamps(filter_positive_amount(drop_missing_critical(rows))).select(*CLEANED_COLUMNS, "_folder")


def _not_stored(rows: DataFrame, path: str, dates: list[str]) -> DataFrame | None:
    """The rows of those daily folders of which ``path`` holds none; None if there are no
    such folders. A write commits all rows of a folder or none."""
    spark = rows.sparkSession
    if not table_exists(spark, path):
        return rows
    stored = spark.read.parquet(path).filter(F.col("_folder").isin(dates)).select("_folder").distinct()
    known = {row[0] for row in stored.collect()}
    return None if known >= set(dates) else rows.filter(~F.col("_folder").isin(*known)) if known else rows


def folder_rows(bronze: DataFrame, folder_date: str) -> DataFrame:
    return bronze.filter(F.col("source_file").startswith(f"partitions/{folder_date}/"))


def _from_folders(dates: list[str]) -> Column:
    return F.regexp_extract("source_file", r"^partitions/([^/]+)/", 1).isin(dates)


def _append_cleaned(rows: DataFrame, wh: Warehouse, dates: list[str]) -> None:
    """Append the staged rows of those daily folders that the cleaned tables lack."""
    if (missing := _not_stored(rows, wh.cleaned, dates)) is not None:
        write_partitioned(_with_event_date(missing), wh.cleaned, "event_date", CLEANED_CLUSTER, mode="append")
    if (missing := _not_stored(rows, wh.cleaned_copy, dates)) is not None:
        write_table(missing, wh.cleaned_copy, "append")


def clean_daily_partitions(
    spark: SparkSession,
    bronze: DataFrame,
    wh: Warehouse,
    dates: list[str],
    done: DataFrame | None,
    force: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Clean the pending daily folders among ``dates`` and append them to the cleaned
    table. Returns ``(appended_rows, processed_dates)``; the rows are staged.

    Copies are judged within this run. The append is idempotent per folder: the rows of a
    folder that an earlier attempt has committed are not appended again, and those of all
    others are, so a rerun after a stop, also for other dates, leaves the whole table. The
    manifest is not written here; the caller records it last.

    With ``force`` the rows of folders that the table holds already are replaced: the dates on
    which they have or had rows are cleaned again from all of ``bronze``.
    """
    pending = manifest.pending_partitions(done, manifest.requested_dates(spark, dates), force)
    todo = sorted(r.partition_date for r in pending.collect())
    if not todo:
        return spark.createDataFrame([], clean_transactions(bronze.limit(0)).schema), []
    rows, _ = staged(_clean_by_folder(bronze.filter(_from_folders(todo))), "cleaned-batch")
    if force and table_exists(spark, wh.cleaned):
        again, dates = _cleaned_again(spark, bronze, wh, todo)
        others = _with_folder(spark.read.parquet(wh.cleaned)).filter(~_on_dates(F.col("timestamp"), dates))
        whole, folder = staged(others.unionByName(again), "cleaned-again")
        write_cleaned(whole, wh)
        remove_work_dir(spark, folder)
    else:
        _append_cleaned(rows, wh, todo)
    return _typed(rows, _CLEANED_TYPES), todo


_JOURNAL = "run string, folders array<string>, state string"
_TESTED, _CORRECTED, _CORRECTED_WHOLE, _IN_TABLES = "tested", "corrected", "corrected, whole tables", "in tables"


def _note(spark: SparkSession, wh: Warehouse, run: str, folders: list[str], state: str) -> None:
    spark.createDataFrame([(run, folders, state)], _JOURNAL).coalesce(1).write.mode("append").parquet(wh.journal)


def _build_pairs(spark: SparkSession, draft: Warehouse, wh: Warehouse, published: DataFrame, changed: DataFrame, dates: list[dt.date]) -> None:
    """Pair days of the changed ``dates`` and the whole pair summary, in the draft. Older
    warehouses have no pair days; theirs are made from the published facts."""
    write_table(pair_days(changed), draft.pair_days)
    if not table_exists(spark, wh.pair_days):
        write_partitioned(pair_days(published), wh.pair_days, "feature_date", PAIR_CLUSTER)
    stored = _typed(spark.read.parquet(wh.pair_days), spark.read.parquet(draft.pair_days).dtypes)
    write_table(inc.changed_pairs(spark.read.parquet(wh.pairs), stored, spark.read.parquet(draft.pair_days), dates), draft.pairs)


def _build_daily(spark: SparkSession, bronze: DataFrame, wh: Warehouse, folders: list[str], run_ts: dt.datetime | None) -> Warehouse:
    """All rows that daily runs over ``folders`` change, built in a draft and tested there;
    the tables of ``wh`` are only read. Without ``run_ts`` each folder counts as a run of
    its own, stamped with the latest landing time of its rows."""
    draft = Warehouse(new_work_dir(spark, "daily-run"))
    batch = bronze.filter(_from_folders(folders))
    write_table(_clean_by_folder(batch), draft.cleaned)
    cleaned = _typed(spark.read.parquet(draft.cleaned), _CLEANED_TYPES)
    new_facts, _ = staged(transaction_fact(cleaned), "new-facts")
    published = read_fact(spark, wh)
    write_table(inc.changed_facts(inc.read_if_stored(spark, wh.fact), new_facts), draft.fact)
    changed = read_fact(spark, draft)
    dates = [r[0] for r in new_facts.select("feature_date").distinct().collect()]
    facts = published.filter(~F.col("feature_date").isin(dates)).unionByName(changed)
    _build_pairs(spark, draft, wh, published, changed, dates)

    stored = read_computed(spark, wh)
    runs = replay_runs(batch, stored.agg(F.max("feature_date")).first()[0])
    stamps = {r.folder: run_ts or r.run_ts for r in runs.select("folder", "run_ts").collect()}
    _, features = inc.changed_features(stored, facts, new_facts, run_ts or max(stamps.values()))
    write_table(features if run_ts else stamped_by_runs(features, runs), draft.computed)
    computed = read_computed(spark, draft)
    # The changed date folders are a complete test: a key can only repeat within one.
    profiling.assert_tests_pass(
        profiling.schema_tests(changed, spark.read.parquet(draft.pairs), computed, publish_features(computed))
    )
    rows = cleaned.count()
    entries = [manifest.manifest_entries(spark, [d], rows, stamps.get(d, run_ts)) for d in folders]
    write_table(reduce(DataFrame.unionByName, entries).coalesce(1), draft.manifest)
    return draft


def _append_landed(spark: SparkSession, source: str, target: str, file_col: str) -> None:
    """Append a run's landed rows unless an earlier attempt has; other runs of the same
    files have other landing times."""
    if table_exists(spark, source):
        rows = spark.read.parquet(source)
        if table_exists(spark, target):
            known = spark.read.parquet(target).select(file_col, "loaded_at").distinct()
            rows = rows.join(known, [file_col, "loaded_at"], "left_anti").select(*rows.columns)
        write_table(rows, target, "append")


def _finish(spark: SparkSession, wh: Warehouse, run: str, folders: list[str], state: str) -> None:
    """Carry a tested daily run into the tables. Every step may be repeated."""
    draft = Warehouse(run)
    _append_landed(spark, draft.bronze, wh.bronze, "source_file")
    _append_landed(spark, draft.quarantine, wh.quarantine, "file_path")
    if state == _TESTED:
        _append_cleaned(spark.read.parquet(draft.cleaned), wh, folders)
    else:
        write_partitioned(_with_event_date(spark.read.parquet(draft.cleaned)), wh.cleaned, "event_date", CLEANED_CLUSTER, dynamic=state == _CORRECTED)
        _copy_cleaned(spark, wh)
    _publish(spark, draft, wh, dynamic=state != _CORRECTED_WHOLE)
    entries = spark.read.parquet(draft.manifest)
    if (done := _done_dates(spark, wh)) is not None:
        entries = entries.join(done, ["partition_date", "processed_at"], "left_anti").select(*entries.columns)
    manifest.record_manifest(entries, wh.manifest)
    _note(spark, wh, run, folders, _IN_TABLES)
    remove_work_dir(spark, run)


def finish_stopped_run(spark: SparkSession, wh: Warehouse) -> None:
    """Finish the daily run that was stopped while its rows went into the tables, if any."""
    if table_exists(spark, wh.journal):
        runs = spark.read.schema(_JOURNAL).parquet(wh.journal)
        open_runs = runs.join(runs.filter(F.col("state") == _IN_TABLES).select("run"), "run", "left_anti")
        for row in open_runs.collect():
            _finish(spark, wh, row.run, row.folders, row.state)


def _refresh_folders(spark: SparkSession, bronze: DataFrame, wh: Warehouse, folders: list[str], run_ts: dt.datetime | None, quarantine: DataFrame | None = None) -> None:
    draft = _build_daily(spark, bronze, wh, folders, run_ts)
    if quarantine is not None:
        write_table(bronze, draft.bronze)
        write_table(quarantine, draft.quarantine)
    _note(spark, wh, draft.root, folders, _TESTED)
    _finish(spark, wh, draft.root, folders, _TESTED)


def _on_dates(time: Column, dates: list[dt.date | None]) -> Column:
    """True for times on one of ``dates``; None among them stands for missing times."""
    named = F.coalesce(F.to_date(time).isin([d for d in dates if d]), F.lit(False))
    return named | time.isNull() if None in dates else named


def _cleaned_again(spark: SparkSession, bronze: DataFrame, wh: Warehouse, folders: list[str]) -> tuple[DataFrame, list[dt.date | None]]:
    """Cleaned rows, from all of ``bronze``, of every event date on which the daily
    ``folders`` have rows or had some in the cleaned table; and these dates."""
    event_time = event_time_from_text("timestamp")
    had = spark.read.parquet(wh.cleaned).filter(F.col("_folder").isin(folders)).select(F.to_date("timestamp").alias("day"))
    have = bronze.filter(_from_folders(folders)).select(F.to_date(event_time).alias("day"))
    dates = [r.day for r in had.unionByName(have).distinct().collect()]
    return _with_folder(_clean_by_folder(bronze.filter(_on_dates(event_time, dates)))), dates


def _build_corrected(spark: SparkSession, bronze: DataFrame, wh: Warehouse, folders: list[str], run_ts: dt.datetime) -> tuple[Warehouse, str] | None:
    """All rows that change after ``folders`` were delivered anew, built in a draft and
    tested there, and the journal's state for them. None if nothing has changed.

    Every date with rows of the old or the new delivery is cleaned again from all of bronze,
    so copies and versions from other files take the place of withdrawn rows. Facts that no
    row supports any more are missing from their date, and features are recomputed from the
    first date whose facts differ. No rows can overwrite the folder of a date that has lost
    all of them, so if there is one, the draft holds whole tables.
    """
    draft = Warehouse(new_work_dir(spark, "corrected-run"))
    rows, dates = _cleaned_again(spark, bronze, wh, folders)
    write_table(rows, draft.cleaned)
    cleaned, stored = spark.read.parquet(draft.cleaned), _with_folder(spark.read.parquet(wh.cleaned))
    before = stored.filter(_on_dates(F.col("timestamp"), dates))
    if cleaned.exceptAll(before).isEmpty() and before.exceptAll(cleaned).isEmpty():
        remove_work_dir(spark, draft.root)
        return None
    write_table(transaction_fact(_typed(cleaned, _CLEANED_TYPES)), draft.fact)
    published, facts = read_fact(spark, wh), read_fact(spark, draft)
    days = [d for d in dates if d]
    old, others = (published.filter(F.col("feature_date").isin(days) == same) for same in (True, False))
    start = old.exceptAll(facts).unionByName(facts.exceptAll(old)).agg(F.min("feature_date")).first()[0]
    _build_pairs(spark, draft, wh, published, facts, days)
    features = read_computed(spark, wh)
    changed = inc.recompute_features_from(others.unionByName(facts), start, run_ts, features) if start else features.limit(0)
    write_table(changed, draft.computed)
    computed = read_computed(spark, draft)
    profiling.assert_tests_pass(profiling.schema_tests(facts, spark.read.parquet(draft.pairs), computed, publish_features(computed)))
    write_table(manifest.manifest_entries(spark, folders, cleaned.count(), run_ts), draft.manifest)

    replaced = features.filter(F.col("feature_date") >= F.lit(start)) if start else features.limit(0)
    lost = [
        a.select(F.to_date(c).alias("day")).distinct().join(b.select(F.to_date(c).alias("day")).distinct(), "day", "left_anti")
        for a, b, c in ((before, cleaned, "timestamp"), (old, facts, "feature_date"), (replaced, computed, "feature_date"))
    ]
    if lost[0].unionByName(lost[1]).unionByName(lost[2]).isEmpty():
        return draft, _CORRECTED
    whole = Warehouse(new_work_dir(spark, "corrected-run"))
    kept = features.filter(F.col("feature_date") < F.lit(start)) if start else features
    write_table(stored.filter(~_on_dates(F.col("timestamp"), dates)).unionByName(cleaned), whole.cleaned)
    write_table(others.unionByName(facts), whole.fact)
    write_table(pair_days(read_fact(spark, whole)), whole.pair_days)
    write_table(kept.unionByName(computed), whole.computed)
    write_table(spark.read.parquet(draft.pairs), whole.pairs)
    write_table(spark.read.parquet(draft.manifest), whole.manifest)
    remove_work_dir(spark, draft.root)
    return whole, _CORRECTED_WHOLE


def _done_dates(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    return spark.read.parquet(wh.manifest) if table_exists(spark, wh.manifest) else None


def refresh_daily(
    spark: SparkSession,
    bronze: DataFrame,
    wh: Warehouse,
    folder_date: str,
    run_ts: dt.datetime,
    given_manifest: DataFrame | None = None,
    force: bool = False,
    claimed_for: dt.timedelta | None = None,
) -> DataFrame:
    """Daily incremental refresh of one folder date, from bronze rows to serving.

    Skips the date when the manifest (``given_manifest``, else the warehouse's own)
    records SUCCESS. Otherwise: clean the folder's rows, merge them into the fact,
    recompute touched pairs and every feature row from the earliest affected day, run the
    schema tests, and only then bring all of it into the tables, the manifest entry last.
    The new facts are made from the folder's own rows, so folders may share a landing time.

    With ``force`` a finished folder is taken as delivered anew: ``bronze`` holds its corrected
    rows beside those of all other files, and they replace the old ones in every table. What
    no row supports any more goes, and repeating the run changes nothing.
    """
    use_utc(spark)
    finish_stopped_run(spark, wh)
    done = given_manifest if given_manifest is not None else _done_dates(spark, wh)
    folders = [str(folder_date)]
    if force and not spark.read.parquet(wh.cleaned).filter(F.col("_folder").isin(folders)).isEmpty():
        if corrected := _build_corrected(spark, bronze, wh, folders, run_ts):
            draft, state = corrected
            _note(spark, wh, draft.root, folders, state)
            _finish(spark, wh, draft.root, folders, state)
    elif manifest.pending_partitions(done, manifest.requested_dates(spark, folders), force).count():
        _refresh_folders(spark, bronze, wh, folders, run_ts)
    return read_serving(spark, wh)


def refresh_daily_from_files(
    spark: SparkSession, landing: str, wh: Warehouse, folder_dates: str | list[str] | None, run_ts: dt.datetime
) -> DataFrame:
    """:func:`refresh_daily` from the CSV feed files below ``<landing>/partitions/``: those of
    one folder date, of several, or with None of every folder found.

    Only files of dates that the manifest does not mark done are read. Their rows are added
    to the bronze table and their unreadable lines, with file and line number, to the
    quarantine. Of one transaction's versions a later folder's counts as ingested later:
    landing times are ``run_ts`` and a microsecond more for each day after the first folder.
    """
    use_utc(spark)
    finish_stopped_run(spark, wh)
    dates = feeds.landed_dates(spark, landing) if folder_dates is None else [folder_dates] if isinstance(folder_dates, str) else folder_dates
    pending = manifest.pending_partitions(_done_dates(spark, wh), manifest.requested_dates(spark, dates)) if dates else None
    todo = sorted(r.partition_date for r in pending.collect()) if pending else []
    if todo:
        rows, quarantine = feeds.parse_feed_lines(feeds.read_feed_lines(spark, landing, "daily", todo))
        day = F.to_date(F.regexp_extract("source_file", r"^partitions/([^/]+)/", 1))
        landed = F.timestamp_micros(F.unix_micros(F.lit(run_ts)) + F.date_diff(day, F.to_date(F.lit(todo[0]))))
        bronze, folder = staged(rows.withColumn("loaded_at", landed), "landed")
        _refresh_folders(spark, bronze, wh, todo, run_ts, quarantine.withColumn("loaded_at", F.lit(run_ts)))
        remove_work_dir(spark, folder)
    return read_serving(spark, wh)


#: What the manifest calls the full load that a backfill starts from.
FULL_LOAD = "raw"


def daily_backfill(spark: SparkSession, bronze: DataFrame, wh: Warehouse, folders_at_a_time: int = 31) -> DataFrame:
    """Bring in the full load and then every daily folder in date order.

    Folders are caught up ``folders_at_a_time``, a month by default: one pass over their
    rows leaves the tables, run stamps included, as one daily run for each would, at the
    cost of one. Progress is the warehouse's own manifest, so after a stop the backfill
    resumes at the first folder not yet finished.
    """
    use_utc(spark)
    finish_stopped_run(spark, wh)
    done = _done_dates(spark, wh)
    finished = set() if done is None else {r.partition_date for r in done.select("partition_date").distinct().collect()}
    if FULL_LOAD not in finished:
        raw = bronze.filter(F.col("source_file").startswith("raw/"))
        stamp = latest_loaded_at(raw)
        refresh_full_from_bronze(spark, raw, wh, stamp)
        entry = manifest.manifest_entries(spark, [FULL_LOAD], read_cleaned(spark, wh).count(), stamp)
        manifest.record_manifest(entry, wh.manifest)
    todo = sorted({r.partition_date for r in manifest.folder_dates(bronze).collect()} - finished)
    for first in range(0, len(todo), folders_at_a_time):
        _refresh_folders(spark, bronze, wh, todo[first : first + folders_at_a_time], None)
    return read_serving(spark, wh)


BRONZE_VIEW = "bronze_transactions"


def land_bronze_table(
    spark: SparkSession,
    lines: DataFrame,
    wh: Warehouse,
    mode: str,
    run_ts: dt.datetime,
    folder_date: str | None = None,
) -> DataFrame:
    """Land feed files into the bronze table and expose it as a temporary view.

    Full mode replaces the table; daily mode appends one folder's files, and columns
    new in the landed rows are accepted (older rows read them as NULL). Unreadable
    lines go to the quarantine table with their file and line number. Returns the
    bronze table as read back through the view.
    """
    _land(lines, wh, mode, run_ts, folder_date)
    bronze = spark.read.option("mergeSchema", True).parquet(wh.bronze)
    bronze.createOrReplaceTempView(BRONZE_VIEW)
    return spark.table(BRONZE_VIEW)


def _land(lines: DataFrame, wh: Warehouse, mode: str, run_ts: dt.datetime, folder_date: str | None) -> None:
    rows, quarantine = feeds.land_bronze(lines, mode, folder_date)
    landed = rows.withColumn("loaded_at", F.lit(run_ts).cast("timestamp"))
    write_mode = "overwrite" if mode == "full" else "append"
    write_table(landed, wh.bronze, write_mode)
    write_table(quarantine.withColumn("loaded_at", F.lit(run_ts).cast("timestamp")), wh.quarantine, write_mode)


def _coverage_row(report: DataFrame, label: str) -> dict:
    row = report.first().asDict()
    row["layer"] = label
    return row


def rebuild_cleaned_table(spark: SparkSession, wh: Warehouse, run_ts: dt.datetime) -> dict:
    """Recreate the cleaned table from bronze with the strict time parser.

    Reports time coverage of the cleaned table before and after and the number of
    kept rows whose time did not parse (left out instead of failing the job). The
    rebuilt rows are staged first, so the old table stays until they are complete.
    """
    from ledgerwatch.operators.cleaning import rebuild_cleaned, timestamp_coverage

    before = _coverage_row(timestamp_coverage(read_cleaned(spark, wh), "cleaned"), "before") if table_exists(
        spark, wh.cleaned) else None
    rows, failures = rebuild_cleaned(spark.read.parquet(wh.bronze), run_ts)
    staging = new_work_dir(spark, "rebuild")
    write_table(rows, staging)
    write_cleaned(_typed(spark.read.parquet(staging), _CLEANED_TYPES), wh)
    after = _coverage_row(timestamp_coverage(read_cleaned(spark, wh), "cleaned"), "after")
    report = {"before": before, "after": after, "unparsed_rows": failures.first()[0]}
    log.info("rebuild of cleaned table: %s", report)
    remove_work_dir(spark, staging)
    return report


def repair_cleaned_table(spark: SparkSession, wh: Warehouse) -> dict:
    """Fill cleaned event times from bronze where the match is unambiguous, rewrite
    the cleaned table and report rows changed, keys left unresolved because bronze
    disagrees, and time coverage before and after."""
    from ledgerwatch.operators.cleaning import repair_timestamps, timestamp_coverage

    cleaned = read_cleaned(spark, wh)
    before = _coverage_row(timestamp_coverage(cleaned, "cleaned"), "before")
    repaired, counts = repair_timestamps(cleaned, spark.read.parquet(wh.bronze))
    staging = new_work_dir(spark, "repair")
    write_table(repaired, staging)
    summary = counts.first().asDict()
    write_cleaned(_typed(spark.read.parquet(staging), _CLEANED_TYPES), wh)
    after = _coverage_row(timestamp_coverage(read_cleaned(spark, wh), "cleaned"), "after")
    report = {"before": before, "after": after, **summary}
    log.info("timestamp repair of cleaned table: %s", report)
    remove_work_dir(spark, staging)
    return report
