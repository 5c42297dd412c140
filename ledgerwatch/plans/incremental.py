"""Incremental maintenance of the fact, pair, computed and serving tables.

Tables are plain date-partitioned Parquet, which has no ``MERGE``. An upsert is
staged: the rows of every touched date folder are rebuilt (kept rows plus new rows)
into a staging folder, then those folders alone are overwritten with
``partitionOverwriteMode=dynamic``. The staging copy cuts the lineage, so a lost executor
never forces the merge to be recomputed from its inputs.

The functions named ``changed_...`` only compute what a table must hold afterwards; those
named ``incremental_...`` also write it.

Two refresh modes exist for features and pairs. ``exact`` recomputes from the earliest
affected day with full look-back, so the result always equals a full build.
``lookback`` reproduces the classic 90-day look-back refresh: windows and pair totals
of the slice are cut off at the slice start and late data older than it is missed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.activity import daily_activity
from ledgerwatch.operators.facts import transaction_fact
from ledgerwatch.operators.pairs import pair_days, pair_summary, summed_pairs
from ledgerwatch.operators.serving import publish_features
from ledgerwatch.operators.windows import customer_features, risk_ratios
from ledgerwatch.schemas import COMPUTED_COLUMNS, DAILY_COLUMNS, PAIR_COLUMNS, SERVING_COLUMNS
from ledgerwatch.session import remove_work_dir
from ledgerwatch.sources.tables import COMPRESSION, staged, table_exists, write_partitioned, write_table

LOOKBACK_DAYS = 90
# Days of history a 90-day window needs before its first day.
WINDOW_HISTORY_DAYS = 89

EXACT = "exact"
LOOKBACK = "lookback"


def merge_upsert(target: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``delta`` replace target rows with the same key; the rest of the target
    stays and new keys are added. Nothing is deleted. A column that only one side has is
    kept and NULL in the other's rows."""
    kept = target.join(delta.select(*keys), keys, "left_anti")
    return kept.unionByName(delta, allowMissingColumns=True)


def _scalar(df: DataFrame, expr):
    return df.agg(expr).first()[0]


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table with the columns of all its files, older or newer."""
    return spark.read.option("mergeSchema", True).parquet(path) if table_exists(spark, path) else None


def _overwrite_dates(staged: DataFrame, path: str, date_col: str, cluster_cols: list[str]) -> None:
    """Overwrite only the date folders present in ``staged`` (already materialised)."""
    write_partitioned(staged, path, date_col, cluster_cols, mode="overwrite", dynamic=True)


def new_since_watermark(source: DataFrame, target: DataFrame | None, column: str = "_ingested_at") -> DataFrame:
    """Source rows strictly newer than the target's newest ``column``; an empty or
    missing target takes every row."""
    if target is None:
        return source
    mark = _scalar(target, F.max(column))
    return source if mark is None else source.filter(F.col(column) > F.lit(mark))


# --------------------------------------------------------------------------- fact


def incremental_fact(spark: SparkSession, fact_path: str, cleaned: DataFrame) -> DataFrame:
    """Upsert cleaned rows ingested after the fact's newest ingestion time; see
    :func:`upsert_facts`."""
    return upsert_facts(spark, fact_path, new_since_watermark(cleaned, read_if_stored(spark, fact_path)))


def changed_facts(target: DataFrame, new_facts: DataFrame) -> DataFrame:
    """What the date folders that ``new_facts`` touch must hold once its rows have replaced
    those with the same transaction key. The key includes the event time, so a key can only
    repeat inside one date folder. Columns added to the table since are kept."""
    dates = [r[0] for r in new_facts.select("feature_date").distinct().collect()]
    touched = target.filter(F.col("feature_date").isin(dates))
    return merge_upsert(touched, new_facts, ["transaction_key"])


def upsert_facts(spark: SparkSession, fact_path: str, rows: DataFrame) -> DataFrame:
    """Merge newly cleaned rows into the fact table.

    The delta becomes fact rows (de-duplicated within itself) that replace target rows
    with the same transaction key; only the feature-date folders the delta touches
    are rewritten. A missing target is a full build. Returns the new fact rows
    (staged).
    """
    target = read_if_stored(spark, fact_path)
    delta, _ = staged(transaction_fact(rows), "fact-delta")
    if target is None:
        write_partitioned(delta, fact_path, "feature_date", ["customer_id", "payment_format"])
        return delta
    merged, folder = staged(changed_facts(target, delta), "fact-merge")
    _overwrite_dates(merged, fact_path, "feature_date", ["customer_id", "payment_format"])
    remove_work_dir(spark, folder)
    return delta


# --------------------------------------------------------------------------- features


def exact_start(target: DataFrame | None, new_facts: DataFrame, newest: dt.date | None = None) -> dt.date | None:
    """Earliest feature date an exact refresh must recompute: the earlier of the
    target's latest date minus 90 days and the earliest date among new facts."""
    if newest is None and target is not None:
        newest = _scalar(target, F.max("feature_date"))
    earliest_new = _scalar(new_facts, F.min("feature_date"))
    if newest is None:
        return None
    candidates = [newest - dt.timedelta(days=LOOKBACK_DAYS)]
    if earliest_new is not None:
        candidates.append(earliest_new)
    return min(candidates)


def recompute_features_from(
    facts: DataFrame, start: dt.date, run_ts, previous: DataFrame | None, daily_columns: Sequence[str] = ()
) -> DataFrame:
    """Computed feature rows dated ``start`` or later, with full-length windows.

    Facts are read from ``start - 89`` so every window is complete. Recency needs each
    account's last active day before that, which comes from ``previous`` (the
    computed table's untouched rows) as one anchor row per account; anchors lie more
    than 89 days before ``start`` and so never enter an output row's window.
    """
    history_start = start - dt.timedelta(days=WINDOW_HISTORY_DAYS)
    daily = daily_activity(facts.filter(F.col("feature_date") >= F.lit(history_start)))
    if previous is not None:
        anchors = (
            previous.filter(F.col("feature_date") < F.lit(history_start))
            .groupBy("customer_id")
            .agg(F.max("feature_date").alias("feature_date"))
        )
        filler = [F.lit(None).cast(t).alias(c) for c, t in daily.dtypes if c not in ("customer_id", "feature_date")]
        daily = daily.unionByName(anchors.select("customer_id", "feature_date", *filler))
    computed = customer_features(daily.select(*DAILY_COLUMNS), run_ts, daily_columns)
    return computed.filter(F.col("feature_date") >= F.lit(start))


def changed_features(
    target: DataFrame | None,
    facts: DataFrame,
    new_facts: DataFrame,
    run_ts: dt.datetime,
    mode: str = EXACT,
    daily_columns: Sequence[str] = (),
) -> tuple[dt.date | None, DataFrame]:
    """The computed feature rows to replace after ``new_facts`` arrived in ``facts``, and
    the first date among them (None for a full build, when the target is empty).

    ``exact``: every row dated on or after :func:`exact_start` is recomputed over all
    facts and replaces its date folder; earlier rows keep their values and stamps, so
    the table equals a full build. ``lookback``: features are recomputed from the
    last 90 days of facts alone and every resulting row is merged.
    """
    newest = _scalar(target, F.max("feature_date")) if target is not None else None
    if newest is None:
        return None, customer_features(daily_activity(facts), run_ts, daily_columns)
    if mode == EXACT:
        start = exact_start(target, new_facts, newest)
        rows = recompute_features_from(facts, start, run_ts, target, daily_columns)
    elif mode == LOOKBACK:
        start = newest - dt.timedelta(days=LOOKBACK_DAYS)
        rows = customer_features(daily_activity(facts.filter(F.col("feature_date") >= F.lit(start))), run_ts, daily_columns)
    else:
        raise ValueError(f"unknown refresh mode {mode!r}")
    return start, rows


def write_features(rows: DataFrame, path: str, dynamic: bool = False, clustered: bool = False, looked_up_by: str | None = None) -> None:
    """Write computed or serving rows by feature date. With ``clustered`` they come from a table
    that was written like this."""
    how = {"compression": COMPRESSION, "derived": risk_ratios(), "clustered": clustered, "looked_up_by": looked_up_by}
    write_partitioned(rows, path, "feature_date", ["customer_id"], dynamic=dynamic, **how)


def incremental_features(
    spark: SparkSession,
    computed_path: str,
    facts: DataFrame,
    new_facts: DataFrame,
    run_ts: dt.datetime,
    mode: str = EXACT,
    daily_columns: Sequence[str] = (),
) -> tuple[dt.date | None, DataFrame]:
    """Refresh the computed feature table by :func:`changed_features`. Returns the first
    rewritten date and the table's rows from then on, ready to publish.

    ``daily_columns`` are daily measures that the table takes on besides its own columns.
    Date folders before the first rewritten one stay as they are and read as NULL there."""
    start, rows = changed_features(read_if_stored(spark, computed_path), facts, new_facts, run_ts, mode, daily_columns)
    rows, folder = staged(rows, "features")
    write_features(rows, computed_path, dynamic=start is not None)
    remove_work_dir(spark, folder)
    stored = read_if_stored(spark, computed_path).select(*[F.col(c).cast(t) for c, t in rows.dtypes])
    return start, stored if start is None else stored.filter(F.col("feature_date") >= F.lit(start))


def incremental_publish(spark: SparkSession, serving_path: str, computed: DataFrame, start: dt.date | None, clustered: bool = False) -> None:
    """Republish serving rows dated ``start`` or later from ``computed`` (the whole
    computed table, or just the rows a refresh rewrote); a ``None`` start (or a
    missing serving table) republishes everything. With ``clustered`` the rows are read from the
    stored computed table, whose layout the serving table then takes over without a shuffle."""
    if start is None or not table_exists(spark, serving_path):
        write_features(publish_features(computed), serving_path, clustered=clustered)
        return
    rows = publish_features(computed.filter(F.col("feature_date") >= F.lit(start)))
    write_features(rows.select(*SERVING_COLUMNS), serving_path, dynamic=True, clustered=clustered)


# --------------------------------------------------------------------------- pairs


_PAIR = ["customer_id", "counterparty_id"]


def changed_pairs(target: DataFrame, stored_days: DataFrame, new_days: DataFrame, dates: list[dt.date], afresh: bool = False) -> DataFrame:
    """The whole pair summary after the facts of ``dates`` have changed.

    ``target`` and ``stored_days`` are the summary and its :func:`pair_days` before the
    change; ``new_days`` holds all pair days of ``dates`` after it. A day that is new to a
    pair is added to its stored summary. Where a stored day has changed or gone, the pair is
    summed up again from its days, as sums and extremes cannot be taken back; only then are
    days other than ``dates`` read, and only from the span in which such pairs were active.
    With ``afresh`` all pairs active on ``dates`` are summed up again, so that it does no harm
    if ``target`` knows some of the change already.
    """
    parts = target.columns
    spark = target.sparkSession
    before = stored_days.filter(F.col("feature_date").isin(dates)).select(*new_days.columns)
    changed = before.unionByName(new_days) if afresh else before.exceptAll(new_days)
    again, folder = staged(changed.select(*_PAIR).distinct(), "changed-pairs")
    added = new_days.join(before, [*_PAIR, "feature_date"], "left_anti")
    if again.isEmpty():
        remove_work_dir(spark, folder)
        return summed_pairs(target.unionByName(added, allowMissingColumns=True).select(*parts))
    span = F.to_date(F.min("first_transaction_at")).alias("first"), F.to_date(F.max("last_transaction_at")).alias("last")
    active = target.join(again, _PAIR, "left_semi").agg(*span).first()
    others = stored_days.filter(~F.col("feature_date").isin(dates) & F.col("feature_date").between(F.lit(active["first"]), F.lit(active["last"])))
    afresh = others.select(*new_days.columns).unionByName(new_days).join(again, _PAIR, "left_semi")
    grown = target.unionByName(added, allowMissingColumns=True).join(again, _PAIR, "left_anti")
    return summed_pairs(grown.unionByName(afresh, allowMissingColumns=True).select(*parts))


def lookback_pairs(target: DataFrame, facts: DataFrame) -> DataFrame:
    """The whole pair summary after pairs active in the last 90 days got the totals of those
    days in place of their lifetime's."""
    start = _scalar(target, F.max(F.to_date("last_transaction_at"))) - dt.timedelta(days=LOOKBACK_DAYS)
    recent = pair_summary(facts.filter(F.col("feature_date") >= F.lit(start)))
    return merge_upsert(target.select(*PAIR_COLUMNS), recent, _PAIR).select(*PAIR_COLUMNS)


def build_pairs(facts: DataFrame, pairs_path: str, days_path: str) -> None:
    """Write the pair summary of all ``facts`` and the pair days it is made of."""
    write_partitioned(pair_days(facts), days_path, "feature_date", _PAIR)
    write_table(summed_pairs(facts.sparkSession.read.parquet(days_path)), pairs_path, sort_cols=_PAIR)


def incremental_pairs(
    spark: SparkSession, pairs_path: str, days_path: str, facts: DataFrame, new_facts: DataFrame, mode: str = EXACT
) -> None:
    """Update the pair summary after ``new_facts`` arrived in ``facts``.

    ``exact`` reads the facts of the dates that have new ones and follows
    :func:`changed_pairs`; ``lookback`` follows :func:`lookback_pairs`. Pair rows move between
    last-activity dates, so the summary is rewritten whole from a staged copy. A run that was
    stopped can be repeated.
    """
    if mode not in (EXACT, LOOKBACK):
        raise ValueError(f"unknown refresh mode {mode!r}")
    target, stored = read_if_stored(spark, pairs_path), read_if_stored(spark, days_path)
    if target is None or mode == EXACT and stored is None:
        build_pairs(facts, pairs_path, days_path)
        return
    if mode == LOOKBACK:
        merged, folder = staged(lookback_pairs(target, facts), "pairs")
        write_table(merged, pairs_path, sort_cols=_PAIR)
        remove_work_dir(spark, folder)
        return
    dates = [r[0] for r in new_facts.select("feature_date").distinct().collect()]
    new_days, days_folder = staged(pair_days(facts.filter(F.col("feature_date").isin(dates))), "pair-days")
    merged, folder = staged(changed_pairs(target, stored, new_days, dates, afresh=True), "pairs")
    _overwrite_dates(new_days, days_path, "feature_date", _PAIR)
    write_table(merged, pairs_path, sort_cols=_PAIR)
    for path in (folder, days_folder):
        remove_work_dir(spark, path)


# --------------------------------------------------------------------------- checks


def lookback_drift_check(a: DataFrame, b: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per feature column: rows matched on (customer_id, feature_date), how many differ
    (one NULL and one not, or doubles beyond a relative tolerance) and keys found on
    one side only. One full outer join and one aggregate."""
    keys = ["customer_id", "feature_date"]
    skip = set(keys) | {"feature_version", "source_model", "feature_created_at"}
    columns = [c for c in COMPUTED_COLUMNS if c not in skip]
    types = dict(a.dtypes)
    left = a.select(*keys, *[F.col(c).alias(f"a_{c}") for c in columns], F.lit(True).alias("_in_a"))
    right = b.select(*keys, *[F.col(c).alias(f"b_{c}") for c in columns], F.lit(True).alias("_in_b"))
    joined = left.join(right, keys, "full_outer")
    both = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()

    def differs(c: str):
        x, y = F.col(f"a_{c}"), F.col(f"b_{c}")
        one_null = x.isNull() != y.isNull()
        if types[c] == "double":
            gap = F.abs(x - y) > F.lit(tolerance) * F.greatest(F.abs(x), F.abs(y), F.lit(1e-300))
            return one_null | F.coalesce(gap, F.lit(False))
        return one_null | F.coalesce(x != y, F.lit(False))

    wide = joined.agg(
        F.count_if(both).cast("long").alias("rows_compared"),
        F.count_if(F.col("_in_b").isNull()).cast("long").alias("only_in_a"),
        F.count_if(F.col("_in_a").isNull()).cast("long").alias("only_in_b"),
        *[F.count_if(both & differs(c)).cast("long").alias(f"d_{c}") for c in columns],
    )
    long = wide.unpivot(
        ["rows_compared", "only_in_a", "only_in_b"], [f"d_{c}" for c in columns], "k", "rows_different"
    )
    return long.select(
        F.substring("k", 3, 1000).alias("column_name"), "rows_compared", "rows_different", "only_in_a", "only_in_b"
    )
