"""Refresh-run audits read from the serving table's ``feature_created_at`` stamps.

A run is a distinct stamp. Merges overwrite stamps, so a run whose rows were all
rewritten later leaves no trace, and the "previous" run is only what survives of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.facts import bronze_fact_day
from ledgerwatch.operators.scoring import RUN_LABELS
from ledgerwatch.plans.incremental import LOOKBACK_DAYS


def replay_runs(bronze: DataFrame, stored_until: dt.date | None = None) -> DataFrame:
    """The runs of a full load and one daily refresh per folder, in order: (``folder``,
    ``run_ts``, ``start``), where a run rewrites all feature rows dated ``start`` or later.

    A daily run starts at its earliest new fact or 90 days before the newest feature then
    stored, whichever is earlier. ``stored_until`` is the newest feature date before the
    first of the runs, if ``bronze`` does not hold all rows. One aggregate gives all.
    """
    day = bronze_fact_day()
    runs = bronze.groupBy(F.regexp_extract("source_file", r"^partitions/([^/]+)/", 1).alias("folder")).agg(
        F.max(F.col("loaded_at").cast("timestamp")).alias("run_ts"), F.min(day).alias("first"), F.max(day).alias("last")
    )
    stored = F.max("last").over(Window.orderBy("folder").rowsBetween(Window.unboundedPreceding, -1))
    stored = F.greatest(stored, F.lit(stored_until).cast("date"))
    start = F.least("first", F.date_sub(stored, LOOKBACK_DAYS))
    return runs.select("folder", "run_ts", F.when(F.col("folder") != "", start).alias("start"))


def stamped_by_runs(features: DataFrame, runs: DataFrame) -> DataFrame:
    """Feature rows, each stamped by the last of the :func:`replay_runs` that rewrote its
    date."""
    days = features.select("feature_date").distinct()
    reached = days.join(runs, F.col("start").isNull() | (F.col("start") <= F.col("feature_date")))
    stamps = reached.groupBy("feature_date").agg(F.max_by("run_ts", "folder").alias("stamp"))
    return features.join(stamps, "feature_date").withColumn("feature_created_at", F.col("stamp")).select(*features.columns)


def stamped_by_replay(serving: DataFrame, bronze: DataFrame) -> DataFrame:
    """The serving table as a replay of all daily folders leaves it. Needs no replay, since
    a daily refresh leaves the same features as a full build."""
    return stamped_by_runs(serving, replay_runs(bronze))


def recent_runs(serving: DataFrame, keep: int = 2) -> DataFrame:
    """The ``keep`` newest runs: rows and customers they left stamped and the dates
    they span. The per-run aggregate holds one row per surviving run, so the final
    ranking runs over a handful of rows."""
    per_run = serving.groupBy(F.col("feature_created_at").alias("run_ts")).agg(
        F.count(F.lit(1)).cast("long").alias("rows_touched"),
        F.count_distinct("customer_id").cast("long").alias("customers_touched"),
        F.min("feature_date").alias("min_feature_date"),
        F.max("feature_date").alias("max_feature_date"),
        F.count_distinct("feature_date").cast("long").alias("affected_days"),
    )
    ranked = per_run.withColumn("run_rank", F.dense_rank().over(Window.orderBy(F.col("run_ts").desc())).cast("int"))
    return ranked.filter(F.col("run_rank") <= keep).select(
        "run_rank", "run_ts", "rows_touched", "customers_touched", "min_feature_date", "max_feature_date",
        "affected_days",
    )


def run_footprint(serving: DataFrame) -> DataFrame:
    """Rows and customers per feature date left stamped by each of the two newest runs.

    The two run stamps are a two-row table, broadcast into the join.
    """
    runs = recent_runs(serving).select(
        F.col("run_ts").alias("feature_created_at"),
        F.when(F.col("run_rank") == 1, RUN_LABELS[0]).otherwise(RUN_LABELS[1]).alias("run_label"),
    )
    joined = serving.join(F.broadcast(runs), "feature_created_at")
    return joined.groupBy("run_label", "feature_date").agg(
        F.count(F.lit(1)).cast("long").alias("rows_touched"),
        F.count_distinct("customer_id").cast("long").alias("customers_touched"),
    )


def footprint_delta(footprint: DataFrame) -> DataFrame:
    """Rows each of the two runs touched per feature date and the net change."""
    wide = footprint.groupBy("feature_date").pivot("run_label", RUN_LABELS).agg(F.sum("rows_touched"))
    latest = F.coalesce(F.col(f"`{RUN_LABELS[0]}`"), F.lit(0)).cast("long")
    previous = F.coalesce(F.col(f"`{RUN_LABELS[1]}`"), F.lit(0)).cast("long")
    return wide.select(
        "feature_date",
        latest.alias("latest_rows"),
        previous.alias("previous_rows"),
        (latest - previous).alias("delta_rows"),
    )


def run_delta(runs: DataFrame) -> DataFrame:
    """Change in rows and customers between the latest and previous run, absolute and
    in percent; empty when fewer than two runs remain."""

    def pick(rank: int, c: str):
        return F.max(F.when(F.col("run_rank") == rank, F.col(c)))

    one = runs.agg(
        pick(1, "run_ts").alias("latest_run_ts"),
        pick(2, "run_ts").alias("previous_run_ts"),
        pick(1, "rows_touched").alias("r1"),
        pick(2, "rows_touched").alias("r2"),
        pick(1, "customers_touched").alias("c1"),
        pick(2, "customers_touched").alias("c2"),
    ).filter(F.col("previous_run_ts").isNotNull())

    def pct(delta, base):
        return F.try_divide(delta.cast("double") * F.lit(100.0), F.when(base != 0, base.cast("double")))

    rows_delta = (F.col("r1") - F.col("r2")).cast("long")
    cust_delta = (F.col("c1") - F.col("c2")).cast("long")
    return one.select(
        "latest_run_ts",
        "previous_run_ts",
        rows_delta.alias("rows_delta"),
        pct(rows_delta, F.col("r2")).alias("rows_delta_pct"),
        cust_delta.alias("customers_delta"),
        pct(cust_delta, F.col("c2")).alias("customers_delta_pct"),
    )


def largest_daily_changes(delta: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` feature dates whose footprint changed most between the two runs."""
    return delta.orderBy(F.abs("delta_rows").desc(), F.col("feature_date").desc()).limit(k)
