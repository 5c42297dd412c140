"""Explainable risk score over serving features and the reports built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.expressions import round_half_up

# Weights of the five clipped signals, in the order of the score's terms.
VELOCITY_WEIGHT = 0.30
CROSS_CURRENCY_WEIGHT = 0.25
AMOUNT_SPIKE_WEIGHT = 0.20
CONCENTRATION_WEIGHT = 0.15
RECENT_SHARE_WEIGHT = 0.10

# Scale at which each signal saturates.
VELOCITY_SATURATION = 10.0
AMOUNT_SPIKE_SATURATION = 8.0
RECENT_SHARE_SCALE = 90.0

# Alert bands: (lower bound, level), highest first; below every bound is "Monitor".
ALERT_LEVELS = [(85.0, "Critical"), (70.0, "High"), (55.0, "Elevated")]
MONITOR = "Monitor"
ALERT_THRESHOLD = 70.0
CRITICAL_THRESHOLD = 85.0

# Explanation texts, tested in this order.
SIGNAL_VELOCITY_FX = "Velocity spike and cross-currency activity"
SIGNAL_LARGE_TX = "Large transaction versus baseline"
SIGNAL_CONCENTRATED = "Concentrated counterparty behaviour"
SIGNAL_DEFAULT = "Monitoring threshold exceeded"

# Rule thresholds of the explanation.
VELOCITY_RULE = 5.0
CROSS_CURRENCY_RULE = 0.25
AMOUNT_SPIKE_RULE = 4.0
CONCENTRATION_RULE = 0.15

RUN_LABELS = ["Latest incremental run", "Previous incremental run"]


def risk_score() -> Column:
    """Weighted sum of five clipped signals on a 0-100 scale, one decimal place.

    Missing ratios count as no signal (concentration as none, i.e. 1). The score is
    NULL when the 90-day count is 0 or NULL, since the recent-share term is undefined.
    """
    v = F.coalesce(F.col("velocity_spike_ratio_7d"), F.lit(0.0))
    x = F.coalesce(F.col("cross_currency_ratio_30d"), F.lit(0.0))
    m = F.coalesce(F.col("amount_max_to_avg_ratio_7d"), F.lit(0.0))
    c = F.coalesce(F.col("counterparty_concentration_30d"), F.lit(1.0))
    recent = F.try_divide(
        F.lit(RECENT_SHARE_SCALE) * F.col("tx_count_7d").cast("double"),
        F.col("tx_count_90d").cast("double"),
    )
    raw = F.lit(100.0) * (
        F.lit(VELOCITY_WEIGHT) * F.least(v / F.lit(VELOCITY_SATURATION), F.lit(1.0))
        + F.lit(CROSS_CURRENCY_WEIGHT) * F.least(x, F.lit(1.0))
        + F.lit(AMOUNT_SPIKE_WEIGHT) * F.least(m / F.lit(AMOUNT_SPIKE_SATURATION), F.lit(1.0))
        + F.lit(CONCENTRATION_WEIGHT) * F.greatest(F.lit(1.0) - F.least(c, F.lit(1.0)), F.lit(0.0))
        + F.lit(RECENT_SHARE_WEIGHT) * F.least(recent, F.lit(1.0))
    )
    rounded = F.least(round_half_up(raw, 1), F.lit(100.0))
    valid = F.col("tx_count_90d").isNotNull() & (F.col("tx_count_90d") != 0)
    return F.when(valid & recent.isNotNull(), rounded).cast("double")


def alert_level(score: Column | str = "risk_score") -> Column:
    """Band a score; NULL falls to the lowest band."""
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    for bound, level in ALERT_LEVELS:
        expr = (F.when(s >= bound, level) if expr is None else expr.when(s >= bound, level))
    return expr.otherwise(MONITOR)


def primary_signal() -> Column:
    """First explanation rule that holds, on unrounded ratios; NULL fails a rule."""
    v, x = F.col("velocity_spike_ratio_7d"), F.col("cross_currency_ratio_30d")
    m, c = F.col("amount_max_to_avg_ratio_7d"), F.col("counterparty_concentration_30d")
    return (
        F.when(F.coalesce((v >= VELOCITY_RULE) & (x >= CROSS_CURRENCY_RULE), F.lit(False)),
               SIGNAL_VELOCITY_FX)
        .when(F.coalesce(m >= AMOUNT_SPIKE_RULE, F.lit(False)), SIGNAL_LARGE_TX)
        .when(F.coalesce(c <= CONCENTRATION_RULE, F.lit(False)), SIGNAL_CONCENTRATED)
        .otherwise(SIGNAL_DEFAULT)
    )


def with_risk(serving: DataFrame) -> DataFrame:
    """Serving rows with score, level and explanation added."""
    return serving.withColumn("risk_score", risk_score()).withColumns(
        {"alert_level": alert_level(), "primary_signal": primary_signal()}
    )


def risk_scores(serving: DataFrame) -> DataFrame:
    """Score, level and explanation of every account-day."""
    return with_risk(serving).select(
        "customer_id", "feature_date", "risk_score", "alert_level", "primary_signal"
    )


def latest_date(serving: DataFrame):
    """The table's latest feature date, as a Python value.

    Only this scalar reaches the driver; filtering on it as a literal lets a
    date-partitioned table be pruned to one folder.
    """
    return serving.agg(F.max("feature_date")).first()[0]


def latest_snapshot(serving: DataFrame) -> DataFrame:
    """Rows on the table's single latest feature date.

    The date is a scalar subquery inside the same plan: nothing round-trips through
    the driver, the subquery's result prunes date partitions of a stored table at run
    time, and over a computed chain adaptive execution reuses the shared stages
    instead of building the chain twice.
    """
    last = serving.select(F.max("feature_date")).scalar()
    return serving.filter(F.col("feature_date") == last)


def top_suspicious_accounts(serving: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring accounts on the latest day, with level, rounded
    ratios and the explanation. A top-k over one day's rows, planned as
    ``TakeOrderedAndProject``; the explanation uses the unrounded ratios."""
    scored = with_risk(latest_snapshot(serving))
    ratios = [
        "velocity_spike_ratio_7d",
        "cross_currency_ratio_30d",
        "amount_max_to_avg_ratio_7d",
        "counterparty_concentration_30d",
    ]
    rounded = scored.select(
        "customer_id",
        "feature_date",
        "risk_score",
        "alert_level",
        *[round_half_up(F.col(c), 2).alias(c) for c in ratios],
        "tx_count_7d",
        "tx_count_90d",
        "days_since_last_tx",
        "primary_signal",
    )
    return rounded.orderBy(
        F.col("risk_score").desc_nulls_last(),
        F.col("velocity_spike_ratio_7d").desc_nulls_last(),
        F.col("tx_count_7d").desc_nulls_last(),
        F.col("customer_id").asc(),
    ).limit(k)


def alert_summary(serving: DataFrame) -> DataFrame:
    """Cumulative alert counts, maximum and mean score on the latest day."""
    scored = with_risk(latest_snapshot(serving))
    s = F.col("risk_score")
    return scored.agg(
        F.max("feature_date").alias("latest_feature_date"),
        F.count_if(s >= CRITICAL_THRESHOLD).cast("long").alias("critical_alerts"),
        F.count_if(s >= ALERT_THRESHOLD).cast("long").alias("active_alerts"),
        F.count_if(s >= ALERT_LEVELS[-1][0]).cast("long").alias("monitored_accounts"),
        F.max(s).alias("max_risk_score"),
        round_half_up(F.avg(s), 1).alias("avg_risk_score"),
    )


def active_alerts(top_accounts: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` live alerts from the top accounts scoring at least 70, in their
    order, with a severity and a readable message."""
    order = [
        F.col("risk_score").desc_nulls_last(),
        F.col("velocity_spike_ratio_7d").desc_nulls_last(),
        F.col("tx_count_7d").desc_nulls_last(),
        F.col("customer_id").asc(),
    ]
    live = top_accounts.filter(F.col("risk_score") >= ALERT_THRESHOLD)
    ranked = live.withColumn("alert_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    ratio = F.col("cross_currency_ratio_30d")
    ratio_text = F.when(ratio.isNull(), F.lit("nan")).otherwise(F.format_string("%.2f", ratio))
    message = F.concat(
        F.col("alert_level"),
        F.lit(" | score "),
        F.format_string("%.1f", F.col("risk_score")),
        F.lit(" — Customer "),
        F.col("customer_id"),
        F.lit(" on "),
        F.date_format("feature_date", "yyyy-MM-dd"),
        F.lit(": "),
        F.col("primary_signal"),
        F.lit(". 7d activity="),
        F.format_number(F.col("tx_count_7d"), 0),
        F.lit(", cross-currency ratio 30d="),
        ratio_text,
        F.lit("."),
    )
    return ranked.filter(F.col("alert_rank") <= k).select(
        "alert_rank",
        "customer_id",
        F.when(F.col("risk_score") >= CRITICAL_THRESHOLD, "error").otherwise("warning").alias("severity"),
        message.alias("message"),
    )


def most_active_account(serving: DataFrame) -> str | None:
    """The account with the most serving rows, ties to the smallest id. One row of a
    per-account count reaches the driver."""
    counts = serving.groupBy("customer_id").agg(F.count(F.lit(1)).alias("days"))
    top = counts.orderBy(F.col("days").desc(), F.col("customer_id").asc()).limit(1).collect()
    return top[0].customer_id if top else None


def account_behaviour_history(serving: DataFrame, customer_id: str) -> DataFrame:
    """One account's scored history in date order. The id is compared as a value."""
    rows = with_risk(serving.filter(F.col("customer_id") == F.lit(customer_id)))
    return rows.select(
        "feature_date",
        "tx_count_7d",
        round_half_up(F.col("tx_count_90d") / F.lit(90.0) * F.lit(7.0), 2).alias(
            "tx_count_90d_baseline_7d"
        ),
        "tx_amount_sum_7d",
        round_half_up(F.col("tx_amount_sum_90d") / F.lit(90.0) * F.lit(7.0), 2).alias(
            "tx_amount_90d_baseline_7d"
        ),
        "cross_currency_ratio_30d",
        "velocity_spike_ratio_7d",
        "risk_score",
    ).orderBy("feature_date")


def labelled_days(fact: DataFrame) -> DataFrame:
    """Account-days with at least one fact labelled as laundering."""
    return (
        fact.filter(F.col("is_laundering") == 1)
        .select("customer_id", "feature_date")
        .distinct()
        .withColumn("labelled", F.lit(True))
    )


def alert_precision_at_k(labelled: DataFrame, k: int = 20) -> DataFrame:
    """Per day, how many of the ``k`` highest-scored accounts carry a laundering label, as
    a share of them, beside the share among all accounts that a random choice would reach.

    Takes serving rows with score and ``labelled`` (see :func:`scored_with_labels`). The
    rank is cut at ``k`` before the shuffle, so a day may hold any number of accounts.
    """
    order = Window.partitionBy("feature_date").orderBy(
        F.col("risk_score").desc_nulls_last(),
        round_half_up(F.col("velocity_spike_ratio_7d"), 2).desc_nulls_last(),
        F.col("tx_count_7d").desc_nulls_last(),
        F.col("customer_id").asc(),
    )
    top = labelled.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)
    top = top.groupBy("feature_date").agg(
        F.count(F.lit(1)).alias("top_accounts"), F.count_if("labelled").alias("labelled_top_accounts")
    )
    everyone = labelled.groupBy("feature_date").agg(F.avg(F.col("labelled").cast("double")).alias("labelled_share"))
    return top.join(everyone, "feature_date").select(
        "feature_date",
        "top_accounts",
        "labelled_top_accounts",
        (F.col("labelled_top_accounts") / F.col("top_accounts")).alias("precision_at_k"),
        "labelled_share",
    )


def scored_with_labels(serving: DataFrame, fact: DataFrame) -> DataFrame:
    """The columns that rank an account-day, and whether it carried a labelled transfer."""
    ranked = with_risk(serving).select("customer_id", "feature_date", "risk_score", "velocity_spike_ratio_7d", "tx_count_7d")
    joined = ranked.join(labelled_days(fact), ["customer_id", "feature_date"], "left")
    return joined.withColumn("labelled", F.coalesce("labelled", F.lit(False)))


def alert_backtest(scores: DataFrame, fact: DataFrame) -> DataFrame:
    """Per alert level, scored account-days and how many carried a labelled transfer.

    The labelled days are a distinct (account, day) list, joined to the scores on
    their key; both sides are hash-partitioned on it.
    """
    joined = scores.join(labelled_days(fact), ["customer_id", "feature_date"], "left")
    counts = joined.groupBy("alert_level").agg(
        F.count(F.lit(1)).cast("long").alias("account_days"),
        F.count_if(F.col("labelled")).cast("long").alias("labelled_days"),
    )
    spark = scores.sparkSession
    levels = spark.createDataFrame(
        [(lvl,) for _, lvl in ALERT_LEVELS] + [(MONITOR,)], "alert_level string"
    )
    out = levels.join(counts, "alert_level", "left").select(
        "alert_level",
        F.coalesce("account_days", F.lit(0)).cast("long").alias("account_days"),
        F.coalesce("labelled_days", F.lit(0)).cast("long").alias("labelled_days"),
    )
    return out.withColumn(
        "labelled_share",
        F.try_divide(F.col("labelled_days").cast("double"), F.col("account_days").cast("double")),
    )


def scores_in_dollars(serving: DataFrame, in_dollars: DataFrame) -> DataFrame:
    """Amount features and scores of serving rows whose amounts are in dollars, beside the
    score of the same account-day from unconverted amounts."""
    keys = ["customer_id", "feature_date"]
    amounts = [c for c in in_dollars.columns if "amount" in c]
    scored = in_dollars.select(*keys, *amounts, risk_score().alias("risk_score"))
    plain = serving.select(*keys, risk_score().alias("unconverted_risk_score"))
    return scored.join(plain, keys).select(*keys, *amounts, "risk_score", alert_level("risk_score").alias("alert_level"), "unconverted_risk_score")
