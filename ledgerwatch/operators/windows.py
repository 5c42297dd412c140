"""Trailing calendar-day windows over daily activity and the computed feature table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.schemas import COMPUTED_COLUMNS

FEATURE_VERSION = "1.0"
# Name under which the computed feature table is published to its consumers.
SOURCE_MODEL = "mart_customer_features_gold"

AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "avg": F.avg,
    "max": F.max,
    "min": F.min,
    "count": F.count,
}


def day_number(c: Column | str = "feature_date") -> Column:
    """Days since 1970-01-01; the single order expression every window shares, so all
    frames and the lag land in one ``Window`` operator."""
    return F.unix_date(F.col(c) if isinstance(c, str) else c)


def trailing_days(days: int, partition_col: str = "customer_id") -> Window:
    """The last ``days`` calendar days up to and including the row's day, gaps allowed."""
    if days < 1:
        raise ValueError("a trailing window covers at least one day")
    return Window.partitionBy(partition_col).orderBy(day_number()).rangeBetween(1 - days, 0)


def rolling_window(
    agg: str | Callable[[Column], Column],
    column: str,
    days: int,
    partition_col: str = "customer_id",
) -> Column:
    """Any aggregate of ``column`` over the trailing ``days`` calendar days."""
    fn = AGGREGATES[agg] if isinstance(agg, str) else agg
    return fn(F.col(column)).over(trailing_days(days, partition_col))


def rolling_window_table(daily: DataFrame, measure: str, agg: str, days: int) -> DataFrame:
    """One row per daily row with the windowed aggregate of ``measure`` as a double."""
    value = rolling_window(agg, measure, days)
    return daily.select("customer_id", "feature_date", value.cast("double").alias("window_value"))


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def risk_ratios() -> dict[str, Column]:
    """The features that are ratios of other features of the same row, by name."""
    return {
        "cross_currency_ratio_30d": _ratio(F.col("cross_currency_tx_count_30d"), F.col("tx_count_30d")),
        "cross_currency_ratio_90d": _ratio(F.col("cross_currency_tx_count_90d"), F.col("tx_count_90d")),
        "counterparty_concentration_30d": _ratio(F.col("unique_counterparties_30d"), F.col("tx_count_30d")),
        "amount_max_to_avg_ratio_7d": _ratio(F.col("tx_amount_max_7d"), F.col("tx_amount_avg_7d")),
        "velocity_spike_ratio_7d": _ratio(F.col("tx_count_7d"), F.col("tx_count_30d") / F.lit(30.0)),
    }


def customer_features(daily: DataFrame, run_ts: dt.datetime | Column, daily_columns: Sequence[str] = ()) -> DataFrame:
    """Daily activity to the 34-column computed feature table, followed by any
    ``daily_columns`` that it shall also keep.

    Windows read one row per account and day, so a busy account is as cheap as a quiet
    one here. Rolling averages are means of daily means and rolling ``unique_*``
    values sum daily distinct counts, as the published feature definitions say.
    """
    w7, w30, w90 = trailing_days(7), trailing_days(30), trailing_days(90)
    prev = Window.partitionBy("customer_id").orderBy(day_number())
    stamp = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")
    windowed = daily.select(
        "customer_id",
        "feature_date",
        F.col("tx_count_1d").cast("long").alias("tx_count_1d"),
        (day_number() - F.lag(day_number()).over(prev)).cast("long").alias("days_since_last_tx"),
        *[F.sum("tx_count_1d").over(w).cast("long").alias(f"tx_count_{n}d") for n, w in
          ((7, w7), (30, w30), (90, w90))],
        F.sum("tx_amount_sum_1d").over(w7).alias("tx_amount_sum_7d"),
        F.avg("tx_amount_avg_1d").over(w7).alias("tx_amount_avg_7d"),
        F.max("tx_amount_max_1d").over(w7).alias("tx_amount_max_7d"),
        F.sum("tx_amount_sum_1d").over(w30).alias("tx_amount_sum_30d"),
        F.avg("tx_amount_avg_1d").over(w30).alias("tx_amount_avg_30d"),
        F.max("tx_amount_max_1d").over(w30).alias("tx_amount_max_30d"),
        F.sum("tx_amount_sum_1d").over(w90).alias("tx_amount_sum_90d"),
        F.avg("tx_amount_avg_1d").over(w90).alias("tx_amount_avg_90d"),
        F.max("tx_amount_max_1d").over(w90).alias("tx_amount_max_90d"),
        F.col("unique_counterparties_1d").cast("long").alias("unique_counterparties_1d"),
        F.sum("unique_counterparties_1d").over(w7).cast("long").alias("unique_counterparties_7d"),
        F.sum("unique_counterparties_1d").over(w30).cast("long").alias("unique_counterparties_30d"),
        F.sum("unique_counterparties_1d").over(w90).cast("long").alias("unique_counterparties_90d"),
        F.sum("cross_currency_tx_count_1d").over(w7).cast("long").alias("cross_currency_tx_count_7d"),
        F.sum("cross_currency_tx_count_1d").over(w30).cast("long").alias("cross_currency_tx_count_30d"),
        F.sum("cross_currency_tx_count_1d").over(w90).cast("long").alias("cross_currency_tx_count_90d"),
        F.sum("unique_payment_currencies_1d").over(w30).cast("long").alias(
            "unique_payment_currencies_30d"
        ),
        F.sum("unique_payment_currencies_1d").over(w90).cast("long").alias(
            "unique_payment_currencies_90d"
        ),
        F.sum("unique_payment_formats_1d").over(w90).cast("long").alias("unique_payment_formats_90d"),
        *daily_columns,
    )
    return windowed.select(
        *[c for c in windowed.columns],
        *[ratio.alias(name) for name, ratio in risk_ratios().items()],
        F.lit(FEATURE_VERSION).alias("feature_version"),
        F.lit(SOURCE_MODEL).alias("source_model"),
        stamp.alias("feature_created_at"),
    ).select(*COMPUTED_COLUMNS, *daily_columns)
