"""Profiles, data-quality checks and quick looks at the pipeline's tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.expressions import event_time_from_text
from ledgerwatch.schemas import (
    COMPUTED_COLUMNS,
    KEY_COLUMNS,
    METADATA_COLUMNS,
    SERVING_COLUMNS,
)

# Fact columns shown on the NULL-rate panel.
NULL_RATE_COLUMNS = [
    "customer_id",
    "counterparty_id",
    "amount",
    "event_time",
    "feature_date",
    "is_laundering",
    "payment_format",
    "payment_currency",
    "receiving_currency",
]

# Display names of the three layers in the row-count report.
LAYER_NAMES = ["Silver (transaction)", "Gold Compute (~40 cols)", "Gold Serving (~25 cols)"]

# Serving features of the correlation review, in display order.
CORRELATION_FEATURES = [
    "tx_count_7d",
    "tx_count_30d",
    "tx_count_90d",
    "tx_amount_sum_7d",
    "tx_amount_avg_7d",
    "tx_amount_max_7d",
    "tx_amount_sum_30d",
    "tx_amount_avg_30d",
    "tx_amount_sum_90d",
    "tx_amount_avg_90d",
    "unique_counterparties_7d",
    "unique_counterparties_30d",
    "unique_counterparties_90d",
    "cross_currency_ratio_30d",
    "cross_currency_ratio_90d",
    "counterparty_concentration_30d",
    "amount_max_to_avg_ratio_7d",
    "velocity_spike_ratio_7d",
    "days_since_last_tx",
]


def fact_stats(fact: DataFrame) -> DataFrame:
    """Rows, distinct parties, date range, mean and spread of the amount."""
    return fact.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_distinct("customer_id").cast("long").alias("unique_customers"),
        F.count_distinct("counterparty_id").cast("long").alias("unique_counterparties"),
        F.min("feature_date").alias("min_date"),
        F.max("feature_date").alias("max_date"),
        F.avg("amount").alias("avg_amount"),
        F.stddev_samp("amount").alias("std_amount"),
    )


def fact_stats_approx(fact: DataFrame, rsd: float = 0.005) -> DataFrame:
    """The fact profile with HyperLogLog++ distinct counts: one pass, no shuffle of
    ids, fixed memory per task whatever the number of accounts."""
    return fact.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_unique_customers"),
        F.approx_count_distinct("counterparty_id", rsd).cast("long").alias(
            "approx_unique_counterparties"
        ),
        F.min("feature_date").alias("min_date"),
        F.max("feature_date").alias("max_date"),
        F.avg("amount").alias("avg_amount"),
        F.stddev_samp("amount").alias("std_amount"),
    )


def feature_stats(serving: DataFrame) -> DataFrame:
    """Rows, distinct accounts and date range of the serving table."""
    return serving.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_distinct("customer_id").cast("long").alias("unique_customers"),
        F.min("feature_date").alias("min_date"),
        F.max("feature_date").alias("max_date"),
    )


def fact_null_rates(fact: DataFrame) -> DataFrame:
    """NULL share of nine fact columns from a single scan, unpivoted to rows."""
    total = F.count(F.lit(1))
    wide = fact.agg(
        *[
            F.try_divide(F.count_if(F.col(c).isNull()).cast("double"), total.cast("double")).alias(c)
            for c in NULL_RATE_COLUMNS
        ]
    )
    return wide.unpivot([], NULL_RATE_COLUMNS, "col", "null_rate")


def layer_row_counts(fact: DataFrame, computed: DataFrame, serving: DataFrame) -> DataFrame:
    """Row counts of the three layers and the fact's size over each."""
    counts = (
        fact.agg(F.lit(LAYER_NAMES[0]).alias("layer"), F.count(F.lit(1)).alias("row_count"))
        .unionByName(
            computed.agg(F.lit(LAYER_NAMES[1]).alias("layer"), F.count(F.lit(1)).alias("row_count"))
        )
        .unionByName(
            serving.agg(F.lit(LAYER_NAMES[2]).alias("layer"), F.count(F.lit(1)).alias("row_count"))
        )
    )
    fact_rows = F.first(F.when(F.col("layer") == LAYER_NAMES[0], F.col("row_count")), True).over(
        Window.partitionBy(F.lit(1))
    )
    return counts.select(
        "layer",
        F.col("row_count").cast("long").alias("row_count"),
        F.try_divide(fact_rows.cast("double"), F.col("row_count").cast("double")).alias(
            "reduction_vs_fact"
        ),
    )


def layer_profile(layers: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Column names and types in order, column count and row count per layer.

    The schema is read from each frame's metadata; only the row counts run jobs.
    """
    spark = next(iter(layers.values()))[0].sparkSession
    rows = []
    for name, (df, columns) in layers.items():
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        for pos, col in enumerate(columns, start=1):
            rows.append((name, pos, col, types[col], len(columns)))
    schema_rows = spark.createDataFrame(
        rows,
        "layer string, column_position int, column_name string, data_type string, column_count int",
    )
    counts = None
    for name, (df, _) in layers.items():
        one = df.agg(F.lit(name).alias("layer"), F.count(F.lit(1)).cast("long").alias("row_count"))
        counts = one if counts is None else counts.unionByName(one)
    return schema_rows.join(F.broadcast(counts), "layer").select(
        "layer", "column_position", "column_name", "data_type", "column_count", "row_count"
    )


def check_not_null(table: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Failing-row counts of not-NULL tests, all columns of one table in one scan."""
    wide = table.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    return wide.unpivot([], columns, "column_name", "failures").select(
        F.lit(table_name).alias("table_name"),
        F.lit("not_null").alias("test_name"),
        "column_name",
        "failures",
    )


def check_unique(table: DataFrame, table_name: str, column: str) -> DataFrame:
    """Number of values of ``column`` that occur more than once."""
    dupes = table.groupBy(column).count().filter(F.col("count") > 1)
    return dupes.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(table_name).alias("table_name"),
        F.lit("unique").alias("test_name"),
        F.lit(column).alias("column_name"),
        "failures",
    )


def schema_tests(
    fact: DataFrame, pairs: DataFrame, computed: DataFrame, serving: DataFrame
) -> DataFrame:
    """The thirteen schema tests: six not-NULL columns and a unique key on the fact,
    both keys of pairs, computed and serving."""
    results = (
        check_not_null(
            fact,
            "fact",
            ["transaction_key", "customer_id", "counterparty_id", "amount", "event_time", "feature_date"],
        )
        .unionByName(check_unique(fact, "fact", "transaction_key"))
        .unionByName(check_not_null(pairs, "pairs", ["customer_id", "counterparty_id"]))
        .unionByName(check_not_null(computed, "computed", KEY_COLUMNS))
        .unionByName(check_not_null(serving, "serving", KEY_COLUMNS))
    )
    return results.withColumn("passed", F.col("failures") == 0)


class SchemaTestError(AssertionError):
    """Raised when a table fails a schema test before it is published."""


def assert_tests_pass(results: DataFrame) -> None:
    """Fail when any test has failures. Only the failing rows (at most thirteen)
    reach the driver."""
    failed = results.filter(~F.col("passed")).collect()
    if failed:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.test_name}: {r.failures}" for r in failed)
        raise SchemaTestError(f"schema tests failed: {detail}")


def preview_rows(table: DataFrame, n: int = 5, with_timestamp: str | None = None) -> DataFrame:
    """Any ``n`` rows of a table for a quick look; with ``with_timestamp`` only rows
    where that column holds a value (not NULL, not blank text)."""
    if with_timestamp is not None:
        c = F.col(with_timestamp)
        present = c.isNotNull()
        if dict(table.dtypes)[with_timestamp] == "string":
            present = present & (F.trim(c) != "")
        table = table.filter(present)
    return table.limit(n)


def fact_preview(fact: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` fact rows, for a quick look."""
    return preview_rows(fact, n)


def fact_sample(fact: DataFrame, fraction: float = 0.001, seed: int = 42) -> DataFrame:
    """Bernoulli sample keyed on the transaction key.

    Each row is kept when a seeded hash of its key falls below the rate, so the
    sample is the same for the same seed whatever the storage order or partitioning,
    which ``DataFrame.sample`` does not promise.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    bucket = F.xxhash64(F.col("transaction_key"), F.lit(seed))
    # xxhash64 is uniform over the signed 64-bit range; map it to [0, 1).
    unit = (bucket.cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return fact.filter(unit < F.lit(fraction))


# Rows whose moments are taken together, so a task holds no more than these at a time.
MOMENT_ROWS = 100_000


def _partial_moments(k: int):
    """Pairwise-complete moments of ``k`` columns over blocks of rows.

    For every ordered pair (a, b), over the block's rows where both are present:
    the row count, both means, both sums of squared deviations and the sum of
    cross-deviations. Values are centred on the block's column means before the
    matrix products, which keeps the sums numerically stable. A block emits k^2 rows.
    """
    def run(batches):
        held, rows = [], 0
        for pdf in batches:
            held.append(pdf.to_numpy(dtype="float64", na_value=np.nan))
            rows += len(pdf)
            if rows >= MOMENT_ROWS:
                yield moments(np.concatenate(held))
                held, rows = [], 0
        yield moments(np.concatenate(held or [np.zeros((0, k))]))

    def moments(x):
        rows = float(x.shape[0])
        m = (~np.isnan(x)).astype("float64")
        with np.errstate(invalid="ignore", divide="ignore"):
            centre = np.nan_to_num(np.nansum(x, axis=0) / m.sum(axis=0))
        v = np.where(m > 0, x - centre, 0.0)
        n = m.T @ m
        s = v.T @ m
        q = (v * v).T @ m
        p = v.T @ v
        with np.errstate(invalid="ignore", divide="ignore"):
            shift_a = np.where(n > 0, s / n, 0.0)
        shift_b = shift_a.T
        a, b = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        return pd.DataFrame(
            {
                "a": a.ravel().astype("int32"),
                "b": b.ravel().astype("int32"),
                "rows": np.full(k * k, rows),
                "n": n.ravel(),
                "mean_a": (centre[a] + shift_a).ravel(),
                "mean_b": (centre[b] + shift_b).ravel(),
                "m2_a": (q - s * shift_a).ravel(),
                "m2_b": (q.T - s.T * shift_b).ravel(),
                "c_ab": (p - s * shift_b).ravel(),
            }
        )

    return run


def pairwise_moments(df: DataFrame, features: list[str]) -> DataFrame:
    """Pairwise-complete moments of every ordered feature pair over the whole table.

    One scan: tasks emit partial moments block by block (numpy over Arrow batches) and a grouped
    sum merges them with the parallel-variance formulas, so nothing whole reaches one
    task or the driver. Columns: feature_a, feature_b, rows (table rows), n (rows
    where both are present), mean_a, mean_b, m2_a, m2_b (sums of squared deviations)
    and c_ab (sum of cross-deviations).
    """
    k = len(features)
    values = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)])
    partial_schema = (
        "a int, b int, rows double, n double, mean_a double, mean_b double, "
        "m2_a double, m2_b double, c_ab double"
    )
    n, ma, mb = F.col("n"), F.col("mean_a"), F.col("mean_b")
    merged = values.mapInPandas(_partial_moments(k), partial_schema).groupBy("a", "b").agg(
        F.sum("rows").alias("rows"),
        F.sum(n).alias("n"),
        F.sum(n * ma).alias("s_a"),
        F.sum(n * mb).alias("s_b"),
        F.sum(n * ma * ma).alias("ss_a"),
        F.sum(n * mb * mb).alias("ss_b"),
        F.sum(n * ma * mb).alias("ss_ab"),
        F.sum("m2_a").alias("w_a"),
        F.sum("m2_b").alias("w_b"),
        F.sum("c_ab").alias("w_ab"),
    )
    total = F.col("n")
    mean_a = F.try_divide(F.col("s_a"), total)
    mean_b = F.try_divide(F.col("s_b"), total)
    names = F.array(*[F.lit(c) for c in features])
    return merged.select(
        F.element_at(names, F.col("a") + 1).alias("feature_a"),
        F.element_at(names, F.col("b") + 1).alias("feature_b"),
        F.col("rows"),
        total.alias("n"),
        mean_a.alias("mean_a"),
        mean_b.alias("mean_b"),
        (F.col("w_a") + F.col("ss_a") - total * mean_a * mean_a).alias("m2_a"),
        (F.col("w_b") + F.col("ss_b") - total * mean_b * mean_b).alias("m2_b"),
        (F.col("w_ab") + F.col("ss_ab") - total * mean_a * mean_b).alias("c_ab"),
    )


def _spread(m2: str, mean: str) -> F.Column:
    # A spread below this share of the mean square is rounding noise of a constant.
    scale = F.col(mean) * F.col(mean) + F.lit(1e-300)
    return F.col(m2) / F.col("n") > F.lit(1e-12) * scale


def _correlation_from_moments(moments: DataFrame) -> DataFrame:
    r = F.when(
        (F.col("n") >= 2) & _spread("m2_a", "mean_a") & _spread("m2_b", "mean_b"),
        F.col("c_ab") / F.sqrt(F.col("m2_a") * F.col("m2_b")),
    )
    return moments.select(
        "feature_a", "feature_b", F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)).alias("correlation")
    )


def _pairwise_correlations(df: DataFrame, features: list[str]) -> DataFrame:
    """Sample Pearson r of every ordered pair over rows where both are present; NULL
    for fewer than two rows or a column constant over them."""
    return _correlation_from_moments(pairwise_moments(df, features))


def _explained(shared: np.ndarray) -> list[float | None]:
    """Per feature the share of its variance that the others explain, from the matrix of
    summed cross-deviations. Features without variance are NULL and explain nothing.

    The others are taken in by pivoted Cholesky steps: each takes the one with most variance
    left, scaled, and removes what it explains from all. Features that add only rounding noise
    are not taken, so exact sums and copies among them do no harm.
    """
    spread = np.sqrt(np.diag(shared))
    found: list[float | None] = []
    for k in range(len(shared)):
        if not spread[k]:
            found.append(None)
            continue
        rest = shared / np.where(spread, spread, 1.0) / np.where(spread, spread, 1.0)[:, None]
        free = (spread > 0) & (np.arange(len(shared)) != k)
        while free.any():
            pivot = int(np.argmax(np.where(free, np.diag(rest), -1.0)))
            if rest[pivot, pivot] < 1e-10:
                break
            rest = rest - np.outer(rest[:, pivot], rest[pivot]) / rest[pivot, pivot]
            free[pivot] = False
        found.append(float(min(max(1.0 - rest[k, k], 0.0), 1.0)))
    return found


def feature_redundancy(serving: DataFrame, features: list[str] | None = None, redundant_from: float = 0.9) -> DataFrame:
    """Per serving feature the share of its variance that the best linear combination of all
    others explains, and whether that makes it redundant. Correlation of pairs misses a feature
    that is, say, the sum of three others.

    Counts and amounts enter as logarithms, since a few huge accounts would otherwise decide
    everything. Only rows with all features count. Tasks add up cross-deviations from the means;
    what reaches the driver has one number per pair of features.
    """
    features = features or CORRELATION_FEATURES
    logged = [F.log(F.col(c).cast("double")) if c.startswith(("tx_", "unique_")) else F.col(c).cast("double") for c in features]
    rows = serving.select(*[x.alias(f"x{k}") for k, x in enumerate(logged)]).dropna()
    head = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in rows.columns]).first()
    shared = np.zeros((len(features), len(features)))
    if head[0] >= 2:
        means = np.array(head[1:], float)

        def products(batches):
            total = np.zeros((len(means), len(means)))
            for batch in batches:
                away = batch.to_numpy(float) - means
                total += away.T @ away
            a, b = np.indices(total.shape, dtype="int32")
            yield pd.DataFrame({"a": a.ravel(), "b": b.ravel(), "total": total.ravel()})

        for row in rows.mapInPandas(products, "a int, b int, total double").groupBy("a", "b").agg(F.sum("total").alias("total")).collect():
            shared[row.a, row.b] = row.total
        # A spread below this share of the mean square is rounding noise of a constant.
        constant = np.diag(shared) / head[0] <= 1e-12 * (means**2 + 1e-300)
        shared[constant] = shared[:, constant] = 0.0
    shares = _explained(shared)
    table = [(c, share, share is not None and share >= redundant_from) for c, share in zip(features, shares, strict=True)]
    return serving.sparkSession.createDataFrame(table, "feature string, explained_share double, redundant boolean")


def feature_correlation(serving: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Pearson matrix of the serving features over the whole table, as (a, b, r) rows.
    One scan computes every pair's moments, so the cost grows with rows, not pairs."""
    return _pairwise_correlations(serving, features or CORRELATION_FEATURES)


def feature_selection_audit(
    computed: DataFrame,
    low_variance_threshold: float = 1e-8,
    high_correlation_threshold: float = 0.95,
    high_null_threshold: float = 0.30,
) -> DataFrame:
    """Per computed feature: NULL share, variance, strongest correlate and flags.

    All statistics come from one pass of pairwise moments: the diagonal gives each
    feature's non-NULL count and spread, the off-diagonal its correlations.
    """
    features = [c for c in COMPUTED_COLUMNS if c not in KEY_COLUMNS + METADATA_COLUMNS]
    moments = pairwise_moments(computed, features)
    per_feature = Window.partitionBy("feature_a")
    diag = F.col("feature_a") == F.col("feature_b")
    r = _correlation_from_moments(moments.select("*")).select(
        "feature_a", "feature_b", F.abs("correlation").alias("abs_r")
    )
    stats = moments.join(r, ["feature_a", "feature_b"])
    stats = stats.select(
        F.col("feature_a").alias("feature"),
        "feature_b",
        "abs_r",
        diag.alias("_diag"),
        F.max(F.when(diag, F.try_divide(F.col("rows") - F.col("n"), F.col("rows")))).over(
            per_feature
        ).alias("null_rate"),
        F.max(F.when(diag & (F.col("n") >= 2), F.col("m2_a") / (F.col("n") - 1))).over(
            per_feature
        ).alias("variance"),
    )
    best = Window.partitionBy("feature").orderBy(
        F.col("_diag").asc(), F.col("abs_r").desc_nulls_last(), F.col("feature_b").asc()
    )
    top = stats.withColumn("_r", F.row_number().over(best)).filter(F.col("_r") == 1)
    defined = ~F.col("_diag") & F.col("abs_r").isNotNull()
    return top.select(
        "feature",
        "null_rate",
        "variance",
        F.when(defined, F.col("feature_b")).alias("most_correlated_with"),
        F.when(defined, F.col("abs_r")).alias("max_abs_correlation"),
        (F.col("null_rate") > high_null_threshold).alias("high_null"),
        F.coalesce(F.col("variance") < low_variance_threshold, F.lit(True)).alias("low_variance"),
        F.coalesce(
            F.when(defined, F.col("abs_r")) > high_correlation_threshold, F.lit(False)
        ).alias("high_correlation"),
        F.col("feature").isin(*SERVING_COLUMNS).alias("published"),
    )


def amount_quantiles_approx(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th amount percentiles per format and currency.

    ``percentile_approx`` merges fixed-size quantile sketches map-side, so a group
    holding a third of all rows costs no more shuffle than a small one.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return fact.groupBy("payment_format", "payment_currency").agg(
        F.count(F.lit(1)).cast("long").alias("tx_count"), q.alias("_q")
    ).select(
        "payment_format",
        "payment_currency",
        "tx_count",
        F.col("_q")[0].alias("p50_amount"),
        F.col("_q")[1].alias("p90_amount"),
        F.col("_q")[2].alias("p99_amount"),
    )


def busiest_senders_approx(fact: DataFrame, share: float = 0.0045) -> DataFrame:
    """Senders with more than ``share`` of all facts: the hot keys of partitioned work.

    Counting per sender combines map-side, so each task ships one partial count per
    sender it saw and the hot keys cost nothing extra; the counts are exact, which is
    within any error bound. The grand total is a scalar subquery over the same counts.
    """
    per_sender = fact.groupBy("customer_id").agg(F.count(F.lit(1)).alias("est_tx_count"))
    total = per_sender.select(F.sum("est_tx_count")).scalar()
    return per_sender.filter(F.col("est_tx_count") > total * F.lit(share)).select(
        "customer_id", F.col("est_tx_count").cast("long").alias("est_tx_count")
    )


def late_arrivals_report(bronze: DataFrame) -> DataFrame:
    """Per daily drop folder: rows, unparsed times, late rows, how late, and rows older
    than a 90-day lookback. Repeats count."""
    folder = F.regexp_extract("source_file", r"^partitions/(\d{4}-\d{2}-\d{2})/", 1)
    rows = bronze.filter(F.col("source_file").startswith("partitions/")).select(
        F.try_to_date(F.nullif(folder, F.lit("")), "yyyy-MM-dd").alias("folder_date"),
        F.to_date(event_time_from_text("timestamp")).alias("event_date"),
    ).filter(F.col("folder_date").isNotNull())
    late = F.datediff("folder_date", "event_date")
    return rows.groupBy("folder_date").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_if(F.col("event_date").isNull()).cast("long").alias("unparsed_rows"),
        F.count_if(late > 0).cast("long").alias("late_rows"),
        F.max(F.when(late > 0, late)).cast("int").alias("max_days_late"),
        F.count_if(late > 90).cast("long").alias("beyond_90_days"),
    )


def resend_conflicts(cleaned: DataFrame) -> DataFrame:
    """Natural transactions that arrived in more than one cleaned version."""
    from ledgerwatch.operators.facts import filter_valid_facts

    valid = filter_valid_facts(cleaned)
    grouped = valid.groupBy("from_id", "to_id", "amount_received", "timestamp").agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        (
            F.count_distinct("payment_format")
            + F.max(F.col("payment_format").isNull().cast("int"))
        ).alias("_f"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )
    return grouped.filter(F.col("versions") >= 2).select(
        F.col("from_id").alias("customer_id"),
        F.col("to_id").alias("counterparty_id"),
        F.col("amount_received").alias("amount"),
        F.col("timestamp").alias("event_time"),
        "versions",
        F.col("_f").cast("long").alias("distinct_formats"),
        "first_ingested_at",
        "last_ingested_at",
    )

