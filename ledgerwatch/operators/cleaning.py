"""Cleaning landed feed rows into the cleaned transactions table, plus the related
audits: row counts per rule, a quarantine of rejected rows, the older staging view,
a strict rebuild and a timestamp repair."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.expressions import (
    event_time_from_text,
    positive,
    strict_event_time_from_text,
)
from ledgerwatch.schemas import BRONZE_COLUMNS, CLEANED_COLUMNS, FEED_SCHEMA, VALUE_COLUMNS

# Header aliases per role, first present name wins.
SENDER_ALIASES = ["from_id", "from_account", "fromid", "account2", "account"]
RECEIVER_ALIASES = ["to_id", "to_account", "toid", "account4", "account0"]
PAID_AMOUNT_ALIASES = ["amount", "amount_paid", "usd_amount"]
TIME_ALIASES = ["timestamp", "date_time", "transaction_date"]

ROLE_ALIASES = {
    "from_id": SENDER_ALIASES,
    "to_id": RECEIVER_ALIASES,
    "amount_paid": PAID_AMOUNT_ALIASES,
    "timestamp": TIME_ALIASES,
}


def normalize_column_name(name: str) -> str:
    """Lower-case a header and turn spaces into underscores."""
    return name.lower().replace(" ", "_")


def source_columns(names: list[str]) -> dict[str, str]:
    """Which of a feed's columns fills each canonical one: of the names a canonical column
    goes by, the most preferred that the feed has. Columns it lacks are left out."""
    present = set(names)
    known = {field.name: [a for a in ROLE_ALIASES.get(field.name, [field.name]) if a in present] for field in FEED_SCHEMA}
    return {column: found[0] for column, found in known.items() if found}


def standardize_columns(df: DataFrame) -> DataFrame:
    """Normalize header names, map role aliases to canonical names and cast every
    canonical column to its bronze type. Absent canonical columns become NULL, extra
    columns are dropped. A frame that already has the canonical columns passes
    through with only the casts."""
    renamed = df.toDF(*[normalize_column_name(c) for c in df.columns])
    cols = renamed.columns
    sources = source_columns(cols)
    out = []
    for field in FEED_SCHEMA.fields:
        value = F.col(f"`{sources[field.name]}`") if field.name in sources else F.lit(None)
        if field.dataType.simpleString() == "string":
            out.append(value.cast("string").alias(field.name))
        else:
            out.append(value.try_cast(field.dataType).alias(field.name))
    extras = [F.col(c) for c in ("source_file", "loaded_at") if c in cols]
    return renamed.select(*out, *extras)


def _loaded_at(df: DataFrame) -> Column:
    return F.col("loaded_at").cast("timestamp")


def drop_exact_duplicates(bronze: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per distinct value record. ``_ingested_at`` is the latest ``loaded_at``
    among its copies, or ``run_ts`` for every row when given (or when the input has
    no landing time). Grouping aggregates map-side, so repeated rows cost little."""
    if run_ts is None and "loaded_at" in bronze.columns:
        return bronze.groupBy(*VALUE_COLUMNS).agg(F.max(_loaded_at(bronze)).alias("_ingested_at"))
    stamp = F.lit(run_ts) if run_ts is not None else F.current_timestamp()
    return bronze.select(*VALUE_COLUMNS).distinct().withColumn("_ingested_at", stamp)


def drop_missing_critical(df: DataFrame) -> DataFrame:
    """Drop rows without a sender, receiver or paid amount."""
    return df.dropna(subset=["from_id", "to_id", "amount_paid"])


def filter_positive_amount(df: DataFrame) -> DataFrame:
    """Keep rows whose paid amount is above zero; NaN is not."""
    return df.filter(positive("amount_paid"))


def parse_timestamps(df: DataFrame) -> DataFrame:
    """Replace the timestamp text by its parsed UTC time; unparseable text gives NULL
    and the row is kept."""
    return df.withColumn("timestamp", event_time_from_text("timestamp"))


def clean_transactions(bronze: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Bronze rows to cleaned transactions: de-duplicate the value records, drop rows
    without parties or with a non-positive paid amount, parse event times.

    Copies are collapsed before the timestamp is parsed, so two rows whose texts
    differ but parse to the same time remain two rows.
    """
    if "from_id" not in bronze.columns or "loaded_at" not in bronze.columns:
        bronze = standardize_columns(bronze)
    df = drop_exact_duplicates(bronze, run_ts)
    df = drop_missing_critical(df)
    df = filter_positive_amount(df)
    df = parse_timestamps(df)
    return df.select(*CLEANED_COLUMNS)


def _missing_party() -> Column:
    return F.col("from_id").isNull() | F.col("to_id").isNull() | F.col("amount_paid").isNull()


def cleaning_row_counts(bronze: DataFrame) -> DataFrame:
    """Rows read, removed by each cleaning rule in order, and kept, in one pass.

    The distinct records are counted with their multiplicity, so one shuffle and one
    small final aggregate give every count.
    """
    groups = bronze.groupBy(*VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    missing = _missing_party()
    non_positive = ~missing & ~F.coalesce(positive("amount_paid"), F.lit(False))
    kept = ~missing & positive("amount_paid")
    return groups.agg(
        F.sum("copies").cast("long").alias("rows_read"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("duplicates_removed"),
        F.count_if(missing).cast("long").alias("missing_critical_removed"),
        F.count_if(non_positive).cast("long").alias("non_positive_removed"),
        F.count_if(kept).cast("long").alias("rows_kept"),
        F.count_if(kept & event_time_from_text("timestamp").isNull()).cast("long").alias(
            "null_timestamps"
        ),
    ).select(
        F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
        F.coalesce("duplicates_removed", F.lit(0)).alias("duplicates_removed"),
        "missing_critical_removed",
        "non_positive_removed",
        "rows_kept",
        "null_timestamps",
    )


# Rule names of the reject quarantine, in the order they are tested.
REJECT_REASONS = [
    "duplicate",
    "missing_party",
    "non_positive_paid",
    "non_positive_received",
    "bad_timestamp",
    "superseded",
]


def cleaning_rejects(bronze: DataFrame) -> DataFrame:
    """Every bronze row that is not the source of a fact row, with the first rule that
    removed it. Fact rows plus rejects equal bronze rows in number.

    Two window passes, both hash-partitioned on record keys that spread evenly: the
    copy survivor per value record, then the fact's winner per natural transaction.
    """
    from ledgerwatch.operators.facts import fact_tie_break, natural_key

    rows = bronze.select(*BRONZE_COLUMNS).withColumn("_loaded", _loaded_at(bronze))
    copy_rank = F.row_number().over(
        Window.partitionBy(*VALUE_COLUMNS).orderBy(
            F.col("_loaded").desc_nulls_last(), F.col("source_file").asc_nulls_last()
        )
    )
    rows = rows.withColumn("_copy", copy_rank).withColumn(
        "_ingested_at", F.max("_loaded").over(Window.partitionBy(*VALUE_COLUMNS))
    )
    parsed = event_time_from_text("timestamp")
    rows = rows.withColumn("_event_time", parsed)
    reason = (
        F.when(F.col("_copy") > 1, "duplicate")
        .when(_missing_party(), "missing_party")
        .when(~positive("amount_paid"), "non_positive_paid")
        .when(~F.coalesce(positive("amount_received"), F.lit(False)), "non_positive_received")
        .when(F.col("_event_time").isNull(), "bad_timestamp")
    )
    rows = rows.withColumn("reason", reason)
    candidates = rows.filter(F.col("reason").isNull())
    # The fact's natural key, with the parsed time.
    win = Window.partitionBy(*natural_key("_event_time"))
    ordered = win.orderBy(
        *fact_tie_break(),
        F.col("_loaded").desc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
        F.col("timestamp").asc_nulls_last(),
    )
    superseded = candidates.withColumn("_rank", F.row_number().over(ordered)).filter(
        F.col("_rank") > 1
    ).withColumn("reason", F.lit("superseded"))
    early = rows.filter(F.col("reason").isNotNull())
    out_cols = BRONZE_COLUMNS + ["reason"]
    return early.select(*out_cols).unionByName(superseded.select(*out_cols)).withColumn(
        "loaded_at", F.col("loaded_at").cast("timestamp")
    )


LEGACY_TIE_BREAK = [
    "amount_received",
    "receiving_currency",
    "payment_currency",
    "payment_format",
    "is_laundering",
]


def legacy_staging(cleaned: DataFrame) -> DataFrame:
    """The older staging view: every cleaned row with a positive paid amount, numbered
    newest first among rows sharing banks, accounts, paid amount and time."""
    # Rows tied on ingestion may take their numbers in any order; the remaining
    # columns break the tie so the numbering is reproducible.
    w = Window.partitionBy(
        "from_bank", "from_id", "to_bank", "to_id", "amount_paid", "timestamp"
    ).orderBy(
        F.col("_ingested_at").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in LEGACY_TIE_BREAK],
    )
    return cleaned.filter(positive("amount_paid")).select(
        *CLEANED_COLUMNS, F.row_number().over(w).cast("int").alias("row_num")
    )


def rebuild_cleaned(bronze: DataFrame, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Recreate cleaned rows straight from bronze with the strict time parser and no
    de-duplication. Returns ``(rows, parse_failures)``: kept rows whose time did not
    parse are left out of ``rows`` and counted in the one-row ``parse_failures``
    instead of failing the job."""
    kept = bronze.filter(
        F.col("timestamp").isNotNull()
        & (F.col("timestamp") != "")
        & F.col("from_id").isNotNull()
        & F.col("to_id").isNotNull()
        & positive("amount_received")
    ).withColumn("_parsed", strict_event_time_from_text("timestamp"))
    rows = kept.filter(F.col("_parsed").isNotNull()).select(
        F.col("_parsed").alias("timestamp"),
        *VALUE_COLUMNS[1:],
        F.lit(run_ts).cast("timestamp").alias("_ingested_at"),
    )
    failures = kept.agg(F.count_if(F.col("_parsed").isNull()).cast("long").alias("unparsed_rows"))
    return rows, failures


def timestamp_coverage(table: DataFrame, layer: str, parse_text: bool = False) -> DataFrame:
    """One row: total rows, non-NULL and non-empty timestamps, earliest and latest time.

    For a bronze table the times are text; ``parse_text`` makes the range use the
    parsed times and the non-empty count skip blank text."""
    ts = F.col("timestamp")
    if parse_text:
        parsed = event_time_from_text(ts)
        not_empty = ts.isNotNull() & (F.trim(ts) != "")
    else:
        parsed = ts
        not_empty = ts.isNotNull()
    return table.agg(
        F.lit(layer).alias("layer"),
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(ts.isNotNull()).cast("long").alias("ts_not_null"),
        F.count_if(not_empty).cast("long").alias("ts_not_empty"),
        F.min(parsed).alias("min_ts"),
        F.max(parsed).alias("max_ts"),
    )


def repair_timestamps(target: DataFrame, bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fill cleaned event times from bronze rows with the same sender, receiver and
    received amount, changing only keys whose bronze rows agree on one time.

    Bronze is first reduced to one row per key (map-side aggregation), then joined to
    the target on the key, so the join never multiplies target rows. Returns
    ``(repaired, report)``; the report counts changed rows and unresolved keys.
    """
    key = ["from_id", "to_id", "amount_received"]
    parsed = event_time_from_text("timestamp")
    times = (
        bronze.filter(
            F.col("timestamp").isNotNull()
            & (F.col("timestamp") != "")
            & F.col("from_id").isNotNull()
            & F.col("to_id").isNotNull()
            & F.col("amount_received").isNotNull()
            & ~F.isnan("amount_received")
        )
        .select(*key, parsed.alias("_bronze_ts"))
        .filter(F.col("_bronze_ts").isNotNull())
        .groupBy(*key)
        .agg(
            F.count_distinct("_bronze_ts").alias("_times"),
            F.min("_bronze_ts").alias("_bronze_ts"),
        )
    )
    joined = target.join(times, key, "left")
    fill = F.col("_times") == 1
    repaired_ts = F.when(fill, F.col("_bronze_ts")).otherwise(F.col("timestamp"))
    changed = fill & ~F.col("timestamp").eqNullSafe(F.col("_bronze_ts"))
    marked = joined.withColumn("_changed", changed).withColumn(
        "_unresolved", F.coalesce(F.col("_times") != 1, F.lit(True))
    ).withColumn("_ambiguous", F.coalesce(F.col("_times") > 1, F.lit(False)))
    repaired = marked.select(
        repaired_ts.alias("timestamp"), *[c for c in CLEANED_COLUMNS if c != "timestamp"]
    )
    report = marked.agg(
        F.count_if("_changed").cast("long").alias("rows_changed"),
        F.count_if("_unresolved").cast("long").alias("rows_unresolved"),
        F.count_distinct(
            F.when(F.col("_ambiguous"), F.struct(*[F.col(c) for c in key]))
        ).cast("long").alias("keys_with_several_times"),
    )
    return repaired, report
