"""Reading the input tables and writing date-partitioned, clustered output tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.session import new_work_dir, use_utc

#: Zstandard stores keys of hexadecimal digits, which have no repeats, in half the bytes.
COMPRESSION = "zstd"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed bronze ledger, its landing time as a UTC timestamp."""
    use_utc(spark)
    df = read_table(spark, tables_dir, "ledger")
    return df.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


def read_ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed files as one row per physical line."""
    return read_table(spark, tables_dir, "ledger_lines")


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingestion checkpoint log."""
    use_utc(spark)
    df = read_table(spark, tables_dir, "ingestion_manifest")
    return df.withColumn("processed_at", F.col("processed_at").cast("timestamp"))


def latest_loaded_at(bronze: DataFrame):
    """Latest landing time in the bronze rows: a reproducible run stamp for a build
    over them. One scalar reaches the driver."""
    return bronze.agg(F.max("loaded_at")).first()[0]


def _packed(df: DataFrame) -> DataFrame:
    """``df`` with its transaction keys as bytes; a key that is anything else than lower-case
    hexadecimal digits stays as it is."""
    if "transaction_key" not in df.columns:
        return df
    key = F.col("transaction_key")
    packed = F.when(key.rlike(r"\A([0-9a-f]{2})*\z"), F.unhex(key))
    return df.withColumns({"_key_bytes": packed, "transaction_key": F.when(packed.isNull(), key)})


def _unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    if "_key_bytes" in df.columns:
        df = df.withColumn("transaction_key", F.coalesce("transaction_key", F.lower(F.hex("_key_bytes"))))
    return df.select(*columns)


def write_partitioned(
    df: DataFrame,
    path: str,
    date_col: str,
    cluster_cols: list[str],
    mode: str = "overwrite",
    dynamic: bool = False,
    max_records_per_file: int = 5_000_000,
    looked_up_by: str | None = None,
    compression: str | None = None,
    derived: dict[str, Column] | None = None,
    clustered: bool = False,
) -> None:
    """Write ``df`` partitioned by ``date_col`` and clustered by ``cluster_cols``.

    Range partitioning on (date, cluster columns) gives each task a contiguous slice,
    so every date folder gets a few large, sorted files whose Parquet statistics prune
    well. The sort key ends in all cluster columns, so one hot account spreads over
    several tasks instead of landing whole in one. ``dynamic`` overwrites only the
    date folders present in ``df``.

    Transaction keys are hexadecimal digits and cross the shuffle as the bytes they stand for.
    Tables that have them are stored with Zstandard, others with ``compression`` or else the
    session's. ``derived`` columns follow from the others of their row, so they are worked out
    again behind the shuffle instead of crossing it. ``clustered`` rows come from a table written
    like this one; they stay where they are, and each date gets no more files than it has there.

    ``looked_up_by`` gets Bloom filters: a search for one of its values then skips the row
    groups that lack it, also those whose range of values includes it.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [date_col, *cluster_cols]
    if not clustered:
        again = {c: value for c, value in (derived or {}).items() if c in df.columns}
        dealt = _packed(df.drop(*again)).repartitionByRange(n, *keys).withColumns(again)
        df = _unpacked(dealt, df.columns)
    laid_out = df.sortWithinPartitions(*keys)
    writer = laid_out.write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if looked_up_by:
        # Of ten filters from 2 KB to 1 MB the smallest that holds a row group's values is kept.
        bloom = {f"enabled#{looked_up_by}": "true", "adaptive.enabled": "true", f"candidates.number#{looked_up_by}": "10"}
        writer = writer.options(**{f"parquet.bloom.filter.{k}": v for k, v in bloom.items()})
    if compression or "transaction_key" in df.columns:
        writer = writer.option("compression", compression or COMPRESSION)
    writer.partitionBy(date_col).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", sort_cols: list[str] | None = None) -> None:
    """Write an unpartitioned Parquet table, optionally sorted within files."""
    if sort_cols:
        df = df.sortWithinPartitions(*sort_cols)
    df.write.mode(mode).option("compression", COMPRESSION).parquet(path)


def staged(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to a new folder below the shared one and read it back: what
    follows starts from stored rows with known sizes. Returns the rows and the folder,
    for :func:`ledgerwatch.session.remove_work_dir` once nothing reads it any more."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table: a folder with at least one data file or
    partition folder. (A dynamic-partition overwrite leaves no ``_SUCCESS`` marker at
    the root, so the marker alone is no test.)"""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(hpath))


def read_written(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read back a table written by :func:`write_partitioned` or :func:`write_table`,
    with the columns in the order of ``like`` when given."""
    df = spark.read.parquet(path)
    if like is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in like.schema.fields])
    return df
