"""Two-pass external shuffle of a corpus into shards of equal row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Names the shuffle adds; an input column of one of these names is replaced.
ADDED = ("bucket", "position", "shard", "slot")
#: Buckets whose row counts are sent to all tasks, which spares the texts a second shuffle.
_MOST_BROADCAST = 1_000_000


def shuffled_shards(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 17,
    bucket_bytes: int = 64 << 20,
) -> DataFrame:
    """``docs`` in random order, dealt into ``shards`` shards whose row counts differ by
    at most one. Adds ``bucket``, ``position`` (in the whole order, from 0), ``shard`` and
    ``slot`` (place in the shard, from 0, without gaps).

    The first pass scatters the rows into buckets by a seeded hash of id and text. There
    are as many buckets as keep one near ``bucket_bytes`` of text, so each fits in a task's
    memory however large the table is: raise it with the executors' memory. The second
    pass puts each bucket in a fixed order, shuffles it (Spark's ``shuffle`` is a
    Fisher-Yates shuffle) and numbers its rows on from the buckets before it. The order
    depends on the rows, the seed and the bucket size, not on the input's files.

    Rows with missing text or id are dealt like others. Rows equal in id and text share a
    bucket. An empty table gives an empty result.
    """
    docs = docs.drop(*ADDED)
    total, rows = docs.agg(F.sum(F.octet_length(text_col) + 1), F.count(F.lit(1))).first()
    buckets = max(1, -(-(total or 0) // bucket_bytes))
    scatter = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    bucket = F.pmod(scatter, F.lit(buckets)).cast("int")

    counts = docs.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before"))

    record = F.struct(F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(text_col)).alias("order"), F.struct(*docs.columns).alias("row"))
    scattered = docs.select(bucket.alias("bucket"), record.alias("record")).repartitionById(buckets, F.col("bucket"))
    held = scattered.groupBy("bucket").agg(F.collect_list("record").alias("records"))
    in_order = F.array_sort("records", lambda a, b: F.when(a["order"] < b["order"], -1).when(a["order"] > b["order"], 1).otherwise(0))
    dealt = held.select("bucket", F.posexplode(F.shuffle(in_order, seed)).alias("place", "record"))

    position = (F.col("before") + F.col("place")).alias("position")
    numbered = dealt.join(F.broadcast(before) if buckets <= _MOST_BROADCAST else before, "bucket").select("record.row.*", "bucket", position)
    shard = F.expr(f"cast(position * {shards} div {max(rows, 1)} as int)")
    start = F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")
    return numbered.withColumn("shard", shard).withColumn("slot", F.col("position") - start)


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write the rows of :func:`shuffled_shards` as one folder per shard. Each task writes
    its bucket's rows in their shuffled order; ``slot`` keeps the order across files."""
    dealt.write.partitionBy("shard").parquet(path)
