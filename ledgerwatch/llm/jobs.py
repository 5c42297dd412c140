"""Corpus jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder with ``documents.parquet``,
``benchmark.parquet``, ``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``, applies
one operator to its whole table and returns one row per document, page or vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import (
    clustering,
    credentials,
    decontamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    outliers,
    quality,
    repeats,
    sharding,
    toxicity,
)
from ledgerwatch.sources.tables import read_table

#: Scores from which a document counts as good, and as toxic.
GOOD, TOXIC = 0.3, 0.5
#: Shares of sources in the mix, in turn, and how often a source may be repeated.
MIX_WEIGHTS, MIX_MOST = [5.0, 2.0, 1.0], 3.0


def held_out() -> Column:
    """Marks the fifth of documents whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _joined(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document, with the words they cover."""
    found = licenses.license_matches(read_table(spark, tables_dir, "documents"))
    base = F.filter("whole", lambda m: m["label"].isin(*licenses.PHRASES))
    starts = F.transform("base", lambda m: m["start"])
    covers = F.transform("spans", lambda s: s["cover"])
    certain = F.when(F.size("whole") > 0, 1.0).otherwise(F.coalesce(F.array_max(covers), F.lit(0.0)))
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _joined(F.transform("base", lambda m: m["label"])).alias("base_labels"),
        _joined(F.concat(F.transform("whole", lambda m: m["label"]), F.transform("spans", lambda s: s["label"]))).alias("labels"),
        certain.alias("score"),
        "spans",
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents kept by plain rules on length and repetition and by the outlier test."""
    judged = outliers.statistic_outliers(read_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("outlier")).alias("kept"), "distance",
    )


def shard_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document goes when the corpus is shuffled into eight equal shards."""
    dealt = sharding.shuffled_shards(read_table(spark, tables_dir, "documents"), 8)
    return dealt.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "position",
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document; weak candidates only beside complementary parts."""
    found = credentials.linked_credentials(read_table(spark, tables_dir, "documents"))
    base = ("assign", "access", "hex")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strong = F.filter("spans", lambda s: s["kind"].isin(*base))
    return found.select("doc_id", *map(count, base), F.sha2(written(strong), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from good and unlabelled texts."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality.train_quality_model(docs, labels.filter(~held_out() & (F.col("quality") == 1)))
    scores = quality.quality_scores(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def toxicity_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document from a learned, weighted lexicon."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    lexicon = toxicity.learn_lexicon(docs, labels.filter(~held_out()))
    scores = toxicity.toxicity_scores(docs, lexicon)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "terms")


def page_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page from text, markup, address and host."""
    return language.page_languages(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with given source weights takes from each document."""
    mix = mixing.mixed_copies(read_table(spark, tables_dir, "documents"), MIX_WEIGHTS, MIX_MOST)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document, and how many of its words they cover."""
    found = decontamination.benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of eight centroids for every usable embedding."""
    near, clusters = clustering.centroid_clusters(read_table(spark, tables_dir, "embeddings"))
    total = clusters.agg(F.sum("inertia").alias("inertia"))
    named = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    named = F.broadcast(named.crossJoin(total))
    return near.join(named, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 100 bytes that stand earlier in the corpus."""
    found = repeats.repeated_strings(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )
