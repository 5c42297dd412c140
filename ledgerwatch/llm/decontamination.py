"""Benchmark decontamination: find test passages inside training documents by winnowing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.text import broadcast_ids, grouped_texts, hashed_runs, hashed_words, mapped, row_key
from ledgerwatch.sources.tables import staged


def winnowed(words: np.ndarray, bounds: np.ndarray, gram: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Winnowing fingerprints: of every ``span`` consecutive words of a text, the smallest
    hash among their runs of ``gram`` words. Two texts that share ``span`` words in a row
    therefore share a fingerprint. Returns text numbers and fingerprints; neighbouring
    windows with one minimum give it once."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = np.flatnonzero(np.arange(len(words)) + span <= bounds[1:][owner])
    grams = hashed_runs(words, gram)
    least = grams[whole]
    for k in range(1, span - gram + 1):
        least = np.minimum(least, grams[whole + k])
    owner = owner[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], least[new]


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(values).view(np.int64))


def _test_items(batch: pa.RecordBatch, gram: int, span: int) -> Iterator[pa.RecordBatch]:
    """Per item with words: its window length, fingerprints and window hashes."""
    ids, spans, prints, windows = [], [], [], []
    for item, text in zip(*batch.columns, strict=True):
        words, bounds = hashed_words([text.as_py() or b""])
        if len(words):
            own = min(span, len(words))
            ids.append(item.as_py())
            spans.append(own)
            prints.append(np.unique(winnowed(words, bounds, gram if own == span else own, own)[1]))
            windows.append(np.unique(hashed_runs(words, own)[: len(words) - own + 1]))
    if ids:
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, batch.column(0).type), pa.array(spans, pa.int32()), _lists(prints), _lists(windows)],
            ["item", "span", "prints", "windows"],
        )


def _prints(batch: pa.RecordBatch, schemes: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    for first, texts in grouped_texts(batch.column(1)):
        words, bounds = hashed_words(texts)
        for gram, span in schemes:
            owner, prints = winnowed(words, bounds, gram, span)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner + first)), pa.array(prints.view(np.int64))], ["id", "print"]
            )


def _extended(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Count words, and mark those inside any window of the items a document may hold."""
    for first, texts in grouped_texts(batch.column(1)):
        words, bounds = hashed_words(texts)
        hits, found, spans = [], [], []
        for k, candidates in enumerate(batch.column(2).slice(first, len(texts))):
            own, items = words[bounds[k] : bounds[k + 1]], []
            hit = np.zeros(len(own) + 1, np.int64)
            runs = {}
            for item in candidates.as_py() or []:
                span = item["span"]
                if span not in runs:
                    runs[span] = hashed_runs(own, span)[: max(0, len(own) - span + 1)]
                at = np.flatnonzero(np.isin(runs[span], np.array(item["windows"], np.int64).view(np.uint64)))
                if len(at):
                    items.append(item["item"])
                    hit[at] += 1
                    hit[at + span] -= 1
            inside = np.cumsum(hit[:-1]) > 0
            edges = np.flatnonzero(np.diff(inside, prepend=False, append=False)).tolist()
            hits.append(int(inside.sum()))
            found.append(items)
            spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
        kind = batch.column(2).type.value_type.field("item").type
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).slice(first, len(texts)),
                pa.array(np.diff(bounds).astype(np.int64)),
                pa.array(hits, pa.int64()),
                pa.array(found, pa.list_(kind)),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ],
            ["id", "n_words", "n_hit", "items", "spans"],
        )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    gram: int = 5,
    span: int = 10,
) -> DataFrame:
    """Which words of each document also stand in a benchmark item, ``span`` in a row.

    Returns per row of ``docs``: id, ``n_words``, ``n_hit`` (words inside a shared window),
    ``items`` (ids of the items found) and ``spans`` (ranges of hit words, end exclusive).
    An item of fewer than ``span`` words counts when it occurs whole. Case of A-Z and
    punctuation are ignored. Documents and items without words or text match nothing; items
    without an id count as one, whose id is NULL;
    rows that repeat or lack an id are searched each for itself.

    Both sides are reduced to winnowing fingerprints and joined on them, which finds every
    pair that shares a window. The items found this way are then laid along the whole
    document to extend the hits to all words they cover. Spark broadcasts the items'
    fingerprints while they are small and shuffles both sides otherwise.
    """
    doc_kind, item_kind = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    key = row_key(id_col, text_col).alias("key")
    tests = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text")).distinct()
    items, _ = staged(
        mapped(tests, partial(_test_items, gram=gram, span=span), f"item {item_kind}, span int, prints array<bigint>, windows array<bigint>"),
        "benchmark",
    )
    short = [row.span for row in items.select("span").distinct().collect() if row.span < span]
    schemes = [(gram, span), *((own, own) for own in sorted(short))]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), key)
    prints = mapped(texts.select("key", "text"), partial(_prints, schemes=schemes), "id bigint, print bigint")
    known = items.select("item", "span", F.explode("prints").alias("print"))
    pairs = prints.join(known, "print").select("id", "item", "span").distinct()
    same = F.col("item").eqNullSafe(F.col("of")) & (F.col("span") == F.col("length"))
    candidates = pairs.join(items.select(F.col("item").alias("of"), F.col("span").alias("length"), "windows"), same)
    candidates = candidates.groupBy(F.col("id").alias("key")).agg(F.collect_list(F.struct("item", "span", "windows")).alias("candidates"))
    found = mapped(
        texts.join(candidates, "key", "left").select("id", "text", "candidates"),
        _extended,
        f"id {doc_kind}, n_words bigint, n_hit bigint, items array<{item_kind}>, spans array<struct<start:bigint,end:bigint>>",
    )
    return found.withColumnRenamed("id", id_col).withColumn("items", F.array_distinct("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a passage of a benchmark item. Rows that
    repeat or lack an id are judged each for itself."""
    keyed = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"), F.struct(*docs.columns).alias("row"))
    found, _ = staged(benchmark_overlap(keyed, benchmark, "key", "text").filter("n_hit > 0").select("key"), "contaminated")
    return keyed.join(broadcast_ids(found), "key", "left_anti").select("row.*")
