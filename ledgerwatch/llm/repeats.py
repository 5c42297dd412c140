"""Strings that occur more than once in a corpus, found by sorting suffixes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.text import broadcast_ids, grouped_texts, hash_powers, mapped, mixed
from ledgerwatch.session import remove_work_dir
from ledgerwatch.sources.tables import staged

#: Places of a text that are hashed at a time, and bytes of suffixes sorted together.
_BLOCK, _SLAB = 1 << 18, 1 << 18
_SPANS = "array<struct<start:bigint,end:bigint>>"


class PrefixHashes:
    """Polynomial hashes of all prefixes of ``text``, from which that of any part follows."""

    def __init__(self, text: np.ndarray):
        powers, self.inverse = hash_powers(max(_BLOCK * 2, 1 << len(text).bit_length()))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text + np.uint64(1)) * powers[: len(text)], dtype=np.uint64, out=self.sums[1:])

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


def _slid(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row."""
    done = 1
    while done * 2 <= width:
        values, done = pick(values[:-done], values[done:]), done * 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def _segments(batch: pa.RecordBatch, span: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Cut each text into runs of neighbouring strings of ``span`` bytes that have the same
    ``value``, the smallest hash of a ``gram`` in them. Equal strings have equal values."""
    width = span - gram + 1
    for first, texts in grouped_texts(batch.column(2)):
        joined = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        for at in range(0, len(joined) - span + 1, _BLOCK):
            chars = joined[at : at + _BLOCK + span - 1]
            hashes = PrefixHashes(chars)
            places = np.arange(len(chars) - gram + 1)
            grams = mixed(hashes.part(places, places + gram))
            least = _slid(grams, width, np.minimum)
            owner = np.searchsorted(ends, np.arange(at, at + len(least)), side="right")
            inside = np.arange(at, at + len(least)) + span <= ends[owner]
            new = np.ones(len(least), bool)
            new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
            # Strings can repeat inside a run only where its smallest gram does.
            padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
            chosen = np.flatnonzero(grams == _slid(padded, width, np.maximum))
            twice = np.flatnonzero((grams[chosen[1:]] == grams[chosen[:-1]]) & (np.diff(chosen) <= width))
            a, b = chosen[twice], chosen[twice + 1] - width + 1
            marks = np.zeros(len(chars) + 2, np.int64)
            np.add.at(marks, np.maximum(np.minimum(a, b), 0), 1)
            np.add.at(marks, np.maximum(a, b) + 1, -1)
            begin = np.flatnonzero(new & inside)
            if not len(begin):
                continue
            last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
            marked = np.concatenate([[0], np.cumsum(np.cumsum(marks) > 0)])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(k).take(pa.array(owner[begin] + first)) for k in (0, 1)),
                    pa.array(least[begin].view(np.int64)),
                    pa.array(mixed(hashes.part(begin, last + span)).view(np.int64)),
                    pa.array(begin + at - np.concatenate([[0], ends])[owner[begin]]),
                    pa.array((last - begin + span).astype(np.int32)),
                    pa.array(marked[last + 1] > marked[begin]),
                ],
                ["id", "version", "value", "content", "start", "size", "inner"],
            )


def _cut_out(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    for k, (text, wanted) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
        text, wanted = text.as_py(), wanted.values.flatten()
        starts, sizes = wanted[1].to_numpy(), wanted[2].to_numpy()
        for at in range(0, len(starts), _BLOCK // 128):
            chosen = slice(at, at + _BLOCK // 128)
            parts = [text[s : s + n] for s, n in zip(starts[chosen].tolist(), sizes[chosen].tolist(), strict=True)]
            same = pa.array(np.full(len(parts), k))
            yield pa.RecordBatch.from_arrays(
                [wanted[0][chosen], batch.column(0).take(same), batch.column(1).take(same), pa.array(starts[chosen]), pa.array(parts, pa.binary())],
                ["value", "id", "version", "start", "part"],
            )


def sorted_suffixes(text: np.ndarray, starts: np.ndarray, group: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``span`` bytes inside each group, and take
    out those that equal one with an earlier start. Returns the sorted suffixes and the starts
    taken out. Groups are numbered in order, and starts rise inside each.

    A merge sort in which all pairs of runs are merged at once: each suffix finds its place in
    the other run by binary search. Two suffixes are compared by searching for the length of
    their common beginning with prefix hashes, so a comparison takes a logarithmic number of
    steps. A suffix that meets its equal is taken out there and then, so a group of near
    copies soon shrinks to what is different in it. Bytes are compared for each suffix taken
    out and for all neighbours at the end; should equal hashes of different bytes have
    misled the sort, the bytes themselves are sorted.
    """
    hashes, order = PrefixHashes(text), starts.copy()
    places = np.arange(len(text) + 1)
    steps = [1 << k for k in reversed(range(span.bit_length()))]
    parts = [hashes.part(places[: max(len(text) - n + 1, 0)], places[n:]) for n in steps]
    heads = np.zeros(len(text), np.uint64)
    for k in range(min(8, span)):
        heads = heads << np.uint64(8)
        heads[: len(text) - k] |= text[k:]

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        length = np.zeros(len(a), np.int64)
        for step, part in zip(steps, parts, strict=True):
            fits = np.where(length + step <= span, length, 0)
            same = (part[a + fits] == part[b + fits]) & (length + step <= span)
            length += same * step
        return length

    def before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        length = common(a, b)
        last = np.minimum(length, span - 1)
        return (length < span) & (text[a + last] < text[b + last])

    def bytes_differ(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The place of the first byte that differs; ``span`` if none does."""
        found = np.full(len(a), span)
        for at in range(0, len(a), _BLOCK // 8):
            differ = views[a[at : at + _BLOCK // 8]] != views[b[at : at + _BLOCK // 8]]
            found[at : at + _BLOCK // 8] = np.where(differ.any(axis=1), differ.argmax(axis=1), span)
        return found

    if not len(starts):
        return starts, starts
    views = np.lib.stride_tricks.sliding_window_view(text, span)
    first = np.flatnonzero(np.diff(group, prepend=-1))
    run = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(group))))
    # Most suffixes differ in their first eight bytes, numbered here in their order.
    numbers, number = np.unique(heads[starts], return_inverse=True)
    head = np.zeros(len(text), np.int64)
    head[starts] = number
    owner, taken, sound = group, [], True
    while run.any():
        begin = np.flatnonzero((np.diff(run, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
        end = np.append(begin[1:], len(run))
        block = np.repeat(np.arange(len(begin)), end - begin)
        right = run % 2 == 1
        other = np.where(right, block - 1, np.minimum(block + 1, len(begin) - 1))
        paired = right | ((other != block) & (owner[begin[other]] == owner))
        keys, sought = block * len(numbers) + head[order], other * len(numbers) + head[order]
        low = np.where(paired, np.searchsorted(keys, sought, side="left"), 0)
        high = np.where(paired, np.searchsorted(keys, sought, side="right"), 0)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            own, met = order[open_], order[middle]
            later = right[open_]
            passed = before(np.where(later, own, met), np.where(later, met, own)) ^ later
            low[open_] = np.where(passed, middle + 1, low[open_])
            high[open_] = np.where(passed, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        ahead = np.where(paired, low - begin[other], 0)
        met = np.flatnonzero(right & (ahead > 0))
        met = met[common(order[met], order[low[met] - 1]) == span]
        sound &= bool((bytes_differ(order[met], order[low[met] - 1]) == span).all())
        kept = np.ones(len(order), bool)
        kept[met] = False
        taken.append(order[met])
        target = np.where(right, begin[np.maximum(block - 1, 0)], begin[block]) + np.arange(len(order)) - begin[block] + ahead
        merged = np.empty_like(order)
        merged[target], stays = order, np.empty_like(kept)
        stays[target] = kept
        order, owner, run = merged[stays], owner[stays], (run // 2)[stays]

    inside = owner[1:] == owner[:-1]
    one, two = order[:-1][inside], order[1:][inside]
    spot = bytes_differ(one, two)
    last = np.minimum(spot, span - 1)
    if sound and bool(((spot < span) & (text[one + last] < text[two + last])).all()):
        return order, np.concatenate([starts[:0], *taken])
    data, seen = text.tobytes(), {}
    for g, start in zip(group.tolist(), starts.tolist(), strict=True):
        seen.setdefault((g, data[start : start + span]), start)
    order = np.array([start for _, start in sorted(seen.items())], np.int64)
    return order, np.setdiff1d(starts, order)


def _repeated_in(batch: pa.RecordBatch, span: int) -> pa.RecordBatch:
    """Where the strings of whole groups of segments also stand earlier in their group."""
    parts = batch.column(4).to_pylist()
    text = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    begin = np.cumsum(sizes) - sizes
    segment = np.repeat(np.arange(len(parts)), sizes - span + 1)
    starts = np.arange(len(segment)) + segment * (span - 1)
    value = batch.column(0).to_numpy()
    group = np.cumsum(np.diff(value, prepend=value[0]) != 0)
    found = np.sort(sorted_suffixes(text, starts, group[segment], span)[1])
    owner = np.searchsorted(begin, found, side="right") - 1
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(found) != 1) | (owner[1:] != owner[:-1])
    low, owner = found[new], owner[new]
    high = found[np.append(new[1:], True)[: len(found)]]
    start = batch.column(3).to_numpy()[owner] + low - begin[owner]
    taken = pa.array(owner)
    return pa.RecordBatch.from_arrays(
        [batch.column(1).take(taken), batch.column(2).take(taken), pa.array(start), pa.array(start + high - low + span)], ["id", "version", "start", "end"]
    )


def _repeated(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """Sort whole groups, some megabytes at a time; a batch's last group may go on in the next."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        values = batch.column(0).to_numpy()
        if not len(values):
            continue
        bytes_to = np.cumsum([len(x) for x in batch.column(4).to_pylist()])
        edges = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
        if held and held[-1].column(0)[-1].as_py() == values[0]:
            edges = edges[1:]
            held.append(batch.slice(0, edges[0]))
            size += int(bytes_to[edges[0] - 1])
        for low, high in zip(edges, edges[1:], strict=False):
            if held and size > _SLAB:
                yield _repeated_in(pa.Table.from_batches(held).combine_chunks().to_batches()[0], span)
                held, size = [], 0
            held.append(batch.slice(low, high - low))
            size += int(bytes_to[high - 1] - (bytes_to[low - 1] if low else 0))
    if held:
        yield _repeated_in(pa.Table.from_batches(held).combine_chunks().to_batches()[0], span)


def _without(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Join the spans of each text and take them out."""
    for first, texts in grouped_texts(batch.column(1)):
        removed, kept = [], []
        for text, spans in zip(texts, batch.column(2).slice(first, len(texts)), strict=True):
            merged, parts, at = [], [], 0
            if spans.is_valid:
                starts, ends = (x.to_numpy() for x in spans.values.flatten())
                order = np.argsort(starts)
                starts, ends = starts[order], np.maximum.accumulate(ends[order])
                new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
                for start, end in zip(starts[new].tolist(), ends[np.append(new[1:], len(ends)) - 1].tolist(), strict=True):
                    merged.append({"start": start, "end": end})
                    parts.append(text[at:start])
                    at = end
            removed.append(merged)
            kept.append(b"".join([*parts, text[at:]]))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).slice(first, len(texts)),
                pa.array([len(t) for t in texts], pa.int64()),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(kept, pa.binary()),
            ],
            ["id", "n_bytes", "spans", "kept"],
        )


def _versions(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """(id, version, text), where ``version`` tells apart the texts that share or lack an id;
    and the same with each text once."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    shared = rows.groupBy("id").count().filter("count > 1")
    if shared.isEmpty():
        rows = rows.select("id", F.lit(0).cast("bigint").alias("version"), "text")
        return rows, rows
    shared = broadcast_ids(shared.select(F.col("id").alias("of"))).withColumn("shared", F.lit(True))
    rows = rows.join(shared, F.col("id").eqNullSafe(F.col("of")), "left")
    rows = rows.select("id", F.when(F.col("shared"), F.xxhash64("text")).otherwise(0).alias("version"), "text")
    return rows, rows.dropDuplicates(["id", "version"])


def repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = 100, gram: int = 40
) -> DataFrame:
    """Every text without the strings of ``span`` bytes that also start earlier in the corpus.

    Returns (id, ``n_bytes``, ``spans``, ``kept``) per row: the text's length in UTF-8, the
    byte ranges removed (end exclusive, neither touching nor overlapping) and the bytes left,
    joined. Earlier means in a text with a smaller id, or further ahead in the same text. All
    strings are judged on the texts as they came, and may overlap.

    1. Each text is cut into segments of strings that share their smallest hash of ``gram``
       bytes, some 30 strings each, so equal strings are in segments of equal value.
    2. Segments are grouped by value. Of equal segments the first stands for all; the
       others are repeated in full.
    3. Different segments of one value are cut out of their texts, and the suffixes in each
       group sorted (:func:`sorted_suffixes`). Equal neighbours are the repeated strings.

    Missing texts are empty, and nothing is removed from texts shorter than ``span``. Rows
    without an id come last. Texts that share or lack an id are ordered by a hash among
    themselves; rows equal in id and text are one text, and each gets its result.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    texts, each_once = _versions(docs, id_col, text_col)
    cut = mapped(
        texts, partial(_segments, span=span, gram=gram),
        f"id {kind}, version bigint, value bigint, content bigint, start bigint, size int, inner boolean",
    )
    alike = Window.partitionBy("value")
    place = [F.col("id").asc_nulls_last(), "version", "start"]
    met = cut.withColumn("n", F.count(F.lit(1)).over(alike)).withColumn("mixed", F.min("content").over(alike) != F.max("content").over(alike))
    met = met.filter("n > 1 or inner").withColumn("first", F.rank().over(Window.partitionBy("value", "content").orderBy(*place)) == 1)
    met, met_at = staged(met.filter("not first or mixed or inner").drop("n", "mixed", "inner", "content"), "repeated-segments")
    copies = met.filter("not first").select("id", "version", "start", (F.col("start") + F.col("size")).alias("end"))

    def joined(rows: DataFrame, lists: DataFrame, how: str) -> DataFrame:
        lists = lists.withColumnsRenamed({"id": "of", "version": "of_version"})
        return rows.join(lists, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), how).drop("of", "of_version")

    wanted = met.filter("first").groupBy("id", "version").agg(F.collect_set(F.struct("value", "start", "size")).alias("wanted"))
    parts = mapped(joined(each_once, wanted, "inner").select("id", "version", "text", "wanted"), _cut_out, f"value bigint, id {kind}, version bigint, start bigint, part binary")
    parts = parts.repartition("value").sortWithinPartitions("value", *place)
    spans = parts.mapInArrow(partial(_repeated, span=span), f"id {kind}, version bigint, start bigint, end bigint")
    spans = spans.unionByName(copies).groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans, _ = staged(spans, "repeated-strings")
    remove_work_dir(spark, met_at)
    result = mapped(joined(texts, spans, "left").select("id", "text", "spans"), _without, f"id {kind}, n_bytes bigint, spans {_SPANS}, kept binary")
    return result.withColumnRenamed("id", id_col)
