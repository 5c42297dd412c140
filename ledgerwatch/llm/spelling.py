"""Spelling variants: frequent words and the more frequent ones that are one letter away."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.text import mixed
from ledgerwatch.session import remove_work_dir
from ledgerwatch.sources.tables import staged

#: Letters of a word after A-Z have become a-z.
LETTERS = "a-zÀ-ÿ"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Words that a task counts before it hands its counts on.
_HELD = 1 << 19
#: Parts into which the letters are dealt. Two words one edit apart differ in two of them at most.
_PARTS = 5
_OPEN = list(combinations(range(_PARTS), 2))
#: Rows multiplied at a time, and letters up to which words are compared side by side.
_TILE, _SHORT = 512, 48


def _word_counts(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    run, counts = re.compile(f"[{LETTERS}]{{{shortest},}}"), Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(run.findall((text.as_py() or b"").translate(_LOWER).decode(errors="replace")))
            if len(counts) > _HELD:
                yield counted()
                counts.clear()
    yield counted()


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each Latin-1 letter stands in each word, one row per word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"".join(words), np.uint8)
    return np.bincount(np.repeat(np.arange(len(words)) * 256, lengths) + letters, minlength=256 * len(words)).reshape(-1, 256)


def _keyed(batches: Iterator[pa.RecordBatch], part_of: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each word under one key for each two parts of the alphabet that are left open: words
    with equal counts of all letters in the other parts share the key."""
    weights = mixed(np.arange(1, 257, dtype=np.uint64))
    for batch in batches:
        counts = letter_counts([w.encode("latin-1") for w in batch.column(0).to_pylist()]).astype(np.uint64)
        sums = np.array([(counts * np.where(part_of == p, weights, np.uint64(0))).sum(axis=1, dtype=np.uint64) for p in range(_PARTS)])
        for k, left_open in enumerate(_OPEN):
            key = mixed(sums[[p for p in range(_PARTS) if p not in left_open]].sum(axis=0, dtype=np.uint64) + np.uint64(k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(np.full(len(key), k, np.int8)), *batch.columns], ["block", "left_open", "word", "n"]
            )


def one_edit(one: bytes, other: bytes) -> bool:
    """True if one inserted, deleted or replaced letter turns one word into the other."""
    if len(one) > len(other):
        one, other = other, one
    if len(other) - len(one) > 1 or one == other:
        return False
    same = next((k for k, (a, b) in enumerate(zip(one, other, strict=False)) if a != b), len(one))
    return one[same + (len(one) == len(other)) :] == other[same + 1 :]


def _edits(words: list[bytes], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """:func:`one_edit` for many pairs of which the second is as long or one letter longer."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    near = np.zeros(len(i), bool)
    short = lengths[j] <= _SHORT
    for k in np.flatnonzero(~short):
        near[k] = one_edit(words[i[k]], words[j[k]])
    letters = np.array([w[:_SHORT] for w in words], f"S{_SHORT}").view(np.uint8).reshape(len(words), _SHORT)
    a, b, longer = letters[i[short]], letters[j[short]], (lengths[j] - lengths[i])[short] == 1
    differ = a != b
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), _SHORT)
    shifted = np.zeros_like(b)
    shifted[:, :-1] = b[:, 1:]
    after = np.arange(_SHORT) >= first[:, None]
    inserted = ~((a != shifted) & after).any(axis=1)
    near[short] = np.where(longer, inserted, differ.sum(axis=1) == 1)
    return near


def _near_in(batch: pa.RecordBatch, part_of: np.ndarray) -> pa.RecordBatch:
    """Per word of some whole blocks, sorted by block and length: how many words of its
    block are one edit away, and which of them is the commonest."""
    blocks, left_open, n = (batch.column(k).to_numpy() for k in (0, 1, 3))
    tile_a, tile_b, tile = (batch.column(k).to_numpy() for k in (4, 5, 6))
    names = batch.column(2).to_pylist()
    words = [w.encode("latin-1") for w in names]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    used = np.flatnonzero(part_of >= 0)
    counts = letter_counts(words)[:, used].astype(np.float32 if lengths.max() < 1000 else np.float64)
    squares = (counts**2).sum(axis=1)
    starts = np.flatnonzero(np.concatenate([[True], (blocks[1:] != blocks[:-1]) | (tile_a[1:] != tile_a[:-1]) | (tile_b[1:] != tile_b[:-1])]))
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
    ends = np.append(starts, len(words))[1:][group]
    # Rows are sorted by group and length, so the partners of a tile end where its last row's do.
    place = group * (lengths.max() + 2) + lengths
    reach = np.minimum(np.searchsorted(place, place + 1, side="right"), ends)
    found = []
    for at in range(0, len(words), _TILE):
        stop = min(at + _TILE, len(words))
        for low in range(at, int(reach[at:stop].max()), _TILE):
            high = min(low + _TILE, len(words))
            far = squares[at:stop, None] + squares[low:high] - 2 * (counts[at:stop] @ counts[low:high].T)
            i, j = np.nonzero(far <= 2)
            i, j = i + at, j + low
            apart = (i < j) & (group[i] == group[j]) & (lengths[j] - lengths[i] <= 1) & ((tile_a[i] == tile_b[i]) | (tile[i] != tile[j]))
            found.append((i[apart], j[apart]))
    i, j = (np.concatenate(x) for x in zip(*found, strict=True))
    # A pair that differs in one part only would be met in several blocks; one of them counts.
    differ = counts[i] != counts[j]
    ends_of = part_of[used][differ.argmax(axis=1)], part_of[used][differ.shape[1] - 1 - differ[:, ::-1].argmax(axis=1)]
    low, high = np.minimum(*ends_of), np.maximum(*ends_of)
    low, high = np.where((low == high) & (high > 0), 0, low), np.where((low == high) & (high == 0), 1, high)
    own = (np.array(_OPEN)[left_open[i]] == np.stack([low, high], axis=1)).all(axis=1) & differ.any(axis=1)
    i, j = i[own], j[own]
    near = _edits(words, i, j)
    i, j = np.concatenate([i[near], j[near]]), np.concatenate([j[near], i[near]])
    rank = np.empty(len(names), np.int64)
    rank[sorted(range(len(names)), key=names.__getitem__)] = np.arange(len(names))
    order = np.lexsort((rank[j], -n[j], i))
    i, j = i[order], j[order]
    first = np.flatnonzero(np.diff(i, prepend=-1))
    word, form = pa.array(i[first]), pa.array(j[first])
    columns = [batch.column(2).take(word), pa.array(np.diff(np.append(first, len(i)))), batch.column(2).take(form), batch.column(3).take(form)]
    return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "form", "form_n"])


def _near_words(batches: Iterator[pa.RecordBatch], part_of: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Hand whole blocks on: the last one of a batch may go on in the next."""
    held = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        blocks = held.column(0).to_numpy()
        tiles = held.column(4).to_numpy(), held.column(5).to_numpy()
        last = (blocks == blocks[-1]) & (tiles[0] == tiles[0][-1]) & (tiles[1] == tiles[1][-1])
        whole = int(last.argmax())
        if whole:
            yield _near_in(held.slice(0, whole), part_of)
            held = held.slice(whole)
    if held is not None:
        yield _near_in(held, part_of)


def frequent_words(docs: DataFrame, text_col: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """(``word``, ``n``): runs of Latin letters in all texts, A-Z in lower case, with
    ``shortest`` letters and ``least`` occurrences or more."""
    counts = docs.select(F.col(text_col).cast("binary")).mapInArrow(partial(_word_counts, shortest=shortest), "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` to the last word, twice as far in each round."""
    roots, at = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.join(roots.toDF("root", "next"), "root", "left")
        longer, longer_at = staged(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        remove_work_dir(forms.sparkSession, at)
        roots, at = longer.select("word", "root"), longer_at
        if longer.filter("moved").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame, text_col: str = "text", shortest: int = 6, least: int = 5, factor: int = 5, block_words: int = 20_000
) -> DataFrame:
    """Every frequent word with the commoner word that it may be a misspelling of.

    Returns (``word``, ``n``, ``n_near``, ``form``, ``form_n``, ``root``). Two words are near
    if one inserted, deleted or replaced letter tells them apart; ``n_near`` counts a word's
    near words. ``form`` is the commonest of them (the first in code-point order of equals)
    if it occurs ``factor`` times as often as the word or more, and else NULL. ``root`` is
    where following the forms ends; a word without a form is its own root.

    One edit changes the letter counts of a word by a squared distance of two at most. So
    words meet in blocks with equal counts in three fifths of the alphabet. Inside a block,
    products of count matrices give all squared distances between words of the same or the
    next length; pairs at most two apart are compared letter by letter. Of every pair of
    near words, exactly one block reports it. Blocks of more than ``block_words`` words are
    cut into tiles that meet two by two in tasks of their own.

    Texts that are missing or hold no such word add nothing; without frequent words the
    result is empty. Repeated rows count each. Other columns are ignored.
    """
    spark = docs.sparkSession
    words, _ = staged(frequent_words(docs, text_col, shortest, least), "frequent-words")
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().filter("letter != ''")
    common = [row.letter for row in letters.orderBy(F.desc("count"), "letter").collect()]
    part_of = np.full(256, -1)
    for k, letter in enumerate(common):
        part_of[ord(letter)] = k % _PARTS if k // _PARTS % 2 == 0 else _PARTS - 1 - k % _PARTS
    keyed, keyed_at = staged(words.mapInArrow(partial(_keyed, part_of=part_of), "block bigint, left_open tinyint, word string, n bigint"), "spelling-blocks")
    large = keyed.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / block_words).cast("int").alias("tiles")).filter("tiles > 1")
    large, large_at = staged(large, "large-blocks")
    tiled = keyed.join(large, "block", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("word"), "tiles").cast("int"))
    tiled = tiled.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiled = tiled.select("block", "left_open", "word", "n", F.least("tile", "with").alias("one"), F.greatest("tile", "with").alias("other"), "tile")
    blocks = tiled.repartition("block", "one", "other").sortWithinPartitions("block", "one", "other", F.length("word"))
    near = blocks.mapInArrow(partial(_near_words, part_of=part_of), "word string, n_near bigint, form string, form_n bigint")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    judged = words.join(near, "word", "left").withColumn("usual", -F.col("best.less") >= factor * F.col("n"))
    judged, _ = staged(
        judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("usual"), F.col("best.form")).alias("form"), F.when(F.col("usual"), -F.col("best.less")).alias("form_n")),
        "near-words",
    )
    roots = _roots(judged.filter("form is not null"))
    for path in (keyed_at, large_at):
        remove_work_dir(spark, path)
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
