"""Near-duplicate documents by weighted MinHash (BagMinHash) over bags of word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.text import broadcast_ids, grouped_texts, hashed_runs, hashed_words, mapped, mixed, row_key
from ledgerwatch.operators.network import connected_components
from ledgerwatch.session import remove_work_dir
from ledgerwatch.sources.tables import staged

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Pairs whose signatures agree in a smaller share of places than the similarity asked
#: for less this margin are not compared word by word: over five standard deviations.
_MARGIN = 0.2
#: Counters for how many documents hold a shingle; shingles that share one are added up.
_COUNTERS = 1 << 22
#: Holders of one rare shingle that each document is compared with first, on either side, and
#: the number of holders from which they are split at random for it.
_NEIGHBOURS, _CROWD = 8, 1000


def shingle_bags(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bags of ``size``-word shingles: text number, shingle hash and multiplicity, sorted
    by text and hash. A text of fewer words is one shingle; a text of none has none."""
    words, bounds = hashed_words(texts)
    count = np.diff(bounds)
    runs = hashed_runs(words, size)
    owner = np.repeat(np.arange(len(texts)), count)
    whole = np.arange(len(words)) + size <= bounds[1:][owner]
    owner, runs = owner[whole], runs[whole]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        own = [hashed_runs(words[bounds[k] : bounds[k + 1]], int(count[k]))[0] for k in short]
        owner, runs = np.concatenate([owner, short]), np.concatenate([runs, np.array(own, np.uint64)])
    order = np.lexsort((runs, owner))
    owner, runs = owner[order], runs[order]
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (runs[1:] != runs[:-1])])[: len(runs)])
    return owner[first], runs[first], np.diff(np.append(first, len(runs)))


def bag_signatures(owner: np.ndarray, items: np.ndarray, counts: np.ndarray, texts: int, places: int) -> np.ndarray:
    """BagMinHash signatures: two bags agree in each of ``places`` places with a chance of
    their weighted Jaccard similarity, the sum of smaller over the sum of larger counts.

    The weights 0, 1, 2, 4, 8... cut an item's count into levels. Each (item, level) owns a
    Poisson process whose rate is the level's width. Its points carry a time, a place and a
    height within the level, and a bag sees the points below its count; a place keeps its
    earliest. Bags thus share exactly the points below the smaller of their counts. Times
    are followed up to a limit by which all places are almost surely filled, and again to
    a later limit for the bags in which one is not. A bag with no items keeps infinity.
    """
    signatures = np.full((texts, places), np.inf)
    levels = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1
    row = np.repeat(np.arange(len(items)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width = np.where(level == 0, 1.0, low)
    seed = mixed(items[row] ^ (level.astype(np.uint64) * _STEP))
    top, bag = counts[row].astype(np.float64), owner[row]
    total = np.bincount(owner, counts, texts)
    extra, open_bags = 5.0, total > 0
    while open_bags.any():
        limit = places * (math.log(places) + extra) / np.maximum(total, 1)
        live = np.flatnonzero(open_bags[bag])
        time, state = np.zeros(len(live)), seed[live]
        while len(live):
            state = state + _STEP
            draw = mixed(state)
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / width[live]
            going = time <= limit[bag[live]]
            live, time, state = live[going], time[going], state[going]
            spot = mixed(draw[going] ^ _STEP)
            height = low[live] + width[live] * ((spot >> np.uint64(32)).astype(np.float64) * 2.0**-32)
            seen = height < top[live]
            place = (spot[seen] & np.uint64(0xFFFFFFFF)) % np.uint64(places)
            np.minimum.at(signatures.reshape(-1), bag[live[seen]] * places + place.astype(np.int64), time[seen])
        open_bags = open_bags & np.isinf(signatures).any(axis=1)
        extra *= 4
    return signatures


def _sign(batch: pa.RecordBatch, size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for first, texts in grouped_texts(batch.column(1)):
        owner, items, counts = shingle_bags(texts, size)
        bits = bag_signatures(owner, items, counts, len(texts), bands * rows).view(np.uint64)
        keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(texts), bands))
        for k in range(rows):
            keys = mixed(keys * _STEP + bits[:, k::rows])
        content = np.zeros((len(texts), 2), np.uint64)
        weighed = mixed(items + counts.astype(np.uint64) * _STEP)
        np.add.at(content[:, 0], owner, weighed)
        np.add.at(content[:, 1], owner, mixed(weighed ^ _STEP))
        filled = np.bincount(owner, minlength=len(texts)) > 0
        sketch = (mixed(bits) & np.uint64(255)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).slice(first, len(texts)),
                pa.array([x.tobytes() for x in content], pa.binary()),
                pa.array([x.tobytes() for x in sketch], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.reshape(-1).view(np.int64)),
            ],
            ["id", "content", "sketch", "bands"],
        ).filter(pa.array(filled))


def _promising(batch: pa.RecordBatch, similarity: float) -> Iterator[pa.RecordBatch]:
    """Marks pairs whose sketches agree often enough; chance agreement of a byte is allowed for."""
    if batch.num_rows:
        one, other = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for k in (2, 3))
        alike = pa.array((one == other).mean(axis=1) >= similarity - _MARGIN)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), alike], ["one", "other", "alike"])


def bag_similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags given as sorted items and counts."""
    _, i, j = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    shared = np.minimum(one[1][i], other[1][j]).sum()
    return float(shared / (one[1].sum() + other[1].sum() - shared))


def _confirmed(batch: pa.RecordBatch, size: int, similarity: float) -> Iterator[pa.RecordBatch]:
    def bag(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        return shingle_bags([text], size)[1:]

    kept, last, held = [], None, None
    for one, other in zip(batch.column(2), batch.column(3), strict=True):
        text = one.as_py()
        if text != last:
            last, held = text, bag(text)
        kept.append(bag_similarity(held, bag(other.as_py())) >= similarity)
    yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(kept, pa.bool_())], ["one", "other", "alike"])


def _holders(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    for _, texts in grouped_texts(batch.column(1)):
        counters, n = np.unique(shingle_bags(texts, size)[1] % np.uint64(_COUNTERS), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(counters.astype(np.int32)), pa.array(n.astype(np.int64))], ["counter", "n"])


def _rarest(batch: pa.RecordBatch, size: int, similarity: float, holders: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each text, as many as leave less than the share ``similarity``
    of its bag behind them, with the bag's size and what is left of it from each one on."""
    for first, texts in grouped_texts(batch.column(1)):
        owner, items, counts = shingle_bags(texts, size)
        order = np.lexsort((items, holders[items % np.uint64(_COUNTERS)], owner))
        items, counts = items[order], counts[order].astype(np.int64)
        total = np.bincount(owner, counts, len(texts)).astype(np.int64)
        rest = np.cumsum(total)[owner] - np.cumsum(counts) + counts
        kept = np.flatnonzero(rest >= similarity * total[owner] - 1e-6)
        ids = batch.column(0).take(pa.array(owner[kept] + first))
        drawn = mixed(ids.to_numpy().view(np.uint64) ^ items[kept])
        crowd = drawn % (holders[items[kept] % np.uint64(_COUNTERS)] // _CROWD + 1).astype(np.uint64)
        columns = [pa.array(x) for x in (items[kept].view(np.int64), crowd.view(np.int64), mixed(drawn).view(np.int64), rest[kept], total[owner[kept]])]
        yield pa.RecordBatch.from_arrays([ids, *columns], ["id", "item", "crowd", "drawn", "rest", "total"])


def _rare_shingles(texts: DataFrame, ties: DataFrame, size: int, similarity: float) -> DataFrame:
    """The rarest shingles of documents that may be alike though the centre they were both tied
    to is unlike one of them; ``apart`` marks those that are unlike a centre of theirs.

    ``ties`` holds (one, other, alike) for each document and centre compared. Two bags of the
    asked similarity share their rarest common shingle among the rarest of each, with enough
    of both left from there on. A passage that many documents hold comes late in this order,
    so its holders meet on it only if it makes up nearly all of them.

    Which documents these are is stored, as it is asked several times and ``ties`` may be many.
    """
    mixed_up = ties.groupBy("one").agg(F.max(~F.col("alike")).alias("mixed_up"))
    seen = ties.join(mixed_up, "one").groupBy(F.col("other").alias("id"))
    seen = seen.agg(F.max("mixed_up").alias("open"), F.max(~F.col("alike")).alias("apart")).filter("open").select("id", "apart")
    seen, _ = staged(seen, "open-documents")
    held = texts.join(broadcast_ids(seen.select("id")), "id", "left_semi")
    counted = mapped(held, partial(_holders, size=size), "counter int, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    common = counted.filter("n > 1").toArrow()
    holders = np.ones(_COUNTERS, np.int32)
    holders[common["counter"].to_numpy()] = np.minimum(common["n"].to_numpy(), 2**31 - 1)
    return mapped(
        held, partial(_rarest, size=size, similarity=similarity, holders=holders),
        "id bigint, item bigint, crowd bigint, drawn bigint, rest bigint, total bigint",
    ).join(seen, "id")


def _in_groups(rare: DataFrame, labels: DataFrame) -> DataFrame:
    """``rare`` with the ``centre`` of the group that each document is in so far."""
    return rare.join(labels.toDF("id", "centre"), "id", "left").withColumn("centre", F.coalesce("centre", "id"))


def _worth_comparing(met: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different groups that share enough from their common shingle on."""
    enough = F.least("rest", "near.rest") * (1 + similarity) >= (F.col("total") + F.col("near.total")) * similarity - 1e-6
    met = met.filter((F.col("apart") | F.col("near.apart")) & (F.col("centre") != F.col("near.centre")) & enough)
    return met.select(F.least("id", "near.id").alias("one"), F.greatest("id", "near.id").alias("other")).distinct()


def _pairs_by_rarest(texts: DataFrame, ties: DataFrame, labels: DataFrame, size: int, similarity: float) -> DataFrame:
    """Pairs of documents that stand near each other among the holders of a rare shingle.
    ``labels`` holds the groups that ``ties`` make, inside which no pair is needed.

    The holders of each shingle stand in a random order of its own. Each meets its neighbours
    there, and the holders that have the smallest share of shingles rarer than this one: they
    have changed least and are thus like most others of a cluster of loose copies. The number
    met depends on a document's length alone, and connects nearly all that can be connected.
    :func:`_pairs_across` compares all the others.
    """
    holder = F.struct("id", "rest", "total", "centre", "apart")
    crowd = Window.partitionBy("item", "crowd")
    beside = crowd.orderBy("drawn", "id").rowsBetween(-_NEIGHBOURS, _NEIGHBOURS)
    changed = crowd.orderBy(F.desc(F.col("rest") / F.col("total")), "id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    least_changed = F.array_compact(F.array(*[F.nth_value(holder, k + 1).over(changed) for k in range(_NEIGHBOURS)]))
    rare = _in_groups(_rare_shingles(texts, ties, size, similarity), labels)
    rare = rare.withColumns({"near": F.collect_list(holder).over(beside), "least_changed": least_changed})
    met = rare.filter("apart").withColumn("near", F.explode(F.concat("near", "least_changed")))
    return _worth_comparing(met, similarity).join(ties, ["one", "other"], "left_anti")


def _pairs_across(rare: DataFrame, similarity: float) -> DataFrame:
    """All pairs of holders of a rare shingle that are still in different groups.

    One of the two is outside the group that most holders are in, so only the holders outside
    it are joined with all. Holders with too little left for the shortest one are left out."""
    sizes = rare.groupBy("item", "centre").agg(F.count(F.lit(1)).alias("n"), F.min("total").alias("least"))
    split = sizes.groupBy("item").agg(F.max_by("centre", F.struct("n", "centre")).alias("main"), F.min("least").alias("least"), F.count(F.lit(1)).alias("groups"))
    held = rare.join(split.filter("groups > 1").drop("groups"), "item")
    held = held.filter(F.col("rest") * (1 + similarity) >= (F.col("total") + F.col("least")) * similarity - 1e-6)
    outside = held.filter("centre != main").select("item", "id", "rest", "total", "centre", "apart")
    near = held.select("item", F.struct("id", "rest", "total", "centre", "apart").alias("near"))
    return _worth_comparing(outside.join(near, "item"), similarity)


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    bands: int = 32,
    band_rows: int = 4,
) -> DataFrame:
    """The group of near-duplicates that each document belongs to: (id, ``group_id``,
    ``group_size``), where the group id is its smallest document id.

    Two documents are linked when their bags of ``shingle_words``-word shingles have a
    weighted Jaccard similarity of ``similarity`` or more; groups are what links connect.

    1. One pass over the texts makes a BagMinHash signature per document and cuts it into
       bands. Documents with equal bags are one from here on.
    2. In each band, documents with equal values are tied to the smallest id among them, so
       a bucket of any size gives one pair per member and never all pairs.
    3. A pair is dropped when its signatures are far apart, and else compared exactly.
    4. Where a centre is unlike some of its bucket, those may still be like others there.
       They are compared with some holders of the same rarest shingles, which connects most of
       them, and then with all holders that are still in other groups.
    5. Connected components of the confirmed links are the groups.

    With 32 bands of 4 places, two documents at the similarity of 0.8 meet in a band with a
    chance above 0.9999999, in 13 of them on average.

    A document without words, or without text, is a group of its own. Rows equal in id and
    text are one document, each row counted in ``group_size``; rows that share only their id,
    or lack one, are compared each for itself. The group id is NULL if no row of the group
    has an id. Other columns are ignored.
    """
    rows = _labelled_rows(docs, id_col, text_col, shingle_words, similarity, bands, band_rows)
    groups = rows.groupBy("label").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, "label").select(F.col("id").alias(id_col), "group_id", "group_size")


def _labelled_rows(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 5, similarity: float = 0.8, bands: int = 32, band_rows: int = 4
) -> DataFrame:
    """Per row of ``docs`` its id, its ``key`` of id and text, and the ``label`` of its group."""
    spark, kind = docs.sparkSession, "bigint"
    key = row_key(id_col, text_col)
    texts = docs.select(key.alias("id"), F.col(text_col).cast("binary").alias("text"))
    signed, signed_at = staged(
        mapped(texts, partial(_sign, size=shingle_words, bands=bands, rows=band_rows), f"id {kind}, content binary, sketch binary, bands array<bigint>"),
        "signatures",
    )
    first_of = signed.groupBy("content").agg(F.min("id").alias("first"))
    copies, copies_at = staged(signed.select("id", "content").join(first_of, "content").select("id", "first"), "copies")
    firsts = signed.join(copies.filter("id = first").select("id").distinct(), "id", "left_semi")

    members = firsts.select("id", F.explode("bands").alias("band"))
    centres = members.groupBy("band").agg(F.min("id").alias("one"), F.max("id").alias("last")).filter("one < last")
    pairs = members.join(centres.select("band", "one"), "band").filter("one < id").select("one", F.col("id").alias("other")).distinct()
    sketches = firsts.select("id", "sketch").dropDuplicates(["id"])
    folders = [signed_at, copies_at]

    def compared(pairs: DataFrame) -> DataFrame:
        """The pairs with a mark whether they are alike: in their sketches, then in full."""
        sketched = pairs.join(sketches.toDF("one", "one_sketch"), "one").join(sketches.toDF("other", "other_sketch"), "other")
        sketched = sketched.select("one", "other", "one_sketch", "other_sketch")
        judged, judged_at = staged(mapped(sketched, partial(_promising, similarity=similarity), f"one {kind}, other {kind}, alike boolean"), "candidates")
        promising = judged.filter("alike").drop("alike")
        ends = broadcast_ids(promising.select("one").union(promising.select("other")).toDF("id"))
        wanted = texts.join(ends, "id", "left_semi").dropDuplicates(["id"])
        full = promising.join(wanted.toDF("other", "other_text"), "other").join(wanted.toDF("one", "one_text"), "one")
        full = full.select("one", "other", "one_text", "other_text")
        full, full_at = staged(mapped(full, partial(_confirmed, size=shingle_words, similarity=similarity), f"one {kind}, other {kind}, alike boolean"), "compared")
        folders.extend([judged_at, full_at])
        return judged.filter("not alike").unionByName(full)

    ties = compared(pairs)
    links = ties.filter("alike").select("one", "other")
    further = compared(_pairs_by_rarest(texts, ties, connected_components(links, "one", "other"), shingle_words, similarity))
    links = links.unionByName(further.filter("alike").select("one", "other"))
    rare, rare_at = staged(_in_groups(_rare_shingles(texts, ties, shingle_words, similarity), connected_components(links, "one", "other")), "rare-shingles")
    folders.append(rare_at)
    known = ties.unionByName(further)
    rest = compared(_pairs_across(rare, similarity).join(known, ["one", "other"], "left_anti"))
    links = links.unionByName(rest.filter("alike").select("one", "other"))
    labels = connected_components(links, "one", "other").toDF("first", "label")
    grouped = copies.join(labels, "first", "left").groupBy(F.col("id").alias("key")).agg(F.min(F.coalesce("label", "first")).alias("label"))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key")).join(grouped, "key", "left")
    rows, _ = staged(rows.select("id", "key", F.coalesce("label", "key").alias("label")), "groups")
    for path in folders:
        remove_work_dir(spark, path)
    return rows


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of :func:`near_duplicate_groups`, the one with the
    smallest id; rows without an id come last. All columns stay. Of rows equal in id and text,
    the one whose other columns have the smallest hash is kept."""
    rows = _labelled_rows(docs, id_col, text_col)
    first = rows.groupBy("label").agg(F.min_by("key", F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
    others = broadcast_ids(rows.join(first, "label").filter("key != first").select("key"))
    repeated = broadcast_ids(rows.groupBy("key").count().filter("count > 1").select("key"))
    keyed = docs.select(row_key(id_col, text_col).alias("key"), F.struct(*docs.columns).alias("row")).join(others, "key", "left_anti")
    one_each = keyed.join(repeated, "key", "left_semi").groupBy("key").agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    return keyed.join(repeated, "key", "left_anti").unionByName(one_each).select("row.*")
