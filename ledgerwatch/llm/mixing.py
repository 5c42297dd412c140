"""Mixing sources to target weights with weighted sampling inside each source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.sources.tables import staged

#: Words are runs of characters other than spaces, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"
#: Slices of a source's sampling order, for each factor of e in the key, that are summed before
#: single documents are. No slice holds over a thousandth of equally weighted documents.
_SLICES = 512


def word_count(text_col: str) -> Column:
    """Words of a text; none if it is missing."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def prose_share(text_col: str) -> Column:
    """A plain quality weight from 0.05 to 1: the share of letters among all characters
    but white space. Text without characters weighs least."""
    letters = F.length(F.regexp_replace(text_col, r"[^\p{L}]+", ""))
    visible = F.length(F.regexp_replace(text_col, r"[\x20\x09-\x0D]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(F.try_divide(letters, visible), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """Word targets from (source, source_size): sources by code point, null last, take the
    weights in turn and share all words by them. None gets over ``most`` times its size;
    the excess goes to the others by weight until none is above.

    Sources meet their limit in the order of limit over weight. So one pass in that order
    finds the fill level, the words per unit of weight left for the sources not limited.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    share = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    limits = sizes.withColumn("weight", share).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum("limit").over(fill) - F.col("limit"))
    open_weight = F.sum("weight").over(everything) - (F.sum("weight").over(fill) - F.col("weight"))
    level = limits.withColumn("level", left / open_weight)
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.row_number().over(fill))
    level = level.withColumn("free", free).withColumn("level", F.min_by("level", "free").over(everything))
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return level.select("source", "source_size", target.alias("target"))


def _draw(id_col: str, text_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def mixed_copies(
    docs: DataFrame,
    weights: list[float],
    most: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    quality: Column | None = None,
    seed: int = 29,
) -> DataFrame:
    """How often a mix takes each document: (id, source, ``size``, ``source_size``,
    ``target``, ``copies``, ``draw``), sizes and targets in words. ``draw`` is the hash of id and
    text that decides the sampling.

    A source is taken whole as often as its target allows. What remains is drawn without
    replacement by Efraimidis and Spirakis: each document gets an exponential key divided
    by its quality weight (by default :func:`prose_share`), and the smallest keys are
    taken while their sizes stay within the rest of the target. Then later ones that still fit
    fill the gap, so a source ends nearer to its target than its smallest free document is
    large. Keys are hashes of seed, id and text, so reruns agree.

    The running sum over a source is taken in two steps, first over narrow slices of its
    order and then inside the one slice in which the target falls, so no task sorts a
    whole source. Documents without words, or without text, have size 0 and come once
    with each full pass. A missing source is a source of its own. Rows that repeat an id
    are sampled each for itself.
    """
    quality = prose_share(text_col) if quality is None else quality
    draw = _draw(id_col, text_col, seed)
    # 53 bits of a hash as a number above 0 and below 1.
    chance = (F.shiftrightunsigned(draw, 11) + F.lit(0.5)) / F.lit(2.0**53)
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        word_count(text_col).alias("size"),
        draw.alias("draw"),
        (-F.log(chance) / quality).alias("key"),
    )
    rows, _ = staged(rows.withColumn("slice", F.floor(F.log("key") * _SLICES)), "sampling-keys")

    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("long")
    targets = targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))

    before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    plan = slices.withColumn("before", before).join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    plan = plan.withColumn("whole", (F.col("rest") > 0) & (F.col("before") + F.col("slice_size") <= F.col("rest")))
    plan = plan.withColumn("cut", ~F.col("whole") & (F.col("before") < F.col("rest")))
    plan = plan.select(F.col("source").alias("of"), F.col("slice").alias("part"), "source_size", "target", "passes", "rest", "before", "whole", "cut")

    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
    inside = Window.partitionBy("source", "slice").orderBy("key", "id")
    reached = F.col("before") + F.sum("size").over(inside)
    kept = ["id", "source", "size", "draw", "key", "source_size", "target", "passes", "rest"]
    cut = placed.filter("cut").select(*kept, (reached <= F.col("rest")).cast("int").alias("extra"))
    others = placed.filter("not cut").select(*kept, F.col("whole").cast("int").alias("extra"))
    drawn, _ = staged(cut.unionByName(others), "sampled-documents")

    drawn = _filled(drawn)
    return drawn.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", (F.col("passes") + F.col("extra")).alias("copies"), "draw")


def _filled(drawn: DataFrame) -> DataFrame:
    """Take more of the documents not drawn, in the order of their keys, while one fits.

    Each round passes over those larger than what their source still lacks and takes the next
    ones up to it, so few rounds do. At last the smallest free document is taken if that comes
    nearer. Equal rows fit together or not at all.
    """
    of = F.col("source").alias("of")
    same_source, same_row = F.col("source").eqNullSafe(F.col("of")), F.col("draw") == F.col("drawn")
    short, _ = staged(drawn.groupBy(of).agg((F.first("rest") - F.sum(F.col("size") * F.col("extra"))).alias("short")), "missing-words")
    free, taken = drawn.filter("extra = 0 and size > 0").withColumn("slice", F.floor(F.log("key") * _SLICES)), None
    while True:
        left = free if taken is None else free.join(taken, same_source & same_row, "left_anti")
        fits = left.join(short, same_source).drop("of").filter("size <= short")
        slices = fits.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
        before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
        slices = slices.select(of, F.col("slice").alias("part"), before.alias("before")).withColumnRenamed("of", "from")
        first = fits.join(slices, F.col("source").eqNullSafe(F.col("from")) & (F.col("slice") == F.col("part"))).filter("before < short")
        reached = F.col("before") + F.sum("size").over(Window.partitionBy("source", "slice").orderBy("key", "draw"))
        more, _ = staged(first.withColumn("reached", reached).filter("reached <= short").select(of, F.col("draw").alias("drawn"), "size"), "drawn-to-fill")
        if more.isEmpty():
            break
        taken = more.drop("size") if taken is None else taken.unionByName(more.drop("size"))
        got = more.groupBy(F.col("of").alias("source")).agg(F.sum("size").alias("got"))
        short, _ = staged(short.join(got, same_source, "left").select("of", (F.col("short") - F.coalesce("got", F.lit(0))).alias("short")), "missing-words")
    least = left.groupBy("source").agg(F.min(F.struct("size", "key", "draw")).alias("least")).join(short, same_source).drop("of")
    last = least.filter("least.size - short < short").select(of, F.col("least.draw").alias("drawn"))
    taken = (last if taken is None else taken.unionByName(last)).distinct().withColumn("more", F.lit(1))
    more = F.greatest("extra", F.coalesce("more", F.lit(0)))
    return drawn.join(taken, same_source & same_row, "left").withColumn("extra", more).drop("of", "drawn", "more")


def mixed_documents(
    docs: DataFrame,
    weights: list[float],
    most: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 29,
) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as :func:`mixed_copies` says.

    Id, text and source may be missing. Rows that repeat all three are taken equally often,
    each for itself.
    """
    copies = mixed_copies(docs, weights, most, id_col, text_col, source_col, seed=seed).filter("copies > 0")
    copies = copies.groupBy("draw", F.col("source").alias("of")).agg(F.max("copies").cast("int").alias("copies"))
    rows = docs.select(_draw(id_col, text_col, seed).alias("draw"), F.col(source_col).alias("source"), F.struct(*docs.columns).alias("doc"))
    taken = rows.join(copies.withColumnRenamed("draw", "drawn"), (F.col("draw") == F.col("drawn")) & F.col("source").eqNullSafe(F.col("of")))
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
