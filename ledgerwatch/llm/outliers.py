"""Quality rules: plain counts per document and robust multivariate outliers per group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.mixing import word_count
from ledgerwatch.llm.text import let
from ledgerwatch.sources.tables import staged

_GAP = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"
#: The statistics compared, each with the smallest spread that counts as real: without one,
#: a group in which nearly all documents agree would turn any difference into an outlier.
STATISTICS = {
    "log_words": ("ln(n_words + 1)", 0.5),
    "word_length": ("ln((word_chars + 5) / (n_words + 1))", 0.12),
    "symbols": ("sqrt(n_symbols / (n_words + 1))", 0.10),
    "repeats": ("sqrt(n_repeat_words / (n_words + 1))", 0.12),
    "lines_again": ("sqrt(n_dup_lines / (n_lines + 1))", 0.12),
}


def chi_square_tail(x: float, freedom: int) -> float:
    """Chance that a chi-square value of an odd number of degrees of freedom exceeds ``x``."""
    term = tail = math.sqrt(2 * x / math.pi) * math.exp(-x / 2)
    for k in range(3, freedom, 2):
        term *= x / k
        tail += term
    return math.erfc(math.sqrt(x / 2)) + (tail if freedom > 1 else 0.0)


def chi_square_limit(tail: float, freedom: int) -> float:
    """The value that a chi-square value exceeds with the chance ``tail``, by bisection."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(middle, freedom) > tail else (low, middle)
    return high


def core_spread(core: float, freedom: int) -> float:
    """Variance of normal data over that of the share ``core`` of it nearest the centre."""
    return core / (1 - chi_square_tail(chi_square_limit(1 - core, freedom), freedom + 2))


def repeated_words(text: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Windows are hashed and sorted with their places, which brings equal ones together.
    Each place of a repeated window covers three words, less those that the next covers.
    """

    def places(words: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("window"), i.alias("at")),
        )
        return F.when(F.size(words) > 3, windows)

    def again(windows: Column) -> Column:
        last = F.size(windows) - 1
        same = F.filter(
            windows,
            lambda x, i: ((i > 0) & (windows[F.greatest(i - 1, F.lit(0))]["window"] == x["window"]))
            | ((i < last) & (windows[F.least(i + 1, last)]["window"] == x["window"])),
        )
        return F.sort_array(F.transform(same, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        last = F.size(at) - 1
        steps = F.transform(at, lambda x, i: F.when(i < last, F.least(F.lit(3), at[F.least(i + 1, last)] - x)).otherwise(3))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    words = F.filter(F.split(text, _GAP), lambda w: w != "")
    return F.coalesce(let(let(let(let(words, places), lambda w: F.sort_array(w)), again), covered), F.lit(0)).cast("long")


def text_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    counted = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("unlike")))
    return docs.select(
        "*",
        word_count(text_col).alias("n_words"),
        F.length(F.regexp_replace(text, _GAP, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_words(text).alias("n_repeat_words"),
        counted.alias("lines"),
    ).select("*", F.col("lines.n").cast("long").alias("n_lines"), (F.col("lines.n") - F.col("lines.unlike")).cast("long").alias("n_dup_lines")).drop("lines")


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of the statistics to ``centre`` under the Cholesky
    factor ``factor`` (lower rows, one after another), by forward substitution."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col("centre")[i]
        for j in range(i):
            rest = rest - F.col("factor")[i * (i + 1) // 2 + j] * solved[j]
        solved.append(rest / F.col("factor")[i * (i + 1) // 2 + i])
    return sum((x * x for x in solved[1:]), solved[0] * solved[0])


def _estimates(rows: DataFrame, keys: list[str], names: list[str], floors: list[float]) -> DataFrame:
    """Per group the mean of the statistics and the Cholesky factor of their covariance,
    with the floors' squares added to its diagonal, and the covariance's log determinant."""
    sums = [F.avg(n).alias(f"m{i}") for i, n in enumerate(names)]
    sums += [F.covar_pop(a, names[j]).alias(f"c{i}_{j}") for i, a in enumerate(names) for j in range(i + 1)]
    out = rows.groupBy(*keys).agg(*sums)
    for i in range(len(names)):
        for j in range(i + 1):
            left = F.col(f"c{i}_{j}") + (F.lit(floors[i] ** 2) if i == j else F.lit(0.0))
            for k in range(j):
                left = left - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
            out = out.withColumn(f"l{i}_{j}", F.sqrt(F.greatest(left, F.lit(1e-12))) if i == j else left / F.col(f"l{j}_{j}"))
    factor = F.array(*[F.col(f"l{i}_{j}") for i in range(len(names)) for j in range(i + 1)])
    spread = sum((F.log(f"l{i}_{i}") for i in range(1, len(names))), F.log("l0_0"))
    return out.select(*keys, F.array(*[F.col(f"m{i}") for i in range(len(names))]).alias("centre"), factor.alias("factor"), spread.alias("spread"))


def _joined(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    groups = groups.withColumnsRenamed({k: f"of_{k}" for k in keys})
    condition = same[0]
    for x in same[1:]:
        condition = condition & x
    return rows.join(groups, condition).drop(*[f"of_{k}" for k in keys])


def statistic_outliers(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_cols: tuple[str, ...] = ("lang", "source"),
    core: float = 0.75,
    steps: int = 3,
    false_alarms: float = 1e-4,
) -> DataFrame:
    """Documents whose text statistics lie far outside those of their language and source.

    Returns per row the id, the counts of :func:`text_counts`, ``distance`` (squared robust
    Mahalanobis distance) and ``outlier``. In normal data the share ``false_alarms`` of
    documents are outliers: the limit is that tail of the chi-square distribution for five
    statistics, widened because a group's core spreads less than the whole group.

    Each group's centre and covariance are minimum-covariance-determinant estimates, so
    the junk being looked for does not widen them. From two starts, the documents nearest
    the medians and those with the fewest symbols and repeats, every step keeps the share
    ``core`` of a group with the smallest distances and estimates again, which can only
    shrink the determinant. The start that ends with the smaller determinant counts.
    Quantiles, means and covariances are grouped aggregates, combined before the shuffle,
    so a group may hold any share of the table.

    Missing text counts as empty. Missing group values form a group of their own. In a
    small group the floors on the spreads (:data:`STATISTICS`) keep distances sensible; a
    single document has distance 0. Rows that repeat an id are judged each for itself.
    """
    names, floors = list(STATISTICS), [floor for _, floor in STATISTICS.values()]
    cutoff = chi_square_limit(false_alarms, len(names)) * core_spread(core, len(names))
    keys = [f"group_{k}" for k in range(len(group_cols))]
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[F.col(c).alias(k) for c, k in zip(group_cols, keys, strict=True)])
    counted = text_counts(own, "text").drop("text")
    table, _ = staged(counted.select("*", *[F.expr(value).alias(name) for name, (value, _) in STATISTICS.items()]), "text-statistics")

    medians = table.groupBy(*keys).agg(F.array(*[F.percentile_approx(n, 0.5, 1000) for n in names]).alias("middle"))
    away = sum((F.abs(F.col(n) - F.col("middle")[i]) / floors[i] for i, n in enumerate(names)), F.lit(0.0))
    plain = F.col("symbols") / floors[2] + F.col("repeats") / floors[3] + F.col("lines_again") / floors[4]
    starts = F.explode(F.array(F.struct(F.lit(0).alias("start"), away.alias("far")), F.struct(F.lit(1).alias("start"), plain.alias("far"))))
    ranked = _joined(table, medians, keys).select(*keys, *names, starts.alias("s")).select(*keys, *names, "s.*")
    run = [*keys, "start"]
    for _ in range(steps):
        nearest = _joined(ranked, ranked.groupBy(*run).agg(F.percentile_approx("far", core, 1000).alias("edge")), run).filter("far <= edge")
        estimates, _ = staged(_estimates(nearest, run, names, floors), "group-estimates")
        ranked = _joined(ranked.drop("far"), estimates, run).select(*run, *names, _distance(names).alias("far"))
    best = Window.partitionBy(*keys).orderBy("spread", "start")
    chosen = estimates.withColumn("place", F.row_number().over(best)).filter("place = 1").select(*keys, "centre", "factor")
    judged = _joined(table, chosen, keys).withColumn("distance", _distance(names))
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    return judged.select(F.col("id").alias(id_col), *counts, "distance", (F.col("distance") > cutoff).alias("outlier"))
