"""Language of web pages from their text, declared language, address and host."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.text import mapped
from ledgerwatch.sources.tables import staged

_OPENING = re.compile(r"<(?:(!--)|(script|style|nav)\b)?", re.IGNORECASE)
_CLOSING = {name: re.compile(end, re.IGNORECASE) for name, end in {"": ">", "!--": "-->", "script": r"</script\s*>", "style": r"</style\s*>", "nav": r"</nav\s*>"}.items()}
_ENTITY = re.compile(r"&[a-z#0-9]+;", re.IGNORECASE)
_LETTERS = re.compile(r"[^\W\d_]+")
_GRAM = 3


def page_text(html: str) -> str:
    """The readable text of a page, without markup, scripts, styles and navigation.

    One forward pass: what was looked for in vain from one place is not looked for again, so
    pages full of unclosed tags take no longer than others. An unclosed part hides its tag only.
    """
    parts, at, missing = [], 0, set()
    while opened := _OPENING.search(html, at):
        parts.append(html[at : opened.start()])
        at = opened.end()
        for name in dict.fromkeys([(opened[1] or opened[2] or "").lower(), ""]):
            closed = None if name in missing else _CLOSING[name].search(html, at)
            if closed:
                at = closed.end()
                break
            missing.add(name)
    parts.append(html[at:])
    return _ENTITY.sub(" ", " ".join(parts))


def _grams(text: str) -> list[str]:
    words = f"  {' '.join(_LETTERS.findall(text.lower()))} "
    return [words[k : k + _GRAM] for k in range(1, len(words) - _GRAM + 1)]


def _counted(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}
    for lang, text in zip(*batch.columns, strict=True):
        counts.setdefault(lang.as_py(), Counter()).update(_grams(text.as_py() or ""))
    rows = [(lang, gram, n) for lang, own in counts.items() for gram, n in own.items()]
    if rows:
        langs, grams, n = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(langs), pa.array(grams), pa.array(n, pa.int64())], ["lang", "gram", "n"])


def train_letter_model(texts: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", most_texts: int = 5_000, most_grams: int = 5_000) -> tuple[list[str], dict[str, np.ndarray]]:
    """Languages, and per run of three letters the log chance of it in each language, from
    about ``most_texts`` texts of each language and the ``most_grams`` commonest runs of each,
    so that a rare language and one of many characters have their place beside a common one."""
    known = texts.filter(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shares = known.groupBy("lang").agg((F.lit(float(most_texts)) / F.count(F.lit(1))).alias("share"))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(5), "id", "text"), 11) / F.lit(2.0**53)
    chosen = known.join(F.broadcast(shares), "lang").filter(chance < F.col("share")).select("lang", "text")
    counts = mapped(chosen, _counted, "lang string, gram string, n bigint").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    counts, _ = staged(counts, "letter-runs")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    common = counts.withColumn("place", place).filter(F.col("place") <= most_grams).select("gram").distinct()
    by_gram = counts.join(common, "gram", "left_semi").groupBy("gram")
    rows = by_gram.agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n")).collect()
    langs = sorted({lang for row in rows for lang in row.n})
    table = np.array([[row.n.get(lang, 0) + 0.5 for lang in langs] for row in rows]).reshape(len(rows), len(langs))
    return langs, dict(zip((row.gram for row in rows), np.log(table / table.sum(axis=0)), strict=True))


def _likelihoods(batch: pa.RecordBatch, langs: list[str], model: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Log likelihood of each page's text in each language. Neighbouring runs overlap, and
    pages repeat themselves, so a text counts as 60 independent runs at most: a long one
    must not drown all other evidence."""
    sums = np.zeros((batch.num_rows, len(langs)))
    for k, html in enumerate(batch.column("html")):
        counts = Counter(_grams(page_text(html.as_py() or "")))
        known = [(model[gram], n) for gram, n in counts.items() if gram in model]
        if known:
            total = sum(n for _, n in known)
            sums[k] = sum(chances * n for chances, n in known) / total * min(total / _GRAM, 60.0)
    chances = np.exp(sums - sums.max(axis=1, keepdims=True))
    chances /= chances.sum(axis=1, keepdims=True)
    pages = batch.drop_columns(["html"]).take(pa.array(np.repeat(np.arange(batch.num_rows), len(langs))))
    columns = [*pages.columns, pa.array(langs * batch.num_rows, pa.string()), pa.array(sums.reshape(-1)), pa.array(chances.reshape(-1))]
    yield pa.RecordBatch.from_arrays(columns, [*pages.schema.names, "lang", "text", "chance"])


def _smoothed(rows: DataFrame, by: str, wider: DataFrame, on: list[str], strength: float) -> DataFrame:
    """(``by``, lang, prior): shares of languages per value of ``by``, as if ``strength``
    more pages had been seen with the shares of the ``wider`` group."""
    counts = rows.groupBy(*dict.fromkeys([by, *on, "lang"])).agg(F.sum("chance").alias("n")).join(wider.withColumnRenamed("prior", "wider"), [*on, "lang"])
    total = F.sum("n").over(Window.partitionBy(by))
    return counts.select(by, "lang", ((F.col("n") + strength * F.col("wider")) / (total + strength)).alias("prior"))


def page_languages(
    pages: DataFrame,
    known_texts: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    strength: float = 5.0,
) -> DataFrame:
    """The most likely language of each page: (id, ``language``, ``probability``,
    ``text_language``, ``declared``, ``host``).

    Bayes' rule joins four kinds of evidence. The text has a likelihood under a model of
    letter runs trained on ``known_texts`` (columns doc_id, lang, text). The language
    declared in the markup has one from how often pages whose text is in a language declare
    it, so a site that always declares English proves little. The prior comes from the
    page's host, smoothed by ``strength`` pages' worth of its address suffix, and that by
    the whole table. All counts are grouped sums over every page, combined before they are
    shuffled, so one host may own any share of the pages.

    A page without text, declaration or readable address is judged by what is left; with
    nothing at all by the whole table. Rows that repeat an id give one row, judged by the
    clearest of them. Other columns are ignored. Without known texts nothing can be told, and
    a ValueError says so.
    """
    langs, model = train_letter_model(known_texts)
    if not langs:
        raise ValueError("no text of known language to learn from")
    host = F.regexp_extract(url_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)
    declared = F.regexp_extract(html_col, r"(?i)<html[^<>]*\blang\s*=\s*[\"']?([a-z]{2,3})", 1)
    known = pages.select(
        F.col(id_col).alias("id"),
        F.lower(F.coalesce(host, F.lit(""))).alias("host"),
        F.lower(F.coalesce(declared, F.lit(""))).alias("declared"),
        F.col(html_col).alias("html"),
    )
    kind = pages.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, host string, declared string, lang string, text double, chance double"
    rows, _ = staged(mapped(known, partial(_likelihoods, langs=langs, model=model), schema), "page-evidence")
    rows = rows.withColumn("suffix", F.substring_index("host", ".", -1))

    overall = rows.groupBy("lang").agg(F.sum("chance").alias("n"))
    shares = overall.select("lang", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("prior"))
    suffixes = _smoothed(rows, "suffix", shares, [], strength)
    hosts = _smoothed(rows, "host", suffixes, ["suffix"], strength)
    says = rows.groupBy("declared", "lang").agg(F.sum("chance").alias("both")).join(overall, "lang")
    says = says.select("declared", "lang", F.when(F.col("declared") == "", 1.0).otherwise((F.col("both") + 0.5) / (F.col("n") + 10)).alias("says"))

    judged = rows.join(hosts, ["host", "lang"]).join(says, ["declared", "lang"])
    judged = judged.withColumn("belief", F.col("text") + F.log(F.col("prior") + 1e-9) + F.log("says"))
    best = judged.groupBy("id").agg(
        F.max_by("lang", F.struct("belief", "lang")).alias("language"),
        F.max("belief").alias("top"),
        F.collect_list("belief").alias("beliefs"),
        F.max_by("lang", F.struct("text", "lang")).alias("text_language"),
        F.max(F.nullif("declared", F.lit(""))).alias("declared"),
        F.max(F.nullif("host", F.lit(""))).alias("host"),
    )
    odds = F.aggregate("beliefs", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("top")))
    return best.select(F.col("id").alias(id_col), "language", (1 / odds).alias("probability"), "text_language", "declared", "host")
