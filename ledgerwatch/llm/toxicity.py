"""Toxicity: a weighted lexicon matched by Aho-Corasick in folded text."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.labels import labelled_texts
from ledgerwatch.llm.text import mapped
from ledgerwatch.sources.tables import staged

#: Characters that stand in for a Latin letter: Cyrillic and Greek look-alikes, then digits.
_LOOK_ALIKES = str.maketrans("аеорсухіјѕԁһкмтвнαεορτυικνχ013457", "aeopcyxijsdhkmtbhaeoptuiknxoieast")
_SIGNS = str.maketrans("@$!", "asi")
_SIGN_INSIDE = re.compile(r"(?<=[^\W\d_])[@$!](?=[^\W\d_])")
_WORD = re.compile(r"[^\W_]+")
#: Lengths of word beginnings that may become lexicon entries, besides whole words.
_STEMS = range(4, 9)


class Lexicon(NamedTuple):
    """Weights of word beginnings and whole words (these end in a space), and phrases in
    which they mean no harm."""

    weights: dict[str, float]
    exceptions: frozenset[str]


#: Harmless phrases around words that are also insults.
EXCEPTIONS = frozenset({"trash can", "trash bin", "clown fish", "clownfish", "pond scum"})


def folded(text: str) -> str:
    """Words in lower case, each between single spaces, with look-alike letters, digits and
    signs inside words read as the letters they stand for."""
    text = text.lower().translate(_LOOK_ALIKES)
    if "@" in text or "$" in text or "!" in text:
        text = _SIGN_INSIDE.sub(lambda m: m[0].translate(_SIGNS), text)
    return f" {' '.join(_WORD.findall(text))} "


def _entries(text: str) -> set[str]:
    """Possible lexicon entries of a folded text."""
    words = set(text.split())
    return {w[:n] for w in words for n in _STEMS if len(w) > n} | {f"{w} " for w in words if len(w) > 2}


def _counted(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    with_label, without = Counter(), Counter()
    for text, label in zip(*batch.columns, strict=True):
        (with_label if label.as_py() else without).update(_entries(folded(text.as_py() or "")))
    entries = list(with_label)
    yield pa.RecordBatch.from_arrays(
        [pa.array(entries, pa.string()), pa.array([with_label[e] for e in entries]), pa.array([without[e] for e in entries])],
        ["entry", "toxic", "other"],
    )
    rest = [e for e in without if e not in with_label]
    yield pa.RecordBatch.from_arrays(
        [pa.array(rest, pa.string()), pa.array([0] * len(rest), pa.int64()), pa.array([without[e] for e in rest], pa.int64())],
        ["entry", "toxic", "other"],
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_labelled: int = 20_000,
    support: int = 5,
    precision: float = 0.9,
) -> Lexicon:
    """Learn the lexicon from about ``most_labelled`` labelled documents.

    Equal texts count once. An entry must occur in ``support`` toxic documents or more, and
    ``precision`` of the documents that hold it must be toxic. Of these, entries are taken
    one at a time, each the one that explains most toxic documents not yet explained, while
    it explains two or more, so words that merely stand beside an insult stay out. The
    weight is the log odds.
    Without labels the lexicon is empty and every text scores 0.
    """
    texts, _ = staged(labelled_texts(docs, labels, label_col, id_col, text_col, most_labelled).groupBy("text").agg(F.max("label").alias("label")), "labelled")
    counts = mapped(texts.select("text", "label"), _counted, "entry string, toxic bigint, other bigint")
    counts = counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    good = counts.filter((F.col("toxic") >= support) & (F.col("toxic") >= precision * (F.col("toxic") + F.col("other"))))
    odds = {row.entry: math.log((row.toxic + 0.5) / (row.other + 0.5)) for row in good.collect()}

    holding = defaultdict(set)
    for k, row in enumerate(texts.filter("label = 1").select("text").toLocalIterator()):
        for entry in _entries(folded(row.text or "")) & odds.keys():
            holding[entry].add(k)
    weights = {}
    while holding:
        entry = max(holding, key=lambda e: (len(holding[e]), odds[e], len(e), e))
        explained = set(holding[entry])
        if len(explained) < 2:
            break
        weights[entry] = odds[entry]
        holding = {e: rest for e, docs_ in holding.items() if (rest := docs_ - explained)}
    return Lexicon(weights, EXCEPTIONS)


def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        found.add_word(f" {entry}", (entry, weight))
    for phrase in lexicon.exceptions:
        found.add_word(folded(phrase), (phrase, None))
    found.make_automaton()
    return found


def toxic_terms(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, float]]:
    """Lexicon entries in a folded text, without those inside an exception phrase."""
    hits = [(end - len(word) - (weight is None), end, word, weight) for end, (word, weight) in automaton.iter(text)]
    harmless = sorted((start, end) for start, end, _, weight in hits if weight is None)
    starts = [start for start, _ in harmless]
    # How far any exception that starts by then goes on.
    reach = [-1, *accumulate((end for _, end in harmless), max)]
    return [(word, weight) for start, end, word, weight in hits if weight is not None and reach[bisect_right(starts, start)] < end]


def _score(batch: pa.RecordBatch, lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    automaton = _automaton(lexicon)
    scores, terms = [], []
    for text in batch.column(1):
        words = folded(text.as_py() or "")
        found = toxic_terms(words, automaton) if lexicon.weights else []
        total = sum(weight for _, weight in found)
        scores.append(1 - math.exp(-total / math.log(math.e + words.count(" ") / 100)))
        terms.append(sorted({entry.strip() for entry, _ in found}))
    yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(terms, pa.list_(pa.string()))], ["id", "score", "terms"])


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of each document: (id, ``score`` from 0 to 1, ``terms`` found).

    Look-alike letters, digits and signs are folded first, so ``1d10t`` is read as written
    plainly. One Aho-Corasick pass finds all entries; those inside an exception phrase do
    not count. The sum of weights is divided by the logarithm of the length, so that a word
    weighs less in a long text, and mapped to 0..1. Missing and empty texts score 0.
    Repeated rows are scored each for itself, and other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return mapped(texts, partial(_score, lexicon=lexicon), f"id {kind}, score double, terms array<string>").withColumnRenamed("id", id_col)
