"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from ledgerwatch.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def compared(texts, shortest=6, least=5, factor=5):
    counts = Counter()
    for text in texts:
        counts.update(re.findall(f"[a-zÀ-ÿ]{{{shortest},}}", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {w: n for w, n in counts.items() if n >= least}
    rows, form = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= factor * n else None
        rows[word] = (n, len(others), form[word], counts[best] if form[word] else None)
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows[word] += (root,)
    return rows


@pytest.mark.parametrize("block_words", [20_000, 7])
def test_variants_match_all_pairs(spark, block_words):
    rng = random.Random(11)
    stems = ["".join(rng.choice("abcdeéßxyz") for _ in range(rng.randrange(5, 12))) for _ in range(60)] + ["q" * 70, "qwertz" * 12]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([6, 40, 300])
        for _ in range(6):
            k, kind = rng.randrange(len(stem)), rng.randrange(3)
            other = stem[:k] + rng.choice(["", "a", "é", "z"]) + stem[k + (kind > 0) :]
            words += [other.capitalize()] * rng.choice([1, 5, 8, 50])
    rng.shuffle(words)
    texts = [None, "", "x" * 50_000, *(", ".join(words[k : k + 500]) for k in range(0, len(words), 500))]
    docs = spark.createDataFrame([(t, "a", 1) for t in texts], "text string, word string, n long").repartition(4)
    rows = spelling.spelling_variants(docs, block_words=block_words).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == compared(texts)
    assert len(rows) == len({r.word for r in rows}) > 100


def test_texts_without_frequent_words(spark):
    docs = spark.createDataFrame([(None,), ("a few words only",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
