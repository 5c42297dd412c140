"""Scans and models over single documents."""

import hashlib
import re
import time

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import credentials, language, licenses, outliers, quality, toxicity

DOCS = "doc_id long, text string, lang string, source string, score string, n_words string"


def docs(spark, texts):
    """Rows with the given texts, and two columns named like results."""
    return spark.createDataFrame([(k, t, "en", "web", "x", "y") for k, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "a", "same words here", "same words here", "é" * 30, "word " * 30_000]


def test_license_phrases_match_a_plain_search(spark):
    texts = [*ODD, "All rights reserved. Licensed under CC BY-NC 4.0; cc cc by all rights", "GNU General Public License, all RIGHTS reserved general public", "cc-by cc by"]
    rows = {r.doc_id: r for r in licenses.license_matches(docs(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        expected = {(label, i) for label, phrase in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()}
        assert {(m.label, m.start) for m in rows[k].whole if m.label in licenses.PHRASES} == expected
        assert rows[k].n_words == len(words)


def test_changed_license_notices_are_covered(spark):
    text = "Permission is hereby granted, free of cost, to any person obtaining one copy of this software and associated documentation files"
    (row,) = licenses.license_matches(docs(spark, [text])).collect()
    assert [s.label for s in row.spans] == ["mit"] and 0.6 <= row.spans[0].cover < 1 and not row.whole


def test_weak_credentials_need_a_partner(spark):
    # Made-up credentials.
    opaque = "abcdefghijKLMNOPQRST0123456789+/abcdEFGH"
    texts = [*ODD, f"user: alice and {opaque}", f"only {opaque}", "see https://example.com/page", "password = hunter2222 token=short", f"user: alice {'x ' * 400} {opaque}", "AKIA" + "Q" * 16]
    rows = {r.doc_id: [s.kind for s in r.spans] for r in credentials.linked_credentials(docs(spark, texts)).collect()}
    assert [rows[k] for k in range(len(ODD), len(texts))] == [["account", "opaque"], [], [], ["assign"], [], ["access"]]
    assert not any(rows[k] for k in range(len(ODD)))


def test_toxic_words_are_found_behind_disguises(spark):
    lexicon = toxicity.Lexicon({"idiot ": 5.0, "trash ": 5.0}, toxicity.EXCEPTIONS)
    texts = [*ODD, "You IDIOT!", "you 1d10t", "an іdіоt", "idiotic plans", "put it in the trash can", "what trash"]
    scores = [r.score for r in toxicity.toxicity_scores(docs(spark, texts), lexicon).orderBy("doc_id").collect()]
    assert [s > 0.5 for s in scores] == [False] * len(ODD) + [True, True, True, False, False, True]
    assert toxicity.toxicity_scores(docs(spark, texts).limit(0), lexicon).count() == 0


def labelled(spark, folder):
    table = spark.read.parquet(f"{folder}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{folder}/sf0.1/labels.parquet")
    return table, labels, F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def test_quality_is_learned_from_good_texts_alone(spark, data_root):
    table, labels, held = labelled(spark, data_root)
    model = quality.train_quality_model(table, labels.filter(~held & (F.col("quality") == 1)), most_texts=3000)
    assert 0.6 < model.prior < 0.95
    rows = quality.quality_scores(table, model).join(labels.filter(held), "doc_id").collect()
    right = sum((r.score >= 0.3) == (r.quality == 1) for r in rows)
    assert right / len(rows) > 0.97
    odd = docs(spark, ODD)
    assert quality.quality_scores(odd, model).filter("score between 0 and 1").count() == len(ODD)
    kept = quality.drop_poor(odd, model, least=0.0)
    assert kept.columns == odd.columns and kept.count() == len(ODD)
    with pytest.raises(ValueError):
        quality.train_quality_model(odd, odd.limit(0))


def test_toxic_lexicon_holds_on_unseen_documents(spark, data_root):
    table, labels, held = labelled(spark, data_root)
    lexicon = toxicity.learn_lexicon(table, labels.filter(~held))
    rows = toxicity.toxicity_scores(table, lexicon).join(labels.filter(held), "doc_id").collect()
    found = sum(r.score >= 0.5 for r in rows if r.toxic == 1) / sum(r.toxic == 1 for r in rows)
    wrong = sum(r.score >= 0.5 for r in rows if r.toxic == 0) / sum(r.toxic == 0 for r in rows)
    assert found > 0.75 and wrong < 0.03


def test_counts_match_a_plain_count_and_junk_is_an_outlier(spark):
    clean = [" ".join(hashlib.md5(f"{k}-{i}".encode()).hexdigest()[: 3 + i % 5] for i in range(80 + k)) for k in range(60)]
    junk = " ".join(f"{hashlib.md5(str(i).encode()).hexdigest()[:5]}$$$" for i in range(90))
    texts = [*ODD, "a b c d a b c a b c\nx y\nx y\n \n", *clean, junk]
    rows = outliers.statistic_outliers(docs(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        words = (text or "").split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if len(words) < 1000 and windows.count(w) > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert len(words) >= 1000 or row.n_repeat_words == len(again)
    assert rows[-1].outlier and not any(r.outlier for r in rows[len(ODD) + 1 : -1])


def test_pages_without_text_follow_their_host(spark):
    words = {"en": "the house and the garden with other things", "de": "das haus und der garten mit anderen dingen"}
    known = spark.createDataFrame([(k, lang, text) for k, (lang, text) in enumerate(words.items())], "doc_id long, lang string, text string")
    # Made-up pages: one host writes German but declares English everywhere.
    pages = [(k, f"https://a.example/{k}", f'<html lang="en"><p>{words["de"]}</p></html>') for k in range(20)]
    pages += [(k, f"https://b.example/{k}", f'<html lang="en"><p>{words["en"]}</p></html>') for k in range(20, 40)]
    pages += [(40, "https://a.example/x", "<html></html>"), (41, "https://b.example/x", None), (42, None, None)]
    rows = {r.page_id: r.language for r in language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), known).collect()}
    assert [rows[k] for k in range(42)] == ["de"] * 20 + ["en"] * 20 + ["de", "en"] and rows[42] in words


def test_hostile_long_texts_take_no_longer_than_others():
    started = time.monotonic()
    size = 5_000_000
    assert credentials.credential_spans("http:" * (size // 5), 300) == []
    for part in ("<!--", "<script ", "<", "<nav>", "&amp"):
        language.page_text(part * (size // len(part) // 5))
    lexicon = toxicity.Lexicon({"trash": 3.0}, toxicity.EXCEPTIONS)
    found = toxicity.toxic_terms(toxicity.folded("trash can trash " * (size // 16)), toxicity._automaton(lexicon))
    assert len(found) == size // 16
    assert time.monotonic() - started < 60


def test_markup_is_hidden_and_unclosed_markup_hides_only_its_tag():
    page = "<nav>menu</nav>A<b>b</b> c&nbsp;d<!-- no > --><SCRIPT>x</b></script >e <style>f < g"
    assert language.page_text(page).split() == ["A", "b", "c", "d", "e", "f", "g"]
