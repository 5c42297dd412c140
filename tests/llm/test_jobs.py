"""The corpus jobs and the pipeline over stored tables, against plain recomputations."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from ledgerwatch.llm import jobs

TABLE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLDED_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def folded_words(text):
    return FOLDED_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(rows):
    out = {r.doc_id: r for r in rows}
    assert len(out) == len(rows)
    return out


def test_license_scan(spark, tables, texts):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    rows = by_id(jobs.license_scan(spark, tables).collect())
    for key, text in texts.items():
        words, row = folded_words(text), rows[key]
        places = [(k, name) for p, name in phrases.items() for k in range(len(words)) if tuple(words[k : k + len(p)]) == p]
        starts = [k for k, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({n for _, n in places})) and set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1


def test_quality_rules(spark, tables, texts):
    rows = by_id(jobs.quality_rules(spark, tables).collect())
    for key, text in texts.items():
        text, row = text or "", rows[key]
        words = TABLE_WORD.findall(text)
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(k, k + 3)}
        lines = [line for line in text.split("\n") if TABLE_WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert found == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.kept)


def test_shard_layout(spark, tables, texts):
    rows = by_id(jobs.shard_layout(spark, tables).collect())
    slots = defaultdict(list)
    for key, text in texts.items():
        row = rows[key]
        assert row.size == len((text or "").encode()) + 1 and row.text_crc32 == (None if text is None else zlib.crc32(text.encode()))
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_secret_scan(spark, tables, texts):
    assign = re.compile(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rules = [("assign", assign, 2, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32)]
    rows = by_id(jobs.secret_scan(spark, tables).collect())
    for key, text in texts.items():
        found = [(m.start(), k, m.end(), kind) for k, (kind, p, g, n) in enumerate(rules) for m in p.finditer(text or "") if len(m[g]) >= n]
        counts, row = Counter(kind for *_, kind in found), rows[key]
        written = [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found)]
        assert (row.n_assign, row.n_access, row.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == sha(",".join(written)) and set(written) <= {*row.spans.split(",")}


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.quality_classifier, "quality", 0.3), (jobs.toxicity_scan, "toxic", 0.5)])
def test_learned_scores(spark, data_root, job, label, least):
    tables = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = by_id(job(spark, tables).collect())
    marked = {r.doc_id: r[label] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    assert rows.keys() == texts
    for key, row in rows.items():
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= least) and row.held_out == (zlib.crc32(str(key).encode()) % 5 == 0)
    judged = [(rows[k].predicted, v) for k, v in marked.items() if k in rows and v is not None and rows[k].held_out]
    assert sum(p == v for p, v in judged) >= 0.8 * len(judged)


def test_source_mix(spark, tables, texts):
    rows = by_id(jobs.source_mix(spark, tables).collect())
    taken, target = Counter(), {}
    for key, text in texts.items():
        row = rows[key]
        assert row.size == len(TABLE_WORD.findall(text or "")) and row.taken <= 3 * row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
    assert abs(sum(target.values()) - sum(r.size for r in rows.values())) < 1
    for source, wanted in target.items():
        own = [r for r in rows.values() if r.source == source and r.size]
        free = [r.size for r in own if r.copies == int(wanted / r.source_size + 1e-9)]
        assert abs(taken[source] - wanted) < min(free, default=1)


def test_benchmark_passages(spark, tables, texts):
    items = [(r.item_id, folded_words(r.text)) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    windows = defaultdict(set)
    for item, words in items:
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[k : k + size])].add(item)
    sizes = {len(w) for w in windows}
    rows = by_id(jobs.benchmark_passages(spark, tables).collect())
    for key, text in texts.items():
        words, hit, found, row = folded_words(text), set(), set(), rows[key]
        for size in sizes:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= own
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(found), bool(hit))
        assert row.items_sha256 == sha(",".join(sorted(map(str, found))))


def test_page_language_and_near_duplicates_cover_their_tables(spark, tables, texts):
    pages = jobs.page_language(spark, tables).collect()
    assert len(pages) == spark.read.parquet(f"{tables}/pages.parquet").count() and all(0 < r.probability <= 1 for r in pages)
    groups = by_id(jobs.near_duplicate_classes(spark, tables).collect())
    same = defaultdict(set)
    for key, text in texts.items():
        if folded_words(text):
            same[text].add(groups[key].group_id)
    assert groups.keys() == texts.keys() and all(len(g) == 1 for g in same.values())


def test_repeated_text_and_clusters(spark, tables, texts):
    rows = by_id(jobs.repeated_text(spark, tables).collect())
    seen = set()
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        row = rows[key]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
    near = jobs.vector_clusters(spark, tables).collect()
    assert sum(r.distance for r in near) == near[0].inertia and {r.cluster for r in near} <= set(range(8))


def test_the_pipeline_keeps_clean_documents_once(spark, tables, texts, tmp_path):
    shards = corpus_pipeline.run(spark, tables).collect()
    kept = {r.doc_id for r in shards}
    assert kept < texts.keys() and Counter(r.shard for r in shards).keys() == set(range(8))
    assert all(r.text == texts[r.doc_id] for r in shards)
    hit = {r.doc_id for r in jobs.benchmark_passages(spark, tables).filter("contaminated").collect()}
    groups = {r.doc_id: r.group_id for r in jobs.near_duplicate_classes(spark, tables).collect()}
    assert not kept & hit and len({groups[k] for k in kept}) == len(kept)
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0 if name == "documents" else 5).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
