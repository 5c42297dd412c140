"""Operators that compare, mix or deal out documents."""

import random
from collections import Counter

import numpy as np

from ledgerwatch.llm import decontamination, language, mixing, near_duplicates, outliers, sharding
from ledgerwatch.llm.text import folded_words

SCHEMA = "doc_id long, text string, source string, shard string, size string"


def docs(spark, texts, sources=("web",)):
    return spark.createDataFrame([(k, t, sources[k % len(sources)], "x", "y") for k, t in enumerate(texts)], SCHEMA)


def sentence(rng, words):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(words))


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def bag(text):
    words = folded_words((text or "").encode())
    return Counter(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1 if words else 0)))


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", "", "short one", "short one", "Short ONE!"]
    for changes in (0, 1, 2, 3, 5, 8):
        text = sentence(rng, 150)
        texts += [text, *[edited(rng, text, changes) for _ in range(5)]]
    texts += ["again and " * 200, "again and " * 210]
    bags = [bag(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if bags[a] and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total() > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicate_groups(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.group_id for r in rows] == group
    assert [r.group_size for r in rows] == [group.count(g) for g in group]
    kept = near_duplicates.drop_near_duplicates(docs(spark, texts))
    assert kept.count() == len(set(group)) and kept.columns == docs(spark, texts).columns
    assert near_duplicates.near_duplicate_groups(docs(spark, texts).limit(0)).count() == 0


def test_near_copies_are_found_among_many_holders_of_one_passage(spark):
    rng = random.Random(8)
    passage = sentence(rng, 80)
    texts = [f"{passage} {sentence(rng, 20)}" for _ in range(600)]
    pairs = [(f"{passage} {sentence(rng, 8)}", f"{passage} {sentence(rng, 8)}") for _ in range(12)]
    texts += [text for pair in pairs for text in pair]
    rows = near_duplicates.near_duplicate_groups(docs(spark, texts)).collect()
    assert Counter(r.group_size for r in rows) == {1: 600, 24: 24}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    counts = rng.integers(1, 30, (2, 200))
    items = np.tile(rng.integers(0, 2**63, 200, dtype=np.uint64), 2)
    signed = near_duplicates.bag_signatures(np.repeat([0, 1], 200), items, counts.reshape(-1), 2, 4096)
    exact = counts.min(axis=0).sum() / counts.max(axis=0).sum()
    assert abs((signed[0] == signed[1]).mean() - exact) < 0.04


def test_benchmark_passages_match_a_plain_search(spark):
    rng = random.Random(4)
    items = [(1, sentence(rng, 30)), (2, sentence(rng, 10)), (3, "Three little words"), (4, ""), (5, None), (2, sentence(rng, 12))]
    texts = [None, "", "three LITTLE, words", sentence(rng, 9), sentence(rng, 400)]
    texts += [f"{sentence(rng, 20)} {' '.join(t.split()[a:b])} {sentence(rng, 5)}" for t, a, b in [(items[0][1], 3, 13), (items[0][1], 3, 12), (items[0][1], 0, 30), (items[5][1], 1, 12)]]
    texts.append(f"{items[0][1]} {items[0][1]}")
    rows = decontamination.benchmark_overlap(docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        words, hit, found = folded_words((text or "").encode()), set(), set()
        for item, wording in items:
            own = folded_words((wording or "").encode())
            n = min(10, len(own))
            for k in range(len(own) - n + 1 if n else 0):
                for i in range(len(words) - n + 1):
                    if words[i : i + n] == own[k : k + n]:
                        hit.update(range(i, i + n))
                        found.add(item)
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(words), len(hit), found)
        assert sum(s.end - s.start for s in row.spans) == len(hit)


def test_shards_hold_every_row_once_in_a_repeatable_order(spark):
    rng = random.Random(6)
    texts = [None, "", "same", "same", *[sentence(rng, rng.randrange(1, 60)) for _ in range(97)]]
    table = docs(spark, texts)
    dealt = sharding.shuffled_shards(table, 8, bucket_bytes=2000)
    rows = dealt.orderBy("position").collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts))
    again = sharding.shuffled_shards(table.repartition(5), 8, bucket_bytes=2000).orderBy("position").collect()
    assert [r.doc_id for r in again] == [r.doc_id for r in rows] != sorted(r.doc_id for r in rows)
    assert sharding.shuffled_shards(table.limit(0), 8).count() == 0


def test_sources_reach_their_targets(spark):
    rng = random.Random(7)
    texts = [None, "", *[sentence(rng, rng.randrange(5, 60)) for _ in range(1498)]]
    sources = ["b", None, "a", "a", "a", "a", "a", "c", "c", "c"]
    table = docs(spark, texts, sources)
    rows = mixing.mixed_copies(table, [5.0, 2.0, 1.0]).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert r.copies <= 3 or r.size == 0
    weights, open_sources, left = dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), set(size), sum(size.values())
    expected = {}
    while over := [s for s in open_sources if left * weights[s] / sum(weights[x] for x in open_sources) > 3 * size[s]]:
        for s in over:
            expected[s] = 3 * size[s]
            open_sources.remove(s)
        left = sum(size.values()) - sum(expected.values())
    expected |= {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
    for s in size:
        assert abs(target[s] - expected[s]) < 1e-6 * expected[s] + 1e-6
        assert abs(taken[s] - target[s]) <= 30
    copies = {r.doc_id: r.copies for r in rows}
    assert {r.doc_id: r.copies for r in mixing.mixed_copies(table.repartition(3), [5.0, 2.0, 1.0]).collect()} == copies
    mixed = mixing.mixed_documents(table, [5.0, 2.0, 1.0])
    assert mixed.columns == table.columns and mixed.count() == sum(copies.values())
    assert mixing.mixed_copies(table.limit(0), [1.0]).count() == 0


def test_repeated_ids_are_mixed_each_for_itself(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (1, "c d e", "x"), (None, "f", "x"), (2, "g", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert Counter(map(tuple, mixing.mixed_documents(table, [8.0, 1.0]).collect())) == Counter(rows)


def test_passages_of_items_without_an_id_are_found(spark):
    items = spark.createDataFrame([(None, "one two three four five six seven eight nine ten")], "item_id long, text string")
    table = spark.createDataFrame([(1, "One two three four five six seven eight nine ten eleven"), (2, "else")], "doc_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.benchmark_overlap(table, items).collect()}
    assert found == {1: (10, [None]), 2: (0, [])}


def test_outlier_limit_follows_the_chi_square_distribution(spark):
    assert abs(outliers.chi_square_limit(0.001, 5) - 20.515) < 1e-3
    assert abs(outliers.chi_square_limit(0.05, 7) - 14.067) < 1e-3
    rng = random.Random(9)
    texts = [" ".join(sentence(rng, 10) for _ in range(rng.randrange(8, 13))) for _ in range(200)]
    # Broken text made up for the test: stray bars after two words in five.
    texts += [" ".join(w + "|" * (k % 5 in (0, 2)) for k, w in enumerate(t.split())) for t in texts[:4]]
    table = docs(spark, texts).selectExpr("doc_id", "text", "'en' lang", "source")
    found = {r.doc_id for r in outliers.statistic_outliers(table).filter("outlier").collect()}
    assert found == {200, 201, 202, 203}


def test_rare_languages_stay_in_the_letter_model(spark):
    rng = random.Random(10)
    rows = [(k, "xx", " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(40))) for k in range(300)]
    rows += [(300 + k, "yy", "стол окно дом") for k in range(2)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    langs, model = language.train_letter_model(table, most_texts=20, most_grams=50)
    assert langs == ["xx", "yy"] and "сто" in model


def test_contaminated_rows_are_dropped_each_for_itself(spark):
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = [(None, passage), (None, "else"), (7, f"so {passage}"), (7, "other")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.n_hit for r in decontamination.benchmark_overlap(table.filter("doc_id is null"), items).collect()} == {0, 10}
    assert set(map(tuple, decontamination.drop_contaminated(table, items).collect())) == {(None, "else"), (7, "other")}


def test_one_row_of_each_group_stays_whatever_its_ids(spark):
    rng = random.Random(11)
    a, b, c = (sentence(rng, 60) for _ in range(3))
    rows = [(1, a), (1, a), (1, b), (2, a), (None, b), (None, c), (None, c), (3, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, near_duplicates.drop_near_duplicates(table).collect())) == Counter([(1, a), (1, b), (None, c), (3, "")])
    found = Counter(map(tuple, near_duplicates.near_duplicate_groups(table).collect()))
    assert found == {(1, 1, 3): 2, (2, 1, 3): 1, (1, 1, 2): 1, (None, 1, 2): 1, (None, None, 2): 2, (3, 3, 1): 1}


def loose_copies(rng, count, words=150):
    """Copies of one text, most of them less alike than asked, and some alike in pairs."""
    text = sentence(rng, words)
    copies = []
    for _ in range(count // 2):
        copies.append(edited(rng, text, 6))
        copies.append(edited(rng, copies[-1], 2))
    return copies


def test_a_loose_cluster_of_twice_the_size_makes_twice_the_pairs(spark):
    pairs = []
    for count in (300, 600):
        texts = spark.createDataFrame([(k, t.encode()) for k, t in enumerate(loose_copies(random.Random(4), count))], "id long, text binary")
        ties = spark.createDataFrame([(0, k, k == 1) for k in range(1, count)], "one long, other long, alike boolean")
        labels = spark.createDataFrame([(0, 0), (1, 0)], "node long, label long")
        pairs.append(near_duplicates._pairs_by_rarest(texts, ties, labels, 5, 0.8).count())
    assert 0 < pairs[1] < 2.4 * pairs[0]


def test_ties_are_read_once_to_tell_which_documents_are_open(spark):
    texts = spark.createDataFrame([(k, t.encode()) for k, t in enumerate(loose_copies(random.Random(4), 20))], "id long, text binary")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    ties = spark.createDataFrame([(0, k, k == 1) for k in range(1, 20)], "one long, other long, alike boolean")
    rare = near_duplicates._rare_shingles(texts, ties.mapInArrow(counted, ties.schema), 5, 0.8)
    # Once for the centres that are unlike a document, and once for the documents tied to them.
    assert rare.count() > 0 and read.value <= 2 * 19


def test_links_in_a_loose_cluster_are_found(spark):
    texts = loose_copies(random.Random(9), 800)
    bags = [bag(t) for t in texts]
    group = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs(spark, texts)).collect()}
    linked = [(a, b) for a in range(0, 800, 20) for b in range(800) if a != b and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()]
    assert len(linked) >= 30 and sum(group[a] == group[b] for a, b in linked) >= 0.98 * len(linked)


def test_pairs_among_common_words_are_all_found(spark):
    # Made-up texts: every word is held by hundreds of texts that are unlike each other.
    rng = random.Random(5)
    texts = [" ".join(f"w{w}" for w in rng.sample(range(40), 20)) for _ in range(600)]
    for k in range(580, 600):
        words = texts[k].split()
        texts.append(" ".join([*words[:19], next(f"w{w}" for w in range(40) if f"w{w}" not in words)]))
    rows = near_duplicates.near_duplicate_groups(docs(spark, texts), shingle_words=1).collect()
    group = {r.doc_id: r.group_id for r in rows}
    assert all(group[k] == group[k + 20] for k in range(580, 600))


def test_copies_meet_the_copy_that_has_changed_least(spark):
    # Made-up texts: one repeated line and up to forty words of their own, none in the first.
    own = [[f"own{k}x{j}" for j in range(k % 40 + 1 if k else 0)] for k in range(200)]
    rows = [(k, " ".join(["made up"] * 200 + words).encode()) for k, words in enumerate(own)]
    texts = spark.createDataFrame(rows, "id long, text binary")
    ties = spark.createDataFrame([(1000, k, False) for k in range(200)], "one long, other long, alike boolean")
    labels = spark.createDataFrame([], "node long, label long")
    found = {tuple(r) for r in near_duplicates._pairs_by_rarest(texts, ties, labels, 5, 0.8).collect()}
    assert {(0, k) for k in range(1, 200)} <= found


def test_holders_in_different_groups_are_all_paired(spark):
    # Forty holders of one shingle: thirty are one group, the others are alone.
    rows = [(k, 7, 10, 10, True, 0 if k < 30 else k) for k in range(40)]
    rare = spark.createDataFrame(rows, "id long, item long, rest long, total long, apart boolean, centre long")
    found = {tuple(r) for r in near_duplicates._pairs_across(rare, 0.8).collect()}
    assert found == {(a, b) for b in range(30, 40) for a in range(b)}


def test_a_source_is_filled_past_documents_that_are_too_long(spark):
    rng = random.Random(2)
    for trial in range(3):
        sizes = [10_000, 5000, *[rng.choice([90, 100, 350]) for _ in range(100)]]
        rows = [(k, f"{trial} " + "word " * (n - 1), "small") for k, n in enumerate(sizes)] + [(1000, "other " * 20_000, "big")]
        table = spark.createDataFrame(rows, "doc_id long, text string, source string")
        mix = mixing.mixed_copies(table, [1.0, 1.9], most=1.0 + trial).filter("source = 'small'").collect()
        least = min(r.copies for r in mix)
        missed = abs(sum(r.size * r.copies for r in mix) - mix[0].target)
        assert missed < min([r.size for r in mix if r.copies == least])
