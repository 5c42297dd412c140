"""Repeated strings against a plain search over all of them."""

import random

import numpy as np
import pytest

from ledgerwatch.llm import repeats

SCHEMA = "doc_id long, text string, id string, version string, spans string"


def frame(spark, rows):
    return spark.createDataFrame([(k, t, "x", "y", "z") for k, t in rows], SCHEMA)


def searched(rows, span):
    """Per text the bytes left, by looking every string up in the order of ids."""
    seen, kept = set(), {}
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - span + 1):
            if data[k : k + span] in seen:
                gone[k : k + span] = b"\1" * span
            seen.add(data[k : k + span])
        kept[key] = bytes(c for c, g in zip(data, gone, strict=True) if not g)
    return kept


def words(rng, n):
    return " ".join(rng.choice(["über", "the", "of", "stone", "river", "Ω", "light", "hand"]) + str(rng.randrange(50)) for _ in range(n))


@pytest.mark.parametrize(("span", "gram"), [(100, 40), (20, 8)])
def test_every_repeated_string_is_found(spark, span, gram):
    rng = random.Random(span)
    passage, long = words(rng, 60), words(rng, 700)
    texts = [None, "", "short", "short", long, long, long[:900] + "!" + long[901:], long[300:420], "a" * 500, "ab" * 300, "a" * 99, "-" * 150]
    texts += [f"{words(rng, rng.randrange(30))} {passage} {words(rng, rng.randrange(30))}" for _ in range(40)]
    texts += [passage[k : k + 105] + words(rng, 3) for k in range(0, 200, 7)]
    texts += [(words(rng, 12) + "\n") * 3 for _ in range(5)]
    rng.shuffle(texts)
    rows = [(k * 7 % 1009, t) for k, t in enumerate(texts)]
    rows.append((None, passage + "?"))
    found = repeats.repeated_strings(frame(spark, rows).repartition(3), span=span, gram=gram).collect()
    expected = searched(rows, span)
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    for row in found:
        ends = [-1, *(x for s in row.spans for x in (s.start, s.end))]
        assert ends == sorted(set(ends)) and row.n_bytes - sum(s.end - s.start for s in row.spans) == len(row.kept)


def test_rows_that_share_an_id_and_empty_tables(spark):
    text = words(random.Random(1), 40)
    rows = [(1, text), (1, text), (1, text + " and more"), (2, text), (None, text), (None, None)]
    found = repeats.repeated_strings(frame(spark, rows)).collect()
    left = sorted((r.doc_id or 9, len(r.kept)) for r in found)
    # The two equal rows are one text, so both keep what they keep or lose it together.
    assert len(left) == 6 and left[3:] == [(2, 0), (9, 0), (9, 0)]
    assert sum(n for _, n in left) in (2 * len(text.encode()) + 9, len(text.encode()) + 9)
    assert repeats.repeated_strings(frame(spark, [])).count() == 0


@pytest.mark.parametrize("misled", [False, True])
def test_suffixes_are_sorted_by_their_bytes(monkeypatch, misled):
    rng = np.random.default_rng(5)
    text = rng.integers(97, 99, 4000).astype(np.uint8)
    starts = np.sort(rng.choice(3900, 1500, replace=False))
    group = starts // 1000
    if misled:
        # Hashes made up for the test, which often agree where bytes do not.
        part = repeats.PrefixHashes.part
        monkeypatch.setattr(repeats.PrefixHashes, "part", lambda self, a, b: part(self, a, b) % np.uint64(3))
    order, taken = repeats.sorted_suffixes(text, starts, group, 12)
    data, first = text.tobytes(), {}
    for s in starts.tolist():
        first.setdefault((s // 1000, data[s : s + 12]), s)
    assert order.tolist() == [s for _, s in sorted(first.items())]
    assert sorted(taken.tolist()) == sorted(set(starts.tolist()) - set(first.values()))
