"""Words, word hashes and batches of text, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z, keeps digits, a-z and every byte of a non-ASCII character, and turns
#: all other bytes into spaces.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
#: Bytes hashed at a time, and bytes of text handed on together. Working memory is some fifty
#: times the latter in each Python worker, and an executor runs several.
_BLOCK, _GROUP = 1 << 18, 2 << 20
_BASE = 0x9E3779B97F4A7C55


def folded_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters and digits, A-Z in lower case."""
    return text.translate(_FOLD).split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all bits (splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def hash_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in order, and the bounds of each text's
    words in them (one more than there are texts). Equal words have equal hashes in any
    process. A word's hash is a difference of running sums, so no word is handled alone."""
    joined = b" ".join(texts).translate(_FOLD)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(joined):
        end = joined.find(b" ", at + _BLOCK)
        end = len(joined) if end < 0 else end
        chars = np.frombuffer(joined, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(chars != 32, prepend=False, append=False))
        begin, stop = edges[::2], edges[1::2]
        powers, inverse = hash_powers(max(_BLOCK * 2, 1 << int(len(chars)).bit_length()))
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(chars * powers[: len(chars)], dtype=np.uint64, out=sums[1:])
        hashes.append(mixed((sums[stop] - sums[begin]) * inverse[begin]))
        starts.append(begin + at)
        at = end
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), first)


def hashed_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words, by its first word. Runs at the end are cut
    short; callers drop those that leave their text."""
    padded = np.concatenate([words, np.zeros(size - 1, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_BASE) + padded[k : k + len(words)]
    return mixed(runs)


def grouped_texts(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Slices of a binary column of a few megabytes each, with the first row's number, so
    that working memory follows the longest text and not the batch. Null is empty."""
    held, size, first = [], 0, 0
    for k, text in enumerate(texts):
        text = text.as_py() or b""
        if held and size + len(text) > _GROUP:
            yield first, held
            held, size, first = [], 0, k
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def mapped(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``function`` over every Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)

    return df.mapInArrow(run, schema)


def broadcast_ids(ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Distinct ids for a join with whole documents. Up to ``most`` of them are counted out
    as small enough to broadcast, which spares the documents a shuffle; more are joined the
    way Spark chooses."""
    ids = ids.distinct()
    return F.broadcast(ids) if ids.count() <= most else ids


def row_key(id_col: str, text_col: str) -> Column:
    """A hash that tells rows apart by id and text, either of which may be missing."""
    return F.xxhash64(F.col(id_col).isNull(), F.col(id_col), F.col(text_col))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often it is used.

    Without it Spark may copy a costly expression into a lambda function and compute it
    again for each element of an array."""
    return F.transform(F.array(value), body)[0]
