"""Secret scans: single credentials, and parts that only together make one."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.text import mapped


class Rule(NamedTuple):
    """What to look for: ``least`` characters of ``group`` make a match count. ``role`` is
    the part it plays in a credential. A weak rule's matches need a partner."""

    kind: str
    role: str
    pattern: re.Pattern[str]
    group: int
    least: int
    weak: bool = False


_FLAGS = re.ASCII | re.IGNORECASE
#: Where matches of two kinds start together, the earlier rule's comes first.
RULES = [
    Rule("assign", "secret", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _FLAGS), 2, 8),
    Rule("access", "identifier", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    Rule("hex", "secret", re.compile(r"[0-9a-f]{32,}"), 0, 32),
    Rule("account", "identifier", re.compile(r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", _FLAGS), 1, 3, True),
    Rule("opaque", "secret", re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"), 0, 40, True),
    Rule("endpoint", "endpoint", re.compile(r"\b(?:https?|ftp|postgres(?:ql)?|mysql|redis|mongodb|jdbc:[a-z]{1,20})://[^\s\"'<>]+", _FLAGS), 0, 12, True),
]


def credential_spans(text: str, scope: int) -> list[dict]:
    """Matches of all rules in order of start. A weak match is kept only if it overlaps no
    strong one, and an identifier and a secret, one of which it may be, stand within
    ``scope`` characters. ``partners`` counts the parts of other roles in that scope."""
    found = [
        {"kind": rule.kind, "start": m.start(), "end": m.end(), "role": rule.role, "weak": rule.weak, "rank": rank}
        for rank, rule in enumerate(RULES)
        for m in rule.pattern.finditer(text)
        if m.end(rule.group) - m.start(rule.group) >= rule.least
    ]
    found.sort(key=lambda s: (s["start"], s["rank"]))
    taken: list[list[int]] = []
    for span in found:
        if not span["weak"]:
            if taken and span["start"] < taken[-1][1]:
                taken[-1][1] = max(taken[-1][1], span["end"])
            else:
                taken.append([span["start"], span["end"]])

    def free(span: dict) -> bool:
        after = bisect_right(taken, span["start"], key=lambda t: t[1])
        return after == len(taken) or taken[after][0] >= span["end"]

    found = [s for s in found if not s["weak"] or free(s)]
    starts = {role: [s["start"] for s in found if s["role"] == role] for role in ("identifier", "secret", "endpoint")}
    kept = []
    for span in found:
        near = {role: bisect_right(at, span["end"] + scope) - bisect_left(at, span["start"] - scope) for role, at in starts.items()}
        if not span["weak"] or near["identifier"] and near["secret"]:
            partners = sum(n for role, n in near.items() if role != span["role"])
            kept.append({"kind": span["kind"], "start": span["start"], "end": span["end"], "partners": partners})
    return kept


_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("partners", pa.int64())]


def _scan(batch: pa.RecordBatch, scope: int) -> Iterator[pa.RecordBatch]:
    spans = [credential_spans(text.as_py() or "", scope) for text in batch.column(1)]
    yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.struct(_FIELDS)))], ["id", "spans"])


def linked_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 300) -> DataFrame:
    """Secrets in each document: (id, ``spans``), one struct per finding with its kind,
    start and end in characters (end exclusive) and the number of complementary parts
    within ``scope`` characters.

    Assigned passwords and tokens, access keys and long hexadecimal strings are reported
    wherever they stand. Account names, opaque 40-character strings and service addresses
    are common in harmless text, so these count only near both an identifier and a secret:
    parts are joined by interval over their sorted starts, in time proportional to the
    parts. A document is the widest scope, so no row leaves its task.

    Missing and empty texts have no spans. Repeated rows are scanned each for itself, and
    other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,partners:bigint>>"
    return mapped(texts, partial(_scan, scope=scope), schema).withColumnRenamed("id", id_col)
