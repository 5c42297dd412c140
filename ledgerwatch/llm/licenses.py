"""License scans: match texts against license templates with a suffix automaton of words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.text import folded_words, mapped

#: Short phrases that name a license or reserve rights wherever they stand whole.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
#: Opening or central sentences of common license notices.
TEMPLATES = {
    "agpl-notice": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "gpl-notice": "under the terms of the GNU General Public License as published by the Free Software Foundation, either version",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
}


class State(NamedTuple):
    """A state of the automaton: its longest string's length, its suffix link, its
    transitions, the templates its strings stand in and those it spells whole."""

    length: int
    link: int
    following: dict[bytes, int]
    within: set[str]
    whole: list[tuple[str, int]]


def suffix_automaton(templates: dict[str, str]) -> list[State]:
    """The generalised suffix automaton of the templates' words: state 0 is the empty
    string, and every run of words from any template leads from it to one state."""
    states = [State(0, -1, {}, set(), [])]

    def split(before: int, word: bytes) -> int:
        """The state of ``before`` + word with no longer strings in it."""
        old = states[before].following[word]
        if states[old].length == states[before].length + 1:
            return old
        states.append(State(states[before].length + 1, states[old].link, dict(states[old].following), set(), []))
        new = len(states) - 1
        states[old] = states[old]._replace(link=new)
        while before >= 0 and states[before].following.get(word) == old:
            states[before].following[word] = new
            before = states[before].link
        return new

    def extended(last: int, word: bytes) -> int:
        if word in states[last].following:
            return split(last, word)
        states.append(State(states[last].length + 1, 0, {}, set(), []))
        new = len(states) - 1
        while last >= 0 and word not in states[last].following:
            states[last].following[word] = new
            last = states[last].link
        if last >= 0:
            link = split(last, word)
            states[new] = states[new]._replace(link=link)
        return new

    texts = {label: folded_words(text.encode()) for label, text in templates.items()}
    for words in texts.values():
        last = 0
        for word in words:
            last = extended(last, word)
    for label, words in texts.items():
        at = 0
        for word in words:
            at = above = states[at].following[word]
            while above > 0 and label not in states[above].within:
                states[above].within.add(label)
                above = states[above].link
        if words:
            states[at].whole.append((label, len(words)))
    return states


def matching_statistics(states: list[State], words: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Per word that ends a match with any template: its place, the length of the longest
    match that ends there, and the state."""
    start = states[0].following
    at, length, last = 0, 0, -2
    for place in [k for k, word in enumerate(words) if word in start]:
        if place != last + 1:
            at, length = 0, 0
        word = words[place]
        while word not in states[at].following:
            at = states[at].link
            length = states[at].length
        at, length, last = states[at].following[word], length + 1, place
        yield place, length, at


def license_spans(
    words: list[bytes], states: list[State], lengths: dict[str, int], least: int, gap: int, cover: float
) -> tuple[list[dict], list[dict]]:
    """Places where a template stands whole, and spans that cover much of one.

    Matches of ``least`` words or more are chained while the same template goes on within
    ``gap`` words. A chain is a span if its matched words make up ``cover`` of the template.
    """
    whole, chains, spans = [], {}, []

    def close(label: str) -> None:
        start, end, matched = chains.pop(label)
        if matched >= cover * lengths[label]:
            spans.append({"label": label, "start": start, "end": end, "cover": min(1.0, matched / lengths[label])})

    for place, length, at in matching_statistics(states, words):
        above = at
        while above > 0:
            whole += [{"label": x, "start": place + 1 - n, "end": place + 1} for x, n in states[above].whole if n <= length]
            above = states[above].link
        if length >= least:
            for label in states[at].within:
                start, end, matched = chains.get(label, (0, -gap - 1, 0))
                first = place + 1 - length
                if first - end > gap:
                    if matched:
                        close(label)
                    start, end, matched = first, first, 0
                chains[label] = (start, place + 1, matched + place + 1 - max(end, first))
    for label in list(chains):
        close(label)
    return whole, sorted(spans, key=lambda s: (s["start"], s["label"]))


_PLACE = "array<struct<label:string,start:bigint,end:bigint>>"
_SPAN = "array<struct<label:string,start:bigint,end:bigint,cover:double>>"


def _scan(batch: pa.RecordBatch, states: list[State], lengths: dict[str, int], least: int, gap: int, cover: float) -> Iterator[pa.RecordBatch]:
    counts, wholes, spans = [], [], []
    for text in batch.column(1):
        words = folded_words(text.as_py() or b"")
        whole, covered = license_spans(words, states, lengths, least, gap, cover)
        counts.append(len(words))
        wholes.append(whole)
        spans.append(covered)
    place = [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    yield pa.RecordBatch.from_arrays(
        [
            batch.column(0),
            pa.array(counts, pa.int64()),
            pa.array(wholes, pa.list_(pa.struct(place))),
            pa.array(spans, pa.list_(pa.struct([*place, ("cover", pa.float64())]))),
        ],
        ["id", "n_words", "whole", "spans"],
    )


def license_matches(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: dict[str, str] | None = None,
    least: int = 4,
    gap: int = 6,
    cover: float = 0.6,
) -> DataFrame:
    """License wording in each document.

    Returns per row: id, ``n_words``, ``whole`` (every place where a template stands word
    for word) and ``spans`` (stretches that cover at least ``cover`` of a template, also
    with words changed or left out), with word places from 0 and ends exclusive. Case of
    A-Z and punctuation are ignored. ``templates`` maps labels to wording, by default
    :data:`PHRASES` and :data:`TEMPLATES`.

    Each text streams once through a suffix automaton of all templates, which gives the
    longest match ending at each word; long matches are chained. The automaton grows with
    the templates only and is sent with the task.

    Missing and empty texts have no words and no matches. Repeated rows are scanned each
    for itself, and other columns are ignored.
    """
    templates = {**PHRASES, **TEMPLATES} if templates is None else templates
    scan = partial(
        _scan,
        states=suffix_automaton(templates),
        lengths={label: len(folded_words(text.encode())) for label, text in templates.items()},
        least=least,
        gap=gap,
        cover=cover,
    )
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return mapped(texts, scan, f"id {kind}, n_words bigint, whole {_PLACE}, spans {_SPAN}").withColumnRenamed("id", id_col)
