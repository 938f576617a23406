"""Licence notices in texts, found with a generalised suffix automaton.

The automaton holds every run of words of all licence templates in one graph.  A
text's words are streamed through it; after each word it tells the longest run
ending there that occurs in some template (the matching statistics).  Runs as
long as a whole phrase name its licence.  Long runs of one template that follow
each other in order are chained into a span, and a span that covers enough of the
template names its licence as well, even if words were changed in between.

Templates are the opening words of well-known notices and, in an automaton of their
own, the passages of whole licence texts, so that parts of a licence are found without
its opening.  Spans of one licence that follow each other are joined.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_telemetry.llm.licence_texts import TEXTS

#: Phrases that name a licence wherever their words stand one after the other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of well-known licence notices, lower-cased, and the label each gives.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit-text",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
    "the license": "apache-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-text",
    "this work is licensed under a creative commons attribution": "cc-notice",
    "this source code form is subject to the terms of the mozilla public license": "mpl-notice",
}
WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Words a run must have to be part of a chain, words a text may put between two runs, and share of a template to cover.
LONG_RUN, GAP, COVERED = 3, 8, 0.6
#: Words a passage of a licence text must have to name it; shorter ones are headings.
PASSAGE_WORDS = 8


class SuffixAutomaton:
    """All runs of words of several templates.

    A state stands for runs that end at the same places.  ``length`` is its
    longest run, ``shorter`` the state of the longest run that ends at more
    places, and ``places`` the first place where its runs end in each template, as
    words up to it by template.
    """

    def __init__(self, templates: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.shorter, self.length = [-1], [0]
        for words in templates:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.places: list[dict[int, int]] = [{} for _ in self.next]
        for number, words in enumerate(templates):
            last = 0
            for at, word in enumerate(words, 1):
                state = last = self.next[last][word]
                while state > 0 and number not in self.places[state]:
                    self.places[state][number] = at
                    state = self.shorter[state]

    def _state(self, length: int, follow: dict[bytes, int], shorter: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.shorter.append(shorter)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the runs of ``state`` continued by ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._state(self.length[state] + 1, dict(self.next[target]), self.shorter[target])
        self.shorter[target] = twin
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = twin
            state = self.shorter[state]
        return twin

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:  # an earlier template has this run
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self._split(state, word)
        return new

    def step(self, state: int, length: int, word: bytes) -> tuple[int, int]:
        """State and length of the longest run ending with ``word``, given those before it."""
        while state and word not in self.next[state]:
            state = self.shorter[state]
            length = self.length[state]
        return (self.next[state][word], length + 1) if word in self.next[state] else (0, 0)

    def find(self, words: list[bytes]) -> int:
        state = 0
        for word in words:
            state = self.next[state][word]
        return state


Templates = tuple[SuffixAutomaton, dict[int, list[tuple[int, str]]], list[tuple[str, int]]]


@lru_cache(maxsize=4)
def _licences(texts: tuple[tuple[str, str], ...]) -> tuple[Templates, Templates]:
    """Templates of the notices and phrases, and of the passages of whole texts, given as (label, text)."""
    passages = [(label, WORDS.findall(passage.encode().lower())) for label, text in texts for passage in re.split(r"\n\s*\n", text)]
    return (_templates([(label, text.encode().split()) for text, label in NOTICES.items()],
                       [(label, text.encode().split()) for text, label in PHRASES.items()]),
            _templates([(label, words) for label, words in passages if len(words) >= PASSAGE_WORDS], []))


def _templates(notices: list[tuple[str, list[bytes]]], phrases: list[tuple[str, list[bytes]]]) -> Templates:
    """The automaton, the phrases that end in each of its states, and the notices with their lengths."""
    automaton = SuffixAutomaton([words for _, words in notices + phrases])
    ends = {automaton.find(words): (len(words), label) for label, words in phrases}
    phrases_at = {}
    for state in range(len(automaton.next)):
        at, found = state, []
        while at > 0:
            if at in ends:
                found.append(ends[at])
            at = automaton.shorter[at]
        if found:
            phrases_at[state] = found
    return automaton, phrases_at, [(label, len(words)) for label, words in notices]


def _joined(spans: list[tuple[int, int, str, int, int]]) -> list[tuple[int, int, str, float]]:
    """Spans (first word, last word, label, words covered, words of the template) joined by label where they follow
    each other, without those inside a longer span of another label; the last two become a share."""
    joined: list[list] = []
    last: dict[str, list] = {}
    for first, end, label, covered, size in sorted(spans):
        span = last.get(label)
        if span and first - span[1] <= GAP + 1:
            if end > span[1]:
                span[1], span[3], span[4] = end, span[3] + covered, span[4] + size
        else:
            last[label] = span = [first, end, label, covered, size]
            joined.append(span)
    return [(a, b, label, min(1.0, covered / size)) for a, b, label, covered, size in joined
            if not any(c <= a and b <= d and d - c > b - a for c, d, *_ in joined)]


def scan(text: bytes, texts: tuple[tuple[str, str], ...] = tuple(TEXTS.items())) -> dict:
    """Licence phrases and notices of one text; ``texts`` are whole licences as (label, text).

    Returns the number of words, ``phrases`` as (first word, label) and
    ``notices`` as (first word, last word, label, covered share)."""
    words = WORDS.findall(text.lower())
    found = [_matches(words, *templates) for templates in _licences(texts)]
    return {"words": len(words), "phrases": found[0][0], "notices": _joined(found[0][1] + found[1][1])}


def _matches(words: list[bytes], automaton: SuffixAutomaton, phrases_at: dict[int, list[tuple[int, str]]],
             notices: list[tuple[str, int]]) -> tuple[list[tuple[int, str]], list[tuple[int, int, str, int, int]]]:
    """Phrases and spans of one automaton's templates."""
    known = automaton.next[0]
    phrases, runs, chains = [], [], {}
    state = length = 0
    for at, word in enumerate(words):
        if word not in known:
            if length >= LONG_RUN:
                runs.append((at - length, length, state))
            state = length = 0
            continue
        before = length, state
        state, length = automaton.step(state, length, word)
        if length <= before[0] and before[0] >= LONG_RUN:  # the run before can't go on
            runs.append((at - before[0], before[0], before[1]))
        for size, label in phrases_at.get(state, ()):
            if size <= length:
                phrases.append((at - size + 1, label))
    if length >= LONG_RUN:
        runs.append((len(words) - length, length, state))
    found = []
    for start, size, ended in runs:
        for number, upto in automaton.places[ended].items():
            if number >= len(notices):
                continue
            chain = chains.get(number)
            if chain and start - chain["end"] <= GAP and upto - size >= chain["upto"] - LONG_RUN:
                fresh = min(size, upto - chain["upto"])
                chain.update(end=start + size, upto=max(upto, chain["upto"]), covered=chain["covered"] + max(fresh, 0))
            elif not chain or start - chain["end"] > GAP or size >= chain["covered"]:  # a short run out of order is passed over
                chain = chains[number] = {"start": start, "end": start + size, "upto": upto, "covered": size, "number": number}
                found.append(chain)
    return phrases, [(c["start"], c["end"] - 1, notices[c["number"]][0], c["covered"], notices[c["number"]][1])
                     for c in found if c["covered"] >= COVERED * notices[c["number"]][1]]


def scan_licences(docs: DataFrame, text_col: str = "text", texts: Mapping[str, str] = TEXTS) -> DataFrame:
    """Every row as (doc, n_words, phrases, notices).

    ``texts`` are whole licence texts by label, their passages parted by empty lines.
    ``doc`` is the whole input row, whatever its columns are named.  A-Z are
    lower-cased; words are runs of letters a-z, digits and characters beyond
    ASCII.  A null text has no words.
    """
    found = ("n_words long, phrases array<struct<first_word: long, label: string>>, "
             "notices array<struct<first_word: long, last_word: long, label: string, covered: double>>")
    phrase = pa.struct([("first_word", pa.int64()), ("label", pa.string())])
    notice = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("label", pa.string()), ("covered", pa.float64())])

    licences = tuple(texts.items())

    @F.arrow_udf(found)
    def find(texts: pa.Array) -> pa.Array:
        scanned = [scan(text.as_py() or b"", licences) for text in texts.cast(pa.binary())]
        return pa.StructArray.from_arrays([
            pa.array([s["words"] for s in scanned], pa.int64()),
            pa.array([[dict(zip(("first_word", "label"), p)) for p in s["phrases"]] for s in scanned], pa.list_(phrase)),
            pa.array([[dict(zip(("first_word", "last_word", "label", "covered"), n)) for n in s["notices"]] for s in scanned],
                     pa.list_(notice))], ["n_words", "phrases", "notices"])

    return docs.select(F.struct(*docs.columns).alias("doc"), find(F.col(text_col)).alias("found")).select("doc", "found.*")


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices of every document.

    ``score`` is 1 if a phrase names a licence, else the largest share of a notice found."""
    found = scan_licences(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    labels = F.array_distinct(F.col("phrases.label"))
    return found.select(
        "doc.doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        F.array_join(F.array_sort(labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, F.col("notices.label"))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("notices.covered"), F.lit(0.0))).alias("score"))
