"""License notices in documents: exact phrases, and passages close to known wordings.

Texts are joined with license templates by set containment. All words are
ordered by how many documents hold them. A text that holds enough of a
template must hold one of its rarest words (prefix filter), have enough words
at all (length filter), and meet that word early enough for the rest to fit
(positional filter). In texts that pass, every window of words somewhat longer
than the template is compared in full, across line ends, so no window that
meets the threshold is missed.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangecover.llm.arrow import utf8

#: Phrases that settle a label wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: The opening words of public licenses and of the notices that name them. What stands in brackets
#: tells a license from others with like wordings: a passage must hold it, its words in a row.
TEMPLATES = {
    "released under the [mit] license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and [associated documentation] files": "mit",
    "licensed under the [apache] license version [2] 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this work is licensed under the [gnu general public] license version [3]": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the [gnu general public] license": "gpl",
    "this source code form is subject to the terms of the [mozilla] public license v [2] 0": "mpl-2.0",
    "licensed under cc by [nc 4] 0": "cc-by-nc-4.0",
    "this work is licensed under a creative commons [attribution 4] 0 international license": "cc-by-4.0",
    "permission to use copy modify and or distribute this software for any purpose [with or without fee] is hereby granted": "isc",
    "this is free and [unencumbered] software released into the public domain": "unlicense",
}

#: A window has so many words for each word of its template, so that a few words put in between do no harm.
ROOM = 1.5

#: Lower-cases A to Z and turns every other ASCII character that is no digit into a space.
WORD_BYTES = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))


def _words(template: str) -> list[bytes]:
    return template.encode().translate(WORD_BYTES).split()


def template_word_counts(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, text_col: str = "text") -> dict[bytes, int]:
    """How many documents hold each template word, counted over the whole corpus."""
    vocabulary = frozenset(w for text in templates for w in _words(text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                seen.update(vocabulary.intersection(text.translate(WORD_BYTES).split()))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(f"`{text_col}`").alias("text")).mapInArrow(count, "word binary, n long")
    found = {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}  # one row for a template word
    return {w: found.get(w, 0) for w in vocabulary}


class TemplateIndex:
    """Finds the templates that a window of words holds to at least ``threshold``."""

    def __init__(self, templates: Mapping[str, str], frequency: Mapping[bytes, int], threshold: float):
        self.order = {w: i for i, w in enumerate(sorted(frequency, key=lambda w: (frequency[w], w)))}
        self.sets, self.labels, self.least, self.widths, self.names = [], [], [], [], []
        self.prefixes: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for text, label in templates.items():
            ordered = sorted(set(_words(text)), key=self.order.__getitem__)
            least = math.ceil(threshold * len(ordered) - 1e-9)
            for at, word in enumerate(ordered[: len(ordered) - least + 1]):
                self.prefixes[word].append((len(self.sets), at))
            self.sets.append(frozenset(ordered))
            self.labels.append(label)
            self.least.append(least)
            self.widths.append(math.ceil(ROOM * len(_words(text))))
            self.names.append([b" %b " % name.encode() for name in re.findall(r"\[(.+?)\]", text)])
        self.rare = frozenset(self.prefixes)

    def search(self, words: list[bytes]) -> Iterator[tuple[str, float]]:
        """Label and largest share of every template that some window of ``words`` holds."""
        block = frozenset(words)
        known = sorted((w for w in block if w in self.order), key=self.order.__getitem__)
        tried = set()
        for seen, word in enumerate(known):
            for t, at in self.prefixes.get(word, ()):
                if t in tried or len(known) < self.least[t]:
                    continue
                tried.add(t)  # this is the rarest word shared with t
                if min(len(self.sets[t]) - at, len(known) - seen) < self.least[t]:
                    continue
                if len(self.sets[t] & block) < self.least[t]:
                    continue
                shared = self._most_shared(t, words)
                if shared >= self.least[t]:
                    yield self.labels[t], shared / len(self.sets[t])

    def _most_shared(self, t: int, words: list[bytes]) -> int:
        """How many distinct words of template ``t`` the best window holds, of those that name its license."""
        width, most = self.widths[t], 0
        if not _holds(words, self.names[t]):
            return 0
        last = dict.fromkeys(self.sets[t], -width)
        for at, word in enumerate(words):
            if word in last:
                last[word] = at
                shared = sum([p > at - width for p in last.values()])
                if shared > most and shared >= self.least[t] and _holds(words[max(0, at - width + 1) : at + 1], self.names[t]):
                    most = shared
        return most


def _holds(words: list[bytes], names: list[bytes]) -> bool:
    joined = b" " + b" ".join(words) + b" " if names else b""
    return all(name in joined for name in names)


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES, threshold: float = 0.8, text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` for every row.

    ``n_base`` counts the places of ``phrases`` and ``first_word`` and
    ``last_word`` are the first and last of their starts (null without any).
    ``labels`` adds those of passages that hold at least ``threshold`` of a
    template's distinct words and all that it has in brackets. ``score`` is 1 with a phrase, else the largest
    such share, else 0. Null texts count as empty; repeated rows are each
    scanned.
    """
    index = TemplateIndex(templates, template_word_counts(docs, templates, text_col), threshold)
    marks = [(b" " + phrase.encode() + b" ", label) for phrase, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_scan_text(text, marks, index) for text in utf8(batch.column(1))]
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), FOUND.types, strict=True)] if out else [pa.array([], t) for t in FOUND.types]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *FOUND.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select("doc_id", F.col(f"`{text_col}`").alias("text")).mapInArrow(scan, f"doc_id {kind}, {found}")


FOUND = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def _scan_text(text: bytes, marks: list[tuple[bytes, str]], index: TemplateIndex) -> tuple:
    held = text.translate(WORD_BYTES).split()
    joined = b" " + b" ".join(held) + b" "
    starts, base = [], set()
    for mark, label in marks:
        at = joined.find(mark)
        before = word = 0
        while at >= 0:
            word += joined.count(b" ", before, at)
            before = at
            starts.append(word)
            base.add(label)
            at = joined.find(mark, at + 1)
    labels, score = set(base), 1.0 if base else 0.0
    if not index.rare.isdisjoint(held):
        for label, share in index.search(held):
            labels.add(label)
            score = max(score, share)
    return len(held), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score
