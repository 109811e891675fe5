"""Benchmark passages in training documents, found despite small edits.

If a stretch of ``WINDOW`` letters of a benchmark item stands in a document with
at most ``EDITS`` edits, both share at least ``WINDOW + 1 - Q * (EDITS + 1)``
q-grams, on diagonals (document position minus item position) no further apart
than the edits allow (q-gram lemma). Shared q-grams are counted in overlapping
diagonal bands; only regions that reach the bound are aligned.

Texts are compared as the UTF-8 bytes of their lower-cased letters and digits,
so spacing, punctuation and case make no difference. Items that are too short for
the lemma are looked for word by word, without edits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangecover.llm.arrow import groups, utf8

Q = 8
WINDOW = 80
EDITS = 6

#: Items with fewer letters must stand in a text as they are, between ends of words.
LEAST_LETTERS = 24

#: Items with still fewer are ordinary words or numbers and are not looked for.
LEAST_EXACT = 8

#: Benchmark text that one scan of the documents looks for; a larger benchmark takes several scans.
BLOCK_BYTES = 8_000_000

#: Document bytes that are looked through at once.
CHUNK = 1_000_000

#: Shared q-grams that are counted at once; texts that repeat themselves are looked through in smaller parts.
MOST_HITS = 2_000_000

#: What neighbouring parts of a text share, so that no aligned stretch is cut.
OVERLAP = 2 * WINDOW

#: Stands between documents; to align across it takes more edits than allowed.
GAP = bytes(EDITS + 1)

BLANKS = bytes(c for c in range(128) if not chr(c).isalnum())
SPACED = bytes(32 if c in BLANKS else c for c in range(256))
LOOKUP_BITS = 22
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def letters(text: bytes) -> bytes:
    """Lower-case letters and digits alone."""
    return text.translate(None, BLANKS)


def words(text: bytes) -> bytes:
    """Lower-case words, each between two blanks."""
    return b" " + b" ".join(text.translate(SPACED).split()) + b" "


def grams(data: bytes) -> np.ndarray:
    """The eight bytes from every position on, as one number each."""
    return np.ndarray(max(0, len(data) - Q + 1), "<u8", data, strides=(1,)).copy() if len(data) >= Q else np.empty(0, np.uint64)


def _slots(values: np.ndarray) -> np.ndarray:
    return (values * SPREAD) >> np.uint64(64 - LOOKUP_BITS)


class Passages:
    """The q-grams of a block of benchmark items, and where they stand."""

    def __init__(self, items: tuple[tuple[int, bytes], ...]):
        self.items = items
        if not items:
            return
        sizes = [len(text) - Q + 1 for _, text in items]
        values = np.concatenate([grams(text) for _, text in items])
        order = np.argsort(values, kind="stable")
        self.item = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.at = np.concatenate([np.arange(n) for n in sizes])[order]
        self.values, self.first, self.count = np.unique(values[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << LOOKUP_BITS, bool)
        self.known[_slots(self.values)] = True
        self.length = np.array([min(WINDOW, len(text)) for _, text in items])
        self.allowed = EDITS * self.length // WINDOW
        self.need = np.maximum(self.length + 1 - Q * (self.allowed + 1), 1)

    def search(self, data: bytes, offset: int = 0) -> Iterator[tuple[int, int, int]]:
        """``position, item, edits`` of stretches of ``data`` that align with a stretch of an item."""
        if not self.items:
            return
        values = grams(data)
        place = np.flatnonzero(self.known[_slots(values)])
        index = np.minimum(np.searchsorted(self.values, values[place]), len(self.values) - 1)
        right = self.values[index] == values[place]
        place, index = place[right], index[right]
        count = self.count[index]
        if count.sum() > MOST_HITS and len(data) > 4 * OVERLAP:
            half = len(data) // 2
            yield from self.search(data[: half + OVERLAP], offset)
            yield from self.search(data[half:], offset + half)
            return
        entry = np.repeat(self.first[index] - np.cumsum(count) + count, count) + np.arange(count.sum())
        for item, starts in self._regions(np.repeat(place, count), self.item[entry], self.at[entry]).items():
            done = -1
            for p, a in sorted(starts):
                if p >= done:
                    found = self._align(data, item, p, a)
                    done = p + (Q if found is None else WINDOW)
                    if found is not None:
                        yield offset + p, item, found

    def _regions(self, place: np.ndarray, item: np.ndarray, at: np.ndarray) -> dict[int, set[tuple[int, int]]]:
        """For each item, the first q-grams of regions that hold as many as the lemma asks for."""
        regions = defaultdict(set)
        diagonal = place - at + (1 << 40)
        for shift in (0, EDITS):  # bands of twice the edits, which overlap by half
            band = (diagonal + shift) // (2 * EDITS)
            order = np.lexsort((place, band, item))
            p, b, i = place[order], band[order], item[order]
            last = np.arange(len(p)) + self.need[i] - 1
            at_first = np.flatnonzero(last < len(p))
            last, i0 = last[at_first], i[at_first]
            close = (i[last] == i0) & (b[last] == b[at_first]) & (p[last] - p[at_first] <= (self.length + self.allowed)[i0])
            kept = at_first[close]
            spot = np.stack([i[kept], b[kept], p[kept] // Q])  # one start for every few letters is enough
            for n in kept[np.concatenate([[True], (spot[:, 1:] != spot[:, :-1]).any(axis=0)])[: len(kept)]].tolist():
                regions[int(i[n])].add((int(p[n]), int(at[order[n]])))
        return regions

    def _align(self, data: bytes, item: int, p: int, a: int) -> int | None:
        """The edits between a window of the item and ``data`` near the q-gram they share.

        Edits before the region's first q-gram push the window's start back, by
        up to a q-gram each. All starts are aligned at once.
        """
        text, n, k = self.items[item][1], int(self.length[item]), int(self.allowed[item])
        starts = np.unique(np.clip(np.arange(a - Q * k, a + 1), 0, len(text) - n))
        begins = p - (a - starts) - k
        first = int(begins.min())
        part = np.frombuffer((bytes(max(0, -first)) + data[max(first, 0) : int(begins.max()) + n + 2 * k]).ljust(len(starts) + n + 2 * k, b"\0"), np.uint8)
        windows = np.lib.stride_tricks.sliding_window_view(part, n + 2 * k)[begins - first]
        patterns = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), n)[starts]
        edits = int(banded_distances(patterns, windows, k).min())
        return edits if edits <= k else None


def banded_distances(patterns: np.ndarray, texts: np.ndarray, k: int) -> np.ndarray:
    """Fewest edits that align each whole pattern with a part of its text starting at 0 to 2k.

    Texts are 2k longer than patterns. Only diagonals 0 to 2k are computed. More
    than ``k`` edits come out as ``k + 1``.
    """
    width = 2 * k + 1
    steps, cost = np.arange(width, dtype=np.int16), np.zeros((len(patterns), width), np.int16)
    for i in range(patterns.shape[1]):
        new = cost + (texts[:, i : i + width] != patterns[:, i, None])
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(new - steps, axis=1) + steps
        if i % 16 == 15 and cost.min() > k:
            break
    return np.minimum(cost.min(axis=1), k + 1)


class ExactItems:
    """Short items, looked for as whole runs of words."""

    def __init__(self, items: tuple[tuple[int, bytes], ...]):
        self.automaton = ahocorasick.Automaton()
        for i, (_, text) in enumerate(items):
            same = self.automaton.get(text.decode(), ())
            self.automaton.add_word(text.decode(), (*same, i))
        self.automaton.make_automaton()
        self.empty = not items

    def search(self, text: bytes) -> set[int]:
        return set() if self.empty else {i for _, found in self.automaton.iter(words(text).decode()) for i in found}


@lru_cache(maxsize=2)
def _passages(items: tuple[tuple[int, bytes], ...]) -> tuple[Passages, ExactItems, int]:
    """What to look for, and how many items, the first ones, are looked for word by word."""
    short = sum(text.startswith(b" ") for _, text in items)
    return Passages(items[short:]), ExactItems(items[:short]), short


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, bytes], ...]]:
    """Items to look for, in blocks of bounded size; benchmarks are small beside a corpus.

    Short items come as words between blanks and stand first in their block.
    """
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        plain = row["text"].lower().encode()
        if len(text := letters(plain)) >= LEAST_EXACT:
            text = text if len(text) >= LEAST_LETTERS else words(plain)
            if block and size + len(text) > BLOCK_BYTES:
                yield _short_first(block)
                block, size = [], 0
            block.append((row["item_id"], text))
            size += len(text)
    if block:
        yield _short_first(block)


def _short_first(block: list[tuple[int, bytes]]) -> tuple[tuple[int, bytes], ...]:
    return tuple(sorted(block, key=lambda item: not item[1].startswith(b" ")))


def _leaks(texts: pa.Array, items: tuple[tuple[int, bytes], ...]) -> Iterator[tuple[int, int, int]]:
    """``row, item, edits`` of the passages found in the texts."""
    passages, exact, short = _passages(items)
    lowered = utf8(pc.utf8_lower(texts))
    if short:
        yield from ((row, item, 0) for row, text in enumerate(lowered) for item in exact.search(text))
    kept = [letters(text) for text in lowered]
    for a, b in groups([len(t) for t in kept], CHUNK):
        data = GAP.join(kept[a:b])
        starts = np.cumsum([0] + [len(t) + len(GAP) for t in kept[a : b - 1]])
        for begin in range(0, max(len(data) - OVERLAP, 1), CHUNK):
            for at, item, edits in passages.search(data[begin : begin + CHUNK + OVERLAP], begin):
                yield a + int(np.searchsorted(starts, at, "right")) - 1, short + item, edits


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits`` for each document and each benchmark item it holds a passage of.

    A passage is ``WINDOW`` letters of the item (or the whole of a shorter one)
    with at most ``EDITS`` edits; ``edits`` is the fewest found. Items of fewer than ``LEAST_LETTERS``
    letters must stand there word by word. Null and empty
    texts match nothing, and an empty benchmark gives no rows. Repeated
    documents give one row for each id.
    """
    kinds = {"doc_id": docs.schema["doc_id"].dataType, "item_id": benchmark.schema["item_id"].dataType}
    schema = ", ".join(f"{k} {t.simpleString()}" for k, t in kinds.items()) + ", edits int"
    found = docs.sparkSession.createDataFrame([], schema)

    def search(items: tuple[tuple[int, bytes], ...]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(row, items[item][0], edits) for row, item, edits in _leaks(batch.column(1), items)]
                if rows:
                    row, item, edits = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(item), pa.array(edits, pa.int32())], ["doc_id", "item_id", "edits"])

        return run

    for items in _benchmark_blocks(benchmark):
        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search(items), schema))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no passage of a benchmark item."""
    text = docs.columns.index("text")

    def keep(items: tuple[tuple[int, bytes], ...]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, _, _ in _leaks(batch.column(text), items)]] = False
                yield batch.filter(pa.array(clean))

        return run

    for items in _benchmark_blocks(benchmark):
        docs = docs.mapInArrow(keep(items), docs.schema)
    return docs
