"""Removal of byte passages that stand earlier in the corpus.

A repeated passage has at least ``LENGTH`` bytes, so whatever repeats is made of
repeated strings of just that length. As in induced suffix sorting, only some
suffixes are sorted, and the rest follow from them: each string of ``LENGTH``
bytes belongs to the smallest hashed k-gram within it, which neighbouring
strings mostly share and equal strings always share. Spark's external sort
brings stretches with the same k-gram and the same bytes side by side; all but
the first of them are repeats as a whole. Single strings are compared only where
stretches share the k-gram but not all bytes, at the ends of repeats, and in
stretches that hold their k-gram more than once and so may repeat themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangecover.llm.arrow import groups, utf8
from rangecover.sources.workspace import fresh_location

LENGTH = 100
GRAM = 32

#: Bytes that are hashed at once, and strings that one stretch covers at most.
CHUNK = 500_000
LONGEST = 128

#: Stretches of one k-gram that a task compares string by string; beyond that, strings are dealt out by hash.
MOST = 4096

_RANDOM = np.random.default_rng(100)
_BYTE = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SIZE = CHUNK + 2 * LENGTH + 1


def _powers(base: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < _SIZE:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:_SIZE]


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Hashes:
    """Hashes of all substrings of some bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _UP[: len(data)])])

    def at(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[stops] - self.sums[starts]) * _DOWN[starts]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(29))


def stretches(data: np.ndarray, starts: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, ...]:
    """``text, at, size, gram, bytes, again`` of the stretches of all texts in ``data``.

    Text i begins at ``starts[i]`` and has ``strings[i]`` strings of ``LENGTH``
    bytes. A stretch is ``size`` strings in a row that share their smallest
    k-gram; ``again`` tells that the k-gram stands in it more than once, as it
    must if two of its strings are equal.
    """
    hashes = Hashes(data)
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2 + (np.empty(0, bool),)
    grams = hashes.at(slice(0, len(data) - GRAM + 1), slice(GRAM, None))
    least, width, most = grams, 1, LENGTH - GRAM + 1
    while width < most:
        step = min(width, most - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    text = np.repeat(np.arange(len(starts)), strings)
    at = np.arange(len(text)) - np.repeat(np.cumsum(strings) - strings, strings)
    where = starts[text] + at
    gram = least[where]
    first = np.flatnonzero(np.concatenate([[True], (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])])[: len(gram)])
    run = np.diff(first, append=len(gram))
    parts = -(-run // LONGEST)  # a text that repeats itself keeps one k-gram for long
    first = np.repeat(first, parts) + LONGEST * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    size = np.diff(first, append=len(gram))
    begin = where[first]
    again = _stand_again(grams, gram[first], begin, size + LENGTH - GRAM)
    return text[first], at[first], size, gram[first], hashes.at(begin, begin + size + LENGTH - 1), again


def _stand_again(grams: np.ndarray, wanted: np.ndarray, begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Whether each wanted value stands more than once among ``count`` grams from ``begin`` on."""
    if not len(wanted):
        return np.empty(0, bool)
    start = np.cumsum(count) - count
    found = grams[np.arange(count.sum()) + np.repeat(begin - start, count)] == np.repeat(wanted, count)
    return np.add.reduceat(found, start, dtype=np.int64) > 1


def _pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``data, starts, strings, row, offset`` of bounded parts that cover every string of all texts once."""
    parts = [(row, a, min(len(t), a + CHUNK + LENGTH - 1)) for row, t in enumerate(texts) for a in range(0, len(t) - LENGTH + 1, CHUNK)]
    for i, j in groups([b - a for _, a, b in parts], CHUNK):
        data = np.frombuffer(b"".join([texts[r][a:b] for r, a, b in parts[i:j]]), np.uint8)
        row, a, b = np.array(parts[i:j]).T
        yield data, np.cumsum(b - a) - (b - a), b - a - LENGTH + 1, row, a


PLACE = "doc_id long, version int"
SPAN = f"{PLACE}, start long, stop long"


def _rows(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    names, kinds = zip(*[part.split() for part in schema.split(", ")], strict=True)
    kind = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array(c, kind[k]) for c, k in zip(columns, kinds, strict=True)], list(names))


STRETCH = f"gram long, bytes long, {PLACE}, at long, size int, again boolean"


def sampled(docs: DataFrame) -> DataFrame:
    """Every stretch of ``doc_id, version, text``, with hashes of its k-gram and of all its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for data, starts, strings, row, offset in _pieces(utf8(batch.column(2))):
                text, at, size, gram, content, again = stretches(data, starts, strings)
                yield _rows(STRETCH, gram.view(np.int64), content.view(np.int64), ids[row[text]], versions[row[text]], offset[text] + at, size, again)

    return docs.mapInArrow(run, STRETCH)


def settled(stretches: DataFrame) -> DataFrame:
    """Stretches that repeat as a whole (``whole``), and those left to compare string by string.

    In sorted order all stretches of one k-gram adjoin, equal ones first place
    first. The first of its kind is left over only if it may repeat itself, or if
    its k-gram also has other stretches or may have some beyond the partition's
    edge.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, mixed_before = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if held is not None:
                columns = [np.concatenate([h, c]) for h, c in zip(held, columns, strict=True)]
            gram, content, ids, versions, at, size, again = columns
            new = np.concatenate([[True], (gram[1:] != gram[:-1]) | (content[1:] != content[:-1])])
            first = np.flatnonzero(new)
            origin = np.repeat(first, np.diff(first, append=len(new)))
            later = (ids != ids[origin]) | (versions != versions[origin]) | (at != at[origin])
            same = gram[first[1:]] == gram[first[:-1]]
            mixed = np.concatenate([[mixed_before], same]) | np.concatenate([same, [False]])
            held, mixed_before = [c[first[-1:]] for c in columns], bool(mixed[-1])
            kept = np.concatenate([np.flatnonzero(later), first[:-1][(mixed | again[first])[:-1]]])
            yield _rows(LEFT, gram[kept], ids[kept], versions[kept], at[kept], size[kept], later[kept])
        if held is not None:
            gram, _, ids, versions, at, size, _ = held
            yield _rows(LEFT, gram, ids, versions, at, size, np.zeros(1, bool))

    order = ["gram", "bytes", "doc_id", "version", "at"]
    return stretches.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, LEFT)


LEFT = f"gram long, {PLACE}, at long, size int, whole boolean"


def _packed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, version, packed``: texts are compressed before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([pack(t) for t in utf8(batch.column(2))], pa.binary())], ["doc_id", "version", "packed"])

    return docs.mapInArrow(run, f"{PLACE}, packed binary")


STRINGS = f"gram long, string long, {SPAN}"


def compared(stretches: DataFrame, docs: DataFrame) -> DataFrame:
    """Spans of single strings that stand earlier in another stretch of the same k-gram."""
    sizes = stretches.groupBy("gram").agg(F.ceil(F.count("*") / MOST).cast("int").alias("parts")).where("parts > 1")
    dealt = stretches.join(sizes, "gram", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    wanted = dealt.groupBy("doc_id", "version").agg(F.collect_list(F.struct("gram", "parts", "at", "size")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            wanted = batch.column(3)
            row = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().to_numpy())
            gram, parts, at, size = (wanted.flatten().field(k) for k in range(4))
            content, last, text = [], -1, b""
            for r, a, n in zip(row.tolist(), at.to_pylist(), size.to_pylist(), strict=True):
                if r != last:
                    last, text = r, unpack(batch.column(2)[r].as_py())
                content.append(text[a : a + n + LENGTH - 1])
            places = batch.select([0, 1]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([gram, parts, *places.columns, at, pa.array(content, pa.binary())], ["gram", "parts", "doc_id", "version", "at", "content"])

    texts = _packed_texts(docs).join(wanted, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"])
    pieces = texts.mapInArrow(cut, f"gram long, parts int, {PLACE}, at long, content binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
            gram = table["gram"].to_numpy()
            edge = int(np.flatnonzero(gram != gram[-1])[-1]) + 1 if len(gram) and gram[0] != gram[-1] else 0
            if len(gram) and table["parts"][-1].as_py() > 1:
                edge = len(gram)  # strings of a common k-gram are dealt out, not gathered here
            yield from _strings(table.slice(0, edge))
            rest = table.slice(edge)
        if rest is not None:
            yield from _strings(rest)

    salt = F.pmod(F.xxhash64("doc_id", "at"), F.col("parts"))
    found = pieces.repartition(F.col("gram"), salt).sortWithinPartitions("gram", "doc_id", "version", "at").mapInArrow(compare, STRINGS)
    location = fresh_location(docs.sparkSession, "repeated-strings")
    found.write.parquet(location)
    found = docs.sparkSession.read.parquet(location)
    spread = found.where("string is not null")
    place = F.struct("doc_id", "version", "start")
    first = spread.groupBy("gram", "string").agg(F.min(place).alias("first"))
    later = spread.join(first, ["gram", "string"]).where(place != F.col("first"))
    span = ["doc_id", "version", "start", "stop"]
    return found.where("string is null").select(*span).unionByName(later.select(*span))


def _strings(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings among stretches sorted by k-gram and place.

    Strings of k-grams in several parts come out one by one with their hash.
    """
    contents = table["content"].to_pylist()
    sizes = [len(c) for c in contents]
    gram, parts, ids, versions, at = (table[c].to_numpy() for c in ("gram", "parts", "doc_id", "version", "at"))
    begin = 0
    while begin < len(gram):  # whole k-grams, some 100,000 strings at a time
        stop = begin + 2048
        while stop < len(gram) and parts[stop] == 1 and gram[stop] == gram[stop - 1]:
            stop += 1
        part = slice(begin, stop)
        size = np.array(sizes[part])
        start, strings = np.cumsum(size) - size, size - LENGTH + 1
        row = np.repeat(np.arange(len(size)), strings)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        data = np.frombuffer(b"".join(contents[part]), np.uint8)
        value = _in_steps(data, start[row] + offset)
        where = at[part][row] + offset
        alone = parts[part][row] == 1
        order = np.lexsort((np.arange(len(row)), value, gram[part][row]))
        same = (value[order][1:] == value[order][:-1]) & (gram[part][row][order][1:] == gram[part][row][order][:-1])
        later = np.zeros(len(row), bool)
        later[order[1:]] = same
        a, b = np.flatnonzero(later & alone), np.flatnonzero(~alone)
        if len(a):  # neighbouring repeated strings make one span
            joined = np.flatnonzero(np.concatenate([[True], (np.diff(a) != 1) | (np.diff(row[a]) != 0)]))
            ends = np.concatenate([joined[1:], [len(a)]]) - 1
            f = a[joined]
            columns = [gram[part][row[f]], ids[part][row[f]], versions[part][row[f]], where[f], where[a[ends]] + LENGTH]
            batch = _rows(STRINGS.replace("string long, ", ""), *columns)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.nulls(len(f), pa.int64()), *batch.columns[1:]], ["gram", "string", *batch.schema.names[1:]])
        if len(b):
            yield _rows(STRINGS, gram[part][row[b]], value[b].view(np.int64), ids[part][row[b]], versions[part][row[b]], where[b], where[b] + LENGTH)
        begin = stop


def _in_steps(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the strings of ``LENGTH`` bytes at ascending ``starts``."""
    out = np.empty(len(starts), np.uint64)
    for a in range(0, len(data), CHUNK):
        i, j = np.searchsorted(starts, [a, a + CHUNK])
        out[i:j] = Hashes(data[a : a + CHUNK + LENGTH]).at(starts[i:j] - a, starts[i:j] - a + LENGTH)
    return out


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row.

    Texts are their UTF-8 bytes, null ones empty, and strings never reach over a
    text's end. A byte goes if any string of ``LENGTH`` bytes over it also
    starts earlier: in a text with a smaller id, or earlier in the same text.
    What goes is judged on the texts as given. ``kept`` are the remaining
    bytes, which may cut a character. Ids are integers; a null id sorts first,
    texts that share an id are told apart and ordered by a hash, and repeated
    rows are one text and come out alike.
    """
    spark = docs.sparkSession
    known = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(-(1 << 63)))
    texts = docs.select(known.alias("doc_id"), F.hash(F.col(f"`{text_col}`")).alias("version"), F.col(f"`{text_col}`").alias("text"))
    location = fresh_location(spark, "repeated-stretches")
    settled(sampled(texts)).write.parquet(location)
    found = spark.read.parquet(location)
    whole = found.where("whole").select("doc_id", "version", F.col("at").alias("start"), (F.col("at") + F.col("size") + LENGTH - 1).alias("stop"))
    spans = whole.unionByName(compared(found.where("not whole").drop("whole"), texts))
    spans = spans.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = [_without(unpack(t.as_py()), s) for t, s in zip(batch.column(2), batch.column(3), strict=True)]
            columns = zip(*out, strict=True) if out else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            ids = pa.array([None if i == -(1 << 63) else i for i in batch.column(0).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return _packed_texts(texts).join(spans, ["doc_id", "version"], "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def _without(text: bytes, spans: pa.ListScalar) -> tuple[int, int, int, str, bytes]:
    """The text's size, bytes and runs removed, and what is left."""
    kept, end, runs = [], 0, 0
    if spans.is_valid:
        start, stop = (spans.values.field(k).to_numpy() for k in range(2))
        order = np.argsort(start)
        for a, b in zip(start[order].tolist(), stop[order].tolist(), strict=True):
            if a > end or not runs:
                kept.append(text[end:a])
                runs += 1
            end = max(end, b)
    left = b"".join([*kept, text[end:]])
    return len(text), len(text) - len(left), runs, hashlib.sha256(left).hexdigest(), left
