"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most four bits agree on two of six bands, so
they meet under one of fifteen keys. Rows that share a key are compared
bit-sliced: one bit set for each of the 64 bit positions, counters that add up
differences for eight fingerprints a byte, and an early end for blocks in
which no pair can stay within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangecover.llm.arrow import groups, utf8
from rangecover.llm.components import connected_components
from rangecover.sources.workspace import checkpoint_root

SEED = 42
RADIUS = 4

#: First bit and width of each band.
BANDS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]

#: Rows of one key that a task compares with each other; larger groups are cut into tiles.
TILE = 2048
BLOCK = 128

#: Rows of small groups that are compared in one go.
UNIT = 1024


def fingerprint(text: bytes, shingle: int) -> int:
    """The majority of each bit over the hashes of all word shingles, as a signed number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[: max(1, len(words) - shingle + 1)].tolist()
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    count, n = np.zeros(64, np.uint64), len(starts)
    for i in range(0, n, 1 << 16):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i : i + (1 << 16)], stops[i : i + (1 << 16)], strict=True)], np.uint64)
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * count > n, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 4, text_col: str = "text") -> DataFrame:
    """``doc_id, bits`` for every row; texts without words (null ones too) have 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text, shingle) for text in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col(f"`{text_col}`").alias("text")).mapInArrow(hashed, f"doc_id {kind}, bits long")


def _band_keys(prints: DataFrame) -> DataFrame:
    """``key, bits`` for each pair of bands."""
    keys = []
    for n, pair in enumerate(combinations(BANDS, 2)):
        key = F.lit(n).cast("long")
        for first, width in pair:
            key = F.shiftleft(key, width).bitwiseOR(F.shiftrightunsigned("bits", first).bitwiseAND((1 << width) - 1))
        keys.append(key)
    return prints.select(F.explode(F.array(*keys)).alias("key"), "bits")


def _tiled(keyed: DataFrame) -> DataFrame:
    """``key, part, bits`` such that every two rows of a key meet in a part of bounded size.

    A key with more rows than a tile holds is cut into tiles by hash, and each
    row goes to the part of its tile with every other tile.
    """
    large = keyed.groupBy("key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).where("tiles > 1")
    rows = keyed.join(large, "key", "left").withColumn("tile", F.pmod(F.xxhash64("bits", F.lit("tile")), F.col("tiles")).cast("int"))
    mates = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.greatest("tile", t) * F.col("tiles") + F.least("tile", t))
    return rows.select("key", F.explode(F.when(F.col("tiles").isNull(), F.array(F.lit(0))).otherwise(mates)).alias("part"), "bits")


def near_lanes(planes: np.ndarray, block: slice, runs: np.ndarray, radius: int) -> np.ndarray:
    """Bit matrix of the other lanes within ``radius`` of each row of ``block`` and of the same run.

    ``planes`` holds bit b of all fingerprints as packed row b. The counters
    are bit sets too: ``ones``, ``twos`` and ``fours`` add up differences for all
    lanes at once, and ``many`` marks lanes that reached eight. Lanes of other
    runs, and each row's own, are marked from the start, so that a block ends early
    once no two different rows can be near.
    """
    others = runs[block, None] != runs
    np.fill_diagonal(others[:, block], True)
    many = np.packbits(others, axis=1, bitorder="little")
    many[:, -1] |= np.uint8(0xFF << (len(runs) % 8 or 8) & 0xFF)
    bits = np.unpackbits(planes, axis=1, bitorder="little")[:, block] * np.uint8(255)
    ones, twos, fours = np.zeros_like(many), np.zeros_like(many), np.zeros_like(many)
    for b in range(0, 64, 2):
        x, y = bits[b][:, None] ^ planes[b], bits[b + 1][:, None] ^ planes[b + 1]
        half = ones ^ x
        carry = (ones & x) | (half & y)
        ones = half ^ y
        up = twos & carry
        twos = twos ^ carry
        many |= fours & up
        fours = fours ^ up
        if b % 8 == 6 and (_over(ones, twos, fours, many, radius) == 255).all():
            return np.zeros_like(many)
    return ~_over(ones, twos, fours, many, radius)


def _over(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, many: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose count exceeds ``radius`` (0 to 7): compared bit by bit from the top."""
    over, equal = many, ~many
    for plane, bit in ((fours, 4), (twos, 2), (ones, 1)):
        if radius & bit:
            equal = equal & plane
        else:
            over, equal = over | (equal & plane), equal & ~plane
    return over


def linked_groups(prints: np.ndarray, runs: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints with a neighbour in their run, each with the first of its chain of neighbours."""
    n = len(prints)
    planes = np.packbits(np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T, axis=1, bitorder="little")
    near = np.concatenate([near_lanes(planes, slice(a, min(a + BLOCK, n)), runs, radius) for a in range(0, n, BLOCK)])
    left = near.any(axis=1)
    near |= np.packbits(np.eye(n, dtype=bool), axis=1, bitorder="little")
    nodes, firsts = [], []
    for i in range(n):
        if not left[i]:
            continue
        group, new = near[i].copy(), near[i]
        while new.any():
            at = np.flatnonzero(np.unpackbits(new, count=n, bitorder="little"))
            left[at] = False
            reached = np.bitwise_or.reduce(near[at], axis=0)
            new = reached & ~group
            group |= reached
        at = np.flatnonzero(np.unpackbits(group, count=n, bitorder="little"))
        nodes.append(at)
        firsts.append(np.full(len(at), i))
    if not nodes:
        return prints[:0], prints[:0]
    return prints[np.concatenate(nodes)], prints[np.concatenate(firsts)]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``a, b`` pairs that connect all distinct ``bits`` within ``radius`` of each other.

    Inside a group of neighbours each fingerprint is tied to one of them, not
    to all.
    """
    if not 0 <= radius <= RADIUS:
        raise ValueError(f"two shared bands are only sure up to {RADIUS} differing bits")
    parts = _tiled(_band_keys(prints)).repartition("key", "part").sortWithinPartitions("key", "part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
            done = last[-1] + 1 if len(last) else 0
            yield from _linked(rows[:, :done], radius)
            rest = rows[:, done:]
        yield from _linked(rest, radius)

    return parts.select("key", F.col("part").cast("long"), "bits").mapInArrow(compare, "a long, b long").distinct()


def _linked(rows: np.ndarray, radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal key and part; runs come whole."""
    if not rows.shape[1]:
        return
    run = np.concatenate([[0], np.cumsum((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))])
    size = np.bincount(run)
    run, bits = run[size[run] > 1], rows[2][size[run] > 1]
    edges = np.concatenate([[0], np.cumsum(size[size > 1])]).tolist()
    for a, b in groups(size[size > 1].tolist(), UNIT):
        part = slice(edges[a], edges[b])
        x, y = linked_groups(np.ascontiguousarray(bits[part]), run[part], radius)
        yield pa.RecordBatch.from_arrays([pa.array(x[x != y]), pa.array(y[x != y])], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = RADIUS, text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; the component is the smallest id that links lead to. Texts without
    words share the fingerprint zero and are linked like any others. A null id
    never names a component unless all its members are null. Repeated rows
    come out once each, in one component.
    """
    checkpoint_root(docs.sparkSession)
    prints = with_fingerprints(docs, shingle, text_col).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct.select("bits"), radius), "a", "b")
    rooted = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("component", "bits"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("bits", "root").join(smallest, "root").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 4, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their near-duplicate group.

    Of repeated rows of one id one stays. Rows without an id can't be told
    apart and all stay.
    """
    named = near_duplicate_groups(docs, shingle, radius).where("doc_id = component_id").select("doc_id")
    kept = docs.join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))
