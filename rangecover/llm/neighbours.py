"""Nearest neighbours by inner product, along shifted Hilbert curves.

Every vector is projected to a few random directions several times, and each
projection is shifted and put in order along a Hilbert curve. Vectors that are
near each other tend to stand near each other in at least one order (Liao,
Lopez and Leutenegger, "High Dimensional Similarity Search With Space Filling
Curves", 2001), so each query is compared with its window in every order.

In data without clusters no order keeps neighbours together, and the windows
alone would miss most of them. A check follows: the first curve is cut into
blocks, and a small table keeps each block's centre and radius. From it every
query learns which blocks could still hold something nearer than its last
neighbour, and is sent to those alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangecover.sources.workspace import checkpoint_root

ORDERS = 4
DIRECTIONS = 6
BITS = 8

#: A query's window: its own block of the curve and the one on either side.
WINDOW = 512

#: Vectors, queries and centres of blocks that are compared in one go.
BLOCK = 4096
QUERIES = 2048
PAGE = 1024

CANDIDATES = "query_id long, vec_id long, score double"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of grid cells (Skilling, 2004)."""
    x = cells.T.astype(np.int64).copy()
    n, top = len(x), 1 << (bits - 1)
    q = top
    while q > 1:
        p = q - 1
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), top
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> b) & 1)
    return index


def curve_places(vectors: np.ndarray, order: int) -> np.ndarray:
    """Where vectors stand in one of the orders; length doesn't count, only direction."""
    rng = np.random.default_rng(order)
    axes = rng.standard_normal((vectors.shape[1], min(DIRECTIONS, vectors.shape[1])))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    spread = 0.5 + np.clip(units @ np.linalg.qr(axes)[0] * np.sqrt(vectors.shape[1]), -3, 3) / 8
    cells = (spread + rng.random(axes.shape[1]) / 8) * (1 << BITS)
    return hilbert_index(np.clip(cells, 0, (1 << BITS) - 1), BITS)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | float = -np.inf) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best others of ``vectors`` that score ``least`` or more, ties to smaller ids.

    The matrix product only preselects: its last digits depend on the block's
    shape, so the scores given are summed again in one fixed way.
    """
    rough = queries @ vectors.T
    slack = 1e-12 * (np.abs(queries).max(axis=1, initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1] + 1)
    last = np.partition(rough, -k - 1, axis=1)[:, -k - 1] if len(ids) > k + 1 else np.full(len(queries), -np.inf)
    last = np.maximum(last, least)
    for i in np.flatnonzero(rough.max(axis=1, initial=-np.inf) >= last - slack):
        query = query_ids[i]
        at = np.flatnonzero((rough[i] >= last[i] - slack[i]) & (ids != query))
        score = (vectors[at] * queries[i]).sum(axis=1)
        best = np.lexsort((ids[at], -score))[:k]
        yield np.full(len(best), query), ids[at][best], score[best]


def _batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _along_curves(vectors: DataFrame, k: int) -> DataFrame:
    """The best candidates of each query's windows in all orders."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order in range(ORDERS if batch.num_rows else 0):
                at = curve_places(_matrix(batch.column(1)), order)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(at), order)), pa.array(at)], [*batch.schema.names, "order", "place"])

    def window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for start in range(0, batch.num_rows, WINDOW):
                part = batch.slice(start, WINDOW)
                ids, asked = part.column(0).to_numpy(), part.column(2).to_numpy(zero_copy_only=False)
                now = (ids, _matrix(part.column(1)), asked)
                found = list(nearest(ids[asked], now[1][asked], ids, now[1], k))
                if before:
                    for a, b in ((before, now), (now, before)):
                        found += nearest(a[0][a[2]], a[1][a[2]], b[0], b[1], k)
                before = now
                yield _batch(found)

    placed = vectors.mapInArrow(place, vectors.withColumns({"order": F.lit(0).cast("long"), "place": F.lit(0).cast("long")}).schema)
    return placed.repartitionByRange("order", "place", "vec_id").sortWithinPartitions("order", "place", "vec_id").mapInArrow(window, CANDIDATES)


def _in_blocks(vectors: DataFrame) -> DataFrame:
    """``vectors`` in blocks of neighbours on the first curve; one row of each block has its ``centre`` and ``radius``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = curve_places(_matrix(batch.column(1)), 0) if batch.num_rows else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)], [*batch.schema.names, "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            size = -(-batch.num_rows // max(1, -(-batch.num_rows // BLOCK)))
            for start in range(0, batch.num_rows, size or 1):
                part = batch.slice(start, size)
                rows = _matrix(part.column(1))
                centre = rows.mean(axis=0)
                radius = float(np.linalg.norm(rows - centre, axis=1).max())
                rest = [None] * (len(rows) - 1)
                bounds = [pa.array([centre.tolist(), *rest], pa.list_(pa.float64())), pa.array([radius, *rest], pa.float64())]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(np.full(len(rows), block)), *bounds], ["vec_id", "embedding", "block", "centre", "radius"])
                block += 1

    rows = vectors.select("vec_id", "embedding")
    placed = rows.mapInArrow(place, "vec_id long, embedding array<double>, place long")
    ordered = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").select("vec_id", "embedding")
    return ordered.mapInArrow(cut, "vec_id long, embedding array<double>, block long, centre array<double>, radius double")


def _open_blocks(questions: DataFrame, bounds: DataFrame) -> DataFrame:
    """``block, vec_id``: each query with the blocks that may hold more than its ``last`` score.

    No vector of a block has a larger inner product with a query than the
    block's centre has, plus the block's radius times the query's length.
    """

    def compare(asked: pa.Table, page: pa.Table) -> pa.Table:
        if not asked.num_rows or not page.num_rows:
            return pa.table({"block": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64())})
        queries, radius = _matrix(asked["embedding"]), page["radius"].to_numpy()
        reach = queries @ _matrix(page["centre"]).T + np.linalg.norm(queries, axis=1)[:, None] * radius
        query, block = np.nonzero(reach + 1e-9 * (1 + np.abs(reach)) >= asked["last"].to_numpy()[:, None])
        return pa.table({"block": page["block"].to_numpy()[block], "vec_id": asked["vec_id"].to_numpy()[query]})

    pages, groups = (max(1, -(-frame.count() // size)) for frame, size in ((bounds, PAGE), (questions, QUERIES)))
    own = {"page": (F.col("block"), pages), "group": (F.col("vec_id"), groups)}
    own = {name: F.pmod(F.xxhash64(key), F.lit(n)) for name, (key, n) in own.items()}
    asked = questions.select("vec_id", "embedding", "last", own["group"].alias("group"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pages - 1).cast("long"))).alias("page"))
    bounds = bounds.select("block", "centre", "radius", own["page"].alias("page"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"))
    return asked.groupBy("page", "group").cogroup(bounds.groupBy("page", "group")).applyInArrow(compare, "block long, vec_id long")


def _checked(vectors: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """Whatever in any block of the first curve is nearer than the ``last`` score in ``known``."""

    def compare(asked: pa.Table, block: pa.Table) -> pa.Table:
        if not asked.num_rows or not block.num_rows:
            return pa.Table.from_batches([_batch([])])
        found = nearest(asked["vec_id"].to_numpy(), _matrix(asked["embedding"]), block["vec_id"].to_numpy(), _matrix(block["embedding"]), k, asked["last"].to_numpy())
        return pa.Table.from_batches([_batch(list(found))])

    blocks = _in_blocks(vectors).checkpoint()
    questions = vectors.where("asked").join(known, "vec_id", "left").withColumn("last", F.coalesce("last", F.lit(float("-inf"))))
    asked = _open_blocks(questions, blocks.where(F.col("centre").isNotNull())).checkpoint()
    groups = asked.groupBy("block").agg(F.ceil(F.count("*") / QUERIES).alias("groups"))  # a block may be open to very many queries
    asked = asked.join(groups, "block").join(questions.select("vec_id", "embedding", "last"), "vec_id").withColumn("group", F.pmod(F.xxhash64("vec_id"), "groups"))
    rows = blocks.join(groups, "block").select("vec_id", "embedding", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"))
    return asked.groupBy("block", "group").cogroup(rows.groupBy("block", "group")).applyInArrow(compare, CANDIDATES)


def _best(candidates: DataFrame, k: int) -> DataFrame:
    """``query_id, best``: the first ``k`` distinct candidates, nearest first."""
    entry = F.struct((-F.col("score")).alias("minus"), "vec_id")
    return candidates.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_set(entry)), 1, k).alias("best"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products with each query.

    ``vectors`` has ``vec_id`` and ``embedding``. The query's own row is no
    candidate; ties go to the smaller id. Vectors that are null, empty, zero or
    hold null or non-finite numbers take no part, nor do those of another
    length than most, nor null ids. Repeated rows are one vector.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    rows = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.where(F.size("embedding") == (usual["n"] if usual else 0)).dropDuplicates(["vec_id"]).checkpoint()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    near = _best(_along_curves(rows, k), k).checkpoint()
    last = near.where(F.size("best") == k).select(F.col("query_id").alias("vec_id"), (-F.element_at("best", -1)["minus"]).alias("last"))
    listed = near.select("query_id", F.inline("best")).select("query_id", "vec_id", (-F.col("minus")).alias("score"))
    best = _best(listed.unionByName(_checked(rows, last, k)), k)
    ranked = best.select("query_id", F.posexplode("best").alias("at", "found"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("found.vec_id").alias("vec_id"), (-F.col("found.minus")).alias("score"))
