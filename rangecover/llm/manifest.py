"""A Merkle tree over the records of a dataset, and checks of single records against it.

Every record is a leaf: the SHA-256 of its columns. Leaves of one source make
a tree whose inner nodes hash up to ``WIDTH`` children, and the roots of all
sources make the tree of the whole dataset. A child's digest fills one
64-byte block of SHA-256, so a parent can keep the hash state before each
child. To see what a changed record does to the root, its parent's state
before that record is taken up again with the new digest and only the
siblings to the right, and so on up to the root.

Levels are built by grouping ``WIDTH`` neighbours at a time, so a source of any size
is spread over all tasks, and what a level passes on is a sixteenth of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangecover.sources.workspace import checkpoint_root

WIDTH = 16

#: Hex digits of a digest, which are one block of the hash.
DIGEST = 64

LINK = "state binary, siblings string, slot int"


def _roots(n: int, power: int) -> list[int]:
    """The first 32 fractional bits of the square or cube roots of the first ``n`` primes."""
    found, number = [], 2
    while len(found) < n:
        if all(number % d for d in range(2, int(number**0.5) + 1)):
            low, high = 0, 1 << 40
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if middle**power <= number << (32 * power) else (low, middle)
            found.append(low & 0xFFFFFFFF)
        number += 1
    return found


FIRST_STATE = np.array(_roots(8, 2), np.uint32)
ROUND_KEYS = np.array(_roots(64, 3), np.uint32)


def _turn(x: np.ndarray, n: int) -> np.ndarray:
    return (x >> np.uint32(n)) | (x << np.uint32(32 - n))


def next_state(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """SHA-256 states of many messages at once, each after one more 64-byte block.

    ``state`` has 8 and ``block`` 16 numbers of 32 bits in each row.
    """
    w = list(block.T)
    for t in range(16, 64):
        x, y = w[t - 15], w[t - 2]
        w.append(w[t - 16] + (_turn(x, 7) ^ _turn(x, 18) ^ (x >> np.uint32(3))) + w[t - 7] + (_turn(y, 17) ^ _turn(y, 19) ^ (y >> np.uint32(10))))
    a, b, c, d, e, f, g, h = state.T
    for t in range(64):
        up = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + ((e & f) ^ (~e & g)) + ROUND_KEYS[t] + w[t]
        down = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + ((a & b) ^ (a & c) ^ (b & c))
        a, b, c, d, e, f, g, h = up + down, a, b, c, d + up, e, f, g
    return state + np.stack([a, b, c, d, e, f, g, h], axis=1)


def _blocks(digests: list[str]) -> np.ndarray:
    return np.frombuffer("".join(digests).encode(), ">u4").astype(np.uint32).reshape(-1, 16)


def _closing(children: np.ndarray) -> np.ndarray:
    """The last block of messages of so many digests: padding and length in bits."""
    blocks = np.zeros((len(children), 16), np.uint32)
    blocks[:, 0], blocks[:, 15] = 1 << 31, children * DIGEST * 8
    return blocks


def _hex(states: np.ndarray) -> list[str]:
    digits = states.astype(">u4").tobytes().hex()
    return [digits[i : i + DIGEST] for i in range(0, len(digits), DIGEST)]


def hash_children(children: list[list[str]]) -> tuple[list[str], np.ndarray]:
    """The digest of each list of digests, and the state before each of its slots."""
    sizes = np.array([len(c) for c in children])
    kept = np.zeros((len(children), WIDTH, 8), np.uint32)
    state = np.tile(FIRST_STATE, (len(children), 1))
    for slot in range(int(sizes.max(initial=0))):
        kept[:, slot] = state
        at = np.flatnonzero(sizes > slot)
        state[at] = next_state(state[at], _blocks([children[i][slot] for i in at]))
    return _hex(next_state(state, _closing(sizes))), kept


def resume(states: np.ndarray, digests: list[str], right: list[str], children: np.ndarray) -> list[str]:
    """Parents' digests with another child: from the state before it, the child and what stands to its right."""
    state = next_state(states, _blocks(digests))
    sizes = np.array([len(r) // DIGEST for r in right])
    for i in range(int(sizes.max(initial=0))):
        at = np.flatnonzero(sizes > i)
        state[at] = next_state(state[at], _blocks([right[j][i * DIGEST : (i + 1) * DIGEST] for j in at]))
    return _hex(next_state(state, _closing(children)))


def record_digest(*columns: Column) -> Column:
    """The SHA-256 of a record: of each value its length in UTF-8 bytes, ``:`` and the value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their place in the given order, from 0, as ``at``.

    Rows are sorted over all tasks; a table of one count for each task then
    tells where each begins.
    """
    checkpoint_root(rows.sparkSession)
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("at", 33)
    counts = dealt.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    counts = F.broadcast(counts.select("task", (F.coalesce(before, F.lit(0)) - F.shiftleft("task", 33)).alias("shift")))
    return dealt.join(counts, task == F.col("task")).withColumn("at", F.col("at") + F.col("shift")).drop("task", "shift")


def _parents(nodes: DataFrame) -> DataFrame:
    """``tree, at, n, children, states, digest``: the next level over ``tree, at, n, digest``.

    ``at`` is a node's place in its tree's level, and ``n`` how many the level has.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, states = hash_children(batch.column("children").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([s.tobytes() for s in states], pa.binary()), pa.array(digests, pa.string())], [*batch.schema.names, "states", "digest"])

    runs = nodes.groupBy("tree", F.floor(F.col("at") / WIDTH).alias("at"), F.ceil(F.col("n") / WIDTH).alias("n"))
    runs = runs.agg(F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("run"))
    runs = runs.select("tree", "at", "n", F.col("run.digest").alias("children"))
    return runs.mapInArrow(hashed, "tree long, at long, n long, children array<string>, states binary, digest string")


def _paths(parents: DataFrame) -> DataFrame:
    """``tree, at, path`` of the children of ``parents``: the links from each up to the root."""
    slot = F.col("slot")
    digits = F.array_join("children", "")
    link = F.struct(
        F.substring("states", slot * 32 + 1, F.lit(32)).alias("state"),
        F.concat(F.substring(digits, F.lit(1), slot * DIGEST), F.substring(digits, (slot + 1) * DIGEST + 1, F.lit(WIDTH * DIGEST))).alias("siblings"),
        slot.alias("slot"),
    )
    children = parents.select("tree", "at", "children", "states", "path", F.posexplode("children").alias("slot", "child"))
    return children.select("tree", (F.col("at") * WIDTH + slot).alias("at"), F.concat(F.array(link), "path").alias("path"))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes`` from the lowest up, and ``tree, depth, digest`` of every tree's top."""
    levels, tops = [], nodes.where("n = 1").select("tree", F.lit(0).alias("depth"), "digest")
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        nodes = _parents(nodes.where("n > 1")).checkpoint()
        levels.append(nodes)
        tops = tops.unionByName(nodes.where("n = 1").select("tree", F.lit(len(levels)).alias("depth"), "digest"))
        most = -(-most // WIDTH)
    return levels, tops


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``tree, at, path`` of the lowest nodes, given ``tree, depth, path`` of the tops."""
    known = tops.where(F.col("depth") == len(levels)).select("tree", F.lit(0).cast("long").alias("at"), "path")
    for depth in range(len(levels) - 1, -1, -1):
        known = _paths(levels[depth].join(known, ["tree", "at"]))
        known = known.unionByName(tops.where(F.col("depth") == depth).select("tree", F.lit(0).cast("long").alias("at"), "path"))
    return known


def _folded(digests: list[str], paths: list[list[dict]]) -> list[str]:
    """The roots that leaves lead to, one level for all of them at a time."""
    digests = list(digests)
    for level in range(max((len(p) for p in paths), default=0)):
        at = [i for i, p in enumerate(paths) if len(p) > level]
        links = [paths[i][level] for i in at]
        states = np.frombuffer(b"".join(x["state"] for x in links), np.uint32).reshape(-1, 8)
        right = [x["siblings"][x["slot"] * DIGEST :] for x in links]
        children = np.array([len(x["siblings"]) // DIGEST + 1 for x in links])
        for i, digest in zip(at, resume(states, [digests[i] for i in at], right, children), strict=True):
            digests[i] = digest
    return digests


def audit(records: DataFrame, source_col: str = "source") -> DataFrame:
    """Builds the tree over ``records`` and checks what was received against it.

    ``records`` has ``doc_id``, the source, the record's digest ``leaf`` and ``received``,
    the digest of the record as it arrived. Returns ``doc_id, leaf, subroot, root,
    proof_sha256, folded_root, verified`` for every row: the root of its source
    and of the dataset, the hash of the siblings that prove the leaf, the root
    that the received record leads to, and whether it is the right one.

    Leaves stand in the order of ``doc_id``, nulls first, and repeated ids in the
    order of their digests; each repeated row is a leaf of its own. A null
    source is a source like any other and comes first. An empty table gives no
    rows.
    """
    kind = records.schema["doc_id"].dataType.simpleString()
    leaves = numbered(records.select("doc_id", F.col(f"`{source_col}`").alias("source"), "leaf", "received"), "source", "doc_id", "leaf")
    sources = leaves.groupBy("source").agg(F.min("at").alias("tree"), F.count("*").alias("n")).checkpoint()
    placed = leaves.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    placed = placed.select("tree", (F.col("at") - F.col("tree")).alias("at"), "n", "doc_id", "leaf", "received").checkpoint()

    levels, tops = _grow(placed.select("tree", "at", "n", F.col("leaf").alias("digest")))
    tops = numbered(tops, "tree").withColumnRenamed("at", "place").checkpoint()
    crown = tops.select(F.lit(0).cast("long").alias("tree"), F.col("place").alias("at"), F.lit(tops.count()).cast("long").alias("n"), "digest")
    above, summit = _grow(crown)
    root = summit.select("digest").first()
    ends = _descend(above, summit.select("tree", "depth", F.array().cast(f"array<struct<{LINK.replace(' ', ':').replace(',:', ',')}>>").alias("path")))
    ends = tops.join(ends.select(F.col("at").alias("place"), "path"), "place").select("tree", "depth", "digest", "path").checkpoint()

    # A run of neighbours shares all of its path but the lowest link.
    runs = placed.groupBy("tree", F.floor(F.col("at") / WIDTH).alias("at")).agg(F.sort_array(F.collect_list(F.struct("at", "leaf", "received", "doc_id"))).alias("run"))
    lone = ends.where("depth = 0").select("tree", F.lit(0).cast("long").alias("at"), F.lit(None).cast("binary").alias("states"), "path")
    if levels:
        parents = _descend(levels[1:], ends.where("depth > 0").withColumn("depth", F.col("depth") - 1))
        lone = lone.unionByName(levels[0].select("tree", "at", "states").join(parents, ["tree", "at"]))
    runs = runs.join(lone, ["tree", "at"]).join(ends.select("tree", F.col("digest").alias("subroot")), "tree")
    root = root["digest"] if root else None

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, leaves, received, subroots, proofs, paths = [], [], [], [], [], []
            for run, states, path, subroot in zip(*(batch.column(c).to_pylist() for c in ("run", "states", "path", "subroot")), strict=True):
                digests = [r["leaf"] for r in run]
                above = "".join(link["siblings"] for link in path).encode()
                for slot, row in enumerate(run):
                    siblings = "".join(digests[:slot] + digests[slot + 1 :])
                    own = [{"state": states[slot * 32 : slot * 32 + 32], "siblings": siblings, "slot": slot}] if states else []
                    ids.append(row["doc_id"])
                    leaves.append(row["leaf"])
                    received.append(row["received"])
                    subroots.append(subroot)
                    proofs.append(sha256(siblings.encode() + above).hexdigest())
                    paths.append(own + path)
            folded = _folded(received, paths)
            columns = [pa.array(ids, batch.schema.field("run").type.value_type.field("doc_id").type), *(pa.array(c, pa.string()) for c in (leaves, subroots, [root] * len(ids), proofs, folded)), pa.array([f == root for f in folded], pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return runs.select("run", "states", "path", "subroot").mapInArrow(check, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
