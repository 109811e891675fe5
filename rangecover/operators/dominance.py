"""Sums over everything that comes before a point in two orders at once.

What covers an address at an instant is the sum of all changes at lower addresses
and earlier instants. Spark deals the rows out twice: by ``x`` into slabs and by ``y``
into steps, each with about ``ROWS_AT_ONCE`` rows. For a point, the others before it are

* those in its slab, summed within the slab,
* those in earlier slabs and its own step, summed within the step,
* those in earlier slabs and earlier steps, from a small table of totals.

So each row is moved twice, however many there are. Ties are broken by the other
columns, so a slab or a step never has to hold all rows with one address or time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangecover.operators.scan import pin_frame

#: Rows in a slab or a step, about; a task holds one of them in memory.
ROWS_AT_ONCE = 1 << 18


def add_earlier(order: np.ndarray, values: Sequence[np.ndarray], xors: Sequence[bool]) -> list[np.ndarray]:
    """For each place in a first order, the values at earlier places that a second order puts before it, too.

    ``order`` lists the places as the second order has them. Blocks of places are
    halved until single ones are left; the right half takes what it needs from the left one.
    """
    n = len(order)
    totals = [np.zeros(n, np.int64) for _ in values]
    here = np.arange(n)
    for level in reversed(range(max(n - 1, 0).bit_length())):
        start = order >> (level + 1) << (level + 1)
        right = (order >> level & 1).astype(bool)
        lefts = np.concatenate([[0], np.cumsum(~right)])
        lefts = lefts[:-1] - lefts[start]
        to = order[right]
        for value, total, xor in zip(values, totals, xors):
            scan, less = (np.bitwise_xor, np.bitwise_xor) if xor else (np.add, np.subtract)
            run = np.concatenate([[0], scan.accumulate(np.where(right, 0, value[order]))])
            total[to] = scan(total[to], less(run[:-1][right], run[start[right]]))
        halved = np.empty_like(order)
        halved[np.where(right, here - lefts + (1 << level), start + lefts)] = order
        order = halved
    return totals


def _whole(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray] | None:
    """The columns of all rows of a slab or step."""
    found = [b for b in batches if b.num_rows]
    if not found:
        return None
    table = pa.Table.from_batches(found)
    return {c: table[c].to_numpy() for c in table.column_names}


def _in_slab(names: Sequence[str], xors: Sequence[bool]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (rows := _whole(batches)) is None:
            return
        by_x = np.lexsort((rows["asked"], rows["x"]))
        rows = {c: v[by_x] for c, v in rows.items()}
        order = np.lexsort((rows["asked"], rows["y"]))
        asked = rows["asked"].astype(bool)
        totals = add_earlier(order, [rows[c] for c in names], xors)
        points = {c: rows[c][asked] for c in ("x", "y", "asked", "slab")}
        yield pa.RecordBatch.from_pydict(points | {c: t[asked] for c, t in zip(names, totals)})
        # Beyond the slab, only the time of the others matters.
        others = order[~asked[order]]
        if len(others):
            y = rows["y"][others]
            first = np.flatnonzero(np.concatenate([[True], y[1:] != y[:-1]]))
            summed = {c: (np.bitwise_xor if xor else np.add).reduceat(rows[c][others], first) for c, xor in zip(names, xors)}
            yield pa.RecordBatch.from_pydict({"x": np.zeros(len(first), np.int64), "y": y[first], "asked": np.zeros(len(first), np.int32), "slab": rows["slab"][others][first]} | summed)

    return run


def _in_step(names: Sequence[str], xors: Sequence[bool]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (rows := _whole(batches)) is None:
            return
        by_y = np.lexsort((rows["asked"], rows["y"]))
        rows = {c: v[by_y] for c, v in rows.items()}
        asked = rows["asked"].astype(bool)
        given = [np.where(asked, 0, rows[c]) for c in names]
        # Points come first in a slab, since they have the sums of their own slab already.
        totals = add_earlier(np.lexsort((~asked, rows["slab"])), given, xors)
        for c, total, xor in zip(names, totals, xors):
            rows[c] = np.where(asked, (np.bitwise_xor if xor else np.add)(rows[c], total), rows[c])
        yield pa.RecordBatch.from_pydict(rows)

    return run


def sums_up_to(rows: DataFrame, sums: Sequence[str], xors: Sequence[str]) -> DataFrame:
    """``x, y`` of the asked rows, with the sums and XORs over all others at most as far in both.

    ``rows`` has ``x, y`` and the values as BIGINT without nulls, and ``asked``: 1 for the
    points to answer, whose values are 0, and else 0.
    """
    names, kinds = [*sums, *xors], [False] * len(sums) + [True] * len(xors)
    fields = "x long, y long, asked int, slab int, " + ", ".join(f"{c} long" for c in names)

    def parts(df: DataFrame) -> int:
        return df.count() // ROWS_AT_ONCE + 1

    def added(c: str) -> F.Column:
        return F.bit_xor(c) if c in xors else F.sum(c)

    rows = pin_frame(rows.select("x", "y", F.col("asked").cast("int").alias("asked"), *names))
    slabs = rows.repartitionByRange(parts(rows), "x", "asked", "y", *names).withColumn("slab", F.spark_partition_id())
    slabs = pin_frame(slabs.mapInArrow(_in_slab(names, kinds), fields))
    steps = slabs.repartitionByRange(parts(slabs), "y", "asked", "slab", "x").withColumn("step", F.spark_partition_id())
    steps = pin_frame(steps.mapInArrow(_in_step(names, kinds), fields + ", step int"))

    cells = steps.where("asked = 0").groupBy("slab", "step").agg(*[added(c).alias(c) for c in names])
    grid = steps.select("slab").distinct().crossJoin(steps.select("step").distinct()).join(cells, ["slab", "step"], "left")
    for across, along in (("slab", "step"), ("step", "slab")):
        before = Window.partitionBy(across).orderBy(along).rowsBetween(Window.unboundedPreceding, -1)
        grid = grid.select("slab", "step", *[F.coalesce(added(c).over(before), F.lit(0)).alias(c) for c in names])
    grid = grid.select("slab", "step", *[F.col(c).alias(f"far_{c}") for c in names])
    # One row for each slab and step: a few thousand for 20 million rows.
    found = steps.where("asked = 1").join(F.broadcast(grid), ["slab", "step"])
    return found.select("x", "y", *[(F.col(c).bitwiseXOR(F.col(f"far_{c}")) if c in xors else F.col(c) + F.col(f"far_{c}")).alias(c) for c in names])
