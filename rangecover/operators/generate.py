"""Reproducible random range tables, generated in parallel.

Rows come in pairs. An even ``range_id`` is an anchor range ``[s, e]``
(shape 0); the odd row after it takes one of nine interval relations to its
anchor (Allen, "Maintaining Knowledge about Temporal Intervals", 1983):

    1 before         2 meets          3 overlaps
    4 starts         5 started by     6 during
    7 overlapped by  8 met by         9 after

Every random draw is the first 15 hex digits of ``md5(seed:pair:draw)``, so
a row depends only on the seed and its own id: any partitioning of
``spark.range(n)`` gives the same table, and no state crosses rows. A draw
that lands on a bound can give a neighbouring relation. Ranges stay within
``max_len`` of their anchor, and anchors keep clear of both ends of the
address space, so a large table does not overlap everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangecover.functions.address import MAX_ADDRESS, long_to_address


def _draw(seed: int, k: int) -> Column:
    """A uniform BIGINT in [0, 16**15) for draw number ``k`` of this row's pair."""
    key = F.concat_ws(":", F.lit(str(seed)), F.col("pair").cast("string"), F.lit(str(k)))
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")


def _uniform(seed: int, k: int, a: Column, b: Column) -> Column:
    """A value in [a, b), or ``a`` when ``b <= a``."""
    return F.when(b > a, a + F.pmod(_draw(seed, k), b - a)).otherwise(a)


def range_pairs(keys: DataFrame, seed: int = 0, max_len: int = 1 << 16, first: int | None = None, end: int | None = None) -> DataFrame:
    """``pair, second, shape, lo, hi``: an anchor range and its relation for each ``keys.pair``.

    Anchors start in ``[first, end)``; by default everywhere but near the ends of the
    address space.
    """
    c = F.col
    low, high = (max_len if first is None else first), (MAX_ADDRESS - 2 * max_len if end is None else end)
    rows = keys.select("pair", _uniform(seed, 0, F.lit(low).cast("long"), F.lit(high).cast("long")).alias("s"), (F.pmod(_draw(seed, 2), F.lit(9)) + 1).cast("int").alias("shape"))
    rows = rows.withColumn("e", _uniform(seed, 1, c("s"), c("s") + max_len))
    rows = rows.withColumns({"l": c("s") - max_len, "r": c("e") + max_len})
    near = F.when(c("shape").isin(1, 2, 3), _uniform(seed, 3, c("l"), c("s"))).when(c("shape").isin(4, 6, 7), _uniform(seed, 3, c("s"), c("e")))
    rows = rows.withColumn("x", near.when(c("shape") == 9, _uniform(seed, 3, c("e") + 1, c("r"))).otherwise(_uniform(seed, 3, c("e"), c("r"))))

    def upto(a: str, b: str) -> Column:
        return _uniform(seed, 4, c(a), c(b))

    ends = {
        1: (upto("l", "x"), c("x")), 2: (c("x"), c("s")), 3: (c("x"), upto("s", "e")),
        4: (c("s"), c("x")), 5: (c("s"), c("x")), 6: (c("x"), upto("x", "e")),
        7: (c("x"), upto("e", "r")), 8: (c("e"), c("x")), 9: (c("x"), upto("x", "r")),
    }
    lo, hi = (F.coalesce(*[F.when(c("shape") == n, pair[i]) for n, pair in ends.items()]) for i in (0, 1))
    anchor = F.struct(F.lit(False).alias("second"), F.lit(0).alias("shape"), c("s").alias("lo"), c("e").alias("hi"))
    return rows.select("pair", F.inline(F.array(anchor, F.struct(F.lit(True).alias("second"), "shape", lo.alias("lo"), hi.alias("hi")))))


def generate_ranges(spark: SparkSession, n: int, seed: int = 0, max_len: int = 1 << 16) -> DataFrame:
    """(range_id, shape, lo, hi) for ``n`` generated ranges."""
    pairs = range_pairs(spark.range((n + 1) // 2).withColumnRenamed("id", "pair"), seed, max_len)
    rows = pairs.select((F.col("pair") * 2 + F.col("second").cast("long")).alias("range_id"), "shape", "lo", "hi")
    return rows.where(F.col("range_id") < n)


def generated_text_ranges(spark: SparkSession, n: int, seed: int = 0, max_len: int = 1 << 16) -> DataFrame:
    """Generated ranges as stored text: (start_ip, end_ip)."""
    g = generate_ranges(spark, n, seed, max_len)
    return g.select(long_to_address("lo").alias("start_ip"), long_to_address("hi").alias("end_ip"))
