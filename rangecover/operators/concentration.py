"""CIDR blocks in which traffic concentrates (hierarchical heavy hitters).

A block is reported when it holds a given share of all hits beyond those in
smaller reported blocks. Only blocks whose total reaches that share qualify, and
of each size there are at most ``1 / share``. Spark finds them; the few that are
left are settled on the driver, smallest blocks first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangecover.functions.address import long_to_address
from rangecover.operators.scan import pin_frame

#: Shorter prefixes are counted from totals per /24, longer ones only inside busy /24 blocks.
MIDDLE = 24


def _block_totals(counts: DataFrame, lengths: range, least: int) -> DataFrame:
    """(p, block, hits) for the blocks of these prefix lengths with at least ``least`` hits."""
    blocks = F.array(*[F.struct(F.lit(p).alias("p"), F.shiftright("pos", 32 - p).alias("block")) for p in lengths])
    return counts.select("hits", F.inline(blocks)).groupBy("p", "block").agg(F.sum("hits").alias("hits")).filter(F.col("hits") >= least)


def _reported(totals: dict[tuple[int, int], int], least: int) -> list[tuple[int, int, int, int]]:
    """(p, block, hits, own) of the blocks that hold ``least`` hits outside smaller reported ones."""
    explained: dict[tuple[int, int], int] = {}
    found = []
    for p, block in sorted(totals, reverse=True):
        hits, inside = totals[p, block], explained.get((p, block), 0)
        if hits - inside >= least:
            found.append((p, block, hits, hits - inside))
            inside = hits
        parent = (p - 1, block >> 1)
        explained[parent] = explained.get(parent, 0) + inside
    return found


def concentration_blocks(counts: DataFrame, percent: int = 1) -> DataFrame:
    """(lo, hi, cidr, hits, own): blocks with ``percent`` of all hits that no smaller reported block holds.

    ``counts`` has one row per address, ``pos`` and ``hits``. No hits, no rows.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must be between 1 and 100")
    spark = counts.sparkSession
    counts = pin_frame(counts.select("pos", "hits"))
    total = counts.agg(F.sum("hits")).first()[0] or 0
    least = -(-total * percent // 100)
    middle = counts.groupBy(F.shiftright("pos", 32 - MIDDLE).alias("block")).agg(F.sum("hits").alias("hits"))
    wide = _block_totals(middle.select(F.shiftleft("block", 32 - MIDDLE).alias("pos"), "hits"), range(MIDDLE + 1), least)
    busy = F.broadcast(middle.filter(F.col("hits") >= least).select("block"))  # at most 100 rows
    inside = counts.join(busy, F.shiftright("pos", 32 - MIDDLE) == F.col("block"), "left_semi")
    heavy = wide.unionByName(_block_totals(inside, range(MIDDLE + 1, 33), least))
    totals = {(r["p"], r["block"]): r["hits"] for r in heavy.collect()}  # at most 100 of each length
    found = spark.createDataFrame(_reported(totals, least), "p int, block long, hits long, own long")
    size = F.pow(F.lit(2), 32 - F.col("p")).cast("long")
    found = found.withColumn("lo", F.col("block") * size).withColumn("hi", F.col("lo") + size - 1)
    return found.select("lo", "hi", F.concat(long_to_address("lo"), F.lit("/"), F.col("p").cast("string")).alias("cidr"), "hits", "own")
