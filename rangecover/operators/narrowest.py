"""The narrowest range around an address, as routers and geo lookups choose it.

Ranges may nest and overlap in any way, so no single sweep tells the narrowest
one. Each is cut into aligned blocks (a power of two long, and starting at a
multiple of it), at most 62. Of the ranges that share a block only the narrowest
is kept: a block that a million ranges hold is one row. Blocks of one size never
overlap, so a sweep in address order has to remember only the latest of each size, and the
narrowest range around an address is among those that still hold it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks and points meet in buckets of 2**BUCKET_BITS addresses. The sweep remembers a block of each
#: size below that, and a bucket never holds more than three times as many rows as addresses.
BUCKET_BITS = 16


def aligned_blocks(ranges: DataFrame, *keep: str) -> DataFrame:
    """``keep..., bits, block``: the fewest blocks ``[block << bits, (block + 1 << bits) - 1]`` that tile each range.

    At every size a range leaves at most one block at either end: the odd one
    that no larger block can take in.
    """
    # No block is larger than its range, and a reversed range has none.
    largest = F.length(F.bin(F.greatest(F.col("hi") - F.col("lo") + 1, F.lit(0)))) - 1
    sizes = ranges.select(*keep, "lo", (F.col("hi") + 1).alias("end"), F.explode(F.sequence(F.lit(0), largest)).alias("bits"))
    first = F.expr("shiftright(lo + shiftleft(1L, bits) - 1, bits)")
    end = F.expr("shiftright(end, bits)")
    ends = sizes.select(*keep, "bits", first.alias("first"), end.alias("end")).where("first < end and (first % 2 = 1 or end % 2 = 1)")
    blocks = F.array_compact(F.array(F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("end") % 2 == 1, F.col("end") - 1)))
    return ends.select(*keep, "bits", F.explode(blocks).alias("block"))


def narrowest_range(
    points: DataFrame,
    ranges: DataFrame,
    payload: Sequence[str] = (),
    pos: str = "pos",
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """The distinct ``points[pos]`` that a range holds, with the narrowest one's ``range_id`` and ``payload``.

    Among equally narrow ranges the smallest ``range_id`` wins. ``ranges`` has
    ``range_id, lo, hi`` and the payload, whose columns must have an order.

    A block as large as a bucket, or larger, takes part in every bucket that it reaches.
    """
    fields = ["width", "range_id", *payload]
    sized = ranges.select(F.struct((F.col("hi") - F.col("lo")).alias("width"), "range_id", *payload).alias("of"), "lo", "hi")
    same = sized.groupBy("lo", "hi").agg(F.min("of").alias("of"))
    blocks = aligned_blocks(same, "of").groupBy("bits", "block").agg(F.min("of").alias("of"))
    starts = blocks.select("bits", "of", F.expr("shiftleft(block, bits)").alias("_lo"), F.expr("shiftleft(block + 1, bits) - 1").alias("_hi"))
    reached = F.explode(F.sequence(F.shiftright("_lo", bucket_bits), F.shiftright("_hi", bucket_bits)))
    placed = starts.select(reached.alias("_bucket"), F.col("_lo").alias("_pos"), "bits", "of")
    asked = points.select(F.shiftright(pos, bucket_bits).alias("_bucket"), F.col(pos).alias("_pos")).distinct()
    merged = placed.unionByName(asked, allowMissingColumns=True)

    # At the same position, blocks come before the point.
    so_far = Window.partitionBy("_bucket").orderBy("_pos", F.col("bits").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    whole = F.min(F.when(F.col("bits") >= bucket_bits, F.col("of"))).over(so_far)
    latest = {b: F.last(F.when(F.col("bits") == b, F.struct("_pos", "of")), ignorenulls=True).over(so_far) for b in range(bucket_bits)}
    swept = merged.select("_pos", "bits", whole.alias("_whole"), *[of.alias(f"_{b}") for b, of in latest.items()]).where("bits is null")
    # Blocks of one size don't overlap, so only the latest of each size can hold the point.
    holding = [F.when(F.col(f"_{b}._pos") + (1 << b) > F.col("_pos"), F.col(f"_{b}.of")) for b in latest]
    found = swept.select(F.col("_pos").alias(pos), F.least("_whole", *holding).alias("of")).where("of is not null")
    return found.select(pos, *[f"of.{c}" for c in fields[1:]])
