"""Fewest ranges that cover the same addresses as all of them.

Going up the address space, the best range to keep is always the one that reaches
furthest among those covering the first address not yet covered. Which range that
is follows for every address from one ordered scan. The kept ranges are then
a chain of steps, each from a range to the one that takes over behind its end. Chains
start wherever no earlier range reaches, and are followed in doubling steps, so that
a chain of a million ranges takes some twenty rounds of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangecover.operators.scan import DEFAULT_BUCKET_BITS, ordered_scan, pin_frame


def fewest_covering_ranges(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """``range_id, lo, hi`` of as few ranges as cover every address that ``ranges`` cover.

    Of ranges that reach equally far, the one with the smallest ``range_id`` stays. Ids must be
    unique and not null.
    """
    opening = F.struct(F.col("lo").alias("pos"), F.lit(1).alias("delta"), F.lit(1).alias("opens"), F.struct("hi", (-F.col("range_id")).alias("id"), "lo").alias("best"))
    closing = F.struct((F.col("hi") + 1).alias("pos"), F.lit(-1).alias("delta"), F.lit(0).alias("opens"), F.lit(None).alias("best"))
    ends = ranges.select(F.inline(F.array(opening, closing)))
    ends = ends.groupBy("pos").agg(F.sum("delta").alias("delta"), F.sum("opens").alias("opens"), F.max("best").alias("best"))
    scanned = ordered_scan(ends, "pos", bucket_bits=bucket_bits, sums=["delta"], maxes=["best"], pin=True)
    covered = scanned.where("run_delta > 0").select("pos", (F.col("run_delta") == F.col("opens")).alias("first"), F.col("run_best").alias("best"))
    covered = pin_frame(covered)

    # A step into a start leads nowhere new, but does no harm.
    steps = covered.select("pos", (F.col("best.hi") + 1).alias("next"))
    steps = pin_frame(steps.join(covered.select(F.col("pos").alias("next")), "next").select("pos", "next"))
    reached = pin_frame(covered.where("first").select("pos"))
    known, count = -1, reached.count()
    while count > known:
        reached = pin_frame(reached.unionByName(reached.join(steps, "pos").select(F.col("next").alias("pos"))).distinct())
        known, count = count, reached.count()
        further = steps.select(F.col("pos").alias("next"), F.col("next").alias("after"))
        steps = pin_frame(steps.join(further, "next").select("pos", F.col("after").alias("next")))
    return covered.join(reached, "pos").select((-F.col("best.id")).alias("range_id"), "best.lo", "best.hi")
