"""Placing points (addresses) into intervals, as distributed sweeps.

Spark has no as-of or range join. The lookups here merge the points with
the interval ends into one position-ordered stream and read the answer off an
ordered scan, so the cost is a sort of both sides, never pairs of rows.
Points must be distinct positions; callers aggregate repeated addresses
first (one hot address then costs one row) and join results back on the
address, where Spark's skew-join handling splits a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangecover.operators.coverage import boundary_events
from rangecover.operators.scan import DEFAULT_BUCKET_BITS, ordered_scan, pin_frame


def locate(
    points: DataFrame,
    intervals: DataFrame,
    payload: Sequence[str] = (),
    pos: str = "pos",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """For distinct ``points[pos]``, the disjoint interval ``[lo, hi]`` containing it.

    Returns every column of ``points`` plus ``lo``, ``hi`` and the ``payload``
    columns of the containing interval, all null when no interval contains
    the point. ``intervals`` must not overlap.

    An interval takes part in every bucket of ``2**bucket_bits`` positions that it reaches. As
    intervals are disjoint, that adds one row a bucket at most, and a bucket needs
    nothing from others: both sides are moved once.
    """
    payload = list(payload)
    reached = F.explode(F.sequence(F.shiftright("lo", bucket_bits), F.shiftright("hi", bucket_bits)))
    iv = intervals.select(F.struct("lo", "hi", *payload).alias("_iv"), reached.alias("_bucket"))
    iv = iv.select("_bucket", F.greatest("_iv.lo", F.shiftleft("_bucket", bucket_bits)).alias("_pos"), "_iv")
    # The point's own columns travel through the sweep in a struct, so no
    # join back to the points is needed afterwards.
    pts = points.select(
        F.shiftright(pos, bucket_bits).alias("_bucket"), F.col(pos).alias("_pos"), F.struct(*points.columns).alias("_pt")
    )
    merged = iv.unionByName(pts, allowMissingColumns=True)
    # At the same position, the interval comes before the point.
    so_far = Window.partitionBy("_bucket").orderBy("_pos", F.col("_pt").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    latest = merged.withColumn("_last", F.last("_iv", ignorenulls=True).over(so_far))
    found = latest.filter(F.col("_pt").isNotNull()).select("_pt", F.when(F.col("_last.hi") >= F.col("_pos"), F.col("_last")).alias("_m"))
    return found.select(
        *[F.col(f"_pt.{c}").alias(c) for c in points.columns],
        *[F.col(f"_m.{c}").alias(c) for c in ["lo", "hi", *payload]],
    )


def depth_at(points: DataFrame, ranges: DataFrame, pos: str = "pos", bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """(pos, depth): how many of the ``ranges`` cover each position of ``points``, possibly 0.

    Ranges may overlap and repeat; a position that repeats gives one row. Points join the sweep that
    counts the ranges, as positions where nothing opens or closes.
    """
    ends = boundary_events(ranges).withColumn("asked", F.lit(False))
    asked = points.select(F.col(pos).alias("pos"), F.lit(0).cast("long").alias("delta"), F.lit(True).alias("asked"))
    merged = ends.unionByName(asked).groupBy("pos").agg(F.sum("delta").alias("delta"), F.max("asked").alias("asked"))
    scanned = ordered_scan(merged, "pos", bucket_bits=bucket_bits, sums=["delta"])
    return scanned.filter("asked").select("pos", F.col("run_delta").alias("depth"))


def interval_totals(
    intervals: DataFrame,
    points: DataFrame,
    weights: Sequence[str],
    pos: str = "pos",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Sum point weights inside each interval, for intervals that may overlap.

    With ``G(x)`` the total weight of points below ``x``, an interval
    ``[lo, hi]`` holds ``G(hi + 1) - G(lo)``. ``G`` is a running sum over the
    points merged with the interval ends, then two equi-joins read it at each
    end. Returns the interval columns plus one total per weight.
    """
    weights = list(weights)
    zero = [F.lit(0).cast("long").alias(w) for w in weights]
    ends = intervals.select(F.col("lo").alias("_pos")).unionByName(
        intervals.select((F.col("hi") + 1).alias("_pos"))
    )
    ends = ends.select("_pos", *zero)
    pts = points.select(F.col(pos).alias("_pos"), *[F.col(w).cast("long").alias(w) for w in weights])
    merged = pts.unionByName(ends).groupBy("_pos").agg(*[F.sum(w).alias(w) for w in weights])
    scanned = pin_frame(ordered_scan(merged, "_pos", bucket_bits=bucket_bits, sums=weights, pin=True))
    below = scanned.select(
        "_pos", *[(F.col(f"run_{w}") - F.col(w)).alias(f"_g_{w}") for w in weights]
    )
    at_lo = below.select(F.col("_pos").alias("_lo"), *[F.col(f"_g_{w}").alias(f"_glo_{w}") for w in weights])
    at_end = below.select(F.col("_pos").alias("_end"), *[F.col(f"_g_{w}").alias(f"_gend_{w}") for w in weights])
    out = intervals.join(at_lo, intervals["lo"] == at_lo["_lo"], "inner").join(
        at_end, (intervals["hi"] + 1) == at_end["_end"], "inner"
    )
    return out.select(
        *intervals.columns,
        *[(F.col(f"_gend_{w}") - F.col(f"_glo_{w}")).alias(w) for w in weights],
    )
