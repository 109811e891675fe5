"""Per-range overlap measures, computed from the boundary sweep.

None of these compares pairs of ranges. Each reads running counts off the
boundary table and joins them back to the ranges on a position or an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangecover.operators.coverage import boundaries, exclusive_ranges
from rangecover.operators.scan import DEFAULT_BUCKET_BITS, ordered_scan, pin_frame


def overlap_partner_counts(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """(range_id, partners): other ranges sharing at least one address.

    A range ``s`` overlaps ``r`` unless it ends before ``r.lo`` or starts after
    ``r.hi``, and the first kind is a subset of ranges starting before r.hi. So
    partners = #(lo <= r.hi) - #(hi < r.lo) - 1. At boundary ``p`` the scan
    knows ``starts`` = #(lo <= p) and the closes so far = #(hi + 1 <= p);
    ``r.lo`` and ``r.hi + 1`` are both boundaries.
    """
    bounds = pin_frame(
        boundaries(ranges, bucket_bits=bucket_bits).select(
            "pos",
            (F.col("starts") - F.col("opens")).alias("starts_before"),
            (F.col("starts") - F.col("depth")).alias("closed"),
        )
    )
    at_lo = bounds.select(F.col("pos").alias("_lo"), "closed")
    at_end = bounds.select(F.col("pos").alias("_end"), "starts_before")
    r = ranges.select("range_id", "lo", "hi")
    joined = r.join(at_lo, r["lo"] == at_lo["_lo"]).join(at_end, (r["hi"] + 1) == at_end["_end"])
    return joined.select(
        "range_id", (F.col("starts_before") - F.col("closed") - 1).alias("partners")
    )


def exclusive_share(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """(range_id, list_id, lo, hi, width, kept, share) for every range.

    ``kept`` counts the addresses no other range covers. The owner of each
    exclusive stretch comes from the sweep itself (XOR of open ids), so the
    only join is stretches-per-owner back to the ranges on their unique id.
    """
    ex = exclusive_ranges(ranges, owner="range_id", bucket_bits=bucket_bits)
    kept = ex.groupBy("range_id").agg(F.sum(F.col("hi") - F.col("lo") + 1).alias("kept"))
    width = F.col("hi") - F.col("lo") + 1
    out = ranges.join(kept, "range_id", "left").select(
        "range_id",
        "list_id",
        "lo",
        "hi",
        width.alias("width"),
        F.coalesce(F.col("kept"), F.lit(0)).cast("long").alias("kept"),
    )
    return out.withColumn("share", F.col("kept") / F.col("width"))


def overlap_clusters(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """(range_id, cluster_id, size): groups of ranges joined by chains of overlaps.

    A new cluster starts at a boundary where ranges open and none stays open
    from before (``depth == opens``); merely adjacent ranges therefore fall in
    different clusters. Each boundary takes the latest cluster start (a
    distributed "last non-null" scan) and each range the cluster of its ``lo``.
    Cluster facts are a grouped aggregation joined back on the cluster start.
    """
    bounds = boundaries(ranges, bucket_bits=bucket_bits)
    starts = bounds.select(
        "pos",
        F.when((F.col("opens") > 0) & (F.col("depth") == F.col("opens")), F.col("pos")).alias("cstart"),
    )
    labelled = ordered_scan(starts, "pos", bucket_bits=bucket_bits, lasts=["cstart"], pin=True).select(
        F.col("pos").alias("_lo"), F.col("last_cstart").alias("cluster")
    )
    r = ranges.select("range_id", "lo")
    member = pin_frame(r.join(labelled, r["lo"] == labelled["_lo"]).select("range_id", "cluster"))
    facts = member.groupBy("cluster").agg(
        F.min("range_id").alias("cluster_id"), F.count("*").alias("size")
    )
    return member.join(facts, "cluster").select("range_id", "cluster_id", "size")
