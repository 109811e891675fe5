"""Coverage of the address space by a bag of inclusive ranges.

Input is a DataFrame with BIGINT ``lo`` and ``hi`` (``lo <= hi``), one row per
range; repeats count. Every range opens at ``lo`` and closes at ``hi + 1``, so
the running sum of opens minus closes along the address order is exactly the
number of ranges covering each address. Positions run up to 2**32.

Building blocks, all expressed as Spark aggregations and windows:

* ``boundary_events``  - one +1 and one -1 event per range (a bag)
* ``boundaries``       - events summed by position, with the running depth
* ``segments``         - disjoint pieces of constant depth between boundaries
* ``runs``             - maximal stretches of consecutive segments sharing a value

An owner column (``range_id``) is carried as the XOR of the ids of the open
ranges: where exactly one range is open, that XOR is its id, so the owner of
an exclusive stretch needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangecover.functions.address import MAX_ADDRESS, SPACE_END
from rangecover.operators.scan import DEFAULT_BUCKET_BITS, ordered_scan, sum_by_position


def boundary_events(ranges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., pos, delta): +1 at ``lo`` and -1 at ``hi + 1`` for every range.

    Both events come from one scan of the input (``inline`` over a two-element
    array) instead of a UNION ALL that reads the source twice.
    """
    return ranges.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col("lo").alias("pos"), F.lit(1).cast("long").alias("delta")),
                F.struct((F.col("hi") + 1).alias("pos"), F.lit(-1).cast("long").alias("delta")),
            )
        ),
    )


def _events(
    ranges: DataFrame,
    keys: Sequence[str],
    owners: Sequence[str],
    nullable_owners: Sequence[str],
    weights: dict[str, Column],
) -> DataFrame:
    def side(pos: Column, sign: int) -> Column:
        fields = [
            pos.alias("pos"),
            F.lit(sign).cast("long").alias("delta"),
            F.lit(1 if sign > 0 else 0).cast("long").alias("opens"),
        ]
        for c in owners:
            fields.append(F.col(c).cast("long").alias(f"owner_{c}"))
        for c in nullable_owners:
            fields.append(F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(f"owner_{c}"))
            fields.append(
                (F.when(F.col(c).isNull(), F.lit(sign)).otherwise(F.lit(0))).cast("long").alias(f"nulls_{c}")
            )
        for name, w in weights.items():
            fields.append((w * F.lit(sign)).cast("long").alias(name))
        return F.struct(*fields)

    return ranges.select(
        *keys, F.inline(F.array(side(F.col("lo"), 1), side(F.col("hi") + 1, -1)))
    )


def boundaries(
    ranges: DataFrame,
    keys: Sequence[str] = (),
    owners: Sequence[str] = (),
    nullable_owners: Sequence[str] = (),
    weights: dict[str, Column] | None = None,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """One row per distinct boundary position (within ``keys``).

    Columns: keys..., pos, delta (net change here, kept when 0), opens (ranges
    starting here), depth (ranges covering ``pos``), starts (ranges with
    lo <= pos), next_pos, next_delta; ``owner_c`` is the XOR of ``c`` over the
    open ranges and ``nulls_c`` the number of open ranges whose ``c`` is null.
    ``weights`` maps a name to a per-range BIGINT; its running total over the
    open ranges is returned under the same name.

    The events are summed by position before any window runs (map-side
    partial aggregation), so a range repeated a billion times costs one row.
    """
    weights = dict(weights or {})
    events = _events(ranges, keys, owners, nullable_owners, weights)
    aggs = [F.sum("delta").alias("delta"), F.sum("opens").alias("opens")]
    aggs += [F.bit_xor(f"owner_{c}").alias(f"owner_{c}") for c in (*owners, *nullable_owners)]
    aggs += [F.sum(f"nulls_{c}").alias(f"nulls_{c}") for c in nullable_owners]
    aggs += [F.sum(name).alias(name) for name in weights]
    points = events.groupBy(*keys, "pos").agg(*aggs)
    sums = ["delta", "opens", *[f"nulls_{c}" for c in nullable_owners], *weights]
    xors = [f"owner_{c}" for c in (*owners, *nullable_owners)]
    scanned = ordered_scan(
        points,
        "pos",
        keys=keys,
        bucket_bits=bucket_bits,
        sums=sums,
        xors=xors,
        leads=["pos", "delta"],
    )
    cols = [
        *keys,
        "pos",
        "delta",
        "opens",
        F.col("run_delta").alias("depth"),
        F.col("run_opens").alias("starts"),
        "next_pos",
        "next_delta",
    ]
    cols += [F.col(f"run_owner_{c}").alias(f"owner_{c}") for c in (*owners, *nullable_owners)]
    cols += [F.col(f"run_nulls_{c}").alias(f"nulls_{c}") for c in nullable_owners]
    cols += [F.col(f"run_{name}").alias(name) for name in weights]
    return scanned.select(*cols)


def boundaries_from_points(
    points: DataFrame, keys: Sequence[str] = (), bucket_bits: int = DEFAULT_BUCKET_BITS
) -> DataFrame:
    """Boundary table from already-summed ``(keys..., pos, delta, opens)`` rows.

    Lets a caller keep the per-position sums as a stored table and add new
    ranges to it incrementally; the sums are bounded by the 2**32 positions.
    """
    scanned = ordered_scan(
        points, "pos", keys=keys, bucket_bits=bucket_bits, sums=["delta", "opens"], leads=["pos", "delta"]
    )
    return scanned.select(
        *keys,
        "pos",
        "delta",
        "opens",
        F.col("run_delta").alias("depth"),
        F.col("run_opens").alias("starts"),
        "next_pos",
        "next_delta",
    )


def boundary_points(ranges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., pos, delta, opens): events of the ranges summed by position."""
    events = _events(ranges, keys, (), (), {})
    return events.groupBy(*keys, "pos").agg(F.sum("delta").alias("delta"), F.sum("opens").alias("opens"))


def end_points(ranges: DataFrame, times: int = 1) -> DataFrame:
    """(pos, delta, ends): where ranges open and close, and how many do so there.

    With ``times=-1`` the rows take the ranges out of a table of such rows again.
    """
    summed = boundary_events(ranges).groupBy("pos").agg(F.sum("delta").alias("delta"), F.count("*").alias("ends"))
    return summed.select("pos", *[(F.col(c) * F.lit(times)).alias(c) for c in ("delta", "ends")])


def exclusive_from_end_points(points: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Stretches (lo, hi) covered by exactly one of the ranges behind ``end_points`` rows.

    Rows of several tables may come together. A position counts as long as a range is left that
    opens or closes there.
    """
    left = sum_by_position(points, "pos", ["delta", "ends"], bucket_bits).where("ends > 0")
    scanned = ordered_scan(left, "pos", bucket_bits=bucket_bits, sums=["delta"], leads=["pos"])
    return scanned.where("run_delta = 1").select(F.col("pos").alias("lo"), (F.col("next_pos") - 1).alias("hi"))


def segments_from_boundaries(bounds: DataFrame) -> DataFrame:
    """Disjoint segments [pos, next_pos - 1] with their depth and neighbours' depths."""
    extra = [c for c in bounds.columns if c.startswith(("owner_", "nulls_"))]
    known = {"pos", "delta", "opens", "depth", "starts", "next_pos", "next_delta"}
    keys_and_weights = [c for c in bounds.columns if c not in known and c not in extra]
    return bounds.filter(F.col("next_pos").isNotNull()).select(
        *keys_and_weights,
        F.col("pos").alias("lo"),
        (F.col("next_pos") - 1).alias("hi"),
        "depth",
        (F.col("depth") - F.col("delta")).alias("prev_depth"),
        (F.col("depth") + F.col("next_delta")).alias("next_depth"),
        "opens",
        "starts",
        *extra,
    )


def coverage_segments(
    ranges: DataFrame, keys: Sequence[str] = (), bucket_bits: int = DEFAULT_BUCKET_BITS, **kw
) -> DataFrame:
    """Segments of constant depth between consecutive boundaries, inner gaps included."""
    return segments_from_boundaries(boundaries(ranges, keys=keys, bucket_bits=bucket_bits, **kw))


def coverage_depth(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """(pos, delta, depth) for every distinct boundary position; zero-sum positions kept."""
    return boundaries(ranges, bucket_bits=bucket_bits).select("pos", "delta", "depth")


def coverage_transitions(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Segments with the depth on either side (0 beyond the outer edges)."""
    segs = coverage_segments(ranges, bucket_bits=bucket_bits)
    return segs.select("lo", "hi", "depth", "prev_depth", "next_depth")


def sort_ranges(df: DataFrame) -> DataFrame:
    """Global ascending order by address value (a range-partitioned sort)."""
    return df.orderBy("lo", "hi")


def filter_by_depth(segments: DataFrame, depth: int = 1) -> DataFrame:
    """Keep non-empty segments of exactly the given depth."""
    return segments.filter((F.col("depth") == depth) & (F.col("hi") >= F.col("lo")))


def exclusive_ranges(
    ranges: DataFrame,
    keys: Sequence[str] = (),
    owner: str | None = None,
    owner_list: str | None = None,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Stretches covered by exactly one range: (keys..., lo, hi[, owner][, owner_list]).

    Two adjacent depth-1 segments always belong to different ranges (a range
    covering both would have no boundary between them), so no merge step is
    needed and adjacent inputs stay separate rows.
    """
    segs = coverage_segments(
        ranges,
        keys=keys,
        owners=[owner] if owner else (),
        nullable_owners=[owner_list] if owner_list else (),
        bucket_bits=bucket_bits,
    )
    cols: list[Column | str] = [*keys, "lo", "hi"]
    if owner:
        cols.append(F.col(f"owner_{owner}").alias(owner))
    if owner_list:
        cols.append(
            F.when(F.col(f"nulls_{owner_list}") == 0, F.col(f"owner_{owner_list}")).alias(owner_list)
        )
    return filter_by_depth(segs, 1).select(*cols)


def runs(
    segments: DataFrame,
    start: Column,
    aggs: Sequence[Column] = (),
    keys: Sequence[str] = (),
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Merge consecutive segments into runs.

    ``segments`` holds only the segments that belong to some run (unique ``lo``
    per key) and ``start`` is true on the first segment of each run. Every
    segment takes the ``lo`` of the latest run start at or before it (a
    distributed "last non-null" scan); the runs are then an ordinary grouped
    aggregation, which combines map-side however long a run is.
    """
    flagged = segments.withColumn("_run_start", F.when(start, F.col("lo")))
    scanned = ordered_scan(flagged, "lo", keys=keys, bucket_bits=bucket_bits, lasts=["_run_start"], pin=True)
    return scanned.groupBy(*keys, F.col("last__run_start").alias("_run")).agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), *aggs
    ).drop("_run")


def contiguous_runs_by_value(
    segments: DataFrame,
    value: str,
    aggs: Sequence[Column] = (),
    keys: Sequence[str] = (),
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Runs of touching segments (``prev.hi + 1 == lo``) that carry the same ``value``."""
    with_prev = ordered_scan(segments, "lo", keys=keys, bucket_bits=bucket_bits, lags=["hi", value], pin=True)
    start = (
        F.col("prev_hi").isNull()
        | (F.col("prev_hi") + 1 != F.col("lo"))
        | ~F.col(f"prev_{value}").eqNullSafe(F.col(value))
    )
    return runs(with_prev, start, [F.first(value).alias(value), *aggs], keys, bucket_bits)


def depth_runs(
    ranges: DataFrame,
    min_depth: int,
    aggs: Sequence[Column] = (),
    keys: Sequence[str] = (),
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    segments: DataFrame | None = None,
) -> DataFrame:
    """Maximal stretches where depth >= ``min_depth``; segments between boundaries touch."""
    segs = segments if segments is not None else coverage_segments(ranges, keys, bucket_bits)
    inside = segs.filter(F.col("depth") >= min_depth)
    start = F.col("prev_depth") < min_depth
    return runs(inside, start, aggs, keys, bucket_bits)


def covered_blocks(
    ranges: DataFrame, keys: Sequence[str] = (), bucket_bits: int = DEFAULT_BUCKET_BITS
) -> DataFrame:
    """Maximal covered stretches (overlapping and adjacent ranges merge).

    ``ranges`` counts the ranges sharing an address with the block: each of
    them starts at a boundary inside it.
    """
    return depth_runs(
        ranges, 1, [F.sum("opens").alias("ranges")], keys, bucket_bits
    ).select(*keys, "lo", "hi", "ranges")


def contested_blocks(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Maximal stretches covered at least twice, with the deepest overlap inside."""
    return depth_runs(ranges, 2, [F.max("depth").alias("max_depth")], bucket_bits=bucket_bits)


def uncovered_gaps(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Maximal stretches of 0..4294967295 that no range covers, the outer ones included.

    Inner gaps are the depth-0 segments. The stretch after the last boundary
    is the last boundary's own segment, and the stretch before the first
    boundary comes from a one-row aggregate (it is [0, 4294967295] when there
    are no ranges at all).
    """
    bounds = boundaries(ranges, bucket_bits=bucket_bits)
    inner = bounds.filter(F.col("depth") == 0).select(
        F.col("pos").alias("lo"),
        (F.coalesce(F.col("next_pos"), F.lit(SPACE_END)) - 1).alias("hi"),
    )
    head = bounds.agg(F.min("pos").alias("first")).select(
        F.lit(0).cast("long").alias("lo"),
        (F.coalesce(F.col("first"), F.lit(SPACE_END)) - 1).alias("hi"),
    )
    gaps = inner.unionByName(head).filter(F.col("lo") <= F.col("hi"))
    return gaps.withColumn("size", F.col("hi") - F.col("lo") + 1)


def depth_histogram(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Number of addresses at each depth >= 1."""
    segs = coverage_segments(ranges, bucket_bits=bucket_bits)
    return (
        segs.filter(F.col("depth") >= 1)
        .groupBy("depth")
        .agg(F.sum(F.col("hi") - F.col("lo") + 1).alias("addresses"))
    )


def deepest_segments(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Maximal stretches at the greatest depth found anywhere; all ties returned."""
    segs = coverage_segments(ranges, bucket_bits=bucket_bits)
    top = segs.select(F.max("depth")).scalar()
    at_top = segs.filter((F.col("depth") == top) & (F.col("depth") >= 1))
    # Two touching segments at the top depth join into one stretch.
    start = F.col("prev_depth") != F.col("depth")
    return runs(at_top, start, [F.max("depth").alias("depth")], bucket_bits=bucket_bits)


def depth_by_first_octet(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Per /8 block: addresses covered at all and addresses covered exactly once.

    A covered segment is cut at /8 edges. Segments are disjoint, so this adds
    at most 256 rows to the segment count.
    """
    segs = coverage_segments(ranges, bucket_bits=bucket_bits).filter(F.col("depth") >= 1)
    pieces = segs.select(
        "lo",
        "hi",
        "depth",
        F.explode(F.sequence(F.shiftright("lo", 24), F.shiftright("hi", 24))).alias("octet"),
    )
    block_lo = F.shiftleft(F.col("octet"), 24)
    block_hi = block_lo + F.lit((1 << 24) - 1)
    width = F.least(F.col("hi"), block_hi) - F.greatest(F.col("lo"), block_lo) + 1
    return pieces.groupBy(F.col("octet").cast("int").alias("octet")).agg(
        F.sum(width).alias("covered"),
        F.sum(F.when(F.col("depth") == 1, width).otherwise(F.lit(0))).alias("exclusive"),
    )


__all__ = [
    "MAX_ADDRESS",
    "boundary_events",
    "boundaries",
    "end_points",
    "exclusive_from_end_points",
    "segments_from_boundaries",
    "coverage_segments",
    "coverage_depth",
    "coverage_transitions",
    "sort_ranges",
    "filter_by_depth",
    "exclusive_ranges",
    "runs",
    "contiguous_runs_by_value",
    "depth_runs",
    "covered_blocks",
    "contested_blocks",
    "uncovered_gaps",
    "depth_histogram",
    "deepest_segments",
    "depth_by_first_octet",
]
