"""The range table over time: versions of its rows, and coverage at any instant.

A change log says when each range was set or deleted. From it follow the
versions of every range with their periods of validity, and from those what
covered an address at the very moment it was seen, or how coverage developed
from day to day, without rebuilding the table for each instant.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangecover.functions.address import SPACE_END
from rangecover.operators.changes import TIME_BUCKET_BITS, utc_day
from rangecover.operators.dominance import sums_up_to
from rangecover.operators.ranges import valid_ranges
from rangecover.operators.scan import DEFAULT_BUCKET_BITS, ordered_scan, pin_frame

#: The place in time of rows that were there before any change.
ALWAYS = -(1 << 62)

#: Days that one sweep over the address space counts at once.
DAYS_AT_ONCE = 512

#: Depths (positions times days) that a task holds at once when it counts addresses.
DEPTHS_AT_ONCE = 1 << 20


def range_versions(base: DataFrame, changes: DataFrame) -> DataFrame:
    """``range_id, version, list_id, start_ip, end_ip, valid_from, valid_to`` of every version.

    The rows of ``base`` come first, without ``valid_from``. Inserts and updates start a
    version, and any change ends the one before; of changes at one instant the
    greatest ``change_id`` counts, since what the others set was never
    valid for any time. Versions are numbered in time order. A range with a long
    history is spread over tasks by time.
    """
    values = F.struct("list_id", "start_ip", "end_ip")
    stored = base.select("range_id", F.lit(ALWAYS).alias("at"), F.lit(1).alias("starts"), values.alias("row"), F.lit(0).cast("long").alias("change_id"))
    changed = changes.select("range_id", F.unix_micros("changed_at").alias("at"), F.when(F.col("op") == "delete", 0).otherwise(1).alias("starts"), values.alias("row"), "change_id")
    last = F.max_by(F.struct("starts", "row"), "change_id").alias("last")
    steps = stored.unionByName(changed).groupBy("range_id", "at").agg(last).select("range_id", "at", "last.*")
    steps = ordered_scan(steps, "at", keys=["range_id"], bucket_bits=TIME_BUCKET_BITS, sums=["starts"], leads=["at"], pin=True)
    return steps.where("starts = 1").select(
        "range_id",
        F.col("run_starts").alias("version"),
        "row.*",
        F.when(F.col("at") != ALWAYS, F.timestamp_micros("at")).alias("valid_from"),
        F.timestamp_micros("next_at").alias("valid_to"),
    )


def _corners(versions: DataFrame) -> DataFrame:
    """``at, pos`` and what to add for all later instants and higher addresses.

    A version adds itself at its start and takes itself off at its end, at
    either end of its addresses. ``range_id`` and ``list_id`` are carried as XOR.
    """
    def corner(at: Column, pos: str, sign: int) -> Column:
        nulls = F.when(F.col("list_id").isNull(), sign).otherwise(0)
        return F.struct(at.alias("at"), F.expr(pos).alias("pos"), F.lit(sign).cast("long").alias("depth"), nulls.cast("long").alias("nulls"), "range_id", F.coalesce("list_id", F.lit(0)).alias("list_id"))

    start, end = F.coalesce(F.unix_micros("valid_from"), F.lit(ALWAYS)), F.unix_micros("valid_to")
    corners = F.array(corner(start, "lo", 1), corner(start, "hi + 1", -1), corner(end, "lo", -1), corner(end, "hi + 1", 1))
    return versions.select(F.inline(corners)).where("at is not null")


def coverage_when_seen(points: DataFrame, versions: DataFrame) -> DataFrame:
    """``addr, at, depth, range_id, list_id`` for distinct ``addr, at`` (microseconds).

    ``versions`` are valid ranges (``lo, hi``) with their periods. ``depth`` is how many
    covered the address at that instant; the ids are those of the only one, if it is 1.

    What covers an address at an instant is the sum of all corners before it in both
    time and address (see ``rangecover.operators.dominance``).
    """
    sums = ["depth", "nulls", "range_id", "list_id"]
    corners = _corners(versions).select(F.col("pos").alias("x"), F.col("at").alias("y"), F.lit(0).alias("asked"), *sums)
    asked = points.select(F.col("addr").alias("x"), F.col("at").alias("y"), F.lit(1).alias("asked"), *[F.lit(0).cast("long").alias(c) for c in sums])
    total = sums_up_to(corners.unionByName(asked), sums=sums[:2], xors=sums[2:])
    alone = F.col("depth") == 1
    return total.select(F.col("x").alias("addr"), F.col("y").alias("at"), "depth", F.when(alone, F.col("range_id")).alias("range_id"), F.when(alone & (F.col("nulls") == 0), F.col("list_id")).alias("list_id"))


def coverage_by_day(base: DataFrame, changes: DataFrame) -> DataFrame:
    """``day, ranges, covered, exclusive`` at the end of each UTC day with changes.

    One sweep over the address space counts ``DAYS_AT_ONCE`` days. A version adds itself from the
    first day that it was valid at the end of, and takes itself off from the day it ended.
    """
    days = sorted(r[0] for r in changes.select(utc_day("changed_at").alias("day")).distinct().collect())  # one date for each day
    known = base.sparkSession.createDataFrame(list(enumerate(days)), "k int, day date")
    versions = valid_ranges(range_versions(base, changes)).select("lo", "hi", utc_day("valid_from").alias("first"), utc_day("valid_to").alias("last"))
    for end in ("first", "last"):
        versions = versions.join(F.broadcast(known.select(F.col("day").alias(end), F.col("k").alias(f"{end}_k"))), end, "left")
    start, stop = F.coalesce("first_k", F.lit(0)), F.coalesce("last_k", F.lit(len(days)))
    versions = pin_frame(versions.select("lo", "hi", start.alias("start"), stop.alias("stop")).where("start < stop"))
    steps = versions.select(F.inline(F.expr("array(struct(start as k, 1L as n), struct(stop as k, -1L as n))"))).groupBy("k").agg(F.sum("n").alias("n"))
    ranges = F.coalesce(F.sum("n").over(Window.orderBy("k")), F.lit(0))  # one row for each day
    counts = known.join(steps, "k", "left").select("k", "day", ranges.alias("ranges"))
    addresses = base.sparkSession.createDataFrame([], "k int, covered long, exclusive long")
    for i in range(0, len(days), DAYS_AT_ONCE):
        n_days = min(DAYS_AT_ONCE, len(days) - i)
        some = versions.where((F.col("start") < i + n_days) & (F.col("stop") > i))
        some = some.select("lo", "hi", F.greatest(F.col("start") - i, F.lit(0)).alias("start"), F.least(F.col("stop") - i, F.lit(n_days)).alias("stop"))
        addresses = addresses.unionByName(_addresses_by_day(some, n_days).withColumn("k", F.col("k") + i))
    return counts.join(addresses, "k", "left").select("day", "ranges", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("covered", "exclusive")])


def _addresses_by_day(versions: DataFrame, n_days: int) -> DataFrame:
    """``k, covered, exclusive``: addresses that any, and exactly one, of the versions covers on day ``k``."""
    corners = F.expr("array(struct(lo as pos, start as k, 1L as n), struct(lo as pos, stop as k, -1L as n), struct(hi + 1 as pos, start as k, -1L as n), struct(hi + 1 as pos, stop as k, 1L as n))")
    bucket = F.shiftright("pos", DEFAULT_BUCKET_BITS).alias("bucket")
    corners = versions.select(F.inline(corners)).where(F.col("k") < n_days).groupBy("pos", "k").agg(F.sum("n").alias("n")).where("n != 0")
    corners = pin_frame(corners.select(bucket, "pos", "k", "n"))
    # What is still open at the end of a bucket comes in at the start of each one up to the next change.
    along = Window.partitionBy("k").orderBy("bucket")
    following = F.coalesce(F.lead("bucket").over(along), F.col("bucket") + 1)
    totals = corners.groupBy("bucket", "k").agg(F.sum("n").alias("n"))
    carried = totals.select("k", F.sum("n").over(along).alias("n"), F.sequence(F.col("bucket") + 1, following).alias("buckets")).where("n != 0")
    carried = carried.select(F.explode("buckets").alias("bucket"), "k", "n").select("bucket", F.shiftleft("bucket", DEFAULT_BUCKET_BITS).alias("pos"), "k", "n")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        end = min((int(rows["bucket"].iloc[0]) + 1) << DEFAULT_BUCKET_BITS, SPACE_END)
        rows = rows.sort_values("pos")
        places, row = np.unique(rows["pos"].to_numpy(), return_inverse=True)
        widths = np.diff(places, append=max(end, places[-1])).astype(float)
        k, n = rows["k"].to_numpy(), rows["n"].to_numpy()
        covered, exclusive, depth = np.zeros(n_days), np.zeros(n_days), np.zeros(n_days)
        step = max(1, DEPTHS_AT_ONCE // n_days)
        for a in range(0, len(places), step):
            b = min(a + step, len(places))
            i, j = np.searchsorted(row, [a, b])
            change = np.bincount((row[i:j] - a) * n_days + k[i:j], n[i:j], (b - a) * n_days).reshape(b - a, n_days)
            depths = change.cumsum(axis=1).cumsum(axis=0) + depth
            covered += widths[a:b] @ (depths > 0)
            exclusive += widths[a:b] @ (depths == 1)
            depth = depths[-1]
        return pd.DataFrame({"k": np.arange(n_days), "covered": covered.astype(np.int64), "exclusive": exclusive.astype(np.int64)})

    counted = corners.unionByName(carried).groupBy("bucket").applyInPandas(count, "k int, covered long, exclusive long")
    return counted.groupBy("k").agg(F.sum("covered").alias("covered"), F.sum("exclusive").alias("exclusive"))
