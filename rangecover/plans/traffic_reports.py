"""Reports that look observed addresses (``address_hits``) up in the stored ranges.

Hits are de-duplicated by hit_id and aggregated per address before any
lookup, so one very hot address is a single row in the sweeps. Per-hit
outputs join the per-address answer back on the address; Spark's adaptive
skew-join handling splits a hot address across tasks there. Those joins ask for
a merge: Spark guesses the size of the answers from compressed files, and would
broadcast tables far too large for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangecover.functions.address import address_to_long, long_to_address
from rangecover.operators import coverage as cov
from rangecover.operators.added import rank_by_added_hits
from rangecover.operators.changes import utc_day
from rangecover.operators.concentration import concentration_blocks
from rangecover.operators.history import coverage_when_seen, range_versions
from rangecover.operators.lookup import depth_at, interval_totals, locate
from rangecover.operators.masks import any_member, mask_ranks, mask_segments, rank_members, word_count
from rangecover.operators.narrowest import narrowest_range
from rangecover.operators.ranges import evaluate_once, valid_ranges
from rangecover.plans.common import distinct_hits, hits_per_address, range_changes, range_lists, stored_ranges, valid_stored_ranges
from rangecover.sources.tables import read_table


def encode_hit_addresses(spark: SparkSession, base: str) -> DataFrame:
    hits = distinct_hits(spark, base)
    return hits.select("hit_id", "addr", F.col("addr").isNotNull().alias("valid"))


def invalid_hits_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    hits = distinct_hits(spark, base)
    return hits.groupBy("sensor").agg(
        F.count("*").alias("hits"),
        F.sum(F.when(F.col("addr").isNull(), 1).otherwise(0)).cast("long").alias("invalid"),
        F.sum(F.when(F.col("address").isNull(), 1).otherwise(0)).cast("long").alias("nulls"),
    )


def approx_distinct_addresses_per_sensor(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct valid addresses per sensor (1% standard error)."""
    hits = read_valid_hits(spark, base)
    return hits.groupBy("sensor").agg(F.approx_count_distinct("addr", rsd).alias("addresses"))


def read_valid_hits(spark: SparkSession, base: str) -> DataFrame:
    """Raw hit rows with a valid address; copies need no removal for distinct counts."""
    hits = read_table(spark, base, "address_hits").select("sensor", "address")
    parsed = evaluate_once(hits.withColumn("addr", address_to_long("address")), "addr")
    return parsed.filter(F.col("addr").isNotNull())


def heavy_hitter_addresses(spark: SparkSession, base: str, share: float = 0.005) -> DataFrame:
    """Addresses making up at least ``share`` of all valid hits, with their hit counts.

    Counts are exact (a grouped count combines map-side, so a hot address is
    cheap); the total is a scalar subquery.
    """
    per_addr = hits_per_address(distinct_hits(spark, base))
    total = per_addr.select(F.sum("hits")).scalar()
    return per_addr.filter(F.col("hits") >= total * F.lit(share)).select(
        F.col("pos").alias("addr"), "hits"
    )


def hit_coverage_depth(spark: SparkSession, base: str) -> DataFrame:
    """For every distinct valid hit: its address and how many valid ranges cover it."""
    hits = distinct_hits(spark, base).filter(F.col("addr").isNotNull())
    depth = depth_at(hits, valid_stored_ranges(spark, base), pos="addr").withColumnRenamed("pos", "addr")
    return hits.select("hit_id", "addr").join(depth.hint("merge"), "addr").select("hit_id", "addr", "depth")


def _exclusive_owners(spark: SparkSession, base: str) -> DataFrame:
    return cov.exclusive_ranges(valid_stored_ranges(spark, base, "range_id"), owner="range_id")


def hit_exclusive_owner(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct hit with the exclusive stretch and the stored range owning its address."""
    hits = distinct_hits(spark, base)
    points = hits.filter(F.col("addr").isNotNull()).select(F.col("addr").alias("pos")).distinct()
    owner = locate(points, _exclusive_owners(spark, base), ["range_id"]).withColumnRenamed("pos", "addr")
    return hits.select("hit_id", "addr").join(owner.hint("merge"), "addr", "left").select(
        "hit_id", "addr", "lo", "hi", "range_id"
    )


def hits_per_exclusive_range(spark: SparkSession, base: str) -> DataFrame:
    """Distinct hits and their bytes inside each exclusive stretch that has any."""
    per_addr = hits_per_address(distinct_hits(spark, base))
    runs = cov.exclusive_ranges(valid_stored_ranges(spark, base))
    totals = interval_totals(runs, per_addr, ["hits", "bytes"])
    return totals.filter(F.col("hits") > 0).select("lo", "hi", "hits", "bytes")


def uncovered_hit_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Valid hit addresses that no valid range covers, with hit count and first sighting."""
    per_addr = hits_per_address(distinct_hits(spark, base))
    blocks = cov.covered_blocks(valid_stored_ranges(spark, base))
    placed = locate(per_addr, blocks)
    return placed.filter(F.col("lo").isNull()).select(
        F.col("pos").alias("addr"), long_to_address("pos").alias("address"), "hits", "first_seen"
    )


def top_hit_addresses(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` most-hit valid addresses (ties by smaller address), with coverage depth."""
    per_addr = hits_per_address(distinct_hits(spark, base))
    top = per_addr.orderBy(F.col("hits").desc(), F.col("pos").asc()).limit(k)
    # k rows: a single-partition window over them is cheap.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("hits").desc(), F.col("pos").asc()))
    )
    return ranked.join(depth_at(top, valid_stored_ranges(spark, base)), "pos").select(
        F.col("rank").cast("int").alias("rank"),
        F.col("pos").alias("addr"),
        long_to_address("pos").alias("address"),
        "hits",
        "depth",
    )


def traffic_concentration_blocks(spark: SparkSession, base: str) -> DataFrame:
    """CIDR blocks with at least 1% of all distinct hits beyond those in smaller such blocks."""
    return concentration_blocks(hits_per_address(distinct_hits(spark, base)), percent=1)


def hits_per_list(spark: SparkSession, base: str) -> DataFrame:
    """Distinct hits and bytes per list whose valid ranges cover the hit's address.

    Each list's ranges are merged into disjoint blocks, so summing the hits
    inside its blocks counts each hit once per list.
    """
    per_addr = hits_per_address(distinct_hits(spark, base))
    ranges = valid_stored_ranges(spark, base, "list_id").filter(F.col("list_id").isNotNull())
    blocks = cov.covered_blocks(ranges, keys=["list_id"]).select("list_id", "lo", "hi")
    totals = interval_totals(blocks, per_addr, ["hits", "bytes"])
    per_list = totals.groupBy("list_id").agg(
        F.sum("hits").cast("long").alias("hits"), F.sum("bytes").cast("long").alias("bytes")
    )
    names = range_lists(spark, base).select("list_id", "list_name")
    return (
        per_list.filter(F.col("hits") > 0)
        .join(names, "list_id", "left")
        .select("list_id", "list_name", "hits", "bytes")
    )


def rank_lists_by_added_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Which lists are worth keeping: each next one adds the most hits that those before it miss."""
    return rank_by_added_hits(hits_per_address(distinct_hits(spark, base)), valid_stored_ranges(spark, base, "list_id"))


def daily_hits_per_kind(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and list kind: distinct hits whose address some range of that kind covers."""
    kinds = range_lists(spark, base).select("list_id", "kind")
    ranges = valid_stored_ranges(spark, base, "list_id").join(kinds, "list_id")
    ranked, members = rank_members(kinds.select("kind"), "kind", ["kind"])
    words = word_count(members)
    segs = mask_segments(ranges, "kind", ranked, words).filter(any_member(words))
    hits = distinct_hits(spark, base).filter(F.col("addr").isNotNull())
    points = hits.select(F.col("addr").alias("pos")).distinct()
    masks = [f"m{w}" for w in range(words)]
    placed = locate(points, segs, masks).filter(F.col("lo").isNotNull())
    per_addr = placed.select(F.col("pos").alias("addr"), mask_ranks(words).alias("ranks"))
    tagged = hits.select("hit_id", "addr", utc_day("seen_at").alias("day")).join(per_addr.hint("merge"), "addr")
    exploded = tagged.select("day", F.explode("ranks").alias("rank"))
    return (
        exploded.join(ranked, "rank")
        .groupBy("day", "kind")
        .agg(F.count("*").alias("hits"))
    )


def hit_most_specific_range(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct hit with the narrowest stored range holding its address, and that range's list."""
    hits = distinct_hits(spark, base).select("hit_id", "addr")
    points = hits.where("addr is not null").select("addr").distinct()
    found = narrowest_range(points, valid_stored_ranges(spark, base, "range_id", "list_id"), ["list_id"], pos="addr")
    named = found.join(range_lists(spark, base).select("list_id", "list_name"), "list_id", "left")
    return hits.join(named.hint("merge"), "addr", "left").select("hit_id", "addr", "range_id", "list_id", "list_name")


def hit_owner_when_seen(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct hit with the range that alone held its address at the moment it was seen."""
    hits = distinct_hits(spark, base).select("hit_id", "addr", F.unix_micros("seen_at").alias("at"))
    versions = valid_ranges(range_versions(stored_ranges(spark, base), range_changes(spark, base)))
    points = hits.where("addr is not null").select("addr", "at").distinct()
    return hits.join(coverage_when_seen(points, versions).hint("merge"), ["addr", "at"], "left").select("hit_id", "addr", "depth", "range_id", "list_id")
