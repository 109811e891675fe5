"""Reports on how the valid stored ranges cover the address space.

Each function takes a SparkSession and the folder holding the tables
(``ip_ranges.parquet`` and friends) and returns a DataFrame. Invalid rows
(null, malformed or reversed ends) play no part; repeated ranges count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangecover.functions.address import long_to_address
from rangecover.operators import coverage as cov
from rangecover.operators.masks import (
    any_member,
    lowest_rank,
    mask_ranks,
    mask_segments,
    rank_members,
    word_count,
)
from rangecover.operators.overlaps import exclusive_share, overlap_clusters, overlap_partner_counts
from rangecover.operators.ranges import with_range_error
from rangecover.operators.scan import ordered_scan
from rangecover.plans.common import range_lists, stored_ranges, valid_stored_ranges
from rangecover.sources.tables import read_table

# Stand-in ranges derived from the shared orders table, used as a benchmark
# input: eight-range clusters spread over the address space, with repeats,
# one-address ranges and a few long ranges.


def orders_ranges(spark: SparkSession, base: str) -> DataFrame:
    """(range_id, lo, hi) stand-in ranges, one per order (null custkey gives null bounds)."""
    o = read_table(spark, base, "orders").select("o_orderkey", "o_custkey")
    c = F.col("o_custkey")
    k = F.col("o_orderkey")
    lo = ((k - k % 8) * F.lit(331804471)) % F.lit(4294966272) + (c * 31 + k * 7) % 96
    width = (
        F.when(k % 1000 == 999, F.lit(3000000))
        .when(k % 5 == 0, F.lit(0))
        .otherwise((c + k * 13) % 24)
    )
    return o.select(
        k.alias("range_id"),
        lo.alias("lo"),
        F.when(lo.isNotNull(), F.least(F.lit(4294967295), lo + width)).alias("hi"),
    )


def _in_space(df: DataFrame) -> DataFrame:
    return df.filter(
        F.col("lo").isNotNull()
        & F.col("hi").isNotNull()
        & (F.col("lo") >= 0)
        & (F.col("lo") <= F.col("hi"))
        & (F.col("hi") <= F.lit(4294967295))
    )


def exclusive_ranges_of_orders(spark: SparkSession, base: str) -> DataFrame:
    """Stretches covered by exactly one stand-in range from ``orders``."""
    return cov.exclusive_ranges(_in_space(orders_ranges(spark, base)))


def exclusive_ranges_of_store(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: stretches covered by exactly one valid stored range (lo, hi)."""
    return cov.exclusive_ranges(valid_stored_ranges(spark, base))


def exclusive_ranges_with_owner(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive stretches with the one stored row (and its list) that covers each."""
    ranges = valid_stored_ranges(spark, base, "range_id", "list_id")
    return cov.exclusive_ranges(ranges, owner="range_id", owner_list="list_id")


def sorted_exclusive_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive stretches in address order with their 1-based position (seq, start, end).

    The position is a global row number computed with the distributed scan
    (running count), not a single-partition window.
    """
    ex = cov.exclusive_ranges(valid_stored_ranges(spark, base)).withColumn("one", F.lit(1).cast("long"))
    numbered = ordered_scan(ex, "lo", sums=["one"])
    return numbered.select(
        F.col("run_one").alias("seq"),
        long_to_address("lo").alias("start"),
        long_to_address("hi").alias("end"),
    )


def boundary_events_of_store(spark: SparkSession, base: str) -> DataFrame:
    return cov.boundary_events(valid_stored_ranges(spark, base))


def coverage_depth_of_store(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct boundary position with its net change and depth."""
    return cov.coverage_depth(valid_stored_ranges(spark, base))


def coverage_segments_of_store(spark: SparkSession, base: str) -> DataFrame:
    return cov.coverage_segments(valid_stored_ranges(spark, base)).select("lo", "hi", "depth")


def coverage_transitions_of_store(spark: SparkSession, base: str) -> DataFrame:
    return cov.coverage_transitions(valid_stored_ranges(spark, base))


def double_covered_segments(spark: SparkSession, base: str, depth: int = 2) -> DataFrame:
    segs = cov.coverage_segments(valid_stored_ranges(spark, base))
    return cov.filter_by_depth(segs, depth).select("lo", "hi")


def covered_blocks_of_store(spark: SparkSession, base: str) -> DataFrame:
    return cov.covered_blocks(valid_stored_ranges(spark, base))


def uncovered_gaps_of_store(spark: SparkSession, base: str) -> DataFrame:
    return cov.uncovered_gaps(valid_stored_ranges(spark, base))


def contested_blocks_of_store(spark: SparkSession, base: str) -> DataFrame:
    return cov.contested_blocks(valid_stored_ranges(spark, base))


def depth_histogram_of_store(spark: SparkSession, base: str) -> DataFrame:
    return cov.depth_histogram(valid_stored_ranges(spark, base))


def deepest_segments_of_store(spark: SparkSession, base: str) -> DataFrame:
    return cov.deepest_segments(valid_stored_ranges(spark, base))


def coverage_by_first_octet(spark: SparkSession, base: str) -> DataFrame:
    return cov.depth_by_first_octet(valid_stored_ranges(spark, base))


def range_exclusive_share(spark: SparkSession, base: str) -> DataFrame:
    share = exclusive_share(valid_stored_ranges(spark, base, "range_id", "list_id"))
    return share.select("range_id", "width", "kept", "share")


def shadowed_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Valid rows that keep no address of their own once overlaps are removed."""
    share = exclusive_share(valid_stored_ranges(spark, base, "range_id", "list_id"))
    return share.filter(F.col("kept") == 0).select(
        "range_id",
        "list_id",
        long_to_address("lo").alias("start"),
        long_to_address("hi").alias("end"),
    )


def overlap_partner_counts_of_store(spark: SparkSession, base: str) -> DataFrame:
    return overlap_partner_counts(valid_stored_ranges(spark, base, "range_id"))


def overlap_clusters_of_store(spark: SparkSession, base: str) -> DataFrame:
    return overlap_clusters(valid_stored_ranges(spark, base, "range_id"))


def duplicate_ranges(spark: SparkSession, base: str) -> DataFrame:
    """(lo, hi) held by two or more valid rows, however spelled, with copies and lists."""
    ranges = valid_stored_ranges(spark, base, "list_id")
    return (
        ranges.groupBy("lo", "hi")
        .agg(F.count("*").alias("copies"), F.countDistinct("list_id").alias("lists"))
        .filter(F.col("copies") >= 2)
    )


def _cidr_blocks(lo: str, hi: str) -> F.Column:
    """Array of (x, k) blocks [x, x + 2^k - 1] that exactly tile [lo, hi], fewest first-fit.

    Greedy from the low end: the largest aligned block that starts at x and
    fits. At most 64 steps cover any range of 32-bit addresses.
    """

    def log2_floor(n):
        return F.length(F.bin(n)) - 1

    def step(acc, _):
        x = acc["x"]
        align = F.when(x == 0, F.lit(32)).otherwise(log2_floor(x.bitwiseAND(-x)))
        fit = log2_floor(F.col(hi) - x + 1)
        k = F.least(align, fit)
        block = F.struct(x.alias("x"), k.alias("k"))
        return F.when(
            x <= F.col(hi),
            F.struct(
                (x + F.pow(F.lit(2), k).cast("long")).alias("x"),
                F.array_append(acc["blocks"], block).alias("blocks"),
            ),
        ).otherwise(acc)

    init = F.struct(
        F.col(lo).alias("x"),
        F.array().cast("array<struct<x:bigint,k:int>>").alias("blocks"),
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), init, step)["blocks"]


def _as_cidr(runs: DataFrame) -> DataFrame:
    """Cut (lo, hi) runs into aligned blocks: (lo, hi, run_lo, cidr)."""
    blocks = runs.select(F.col("lo").alias("run_lo"), F.explode(_cidr_blocks("lo", "hi")).alias("b"))
    size = F.pow(F.lit(2), F.col("b.k")).cast("long")
    return blocks.select(
        F.col("b.x").alias("lo"),
        (F.col("b.x") + size - 1).alias("hi"),
        "run_lo",
        F.concat(long_to_address(F.col("b.x")), F.lit("/"), (F.lit(32) - F.col("b.k")).cast("string")).alias(
            "cidr"
        ),
    )


def exclusive_cidr_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive stretches as the fewest aligned CIDR blocks, for routers and firewalls."""
    return _as_cidr(cov.exclusive_ranges(valid_stored_ranges(spark, base)))


def covered_cidr_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Everything the valid ranges cover, as the fewest aligned CIDR blocks.

    The union of all stored ranges (overlapping and touching ones merged)
    exported in the form an allow list or route table takes.
    """
    blocks = cov.covered_blocks(valid_stored_ranges(spark, base)).select("lo", "hi")
    return _as_cidr(blocks)


def exclusive_ranges_per_list(spark: SparkSession, base: str) -> DataFrame:
    """Overlap removal inside each list on its own (null list_id left out).

    The sweep is keyed by list_id, and its buckets are per (list, address
    bucket), so one list holding a large share of rows still spreads over
    many tasks.
    """
    ranges = valid_stored_ranges(spark, base, "list_id").filter(F.col("list_id").isNotNull())
    return cov.exclusive_ranges(ranges, keys=["list_id"])


def exclusive_ranges_per_kind(spark: SparkSession, base: str) -> DataFrame:
    """Overlap removal separately for each kind of list."""
    ranges = valid_stored_ranges(spark, base, "list_id")
    kinds = range_lists(spark, base).select("list_id", "kind")
    return cov.exclusive_ranges(ranges.join(kinds, "list_id"), keys=["kind"])


def range_width_stats_per_list(spark: SparkSession, base: str) -> DataFrame:
    ranges = valid_stored_ranges(spark, base, "list_id")
    width = F.col("hi") - F.col("lo") + 1
    return ranges.groupBy("list_id").agg(
        F.count("*").alias("ranges"),
        F.sum(F.when(width == 1, 1).otherwise(0)).cast("long").alias("singles"),
        F.min(width).alias("min_width"),
        F.max(width).alias("max_width"),
        F.sum(width).alias("total_width"),
        (F.sum(width) / F.count("*")).alias("avg_width"),
    )


def approx_width_quantiles_per_list(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate p50/p90/p99 width per list (rank error ~1/accuracy)."""
    ranges = valid_stored_ranges(spark, base, "list_id").filter(F.col("list_id").isNotNull())
    width = F.col("hi") - F.col("lo") + 1
    q = F.percentile_approx(width, [0.5, 0.9, 0.99], accuracy)
    return ranges.groupBy("list_id").agg(F.count("*").alias("n"), q.alias("q")).select(
        "list_id",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def list_coverage_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per list: rows, invalid rows, distinct addresses covered, addresses it alone holds."""
    rows = stored_ranges(spark, base).select("range_id", "list_id", "start_ip", "end_ip")
    flagged = with_range_error(rows).filter(F.col("list_id").isNotNull())
    counts = flagged.groupBy("list_id").agg(
        F.count("*").alias("rows"),
        F.sum(F.when(F.col("error").isNotNull(), 1).otherwise(0)).cast("long").alias("invalid"),
    )
    valid = valid_stored_ranges(spark, base, "range_id", "list_id")
    per_list = valid.filter(F.col("list_id").isNotNull())
    covered = (
        cov.covered_blocks(per_list, keys=["list_id"])
        .groupBy("list_id")
        .agg(F.sum(F.col("hi") - F.col("lo") + 1).alias("covered"))
    )
    owned = (
        cov.exclusive_ranges(valid, owner="range_id", owner_list="list_id")
        .filter(F.col("list_id").isNotNull())
        .groupBy("list_id")
        .agg(F.sum(F.col("hi") - F.col("lo") + 1).alias("exclusive"))
    )
    names = range_lists(spark, base).select("list_id", "list_name")
    return (
        counts.join(names, "list_id", "left")
        .join(covered, "list_id", "left")
        .join(owned, "list_id", "left")
        .select(
            "list_id",
            "list_name",
            "rows",
            "invalid",
            F.coalesce(F.col("covered"), F.lit(0)).cast("long").alias("covered"),
            F.coalesce(F.col("exclusive"), F.lit(0)).cast("long").alias("exclusive"),
        )
    )


def list_overlap_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Addresses covered by both lists of every pair of lists that share any.

    Each address gets the mask of lists covering it; address counts are
    summed per distinct mask first, and only those few mask rows are expanded
    into list pairs.
    """
    ranges = valid_stored_ranges(spark, base, "list_id").filter(F.col("list_id").isNotNull())
    ranked, members = rank_members(ranges.select("list_id"), "list_id", ["list_id"])
    words = word_count(members)
    segs = mask_segments(ranges, "list_id", ranked, words)
    masks = [f"m{w}" for w in range(words)]
    per_mask = (
        segs.filter(any_member(words))
        .groupBy(*masks)
        .agg(F.sum(F.col("hi") - F.col("lo") + 1).alias("shared"))
        .withColumn("ranks", mask_ranks(words))
        .filter(F.size("ranks") >= 2)
    )
    pairs = per_mask.select(
        "shared",
        F.explode(
            F.flatten(
                F.transform(
                    "ranks",
                    lambda a: F.transform(
                        F.filter("ranks", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("p"),
    )
    summed = pairs.groupBy(F.col("p.a").alias("ra"), F.col("p.b").alias("rb")).agg(
        F.sum("shared").alias("shared")
    )
    ra = ranked.select(F.col("rank").alias("ra"), F.col("list_id").alias("list_a"))
    rb = ranked.select(F.col("rank").alias("rb"), F.col("list_id").alias("list_b"))
    kinds = range_lists(spark, base).select("list_id", "kind")
    ka = kinds.select(F.col("list_id").alias("list_a"), F.col("kind").alias("kind_a"))
    kb = kinds.select(F.col("list_id").alias("list_b"), F.col("kind").alias("kind_b"))
    return (
        summed.join(ra, "ra")
        .join(rb, "rb")
        .join(ka, "list_a", "left")
        .join(kb, "list_b", "left")
        .select("list_a", "list_b", "kind_a", "kind_b", "shared")
    )


def priority_resolution(spark: SparkSession, base: str) -> DataFrame:
    """One non-overlapping map: each covered address goes to its most important list.

    Lists are ranked by (priority, list_id); the winner at an address is the
    lowest set bit of the covering-list mask. Touching stretches won by the
    same list are merged.
    """
    lists = range_lists(spark, base).select("list_id", "priority")
    ranges = valid_stored_ranges(spark, base, "list_id").join(lists.select("list_id"), "list_id")
    ranked, members = rank_members(lists, "list_id", ["priority", "list_id"])
    words = word_count(members)
    segs = mask_segments(ranges, "list_id", ranked, words)
    won = segs.filter(any_member(words)).select("lo", "hi", lowest_rank(words).alias("rank"))
    won = won.join(ranked, "rank").select("lo", "hi", "list_id")
    return cov.contiguous_runs_by_value(won, "list_id").select("lo", "hi", "list_id")


def exclusive_share_per_list(spark: SparkSession, base: str) -> DataFrame:
    """Per list, the addresses it covers and the share of them that no other stored range covers."""
    ranges = valid_stored_ranges(spark, base, "list_id")
    width = F.sum(F.col("hi") - F.col("lo") + 1)
    covered = cov.covered_blocks(ranges.where("list_id is not null"), keys=["list_id"]).groupBy("list_id").agg(width.alias("covered"))
    alone = cov.exclusive_ranges(ranges, owner_list="list_id").groupBy("list_id").agg(width.alias("exclusive"))
    both = covered.join(alone, "list_id", "left").withColumn("exclusive", F.coalesce("exclusive", F.lit(0)))
    return both.select("list_id", "covered", "exclusive", (F.col("exclusive") / F.col("covered")).alias("share"))


def firewall_deny_blocks(spark: SparkSession, base: str) -> DataFrame:
    """The fewest CIDR blocks for all addresses on a deny list and on no allow list."""
    kinds = range_lists(spark, base).where("kind in ('deny', 'allow')").select("list_id", "kind")
    ranges = valid_stored_ranges(spark, base, "list_id").join(F.broadcast(kinds), "list_id")
    weights = {kind: (F.col("kind") == kind).cast("int") for kind in ("deny", "allow")}
    blocked = cov.coverage_segments(ranges, weights=weights).where("deny > 0 and allow = 0")
    runs = cov.contiguous_runs_by_value(blocked.select("lo", "hi", F.lit(True).alias("blocked")), "blocked")
    return _as_cidr(runs.select("lo", "hi")).select("lo", "hi", "cidr")
