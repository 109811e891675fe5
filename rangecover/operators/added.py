"""What each list or delivery adds to those that come before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangecover.operators.coverage import covered_blocks
from rangecover.operators.lookup import locate
from rangecover.operators.masks import any_member, lowest_rank, mask_ranks, mask_segments, rank_members, word_count
from rangecover.operators.scan import pin_frame


def added_addresses(ranges: DataFrame, key: str) -> DataFrame:
    """``key, covered, added``: addresses that the ranges of each ``key`` cover, and those that no smaller key does.

    ``key`` is never null. One sweep carries a bit for each key, so their number should stay in the thousands.
    """
    blocks = pin_frame(covered_blocks(ranges, keys=[key]).select(key, "lo", "hi"))
    ranked, members = rank_members(blocks.select(key), key, [key])
    words = word_count(members)
    width = F.sum(F.col("hi") - F.col("lo") + 1)
    added = mask_segments(blocks, key, ranked, words).where(any_member(words)).groupBy(lowest_rank(words).alias("rank")).agg(width.alias("added"))
    added = added.join(ranked, "rank").select(key, "added")
    return blocks.groupBy(key).agg(width.alias("covered")).join(added, key, "left").select(key, "covered", F.coalesce("added", F.lit(0)).cast("long").alias("added"))


def rank_by_added_hits(hits: DataFrame, ranges: DataFrame) -> DataFrame:
    """``rank, list_id, hits, added``: lists in the order in which each next one adds most hits.

    ``hits`` has distinct positions ``pos`` with their ``hits``; ``ranges`` have a ``list_id``, which may
    be null and then counts for nothing. Ties go to the smaller ``list_id``. Lists that add nothing are left out.
    Hits are first summed over positions that the same lists cover. Only a number for each list
    reaches the driver, which then picks the next list.
    """
    ranges = pin_frame(ranges.where("list_id is not null").select("list_id", "lo", "hi"))
    ranked, members = rank_members(ranges, "list_id", ["list_id"])
    words = word_count(members)
    masks = [f"m{w}" for w in range(words)]
    found = locate(hits.select("pos", "hits"), mask_segments(ranges, "list_id", ranked, words).where(any_member(words)), masks)
    shared = pin_frame(found.where("lo is not null").groupBy(*masks).agg(F.sum("hits").alias("hits")).select("hits", mask_ranks(words).alias("lists")))

    names = {r["rank"]: r["list_id"] for r in ranked.collect()}
    total: dict[int, int] = {}
    chosen: list[int] = []
    rows = []
    while len(chosen) < members:
        left = shared.where(~F.arrays_overlap("lists", F.array(*map(F.lit, chosen)).cast("array<bigint>"))) if chosen else shared
        gains = {r["list"]: r["hits"] for r in left.select("hits", F.explode("lists").alias("list")).groupBy("list").agg(F.sum("hits").alias("hits")).collect()}
        total = total or gains
        if not gains:
            break
        best = min(gains, key=lambda r: (-gains[r], r))
        chosen.append(best)
        rows.append((len(chosen), names[best], total[best], gains[best]))
    return ranges.sparkSession.createDataFrame(rows, "rank int, list_id long, hits long, added long")
