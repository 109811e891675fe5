"""Needed ranges, added addresses and hits, and differences between stores, against plain Python."""

import datetime as dt
import random
import re

import pytest

from rangecover.operators.added import added_addresses, rank_by_added_hits
from rangecover.operators.cover import fewest_covering_ranges
from rangecover.operators.masks import mask_segments, rank_members, word_count
from rangecover.plans.jobs import reconcile_stores
from rangecover.plans.table_reports import new_addresses_per_feed_day
from rangecover.plans.traffic_reports import rank_lists_by_added_traffic
from rangecover.sources.workspace import fresh_location

BLANKS = "".join(map(chr, range(33)))


def number(address):
    parts = (address or "").strip(BLANKS).split(".")
    if len(parts) == 4 and all(p.isascii() and p.isdigit() and int(p) < 256 for p in parts):
        return sum(int(p) << s for p, s in zip(parts, (24, 16, 8, 0), strict=True))


def valid(rows):
    """(..., start, end) with numbers for the ends of the valid rows."""
    found = [(*r[:-2], number(r[-2]), number(r[-1])) for r in rows]
    return [r for r in found if r[-2] is not None and r[-1] is not None and r[-2] <= r[-1]]


def merged(pairs):
    out = []
    for lo, hi in sorted(map(tuple, pairs)):
        if out and lo <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], hi)
        else:
            out.append([lo, hi])
    return out


def size(pairs):
    return sum(hi - lo + 1 for lo, hi in merged(pairs))


def plain_cover(rows):
    """Rows (id, lo, hi), taken up one by one from the left."""
    rows, kept, at, i, best = sorted(rows, key=lambda r: r[1]), [], 0, 0, None
    while True:
        while i < len(rows) and rows[i][1] <= at:
            if best is None or (rows[i][2], -rows[i][0]) > (best[2], -best[0]):
                best = rows[i]
            i += 1
        if best is not None and best[2] >= at:
            kept.append(best)
            at = best[2] + 1
        elif i < len(rows):
            at = rows[i][1]
        else:
            return sorted(kept)


def some_ranges(rng, n, space, longest):
    lows = [rng.randrange(space) for _ in range(n)]
    return [(i, lo, min(space, lo + rng.randrange(longest))) for i, lo in enumerate(lows)]


@pytest.mark.parametrize(("n", "space", "longest"), [(60, 50, 12), (300, 3000, 40), (300, 200, 3), (1, 5, 2)])
def test_fewest_ranges_cover_the_same(spark, n, space, longest):
    rows = some_ranges(random.Random(n + longest), n, space, longest)
    kept = fewest_covering_ranges(spark.createDataFrame(rows, "range_id long, lo long, hi long"), bucket_bits=5)
    found = sorted(map(tuple, kept.collect()))
    assert found == plain_cover(rows)
    assert merged((lo, hi) for _, lo, hi in found) == merged((lo, hi) for _, lo, hi in rows)


def test_long_chain_and_no_ranges(spark):
    rows = [(i, 10 * i, 10 * i + 12) for i in range(2000)] + [(5000, 0, (1 << 32) - 1)]
    frame = spark.createDataFrame(rows, "range_id long, lo long, hi long")
    assert fewest_covering_ranges(frame.where("range_id < 5000")).count() == 2000
    assert [r.range_id for r in fewest_covering_ranges(frame).collect()] == [5000]
    assert fewest_covering_ranges(frame.limit(0)).count() == 0


def test_added_addresses_of_many_keys(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(-70, 70), lo, hi) for _, lo, hi in some_ranges(rng, 500, 5000, 60)]
    before, want = [], {}
    for key in sorted({r[0] for r in rows}):
        own = [r[1:] for r in rows if r[0] == key]
        want[key] = (size(own), size(before + own) - size(before))
        before += own
    frame = spark.createDataFrame(rows, "day int, lo long, hi long")
    assert {r.day: (r.covered, r.added) for r in added_addresses(frame, "day").collect()} == want
    assert added_addresses(frame.limit(0), "day").count() == 0


def plain_ranking(hits, ranges):
    held = {}
    for key, lo, hi in ranges:
        if key is not None:
            held.setdefault(key, set()).update(p for p in hits if lo <= p <= hi)
    rows, seen = [], set()
    while held:
        gain, key = max((sum(hits[p] for p in held[k] - seen), -k) for k in held)
        if not gain:
            break
        own = held.pop(-key)
        rows.append((len(rows) + 1, -key, sum(hits[p] for p in own), gain))
        seen |= own
    return rows


def test_lists_by_added_hits(spark):
    rng = random.Random(9)
    ranges = [(rng.choice([None, *range(90)]), lo, hi) for _, lo, hi in some_ranges(rng, 400, 3000, 50)]
    hits = {rng.randrange(3300): rng.choice((1, 1, 5)) for _ in range(300)}
    frame = spark.createDataFrame(ranges, "list_id long, lo long, hi long")
    counts = spark.createDataFrame(list(hits.items()), "pos long, hits long")
    assert [tuple(r) for r in rank_by_added_hits(counts, frame).collect()] == plain_ranking(hits, ranges)
    assert rank_by_added_hits(counts.limit(0), frame).count() == rank_by_added_hits(counts, frame.limit(0)).count() == 0


def line_ends(value):
    fields = [f.strip(BLANKS) for f in (value or "").split(",")]
    while fields and not fields[-1]:
        fields.pop()
    return (fields[0], fields[-1]) if fields else ("", "")


def test_what_only_one_store_covers(spark):
    """Made-up rows: overlaps, repeats, touching stretches, and invalid rows on both sides."""
    one, other, bad = (fresh_location(spark, name) for name in ("one", "other", "bad"))
    schema = "range_id long, start_ip string, end_ip string"
    spark.createDataFrame([(1, "0.0.0.1", "0.0.0.9"), (2, "0.0.0.5", "0.0.0.9"), (3, "0.0.1.0", "0.0.1.0"), (4, "x", "0.0.0.1")], schema).write.parquet(one)
    spark.createDataFrame([(1, "0.0.0.4", "0.0.0.6"), (2, "0.0.0.10", "0.0.0.12"), (3, "000.0.1.0", "0.0.1.0"), (4, "0.0.0.2", "0.0.0.1")], schema).write.parquet(other)
    sources = [{"format": "table", "location": location, "name": name} for location, name in ((one, "old"), (other, "new"))]
    found = sorted(map(tuple, reconcile_stores(spark, *sources, bad).collect()))
    assert found == [("0.0.0.1", "0.0.0.3", "old"), ("0.0.0.10", "0.0.0.12", "new"), ("0.0.0.7", "0.0.0.9", "old")]
    assert sorted((r.source, r.range_id, r.error) for r in spark.read.parquet(bad).collect()) == [("new", 4, "reversed"), ("old", 4, "bad_start")]


def test_masks_of_lists_with_many_blocks_close_together(spark):
    """Sixty-two lists fill a word of the mask; the last one has the greatest bit, which a sum can't hold often."""
    ranges = spark.range(62).selectExpr("id as list_id", "0L as lo", "1L as hi").unionByName(spark.range(2, 1000).selectExpr("61L as list_id", "id * 2 as lo", "id * 2 as hi"))
    ranked, members = rank_members(ranges, "list_id", ["list_id"])
    found = mask_segments(ranges, "list_id", ranked, word_count(members)).where("m0 != 0").collect()
    assert {(r.lo, r.hi): r.m0 for r in found} == {(0, 1): 2**62 - 1} | {(2 * i, 2 * i): 2**61 for i in range(2, 1000)}
