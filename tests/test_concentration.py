"""Blocks of concentrated traffic against a plain count, level by level."""

import ipaddress
import random

import pytest

from rangecover.operators.concentration import concentration_blocks
from rangecover.plans.traffic_reports import traffic_concentration_blocks


def plain(counts, percent):
    left, total, found = dict(counts), sum(counts.values()), {}
    for p in range(32, -1, -1):
        own = {}
        for pos, hits in left.items():
            own[pos >> (32 - p)] = own.get(pos >> (32 - p), 0) + hits
        for block, hits in own.items():
            if hits * 100 >= total * percent:
                lo = block << (32 - p)
                hi = lo + (1 << (32 - p)) - 1
                found[lo, hi] = (sum(n for a, n in counts.items() if lo <= a <= hi), hits)
                left = {a: n for a, n in left.items() if not lo <= a <= hi}
    return found


@pytest.mark.parametrize("percent", [1, 7, 100])
def test_equals_plain_count(spark, percent):
    rng = random.Random(percent)
    near = [rng.getrandbits(32) for _ in range(6)]
    counts = {(rng.choice(near) ^ rng.getrandbits(rng.choice((2, 9, 20, 32)))): rng.choice((1, 2, 40)) for _ in range(400)}
    counts |= {0: 30, (1 << 32) - 1: 30}
    rows = concentration_blocks(spark.createDataFrame(list(counts.items()), "pos long, hits long"), percent).collect()
    assert {(r.lo, r.hi): (r.hits, r.own) for r in rows} == plain(counts, percent)
    assert len(rows) == len({r.cidr for r in rows})


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_report_counts_each_hit_once(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    counts = {}
    for address in dict(spark.read.parquet(f"{base}/address_hits.parquet").select("hit_id", "address").collect()).values():
        parts = (address or "").strip("".join(map(chr, range(33)))).split(".")
        if len(parts) == 4 and all(p.isascii() and p.isdigit() and int(p) < 256 for p in parts):
            pos = int(ipaddress.IPv4Address(".".join(str(int(p)) for p in parts)))
            counts[pos] = counts.get(pos, 0) + 1
    rows = traffic_concentration_blocks(spark, base).collect()
    assert rows and {(r.lo, r.hi): (r.hits, r.own) for r in rows} == plain(counts, 1)
    assert all(ipaddress.ip_network(r.cidr)[0] == ipaddress.IPv4Address(r.lo) and ipaddress.ip_network(r.cidr)[-1] == ipaddress.IPv4Address(r.hi) for r in rows)


def test_whole_space_and_no_hits(spark):
    one = spark.createDataFrame([(i << 25, 1) for i in range(128)], "pos long, hits long")
    rows = [tuple(r) for r in concentration_blocks(one, 100).collect()]
    assert rows == [(0, (1 << 32) - 1, "0.0.0.0/0", 128, 128)]
    assert concentration_blocks(one.limit(0)).count() == 0
