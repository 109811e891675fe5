"""The exclusive-range rules on hand-made inputs, and brute-force checks."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rangecover.operators.coverage import (
    coverage_segments,
    covered_blocks,
    exclusive_ranges,
    uncovered_gaps,
)
from rangecover.operators.ranges import decode_ranges, valid_ranges
from tests.helpers import as_pairs, numeric, text_ranges, to_num

GOLDEN_IN = [
    ("197.203.0.0", "197.206.9.255"),
    ("197.204.0.0", "197.204.0.024"),
    ("201.233.7.160", "201.233.7.168"),
    ("201.233.7.164", "201.233.7.168"),
    ("201.233.7.167", "201.233.7.167"),
    ("203.133.0.0", "203.133.255.255"),
]
GOLDEN_OUT = [
    ("197.203.0.0", "197.203.255.255"),
    ("197.204.0.25", "197.206.9.255"),
    ("201.233.7.160", "201.233.7.163"),
    ("203.133.0.0", "203.133.255.255"),
]

# (name, input, expected); a bare number n is 200.200.200.n.
EDGE_CASES = [
    ("empty", [], []),
    ("single", [(110, 120)], [(110, 120)]),
    ("disjoint", [(110, 120), (130, 140)], [(110, 120), (130, 140)]),
    ("adjacent", [(110, 119), (120, 130)], [(110, 119), (120, 130)]),
    ("shared_endpoint", [(110, 120), (120, 130)], [(110, 119), (121, 130)]),
    ("partial", [(110, 130), (120, 140)], [(110, 119), (131, 140)]),
    ("nested", [(110, 140), (120, 130)], [(110, 119), (131, 140)]),
    ("same_start", [(110, 120), (110, 130)], [(121, 130)]),
    ("same_end", [(110, 130), (120, 130)], [(110, 119)]),
    ("duplicate", [(110, 120), (110, 120)], []),
    ("triplicate", [(110, 120)] * 3, []),
    ("tiled", [(110, 130), (110, 119), (120, 130)], []),
    ("one_left", [(110, 120), (111, 120)], [(110, 110)]),
    ("point_inside", [(110, 130), (120, 120)], [(110, 119), (121, 130)]),
    ("point_on_start", [(110, 120), (110, 110)], [(111, 120)]),
    ("lone_point", [(110, 110)], [(110, 110)]),
    ("point_on_end", [(110, 120), (120, 120)], [(110, 119)]),
    ("octet_99", [(99, 150)], [(99, 150)]),
    (
        "short_octets",
        [("10.0.0.0", "10.0.0.100"), ("10.0.0.20", "10.0.0.30")],
        [("10.0.0.0", "10.0.0.19"), ("10.0.0.31", "10.0.0.100")],
    ),
    ("short_tie", [("10.0.0.10", "10.0.0.20"), ("10.0.0.10", "10.0.0.10")], [("10.0.0.11", "10.0.0.20")]),
    ("whole_space", [("0.0.0.0", "255.255.255.255")], [("0.0.0.0", "255.255.255.255")]),
    (
        "sign_bit_and_bucket_edge",
        [("0.0.0.0", "255.255.255.255"), ("128.0.0.0", "128.255.255.255")],
        [("0.0.0.0", "127.255.255.255"), ("129.0.0.0", "255.255.255.255")],
    ),
]


def test_golden_sample(spark):
    df = text_ranges(spark, GOLDEN_IN)
    out = decode_ranges(exclusive_ranges(valid_ranges(df))).orderBy("lo")
    assert [(r.start, r.end) for r in out.collect()] == GOLDEN_OUT


def test_golden_segments(spark):
    df = text_ranges(spark, GOLDEN_IN)
    segs = decode_ranges(coverage_segments(valid_ranges(df))).orderBy("lo")
    depths = [(r.start, r.end, r.depth) for r in segs.collect()]
    assert depths[3] == ("197.206.10.0", "201.233.7.159", 0)
    assert [d for _, _, d in depths] == [1, 2, 1, 0, 1, 2, 3, 2, 0, 1]


@pytest.mark.parametrize("bucket_bits", [4, 20])
@pytest.mark.parametrize("name,given,expected", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_cases(spark, name, given, expected, bucket_bits):
    df = text_ranges(spark, given)
    out = exclusive_ranges(valid_ranges(df), bucket_bits=bucket_bits)
    want = sorted((to_num(spark, a if "." in str(a) else f"200.200.200.{a}"),
                   to_num(spark, b if "." in str(b) else f"200.200.200.{b}")) for a, b in expected)
    assert as_pairs(out) == want


def _brute(pairs):
    """Every address of a small domain with its owners, then maximal runs of one owner."""
    if not pairs:
        return [], [], []
    top = max(h for _, h in pairs) + 2
    owners = [[] for _ in range(top + 1)]
    for i, (lo, hi) in enumerate(pairs):
        for a in range(lo, hi + 1):
            owners[a].append(i)
    excl, blocks, gaps = [], [], []
    for a in range(top + 1):
        o = owners[a]
        if len(o) == 1:
            if excl and excl[-1][1] == a - 1 and owners[a - 1] == o:
                excl[-1][1] = a
            else:
                excl.append([a, a])
        if o:
            if blocks and blocks[-1][1] == a - 1:
                blocks[-1][1] = a
            else:
                blocks.append([a, a])
    return [tuple(x) for x in excl], [tuple(x) for x in blocks], owners


@pytest.mark.parametrize("seed", range(6))
def test_against_brute_force(spark, seed):
    rng = random.Random(seed)
    pairs = []
    for _ in range(rng.randint(1, 40)):
        lo = rng.randint(0, 120)
        hi = lo + rng.choice([0, 0, 1, 3, 7, 20, 60])
        pairs.append((lo, hi))
        if rng.random() < 0.2:
            pairs.append((lo, hi))
    excl, blocks, _ = _brute(pairs)
    df = numeric(spark, pairs)
    assert as_pairs(exclusive_ranges(df, bucket_bits=3)) == excl
    assert as_pairs(covered_blocks(df, bucket_bits=3)) == blocks


def test_laws(spark):
    rng = random.Random(7)
    pairs = [(a, a + rng.randint(0, 30)) for a in (rng.randint(0, 500) for _ in range(60))]
    df = numeric(spark, pairs)
    out = exclusive_ranges(df, bucket_bits=5)
    got = as_pairs(out)
    # Disjoint.
    assert all(got[i][1] < got[i + 1][0] for i in range(len(got) - 1))
    # Applying the job to its own output changes nothing.
    assert as_pairs(exclusive_ranges(out.select("lo", "hi"), bucket_bits=5)) == got
    # Doubling the input gives no rows.
    assert exclusive_ranges(df.unionByName(df), bucket_bits=5).count() == 0
    # Total weighted segment length equals total input length.
    segs = coverage_segments(df, bucket_bits=5)
    total = segs.select(F.sum((F.col("hi") - F.col("lo") + 1) * F.col("depth"))).first()[0]
    assert total == sum(h - lo + 1 for lo, h in pairs)


def test_gaps_tile_the_space(spark):
    df = numeric(spark, [(0, 9), (20, 29), (4294967290, 4294967295)])
    gaps = as_pairs(uncovered_gaps(df))
    assert gaps == [(10, 19), (30, 4294967289)]
    assert as_pairs(uncovered_gaps(numeric(spark, []))) == [(0, 4294967295)]


RANGE = st.tuples(st.integers(0, 60), st.integers(0, 12)).map(lambda t: (t[0], t[0] + t[1]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(RANGE, min_size=0, max_size=25), bits=st.integers(1, 6), parts=st.integers(1, 5))
def test_property_bucket_width_and_partitioning_do_not_matter(spark, pairs, bits, parts):
    excl, blocks, _ = _brute(pairs)
    df = numeric(spark, pairs).repartition(parts)
    assert as_pairs(exclusive_ranges(df, bucket_bits=bits)) == excl
    assert as_pairs(covered_blocks(df, bucket_bits=bits)) == blocks
