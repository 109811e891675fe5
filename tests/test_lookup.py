"""Addresses are placed in ranges by moving both sides once, never pair by pair."""

from rangecover.operators.lookup import depth_at, locate
from tests.helpers import numeric


def test_depth_at_counts_repeated_and_nested_ranges(spark):
    ranges = numeric(spark, [(10, 20), (10, 20), (15, 5_000_000), (21, 21)])
    points = spark.createDataFrame([(p,) for p in (0, 10, 15, 20, 21, 21, 22, 5_000_000, 5_000_001)], "addr long")
    got = sorted(map(tuple, depth_at(points, ranges, pos="addr").collect()))
    assert got == [(0, 0), (10, 2), (15, 3), (20, 3), (21, 2), (22, 1), (5_000_000, 1), (5_000_001, 0)]


def test_locate_stores_nothing_between(spark, monkeypatch):
    monkeypatch.delattr("pyspark.sql.DataFrame.checkpoint")
    wide = spark.createDataFrame([(5, 9, None), (10, 4_000_000_000, 7)], "lo long, hi long, owner long")
    points = spark.createDataFrame([(p, -p) for p in (4, 5, 9, 10, 3_000_000_000, 4_000_000_001)], "pos long, mark long")
    found = locate(points, wide, ["owner"])
    got = {r.pos: (r.mark, r.lo, r.hi, r.owner) for r in found.collect()}
    far = (10, 4_000_000_000, 7)
    assert got == {4: (-4, None, None, None), 5: (-5, 5, 9, None), 9: (-9, 5, 9, None), 10: (-10, *far), 3_000_000_000: (-3_000_000_000, *far), 4_000_000_001: (-4_000_000_001, None, None, None)}
