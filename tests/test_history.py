"""Versions of ranges, coverage at an instant and from day to day, and narrowest
ranges, against plain rebuilds on rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rangecover.operators.history import coverage_by_day, coverage_when_seen, range_versions
from rangecover.operators.narrowest import aligned_blocks, narrowest_range
from rangecover.operators.ranges import valid_ranges

START = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def address(n):
    return f"10.0.{n // 256}.{n % 256}"


@pytest.fixture(scope="module")
def log():
    """A table and its changes: ties, deletes of absent ranges, null and reversed ends, repeated deliveries."""
    rng = random.Random(4)

    def row():
        lo = rng.randrange(400)
        return rng.choice([None, 1, 2, 3]), rng.choice([address(lo)] * 9 + [None]), address(lo + rng.choice([0, 1, 30, 200, -5 if lo > 5 else 3]))

    base = [(i, *row()) for i in range(40)]
    changes = []
    for c in range(300):
        op = rng.choice(["insert", "update", "delete"])
        at = START + dt.timedelta(hours=6 * rng.randrange(60), microseconds=rng.randrange(2))
        changes.append((c, rng.randrange(55), op, *(row() if op != "delete" else (None, None, None)), at))
    return base, changes + changes[:40]


def frames(spark, log):
    row = "list_id long, start_ip string, end_ip string"
    return spark.createDataFrame(log[0], f"range_id long, {row}"), spark.createDataFrame(log[1], f"change_id long, range_id long, op string, {row}, changed_at timestamp")


def table_at(log, until):
    """The plain rebuild: every change applied in order, up to and including ``until``."""
    table = {r[0]: r[1:] for r in log[0]}
    for _, range_id, op, *row, at in sorted(set(log[1]), key=lambda c: (c[6], c[0])):
        if at <= until:
            table.pop(range_id, None)
            if op != "delete":
                table[range_id] = tuple(row)
    return table


def spans(table):
    number = lambda a: int(a.split(".")[2]) * 256 + int(a.split(".")[3])
    return [(i, l, number(a), number(b)) for i, (l, a, b) in table.items() if a and b and number(a) <= number(b)]


def test_versions_give_the_table_at_every_instant(spark, log):
    rows = range_versions(*frames(spark, log)).withColumns({c: F.unix_micros(c) for c in ("valid_from", "valid_to")}).collect()
    micros = lambda t: (t - START) // dt.timedelta(microseconds=1) + int(START.timestamp()) * 10**6
    for at in {START - dt.timedelta(days=1), *(c[6] for c in log[1])}:
        now = {r.range_id: (r.list_id, r.start_ip, r.end_ip) for r in rows if (r.valid_from is None or r.valid_from <= micros(at)) and (r.valid_to is None or micros(at) < r.valid_to)}
        assert now == table_at(log, at)
    for range_id in {r.range_id for r in rows}:
        own = sorted((r for r in rows if r.range_id == range_id), key=lambda r: r.version)
        assert [r.version for r in own] == list(range(1, len(own) + 1))
        assert all(r.valid_to is None or r.valid_from is None or r.valid_from < r.valid_to for r in own)
        assert all(a.valid_to <= b.valid_from for a, b in zip(own, own[1:]))


def test_coverage_at_the_moment_of_each_hit(spark, log):
    rng = random.Random(6)
    seen = {(rng.randrange(600), START + dt.timedelta(hours=rng.randrange(-9, 370), microseconds=rng.randrange(3))) for _ in range(400)}
    points = spark.createDataFrame([((10 << 24) + a, t) for a, t in seen], "addr long, seen_at timestamp").select("addr", F.unix_micros("seen_at").alias("at"), "seen_at")
    got = coverage_when_seen(points, valid_ranges(range_versions(*frames(spark, log)))).join(points, ["addr", "at"]).collect()
    assert len(got) == len(seen)
    want = {}
    for a, t in seen:
        held = [(i, l) for i, l, lo, hi in spans(table_at(log, t)) if lo <= a <= hi]
        want[a + (10 << 24), t.timestamp()] = (len(held), *(held[0] if len(held) == 1 else (None, None)))
    assert {(r.addr, r.seen_at.timestamp()): (r.depth, r.range_id, r.list_id) for r in got} == want


def test_coverage_at_the_end_of_each_day(spark, log, monkeypatch):
    monkeypatch.setattr("rangecover.operators.history.DAYS_AT_ONCE", 6)
    want = {}
    for day in {c[6].date() for c in log[1]}:
        end = dt.datetime.combine(day, dt.time.max, tzinfo=dt.timezone.utc)
        now = spans(table_at(log, end))
        depth = [sum(lo <= a <= hi for _, _, lo, hi in now) for a in range(700)]
        want[day] = (len(now), sum(d > 0 for d in depth), depth.count(1))
    assert {r.day: tuple(r)[1:] for r in coverage_by_day(*frames(spark, log)).collect()} == want


def test_one_sweep_counts_a_hundred_days(spark):
    whole = (0, 1, "0.0.0.0", "255.255.255.255")
    base = spark.createDataFrame([whole], "range_id long, list_id long, start_ip string, end_ip string")
    changes = [(i, i + 1, "insert", 1, f"{i}.0.0.0", f"{i}.0.0.9", START + dt.timedelta(days=i)) for i in range(100)]
    changes.append((100, 0, "delete", None, None, None, START + dt.timedelta(days=99)))
    columns = "change_id long, range_id long, op string, list_id long, start_ip string, end_ip string, changed_at timestamp"
    found = coverage_by_day(base, spark.createDataFrame(changes, columns))
    want = [(i + 2, 2**32, 2**32 - 10 * (i + 1)) for i in range(99)] + [(100, 1000, 1000)]
    assert [tuple(r)[1:] for r in found.orderBy("day").collect()] == want
    assert found._jdf.queryExecution().optimizedPlan().toString().count("FlatMapGroupsInPandas") == 1


def test_no_changes_and_no_ranges(spark, log):
    base, changes = frames(spark, log)
    assert range_versions(base, changes.limit(0)).where("valid_from is null and valid_to is null and version = 1").count() == 40
    points = spark.createDataFrame([(5, 7)], "addr long, at long")
    (row,) = coverage_when_seen(points, valid_ranges(range_versions(base.limit(0), changes.limit(0)))).collect()
    assert tuple(row) == (5, 7, 0, None, None)
    assert coverage_by_day(base, changes.limit(0)).count() == 0


def test_narrowest_range(spark):
    rng = random.Random(8)
    ranges = [(0, 0, 2**32 - 1), (1, 2**31 - 3, 2**31 + 5), (2, 2**31 - 3, 2**31 + 5)]
    for i in range(3, 120):
        lo = rng.randrange(2000) + 2**31 - 1000
        ranges.append((i, lo, lo + rng.choice([0, 1, 7, 64, 500])))
    frame = spark.createDataFrame(ranges, "range_id long, lo long, hi long")
    for r in aligned_blocks(frame, "range_id", "lo", "hi").groupBy("range_id", "lo", "hi").agg(F.sum(F.expr("shiftleft(1L, bits)")).alias("size"), F.min(F.expr("shiftleft(block, bits)")).alias("first")).collect():
        assert (r.first, r.size) == (r.lo, r.hi - r.lo + 1)
    points = [0, 2**32 - 1, *range(2**31 - 1100, 2**31 + 1600)]
    got = narrowest_range(spark.createDataFrame([(p,) for p in points], "pos long"), frame.where("range_id > 0"))
    want = {p: min((hi - lo, i) for i, lo, hi in ranges if lo <= p <= hi)[1] for p in points}
    assert {r.pos: r.range_id for r in got.collect()} == {p: i for p, i in want.items() if i}


def test_narrowest_range_with_small_buckets(spark):
    """Ranges of all widths over buckets of 8 addresses, one of them reversed; points repeat, and one is null."""
    rng = random.Random(3)
    ranges = [(i, lo, lo + rng.randrange(2 ** rng.randrange(8))) for i, lo in enumerate(rng.choices(range(200), k=40))] + [(40, 9, 2)]
    points = [*range(330), 5, 5, None]
    frame = spark.createDataFrame(ranges, "range_id long, lo long, hi long").withColumn("list_id", F.expr("nullif(range_id % 5, 0)"))
    found = narrowest_range(spark.createDataFrame([(p,) for p in points], "pos long"), frame, ["list_id"], bucket_bits=3)
    best = {p: min(((hi - lo, i) for i, lo, hi in ranges if lo <= p <= hi), default=None) for p in range(330)}
    assert sorted(map(tuple, found.collect())) == [(p, b[1], b[1] % 5 or None) for p, b in best.items() if b]


def test_a_point_is_moved_once_for_all_sizes_of_blocks(spark):
    ranges = spark.range(1000).selectExpr("id range_id", "id * 1000 lo", "id * 1000 + (id * id) % 100000 hi")
    found = narrowest_range(spark.range(1_000_000).selectExpr("id pos"), ranges)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Range (") == 2


def test_blocks_are_never_sent_whole_to_every_task(spark):
    ranges = spark.createDataFrame([(1, 5, 9), (2, 0, 900)], "range_id long, lo long, hi long")
    found = narrowest_range(spark.createDataFrame([(7,), (12,)], "pos long"), ranges)
    assert {(r.pos, r.range_id) for r in found.collect()} == {(7, 1), (12, 2)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
