"""Incremental refresh equals recomputing from scratch, and resumes after a stop."""

import datetime
import os

from rangecover.operators.changes import apply_changes
from rangecover.operators.coverage import exclusive_ranges
from rangecover.plans import change_store
from rangecover.plans.change_store import create_range_store, exclusive_in_store, merge_changes, read_range_store
from rangecover.plans.ingest import ingest_lines
from rangecover.plans.table_reports import decode_orders_ranges
from rangecover.sources.tables import read_table


def _pairs(df):
    return sorted((r.lo, r.hi) for r in df.select("lo", "hi").collect())


def test_decoded_bounds_are_null_together(spark, tmp_path):
    spark.createDataFrame([(8, None), (9, 1)], "o_orderkey long, o_custkey long").write.parquet(f"{tmp_path}/orders.parquet")
    rows = {r.range_id: (r.start, r.end) for r in decode_orders_ranges(spark, str(tmp_path)).collect()}
    assert rows == {8: (None, None), 9: ("158.55.122.22", "158.55.122.44")}


def test_ingest_after_a_stopped_first_load(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("10.0.0.1, 10.0.0.9\n")
    (tmp_path / "table").mkdir()  # left by the stopped load, without any data
    for _ in range(2):
        ingest_lines(spark, str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "bad"))
    assert [r.start_ip for r in spark.read.parquet(str(tmp_path / "table")).collect()] == ["10.0.0.1"]


def test_stored_table_merge_is_idempotent(spark, data_dir, tmp_path):
    base_dir = os.path.join(data_dir, "odd")
    base = read_table(spark, base_dir, "ip_ranges").select("range_id", "list_id", "start_ip", "end_ip")
    changes = read_table(spark, base_dir, "range_changes")
    root = str(tmp_path / "store")
    create_range_store(spark, base, root)
    first = merge_changes(spark, root, changes)
    again = merge_changes(spark, root, changes)
    a = sorted(map(tuple, read_range_store(spark, root, first).collect()), key=str)
    b = sorted(map(tuple, read_range_store(spark, root, again).collect()), key=str)
    assert a == b
    assert a == sorted(map(tuple, apply_changes(base, changes).collect()), key=str)


def test_merge_rewrites_only_changed_parts(spark, tmp_path):
    base = spark.range(1000).selectExpr("id range_id", "1L list_id", "'10.0.0.1' start_ip", "'10.0.0.9' end_ip")
    root = str(tmp_path / "store")
    create_range_store(spark, base, root)
    when = datetime.datetime(2026, 10, 1)
    columns = "change_id long, range_id long, op string, list_id long, start_ip string, end_ip string, changed_at timestamp"
    change = spark.createDataFrame([(1, 7, "update", 2, "10.0.0.2", "10.0.0.9", when)], columns)
    assert merge_changes(spark, root, change) == 1
    parts = [f for f in os.listdir(f"{root}/parts=16/state/v=0000000001") if f.startswith("part=")]
    assert len(parts) == 1
    assert merge_changes(spark, root, change) == 1  # nothing new, so no new version
    rows = {r.range_id: r.start_ip for r in read_range_store(spark, root).collect()}
    assert len(rows) == 1000 and rows[7] == "10.0.0.2" and rows[8] == "10.0.0.1"
    assert {r.start_ip for r in read_range_store(spark, root, 0).collect()} == {"10.0.0.1"}


def test_merge_writes_only_the_rows_it_sets(spark, tmp_path):
    base = spark.range(1000).selectExpr("id range_id", "1L list_id", "'10.0.0.1' start_ip", "'10.0.0.9' end_ip")
    root = str(tmp_path / "store")
    create_range_store(spark, base, root)
    columns = "change_id long, range_id long, op string, list_id long, start_ip string, end_ip string, changed_at timestamp"
    # Made up: range 7 is set, deleted, and then set by a change that is older than both.
    changes = [(2, 7, "update", 2, "10.0.0.2", "10.0.0.9", 2), (3, 7, "delete", None, None, None, 3), (1, 7, "update", 2, "10.0.0.3", "10.0.0.9", 1)]
    versions = [merge_changes(spark, root, spark.createDataFrame([(*c[:-1], datetime.datetime(2026, 10, c[-1]))], columns)) for c in changes]
    assert versions == [1, 2, 2]
    assert [spark.read.parquet(f"{root}/parts=16/state/v=000000000{v}").count() for v in range(3)] == [1000, 1, 1]
    assert read_range_store(spark, root, 1).where("range_id = 7").first().start_ip == "10.0.0.2"
    assert {r.range_id for r in read_range_store(spark, root).collect()} == set(range(1000)) - {7}


def test_merges_at_the_same_time_both_survive(spark, tmp_path, monkeypatch):
    base = spark.range(100).selectExpr("id range_id", "1L list_id", "'10.0.0.1' start_ip", "'10.0.0.9' end_ip")
    root = str(tmp_path / "store")
    create_range_store(spark, base, root)
    columns = "change_id long, range_id long, op string, list_id long, start_ip string, end_ip string, changed_at timestamp"
    first, second = ([(n, n, "update", 2, f"10.0.0.{n}", "10.0.0.9", datetime.datetime(2026, 10, n))] for n in (7, 8))
    write, seen = change_store._write, []

    def interrupted(*args):
        # Another writer merges, and a reader starts, between this writer's reading and its commit.
        monkeypatch.setattr(change_store, "_write", write)
        merge_changes(spark, root, spark.createDataFrame(second, columns))
        seen.append(read_range_store(spark, root))
        return write(*args)

    monkeypatch.setattr(change_store, "_write", interrupted)
    assert merge_changes(spark, root, spark.createDataFrame(first, columns)) == 2
    rows = {r.range_id: r.start_ip for r in read_range_store(spark, root).collect()}
    assert (rows[7], rows[8], len(rows)) == ("10.0.0.7", "10.0.0.8", 100)
    before = {r.range_id: r.start_ip for r in seen[0].collect()}
    assert (before[7], before[8]) == ("10.0.0.1", "10.0.0.8")


def test_changes_leave_only_ends_of_present_ranges(spark, tmp_path):
    """Made-up ranges: one is deleted, one moved twice, and a copy of a third comes and goes."""
    base = spark.createDataFrame([(1, 1, "10.0.0.0", "10.0.0.99"), (2, 1, "10.0.0.20", "10.0.0.29"), (3, 1, "10.0.0.40", "bad")], "range_id long, list_id long, start_ip string, end_ip string")
    root, low, seen = str(tmp_path / "store"), 10 << 24, []
    create_range_store(spark, base, root)
    steps = [(2, "delete", None, None), (3, "update", "10.0.0.90", "10.0.1.9"), (4, "insert", "10.0.0.0", "10.0.0.99"), (4, "delete", None, None), (3, "update", "10.0.2.0", "10.0.2.0")]
    columns = "change_id long, range_id long, op string, list_id long, start_ip string, end_ip string, changed_at timestamp"
    for i, (range_id, op, first, last) in enumerate(steps):
        change = (i, range_id, op, 1, first, last, datetime.datetime(2026, 10, 1 + i))
        version = merge_changes(spark, root, spark.createDataFrame([change], columns))
        seen.append(sorted((r.lo - low, r.hi - low) for r in exclusive_in_store(spark, root, version).collect()))
    assert seen == [[(0, 99)], [(0, 89), (100, 265)], [(100, 265)], [(0, 89), (100, 265)], [(0, 99), (512, 512)]]
    # Later versions keep a few ends each, not the table's.
    assert [spark.read.parquet(f"{root}/ends/v={v:010d}").count() for v in range(6)] == [4, 2, 2, 2, 2, 4]
