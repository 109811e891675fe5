"""Reading and validating range text; these lines are made up for the test."""

import pytest

from rangecover.operators.ranges import with_range_error
from rangecover.sources import text
from rangecover.sources.text import parse_range_lines, read_lines, read_range_text, write_range_text

LINES = [
    ("1.2.3.4 ,  1.2.3.9", None, ("1.2.3.4", "1.2.3.9")),
    ("001.002.003.004,1.2.3.0024", None, ("001.002.003.004", "1.2.3.0024")),
    ("1.2.3.4", None, ("1.2.3.4", "1.2.3.4")),
    ("1.2.3.4,1.2.3.9,", None, ("1.2.3.4", "1.2.3.9")),
    ("1.2.3.4,note,1.2.3.9", None, ("1.2.3.4", "1.2.3.9")),
    ("1.2.3.4,1.2.3.9,note", "bad_end", None),
    ("start,end", "bad_start", None),
    ("", "bad_start", ("", "")),
    (" , ,\t", "bad_start", ("", "")),
    ("1.2.3,1.2.3.9", "bad_start", None),
    ("1..3.4,1.2.3.9", "bad_start", None),
    ("+1.2.3.4,1.2.3.9", "bad_start", None),
    ("1.2.3.4,1.2.3.256", "bad_end", None),
    ("1.2.3.4,1.2.3.99999999999", "bad_end", None),
    ("1.2.3.0/24", "bad_start", None),
    ("::1,::2", "bad_start", None),
    ("1.2.3.4.,1.2.3.9", "bad_start", None),
    ("1.2.3.9,1.2.3.4", "reversed", None),
    ("﻿1.2.3.4,1.2.3.9", "bad_start", None),
    ("1.2.3.٤,1.2.3.9", "bad_start", None),
    ("\t1.2.3.4\t,\t1.2.3.9\r", None, ("1.2.3.4", "1.2.3.9")),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(LINES)], "i int, value string")
    return {r.i: r for r in with_range_error(parse_range_lines(df), "start", "end").collect()}


@pytest.mark.parametrize("i", range(len(LINES)))
def test_line(parsed, i):
    _, error, fields = LINES[i]
    row = parsed[i]
    assert row.error == error
    if fields is not None:
        assert (row.start, row.end) == fields


def test_text_round_trip_keeps_line_numbers(spark, tmp_path):
    lines = [(f"1.2.3.{i}", f"1.2.3.{i + 1}") for i in range(200)]
    df = spark.createDataFrame(lines, "start string, end string").repartition(3)
    target = str(tmp_path / "out")
    write_range_text(df.coalesce(1), target, single_file=True)
    back = read_range_text(spark, target, numbered=True)
    rows = sorted((r.line_no, r.start, r.end) for r in back.collect())
    assert [r[0] for r in rows] == list(range(1, 201))
    assert sorted((s, e) for _, s, e in rows) == sorted(lines)


def test_line_numbers_survive_many_splits(spark, tmp_path):
    """A big file read as many splits still gets exact, gap-free line numbers."""
    n = 5000
    lines = [(f"10.{i // 65536}.{(i // 256) % 256}.{i % 256}", f"10.{i // 65536}.{(i // 256) % 256}.{i % 256}") for i in range(n)]
    target = str(tmp_path / "big")
    write_range_text(spark.createDataFrame(lines, "start string, end string").coalesce(1), target, single_file=True)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        back = read_range_text(spark, target, numbered=True)
        assert back.rdd.getNumPartitions() > 10
        rows = sorted((r.line_no, r.start) for r in back.collect())
    finally:
        spark.conf.set(key, before)
    assert [r[0] for r in rows] == list(range(1, n + 1))
    assert [r[1] for r in rows] == [s for s, _ in lines]


def test_unnumbered_text_is_read_once(spark, tmp_path):
    (tmp_path / "a.txt").write_text("10.0.0.1, 10.0.0.9\n")
    plan = read_range_text(spark, str(tmp_path)).select("start", "end")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1 and "Join" not in plan


def test_single_file_is_sorted(spark, tmp_path):
    rows = spark.range(500).selectExpr("id", "cast(id as string) start", "'x' end").repartition(7)
    write_range_text(rows, str(tmp_path / "out"), single_file=True, order="id")
    (file,) = (tmp_path / "out").glob("part-*.txt")
    assert file.read_text().splitlines() == [f"{i}, x" for i in range(500)]


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    most = 4 * sc.defaultParallelism
    folders = max(most, 32) + 8
    for i in range(folders):
        (tmp_path / f"feed={i}").mkdir()
        (tmp_path / f"feed={i}" / "a.txt").write_text("1.1.1.1, 1.1.1.2\n")
    sc.setJobGroup("listing", "")
    try:
        lines = read_lines(spark, str(tmp_path))
        tracker = sc.statusTracker()
        stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages) <= most
    assert lines.count() == folders


def test_single_file_is_sorted_over_pieces(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text, "PIECE_BITS", 3)
    rows = spark.range(100, 300, 3).selectExpr("id", "cast(id as string) start", "'x' end").repartition(5)
    write_range_text(rows, str(tmp_path / "out"), single_file=True, order="id")
    (file,) = (tmp_path / "out").glob("part-*.txt")
    assert file.read_text() == "".join(f"{i}, x\n" for i in range(100, 300, 3))
