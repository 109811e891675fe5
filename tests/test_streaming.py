"""Streaming jobs: a stopped query restarted on its checkpoint ends where a
single run over all the input would, with nothing lost or repeated."""

import datetime
import os
import time

from pyspark.sql import functions as F

from rangecover.operators.changes import apply_changes
from rangecover.operators.coverage import exclusive_ranges
from rangecover.operators.masks import mask_segments
from rangecover.operators.ranges import valid_ranges
from rangecover.plans.change_store import read_range_store
from rangecover.sources.tables import read_table
from rangecover.sources.text import write_range_text
from rangecover.streaming import hits, jobs
from rangecover.streaming.versions import read_latest


def _deliver(df, folder, parts):
    """Append ``df`` to ``folder`` as ``parts`` files, one after another."""
    ordered = df.withColumn("_row", F.monotonically_increasing_id())
    ranged = ordered.repartitionByRange(parts, "_row").withColumn("_part", F.spark_partition_id())
    rows = ranged.collect()
    for p in range(parts):
        chunk = [r for r in rows if r["_part"] == p]
        if chunk:
            df.sparkSession.createDataFrame(chunk, ranged.schema).drop("_row", "_part").coalesce(1).write.mode(
                "append"
            ).parquet(folder)
            time.sleep(0.05)


def test_change_merge_resumes(spark, data_dir, tmp_path):
    base_dir = os.path.join(data_dir, "sf0.001")
    base = read_table(spark, base_dir, "ip_ranges")
    changes = read_table(spark, base_dir, "range_changes")
    first, rest = changes.randomSplit([0.5, 0.5], seed=3)
    landing, root, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _deliver(first, landing, 2)
    jobs.start_change_merge(spark, landing, base, root, ckpt, publish_exclusive=True).awaitTermination()
    # The stream stopped; more changes land (some redelivered), then it restarts.
    _deliver(rest.unionByName(first.limit(20)), landing, 2)
    jobs.start_change_merge(spark, landing, base, root, ckpt, publish_exclusive=True).awaitTermination()
    want = apply_changes(base, changes)
    got = read_range_store(spark, root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    expected = exclusive_ranges(valid_ranges(want).select("lo", "hi"))
    published = read_latest(spark, root, "exclusive")
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, expected.collect()))


def test_every_hit_is_kept_once_however_late(spark, data_dir, tmp_path):
    rows = read_table(spark, os.path.join(data_dir, "odd"), "address_hits").collect()
    schema = read_table(spark, os.path.join(data_dir, "odd"), "address_hits").schema
    third = len(rows) // 3
    landing, root, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part in (rows[:third], rows[third:], rows[:50]):  # the last hits are delivered again, months later
        _deliver(spark.createDataFrame(part, schema), landing, 2)
        hits.start_hit_dedupe(spark, landing, root, ckpt).awaitTermination()
    stored = hits.stored_hits(spark, root)
    assert sorted(map(repr, stored.select(schema.names).collect())) == sorted({repr(r) for r in rows})


def test_hits_of_a_day_are_stored_in_few_files(spark, tmp_path):
    landing, root = str(tmp_path / "in"), tmp_path / "out"
    rows = spark.range(3000).selectExpr("id hit_id", "timestamp_seconds(1790000000 + id % 3 * 86400) seen_at")
    rows.coalesce(1).write.parquet(landing)
    hits.start_hit_dedupe(spark, landing, str(root), str(tmp_path / "ckpt")).awaitTermination()
    days = list((root / "hits" / "batch=0").glob("day=*"))
    assert len(days) == 3 and all(len(list(day.glob("part-*"))) <= hits.PARTS_OF_DAY for day in days)
    assert hits.stored_hits(spark, str(root)).count() == 3000


def test_hit_batch_run_again_replaces_its_own(spark, tmp_path):
    start = datetime.datetime(2026, 10, 1, tzinfo=datetime.timezone.utc)
    landing, root, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), tmp_path / "ckpt"
    for day in (0, 30, 1, 1):
        rows = [(day * 100 + i, start + datetime.timedelta(days=day)) for i in range(5)]
        spark.createDataFrame(rows, "hit_id long, seen_at timestamp").coalesce(1).write.mode("append").parquet(landing)
        hits.start_hit_dedupe(spark, landing, root, str(ckpt)).awaitTermination()
    # A stop after writing and before the commit leaves the last batch to be run again.
    last = max(int(f.name) for f in (ckpt / "commits").iterdir() if f.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(ckpt / "commits" / name)
    hits.start_hit_dedupe(spark, landing, root, str(ckpt)).awaitTermination()
    assert sorted(r.hit_id for r in hits.stored_hits(spark, root).collect()) == [*range(5), *range(100, 105), *range(3000, 3005)]


def test_lines_stream_matches_batch(spark, tmp_path):
    # Made-up landing files for the test, one of them with a bad line.
    files = [
        [("10.0.0.0", "10.0.0.20"), ("10.0.0.10", "10.0.0.30")],
        [("10.0.0.25", "10.0.0.40"), ("junk", "10.0.0.1")],
        [("10.0.0.100", "10.0.0.100")],
    ]
    landing, root, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, rows in enumerate(files):
        df = spark.createDataFrame(rows, "start string, end string").coalesce(1)
        write_range_text(df, f"{landing}/part={i}", single_file=True)
        time.sleep(0.05)
    jobs.start_exclusive_from_lines(spark, landing, root, ckpt).awaitTermination()
    got = sorted((r.start, r.end) for r in read_latest(spark, root, "exclusive").collect())
    want = [("10.0.0.0", "10.0.0.9"), ("10.0.0.21", "10.0.0.24"), ("10.0.0.31", "10.0.0.40"), ("10.0.0.100", "10.0.0.100")]
    assert got == sorted(want)
    bad = spark.read.parquet(f"{root}/quarantine").collect()
    assert [(b.value, b.error, b.line_no) for b in bad] == [("junk, 10.0.0.1", "bad_start", 2)]


def test_only_hits_behind_the_watermark_are_looked_up(spark, tmp_path):
    """Hits of many days after the last batch are new or known by Spark's state; there is no table to look them up in."""
    day = 86_400
    spark.sql(f"select {100 * day}000000L newest").write.parquet(f"{tmp_path}/newest/v=0000000000")
    rows = spark.range(30).selectExpr("id hit_id", f"timestamp_seconds({100 * day} + id * {day}) seen_at")
    both = rows.selectExpr("*", "false unseen").union(rows.selectExpr("*", "true unseen"))
    assert sorted(r.hit_id for r in hits._new_hits(spark, str(tmp_path), both, 1).collect()) == list(range(30))


def test_hits_behind_the_watermark_are_kept_once(spark, tmp_path):
    """Made-up hits of day 2, long before the newest: one is stored already, another comes twice."""
    day = 86_400
    spark.sql(f"select {100 * day}000000L newest").write.parquet(f"{tmp_path}/newest/v=0000000000")
    stored = spark.sql(f"select 1L hit_id, timestamp_seconds({2 * day}) seen_at, date'1970-01-03' day")
    stored.write.partitionBy("day").parquet(f"{tmp_path}/hits/batch=0")
    rows = spark.createDataFrame([(1, 2), (2, 2), (2, 2), (3, 100)], "hit_id long, d long").selectExpr("hit_id", f"timestamp_seconds(d * {day}) seen_at")
    both = rows.selectExpr("*", "false unseen").union(rows.where("hit_id = 3").selectExpr("*", "true unseen"))
    assert sorted(r.hit_id for r in hits._new_hits(spark, str(tmp_path), both, 1).collect()) == [2, 3]


def test_a_hit_meets_one_stretch_however_many_lists_cover_it(spark, tmp_path):
    """Made-up ranges of 70 lists that all cover the same address."""
    ranges = spark.range(70).selectExpr("id list_id", "1000 - id lo", "1000 + id hi")
    rows = spark.sql("select 1L hit_id, timestamp'2026-10-01 05:06:07' seen_at, '0.0.3.232' address")
    rows.write.parquet(str(tmp_path / "in"))
    root = str(tmp_path / "out")
    hits.start_hourly_hits_per_list(spark, str(tmp_path / "in"), ranges, root, str(tmp_path / "ckpt")).awaitTermination()
    assert spark.read.parquet(f"{root}/lookup").where("1000 between lo and hi").count() == 1
    assert sorted(map(tuple, spark.read.parquet(f"{root}/counts").select("list_id", "hits").collect())) == [(i, 1) for i in range(70)]


def test_ranges_are_read_once_for_their_lists(spark, tmp_path, monkeypatch):
    read, before_lookup = spark.sparkContext.accumulator(0), []

    def counted(row):
        read.add(1)
        return row

    def segments(*args):
        before_lookup.append(read.value)
        return mask_segments(*args)

    monkeypatch.setattr(hits, "mask_segments", segments)
    rows = spark.sparkContext.parallelize([(i % 3, i, i + 5) for i in range(20)], 2).map(counted)
    spark.sql("select 1L hit_id, timestamp'2026-10-01 05:06:07' seen_at, '0.0.0.7' address").write.parquet(str(tmp_path / "in"))
    ranges = spark.createDataFrame(rows, "list_id long, lo long, hi long")
    hits.start_hourly_hits_per_list(spark, str(tmp_path / "in"), ranges, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert before_lookup == [20]


def test_a_batch_without_new_hits_is_not_looked_up(spark, tmp_path):
    """Made-up hits: the first delivery is empty, and the last one repeats the second."""
    schema = "hit_id long, seen_at timestamp, address string"
    ranges = spark.createDataFrame([(1, 0, 2**32 - 1)], "list_id long, lo long, hi long")
    hit = (1, datetime.datetime(2026, 10, 1, tzinfo=datetime.timezone.utc), "10.0.0.7")
    landing, root = str(tmp_path / "in"), tmp_path / "out"
    for rows in ([], [hit], [hit]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        hits.start_hourly_hits_per_list(spark, landing, ranges, str(root), str(tmp_path / "ckpt")).awaitTermination()
        hits.publish_hours(spark, str(root))
    assert len(list((root / "newest").glob("v=*"))) > 2
    assert sorted(f.name for f in (root / "counts").glob("batch=*")) == ["batch=0", "batch=1"]
    assert [r.hits for r in spark.read.parquet(f"{root}/hourly").collect()] == [1]


def test_published_hours_are_corrected(spark, tmp_path):
    """Made-up hits, nearly all on one address that two lists cover."""
    start = datetime.datetime(2026, 10, 1, tzinfo=datetime.timezone.utc)
    first = [(i, start + datetime.timedelta(minutes=i % 120), "10.0.0.7") for i in range(600)]
    first += [*first[:50], (600, start, "10.0.0.200"), (601, start, "11.0.0.1"), (602, start, None)]
    much_later = [(603, start + datetime.timedelta(days=30), "10.0.0.7")]
    late = [(604, start + datetime.timedelta(minutes=61), "10.0.0.7"), first[0]]
    landing, root = str(tmp_path / "in"), str(tmp_path / "out")
    low = 10 << 24
    ranges = spark.createDataFrame([(1, low, low + 9), (1, low + 5, low + 20), (2, low, low + 255)], "list_id long, lo long, hi long")

    def after(rows):
        spark.createDataFrame(rows, "hit_id long, seen_at timestamp, address string").coalesce(1).write.mode("append").parquet(landing)
        hits.start_hourly_hits_per_list(spark, landing, ranges, root, str(tmp_path / "ckpt")).awaitTermination()
        return published() if os.path.exists(f"{root}/hourly") else []

    def published():
        rows = spark.read.parquet(f"{root}/hourly").select(F.dayofmonth("window_start"), F.hour("window_start"), "list_id", "hits")
        return sorted(map(tuple, rows.collect()))

    assert after(first) == []
    assert after(much_later) == [(1, 0, 1, 300), (1, 0, 2, 301), (1, 1, 1, 300), (1, 1, 2, 300)]
    corrected = [(1, 0, 1, 300), (1, 0, 2, 301), (1, 1, 1, 301), (1, 1, 2, 301)]
    assert after(late) == corrected
    hits.publish_hours(spark, root)
    assert published() == [*corrected, (31, 0, 1, 1), (31, 0, 2, 1)]


def test_batch_run_again_adds_no_rows(spark, tmp_path):
    landing, root, ckpt = tmp_path / "in", tmp_path / "bad", tmp_path / "ckpt"
    landing.mkdir()
    for i in range(2):
        (landing / f"{i}.txt").write_text(f"10.0.0.1\nbad {i}\n")
        jobs.start_line_quarantine(spark, str(landing), str(root), str(ckpt)).awaitTermination()
    # A stop after writing and before the commit leaves the last batch to be run again.
    for name in ("1", ".1.crc"):
        os.remove(ckpt / "commits" / name)
    jobs.start_line_quarantine(spark, str(landing), str(root), str(ckpt)).awaitTermination()
    rows = spark.read.parquet(str(root)).select("value", "line_no").collect()
    assert sorted(map(tuple, rows)) == [("bad 0", 2), ("bad 1", 2)]
