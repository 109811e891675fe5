"""Generator reproducibility and shapes, and whole jobs over text and table stores."""

import os

import duckdb
import pytest

from rangecover.functions.address import long_to_address
from rangecover.operators.coverage import exclusive_ranges
from rangecover.operators.generate import generate_ranges, generated_text_ranges, range_pairs
from rangecover.plans.jobs import JobFailed, generate_and_run, read_sink, run_job, store_ranges
from rangecover.sources.text import write_range_text


def test_generation_ignores_partitioning(spark):
    a = generate_ranges(spark, 400, seed=5).collect()
    b = generate_ranges(spark, 400, seed=5).repartition(7).collect()
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(generate_ranges(spark, 400, seed=6).collect())


def test_generated_shapes_follow_their_anchor(spark):
    rows = {r.range_id: r for r in generate_ranges(spark, 2000, seed=1, max_len=1000).collect()}
    for rid, r in rows.items():
        assert 0 <= r.lo <= r.hi <= 4294967295
        if rid % 2 == 0:
            assert r.shape == 0
            continue
        s, e = rows[rid - 1].lo, rows[rid - 1].hi
        check = {
            1: r.hi <= s,
            2: r.hi == s and r.lo <= s,
            3: r.lo <= s <= r.hi <= e,
            4: r.lo == s and r.hi <= e,
            5: r.lo == s and r.hi >= e,
            6: s <= r.lo <= r.hi <= e,
            7: s <= r.lo <= e <= r.hi,
            8: r.lo == e,
            9: r.lo > e,
        }[r.shape]
        assert check, (rid, r, s, e)


def test_draws_match_duckdb(spark):
    """The md5 draws can be recomputed outside Spark."""
    con = duckdb.connect()
    spark_first = generate_ranges(spark, 2, seed=3, max_len=1 << 16).orderBy("range_id").first()
    draw0 = con.execute("SELECT CAST('0x' || substr(md5('3:0:0'), 1, 15) AS BIGINT)").fetchall()[0][0]
    assert spark_first.lo == (1 << 16) + draw0 % (4294967295 - 3 * (1 << 16))


@pytest.mark.parametrize("store", ["text", "table"])
def test_generate_and_run(spark, tmp_path, store):
    source = (
        {"format": "text", "path": str(tmp_path / "in")}
        if store == "text"
        else {"format": "table", "location": str(tmp_path / "in")}
    )
    sink = {"format": "table", "location": str(tmp_path / "out")}
    generate_and_run(spark, 300, 11, source, sink, max_len=5000)
    got = sorted((r.start, r.end) for r in read_sink(spark, sink).collect())
    g = generate_ranges(spark, 300, 11, 5000)
    want_df = exclusive_ranges(g.select("lo", "hi"))
    want = sorted(
        (r.s, r.e) for r in want_df.select(long_to_address("lo").alias("s"), long_to_address("hi").alias("e")).collect()
    )
    assert got == want
    # Generating over existing input needs an explicit overwrite.
    with pytest.raises(Exception):
        store_ranges(generated_text_ranges(spark, 10, 1), source)


def test_strict_job_fails_before_writing(spark, tmp_path):
    # Made-up input for the test: one malformed line among valid ones.
    rows = [("1.2.3.4", "1.2.3.9"), ("1.2.3.x", "1.2.3.9")]
    src = str(tmp_path / "src")
    one_file = spark.createDataFrame(rows, "start_ip string, end_ip string").coalesce(1)
    write_range_text(one_file, src, single_file=True, start="start_ip", end="end_ip")
    sink = {"format": "text", "path": str(tmp_path / "out")}
    with pytest.raises(JobFailed):
        run_job(spark, {"format": "text", "path": src}, sink)
    assert not os.path.exists(sink["path"])
    quarantine = str(tmp_path / "bad")
    run_job(spark, {"format": "text", "path": src}, sink, quarantine=quarantine)
    assert [(r.start, r.end) for r in read_sink(spark, sink).collect()] == [("1.2.3.4", "1.2.3.9")]
    bad = spark.read.parquet(quarantine).collect()
    assert [(b.error, b.line_no) for b in bad] == [("bad_start", 2)]


def test_table_sink_must_be_new(spark, tmp_path):
    rows = spark.createDataFrame([("1.2.3.4", "1.2.3.9")], "start_ip string, end_ip string")
    src = {"format": "table", "location": str(tmp_path / "src")}
    store_ranges(rows, src)
    sink = {"format": "table", "location": str(tmp_path / "out")}
    run_job(spark, src, sink)
    before = read_sink(spark, sink).collect()
    with pytest.raises(JobFailed):
        run_job(spark, src, sink)
    assert read_sink(spark, sink).collect() == before


def test_pairs_for_the_rows_of_a_table(spark):
    pairs = range_pairs(spark.createDataFrame([(1,)], "pair long"), seed=42, max_len=256, first=2000, end=4294960000)
    assert sorted((r.second, r.lo, r.hi) for r in pairs.collect()) == [(False, 3879212116, 3879212361), (True, 3879211869, 3879212214)]
