from __future__ import annotations

from pyspark.sql import functions as F

from rangecover.plans import ingest


def test_lines_are_read_once_for_both_tables(spark, tmp_path, monkeypatch):
    # These lines are made up for the test.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("10.0.0.1, 10.0.0.9\nnone\n10.0.0.3\n")
    read = spark.sparkContext.accumulator(0)

    def counted(value):
        read.add(1)
        return value

    plain = ingest.read_range_text
    monkeypatch.setattr(ingest, "read_range_text", lambda *a, **k: plain(*a, **k).withColumn("start", F.udf(counted, "string")("start")))
    ingest.ingest_lines(spark, str(tmp_path / "in"), str(tmp_path / "good"), str(tmp_path / "bad"))
    assert read.value == 3
    assert [r.line_no for r in spark.read.parquet(str(tmp_path / "good")).orderBy("line_no").collect()] == [1, 3]
    assert [r.line_no for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == [2]
