"""Per-row conversions; the addresses are made up for the test."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from rangecover.operators.coverage import coverage_transitions, sort_ranges
from rangecover.operators.ranges import decode_ranges, encode_ranges, normalize_ranges, validate_ranges
from tests.helpers import numeric


def _df(spark, rows):
    return spark.createDataFrame(rows, "start_ip string, end_ip string")


def test_validate_fail_mode_stops_the_job(spark):
    good = _df(spark, [("1.2.3.4", "1.2.3.9")])
    assert validate_ranges(good).count() == 1
    bad = _df(spark, [("1.2.3.4", "1.2.3.9"), ("1.2.3.9", "1.2.3.4")])
    with pytest.raises((PySparkException, Py4JJavaError)):
        validate_ranges(bad).select("start_ip").collect()


def test_validate_flag_mode(spark):
    rows = _df(spark, [("1.2.3.4", "1.2.3.9"), (None, "1.2.3.4"), ("1.2.3.4", "x"), ("1.2.3.9", "1.2.3.4")])
    got = [r.error for r in validate_ranges(rows, on_error="flag").collect()]
    assert got == [None, "bad_start", "bad_end", "reversed"]


def test_encode_decode_round_trip_and_spellings(spark):
    rows = _df(spark, [(" 010.001.002.024", "255.255.255.255"), ("0.0.0.0", "1.2.3.0024"), ("1.2.3.4.", None)])
    enc = encode_ranges(rows).collect()
    assert [(r.lo, r.hi) for r in enc] == [(167838232, 4294967295), (0, 16909080), (None, None)]
    canon = [(r.start, r.end) for r in normalize_ranges(rows, "canonical").collect()]
    assert canon == [("10.1.2.24", "255.255.255.255"), ("0.0.0.0", "1.2.3.24"), (None, None)]
    padded = [(r.start, r.end) for r in normalize_ranges(rows, "padded").collect()]
    assert padded[0] == ("010.001.002.024", "255.255.255.255")
    back = decode_ranges(numeric(spark, [(167838232, 4294967295), (-1, 4294967296)])).collect()
    assert [(r.start, r.end) for r in back] == [("10.1.2.24", "255.255.255.255"), (None, None)]


def test_transitions_and_sort(spark):
    df = numeric(spark, [(10, 19), (15, 24), (30, 30)])
    rows = [tuple(r) for r in sort_ranges(coverage_transitions(df)).collect()]
    assert rows == [
        (10, 14, 1, 0, 2),
        (15, 19, 2, 1, 1),
        (20, 24, 1, 2, 0),
        (25, 29, 0, 1, 1),
        (30, 30, 1, 0, 0),
    ]
