"""Per-row conversions and checks of the stored range table and of range text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangecover.operators.added import added_addresses
from rangecover.operators.ranges import decode_ranges, encode_ranges, normalize_ranges, valid_ranges, with_range_error
from rangecover.plans.common import stored_ranges
from rangecover.plans.coverage_reports import orders_ranges
from rangecover.sources.tables import load_stored_ranges, read_table
from rangecover.sources.text import parse_range_lines

#: Stands for the day of files without one, before all others.
UNDATED = -(1 << 31)


def load_stored_ranges_of_store(spark: SparkSession, base: str) -> DataFrame:
    return load_stored_ranges(stored_ranges(spark, base))


def encode_stored_ranges(spark: SparkSession, base: str) -> DataFrame:
    return encode_ranges(stored_ranges(spark, base).select("range_id", "start_ip", "end_ip")).select(
        "range_id", "lo", "hi"
    )


def decode_orders_ranges(spark: SparkSession, base: str) -> DataFrame:
    return decode_ranges(orders_ranges(spark, base)).select("range_id", "start", "end")


def normalize_stored_canonical(spark: SparkSession, base: str) -> DataFrame:
    rows = stored_ranges(spark, base).select("range_id", "start_ip", "end_ip")
    return normalize_ranges(rows, "canonical").select("range_id", "start", "end")


def normalize_stored_padded(spark: SparkSession, base: str) -> DataFrame:
    rows = stored_ranges(spark, base).select("range_id", "start_ip", "end_ip")
    return normalize_ranges(rows, "padded").select("range_id", "start", "end")


def validate_stored_ranges(spark: SparkSession, base: str) -> DataFrame:
    rows = stored_ranges(spark, base).select("range_id", "start_ip", "end_ip")
    return with_range_error(rows).select("range_id", "error")


def new_addresses_per_feed_day(spark: SparkSession, base: str) -> DataFrame:
    """Addresses that each day's files cover, and those of them that no earlier file covered.

    The day is that of the folder ``dt=YYYY-MM-DD``; files outside such folders are older than all others.
    """
    lines = valid_ranges(parse_range_lines(read_table(spark, base, "range_lines")), "start", "end")
    day = F.unix_date(F.try_to_date(F.regexp_extract("file_path", r"(?:^|/)dt=(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd"))
    per_day = added_addresses(lines.select(F.coalesce(day, F.lit(UNDATED)).alias("feed"), "lo", "hi"), "feed")
    return per_day.where(F.col("feed") != UNDATED).select(F.date_from_unix_date("feed").alias("day"), "covered", "added")


def _line_errors(lines: DataFrame) -> DataFrame:
    return with_range_error(parse_range_lines(lines), "start", "end")


def validate_range_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every landed line with its first problem, or null when it is a valid range."""
    lines = read_table(spark, base, "range_lines")
    return _line_errors(lines).select("file_path", "line_no", "error")


def line_quality_per_file(spark: SparkSession, base: str) -> DataFrame:
    lines = _line_errors(read_table(spark, base, "range_lines"))

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    e = F.col("error")
    return lines.groupBy("file_path").agg(
        F.count("*").alias("lines"),
        n(e.isNull()).alias("valid"),
        n(e == "bad_start").alias("bad_start"),
        n(e == "bad_end").alias("bad_end"),
        n(e == "reversed").alias("reversed"),
    )
