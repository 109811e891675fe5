"""Shared inputs of the reports: valid ranges, de-duplicated hits, range lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangecover.functions.address import address_to_long
from rangecover.operators.ranges import evaluate_once, valid_ranges
from rangecover.sources.tables import read_table


def stored_ranges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ip_ranges")


def valid_stored_ranges(spark: SparkSession, base: str, *keep: str) -> DataFrame:
    """(keep..., lo, hi) for the valid rows of ip_ranges, repeats kept."""
    rows = stored_ranges(spark, base).select(*keep, "start_ip", "end_ip")
    return valid_ranges(rows).select(*keep, "lo", "hi")


def range_lists(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "range_lists")


def range_changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "range_changes")


def distinct_hits(spark: SparkSession, base: str) -> DataFrame:
    """One row per hit_id (redelivered copies are whole-row equal), with ``addr``.

    Addresses are parsed first, so that most readers need no text while copies are dropped.
    """
    hits = read_table(spark, base, "address_hits")
    return evaluate_once(hits.withColumn("addr", address_to_long("address")), "addr").dropDuplicates(["hit_id"])


def hits_per_address(hits: DataFrame) -> DataFrame:
    """(pos, hits, bytes, first_seen) per valid address; one row per address."""
    return (
        hits.filter(F.col("addr").isNotNull())
        .groupBy(F.col("addr").alias("pos"))
        .agg(
            F.count("*").alias("hits"),
            F.sum(F.coalesce(F.col("bytes"), F.lit(0))).cast("long").alias("bytes"),
            F.min("seen_at").alias("first_seen"),
        )
    )
