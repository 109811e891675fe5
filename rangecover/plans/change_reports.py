"""Reports over the change log of the stored range table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangecover.operators import changes as ch
from rangecover.operators import coverage as cov
from rangecover.operators.history import coverage_by_day, range_versions
from rangecover.operators.ranges import valid_ranges
from rangecover.plans.change_store import create_range_store, merge_changes, read_range_store
from rangecover.plans.common import range_changes, stored_ranges
from rangecover.sources.workspace import fresh_location

# The instant the as-of rebuild reports on, in UTC.
AS_OF_INSTANT = "2026-11-15T00:00:00+00:00"


def apply_range_changes(spark: SparkSession, base: str) -> DataFrame:
    """The stored range table after merging the change log into it."""
    root = fresh_location(spark, "range-store")
    create_range_store(spark, stored_ranges(spark, base).select(*ch.STATE_COLUMNS), root)
    merge_changes(spark, root, range_changes(spark, base))
    return read_range_store(spark, root)


def ranges_as_of(spark: SparkSession, base: str, instant: str = AS_OF_INSTANT) -> DataFrame:
    return ch.apply_changes(stored_ranges(spark, base), range_changes(spark, base), as_of=instant)


def _merged_rows(spark: SparkSession, base: str) -> DataFrame:
    return ch.apply_changes(stored_ranges(spark, base), range_changes(spark, base))


def exclusive_ranges_after_changes(spark: SparkSession, base: str) -> DataFrame:
    state = _merged_rows(spark, base)
    return cov.exclusive_ranges(valid_ranges(state).select("lo", "hi"))


def exclusive_change_diff(spark: SparkSession, base: str) -> DataFrame:
    """Stretches that became ('gained') or stopped being ('lost') exclusive.

    Both states feed one sweep: each row carries a weight for the state it
    belongs to, and the two running weights are the two depths.
    """
    before = valid_ranges(stored_ranges(spark, base)).select(
        "lo", "hi", F.lit(1).alias("b"), F.lit(0).alias("a")
    )
    after = valid_ranges(_merged_rows(spark, base)).select(
        "lo", "hi", F.lit(0).alias("b"), F.lit(1).alias("a")
    )
    both = before.unionByName(after)
    segs = cov.coverage_segments(both, weights={"depth_b": F.col("b"), "depth_a": F.col("a")})
    change = F.when((F.col("depth_a") == 1) & (F.col("depth_b") != 1), F.lit("gained")).when(
        (F.col("depth_b") == 1) & (F.col("depth_a") != 1), F.lit("lost")
    )
    marked = segs.select("lo", "hi", change.alias("change")).filter(F.col("change").isNotNull())
    return cov.contiguous_runs_by_value(marked, "change").select("lo", "hi", "change")


def late_changes_by_day(spark: SparkSession, base: str) -> DataFrame:
    return ch.late_changes_by_day(range_changes(spark, base))


def conflicting_changes(spark: SparkSession, base: str) -> DataFrame:
    return ch.conflicting_changes(range_changes(spark, base))


def orphan_changes(spark: SparkSession, base: str) -> DataFrame:
    return ch.orphan_changes(stored_ranges(spark, base), range_changes(spark, base))


def range_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every stored range, with its period of validity."""
    return range_versions(stored_ranges(spark, base), range_changes(spark, base))


def exclusive_history_by_day(spark: SparkSession, base: str) -> DataFrame:
    """How many addresses were covered, and how many exactly once, at the end of each day of changes."""
    return coverage_by_day(stored_ranges(spark, base), range_changes(spark, base))
