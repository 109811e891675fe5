"""Merging a delivered change log into a stored range table.

A change log row is ``(change_id, range_id, op, list_id, start_ip, end_ip,
changed_at, received_at)`` with ``op`` one of insert, update or delete.
Delivery is at least once (whole-row copies share a change_id) and out of
order. Changes apply in order of ``changed_at``, ties by smaller
``change_id``, whatever their arrival time. Insert and update set every
column of the row, adding it when absent; delete removes it.

Because an insert or update overwrites the whole row, the final state of a
range is decided by its last change alone. That makes the merge one grouped
aggregation (``max_by`` with map-side combining, so a range changed a
billion times costs nothing extra) and one join with the base table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangecover.operators.scan import ordered_scan

STATE_COLUMNS = ["range_id", "list_id", "start_ip", "end_ip"]
# About 19 hours of microseconds per bucket when ordering changes in time.
TIME_BUCKET_BITS = 36


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id; redelivered copies are whole-row equal."""
    return changes.dropDuplicates(["change_id"])


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86400000000)).cast("int"))


def _as_instant(t) -> Column:
    if isinstance(t, Column):
        return t
    if isinstance(t, str):
        t = _dt.datetime.fromisoformat(t)
    if t.tzinfo is None:
        t = t.replace(tzinfo=_dt.timezone.utc)
    micros = int(t.timestamp()) * 1_000_000 + t.microsecond
    return F.timestamp_micros(F.lit(micros))


def latest_changes(changes: DataFrame, as_of=None) -> DataFrame:
    """(range_id, op, list_id, start_ip, end_ip) of the last change of each range.

    ``as_of`` (a timestamp, ISO text taken as UTC, or a Column) keeps only
    changes with ``changed_at <= as_of``.
    """
    if as_of is not None:
        changes = changes.filter(F.col("changed_at") <= _as_instant(as_of))
    last = F.max_by(
        F.struct("op", "list_id", "start_ip", "end_ip"),
        F.struct("changed_at", "change_id"),
    )
    # Copies of one change_id are equal, so they cannot change which change is
    # last; grouping straight away avoids a separate de-duplication shuffle.
    return changes.groupBy("range_id").agg(last.alias("last")).select("range_id", "last.*")


def apply_changes(base: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """The range table after the change log: (range_id, list_id, start_ip, end_ip).

    Stored text is kept as it is (not validated or normalised; nulls kept).
    """
    b = base.select(*STATE_COLUMNS).alias("b")
    last = latest_changes(changes, as_of).alias("c")
    joined = b.join(last, F.col("b.range_id") == F.col("c.range_id"), "full_outer")
    changed = F.col("c.range_id").isNotNull()
    kept = joined.filter(~changed | (F.col("c.op") != F.lit("delete")))

    def pick(name: str) -> Column:
        return F.when(changed, F.col(f"c.{name}")).otherwise(F.col(f"b.{name}")).alias(name)

    return kept.select(
        F.coalesce(F.col("c.range_id"), F.col("b.range_id")).alias("range_id"),
        pick("list_id"),
        pick("start_ip"),
        pick("end_ip"),
    )


def conflicting_changes(changes: DataFrame) -> DataFrame:
    """(range_id, changed_at) pairs hit by two or more distinct changes, with the winner."""
    d = distinct_changes(changes)
    return (
        d.groupBy("range_id", "changed_at")
        .agg(F.count("*").alias("changes"), F.max("change_id").alias("winner"))
        .filter(F.col("changes") >= 2)
    )


def late_changes_by_day(changes: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of changed_at: changes, those delivered late, and the largest delay."""
    d = distinct_changes(changes)
    delay = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return d.groupBy(utc_day("changed_at").alias("day")).agg(
        F.count("*").alias("changes"),
        F.sum(F.when(delay > F.lit(late_after_seconds * 1_000_000), 1).otherwise(0)).cast("long").alias("late"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
    )


def orphan_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that meet an unexpected state when applied.

    'missing' for an update or delete of an absent range, 'exists' for an
    insert of a present one. The previous change of the same range comes from
    a time-ordered scan keyed by range, bucketed by time, so a range with a
    huge history is spread over many tasks instead of one window partition.
    """
    d = distinct_changes(changes).select(
        "change_id",
        "range_id",
        "op",
        F.unix_micros("changed_at").alias("t"),
    )
    ordered = ordered_scan(
        d, "t", keys=["range_id"], bucket_bits=TIME_BUCKET_BITS, lags=["op"], tie="change_id"
    )
    in_base = base.select("range_id").distinct().withColumn("in_base", F.lit(True))
    flagged = ordered.join(in_base, "range_id", "left")
    present = F.when(F.col("prev_op").isNull(), F.coalesce(F.col("in_base"), F.lit(False))).otherwise(
        F.col("prev_op") != F.lit("delete")
    )
    problem = F.when(F.col("op").isin("update", "delete") & ~present, F.lit("missing")).when(
        (F.col("op") == F.lit("insert")) & present, F.lit("exists")
    )
    return flagged.select("change_id", "range_id", "op", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )
