"""Streaming range jobs (Structured Streaming).

Each ``start_*`` function starts a query over a folder where files land and
returns the ``StreamingQuery``. Progress lives in ``checkpoint``: a stopped
query restarted with the same checkpoint neither loses nor repeats input.
State that is a whole table (the range table, the coverage sums) is kept
as numbered snapshots written from ``foreachBatch``. The streams over traffic
are in ``rangecover.streaming.hits``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rangecover.functions.address import long_to_address
from rangecover.operators.coverage import (
    boundaries_from_points,
    boundary_points,
    filter_by_depth,
    segments_from_boundaries,
)
from rangecover.operators.ranges import valid_ranges, with_range_error
from rangecover.plans.change_store import create_range_store, exclusive_in_store, has_range_store, merge_changes
from rangecover.sources.text import number_lines, parse_range_lines
from rangecover.streaming.versions import latest_before, snapshot_path, write_snapshot


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


def _write_batch(rows: DataFrame, location: str, batch_id: int) -> None:
    """Store a batch's rows as partition ``batch`` of the table; a batch run again replaces its own."""
    rows.write.mode("overwrite").parquet(f"{location}/batch={batch_id}")


def _flag_lines(batch: DataFrame) -> DataFrame:
    return with_range_error(parse_range_lines(number_lines(batch)), "start", "end")


# ---------------------------------------------------------------- text files


def start_line_quarantine(
    spark: SparkSession, folder: str, quarantine: str, checkpoint: str, once: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Route every invalid line of landing files to ``quarantine`` with its error."""

    def batch(df: DataFrame, batch_id: int) -> None:
        flagged = _flag_lines(df)
        extra = [c for c in df.columns if c != "value"]
        bad = flagged.filter(F.col("error").isNotNull()).select("file_path", "line_no", *extra, "value", "error")
        _write_batch(bad, quarantine, batch_id)

    stream = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("lineSep", "\n").text(folder)
    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()


def start_exclusive_from_lines(
    spark: SparkSession, folder: str, root: str, checkpoint: str, once: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Keep the exclusive stretches of all landed lines current.

    State is the per-position sum of range events (at most one row per
    address boundary). A batch adds its valid lines' events to the previous
    snapshot, writes the new snapshot, and publishes the result snapshot
    ``exclusive`` (start, end). Invalid lines go to ``{root}/quarantine``.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        flagged = _flag_lines(df)
        extra = [c for c in df.columns if c != "value"]
        bad = flagged.filter(F.col("error").isNotNull()).select("file_path", "line_no", *extra, "value", "error")
        _write_batch(bad, f"{root}/quarantine", batch_id)
        new_points = boundary_points(valid_ranges(parse_range_lines(df.select("value")), "start", "end"))
        prev = latest_before(spark, root, "points", batch_id)
        if prev is not None:
            new_points = new_points.unionByName(spark.read.parquet(snapshot_path(root, "points", prev)))
        points = new_points.groupBy("pos").agg(F.sum("delta").alias("delta"), F.sum("opens").alias("opens"))
        write_snapshot(points, root, "points", batch_id)
        stored = spark.read.parquet(snapshot_path(root, "points", batch_id))
        segs = segments_from_boundaries(boundaries_from_points(stored))
        result = filter_by_depth(segs, 1).select(
            long_to_address("lo").alias("start"), long_to_address("hi").alias("end")
        )
        write_snapshot(result, root, "exclusive", batch_id)

    stream = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("lineSep", "\n").text(folder)
    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()


# ---------------------------------------------------------------- change log


def start_change_merge(
    spark: SparkSession,
    changes_folder: str,
    base: DataFrame,
    root: str,
    checkpoint: str,
    publish_exclusive: bool = False,
    once: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Merge the change log into the range table as changes are delivered.

    The table is kept under ``root`` as a stored range table, to which a batch
    adds only the rows it sets; late and repeated changes are handled
    exactly (see ``rangecover.plans.change_store``). With ``publish_exclusive`` every batch
    also writes the exclusive stretches of the new table to ``{root}/exclusive``.
    """
    if not has_range_store(spark, root):
        create_range_store(spark, base, root)

    def batch(df: DataFrame, batch_id: int) -> None:
        version = merge_changes(spark, root, df)
        if publish_exclusive:
            write_snapshot(exclusive_in_store(spark, root, version), root, "exclusive", batch_id)

    schema = spark.read.parquet(changes_folder).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(changes_folder)
    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()
