"""Streams over traffic: every hit once, its owner, and hourly counts per list.

Hits are delivered at least once and in any order. Spark's state remembers those
of the last days, up to the watermark, and drops what came before. A hit that
is older than that can't be judged by the state any more, so it is looked up in
the table of stored hits, in the partition of its day. No hit is lost or counted twice,
however late it comes, and the state doesn't grow with the stream.

All results are written per micro-batch, and a batch that is run again after a stop
replaces what it wrote, so that a query restarted with its checkpoint goes on
where it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rangecover.functions.address import address_to_long
from rangecover.operators.changes import utc_day
from rangecover.operators.coverage import exclusive_ranges
from rangecover.operators.lookup import locate
from rangecover.operators.masks import any_member, mask_ranks, mask_segments, rank_members, word_count
from rangecover.operators.ranges import evaluate_once
from rangecover.operators.scan import pin_frame
from rangecover.sources.workspace import is_written
from rangecover.streaming.versions import latest_before, snapshot_path, write_snapshot

#: How far behind the newest hit others are still remembered by Spark's state.
DELAY_DAYS = 3

#: Tasks that share the hits of one day when a batch is stored.
PARTS_OF_DAY = 4

HOUR = 3_600_000_000


def _newest_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The time of the newest hit of all earlier batches, in microseconds."""
    previous = latest_before(spark, root, "newest", batch_id)
    return None if previous is None else spark.read.parquet(snapshot_path(root, "newest", previous)).first()["newest"]


def stored_hits(spark: SparkSession, root: str) -> DataFrame:
    """All hits stored so far, each once."""
    return spark.read.parquet(f"{root}/hits").drop("batch", "day")


def _new_hits(spark: SparkSession, root: str, both: DataFrame, batch_id: int) -> DataFrame:
    """The hits of a batch that were not stored before.

    ``both`` holds every delivered row, and again those that Spark's state had not seen.
    The watermark of a batch comes from the hits before it, so the state is right about all rows
    after that: it forgets none of them, and their copies passed through it too. Only rows that are
    older are looked up in the table.
    """
    before = _newest_before(spark, root, batch_id)
    late = F.lit(False) if before is None else F.unix_micros("seen_at") <= before - DELAY_DAYS * 24 * HOUR
    rows = pin_frame(both.where(F.col("unseen") != late))
    newest = rows.agg(F.greatest(F.max(F.unix_micros("seen_at")), F.lit(before).cast("long")).alias("newest"))
    write_snapshot(newest, root, "newest", batch_id)
    recent, old = (rows.where(F.col("unseen") == unseen).drop("unseen") for unseen in (True, False))
    days = [r[0] for r in old.select(utc_day("seen_at").alias("day")).distinct().collect()]  # one date for each day
    if not days:
        return recent
    known = spark.read.parquet(f"{root}/hits").where((F.col("batch") < batch_id) & F.col("day").isin(days))
    return recent.unionByName(old.dropDuplicates(["hit_id"]).join(known.select("hit_id"), "hit_id", "left_anti"))


def start_hit_dedupe(
    spark: SparkSession,
    hits_folder: str,
    root: str,
    checkpoint: str,
    once: bool = True,
    files_per_batch: int = 1,
    then: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Store each hit once in ``{root}/hits``, by batch and day; read them with ``stored_hits``.

    ``then`` gets the new hits of each batch, and its number, once they are stored.
    Copies of a hit must be equal in all columns, and ``seen_at`` and ``hit_id`` not null.
    """
    schema = spark.read.parquet(hits_folder).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(hits_folder)
    unseen = stream.withWatermark("seen_at", f"{DELAY_DAYS} days").dropDuplicates(["hit_id", "seen_at"])
    both = stream.withColumn("unseen", F.lit(False)).unionByName(unseen.withColumn("unseen", F.lit(True)))

    def batch(rows: DataFrame, batch_id: int) -> None:
        new = _new_hits(spark, root, rows, batch_id).withColumn("day", utc_day("seen_at"))
        location = f"{root}/hits/batch={batch_id}"
        # A day's hits are put together first, in a few parts; else every task would write a file for every day.
        together = new.repartition("day", F.pmod("hit_id", F.lit(PARTS_OF_DAY)))
        together.write.mode("overwrite").partitionBy("day").parquet(location)
        if then:
            then(spark.read.schema(schema).parquet(location), batch_id)

    writer = both.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_hit_owner(
    spark: SparkSession,
    hits_folder: str,
    ranges: DataFrame,
    root: str,
    checkpoint: str,
    once: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Tag each hit with the range owning its address exclusively, in ``{root}/tagged``.

    The exclusive stretches of the static ``ranges`` (lo, hi, range_id) are
    computed once and stored; each micro-batch places its distinct addresses
    in them with the distributed lookup.
    """
    runs_location = f"{root}/exclusive_runs"
    if not is_written(spark, runs_location):
        exclusive_ranges(ranges, owner="range_id").write.mode("overwrite").parquet(runs_location)
    runs = spark.read.parquet(runs_location)

    def tag(new: DataFrame, batch_id: int) -> None:
        hits = evaluate_once(new.select("hit_id", address_to_long("address").alias("addr")), "addr")
        points = hits.filter(F.col("addr").isNotNull()).select(F.col("addr").alias("pos")).distinct()
        owners = locate(points, runs, ["range_id"]).select(F.col("pos").alias("addr"), "range_id")
        tagged = hits.join(owners, "addr", "left").select("hit_id", "addr", "range_id")
        tagged.write.mode("overwrite").parquet(f"{root}/tagged/batch={batch_id}")

    return start_hit_dedupe(spark, hits_folder, root, checkpoint, once, files_per_batch, then=tag)


def _hour(time: Column) -> Column:
    """The start of a time's UTC hour, in microseconds."""
    return F.floor(F.unix_micros(time) / HOUR) * HOUR


def start_hourly_hits_per_list(
    spark: SparkSession,
    hits_folder: str,
    ranges: DataFrame,
    root: str,
    checkpoint: str,
    once: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Distinct hits per list and hour of event time, in ``{root}/hourly``.

    The address space is cut once into stretches with the same set of lists, and each batch places its
    distinct addresses in them, so hits are never paired with the blocks around them.

    An hour is published when the watermark has passed it, and published anew when a
    later hit falls in it. Each batch adds its own counts to ``{root}/counts``; the table of
    published hours is sorted into days, of which a batch rewrites only those with a
    new or changed hour. Call ``publish_hours`` when the input has ended, for the last ones.
    """
    lists_location, segments_location = f"{root}/lists", f"{root}/lookup"
    if not is_written(spark, segments_location):
        # The few lists are stored first, so that counting and ranking them reads the ranges once, not twice.
        ranked, members = rank_members(pin_frame(ranges.select("list_id").distinct()), "list_id", ["list_id"])
        ranked.write.mode("overwrite").parquet(lists_location)
        words = word_count(members)
        segments = mask_segments(ranges, "list_id", spark.read.parquet(lists_location), words).where(any_member(words))
        segments.write.mode("overwrite").parquet(segments_location)
    lists, segments = spark.read.parquet(lists_location), spark.read.parquet(segments_location)
    masks = [c for c in segments.columns if c not in ("lo", "hi")]

    def count(new: DataFrame, batch_id: int) -> None:
        # Without new hits no count and no hour can change; Spark runs such batches to clear its state.
        # The first batch is stored all the same, so that there is a table to read.
        if batch_id and new.isEmpty():
            return
        located = evaluate_once(new.select(_hour(F.col("seen_at")).alias("hour"), address_to_long("address").alias("addr")), "addr")
        # One row per hour and address meets the lists, however hot the address is.
        hourly = located.where("addr is not null").groupBy("hour", "addr").agg(F.count("*").alias("hits"))
        covered = locate(hourly.select("addr").distinct(), segments, masks, pos="addr").where("lo is not null")
        per_set = hourly.join(covered, "addr").groupBy("hour", *masks).agg(F.sum("hits").alias("hits"))
        ranks = per_set.select("hour", "hits", F.explode(mask_ranks(len(masks))).alias("rank"))
        counts = ranks.join(lists, "rank").groupBy("hour", "list_id").agg(F.sum("hits").alias("hits"))
        counts.write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}")
        newest = spark.read.parquet(snapshot_path(root, "newest", batch_id)).first()["newest"]
        if newest is not None:
            _publish(spark, root, newest - DELAY_DAYS * 24 * HOUR, batch_id)

    return start_hit_dedupe(spark, hits_folder, root, checkpoint, once, files_per_batch, then=count)


def _publish(spark: SparkSession, root: str, watermark: int | None, batch_id: int | None = None) -> None:
    """Publish hours that the watermark has passed, all of them if there is none.

    Only days are rewritten that the batch has counted hits for, or that the
    watermark has reached since the batch before.
    """
    counts = spark.read.parquet(f"{root}/counts")
    day = F.floor(F.col("hour") / (24 * HOUR))
    if batch_id is not None:
        counts = counts.where(F.col("batch") <= batch_id)
    closed = counts if watermark is None else counts.where(F.col("hour") + HOUR <= watermark)
    previous = None if batch_id is None else latest_before(spark, root, "newest", batch_id)
    if previous is None:
        changed = closed
    else:
        before = spark.read.parquet(snapshot_path(root, "newest", previous)).first()["newest"]
        changed = closed.where((F.col("batch") == batch_id) | (F.col("hour") + HOUR > (before or 0) - DELAY_DAYS * 24 * HOUR))
    days = [r[0] for r in changed.select(day.alias("day")).distinct().collect()]  # one number for each day
    if days:
        hours = closed.where(day.isin(days)).groupBy("hour", "list_id").agg(F.sum("hits").alias("hits"))
        hours = hours.select(F.timestamp_micros("hour").alias("window_start"), "list_id", "hits", F.date_from_unix_date(day.cast("int")).alias("day"))
        hours.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{root}/hourly")


def publish_hours(spark: SparkSession, root: str) -> None:
    """Publish all hours that are still open, once no more hits will come."""
    _publish(spark, root, None)
