"""A stored range table that change batches are merged into.

Rows are spread over a fixed number of parts by a hash of range_id. A merge
writes only the rows that a change sets, so it costs as much as the changes, not
as the table; a reader takes the newest row of each range. Each row carries the version of the
change that last set it, and deleted rows stay as tombstones, so merging a
batch again, or merging an older change late, leaves the table as it is.

Any number of writers may merge at once. Each writes its version under a name of its own
and then claims the next number; if another writer was faster, the merge is
done again on top of that one's version. A reader is bound to the files of one version,
which no one changes.

Layout: ``{root}/parts={how many}/state/v={version}/part={part}``. Version 0 holds the whole table, each
later one the rows that it set. All of them are needed, and any version can still be read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangecover.operators.coverage import end_points, exclusive_from_end_points
from rangecover.operators.membership import likely_members
from rangecover.operators.ranges import valid_ranges
from rangecover.operators.scan import pin_frame
from rangecover.sources.workspace import is_written, list_folder, move_if_free
from rangecover.streaming.state import STATE_COLUMNS, changes_as_state, initial_state, live_rows, newest_rows
from rangecover.streaming.versions import committed_versions, snapshot_path, write_snapshot

STATE_SCHEMA = (
    "range_id long, list_id long, start_ip string, end_ip string, ver_at timestamp, ver_id long, deleted boolean"
)


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("range_id"), F.lit(parts)).cast("int")


def _store(spark: SparkSession, root: str) -> tuple[str, int] | None:
    """The folder of the completely created store under ``root``, and its number of parts."""
    for name in list_folder(spark, root):
        if name.startswith("parts=") and is_written(spark, snapshot_path(f"{root}/{name}", "state", 0)):
            return f"{root}/{name}", int(name[6:])
    return None


def _write(rows: DataFrame, folder: str, parts: int, version: int) -> bool:
    """Write ``rows`` as a version, unless another writer has made that version meanwhile."""
    # Rebalancing puts a part's rows together, and splits a part too large for one task.
    placed = rows.withColumn("part", _part(parts)).hint("rebalance", "part")
    made = f"{folder}/state/new-{uuid.uuid4().hex}"
    placed.write.partitionBy("part").parquet(made)
    return move_if_free(rows.sparkSession, made, snapshot_path(folder, "state", version))


def _read(spark: SparkSession, store: str, versions: list[int]) -> DataFrame:
    """The rows that these versions set."""
    folders = [f"{snapshot_path(store, 'state', v)}/{name}" for v in versions for name in list_folder(spark, snapshot_path(store, "state", v)) if name.startswith("part=")]
    if not folders:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(*folders)


def has_range_store(spark: SparkSession, root: str) -> bool:
    return _store(spark, root) is not None


def create_range_store(spark: SparkSession, base: DataFrame, root: str, parts: int = 16) -> None:
    """Store ``base`` (range_id, list_id, start_ip, end_ip) as version 0; fails if it exists.

    Of rows with the same range_id one is kept.
    """
    if has_range_store(spark, root) or not _write(newest_rows(initial_state(base)), f"{root}/parts={parts}", parts, 0):
        raise FileExistsError(root)


def merge_changes(spark: SparkSession, root: str, changes: DataFrame) -> int:
    """Merge a change batch into the stored table; returns the first version that holds it.

    A table that holds all the changes already stays as it is, so a batch may be merged again.
    """
    store, parts = _store(spark, root)
    new = pin_frame(changes_as_state(changes))
    while True:
        versions = committed_versions(spark, store, "state")
        # Rows of version 0 are older than any change.
        earlier = _read(spark, store, versions[1:]).select("range_id", "ver_at", "ver_id").withColumn("new", F.lit(False))
        both = new.withColumn("new", F.lit(True)).unionByName(earlier, allowMissingColumns=True)
        newest = F.max_by(F.struct("new", *STATE_COLUMNS[1:]), F.struct("ver_at", "ver_id", ~F.col("new")))
        winners = pin_frame(both.groupBy("range_id").agg(newest.alias("row")).where("row.new").select("range_id", "row.*").drop("new"))
        if winners.isEmpty():
            return versions[-1]
        if _write(winners, store, parts, versions[-1] + 1):
            return versions[-1] + 1


def read_range_store(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The rows present in the stored table, as of one version: the latest now, unless one is given."""
    store, _ = _store(spark, root)
    versions = [v for v in committed_versions(spark, store, "state") if version is None or v <= version]
    first = _read(spark, store, versions[:1])
    if len(versions) == 1:
        return live_rows(first)
    changed = newest_rows(_read(spark, store, versions[1:]))
    ids = changed.select(F.col("range_id").alias("changed_id"))
    kept = first.join(ids, F.col("range_id").eqNullSafe(F.col("changed_id")), "left_anti")
    return live_rows(kept).unionByName(live_rows(changed))


def _replaced_rows(spark: SparkSession, store: str, version: int) -> DataFrame:
    """The ranges that a version set, as they were before it; those that were absent are left out."""
    ids = _read(spark, store, [version]).select(F.col("range_id").alias("set_id"))
    first = likely_members(_read(spark, store, [0]), ids.withColumnRenamed("set_id", "range_id"), "range_id")
    earlier = first.unionByName(_read(spark, store, list(range(1, version))))
    return live_rows(newest_rows(earlier.join(ids, F.col("range_id").eqNullSafe(F.col("set_id")), "left_semi")))


def exclusive_in_store(spark: SparkSession, root: str, version: int) -> DataFrame:
    """Stretches (lo, hi) that exactly one valid range covers in a version of the stored table.

    ``{root}/ends`` keeps where ranges open and close: all of them for version 0, and for each later one
    what it adds and takes away. So a new version costs a look at the ranges it sets and one sweep over
    these small rows, and no range is parsed twice. Missing versions are added first.
    """
    store, _ = _store(spark, root)
    known = set(committed_versions(spark, root, "ends"))
    for v in sorted(set(range(version + 1)) - known):
        ends = end_points(valid_ranges(live_rows(_read(spark, store, [v]))))
        if v:
            ends = ends.unionByName(end_points(valid_ranges(_replaced_rows(spark, store, v)), times=-1))
        write_snapshot(ends, root, "ends", v)
    return exclusive_from_end_points(spark.read.parquet(*[snapshot_path(root, "ends", v) for v in range(version + 1)]))
