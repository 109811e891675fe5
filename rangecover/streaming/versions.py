"""Numbered snapshots of a table written by a streaming job, one per micro-batch.

A micro-batch ``n`` reads the newest snapshot before ``n`` and writes
snapshot ``n`` in full. A batch that is run again after a restart rewrites
the same snapshot from the same inputs, so progress is exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rangecover.sources.workspace import is_written, list_folder


def snapshot_path(root: str, name: str, version: int) -> str:
    return f"{root.rstrip('/')}/{name}/v={version:010d}"


def committed_versions(spark: SparkSession, root: str, name: str) -> list[int]:
    """Versions of ``name`` whose write completed (they hold a _SUCCESS marker)."""
    folder = f"{root.rstrip('/')}/{name}"
    numbers = sorted(int(leaf[2:]) for leaf in list_folder(spark, folder) if leaf.startswith("v="))
    return [n for n in numbers if is_written(spark, snapshot_path(root, name, n))]


def latest_before(spark: SparkSession, root: str, name: str, version: int) -> int | None:
    older = [v for v in committed_versions(spark, root, name) if v < version]
    return older[-1] if older else None


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    versions = committed_versions(spark, root, name)
    if not versions:
        return None
    return spark.read.parquet(snapshot_path(root, name, versions[-1]))


def write_snapshot(df: DataFrame, root: str, name: str, version: int) -> None:
    df.write.mode("overwrite").parquet(snapshot_path(root, name, version))
