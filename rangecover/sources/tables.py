"""Stored tables: the project's Parquet tables and path-based range tables.

A "stored table" here is a Parquet folder at a location the caller names
(on a cluster, a shared file system or object store). Creating one fails when
the location already holds a table, like ``CREATE TABLE`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def load_stored_ranges(
    table: DataFrame,
    start_col: str = "start_ip",
    end_col: str = "end_ip",
    carry: tuple[str, ...] = ("range_id",),
) -> DataFrame:
    """The two address columns of a stored range table, by name, as (start, end).

    Values are kept byte for byte (spaces, zeros and nulls included); only the
    ``carry`` columns come along, so the scan reads nothing else.
    """
    return table.select(*carry, table[start_col].alias("start"), table[end_col].alias("end"))


def create_table(df: DataFrame, location: str) -> None:
    """Write ``df`` as a new Parquet table; fails, changing nothing, if it exists."""
    df.write.mode("errorifexists").parquet(location)


def read_stored_table(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location)
