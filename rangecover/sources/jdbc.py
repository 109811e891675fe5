"""Range tables in a relational database, through Spark's JDBC source.

Reads can be parallel: pass ``partitionColumn``/``lowerBound``/``upperBound``/
``numPartitions`` (or ``predicates``) as for ``spark.read.jdbc``. Writes create
the table and fail if it exists, unless another ``mode`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_range_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    start_col: str = "start_ip",
    end_col: str = "end_ip",
    predicates: list[str] | None = None,
    **options: str,
) -> DataFrame:
    """The two address columns of a database table, as (start, end)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if predicates:
        src = spark.read.jdbc(url, table, predicates=predicates, properties=dict(options))
    else:
        src = reader.options(**options).load()
    return src.select(src[start_col].alias("start"), src[end_col].alias("end"))


def write_range_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "errorifexists",
    column_types: str | None = None,
    **options: str,
) -> None:
    """Create a database table from ``df``; by default fail if it exists."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.options(**options).save()
