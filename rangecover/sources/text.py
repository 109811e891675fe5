"""Range text files: headerless ``start, end`` lines.

Reading can add each line's source file and 1-based line number. Spark's text
reader gives neither order nor numbers across tasks, so the number is
rebuilt from the byte offset of the split a line was read from and the
line's place inside that split: within one task the rows of a split are
consecutive, and the splits of a file are ordered by offset. A small
per-split summary turns that into file-wide numbers, so a huge file is still
read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangecover.functions.lines import line_fields
from rangecover.operators.ranges import evaluate_once
from rangecover.sources.workspace import listing_in_few_tasks

#: Width of the stretches of addresses whose lines are joined before a single file is written.
PIECE_BITS = 16


def read_lines(spark: SparkSession, path: str, recursive: bool = False, numbered: bool = False) -> DataFrame:
    """([file_path, line_no, ]value[, partition columns]) for every line under ``path``.

    Numbering reads the text twice and joins, so ask for it only to name lines.

    Lines end at ``\\n`` only, so a carriage return stays in the value.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    with listing_in_few_tasks(spark):
        lines = reader.text(path)
    return number_lines(lines) if numbered else lines


def number_lines(raw: DataFrame) -> DataFrame:
    """Add file_path and line_no to the rows of a text scan (batch or micro-batch).

    ``raw`` must be the scan itself (``value`` plus partition columns), so
    that each row still knows the file split it was read from.
    """
    extra = [c for c in raw.columns if c != "value"]
    tagged = raw.select(
        F.input_file_name().alias("file_path"),
        F.input_file_block_start().alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
        *extra,
    )
    splits = tagged.groupBy("file_path", "_split").agg(
        F.min("_row").alias("_first"), F.count("*").alias("_n")
    )
    w = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_path", "_split", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")
    )
    numbered = tagged.join(splits, ["file_path", "_split"])
    line_no = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int")
    return numbered.select("file_path", line_no.alias("line_no"), "value", *extra)


def parse_range_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the trimmed ``start`` and ``end`` fields of each line (not validated)."""
    start, end = line_fields(value)
    return evaluate_once(lines.withColumn("start", start).withColumn("end", end), "start", "end")


def read_range_text(spark: SparkSession, path: str, recursive: bool = False, numbered: bool = False) -> DataFrame:
    """([file_path, line_no, ]value, start, end) for every line of a file or folder."""
    return parse_range_lines(read_lines(spark, path, recursive, numbered))


def _line(start: str, end: str) -> Column:
    return F.concat_ws(", ", F.col(start), F.col(end))


def format_range_lines(df: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    return df.select(_line(start, end).alias("value"))


def write_range_text(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    mode: str = "overwrite",
    start: str = "start",
    end: str = "end",
    order: str | None = None,
) -> None:
    """Write ``start, end`` lines (comma and one space, no header, no quoting).

    Every task writes its own file, or one task a single one with
    ``single_file``. The lines of each file are sorted by column ``order``, a BIGINT.
    Lines for a single file are joined into sorted pieces first, by all tasks, so the
    one that writes it sorts 65,536 pieces of addresses at most, not single lines.
    """
    if single_file and order:
        line = F.struct(F.col(order).alias("at"), _line(start, end).alias("line"))
        pieces = df.groupBy(F.shiftright(order, PIECE_BITS).alias("piece")).agg(F.array_sort(F.collect_list(line)).alias("lines"))
        pieces = pieces.select("piece", F.array_join("lines.line", "\n").alias("value"))
        lines = pieces.repartition(1).sortWithinPartitions("piece").select("value")
    else:
        df = df.coalesce(1) if single_file else df
        lines = format_range_lines(df.sortWithinPartitions(order) if order else df, start, end)
    lines.write.mode(mode).option("lineSep", "\n").text(path)
