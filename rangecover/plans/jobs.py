"""Whole range jobs: read stored ranges, remove overlaps, store the result.

A *source* or *sink* is a plain dict with a ``format``:

* ``{"format": "text", "path": ...}`` - a folder of headerless ``start, end``
  files (read) or sorted text files in a folder (write, replacing it), a single
  file with ``"single_file": True``
* ``{"format": "table", "location": ..., "start_col": ..., "end_col": ...}``
  - a Parquet table; writing creates it and fails if it exists
* ``{"format": "jdbc", "url": ..., "table": ..., **options}`` - a database
  table through Spark's JDBC source; writing creates it

Source and sink may use different formats. Without a quarantine, the first
invalid row fails the job before anything is written, as a strict loader
should; with ``quarantine=<location>`` invalid rows are written there with
their error and the rest is processed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangecover.functions.address import long_to_address
from rangecover.operators.coverage import contiguous_runs_by_value, coverage_segments, exclusive_ranges
from rangecover.operators.generate import generated_text_ranges
from rangecover.operators.ranges import keep_ordered, with_range_error
from rangecover.sources.jdbc import read_range_jdbc, write_range_jdbc
from rangecover.sources.tables import create_table, load_stored_ranges, read_stored_table
from rangecover.sources.text import read_range_text, write_range_text
from rangecover.sources.workspace import path_exists


class JobFailed(RuntimeError):
    """The job stopped before writing anything."""


# Keys of a source or sink that are not options of the database connection.
OWN_KEYS = ("format", "url", "table", "start_col", "end_col", "name", "mode", "overwrite")


def read_source(spark: SparkSession, source: dict, identified: bool = True) -> DataFrame:
    """(start, end) and, if ``identified``, whatever names a row in that store."""
    fmt = source["format"]
    if fmt == "text":
        return read_range_text(spark, source["path"], source.get("recursive", False), numbered=identified)
    if fmt == "table":
        table = read_stored_table(spark, source["location"])
        carry = tuple(c for c in source.get("carry", ("range_id",)) if c in table.columns)
        return load_stored_ranges(
            table, source.get("start_col", "start_ip"), source.get("end_col", "end_ip"), carry
        )
    if fmt == "jdbc":
        opts = {k: v for k, v in source.items() if k not in OWN_KEYS}
        return read_range_jdbc(
            spark,
            source["url"],
            source["table"],
            source.get("start_col", "start_ip"),
            source.get("end_col", "end_ip"),
            **opts,
        )
    raise ValueError(f"unknown source format {fmt!r}")


def sink_exists(spark: SparkSession, sink: dict) -> bool:
    if sink["format"] == "table":
        return path_exists(spark, sink["location"])
    return False


def write_sink(df: DataFrame, sink: dict) -> None:
    """Write (start, end) text rows ordered by ``lo`` to the sink."""
    fmt = sink["format"]
    if fmt == "text" and sink.get("single_file", False):
        write_range_text(df, sink["path"], single_file=True, order="lo")
        return
    ordered = df.orderBy("lo").select("start", "end")
    if fmt == "text":
        write_range_text(ordered, sink["path"])
    elif fmt == "table":
        create_table(ordered, sink["location"])
    elif fmt == "jdbc":
        opts = {k: v for k, v in sink.items() if k not in OWN_KEYS}
        write_range_jdbc(ordered, sink["url"], sink["table"], sink.get("mode", "errorifexists"), **opts)
    else:
        raise ValueError(f"unknown sink format {fmt!r}")


def _flagged(spark: SparkSession, sources: list[dict], identified: bool) -> DataFrame:
    """All rows of the sources with their bounds, first error and source name."""
    parts = []
    for i, src in enumerate(sources):
        rows = with_range_error(read_source(spark, src, identified), "start", "end")
        name = src.get("name", src["format"] if len(sources) == 1 else f"{src['format']}{i}")
        parts.append(rows.withColumn("source", F.lit(name)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _set_aside(spark: SparkSession, sources: list[dict], quarantine: str) -> None:
    """Write all invalid rows with what names them in their store and their first error."""
    bad = _flagged(spark, sources, identified=True).filter("error is not null")
    ident = [c for c in ("range_id", "file_path", "line_no", "value") if c in bad.columns]
    bad.select("source", *ident, "start", "end", "error").write.mode("overwrite").parquet(quarantine)


def reconcile_stores(spark: SparkSession, one: dict, other: dict, quarantine: str) -> DataFrame:
    """``start, end, only_in``: the stretches of addresses that only one of two stores covers.

    ``only_in`` is the ``name`` of that source; both need one. Invalid rows cover nothing and
    are written to ``quarantine``. Both stores go through one sweep, so neither is compared with
    the other row by row.
    """
    _set_aside(spark, [one, other], quarantine)
    valid = keep_ordered(_flagged(spark, [one, other], identified=False).select("source", "lo", "hi"))
    weights = {"in_one": (F.col("source") == one["name"]).cast("int"), "in_other": (F.col("source") == other["name"]).cast("int")}
    pieces = coverage_segments(valid, weights=weights).where("(in_one > 0) != (in_other > 0)")
    pieces = pieces.select("lo", "hi", F.when(F.col("in_one") > 0, one["name"]).otherwise(other["name"]).alias("only_in"))
    found = contiguous_runs_by_value(pieces, "only_in")
    return found.select(long_to_address("lo").alias("start"), long_to_address("hi").alias("end"), "only_in")


def run_job(
    spark: SparkSession,
    source: dict | list[dict],
    sink: dict,
    quarantine: str | None = None,
) -> None:
    """Read ranges from one or more sources, remove overlaps, store the result.

    Several sources are read together and count as one bag of ranges. The
    sink is checked before any work; without ``quarantine`` every row is
    validated by a separate pass before anything is written.
    """
    sources = source if isinstance(source, list) else [source]
    if sink_exists(spark, sink):
        raise JobFailed(f"output already exists: {sink}")
    if quarantine is None:
        first = _flagged(spark, sources, identified=False).filter("error is not null").limit(1).collect()
        if first:
            r = first[0]
            raise JobFailed(f"invalid range ({r['error']}) in {r['source']}: {r['start']!r}, {r['end']!r}")
    else:
        _set_aside(spark, sources, quarantine)
    valid = keep_ordered(_flagged(spark, sources, identified=False).select("lo", "hi"))
    ex = exclusive_ranges(valid)
    out = ex.select("lo", long_to_address("lo").alias("start"), long_to_address("hi").alias("end"))
    write_sink(out, sink)


def read_sink(spark: SparkSession, sink: dict) -> DataFrame:
    """Read back what a job stored, as (start, end)."""
    fmt = sink["format"]
    if fmt == "text":
        return read_range_text(spark, sink["path"]).select("start", "end")
    if fmt == "table":
        return read_stored_table(spark, sink["location"]).select("start", "end")
    if fmt == "jdbc":
        return read_range_jdbc(spark, sink["url"], sink["table"], "start", "end")
    raise ValueError(f"unknown sink format {fmt!r}")


def run_job_or_nothing(spark: SparkSession, source, sink: dict, quarantine: str | None = None) -> DataFrame:
    """Run the job and read its output back; an empty result when the job fails."""
    try:
        run_job(spark, source, sink, quarantine)
    except JobFailed:
        return spark.createDataFrame([], "start string, end string")
    return read_sink(spark, sink)


def store_ranges(df: DataFrame, target: dict, overwrite: bool = False) -> None:
    """Store (start_ip, end_ip) rows as the input of a later job.

    Text targets get many ``start, end`` files; table and database targets
    get a new table. Existing input is only replaced when ``overwrite`` is set.
    """
    fmt = target["format"]
    mode = "overwrite" if overwrite else "errorifexists"
    if fmt == "text":
        write_range_text(df, target["path"], single_file=False, mode=mode, start="start_ip", end="end_ip")
    elif fmt == "table":
        df.write.mode(mode).parquet(target["location"])
    elif fmt == "jdbc":
        opts = {k: v for k, v in target.items() if k not in OWN_KEYS}
        write_range_jdbc(df, target["url"], target["table"], mode, **opts)
    else:
        raise ValueError(f"unknown target format {fmt!r}")


def generate_and_run(
    spark: SparkSession,
    n: int,
    seed: int,
    source: dict,
    sink: dict,
    max_len: int = 1 << 16,
    quarantine: str | None = None,
) -> None:
    """Generate ``n`` ranges, store them at ``source``, then run the job on the stored copy.

    The job reads what was stored, not the generated DataFrame, so the run
    covers the store's own reading and writing. ``source["overwrite"]`` must
    be true to replace existing input.
    """
    store_ranges(generated_text_ranges(spark, n, seed, max_len), source, bool(source.get("overwrite", False)))
    run_job(spark, source, sink, quarantine)
