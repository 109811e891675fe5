"""Range-table conversions: validate, encode, decode and normalise.

A range table has a start and an end address column (text, both ends
inclusive). The working form adds ``lo`` and ``hi`` as BIGINT. Every other
column passes through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangecover.functions.address import (
    address_to_long,
    long_to_address,
    long_to_padded,
)
from rangecover.functions.lines import range_error


def evaluate_once(df: DataFrame, *names: str) -> DataFrame:
    """The same rows, with the named columns last and computed once each.

    Spark merges a column's expression into whatever uses it and pushes filters
    below it, so an address would be parsed again for every use. Passing the
    values through a one-element ``inline`` makes them new columns that neither
    merging nor pushing can cross.
    """
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.inline(F.array(F.struct(*names))))


def encode_ranges(
    df: DataFrame, start: str = "start_ip", end: str = "end_ip", lo: str = "lo", hi: str = "hi"
) -> DataFrame:
    """Add integer bounds; an invalid or null end gives null. Reversed rows stay reversed."""
    bounds = df.withColumn(lo, address_to_long(start)).withColumn(hi, address_to_long(end))
    return evaluate_once(bounds, lo, hi)


def decode_ranges(
    df: DataFrame, lo: str = "lo", hi: str = "hi", start: str = "start", end: str = "end"
) -> DataFrame:
    """Add canonical dotted-quad text for integer bounds (null outside the address space)."""
    return df.withColumn(start, long_to_address(lo)).withColumn(end, long_to_address(hi))


def normalize_ranges(
    df: DataFrame,
    style: str = "canonical",
    start: str = "start_ip",
    end: str = "end_ip",
    out_start: str = "start",
    out_end: str = "end",
) -> DataFrame:
    """Rewrite both ends in one spelling: 'canonical' (10.0.0.24) or 'padded' (010.000.000.024)."""
    fmt = {"canonical": long_to_address, "padded": long_to_padded}.get(style)
    if fmt is None:
        raise ValueError(f"unknown style {style!r}; use 'canonical' or 'padded'")
    return df.withColumn(out_start, fmt(address_to_long(start))).withColumn(
        out_end, fmt(address_to_long(end))
    )


def with_range_error(
    df: DataFrame, start: str = "start_ip", end: str = "end_ip", error: str = "error"
) -> DataFrame:
    """Add lo, hi and the first problem of each row: bad_start, bad_end, reversed or null."""
    out = encode_ranges(df, start, end)
    return out.withColumn(error, range_error(F.col("lo"), F.col("hi")))


def valid_ranges(df: DataFrame, start: str = "start_ip", end: str = "end_ip") -> DataFrame:
    """Rows whose ends are both valid and in order, with ``lo`` and ``hi`` added.

    Each address is parsed once per row, and the scan reads only the two
    address columns plus whatever the caller keeps.
    """
    return keep_ordered(encode_ranges(df, start, end))


def keep_ordered(df: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Keep rows with non-null ``lo <= hi``."""
    return df.filter(F.col(lo) <= F.col(hi))


def validate_ranges(
    df: DataFrame, start: str = "start_ip", end: str = "end_ip", on_error: str = "fail"
) -> DataFrame:
    """Check both ends of every row.

    ``on_error='fail'`` makes the job fail on the first invalid row when it
    runs; the check sits in a filter so that Catalyst cannot prune it away.
    ``on_error='flag'`` adds ``lo``, ``hi`` and an ``error`` column instead.
    """
    flagged = with_range_error(df, start, end)
    if on_error == "flag":
        return flagged
    if on_error != "fail":
        raise ValueError(f"unknown on_error {on_error!r}; use 'fail' or 'flag'")
    message = F.concat(
        F.lit("invalid range ("),
        F.col("error"),
        F.lit("): "),
        F.coalesce(F.col(start), F.lit("<null>")),
        F.lit(" - "),
        F.coalesce(F.col(end), F.lit("<null>")),
    )
    return flagged.filter(
        F.when(F.col("error").isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    ).drop("error")
