"""Distributed ordered scan over address positions.

Running sums, running XORs, ``lead``, ``lag`` and "last non-null" along the
address order, computed without a single-partition window.

A window ordered by address with no ``partitionBy`` sends every row to one
task. Instead each row is put in a bucket of ``2**bucket_bits`` consecutive
positions and a small per-bucket summary is built: totals, first and last
values. A window over the summary gives each bucket what it needs from the
buckets before and after it (its "carry"). The summary is joined back and a
window partitioned by bucket finishes the job. This is a two-level prefix
scan (Blelloch, 1990).

Positions must be unique within the scan keys (callers aggregate first), so
a bucket holds at most ``2**bucket_bits`` rows however skewed the input is,
and the summary holds at most ``2**(33 - bucket_bits) + 1`` rows per key.
With no keys that bound is what makes broadcasting the summary safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangecover.sources.workspace import checkpoint_root

DEFAULT_BUCKET_BITS = 20

_BUCKET = "_scan_bucket"


def pin_frame(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several later passes: each pass
    then reads the stored rows instead of recomputing the shuffles behind
    them, and a lost executor costs a re-read, not a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def sum_by_position(df: DataFrame, pos: str, sums: Sequence[str], bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """(pos, sums...) with the rows of each position added up, dealt out by bucket for ``ordered_scan``.

    One shuffle then serves the sums and the scan. Nothing is added up before it, so
    this is for rows in which no position repeats often.
    """
    placed = df.withColumn(_BUCKET, F.shiftright(pos, bucket_bits)).repartition(_BUCKET)
    return placed.groupBy(_BUCKET, pos).agg(*[F.sum(c).alias(c) for c in sums])


def _summary_name(kind: str, c: str) -> str:
    return f"_scan_{kind}_{c}"


def ordered_scan(
    df: DataFrame,
    pos: str,
    *,
    keys: Sequence[str] = (),
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    sums: Sequence[str] = (),
    xors: Sequence[str] = (),
    maxes: Sequence[str] = (),
    leads: Sequence[str] = (),
    lags: Sequence[str] = (),
    lasts: Sequence[str] = (),
    tie: str | None = None,
    pin: bool = False,
) -> DataFrame:
    """Add running and neighbour columns along ``pos`` within each key.

    For each column ``c``:
      * ``sums``  -> ``run_c``: sum of ``c`` over rows with position <= this row's
      * ``xors``  -> ``run_c``: XOR of ``c`` over the same rows
      * ``maxes`` -> ``run_c``: greatest non-null ``c`` over the same rows
      * ``leads`` -> ``next_c``: ``c`` of the next row, null after the last
      * ``lags``  -> ``prev_c``: ``c`` of the previous row, null before the first
      * ``lasts`` -> ``last_c``: latest non-null ``c`` at or before this row

    ``pos`` is a BIGINT; rows are ordered by ``pos`` then ``tie``, and that
    order must be unique within ``keys``. Without ``tie`` the positions
    themselves must be unique, which bounds a bucket to ``2**bucket_bits`` rows.

    The input feeds two branches (the summary and the main window). When it
    is itself the result of earlier shuffles, ``pin=True`` writes it once with
    a reliable checkpoint so neither branch recomputes it. The result of
    ``sum_by_position`` (with the same ``bucket_bits``) stays where it is.
    """
    keys = list(keys)
    order = F.col(pos) if tie is None else F.struct(F.col(pos), F.col(tie))
    rows = df if _BUCKET in df.columns else df.withColumn(_BUCKET, F.shiftright(F.col(pos), bucket_bits))
    if pin:
        rows = pin_frame(rows)

    aggs: list[Column] = []
    for c in sums:
        aggs.append(F.sum(c).alias(_summary_name("sum", c)))
    for c in xors:
        aggs.append(F.bit_xor(c).alias(_summary_name("xor", c)))
    for c in maxes:
        aggs.append(F.max(c).alias(_summary_name("max", c)))
    for c in leads:
        aggs.append(F.min_by(c, order).alias(_summary_name("first", c)))
    for c in lags:
        aggs.append(F.max_by(c, order).alias(_summary_name("lastrow", c)))
    for c in lasts:
        aggs.append(
            F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(
                _summary_name("lastval", c)
            )
        )
    aggs.append(F.min(pos).alias(_summary_name("first", "__pos")))

    summary = rows.groupBy(*keys, _BUCKET).agg(*aggs)
    sw = Window.partitionBy(*keys).orderBy(_BUCKET)
    before = sw.rowsBetween(Window.unboundedPreceding, -1)
    carried: list[Column] = []
    for c in sums:
        carried.append(
            F.coalesce(F.sum(_summary_name("sum", c)).over(before), F.lit(0)).alias(
                _summary_name("carry", c)
            )
        )
    for c in xors:
        carried.append(
            F.coalesce(F.bit_xor(_summary_name("xor", c)).over(before), F.lit(0)).alias(
                _summary_name("carryx", c)
            )
        )
    for c in maxes:
        carried.append(F.max(_summary_name("max", c)).over(before).alias(_summary_name("carrym", c)))
    for c in leads:
        carried.append(F.lead(_summary_name("first", c)).over(sw).alias(_summary_name("nextb", c)))
    for c in lags:
        carried.append(F.lag(_summary_name("lastrow", c)).over(sw).alias(_summary_name("prevb", c)))
    for c in lasts:
        carried.append(
            F.last(_summary_name("lastval", c), ignorenulls=True)
            .over(before)
            .alias(_summary_name("lastb", c))
        )
    summary = summary.select(*keys, _BUCKET, *carried)
    if not keys:
        # At most 2**(33 - bucket_bits) + 1 rows: a proven bound.
        summary = F.broadcast(summary)

    # A left join keeps both branches identical, so Spark reuses the shuffle of
    # ``rows`` for the summary instead of computing the input twice.
    joined = rows.join(summary, on=[*keys, _BUCKET], how="left")
    w = Window.partitionBy(*keys, _BUCKET).orderBy(pos, *([tie] if tie else []))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_in_bucket = F.lead(pos).over(w).isNull()
    first_in_bucket = F.lag(pos).over(w).isNull()

    out = joined
    for c in sums:
        out = out.withColumn(f"run_{c}", F.col(_summary_name("carry", c)) + F.sum(c).over(upto))
    for c in xors:
        out = out.withColumn(
            f"run_{c}", F.col(_summary_name("carryx", c)).bitwiseXOR(F.bit_xor(c).over(upto))
        )
    for c in maxes:
        out = out.withColumn(f"run_{c}", F.greatest(_summary_name("carrym", c), F.max(c).over(upto)))
    for c in leads:
        out = out.withColumn(
            f"next_{c}",
            F.when(last_in_bucket, F.col(_summary_name("nextb", c))).otherwise(F.lead(c).over(w)),
        )
    for c in lags:
        out = out.withColumn(
            f"prev_{c}",
            F.when(first_in_bucket, F.col(_summary_name("prevb", c))).otherwise(F.lag(c).over(w)),
        )
    for c in lasts:
        out = out.withColumn(
            f"last_{c}",
            F.coalesce(F.last(c, ignorenulls=True).over(upto), F.col(_summary_name("lastb", c))),
        )
    drop = [_BUCKET] + [c for c in out.columns if c.startswith("_scan_")]
    return out.drop(*drop)
