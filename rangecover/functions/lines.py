"""Column expressions for range text lines and for range validation.

A range line is ``start, end``: it is split on commas, trailing fields that
are blank after trimming are dropped, the first remaining field is the start
and the last one the end. A lone field is a one-address range, and a line
with no field left has empty start and end. Middle fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rangecover.functions.address import trim_blanks

# Error labels, checked in this order; the first that applies wins.
BAD_START = "bad_start"
BAD_END = "bad_end"
REVERSED = "reversed"

# Everything up to the last character that is neither a comma nor a blank.
# Greedy '.*' backtracks once from the end, so this is linear in the line length.
_MEANINGFUL_PREFIX = r"(?s)\A(.*[^,\x00-\x20])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_fields(value: Column | str) -> tuple[Column, Column]:
    """(start, end) text fields of a range line, trimmed, not validated."""
    kept = F.regexp_extract(_col(value), _MEANINGFUL_PREFIX, 1)
    start = trim_blanks(F.substring_index(kept, ",", 1))
    end = trim_blanks(F.substring_index(kept, ",", -1))
    return start, end


def range_error(lo: Column, hi: Column) -> Column:
    """First problem of a range whose ends are already numbers (null = invalid end)."""
    return (
        F.when(lo.isNull(), F.lit(BAD_START))
        .when(hi.isNull(), F.lit(BAD_END))
        .when(lo > hi, F.lit(REVERSED))
    )
