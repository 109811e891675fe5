"""Removal of line passages that already stood earlier in the corpus.

Three consecutive lines make a window. A window whose lines also stand
together at an earlier place is boilerplate or a copied passage, and all its
lines go; single common lines stay. Everything is built-in DataFrame
functions: only hashes and positions are shuffled, repeated windows are
aggregated before they move, and a window that every document has is an
ordinary skewed join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangecover.llm.columns import packed, unpacked

WINDOW = 3


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without lines in a three-line window that stands earlier, plus ``n_lines``, ``n_removed``.

    Lines are separated by newlines and compared without outer blanks; blank
    lines belong to no window and stay. Earlier means a smaller id, or a
    smaller position in the same text. Null texts stay null, with no lines,
    and texts of fewer than three filled lines stay as they are. A null id
    sorts first. Rows equal in id and text are one document delivered again
    and get one treatment; other rows of one id are told apart by their text.
    Input columns named like the two new ones are replaced.
    """
    text = F.col(f"`{text_col}`")
    key = {"id": F.col(f"`{id_col}`"), "version": F.hash(text)}
    windows = docs.select(*[c.alias(k) for k, c in key.items()], F.inline(_windows(text)))
    place = F.struct("id", "version", "at")
    first = windows.groupBy("h", "g").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = windows.join(first, ["h", "g"]).where(place != F.col("first"))
    covered = later.groupBy("id", "version").agg(F.collect_set("at").alias("starts"))
    covered = covered.select(F.col("id").alias("of"), F.col("version").alias("of_version"), "starts")

    rows = packed(docs, **key)
    rows = rows.join(covered, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
    lines = F.split(F.col(f"row.`{text_col}`"), "\n", -1)
    rows = rows.select("row", "starts", lines.alias("lines"))
    rows = rows.withColumn("kept", F.when(F.col("starts").isNotNull(), F.expr(_KEPT)))
    text = F.when(F.col("kept").isNull(), F.col(f"row.`{text_col}`")).otherwise(F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n"))
    count = F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines"))
    removed = F.when(F.col("kept").isNull(), 0).otherwise(count - F.size("kept"))
    return unpacked(rows, docs.columns, **{text_col: text, "n_lines": count, "n_removed": removed})


#: Positions of filled lines, given an array column ``lines``.
_FILLED = "filter(sequence(0, size(lines) - 1), i -> trim(BOTH ' \\t\\r' FROM lines[i]) != '')"

#: Positions of the lines that stay: all but those that the windows in ``starts`` cover.
_KEPT = f"""
    transform(array({_FILLED}), filled -> array_except(
        sequence(0, size(lines) - 1),
        flatten(transform(starts, s -> slice(filled, s + 1, {WINDOW})))))[0]
"""


def _windows(text: Column) -> Column:
    """An array of ``h, g, at``: two hashes of each window and its place among the filled lines."""
    filled = F.filter(F.transform(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(" \t\r"))), lambda x: x != "")

    def window(lines: Column) -> Column:
        starts = F.when(F.size(lines) >= WINDOW, F.sequence(F.lit(0), F.size(lines) - WINDOW)).otherwise(F.array().cast("array<int>"))

        def hashed(i: Column) -> Column:
            three = [F.get(lines, i + k) for k in range(WINDOW)]
            return F.struct(F.xxhash64(*three).alias("h"), F.hash(*three).alias("g"), i.alias("at"))

        return F.transform(starts, hashed)

    # The one-element array binds the filled lines once instead of once for each use.
    return F.flatten(F.transform(F.array(filled), window))
