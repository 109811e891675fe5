"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def packed(rows: DataFrame, **extra: Column) -> DataFrame:
    """All columns of ``rows`` in one struct ``row`` beside the named working columns.

    Working columns then can't clash with whatever else the input carries.
    """
    return rows.select(F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row"), *[c.alias(k) for k, c in extra.items()])


def unpacked(rows: DataFrame, columns: list[str], **outputs: Column) -> DataFrame:
    """The packed ``columns`` again, with ``outputs`` replacing or following them."""
    new = {k.lower(): v.alias(k) for k, v in outputs.items()}
    kept = [new.pop(c.lower(), F.col(f"row.`{c}`").alias(c)) for c in columns]
    return rows.select(*kept, *new.values())
