"""A small filter in front of a join with few of a large table's keys.

A join moves the whole large table, even if hardly any row of it has a partner. A bitmap
of the hashed keys has a fixed size, so every task can have it and drop most rows before
the join moves them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap: 8 MB, in which 2 million keys let 3% of the other rows pass.
BITS = 1 << 26


def likely_members(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """All ``rows`` whose ``key`` is among ``members``, and a few others; nulls count as a key."""
    bit = F.pmod(F.xxhash64(key), F.lit(BITS)) + 1
    bits = members.select(bit.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_piece"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits"))
    placed = rows.select("*", F.bitmap_bucket_number(bit).alias("_piece"), F.bitmap_bit_position(bit).alias("_at"))
    byte = "cast(conv(hex(substring(_bits, cast(_at div 8 as int) + 1, 1)), 16, 10) as bigint)"
    found = placed.join(F.broadcast(bits), "_piece").where(f"getbit({byte}, cast(_at % 8 as int)) = 1")
    return found.select(*rows.columns)
