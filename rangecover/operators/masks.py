"""Which members of a small dimension (lists, kinds) cover each address.

Each dimension member gets a rank; member ``r`` owns bit ``r % 62`` of mask
word ``r // 62``. Ranges are first merged per member into disjoint blocks, so
a member contributes its bit at most once at any address. Every block start and
end flips its bit, so the running XOR is exactly the set of members covering each
address, and the usual distributed scan computes it. Unlike a sum, it can't
overflow, in whatever order the flips are put together.

The number of words is sized from the dimension's row count, a one-number
aggregate, so the mask schema fits the data without a fixed cap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangecover.operators.coverage import boundaries, covered_blocks, segments_from_boundaries
from rangecover.operators.scan import DEFAULT_BUCKET_BITS

BITS_PER_WORD = 62


def rank_members(dim: DataFrame, key: str, order: Sequence[Column | str]) -> tuple[DataFrame, int]:
    """(key, rank) with ranks 0.. in ``order``; also returns the member count.

    The ranking window has no partition: it runs over the dimension only. How
    the ranks are joined is left to Spark, which knows their size.
    """
    members = dim.select(key, *[c for c in order if isinstance(c, str) and c != key]).dropDuplicates([key])
    count = members.count()
    ranked = members.select(
        key, (F.row_number().over(Window.orderBy(*order)) - 1).cast("long").alias("rank")
    )
    return ranked, count


def word_count(members: int) -> int:
    return max(1, -(-members // BITS_PER_WORD))


def mask_segments(
    ranges: DataFrame,
    key: str,
    ranked: DataFrame,
    words: int,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Segments (lo, hi, m0..m{words-1}) of the address space with member masks.

    ``ranges`` has lo, hi and ``key``; members missing from ``ranked`` are left out.
    """
    blocks = covered_blocks(ranges.select(key, "lo", "hi"), keys=[key], bucket_bits=bucket_bits)
    blocks = blocks.join(ranked, key, "inner")
    masks = {
        f"m{w}": F.when(
            F.floor(F.col("rank") / BITS_PER_WORD) == w,
            _power_of_two(F.col("rank") % BITS_PER_WORD),
        ).otherwise(F.lit(0).cast("long"))
        for w in range(words)
    }
    marked = blocks.select("lo", "hi", *[bit.alias(m) for m, bit in masks.items()])
    segs = segments_from_boundaries(boundaries(marked, owners=list(masks), bucket_bits=bucket_bits))
    return segs.select("lo", "hi", *[F.col(f"owner_{m}").alias(m) for m in masks])


def _power_of_two(k: Column) -> Column:
    """2**k as BIGINT for a column k in 0..62 (exact: powers of two are exact doubles)."""
    return F.pow(F.lit(2), k).cast("long")


def _bits_set(m: Column) -> Column:
    return F.filter(
        F.sequence(F.lit(0), F.lit(BITS_PER_WORD - 1)),
        lambda i: m.bitwiseAND(_power_of_two(i)) != 0,
    )


def _offset(w: int):
    return lambda i: (i + F.lit(w * BITS_PER_WORD)).cast("long")


def any_member(words: int) -> Column:
    cond = F.lit(False)
    for w in range(words):
        cond = cond | (F.col(f"m{w}") != 0)
    return cond


def mask_ranks(words: int) -> Column:
    """Array of the ranks whose bits are set, ascending."""
    parts = []
    for w in range(words):
        parts.append(F.transform(_bits_set(F.col(f"m{w}")), _offset(w)))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def lowest_rank(words: int) -> Column:
    """Smallest set rank, or null for an empty mask."""
    out: Column | None = None
    for w in reversed(range(words)):
        m = F.col(f"m{w}")
        low = F.length(F.bin(m.bitwiseAND(-m))) - 1 + F.lit(w * BITS_PER_WORD)
        here = F.when(m != 0, low.cast("long"))
        out = here if out is None else F.coalesce(here, out)
    return out
