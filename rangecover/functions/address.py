"""Column expressions for IPv4 address text.

Everything here is a plain Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.

An address is accepted when, after trimming characters U+0000 to U+0020 at
both ends, it is exactly four dot-separated groups of ASCII digits, each of
decimal value 0 to 255. Leading zeros are allowed in any number. Its number is
``a*2^24 + b*2^16 + c*2^8 + d``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest address and the first position past the address space.
MAX_ADDRESS = 4294967295
SPACE_END = 4294967296

# The characters trimmed from both ends of an address or a text field:
# every code point from U+0000 to U+0020.
BLANKS = "".join(chr(i) for i in range(0x21))

# The shape of an address: four dot-separated groups of ASCII digits, anchored
# with \A and \z so a final newline is not accepted. Group values are checked
# numerically, which is cheaper than spelling 0-255 out in the pattern.
ADDRESS_SHAPE = r"\A[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends (Spark's ``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(BLANKS))


def address_to_long(c: Column | str) -> Column:
    """The number of a valid address as BIGINT, or null when it is not valid.

    A group with more digits than a BIGINT holds fails the cast and so the
    check; leading zeros never overflow.
    """
    t = trim_blanks(c)
    parts = F.split(t, r"\.")
    octets = [F.get(parts, i).try_cast("long") for i in range(4)]
    valid = t.rlike(ADDRESS_SHAPE)
    for o in octets:
        valid = valid & o.isNotNull() & (o <= F.lit(255))
    number = (
        F.shiftleft(octets[0], 24)
        + F.shiftleft(octets[1], 16)
        + F.shiftleft(octets[2], 8)
        + octets[3]
    )
    return F.when(valid, number)


def _in_space(n: Column) -> Column:
    return (n >= F.lit(0)) & (n <= F.lit(MAX_ADDRESS))


def long_to_address(c: Column | str) -> Column:
    """Canonical dotted quad of a number, null outside 0..4294967295."""
    n = _col(c).cast("long")
    quad = F.concat_ws(
        ".",
        *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)],
    )
    return F.when(_in_space(n), quad)


def long_to_padded(c: Column | str) -> Column:
    """Dotted quad with three digits per group, which sorts as text in address order."""
    n = _col(c).cast("long")
    groups = [F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("int") for s in (24, 16, 8, 0)]
    return F.when(_in_space(n), F.format_string("%03d.%03d.%03d.%03d", *groups))
