"""Arrow batches as plain Python values, for operators that work on raw text in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return column.fill_null("").cast(pa.binary()).to_pylist()


def groups(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items of at most ``most`` in sum, or of a single larger item."""
    begin = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield begin, i
            begin, total = i, 0
        total += size
    if begin < len(sizes):
        yield begin, len(sizes)
