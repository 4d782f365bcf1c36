"""128-bit set signatures that give an upper bound on the overlap of two sets in a few integer operations.

Each token flips one bit, so the Hamming distance between two bitmaps is at most the size of their sets'
symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020). The filter has no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    least,
    lit,
    pmod,
    shiftright,
    struct,
)

_BITMAP_FIELDS = ("low", "high")


def build_token_bitmap(tokens: Column | str) -> Column:
    """Build the bitmap for an array of distinct tokens."""

    def build_half(index: int) -> Column:
        def flip_bit(bits: Column, token: Column) -> Column:
            position = pmod(F.hash(token), 128)
            is_in_half = (shiftright(position, 6) == index).cast("long")
            return bits.bitwiseXOR(
                call_function("shiftleft", is_in_half, position % 64)
            )

        return aggregate(tokens, lit(0).cast("long"), flip_bit)

    return struct(
        *[build_half(index).alias(name) for index, name in enumerate(_BITMAP_FIELDS)]
    )


def overlap_upper_bound(a: str, b: str) -> Column:
    """Return an upper bound on the intersection size, using the `size` and `bitmap` columns of aliases `a` and `b`."""
    low, high = (
        bit_count(col(f"{a}.bitmap.{half}").bitwiseXOR(col(f"{b}.bitmap.{half}")))
        for half in _BITMAP_FIELDS
    )
    size_a = col(f"{a}.size")
    size_b = col(f"{b}.size")
    return least(size_a, size_b, shiftright(size_a + size_b - low - high, 1))
