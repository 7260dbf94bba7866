"""64-bit perceptual hash helpers; the first bit is the most significant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 64


def hamming(a: Column, b: Column) -> Column:
    """Number of differing bits between two 64-bit hashes."""
    return F.bit_count(a.bitwiseXOR(b)).cast("int")


def similarity(hamming_col: Column) -> Column:
    return F.lit(1.0) - hamming_col.cast("double") / F.lit(float(HASH_BITS))


def max_bits_for(threshold: float) -> int:
    """Largest Hamming distance with ``1 - d/64 >= threshold``."""
    d = 0
    while d + 1 <= HASH_BITS and 1.0 - (d + 1) / HASH_BITS >= threshold - 1e-12:
        d += 1
    return d


def to_hex(h: Column) -> Column:
    """16 lower-case hex digits of the hash read as unsigned."""
    return F.lower(F.lpad(F.hex(h), 16, "0"))


def from_hex(s: Column) -> Column:
    """Two's-complement 64-bit value of 16 hex digits."""
    return F.conv(s, 16, -10).cast("long")


def to_bits(h: Column) -> Column:
    """Array of 64 ints, index 0 the most significant bit."""
    return F.transform(
        F.sequence(F.lit(HASH_BITS - 1), F.lit(0), F.lit(-1)),
        lambda i: F.call_function("shiftrightunsigned", h, i).bitwiseAND(F.lit(1)).cast("int"),
    )


def to_bit_doubles(h: Column) -> Column:
    """Array of 64 doubles 0.0/1.0, index 0 the most significant bit."""
    return F.transform(
        F.sequence(F.lit(HASH_BITS - 1), F.lit(0), F.lit(-1)),
        lambda i: F.call_function("shiftrightunsigned", h, i).bitwiseAND(F.lit(1)).cast("double"),
    )
