"""Seeded random draws that do not depend on partitioning.

Each draw hashes ``(seed, salt, row key)`` with Spark's built-in 64-bit xxHash,
so a rerun with the same seed gives the same value for the same row, however
the data is split, retried or re-read.  Use a distinct salt per drawn value so
that draws of different columns are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def draw_unit(seed: int, salt: str, key: Column) -> Column:
    """A uniform double in [0, 1) from the top 53 bits of the row's hash."""
    h = F.xxhash64(F.lit(int(seed)).cast("long"), F.lit(salt), key)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def draw_int(seed: int, salt: str, key: Column, low: int, high: int) -> Column:
    """A uniform integer in [low, high], both bounds included."""
    span = high - low + 1
    return (F.lit(low) + F.floor(draw_unit(seed, salt, key) * span)).cast("int")


def pick(seed: int, salt: str, key: Column, choices: list[str]) -> Column:
    """One of ``choices``, each with equal probability."""
    return F.element_at(F.array(*[F.lit(c) for c in choices]), draw_int(seed, salt, key, 1, len(choices)))
