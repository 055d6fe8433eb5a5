"""Document fingerprints by one-permutation MinHash, in Spark's own expressions.

Each shingle of words is hashed once.  The top bits of the hash choose one of
``BINS`` bins, and a bin keeps its smallest hash.  An empty bin borrows from a
filled one that depends only on the empty bin and on which bins are filled, so
that two texts agree on a borrowed bin as often as they are alike.  Only the
lowest ``BITS`` bits of every bin are stored; the share of bins that agree by
chance is taken out of the likeness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 256
BITS = 4
PROBES = 4
_BIN_SHIFT = 55
_EMPTY = (1 << _BIN_SHIFT) - 1
_WHITE_SPACE = " \t\n\r\f\v"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _bin_of(value: Column) -> Column:
    return F.shiftright(value, _BIN_SHIFT)


def _is_empty(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_EMPTY)) == _EMPTY


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """A 63-bit hash of every run of ``words`` lower-cased words; one hash for a shorter text, none without words."""
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(_let(
        F.split(trimmed, r"\s+"),
        lambda tokens: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(tokens) - (words - 1), F.lit(1))),
            lambda i: F.xxhash64(F.slice(tokens, i, words)).bitwiseAND(F.lit((1 << 63) - 1)))))


def bin_minima(hashes: Column) -> Column:
    """The smallest hash of each bin, in bin order; an empty bin holds its largest possible value."""
    ceilings = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)),
                           lambda b: F.shiftleft(b.cast("long"), _BIN_SHIFT).bitwiseOR(F.lit(_EMPTY)))
    return _let(F.sort_array(F.concat(hashes, ceilings)), lambda ordered: F.filter(
        ordered, lambda x, i: (i == 0) | (_bin_of(x) != _bin_of(F.get(ordered, i - 1)))))


def densify(minima: Column) -> Column:
    """Fills each empty bin from a filled one chosen by hashing the empty bin's number.

    A few hashed probes find a filled bin in most texts.  Where they all miss,
    the filled bin with the smallest hash together with the empty one is taken.
    The borrowed hash is mixed with the empty bin's number, so that the low bits
    of a short text's many borrowed bins stay independent.
    """

    def fill(bins: Column, filled: Column) -> Column:
        def borrowed(i: Column) -> Column:
            probes = [F.get(bins, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(PROBES)]
            last = F.array_min(F.transform(filled, lambda y: F.struct(F.xxhash64(i, _bin_of(y)).alias("h"), y.alias("y"))))
            return F.xxhash64(F.coalesce(*(F.when(~_is_empty(p), p) for p in probes), last["y"]), i)

        return F.transform(bins, lambda x, i: F.when(_is_empty(x), borrowed(i)).otherwise(x))

    return _let(minima, lambda bins: _let(F.filter(bins, lambda x: ~_is_empty(x)), lambda filled: fill(bins, filled)))


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The packed fingerprint of a text: ``BINS * BITS / 64`` 64-bit numbers.

    Null and empty texts share one fingerprint; equal texts have equal ones.
    """
    per_word = 64 // BITS
    return _let(densify(bin_minima(shingle_hashes(text, words))), lambda bins: F.transform(
        F.sequence(F.lit(0), F.lit(BINS // per_word - 1)),
        lambda w: F.aggregate(F.slice(bins, w * per_word + 1, per_word), F.lit(0).cast("long"),
                              lambda packed, x: F.shiftleft(packed, BITS).bitwiseOR(
                                  x.bitwiseAND(F.lit((1 << BITS) - 1))))))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common shingles, 0 to 1, from two packed fingerprints."""
    ones = sum(1 << (BITS * i) for i in range(64 // BITS))

    def unequal(x: Column) -> Column:
        spread = x
        for shift in range(1, BITS):
            spread = spread.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(spread.bitwiseAND(F.lit(ones)))

    differing = F.aggregate(F.zip_with(left, right, lambda a, b: unequal(a.bitwiseXOR(b))), F.lit(0),
                            lambda total, n: total + n)
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), (1 - differing / BINS - chance) / (1 - chance))


def as_hex(packed: Column) -> Column:
    """A packed fingerprint as lower-case hexadecimal text."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")
