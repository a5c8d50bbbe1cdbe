"""Document fingerprints by one-permutation MinHash.

Each shingle of five words is hashed once. The hash names a bin, and each bin
keeps its smallest hash. An empty bin copies a filled one, which it finds by
a walk of its own, the same for every text. Eight bits of each bin are kept;
likeness corrects for bins that agree by chance.

Everything is DataFrame expressions. Texts with fewer than five words are one
shingle. Texts without words, and nulls, share the fingerprint of zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
#: Filled bins are looked for one by one so many times, then in the whole walk.
QUICK_TRIES = 6


def _walk(at: Column, step) -> Column:
    """The bin that an empty bin tries at a step. Odd strides reach all bins."""
    stride = F.pmod(F.xxhash64(at), F.lit(BINS // 2)) * 2 + 1
    return F.pmod(at + stride * step, F.lit(BINS)).cast("int")


def _let(value: Column, use) -> Column:
    """`use` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingles(words: Column) -> Column:
    n = F.size(words)
    several = F.transform(F.sequence(F.lit(0), n - SHINGLE), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))
    return F.when(n >= SHINGLE, several).otherwise(F.array(F.xxhash64(words)))


def _least(ordered: Column) -> Column:
    """The first hash of each bin in sorted hashes, by bin."""
    bin_of = lambda x: F.shiftrightunsigned(x, 64 - BIN_BITS).cast("int")
    first = F.filter(ordered, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(ordered, i - 1))))
    return _let(first, lambda x: F.map_from_arrays(F.transform(x, bin_of), F.transform(x, lambda h: h.bitwiseAND(F.lit(255)))))


def _digits(bins: Column) -> Column:
    """Two hexadecimal digits for each bin; null bins copy filled ones."""
    later = F.sequence(F.lit(QUICK_TRIES + 1), F.lit(BINS))
    filled = lambda i: F.coalesce(
        F.get(bins, i),
        *[F.get(bins, _walk(i, k)) for k in range(1, QUICK_TRIES + 1)],
        F.get(F.filter(F.transform(later, lambda k: F.get(bins, _walk(i, k))), lambda x: x.isNotNull()), F.lit(0)),
    )
    return F.lower(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substring(F.hex(filled(i) + 256), 2, 2)), ""))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: two hexadecimal digits a bin."""
    split = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[ \t\n\x0B\f\r]+")
    words = F.transform(F.filter(split, lambda w: w != ""), lambda w: F.xxhash64(w))
    every = F.sequence(F.lit(0), F.lit(BINS - 1))
    dense = lambda least: F.transform(every, lambda i: F.try_element_at(least, i))
    of = lambda w: _let(F.sort_array(_shingles(w)), lambda s: _let(_least(s), lambda m: _let(dense(m), _digits)))
    return _let(words, lambda w: F.when(F.size(w) > 0, of(w)).otherwise("0" * (2 * BINS)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two fingerprints, 0 to 1. Bins
    of different texts agree by chance once in 256."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(2 * BINS - 1), F.lit(2)), lambda i: F.substr(a, i, F.lit(2)) == F.substr(b, i, F.lit(2)))) / BINS
    return F.greatest(F.lit(0.0), (same - 1 / 256) / (1 - 1 / 256))
