"""Mergeable bottom-k fingerprints of documents.

A sketch holds the ``k`` smallest distinct hashes of a text's five-word
shingles, in order. It estimates how alike two texts are, how much of one the
other holds and how many distinct shingles there are. Sketches of parts of a
text or corpus merge into the sketch of the whole. All functions build column
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 256
HASH_BITS = 48


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), F.lit(1), F.lit(k))


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of a text, an ``array<bigint>``.

    Words are lower-cased runs without white space. A text with one to four
    words is one shingle; a NULL or empty text has an empty sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda word: word != "")

    def hashes(w: Column) -> Column:
        last = F.size(w) - SHINGLE_WORDS
        windows = F.transform(F.sequence(F.lit(0), last), lambda i: _hash(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))))
        return F.when(last >= 0, windows).when(F.size(w) > 0, F.array(_hash(w))).otherwise(F.array().cast("array<bigint>"))

    return _smallest(_let(words, hashes), k)


def _hash(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 64 - HASH_BITS)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of two parts taken together."""
    return _smallest(F.concat(a, b), k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of all distinct shingles that both texts have, 0 to 1; two empty texts are alike."""
    both = F.array_intersect(a, b)
    return _let(merge(a, b, k), lambda union: F.when(F.size(union) == 0, 1.0).otherwise(F.size(F.array_intersect(union, both)) / F.size(union)))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * float(1 << HASH_BITS) / (F.element_at(a, -1) + 1))


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's distinct shingles that the second has, 0 to 1; an empty text is held by any."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as Base64 of its hashes, six bytes each."""
    digits = F.transform(a, lambda value: F.lpad(F.hex(value), HASH_BITS // 4, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))
