"""Bottom-k sketches of documents, as Spark column expressions.

A sketch is the sorted array of the ``k`` least distinct hashes of a text's
word shingles.  Sketches of parts merge into the sketch of the whole, and two
sketches tell how alike their texts are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 128
SHINGLE = 5


def sketch(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The sketch of a text.

    Words are what stands between white space, in lower case.  A text of
    fewer than ``shingle`` words is one shingle; a null, empty or blank text
    has the empty sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def hashes(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - (shingle - 1), F.least(F.size(w), F.lit(1))))
        return F.transform(starts, lambda first, at: F.xxhash64(first, *[F.get(w, at + k) for k in range(1, shingle)]))

    # The one-element array lets the words be split once and used many times.
    return F.get(F.transform(F.array(words), lambda w: least(hashes(w), size)), F.lit(0))


def least(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together, from their sketches."""
    return least(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of both texts that they have in common; 1 for two empty ones."""
    both = F.size(F.array_intersect(merge(a, b, size), F.array_intersect(a, b)))
    all_of = F.size(merge(a, b, size))
    return F.when(all_of == 0, 1.0).otherwise(both / all_of)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 for an empty first one."""
    top = F.when(F.size(b) < size, F.lit((1 << 63) - 1)).otherwise(F.array_max(b))
    known = F.filter(a, lambda h: h <= top)
    return F.when(F.size(a) == 0, 1.0).when(F.size(known) == 0, 0.0).otherwise(F.size(F.array_intersect(known, b)) / F.size(known))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.array_max(a).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def written(a: Column) -> Column:
    """A sketch as text: 16 hex digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
