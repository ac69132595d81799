"""Fingerprints of documents: the k smallest hashes of their five-word shingles.

The k smallest of two fingerprints together are those of both texts together, so that
fingerprints of parts can be merged, and two of them estimate how alike their texts are,
how much of one is in the other, and how many distinct shingles there are. Everything is a
column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIZE = 128

_WORD = r"[^\x20\x09-\x0D]+"


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, size)


def fingerprint(text: str | Column, size: int = SIZE) -> Column:
    """Fingerprint of a text column, ascending ``array<long>``.

    Case is ignored. A text of fewer than five words is one shingle; a NULL or blank one
    has none and an empty fingerprint.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), F.lit(0))
    hashed = F.transform(words, lambda word: F.xxhash64(word))
    # The array of one array binds the word hashes to a name: they are worked out once.
    shingles = F.transform(
        F.array(hashed),
        lambda all_words: F.when(F.size(all_words) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(all_words) - SHINGLE_WORDS, F.lit(0))),
                lambda at: F.xxhash64(*[F.get(all_words, at + j) for j in range(SHINGLE_WORDS)]),
            )
        ),
    )
    return _smallest(F.array_distinct(F.get(shingles, F.lit(0))), size)


def merge(a: str | Column, b: str | Column, size: int = SIZE) -> Column:
    """Fingerprint of two texts, or parts of one, taken together."""
    return _smallest(F.array_union(a, b), size)


def resemblance(a: str | Column, b: str | Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have, 0 to 1.

    Two empty fingerprints are alike (1); an empty one is unlike any other (0).
    """
    both = merge(a, b, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.greatest(F.size(both), F.lit(1)))


def distinct_shingles(a: str | Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while there are fewer than ``size``."""
    greatest = F.element_at(a, -1).cast("double") + F.lit(2.0**63)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * F.lit(2.0**64) / greatest)


def containment(a: str | Column, b: str | Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1; 1 for an empty one."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    own = distinct_shingles(a, size)
    return F.when(own == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / F.greatest(own, F.lit(1.0))))


def as_text(a: str | Column) -> Column:
    """A fingerprint as hexadecimal text, 16 digits for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda value: F.lpad(F.hex(value), 16, "0")), ""))


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` in the column ``name``, which it replaces."""
    return docs.withColumn(name, fingerprint(text, size))
