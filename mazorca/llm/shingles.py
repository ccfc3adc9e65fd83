"""Words and hashed word sequences as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"


def words(text: Column) -> Column:
    """The lower-cased words of a text: runs of letters, digits and anything beyond ASCII. A
    null text has none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def hashes(word_list: Column, size: int) -> Column:
    """Hashes of all sequences of ``size`` words, in order; fewer words give an empty array."""
    several = F.transform(F.sequence(F.lit(0), F.size(word_list) - size),
                          lambda i: F.xxhash64(*[F.get(word_list, i + j) for j in range(size)]))
    return F.when(F.size(word_list) >= size, several).otherwise(F.array().cast("array<bigint>"))
