"""Dimensions numbered in order of first appearance, and lookups into them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from mazorca.functions.text import format_key
from mazorca.operators.ordering import DEFAULT_BUCKET, sequence_ids


def first_seen_keys(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str],
                    id_col: str, prefix: str | None = None, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Distinct ``key_cols`` values numbered 1..n by their first row in source order.

    ``order_cols`` is (file, line) or (file, line, ...): the first row of each member is
    found by one aggregate, and members are numbered like fact rows, inside buckets of
    (file, block of ``bucket_size`` lines) with offsets from the bucket counts, so no
    single task sorts the whole dimension. Nulls form a member of their own. With
    ``prefix`` the key is rendered as text, e.g. ``P001``.
    """
    first = df.groupBy(*key_cols).agg(F.min(F.struct(*order_cols)).alias("_first"))
    buckets = [F.col("_first")[order_cols[0]], F.floor(F.col("_first")[order_cols[1]] / F.lit(bucket_size))]
    numbered = sequence_ids(first, buckets, [F.col("_first")], "_n")
    key = format_key(prefix, F.col("_n")) if prefix else F.col("_n").cast("int")
    return numbered.select(key.alias(id_col), *key_cols)


def lookup(fact: DataFrame, dim: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``dim`` onto ``fact`` by ``keys`` with null-safe equality (null matches null).

    The join strategy is left to adaptive execution: dimensions are broadcast when their
    measured size is small, and otherwise joined with a skew-aware shuffle join.
    """
    renamed = dim
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_dim_{k}")
    cond = None
    for k in keys:
        c = fact[k].eqNullSafe(renamed[f"_dim_{k}"])
        cond = c if cond is None else cond & c
    return fact.join(renamed, cond, how).drop(*[f"_dim_{k}" for k in keys])
