"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from mazorca.llm.tables import cut_lineage


def _with_smallest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Each edge (u, v) beside the smallest node next to u, u itself included."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    kept = edges.filter(F.col("v") < F.col("u")) if smaller_only else edges.filter(F.col("v") > F.col("u"))
    return kept.join(least, "u")


def connected_components(edges: DataFrame, max_steps: int = 60) -> DataFrame:
    """Label every node of ``edges`` (two BIGINT columns) with the smallest node it reaches.

    Alternates two rewrites that keep the components as they are: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours as well. Stars
    around the smallest nodes remain after about log(n) steps. Nodes never gather their
    neighbours in one row: each step is a minimum and a join, which Spark can combine
    and split. Returns ``node`` and ``component``; an empty input gives an empty result.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct()
    pairs, before = cut_lineage(pairs), None
    for _ in range(max_steps):
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both, False).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter("u <> v").distinct()
        small = _with_smallest(large, True)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            small.select("u", F.col("m").alias("v"))).filter("u <> v").distinct()
        pairs = cut_lineage(small)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_steps} steps")
    tops = pairs.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(tops)
