"""Benchmark items inside training documents.

An item counts as leaked into a document that holds at least 80 % of its five-word shingles,
however long the document is. Items are partitioned by size, and each is sketched by its
smallest shingle hashes (MinHash with one hash order). At most 20 % of the shingles may be
missing, so a sketch that is larger than this share always keeps some in a document with a
leak: how many follows from the item's size. Only documents with that many sketch hits are
read again, and there all shingles of the item are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mazorca.llm.shingles import hashes, words
from mazorca.llm.tables import broadcast_below, free_name, table, with_key

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BROADCAST_ROWS = 2_000_000  # hashes sent to every executor, 16 bytes each; more are joined by a shuffle


def _items(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct shingles (item_id, size, n, hash) of each item; ``size`` is the number of words
    in a shingle, less than five only for items of fewer words, which are one shingle."""
    items = benchmark.select(F.col(id_col).alias("item_id"), words(F.col(text_col)).alias("words"))
    items = items.withColumn("size", F.least(F.size("words"), F.lit(SHINGLE_WORDS))).filter("size > 0")
    found = F.coalesce(*[F.when(F.col("size") == k, hashes(F.col("words"), k)) for k in range(1, SHINGLE_WORDS + 1)])
    found = F.array_distinct(found)
    return items.select("item_id", "size", F.size(found).alias("n"), F.explode(found).alias("hash"))


def _sketches(items: DataFrame, containment: float) -> DataFrame:
    """The smallest hashes of each item and how many of them a document must hold. Items of 2^c/2
    to 2^c shingles form one partition with a common sketch size."""
    upper = F.pow(F.lit(2), F.ceil(F.log2("n")))
    sized = items.groupBy("item_id", "size", "n").agg(F.sort_array(F.collect_list("hash")).alias("all"))
    missing = F.floor(F.col("n") * (1 - containment) + 1e-9)
    sized = sized.withColumn("k", F.least(F.floor(upper * (1 - containment)) + 2, F.col("n")).cast("int"))
    return sized.select("item_id", "size", (F.col("k") - missing).alias("needed"),
                        F.explode(F.slice("all", F.lit(1), F.col("k"))).alias("hash"))


def _shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """(doc_id, hash) for every distinct shingle of ``docs.text``."""
    listed = docs.select("doc_id", words(F.col("text")).alias("words"))
    found: Column = F.concat(*[hashes(F.col("words"), k) for k in sizes])
    return listed.select("doc_id", F.explode(found).alias("hash"))


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id: str = "item_id", item_text: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """Return doc_id, item_id and containment (from 0.8 to 1) for each document that holds a
    benchmark item.

    Texts without words neither leak nor hold anything. Repeated documents and items with the
    same id count as one; null document ids are reported as null. Empty tables give no rows.
    Other columns are not read."""
    items = _items(benchmark, item_id, item_text)
    sizes = [r[0] for r in items.select("size").distinct().collect()]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if not sizes:
        return texts.filter(F.lit(False)).select("doc_id", F.lit(0).cast("long").alias("item_id"),
                                                 F.lit(0.0).alias("containment"))
    sketches = broadcast_below(_sketches(items, containment), BROADCAST_ROWS)
    hits = _shingles(texts, sizes).join(sketches, "hash").groupBy("doc_id", "item_id", "needed", "hash").agg(
        F.lit(1).alias("one")).groupBy("doc_id", "item_id").agg(F.count("*").alias("hits"), F.min("needed").alias("needed"))
    pairs = hits.filter("hits >= needed").select("doc_id", "item_id")
    candidates = pairs.select(F.col("doc_id").alias("found")).distinct()
    again = texts.join(candidates, F.col("doc_id").eqNullSafe(F.col("found")), "left_semi")
    held = _shingles(again, sizes).join(broadcast_below(items, BROADCAST_ROWS), "hash").groupBy(
        "doc_id", "item_id", "n", "hash").agg(F.lit(1).alias("one")).groupBy("doc_id", "item_id").agg(
        (F.count("*") / F.max("n")).alias("containment"))
    return held.filter(F.col("containment") >= containment - 1e-9)


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns. Of different texts
    under one id, only those with an item go."""
    key = free_name(docs, "leak_key")
    keyed = with_key(docs, key, id_col, text_col)
    leaks = leaked_items(keyed, benchmark, key, text_col, containment=containment)
    return keyed.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").drop(key)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share found."""
    return leaked_items(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
