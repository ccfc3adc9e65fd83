"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; documents whose fingerprints differ in at most three bits are
linked. The search embeds every fingerprint as the bit counts of its 2-bit segments. The
Manhattan distance between two such vectors never exceeds the number of differing bits,
so linked fingerprints lie within distance three of each other. The segments are dealt
into six groups; a distance of three touches at most three of them, so the other three
hold equal counts. Joining on every choice of three groups (20 grid cells a fingerprint)
therefore finds all links; inside the join the Manhattan distance is checked first and
the exact number of differing bits after it. Exact copies share one fingerprint and enter
the search once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mazorca.llm.components import connected_components
from mazorca.llm.tables import cut_lineage, free_name, table, texts_of, with_key

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_BLOCK = 1 << 16  # shingles hashed at once
_LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text: A-Z lower-cased, words split at ASCII white
    space, repeated shingles counted each time. A bit is set if it is set in more than
    half of the hashes. Shorter texts are one shingle; texts without words give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(k))))
    counts, total = np.zeros(64, np.int64), len(words) - k + 1
    while block := [digest(s, HASH_SEED) for s in islice(shingles, _BLOCK)]:
        octets = np.array(block, "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row (doc_id, bits) per document row."""
    source = texts_of(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits, pa.int64())], ["doc_id", "bits"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, bits bigint")


def segment_counts(bits: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each written in unary in its own two bits
    (0: 00, 1: 01, 2: 11). The Manhattan distance between two count vectors is then the
    number of differing bits of these codes."""
    half = F.shiftrightunsigned(bits, 1)
    one = bits.bitwiseOR(half).bitwiseAND(F.lit(_LOW_BITS))
    two = bits.bitwiseAND(half).bitwiseAND(F.lit(_LOW_BITS))
    return one.bitwiseOR(F.shiftleft(two, 1))


def grid_masks(max_bits: int = MAX_BITS, spare: int = 3) -> list[int]:
    """Bit masks of the segments that make up each grid cell: with ``max_bits + spare``
    groups of segments, every choice of ``spare`` groups."""
    n = max_bits + spare
    groups = [sum(3 << 2 * s for s in range(32) if s * n // 32 == g) for g in range(n)]
    masks = [sum(chosen) for chosen in combinations(groups, spare)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of different fingerprints in ``distinct.bits`` that differ in at
    most ``max_bits`` bits. A pair may appear once for each grid cell it shares."""
    masks = F.array(*[F.lit(m).cast("long") for m in grid_masks(max_bits)])
    cells = distinct.select("bits", segment_counts(F.col("bits")).alias("counts")).select(
        "bits", "counts", F.posexplode(masks).alias("choice", "mask"))
    cells = cells.select("bits", "counts", "choice", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"))
    a, b = cells.alias("a"), cells.alias("b")
    differing = lambda c: F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}")))
    near = ((F.col("a.choice") == F.col("b.choice")) & (F.col("a.cell") == F.col("b.cell"))
            & (F.col("a.bits") < F.col("b.bits"))
            & (differing("counts") <= max_bits) & (differing("bits") <= max_bits))
    return a.join(b, near).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Return doc_id, bits (the fingerprint as a BIGINT) and component_id, the smallest
    doc_id that can be reached over links, for every row of ``docs``.

    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows
    each keep a row. A null id never names a group unless all ids of the group are null.
    An empty table gives an empty result; other columns of ``docs`` are not read."""
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(linked_fingerprints(distinct, max_bits))
    grouped = distinct.join(components, distinct["bits"] == components["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(names, "component").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the document with the
    smallest id stays, once even if its row is repeated, with all its columns. Unrelated texts
    under one id are different documents and both stay. A document
    with a null id goes by a large number made from its text, so it stays only where its
    group has no document with an id. Ids are integers."""
    key = free_name(docs, "group_key")
    keyed = with_key(docs, key, id_col, text_col)
    stay = near_duplicate_groups(keyed, key, text_col, shingle_words, max_bits).select(
        F.col("component_id").alias(key)).distinct()
    return keyed.join(stay, key, "left_semi").dropDuplicates([key]).drop(key)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
