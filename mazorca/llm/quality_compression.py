"""Text quality by compression.

Two zstandard dictionaries are trained on text labelled good and text labelled bad. A
text that resembles the good examples compresses better with the first one. The difference
of the two compressed sizes, divided by their sum, is turned into a probability by a small
logistic regression. Texts are compressed in blocks of a few KB, each on its own, so the
dictionaries count as much at the end of a long text as at its start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mazorca.llm.labelled import fit_logistic, labelled_sample, probability
from mazorca.llm.tables import cut_lineage, held_out, table, texts_of

BLOCK = 2048  # bytes compressed at a time
PER_CLASS = 2000  # labelled documents of each kind that the model is fitted on, at most
DICTIONARY_BLOCKS = 2000  # blocks of their texts that each dictionary is trained on, at most
DICTIONARY_BYTES = 112 * 1024
GOOD_FROM = 0.3  # scores from here on count as good


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=4)
def _compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    out = []
    for content in (good, bad):
        words = zstandard.ZstdCompressionDict(content or b" " * 16, dict_type=zstandard.DICT_TYPE_AUTO)
        words.precompute_compress(level=3)
        out.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))
    return out


def features(text: str | None, good: bytes, bad: bytes) -> tuple[float, float, float]:
    """The normalised size difference (positive: closer to good text), the compression rate
    and the rate's square, over all blocks of the text. An empty text gives zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return 0.0, 0.0, 0.0
    blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
    with_good, with_bad = (sum(len(c.compress(b)) for b in blocks) for c in _compressors(good, bad))
    rate = with_good / len(data)
    return (with_bad - with_good) / (with_bad + with_good), rate, rate * rate


def _dictionary(blocks: list[bytes]) -> bytes:
    """What the blocks have in common, or the blocks themselves if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:DICTIONARY_BYTES]


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, place, block) for every block of every text, ``place`` being its mark for sampling."""
    for batch in batches:
        for doc_id, label, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "label", "text"))):
            data = (text or "").encode("utf-8", "surrogatepass")
            blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
            places = [f"{doc_id}/{i}" for i in range(len(blocks))]
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(blocks), pa.int32()), pa.array(places, pa.string()),
                                              pa.array(blocks, pa.binary())], ["label", "place", "block"])


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
        text_col: str = "text", per_class: int = PER_CLASS) -> QualityModel:
    """Fit the model on at most ``per_class`` good and ``per_class`` bad documents outside the
    held-out fold. The whole texts of half of them are cut into blocks, of which each dictionary
    is trained on at most ``DICTIONARY_BLOCKS``, picked by hash from anywhere in the texts. The
    other half calibrates the score. Blocks and sizes reach the driver, whole texts don't."""
    sample = F.broadcast(labelled_sample(labels, label_col, per_class))
    rows = texts_of(docs, id_col, text_col).join(sample, F.col("doc_id") == F.col("sample_id")).select(
        "doc_id", F.col("label").cast("int").alias("label"), "part", "text")
    rows = cut_lineage(rows.dropDuplicates(["doc_id"]))
    order = Window.partitionBy("label").orderBy(F.xxhash64("place"), "place")
    blocks = rows.filter("part < 2").mapInArrow(_blocks_of, "label int, place string, block binary").withColumn(
        "nth", F.row_number().over(order)).filter(F.col("nth") <= DICTIONARY_BLOCKS).collect()
    good, bad = (_dictionary([bytes(r.block) for r in sorted(blocks, key=lambda r: r.nth) if r.label == y]) for y in (1, 0))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [features(t.as_py(), good, bad) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(x, pa.list_(pa.float64()))],
                                             ["doc_id", "label", "x"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    rest = sorted(rows.filter("part >= 2").mapInArrow(measured, f"doc_id {kind}, label int, x array<double>").collect())
    x = np.array([r.x for r in rest]).reshape(-1, 3)
    return QualityModel(good, bad, tuple(fit_logistic(x, np.array([r.label for r in rest]))))


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return doc_id and score, the probability that the text is good, for every row.

    Null and empty texts get the score of a text without any evidence. Repeated rows each
    keep a row and get the same score. Other columns are not read."""
    source = texts_of(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(t.as_py(), model.good, model.bad) for t in batch["text"]]).reshape(-1, 3)
            scores = probability(x, np.array(model.weights))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")


def good_documents(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                   good_from: float = GOOD_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores ``good_from`` or more, with all their columns."""
    weights = np.array(model.weights)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        x = np.array([features(t, model.good, model.bad) for t in texts]).reshape(-1, 3)
        return pd.Series(probability(x, weights))

    return docs.filter(score(F.col(text_col)) >= good_from)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and prediction of every document."""
    docs = table(spark, base_dir, "documents")
    model = fit(docs, table(spark, base_dir, "labels"))
    return quality_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                              (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
