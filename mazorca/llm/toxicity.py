"""Toxic texts by two language models.

One Kneser-Ney model is fitted on texts labelled toxic, the other on ordinary ones; what is
rare in both falls back to counts shared by all documents. A text is compared passage by
passage: the difference of its log-likelihoods under the two models, divided by the length
of the passage, so that a long text can neither hide a few toxic words nor collect a high
score from many harmless ones. The most toxic passage, the mean over the text and its most
toxic word are turned into a probability by a small logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from mazorca.llm.byte_models import GROUP, ORDER, Scores, fit_models, letters, sequences
from mazorca.llm.labelled import fit_logistic, labelled_sample, probability
from mazorca.llm.tables import groups_by_size, held_out, table, texts_of

PER_CLASS = 4000  # labelled documents of each kind that the models are fitted on, at most
PASSAGE = 40  # bytes
TOXIC_FROM = 0.5
_FEATURES = ["passage", "mean", "word"]


class ToxicityModel(NamedTuple):
    ratios: Scores  # log-likelihood ratios of the sample's expressions
    weights: np.ndarray


def features(texts: list[str], ratios: Scores) -> np.ndarray:
    """Log-likelihood differences of each text: its most toxic passage and its mean, both
    normalised by length, and its most toxic word. Texts shorter than a passage count as one; texts
    without letters give zeros."""
    out = np.zeros((len(texts), 3))
    for a, b in groups_by_size(texts, GROUP):
        data, starts, ends = letters(texts[a:b], PASSAGE)
        each = np.zeros(len(data))
        each[ORDER - 1:] = ratios.of(sequences(data))[:, 0]
        total = np.concatenate([[0.0], np.cumsum(each)])
        passages = (total[PASSAGE:] - total[:-PASSAGE]) / PASSAGE  # the gaps keep texts apart
        best = np.maximum.reduceat(passages, starts - PASSAGE // 2)
        filled = ends > starts
        out[a:b, 0] = np.where(filled, best, 0)
        out[a:b, 1] = np.where(filled, (total[ends] - total[starts]) / np.maximum(ends - starts, PASSAGE), 0)
        edges = np.flatnonzero(np.diff(data != 32, prepend=False))
        if len(edges):
            word, stop = edges[::2], edges[1::2]
            owner = np.searchsorted(starts, word, side="right") - 1
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            out[a + owner[first], 2] = np.maximum.reduceat(total[stop + 1] - total[word], first)
    return out


def _with_features(texts: DataFrame, ratios: Scores, weights: np.ndarray | None) -> DataFrame:
    """doc_id with the score, or with the features where there are no weights yet."""
    names = ["score"] if weights is not None else _FEATURES
    known = texts.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features([t or "" for t in batch["text"].to_pylist()], known.value)
            columns = [probability(x, weights)] if weights is not None else list(x.T.copy())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", *names])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{n} double" for n in names))


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
        text_col: str = "text", per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit both models. Labels come from at most ``per_class`` documents of each kind outside
    the held-out fold; a quarter of those calibrates the score and is left out of the models.
    The shared counts cover the texts of all documents."""
    sample = F.broadcast(labelled_sample(labels, label_col, per_class))
    texts = texts_of(docs, id_col, text_col)
    marked = texts.join(sample, F.col("doc_id") == F.col("sample_id"))
    models = fit_models(marked.filter("part < 3").select("text", F.col("label").alias("kind")), texts, 2)
    ratios = models.compared(lambda logs: logs[:, 1:] - logs[:, :1])
    rest = marked.filter("part = 3").select(F.struct("doc_id", "label").alias("doc_id"), "text")
    rows = sorted((*r.doc_id, *(r[n] for n in _FEATURES)) for r in _with_features(rest, ratios, None).collect())
    x = np.array([r[2:] for r in rows]).reshape(-1, len(_FEATURES))
    return ToxicityModel(ratios, fit_logistic(x, np.array([r[1] for r in rows])))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return doc_id and score, the probability that a text is toxic, for every row. Null and
    empty texts get the score of a text without evidence; repeated rows each keep a row."""
    return _with_features(texts_of(docs, id_col, text_col), model.ratios, model.weights)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = table(spark, base_dir, "documents")
    model = fit(docs, table(spark, base_dir, "labels"))
    return toxicity_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                               (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
