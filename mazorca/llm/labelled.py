"""Bounded labelled samples and the calibration of scores to probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from mazorca.llm.tables import held_out


def labelled_sample(labels: DataFrame, label_col: str, per_class: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``per_class`` documents with label 0 and as many with label 1, picked by a hash
    of their ids, as (sample_id, label, part). ``part`` is a number from 0 to 3 by which the
    caller can fit and calibrate on different documents. Held-out documents, null ids and
    other labels never enter. The result has a fixed largest size, so it can be broadcast."""
    known = labels.select(F.col(id_col).alias("sample_id"), F.col(label_col).cast("int").alias("label")).filter(
        ~held_out("sample_id")).dropDuplicates(["sample_id"])
    mix = F.xxhash64("sample_id", F.lit("sample"))
    one = [known.filter(F.col("label") == y).orderBy(mix, "sample_id").limit(per_class) for y in (0, 1)]
    return one[0].unionByName(one[1]).withColumn("part", F.pmod(F.xxhash64("sample_id", F.lit("part")), F.lit(4)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 60) -> np.ndarray:
    """Weights (the last one is the constant) of a ridge logistic regression by Newton steps.
    Without both labels the weights are 0 and every score is one half."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    if len({*labels.tolist()}) < 2:
        return w
    penalty = ridge * np.eye(len(w))
    penalty[-1, -1] = 1e-6
    for _ in range(steps):
        p = probability(x[:, :-1], w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
