"""Exact top-k search by inner product over vectors of integers.

Each vector is cut into segments, and each segment is summarised by its mean and its
deviation. By Cauchy-Schwarz, two vectors' inner product is at most the sum over the segments
of (product of means + product of deviations) x length, which costs far less than the product
itself. Bounds over few long segments drop most candidates, bounds over more and shorter ones
drop some of the rest, and only the survivors get an exact product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from mazorca.llm.tables import table

QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 8192  # vectors that meet in one task
SEGMENTS = (2, 8, 32)
_TOGETHER = 256  # queries compared at once


def integer_vectors(vectors: DataFrame, vector_col: str, id_col: str, scale: float = 64.0) -> DataFrame:
    """(vec_id, vec ARRAY<BIGINT>): every component times ``scale``, rounded down. Vectors that
    are null or hold a null, NaN or infinite component are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    exact = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter(F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: F.coalesce(
        finite(x.cast("double")), F.lit(False)))).select(F.col(id_col).alias("vec_id"), exact.alias("vec"))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    column = vectors.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that the dot product of two rows is an
    upper bound of the vectors' inner product."""
    parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
    means = np.stack([p.mean(axis=1) * np.sqrt(p.shape[1]) for p in parts], axis=1)
    squares = np.stack([(p * p).sum(axis=1) for p in parts], axis=1)
    return np.hstack([means, np.sqrt(np.maximum(squares - means * means, 0))])


def _ranked(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores in each row, the first position first among equals."""
    if scores.shape[1] > 4 * k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, [-k]]
        columns = np.flatnonzero((scores > least).any(axis=0))
        tied = np.argsort(scores != least, axis=1, kind="stable")[:, :k]
        columns = np.union1d(columns, tied)
        return columns[np.argsort(-scores[:, columns], axis=1, kind="stable")[:, :k]]
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def search_block(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int):
    """The best ``k`` of ``candidates`` (in order of their ids) for each query but those with the
    query's own id, as arrays (position of the query, vec_id, score)."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    kind = np.float64 if largest < 2.0 ** 53 else np.int64  # float products are exact below this size
    q, c, found = queries.astype(kind), candidates.astype(kind), []
    levels = [(segment_statistics(queries.astype(float), s), segment_statistics(candidates.astype(float), s))
              for s in SEGMENTS]
    own = np.iinfo(np.int64).min + 1  # below any score, and its negative still fits
    for i in range(0, len(q), _TOGETHER):
        some, some_ids, alive, least = q[i:i + _TOGETHER], query_ids[i:i + _TOGETHER], np.arange(len(c)), None
        for of_queries, of_candidates in levels:
            if len(alive) <= 8 * k:
                break
            bounds = of_queries[i:i + _TOGETHER] @ of_candidates[alive].T
            if least is None:  # exact scores of what looks best set the mark to beat
                probe = np.argpartition(-bounds, k, axis=1)[:, :k + 1]
                exact = np.einsum("qd,qkd->qk", some, c[probe]).astype(float)
                exact[ids[probe] == some_ids[:, None]] = -np.inf
                least = np.sort(exact, axis=1)[:, -k]
            alive = alive[(bounds * (1 + 1e-9 * np.sign(bounds)) + 1e-6 >= least[:, None]).any(axis=0)]
        scores = (some @ c[alive].T).astype(np.int64)
        same = ids[alive] == some_ids[:, None]
        scores[same] = own
        best = _ranked(scores, min(k, len(alive)))
        rows = np.arange(len(some))[:, None]
        keep = ~same[rows, best]
        found.append((np.broadcast_to(i + rows, best.shape)[keep], ids[alive][best][keep],
                      scores[rows, best][keep]))
    return [np.concatenate(x) for x in zip(*found)]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of every query vector with all other vectors.

    ``vectors`` has vec_id and vec ARRAY<BIGINT>; the rows where ``is_query`` holds are the
    queries. Returns query_id, rank from 1, vec_id and score; equal scores go to the smaller
    vec_id, and rows with the query's own id never count. A query row that is repeated is
    answered once; different vectors under one id are queries of their own, each with its ranks
    from 1. Repeated rows of other vectors each take a rank. Queries and candidates are dealt
    into blocks, every query block meets every candidate block in a task of its own, and the
    best of each are merged. Scores must fit into a BIGINT. An empty table gives no rows."""
    vectors = vectors.select("vec_id", "vec", F.coalesce(is_query, F.lit(False)).alias("asked"))
    n, queries, width = vectors.agg(F.count("*"), F.count_if("asked"), F.max(F.size("vec"))).first()
    rows, cols = max(1, -(-queries // QUERY_BLOCK)), max(1, -(-n // CANDIDATE_BLOCK))
    mix = lambda blocks: F.pmod(F.xxhash64("vec_id", "vec"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = vectors.filter("asked").select("vec_id", "vec").distinct().select(
        "vec_id", "vec", F.xxhash64("vec").alias("version"), mix(rows).alias("i"), every(cols).alias("j"))
    given = vectors.select("vec_id", "vec", mix(cols).alias("j"), every(rows).alias("i"))
    names = ["query_id", "version", "vec_id", "score"]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({x: pa.array([], pa.int64()) for x in names})
        right = right.sort_by("vec_id")
        at, *best = search_block(_matrix(left["vec"], width), left["vec_id"].to_numpy(), _matrix(right["vec"], width),
                                 right["vec_id"].to_numpy(), k)
        asked_by = [left[c].to_numpy()[at] for c in ("vec_id", "version")]
        return pa.table(dict(zip(names, map(pa.array, [*asked_by, *best]))))

    found = asked.groupBy("i", "j").cogroup(given.groupBy("i", "j")).applyInArrow(
        run, "query_id bigint, version bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = integer_vectors(table(spark, base_dir, "embeddings"), "embedding", "vec_id")
    return top_k(vectors, F.col("vec_id") % 20 == 0)
