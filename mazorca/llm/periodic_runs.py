"""Runs of repeated word sequences: stretches of text that say the same words again and again.

Periods are handled by octave: one octave holds the periods from B to 2B - 1. For each, a text
is cut into overlapping tiles around boundaries that stand 2B words apart. Tiles in which a block
of words comes back one period later are spread over all tasks, so a long document has no task
of its own. Each tile is solved alone: Z-functions from its boundary, forwards and backwards, tell
how far each period holds. The fragments are then shuffled by document and period, and those that
touch are one run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from mazorca.llm.tables import groups_by_size, texts_of
from mazorca.llm.word_keys import chained, keys_of, spans
from mazorca.session import written

REPEATS = 4  # a run holds its period so many times
LEAST_WORDS = 6
_GROUP = 1 << 22  # bytes of text whose words are compared together
_TILE = "struct<octave: int, boundary: bigint, start: bigint, words: array<int>>"
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def _again(keys: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """True where the block at ``at`` exists and comes back one period later."""
    inside = (at >= 0) & (at + period < len(keys))
    at = np.where(inside, at, 0)
    return inside & (keys[at] == keys[np.where(inside, at + period, 0)])


def tiles(words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """The tiles of one text that can hold a run, as (octave, boundary, first word, end).

    A run's repeated part spans at least three blocks of B words. The first boundary in it has
    a block after it that comes back one period later, and so has a block beside that one."""
    n, octave, keys = len(words), 0, words
    while REPEATS << octave <= n:
        size = 1 << octave
        padded = np.zeros(-(-len(keys) // (2 * size)) * 2 * size, np.uint64)
        padded[:len(keys)] = keys
        rows = padded.reshape(-1, 2 * size)
        row, column = np.nonzero(rows[:, size:] == rows[:, :1])
        at, period = row * 2 * size, column + size
        good = _again(keys, at, period) & (_again(keys, at + size, period) | _again(keys, at - size, period))
        for boundary in np.unique(at[good]).tolist():
            yield octave, boundary, max(0, boundary - 2 * size), min(n, boundary + 5 * size)
        keys = chained(keys[:-size], keys[size:])
        octave += 1


def z_function(words: list[int]) -> list[int]:
    """For each position, how many words from there on equal those at the beginning."""
    n = len(words)
    z, left, right = [n] + [0] * (n - 1), 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def fragments(words: list[int], boundary: int, size: int) -> Iterator[tuple[int, int, int]]:
    """Solve one tile: (period, first, end) for each period from ``size`` to twice that which holds
    around the boundary. Every word from ``first`` to before ``end`` comes back one period later.
    Periods that repeat a shorter one are left to that one's octave."""
    forward = z_function(words[boundary:])
    roots: list[int] = []
    backward: list[int] = []
    for period in range(1, min(2 * size, len(forward))):
        reach = forward[period]
        if reach < min(period, size) or any(period % r == 0 and r + forward[r] >= period for r in roots):
            continue
        if reach >= period:
            roots.append(period)
        if period < size or reach < size:
            continue
        if not backward:
            before, after = words[:boundary][::-1], words[:boundary + 2 * size][::-1]
            backward = z_function([*before, -1, *after])[boundary + 1:]
            ahead = len(after) - boundary
        before_it = backward[ahead - period] if period <= ahead else 0
        if before_it + reach >= 3 * size:
            yield period, boundary - before_it, boundary + reach


def _marked(docs: DataFrame) -> DataFrame:
    """Every row with its word count, the digest of its words joined by spaces, and its tiles.
    The text is kept only beside tiles; most documents have none."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.struct([("octave", pa.int32()), ("boundary", pa.int64()), ("start", pa.int64()),
                          ("words", pa.list_(pa.int32()))])
        for batch in batches:
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            for a, b in groups_by_size(texts, _GROUP):
                group = texts[a:b]
                data = np.frombuffer(b" ".join(group), np.uint8)
                starts, ends = spans(~_SPACES[data])
                keys = keys_of(data, starts, ends)
                edges = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in group)]))
                found, counts = [], np.diff(edges)
                for low, high in zip(edges.tolist(), edges[1:].tolist()):
                    at = [*tiles(keys[low:high])]
                    if at:
                        words = np.unique(keys[low:high], return_inverse=True)[1].astype(np.int32)
                        at = [(o, c, s, words[s:e]) for o, c, s, e in at]
                    found.append([dict(zip(("octave", "boundary", "start", "words"), t)) for t in at])
                digests = [hashlib.sha256(b" ".join(t.split())).hexdigest() for t in group]
                kept = [t.decode("utf-8", "replace") if f else None for t, f in zip(group, found)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][a:b], pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                     pa.array(kept, pa.string()), pa.array(found, pa.list_(tile))],
                    ["doc_id", "n_words", "plain_sha256", "text", "tiles"])

    return docs.mapInArrow(run, f"doc_id {kind}, n_words bigint, plain_sha256 string, text string, tiles array<{_TILE}>")


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [(row, period, first + start, end + start)
               for row, octave, boundary, start, words in zip(*(c.to_pylist() for c in batch.columns))
               for period, first, end in fragments(words, boundary - start, 1 << octave)]
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "period", "first", "end"])


def _stitched(found: DataFrame) -> DataFrame:
    """Runs from the fragments of each document and period: (row, start, length, period)."""
    one = Window.partitionBy("row", "period").orderBy("first", "end")
    before = F.max("end").over(one.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > before, F.lit(True)).cast("int")
    length = F.max("end") + F.col("period") - F.min("first")
    runs = found.withColumn("opens", opens).withColumn("part", F.sum("opens").over(one)).groupBy(
        "row", "period", "part").agg(F.min("first").alias("start"), length.alias("length"))
    return runs.filter(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), REPEATS * F.col("period"))).select(
        "row", "start", "length", "period")


def collapsed(text: str, runs: list[dict]) -> str:
    """The words of a text joined by spaces, each run cut down to its first period."""
    words = text.encode().split()
    kept = np.ones(len(words), bool)
    for r in runs:
        kept[r["start"] + r["period"]:r["start"] + r["length"]] = False
    return b" ".join(w for w, k in zip(words, kept.tolist()) if k).decode()


@F.pandas_udf(StringType())
def _collapsed(texts: pd.Series, runs: pd.Series) -> pd.Series:
    return texts.combine(runs, collapsed)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return for every row doc_id, n_words, runs (an array of start, length and period by start, then
    period), collapsed_sha256 and collapsed: the text with each run cut down to its first period. That
    column is null where nothing was cut; the digest is always there.

    Words are separated by ASCII white space. A run is a longest stretch with its smallest period,
    at least four periods and six words long. Null and empty texts have no words and no runs.
    Repeated rows, repeated ids and null ids each keep their own row; other columns are not read."""
    marked = written(_marked(texts_of(docs, id_col, text_col)).withColumn("row", F.monotonically_increasing_id()),
                          "periodic-runs")
    hit = F.size("tiles") > 0
    spread = marked.filter(hit).select("row", F.inline("tiles")).repartition("row", "octave", "boundary")
    found = spread.select("row", "octave", "boundary", "start", "words").mapInArrow(
        _solve, "row bigint, period bigint, first bigint, end bigint")
    runs = _stitched(found).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    ordered = F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"),
                                                     r["period"].alias("period")))
    none = F.array().cast("array<struct<start: bigint, length: bigint, period: bigint>>")
    with_runs = marked.filter(hit).join(runs.withColumn("runs", ordered), "row", "left")
    some = with_runs.filter(F.col("runs").isNotNull()).withColumn("collapsed", _collapsed("text", "runs"))
    columns = ["doc_id", "n_words", "runs", "collapsed_sha256", "collapsed"]
    plain = [marked.filter(~hit), with_runs.filter(F.col("runs").isNull())]
    whole = [p.select("doc_id", "n_words", none.alias("runs"), F.col("plain_sha256").alias("collapsed_sha256"),
                      F.lit(None).cast("string").alias("collapsed")) for p in plain]
    return some.withColumn("collapsed_sha256", F.sha2(F.col("collapsed").cast("binary"), 256)).select(
        *columns).unionByName(whole[0]).unionByName(whole[1])


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with the most repeats, and digests of all runs and
    of the text without their repeats."""
    def better(a: Column, b: Column) -> Column:
        # lengths and periods stay below 2**31, so the products are exact
        left, right = b["length"] * a["period"], a["length"] * b["period"]
        return F.when(a.isNull() | (left > right), b).otherwise(a)

    first = F.aggregate("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), better)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("top", first).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), "collapsed_sha256")
