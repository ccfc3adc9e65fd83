"""Class-conditional Kneser-Ney models over short expressions.

A text is lower-cased and everything but letters becomes a space. The models predict each byte
from the four before it. Every class has its own counts, from a bounded sample of labelled texts.
What a class has not seen falls back to shared counts: in how many different surroundings three
bytes are followed by the fourth, anywhere in the corpus.

Where no class knows the four bytes, all models fall back alike and none is favoured. Where they do
but not the byte that follows, the shared part cancels out as well. So the expressions and
contexts of the sample are all that comparing the classes takes, and no text has to be shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mazorca.llm.tables import groups_by_size

ORDER = 5  # bytes of an expression
DISCOUNT = 0.75
GROUP = 1 << 20  # characters processed at once
_HELD = 4_000_000  # different counts that a task holds before it passes them on
_TEXT = (1 << 8 * ORDER) - 1
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def lower(text: str) -> str:
    """Lower case with the same number of characters."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def letters(texts: Sequence[str], gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all texts in one array, each text followed by ``gap`` spaces, with the
    start and end of every text."""
    raw = [lower(t).encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    pad = b" " * gap
    starts = gap + np.cumsum(sizes + gap) - sizes - gap
    return _LETTERS[np.frombuffer(pad + b"".join(x + pad for x in raw), np.uint8)], starts, starts + sizes


def sequences(data: np.ndarray, size: int = ORDER) -> np.ndarray:
    """The ``size`` bytes that end at each position, packed into one integer, from position
    ``size - 1`` on."""
    packed = np.zeros(max(0, len(data) - size + 1), np.int64)
    for i in range(size):
        packed = packed << 8 | data[i:len(packed) + i]
    return packed


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([k for k, _ in parts])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], np.concatenate([n for _, n in parts])[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    return keys[first], np.add.reduceat(counts, first)


def count_sequences(texts: DataFrame) -> DataFrame:
    """Counts (gram, kind, n) of the expressions in ``texts.text`` by ``texts.kind``, an integer
    from 0 to 65,535. Every task sums its own counts first; null texts count as empty."""

    def rows(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, counts = _merged(parts)
        for i in range(0, len(keys), 1 << 16):
            k = keys[i:i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(k >> 16), pa.array((k & 0xFFFF).astype(np.int32)), pa.array(
                counts[i:i + (1 << 16)].astype(np.int64))], ["gram", "kind", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            found, kinds = [t or "" for t in batch["text"].to_pylist()], batch["kind"].to_numpy()
            for a, b in groups_by_size(found, GROUP):
                data, starts, ends = letters(found[a:b], ORDER)
                owner = np.repeat(kinds[a:b].astype(np.int64), ends - starts + ORDER)
                parts.append(np.unique(sequences(data)[:len(owner)] << 16 | owner, return_counts=True))
                if len(parts) >= 16:
                    parts = [_merged(parts)]
                    if len(parts[0][0]) > _HELD:
                        yield from rows(parts)
                        parts = []
        if parts:
            yield from rows(parts)

    per_task = texts.select("text", F.col("kind").cast("int").alias("kind")).mapInArrow(
        run, "gram bigint, kind int, n bigint")
    return per_task.groupBy("gram", "kind").agg(F.sum("n").alias("n"))


def shared_predictions(corpus: DataFrame) -> DataFrame:
    """(ending, shared): how likely the last byte of four follows the other three, by the number of
    different bytes that stand before them in ``corpus.text``."""
    seen = count_sequences(corpus.select("text", F.lit(0).alias("kind")))
    ending = F.col("gram").bitwiseAND(F.lit(_TEXT >> 8))
    endings = seen.groupBy(ending.alias("ending")).agg(F.count(F.lit(1)).alias("n"))
    before = F.shiftright("ending", 8)
    return endings.join(endings.groupBy(before.alias("before")).agg(F.sum("n").alias("all")), before == F.col("before")).select(
        "ending", (F.col("n") / F.col("all")).alias("shared"))


class Scores(NamedTuple):
    """What each expression says for the classes, in order of the expressions, and what its first
    four bytes say where the expression itself is unknown."""
    grams: np.ndarray
    values: np.ndarray  # expressions x scores
    contexts: np.ndarray
    fallback: np.ndarray  # contexts x scores
    sizes: np.ndarray  # bytes by script-bearing last byte and class, in the sample

    def of(self, grams: np.ndarray) -> np.ndarray:
        """The scores of ``grams``; those whose context is unknown score 0."""
        out = np.zeros((len(grams), self.values.shape[1]), np.float32)
        if len(self.grams):
            for keys, table, asked in ((self.contexts, self.fallback, grams >> 8), (self.grams, self.values, grams)):
                at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
                found = keys[at] == asked
                out[found] = table[at[found]]
        return out

    def compared(self, how: Callable[[np.ndarray], np.ndarray]) -> Scores:
        """The same with ``how`` applied to the log-probabilities of the classes."""
        return self._replace(values=how(self.values).astype(np.float32), fallback=how(self.fallback).astype(np.float32))


def fit_models(sample: DataFrame, corpus: DataFrame, classes: int) -> Scores:
    """Log-probabilities of all expressions of ``sample`` (text, kind) in each of ``classes``
    classes. They come to the driver, so the sample must be bounded; ``corpus`` need not be."""
    counts = count_sequences(sample)
    ending = F.col("gram").bitwiseAND(F.lit(_TEXT >> 8))
    rows = counts.join(shared_predictions(corpus), ending == F.col("ending")).select("gram", "kind", "n", "shared").toArrow()
    return smoothed(*(rows[c].to_numpy() for c in ("gram", "kind", "n", "shared")), classes)


def smoothed(gram: np.ndarray, kind: np.ndarray, n: np.ndarray, shared: np.ndarray, classes: int) -> Scores:
    """Kneser-Ney: each class discounts its counts and gives what that frees to the shared
    prediction. A class that has not seen the context uses the shared prediction alone."""
    grams, first, at = np.unique(gram, return_index=True, return_inverse=True)
    counts = np.zeros((len(grams), classes))
    counts[at, kind] = n
    contexts, at = np.unique(grams >> 8, return_inverse=True)
    seen, different = np.zeros((2, len(contexts), classes))
    np.add.at(seen, at, counts)
    np.add.at(different, at, counts > 0)
    freed = np.where(seen > 0, DISCOUNT * different / np.maximum(seen, 1), 1.0)
    own = np.maximum(counts - DISCOUNT, 0) / np.maximum(seen[at], 1)
    sizes = np.zeros((256, classes))
    np.add.at(sizes, grams & 255, counts)
    return Scores(grams, np.log(own + freed[at] * shared[first][:, None]), contexts, np.log(freed), sizes)
