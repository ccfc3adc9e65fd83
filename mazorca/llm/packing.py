"""Packing tokenized documents into training sequences of a fixed length.

Each task keeps a set of partly filled windows and counts how many stand at each fill level.
A document, or what is left of it beyond whole windows, goes where the sum of the squared
counts stays smallest. That keeps the levels varied, so later documents find a window that
they fill to the end. Windows that stay open when a task ends, or when too many are open,
are filled up by cutting the pieces of the emptiest ones. No token is dropped or repeated.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer, pre_tokenizers

from mazorca.llm.tables import table, texts_of

WINDOW = 4096
END_ID = 2  # closes every document
OPEN_WINDOWS = 1024  # beyond it, a task fills up its open windows, which bounds its memory
_KEPT_PARTS = 800_000  # encoded parts that a worker keeps; beyond it, it starts afresh
_FLUSH = 1 << 20  # tokens returned at once
# Lower-case text whose letters normalizing leaves alone, and how the vocabulary splits it.
_PLAIN = re.compile("[\0-@\\[-\x7fß-öø-ÿ]*")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\t-\r 0-9a-zß-öø-ÿ]+")
_WORDS = re.compile("[^\t-\r ]+")


class WordTokens:
    """The token ids of texts as packed little-endian 32-bit numbers. The vocabulary drops white
    space and never joins letters, digits and other signs, so each distinct part of that kind is
    encoded once and then looked up."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = re.compile("|".join(re.escape(t.content) for t in
                                           self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: letters.pre_tokenize_str(chr(c))[0][0] for c in range(0x100)}
        self.known: dict[str, bytes] = {}

    def _ids(self, part: str) -> bytes:
        if _PLAIN.fullmatch(part) and not self.special.search(part):
            seen = part if part.isascii() and part.isprintable() else part.translate(self.letters)
            return array("I", [t.id for t in self.tokenizer.model.tokenize(seen)]).tobytes()
        return array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def _parts(self, text: str) -> list[str]:
        """Parts that can be encoded on their own. A word beyond Latin letters stays whole, for
        the library to normalize and split."""
        low = text.lower()
        if _PLAIN.fullmatch(low) and not self.special.search(text):
            return _PARTS.findall(low)
        words = _WORDS.findall(text)
        return [text] if len(words) == 1 else [p for w in words for p in self._parts(w)]

    def encode(self, text: str) -> bytes:
        known, parts = self.known, self._parts(text)
        for p in set(parts).difference(known):
            known[p] = self._ids(p)
        ids = b"".join(map(known.__getitem__, parts))
        if len(known) > _KEPT_PARTS:
            known.clear()
        return ids


class Piece(NamedTuple):
    """Consecutive tokens of one document; ``size`` is the whole document's token count."""
    doc: object
    size: int
    start: int
    ids: bytes

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:4 * tokens]),
                self._replace(start=self.start + tokens, ids=self.ids[4 * tokens:]))


class Packer:
    """Places documents one after another; full sequences are collected in ``full``."""

    def __init__(self, window: int = WINDOW, most_open: int = OPEN_WINDOWS):
        self.window, self.most_open = window, most_open
        self.counts = np.zeros(window + 1, np.int64)  # open windows by fill level
        self.open: dict[int, list[list[Piece]]] = {}
        self.n_open = 0
        self.full: list[list[Piece]] = []

    def level_for(self, tokens: int) -> int:
        """The level whose windows should take ``tokens``, 0 for a new window: the one that adds
        least to the sum of squared counts. The fullest of equal ones is taken."""
        now = self.counts[:self.window - tokens + 1]
        then = self.counts[tokens:]
        added = 2 * (then - now) + 2
        added[0] = 2 * then[0] + 1
        added[-1] -= 1 + 2 * then[-1]  # a full window is closed and no longer counts
        added[1:][now[1:] == 0] = np.iinfo(np.int64).max
        return len(added) - 1 - int(added[::-1].argmin())

    def add(self, doc: object, ids: bytes) -> None:
        rest = Piece(doc, len(ids) // 4, 0, ids)
        while len(rest.ids) >= 4 * self.window:
            piece, rest = rest.cut(self.window)
            self.full.append([piece])
        tokens = len(rest.ids) // 4
        if not tokens:
            return
        level = self.level_for(tokens)
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        self.n_open -= level > 0
        pieces.append(rest)
        self._put(pieces, level + tokens)
        if self.n_open > self.most_open:
            self.fill_up()

    def _put(self, pieces: list[Piece], level: int) -> None:
        if level == self.window:
            self.full.append(pieces)
        else:
            self.open.setdefault(level, []).append(pieces)
            self.counts[level] += 1
            self.n_open += 1

    def fill_up(self) -> None:
        """Fill the fullest open windows with pieces of the emptiest, until at most one is open."""
        left = deque((level, pieces) for level in sorted(self.open) for pieces in self.open[level])
        self.open, self.n_open = {}, 0
        self.counts[:] = 0
        while left:
            level, pieces = left.pop()
            while level < self.window and left:
                given, giver = left.popleft()
                piece = giver.pop()
                tokens = len(piece.ids) // 4
                if tokens > self.window - level:
                    piece, rest = piece.cut(self.window - level)
                    giver.append(rest)
                taken = len(piece.ids) // 4
                pieces.append(piece)
                level += taken
                if giver:
                    left.appendleft((given - taken, giver))
            self._put(pieces, level)

    def finish(self) -> None:
        """Close everything. The last window is cut into sequences whose lengths are powers of
        two, which need no padding."""
        self.fill_up()
        for level, windows in self.open.items():
            for pieces in windows:
                waiting = pieces[::-1]
                for size in (1 << b for b in range(level.bit_length() - 1, -1, -1) if level >> b & 1):
                    sequence = []
                    while size:
                        piece = waiting.pop()
                        if len(piece.ids) > 4 * size:
                            piece, rest = piece.cut(size)
                            waiting.append(rest)
                        size -= len(piece.ids) // 4
                        sequence.append(piece)
                    self.full.append(sequence)
        self.open, self.n_open = {}, 0
        self.counts[:] = 0


@lru_cache(maxsize=1)
def _tokens(definition: str) -> WordTokens:
    return WordTokens(definition)


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Return one row per piece: doc_id, start (tokens of its document before it), length, ids
    (BINARY, little-endian 32-bit numbers), doc_tokens, sequence_id and offset.

    Every document ends with ``end_id``, so an empty or null text gives one token. Repeated
    rows and null ids are packed as they come; other columns are not read. Sequences hold
    ``window`` tokens, but for at most one set of shorter ones per task, whose lengths are powers
    of two. Nothing is shuffled. Sequence ids are unique and don't depend on retries of a task,
    as long as the input gives its rows in the same order."""
    source = texts_of(docs, id_col, text_col)
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = source.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = _tokens(shared.value), Packer(window)
        base, made, id_type = TaskContext.get().partitionId() << 40, 0, None

        def rows(batch_type: pa.DataType) -> pa.RecordBatch:
            nonlocal made
            out = []
            for pieces in packer.full:
                offset = 0
                for p in pieces:
                    n = len(p.ids) // 4
                    out.append((p.doc, p.start, n, p.ids, p.size, base + made, offset))
                    offset += n
                made += 1
            packer.full = []
            columns = list(zip(*out)) or [[]] * 7
            types = [batch_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            id_type = batch["doc_id"].type
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                packer.add(doc, tokens.encode(text.as_py() or "") + end)
                if len(packer.full) * window >= _FLUSH:
                    yield rows(id_type)
        packer.finish()
        if packer.full:
            yield rows(id_type)

    return source.mapInArrow(run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
                                  "sequence_id long, offset long")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every token of all documents lies in the packed sequences, with a checksum per piece."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(table(spark, base_dir, "documents"), file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
