"""Byte-level BPE encoding and decoding with a public tokenizer's vocabulary.

Merging a word step by step is the slow part of BPE. Here greedy longest match proposes a
word's tokens. A token sequence is the word's BPE encoding exactly if each adjacent pair
is: merging the bytes of the two tokens must give back those two tokens. So all adjacent
pairs of a batch are tested at once against a table of pairs that are already known, and
only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from mazorca.llm.tables import groups_by_size, table, texts_of

# The split pattern of byte-level BPE vocabularies: contractions, then runs of letters, of numbers
# and of other signs, each with the space before it, then white space.
_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
          r"|[{space}]+(?![^{space}])|[{space}]+")
WORDS = regex.compile(_SPLIT.format(letter=r"\p{L}", number=r"\p{N}", space=r"\p{White_Space}"))
# The same for texts in the Latin alphabet, whose classes are short enough to write out; it is faster.
LATIN_WORDS = re.compile(_SPLIT.format(letter=r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f",
                                       number=r"0-9\xb2\xb3\xb9\xbc-\xbe", space=r"\t-\r \x85\xa0"))
_BEYOND_LATIN = re.compile("[^\0-\u024f]")
KEPT_WORDS = 400_000  # encoded words that a worker keeps; beyond it, it starts afresh
_SHORT = 48  # bytes up to which a plain list beats a heap
_GROUP = 1 << 20  # characters whose new words are encoded together


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary: itself if it is
    printable and not a space, otherwise the next unused code point from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A vocabulary with the encoder and decoder for single texts and batches of words."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        letters = _byte_letters()
        vocab = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        names = ((bytes(letters[c] for c in a), bytes(letters[c] for c in b)) for a, b in pairs)
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(names)}
        self.vocab, self.special = vocab, {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: t for t, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [vocab[bytes([b])] for b in range(256)]
        self.longest: dict[bytes, int] = {}  # by a token's first three bytes
        for t in vocab:
            self.longest[t[:3]] = max(self.longest.get(t[:3], 2), len(t))
        self.split_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.fits: dict[tuple[int, ...], bool] = {}
        self.known: dict[str | int, bytes] = {}  # ids as packed 32-bit numbers, which take the least memory

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding of one word: the pair with the lowest rank is merged first, the
        leftmost of equal ones. Long words take O(n log n)."""
        ids = [self.byte_ids[b] for b in word]
        if len(ids) <= _SHORT:
            return self._merge_short(ids)
        after, before = [*range(1, len(ids) + 1)], [*range(-1, len(ids) - 1)]
        merges, heap = self.merges, []
        for i, pair in enumerate(zip(ids, ids[1:])):
            if (m := merges.get(pair)) is not None:
                heap.append((m[0], i, pair, m[1]))
        heapq.heapify(heap)
        while heap:
            _, i, pair, new = heapq.heappop(heap)
            j = after[i]
            if ids[i] != pair[0] or j >= len(ids) or ids[j] != pair[1]:
                continue
            ids[i], ids[j] = new, -1
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(ids):
                    pair = (ids[left], ids[after[left]])
                    if (m := merges.get(pair)) is not None:
                        heapq.heappush(heap, (m[0], left, pair, m[1]))
        return [i for i in ids if i >= 0]

    def _merge_short(self, ids: list[int]) -> list[int]:
        get, none = self.merges.get, (1 << 60, -1)
        found = [get(pair, none) for pair in zip(ids, ids[1:])]
        while found and (best := min(found)) is not none:
            i = found.index(best)
            ids[i:i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = get((ids[i - 1], ids[i]), none)
            if i < len(found):
                found[i] = get((ids[i], ids[i + 1]), none)
        return ids

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match from the left."""
        found, at, vocab, longest = [], 0, self.vocab, self.longest
        while at < len(word):
            for end in range(min(len(word), at + longest.get(word[at:at + 3], 2)), at, -1):
                if (i := vocab.get(word[at:end])) is not None:
                    found.append(i)
                    at = end
                    break
        return found

    def _stays(self, ids: tuple[int, ...]) -> bool:
        """True if merging the bytes of these one or two tokens gives them back."""
        if ids not in self.fits:
            self.fits[ids] = self.merge(b"".join(self.bytes_of[i] for i in ids)) == [*ids]
        return self.fits[ids]

    def encode_words(self, words: list[str]) -> None:
        """Add the encodings of ``words`` to the known ones."""
        if not words:
            return
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        proposed = [self.propose(w) for w in raw]
        sizes = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter(chain.from_iterable(proposed), np.int64, sizes.sum())
        ends = np.cumsum(sizes)
        fits = np.ones(len(flat), bool)
        inner = np.ones(len(flat), bool)
        inner[ends - 1] = False  # a word's last token has no right neighbour
        at = np.flatnonzero(inner)
        pairs, where = np.unique(flat[at] << 32 | flat[at + 1], return_inverse=True)
        fits[at] = np.array([self._stays((k >> 32, k & 0xFFFFFFFF)) for k in pairs.tolist()], bool)[where]
        single = ends[sizes == 1] - 1
        fits[single] = [self._stays((i,)) for i in flat[single].tolist()]
        whole = np.logical_and.reduceat(fits, ends - sizes)
        for w, b, ids, ok in zip(words, raw, proposed, whole.tolist()):
            self.known[w] = array("i", ids if ok else self.merge(b)).tobytes()

    def _parts(self, text: str) -> Iterator[str | int]:
        """The words of a text and, between them, the ids of special tokens in it."""
        at, words = 0, WORDS if _BEYOND_LATIN.search(text) else LATIN_WORDS
        for m in self.split_special.finditer(text) if self.split_special else ():
            yield from words.findall(text, at, m.start())
            yield self.special[m.group()]
            at = m.end()
        yield from words.findall(text[at:] if at else text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the new words of all texts are encoded together."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        parts = [list(self._parts(t)) for t in texts]
        new = set().union(*parts).difference(self.known)
        if new:
            self.encode_words([w for w in new if w.__class__ is str])
            self.known.update((i, array("i", [i]).tobytes()) for i in new if i.__class__ is int)  # special tokens stand for themselves
        return [np.frombuffer(b"".join(map(self.known.__getitem__, ps)), np.int32) for ps in parts]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters and
        unknown ids are left out."""
        get = self.bytes_of.get
        return b"".join([get(i, b"") for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(definition: bytes) -> ByteBpe:
    return ByteBpe(definition)


def _shared(df: DataFrame, tokenizer_file: str):
    """The tokenizer file (a few MB), read here and sent once to each executor."""
    with open(tokenizer_file, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return doc_id and ids (ARRAY<INT>), the tokens of each row's whole text.

    A null text counts as empty and gives no tokens; repeated rows each keep a row; the
    strings of special tokens in a text become those tokens. Other columns are not read."""
    source = texts_of(docs, id_col, text_col)
    shared = _shared(docs, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for a, b in groups_by_size(texts, _GROUP):
                encoded = codec.encode(texts[a:b])
                offsets = np.cumsum([0, *map(len, encoded)])
                flat = np.concatenate(encoded)
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], ids], ["doc_id", "ids"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return doc_id, ids and text, the text that the ids stand for."""
    shared = _shared(encoded, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            ids = batch["ids"]
            texts = [codec.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in ids]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document in one pass and return its token count and digests of the
    comma-joined ids and of the decoded text."""
    source = texts_of(docs)
    shared = _shared(docs, tokenizer_file or default_tokenizer())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for a, b in groups_by_size(texts, _GROUP):
                ids = [x.tolist() for x in codec.encode(texts[a:b])]
                joined = [sha256(",".join(map(str, x)).encode()).hexdigest() for x in ids]
                decoded = [sha256(codec.decode(x).encode()).hexdigest() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][a:b], pa.array(map(len, ids), pa.int64()), pa.array(joined), pa.array(decoded)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return token_digests(table(spark, base_dir, "documents"))
