"""Packed sequences against the tokenizers library, on made-up texts."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mazorca.llm.packing import Packer, WordTokens, pack

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def test_words_are_encoded_as_by_the_library(tokenizer):
    with open(FILE, encoding="utf-8") as f:
        tokens = WordTokens(f.read())
    rng = random.Random(1)
    parts = ["a", "B", "'s", "'LL", "'", " ", "\t", "\x1c", "\0", "é", "é", "́", "ß", "ẞ", "İ", "中", "\xa0", " ", "\x85",
             "<|endoftext|>", "<|", "1", "٣", "²", "×", "!", "?.", "K", "\n", "Σ", "\U0001f600", "x" * 60]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def checked_sequences(pieces, ids_of, window):
    """Checks that the pieces hold every token once, without gaps, and returns the lengths."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        documents[p.doc_id].append((p.start, p.length, bytes(p.ids)))
        sequences[p.sequence_id].append((p.offset, p.length))
        assert p.doc_tokens == len(ids_of[p.doc_id])
    for doc, ids in ids_of.items():
        parts = sorted(documents[doc])
        assert [s for s, _, _ in parts] == [0, *np.cumsum([n for _, n, _ in parts])[:-1].tolist()]
        assert np.frombuffer(b"".join(b for _, _, b in parts), "<u4").tolist() == ids
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1].tolist()]
    lengths = [sum(n for _, n in parts) for parts in sequences.values()]
    assert all(n == window or n < window and n & (n - 1) == 0 for n in lengths)
    return lengths


def test_every_token_lies_in_one_sequence(spark, tokenizer):
    rng = random.Random(2)
    texts = [None, "", "\n", "word " * 1000, "word " * 64, "x" * 5000]
    texts += [" ".join(rng.choices(["Of", "the,", "niño", "12"], k=rng.randint(1, 150))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int").repartition(3)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    lengths = checked_sequences(pack(docs, FILE, window=64).collect(), ids, 64)
    assert sum(n < 64 for n in lengths) <= 3 * 6  # at most one short sequence for each power of two and task


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    tokens = Counter()
    for p in pack(docs, FILE).collect():
        tokens[p.doc_id, p.doc_tokens] += p.length
    assert tokens == {(1, 3): 6, (None, 2): 2}
    assert pack(docs.limit(0), FILE).collect() == []


def test_equal_documents_that_never_fill_a_window_keep_memory_bounded():
    packer = Packer(window=100, most_open=10)
    for i in range(500):
        packer.add(i, bytes(4 * 60))
        assert packer.n_open <= 10
    packer.finish()
    assert sum(len(p.ids) // 4 for s in packer.full for p in s) == 500 * 60
    assert len(packer.full) == 300


def test_a_document_goes_where_the_sum_of_squares_stays_smallest():
    rng = random.Random(4)
    for _ in range(300):
        packer = Packer(window=12)
        packer.counts[1:12] = [rng.choice([0, 0, 1, 2, 5]) for _ in range(11)]
        tokens = rng.randint(1, 11)
        sums = {}
        for level in range(0, 12 - tokens + 1):
            if level == 0 or packer.counts[level]:
                then = packer.counts.copy()
                then[level] -= level > 0
                then[level + tokens] += level + tokens < 12
                sums[level] = int((then ** 2).sum())
        assert sums[packer.level_for(tokens)] == min(sums.values())
