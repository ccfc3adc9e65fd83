"""Periodic runs against a search that compares every pair of words, on made-up texts."""

import hashlib
import random

from mazorca.llm.periodic_runs import periodic_runs, run_digests


def runs_by_comparing(words):
    """All runs by testing every period over the whole text, as {(start, length): smallest period}."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", "  \n ", "one", "a " * 5, "a " * 6, "a b " * 4, "a b " * 3 + "a b c", "a\tb\na\x0bb a  b\r\na b " * 2,
             "a b a b " * 40 + "x " + "b a " * 30, "ñ ü ñ ü ñ ü ñ ü ü ü ü ü ü ü", "a " * 4000, "a\x1ca " * 9]
    for _ in range(300):
        words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(0, 30))]
        while rng.random() < 0.7:
            part = [rng.choice("abcd") for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 40, 64, 129]))]
            words += (part * 12)[:len(part) * rng.randint(2, 11) + rng.randint(0, len(part))]
            words += [rng.choice("abcd") for _ in range(rng.randint(0, 3))]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_those_found_by_comparing_all_words(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, row string, tiles int").repartition(5)
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_by_comparing(words)
        assert [tuple(r) for r in rows[i].runs] == runs, text
        dropped = {w for s, n, p in runs for w in range(s + p, s + n)}
        rest = b" ".join(w for j, w in enumerate(words) if j not in dropped)
        assert rows[i].collapsed_sha256 == hashlib.sha256(rest).hexdigest()
        assert rows[i].n_words == len(words)


def test_digests_name_the_run_with_most_repeats(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 6 + "c " * 12), (1, None), (None, "a b " * 5)],
                                 "doc_id long, text string")
    got = {(r.doc_id, r.n_runs): r for r in run_digests(docs).collect()}
    assert set(got) == {(1, 2), (1, 0), (None, 1)}
    best = got[1, 2]
    assert (best.start, best.length, best.period, best.exponent_milli) == (13, 12, 1, 12000)
    assert best.runs_sha256 == hashlib.sha256(b"1,12,2\n13,12,1\n").hexdigest()
    assert best.collapsed_sha256 == hashlib.sha256(b"x a b c").hexdigest()
    assert got[1, 0].start is None and got[1, 0].runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
