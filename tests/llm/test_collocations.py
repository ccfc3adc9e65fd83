"""Phrase counts and scores against a plain count of every phrase, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

from mazorca.llm.collocations import collocations
from mazorca.llm.count_automata import CountAutomaton, build, compose, union


def counted_plainly(rows, least, covered, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i:i + size]] = max(longer[p[i:i + size]], a)
        scored = []
        for p, a in found.items():
            if 100 * longer[p] >= covered * a:
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    words = ["New", "york", "CITY", "ñandú", "of", "the", "a", "b\x1cc", "É", "é", "<x>"]
    rows = [(None, None), ("en", ""), (None, "Of the. of THE\tof\x0bthe" * 40), ("xx", "one two three"), ("en", " \n.,")]
    for _ in range(400):
        parts = [rng.choice([*words, "new york city", "of  the\tnew", "a, a", "york; city."]) for _ in range(rng.randint(1, 40))]
        rows.append((rng.choice(["en", "en", "es", None]), rng.choice([" ", "  ", "\t"]).join(parts)))
    return rows * 2


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, words string").repartition(4)
    for least, covered, best in ((5, 80, 2000), (30, 60, 7)):
        got = sorted(tuple(r) for r in collocations(docs, least, 4, covered, best).collect())
        assert got == counted_plainly(rows, least, covered, best)
        assert got


def test_table_without_frequent_phrases(spark):
    assert collocations(spark.createDataFrame([("en", "a b c")], "lang string, text string")).collect() == []
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_automata_keep_add_and_look_up_counts():
    rng = random.Random(1)
    tables = [Counter(tuple(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(200)) for _ in range(3)]
    automata = [CountAutomaton.load(build(sorted(t.items())).dump()) for t in tables]
    assert [dict(a.items()) for a in automata] == tables
    total = sum(tables, Counter())
    whole = union(automata, least=5)
    assert list(whole.items()) == sorted((p, n) for p, n in total.items() if n >= 5)
    assert len(whole.states) < len(whole.weights)  # common endings share their states
    asked = build(sorted(((*p, "", "rest"), i) for i, p in enumerate([("a",), ("a", "b"), ("z",), ("c", "c")])))
    known = dict(whole.items())
    assert {(p, r, w, n) for p, r, w, n in compose(asked, whole)} == {
        (p, ("rest",), i, known[p]) for p, i in ((("a",), 0), (("a", "b"), 1), (("c", "c"), 3)) if p in known}
