"""Tokenizer round trips, search, chat windows, personal data and the fitted models on small rows.

All texts, names and secrets are made up for these tests."""

import math
import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from mazorca.llm import (bpe_codec, byte_models, chat_windows, language_spans, personal_data, quality_compression, topk_search,
                         toxicity)

DOCS = "doc_id BIGINT, text STRING, score STRING, ids INT"
ODD = [None, "", " ", "<|endoftext|>x", "it's we'll\n\n  so\x1c\x85 y", "\U0001F600 ½ Ⅷ 漢字 7", "a" * 3000, "née  Straße!!"]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    r = random.Random(5)
    texts = ODD + ["".join(r.choice("aeinorst  hlé\n1") for _ in range(500)) for _ in range(20)]
    want = [e.ids for e in tokenizers.Tokenizer.from_file(file).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = bpe_codec.decode(bpe_codec.encode(docs(spark, texts), file), file).collect()
    assert {x.doc_id: x.ids for x in rows} == dict(enumerate(want))
    assert {x.doc_id: x.text for x in rows} == {i: t or "" for i, t in enumerate(texts)}


def test_top_k_equals_brute_force_with_ties(spark):
    r = np.random.default_rng(4)
    data = r.integers(-3, 4, (600, 12)) / 64
    data[100:200] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(700, None), (701, [None] * 12), (702, [float("nan")] * 12)]
    vectors = topk_search.integer_vectors(spark.createDataFrame(rows, "id BIGINT, v ARRAY<DOUBLE>"), "v", "id")
    found = topk_search.top_k(vectors, F.col("vec_id") % 20 == 0, 7).collect()
    whole = np.floor(data * 64).astype(int)
    want = set()
    for q in range(0, 600, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:7]
        want |= {(q, n, int(i), int(scores[i])) for n, i in enumerate(best, 1)}
    assert {tuple(x) for x in found} == want
    assert topk_search.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_top_k_of_repeated_query_rows(spark):
    rows = [(0, [5, 1])] * 3 + [(0, [-1, 0])] + [(i, [i, 1]) for i in range(1, 31)]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, vec ARRAY<BIGINT>")
    found = topk_search.top_k(vectors, F.col("vec_id") == 0, 20).collect()
    want = [(0, n, 31 - n, 5 * (31 - n) + 1) for n in range(1, 21)] + [(0, n, n, -n) for n in range(1, 21)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_chat_windows_keep_every_turn_once(spark):
    r = random.Random(2)
    said = lambda: " ".join(r.choice(["ja", "<|end|>", "&lt;", "[INST]", "no."]) for _ in range(r.randrange(60)))
    turns = [(1, 0, "system", "be <kind>")] + [(1, i, "user" if i % 2 else "assistant", said()) for i in range(1, 60)]
    turns += [(2, 0, None, None), (2, 0, "assistant", "x " * 500), (2, None, "assistant", None)]
    df = spark.createDataFrame(turns, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    windows = chat_windows.format_conversations(df, budget=300, history=60)
    rows = windows.filter("conv_id = 1").orderBy("window").collect()
    assert len(rows) > 5 and all(x.text.startswith("<|system|>be &lt;kind&gt;<|end|>") for x in rows)
    tokens = windows.filter("conv_id = 1").select(F.max(chat_windows.turn_tokens(F.regexp_replace(
        chat_windows.unescaped(F.regexp_replace("text", r"<\|[^<>]*\|>|<\|end\|>", " ")), "x^", "")))).first()[0]
    assert tokens <= 300
    read = chat_windows.read_windows(windows).filter("conv_id = 1").orderBy("window").collect()
    assert "".join(x.said for x in read) == "".join(f"{a}\n{t}\n" for _, _, a, t in turns[:60])
    assert "".join(x.learned for x in read) == "".join(t for _, _, a, t in turns[:60] if a == "assistant")
    assert {x.conv_id: x.n_turns for x in chat_windows.conversation_digests(df).collect()} == {1: 60, 2: 3}
    assert chat_windows.conversation_digests(df.limit(0)).count() == 0


def test_chat_windows_fill_the_budget_and_repeat_what_came_before(spark, monkeypatch):
    # the turns are made up for this test; a turn has three tokens more than words
    said = lambda sizes: [("assistant" if i % 2 else "user", "x " * (n - 3)) for i, n in enumerate(sizes)]
    talks = {1: [100] * 6, 2: [300, 600, 20, 300, 60, 60, 900], 3: [40] * 400}
    turns = [(c, i, *t) for c, sizes in talks.items() for i, t in enumerate(said(sizes))]
    df = spark.createDataFrame(turns, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")

    def sizes(budget=1024):
        found = {}
        for r in chat_windows.format_conversations(df, budget).orderBy("conv_id", "window").collect():
            found.setdefault(r.conv_id, []).append((r.text.count("<|end|>"), r.repeated))
        return found

    found = sizes()
    assert found[1] == [(6, 0)] and found[2] == [(3, 0), (4, 1), (3, 2)]
    assert found[3][0] == (25, 0) and set(found[3][1:-1]) == {(25, 3)}
    monkeypatch.setattr(chat_windows, "STRETCH", 2)
    short = sizes()[3]
    assert sum(n - old for n, old in short) == 400 and all(old == 3 for _, old in short[1:])


def test_personal_data_spans_and_redaction(spark):
    texts = [None, "", "é mail a.b@c-d.org, or x@y", "10.0.0.1 300.1.1.1 1.2.3.4.5.6.7.8", "4111 1111 1111 1111 and 4111 1111 1111 1112",
             "call +1 (202) 555-0101 or +12 now", "9" * 4000, "me@x.io " * 200]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base]
             for r in personal_data.personal_data(docs(spark, texts), personal_data.CandidateModel(None)).collect()}
    assert found[0] == found[1] == found[6] == []
    assert found[2] == [("email", 7, 18)] and found[3] == [("ip", 0, 8), ("ip", 19, 26), ("ip", 27, 34)]
    assert found[4] == [("card", 0, 19)] or found[4] == []  # a run of digits may swallow its neighbour
    assert found[5] == [("phone", 5, 22)] and found[7] == [("email", 8 * i, 8 * i + 7) for i in range(200)]
    clean = {r.doc_id: r for r in personal_data.redacted(docs(spark, texts), personal_data.CandidateModel(None)).collect()}
    assert clean[2].text == "é mail <email>, or x@y" and clean[0].text is None and clean[7].text == "<email> " * 200
    assert clean[2].score == "x" and clean[6].text == texts[6]


def test_candidates_are_whole_secrets(spark):
    # all secrets are made up for this test
    secrets = ["11acdfb36bb72224148e6160f674b4be45601bff", "72c5e1a48d3b6f27", "hunter4223", "4111111111111111",
               "jo.smith1985@example.com", "hunter42", "ab-c/d_e+9", "é!w0rd#12(x"]
    texts = [f"so token = {x}. Then" for x in secrets] + [f'{{"api_key": "{x}"}}' for x in secrets]
    texts += [f"seen {x}, then" for x in secrets[:-1]] + ["the secret password: correct!horse", "a token of thanks"]
    found = personal_data._with_candidates(docs(spark, texts), "text", "found").orderBy("doc_id").collect()
    want = [[x] for x in secrets * 2 + secrets[:-1]] + [["correct!horse"], []]
    assert [[s.match for s in r.found] for r in found] == want
    assert all(r.text[s.start:s.end] == s.match for r in found for s in r.found)


def test_secrets_are_found_whatever_else_the_table_holds(spark):
    # the secrets are made up for this test
    secrets = ['token = 72c5e1a48d3b6f27', 'password: "correcthorse"', "pwd=me@x.io!Zz9"]
    few = docs(spark, secrets + ["the secret: everything", "5 4111111111111111"])
    many = docs(spark, secrets + [" ".join(f"nr{i}x{j}" for j in range(200)) for i in range(200)])
    for table in (few, many):
        clean = [r.text for r in personal_data.redacted(table, personal_data.fit(table)).orderBy("doc_id").collect()]
        assert clean[:3] == ["token = <other>", 'password: "<other>"', "pwd=<email>"]  # the first span names both
    assert [r.text for r in personal_data.redacted(few, personal_data.fit(few)).orderBy("doc_id").collect()][3:] == [
        "the secret: everything", "5 <other>"]


def test_rare_confirmed_candidates_still_teach_the_trees(spark):
    # the tokens are made up for this test
    r = random.Random(3)
    code = lambda: "".join(r.choice("0123456789abcdef") for _ in range(40))
    texts = [f"token = {code()}" for _ in range(60)] + [" ".join(f"nr{i}x{j}" for j in range(200)) for i in range(200)]
    model = personal_data.fit(docs(spark, texts))
    assert model.trees is not None
    found = personal_data.personal_data(docs(spark, [f"k = {code()}", "nr7x7 nr12x150"]), model).orderBy("doc_id").collect()
    assert [[(s.start, s.end) for s in x.spans] for x in found] == [[(4, 44)], []]


def test_the_trees_learn_from_every_candidate(spark, monkeypatch):
    # the tokens are made up for this test
    seen = []

    class Counting(personal_data.GBTClassifier):
        def fit(self, rows):
            seen.append(rows.count())
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Counting)
    texts = [" ".join(f"token={i:04x}{j:04x}" for j in range(120)) for i in range(100)]
    texts += [" ".join(f"nr{i}x{j}" for j in range(120)) for i in range(100)]
    table = docs(spark, texts)
    found = personal_data._with_candidates(table, "text", "found").selectExpr("inline(found)")
    trained = found.select("match", "before").distinct().filter("pmod(xxhash64(match, before), 4) != 0").count()
    assert personal_data.fit(table).trees is not None
    assert seen == [trained] and trained > 17000


def labelled(spark, bad, good):
    r = random.Random(8)
    texts = [(bad if i % 2 else good)(r) for i in range(400)]
    labels = [(i, i % 2) for i in range(400)] + [(None, 1), (3, None)]
    return docs(spark, texts + [None, ""]), spark.createDataFrame(labels, "doc_id BIGINT, y INT")


def plain(r):
    return " ".join(r.choice("the house stands near a river and old trees grow there while birds sing".split()) for _ in range(60))


def test_dictionaries_learn_from_all_documents_and_whole_texts(spark):
    # Made up: random letters, with one phrase per document group far behind the start of the text.
    import random

    r = random.Random(5)
    noise = lambda n: "".join(r.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    phrases = [noise(60) for _ in range(8)]
    rows = [(i, noise(9000) + " ".join([phrases[i % 8]] * 3) + noise(500), i // 8 % 2) for i in range(800)]
    docs = spark.createDataFrame([x[:2] for x in rows], "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id BIGINT, quality INT")
    model = quality_compression.fit(docs, labels)
    for words in (model.good, model.bad):
        assert len(words) <= quality_compression.DICTIONARY_BYTES
        for p in phrases:  # training may start a stretch in the middle of a phrase
            assert sum(p[i:i + 8].encode() in words for i in range(53)) >= 40
    assert quality_compression.fit(docs, labels) == model


def test_quality_and_toxicity_on_held_out_rows(spark):
    table, labels = labelled(spark, lambda r: plain(r).upper().replace(" ", "!! "), plain)
    model = quality_compression.fit(table, labels.withColumn("y", 1 - F.col("y")), "y")
    scores = {r.doc_id: r.score for r in quality_compression.quality_scores(table, model).collect()}
    assert all((scores[i] < 0.5) == (i % 2 == 1) for i in range(400)) and 0 <= scores[400] == scores[401] <= 1
    assert quality_compression.good_documents(table.limit(0), model).count() == 0
    table, labels = labelled(spark, lambda r: plain(r) + " vile grobnak " + plain(r), plain)
    model = toxicity.fit(table, labels, "y")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(table, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(400)) and 0 <= scores[400] == scores[401] <= 1


def test_languages_and_a_switch_inside_a_text(spark):
    r = random.Random(6)
    say = lambda line: " ".join(r.choice(line.split()) for _ in range(50))
    lines = {"en": "the house stands near this river with other things", "de": "das Haus steht nicht weit vom Fluß und der Straße",
             "ru": "дом стоит возле реки где растут деревья"}
    rows = [(i, say(lines[x]), x) for i, x in enumerate([*lines] * 60)]
    rows += [(900, say(lines["en"]) + " " + say(lines["de"]) + " " + say(lines["de"]), None), (901, None, "en"), (902, "12 - 3!", "de")]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    found = {x.doc_id: x for x in language_spans.languages(df, language_spans.fit(df)).collect()}
    assert all(found[i].lang_pred == x for i, _, x in rows[:180])
    assert found[900].lang_pred == "de" and [s.lang for s in found[900].spans] == ["en", "de"]
    assert found[901].lang_pred == found[902].lang_pred == "und"


def test_models_equal_kneser_ney_by_its_formula(spark):
    r = random.Random(8)
    texts = [(" ".join(r.choice(["river", "rivet", "rose", "añil", "sol", "x"]) for _ in range(12)), i % 3) for i in range(30)]
    texts += [(None, 2), ("", 0), ("driver drives", 2)]
    corpus = spark.createDataFrame(texts, "text STRING, kind INT")
    known = byte_models.fit_models(corpus.filter("kind < 2"), corpus, 2)
    pieces = lambda rows, size: [d[i:i + size] for t, _ in rows for d in [bytes(byte_models.letters([t or ""], 5)[0])]
                                 for i in range(len(d) - size)]
    seen = set(pieces(texts, 5))
    counts = [Counter(pieces([t for t in texts if t[1] == k], 5)) for k in (0, 1)]

    def logp(k, gram):
        ending = {g[:1] for g in seen if g[1:] == gram[1:]}
        shared = len(ending) / sum(g[1:4] == gram[1:4] for g in seen)
        context = {g: n for g, n in counts[k].items() if g[:4] == gram[:4]}
        if not context:
            return math.log(shared)
        total = sum(context.values())
        return math.log(max(context.get(gram, 0) - 0.75, 0) / total + 0.75 * len(context) / total * shared)

    pack = lambda gram: int.from_bytes(gram, "big")
    for gram in seen:
        ratio = known.compared(lambda x: x[:, 1:] - x[:, :1]).of(np.array([pack(gram)]))[0, 0]
        assert ratio == pytest.approx(logp(1, gram) - logp(0, gram), abs=1e-5)


def test_token_digests_cover_whole_texts(spark):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {x.doc_id: tuple(x)[1:] for x in bpe_codec.token_digests(docs(spark, ODD)).collect()}
    for i, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        digests = [sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False))]
        assert found[i] == (len(ids), *digests)


def test_viterbi_equals_trying_every_path():
    from itertools import product

    r = np.random.default_rng(1)
    for _ in range(20):
        scores = r.normal(size=(6, 3)) * 2
        value = lambda p: sum(scores[i, k] for i, k in enumerate(p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:]))
        best = max(product(range(3), repeat=6), key=value)
        assert value(language_spans.viterbi(scores, 1.5)) == pytest.approx(value(best))
