"""Near-duplicate groups, benchmark leaks and license phrases against brute force on small texts.

All texts are made up for these tests."""

import random

from mazorca.llm import decontamination, license_scan, simhash_dedup
from mazorca.llm.components import connected_components

DOCS = "doc_id BIGINT, text STRING, score STRING, fingerprint INT"


def docs(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], DOCS)


def words(seed, n):
    r = random.Random(seed)
    return [r.choice("stone river cloud amber field north quiet lamp seven tiger maple orbit".split()) + str(r.randrange(90))
            for _ in range(n)]


def brute_groups(rows):
    prints = [(i, simhash_dedup.fingerprint(t)) for i, t in rows]
    group = {i: i for i, _ in prints}
    for _ in prints:
        for i, a in prints:
            for j, b in prints:
                if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_groups_match_all_pairs(spark):
    texts = [None, "", " \n", "One", "one", "two words"]
    for s in range(6):
        base = words(s, 300)
        texts += [" ".join(base), " ".join(base), " ".join(base[:-1]), " ".join([*base[:150], "odd", *base[150:]])]
    rows = simhash_dedup.near_duplicate_groups(docs(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_groups(list(enumerate(texts)))
    kept = simhash_dedup.keep_one_per_group(docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "score", "fingerprint"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows})


def test_repeated_rows_null_ids_and_empty_tables(spark):
    long = " ".join(words(9, 80))
    df = docs(spark, [long, long, long, "alone here now", "alone here now"], [5, 5, None, None, None])
    assert simhash_dedup.near_duplicate_groups(df).count() == 5
    assert sorted(r.text for r in simhash_dedup.keep_one_per_group(df).collect()) == sorted([long, "alone here now"])
    assert simhash_dedup.near_duplicate_groups(df.limit(0)).count() == 0


def test_different_texts_under_one_id_are_judged_apart(spark):
    one, two, item = (" ".join(words(s, 60)) for s in (21, 22, 23))
    df = docs(spark, [one, two, one, f"{two} {item}"], [7, 7, 8, 9])
    kept = simhash_dedup.keep_one_per_group(df).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(7, one), (7, two), (9, f"{two} {item}")])
    bench = spark.createDataFrame([(1, one)], "item_id BIGINT, text STRING")
    left = decontamination.without_leaks(df, bench).collect()
    assert sorted((r.doc_id, r.text) for r in left) == sorted([(7, two), (9, f"{two} {item}")])


def test_every_close_pair_shares_a_grid_cell():
    masks = [m & (2 ** 64 - 1) for m in simhash_dedup.grid_masks()]
    r = random.Random(3)
    for _ in range(300):
        changed = {r.randrange(64) // 2 for _ in range(3)}
        assert any(all(not m >> 2 * s & 3 for s in changed) for m in masks)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_leaks_are_found_in_long_texts_and_clean_ones_stay(spark):
    items = [" ".join(words(50 + i, n)) for i, n in enumerate((3, 5, 12, 40, 200))] + [None, "", "..."]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id BIGINT, text STRING")
    around = " ".join(words(99, 3000))
    texts = [f"{around} {t} {around}" for t in items[:5]] + [around, None, "", items[3].upper().replace(" ", ", ")]
    part = items[4].split()
    texts += [" ".join(part[:170]), " ".join(part[:150])]  # 166 and 146 of 196 shingles
    found = decontamination.leaked_items(docs(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (8, 3), (9, 4)}
    left = decontamination.without_leaks(docs(spark, texts), bench)
    assert sorted(r.doc_id for r in left.collect()) == [5, 6, 7, 10]
    assert decontamination.leaked_items(docs(spark, texts), bench.limit(0)).count() == 0


def test_license_places_and_labels(spark):
    texts = ["The MIT License, and the mit-license again; CC BY-NC", "GNU General Public License", "limit license", None, "",
             "Redistribution and use in source and also binary forms, with or without modification, are permitted"]
    rows = {r.doc_id: r for r in license_scan.license_mentions(docs(spark, texts)).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word) == (11, 3, 1, 8)
    assert rows[0].base_labels == "cc-by,mit" and rows[1].base_labels == "gpl"
    assert [rows[i].n_base for i in (2, 3, 4, 5)] == [0] * 4 and rows[3].first_word is None
    assert rows[5].base_labels == "" and rows[5].labels == "bsd" and 0.8 <= rows[5].score < 1
    assert license_scan.license_mentions(docs(spark, ["mit license"] * 3, [1, 1, None])).count() == 3
