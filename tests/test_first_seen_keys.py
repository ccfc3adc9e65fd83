"""First-seen numbering across bucket boundaries, against a plain-Python numbering."""

from __future__ import annotations

import random

from mazorca.operators.dimensions import first_seen_keys


def test_first_seen_keys_with_tiny_buckets(spark):
    rng = random.Random(11)
    rows = []
    for archivo in ("a.csv", "b.csv", "c.csv"):
        for linea in rng.sample(range(1, 200), 60):
            key = rng.choice(["x", "y", "z", "w", "v", "x"]) + str(rng.randint(0, 9))
            rows.append((archivo, linea, key if rng.random() > 0.1 else None))
    df = spark.createDataFrame(rows, "archivo STRING, linea BIGINT, k STRING")
    expected = {}
    for archivo, linea, k in sorted(rows, key=lambda r: (r[0], r[1])):
        expected.setdefault(k, len(expected) + 1)
    for size in (1, 3, 8192):
        got = {r.k: r.id for r in first_seen_keys(df, ["k"], ["archivo", "linea"], "id", bucket_size=size).collect()}
        assert got == expected, size
    pref = {r.k: r.id for r in first_seen_keys(df, ["k"], ["archivo", "linea"], "id", prefix="P", bucket_size=2)
            .collect()}
    assert pref == {k: f"P{n:03d}" for k, n in expected.items()}
