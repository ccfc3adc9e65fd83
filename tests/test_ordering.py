"""Numbering, filling and running sums across bucket borders, compared with plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mazorca.operators.ordering import forward_fill, line_buckets, running_sum, sequence_ids


@pytest.fixture(scope="module")
def lines(spark):
    """One long file and 300 short ones, with gaps between the line numbers."""
    rng = random.Random(5)
    sizes = {"m-long": 900} | {f"f{i:03}": rng.randint(1, 4) for i in range(300)}
    rows = [(name, line, rng.choice([None, None, None, f"v{line}"]), rng.choice([None, 1, 2, 3]))
            for name, n in sizes.items() for line in sorted(rng.sample(range(1, 3 * n + 1), n))]
    mixed = rng.sample(rows, len(rows))
    return spark.createDataFrame(mixed, "archivo STRING, linea BIGINT, v STRING, n INT").repartition(7), sorted(
        rows, key=lambda r: r[:2])


@pytest.mark.parametrize("bucket", [4, 100, 8192])
def test_numbers_follow_file_and_line(lines, bucket):
    df, rows = lines
    out = sequence_ids(df, line_buckets(bucket_size=bucket), ["archivo", "linea"], "id")
    assert sorted((r.id, r.archivo, r.linea) for r in out.collect()) == [(i, *r[:2]) for i, r in enumerate(rows, 1)]


@pytest.mark.parametrize("bucket", [3, 50])
def test_fill_and_running_sum_cross_buckets(lines, bucket):
    df, rows = lines
    filled, sums, last, total = {}, {}, {}, {}
    for name, line, v, n in rows:
        last[name] = v if v is not None else last.get(name)
        filled[name, line] = last[name]
        sums[name, line] = total.get(name, 0)
        total[name] = total.get(name, 0) + (n or 0)
    out = forward_fill(df, ["archivo"], "linea", ["v"], bucket_size=bucket)
    assert {(r.archivo, r.linea): r.v for r in out.collect()} == filled
    out = running_sum(df, ["archivo"], "linea", "n", "s", bucket_size=bucket)
    assert {(r.archivo, r.linea): r.s for r in out.select("archivo", "linea", F.col("s")).collect()} == sums
