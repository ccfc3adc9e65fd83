"""The export upsert store: order independence, replays and running totals.

The feed rows are made up for the test: corrections, exact copies, ties on arrival
broken by the measures, unreadable measures and a missing country.
"""

from __future__ import annotations

import datetime as dt
import decimal
import itertools
import tempfile

import pytest

from mazorca.operators.upsert import ExportUpsertStore

SCHEMA = ("id_exportacion BIGINT, id_pais BIGINT, id_periodo BIGINT, peso STRING, fob STRING, archivo STRING, "
          "recibido TIMESTAMP_NTZ")
T1, T2, T3 = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5), dt.datetime(2024, 3, 5)
ROWS = [
    (1, 5, 10, "1,5", "10,25", "a.csv", T1),
    (1, 5, 10, "1,5", "12,00", "b.csv", T2),      # correction
    (2, 6, 11, "2", "3", "a.csv", T1),
    (2, 6, 11, "2", "3", "a.csv", T1),            # exact copy
    (3, 7, 12, "1", "4", "b.csv", T2),
    (3, 8, 12, "1", "9", "b.csv", T2),            # same arrival, larger FOB wins
    (4, None, 13, " 7 ", "x", "c.csv", T3),       # missing country, unreadable FOB
    (4, 9, 13, "1", "1", "a.csv", T1),
    (5, 5, 10, "1.000,5", "2.000", "c.csv", T3),
]


def _money(text):
    t = text.strip().replace(".", "").replace(",", ".")
    try:
        return decimal.Decimal(t)
    except decimal.InvalidOperation:
        return decimal.Decimal(0)


def _expected_state():
    best = {}
    for r in ROWS:
        key = (r[6], _money(r[4]), _money(r[3]), r[1] or 0, r[2], r[5], r[1] or -1, r[3], r[4])
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    return {k: (v[1][1] or 0, v[1][2], float(_money(v[1][3])), float(_money(v[1][4])), v[1][5])
            for k, v in best.items()}


def _state(store):
    return {r.id_exportacion: (r.id_pais, r.id_periodo, r.peso_t_miles, r.fob_usd_miles, r.archivo)
            for r in store.fact().collect()}


def _totals(store):
    return {(r.id_pais, r.id_periodo): (r.fob_total, r.peso_total, r.filas)
            for r in store.totals().selectExpr("id_pais", "id_periodo", "CAST(fob_s AS DOUBLE) AS fob_total",
                                               "CAST(peso_s AS DOUBLE) AS peso_total", "filas").collect()}


def _expected_totals():
    out = {}
    for pais, periodo, peso, fob, _ in _expected_state().values():
        f, p, n = out.get((pais, periodo), (0.0, 0.0, 0))
        out[(pais, periodo)] = (f + fob, p + peso, n + 1)
    return out


@pytest.mark.parametrize("order", [("a.csv", "b.csv", "c.csv"), ("c.csv", "b.csv", "a.csv"),
                                   ("b.csv", "c.csv", "a.csv")])
def test_merge_order_does_not_matter(spark, order):
    df = spark.createDataFrame(ROWS, SCHEMA)
    store = ExportUpsertStore(spark, tempfile.mkdtemp(prefix="upsert-"), buckets=4)
    for batch, name in enumerate(order):
        store.merge_rows(df.filter(df.archivo == name), batch, with_totals=True)
    assert _state(store) == _expected_state()
    assert _totals(store) == _expected_totals()


def test_replayed_batch_is_skipped_and_whole_feed_merges_once(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    store = ExportUpsertStore(spark, tempfile.mkdtemp(prefix="upsert-"), buckets=3)
    assert store.merge_deliveries(df.filter(df.archivo != "c.csv"), with_totals=True) == 2
    assert store.merge_rows(df, 0) is False
    assert store.merge_deliveries(df, with_totals=True) == 1
    assert store.merge_deliveries(df, with_totals=True) == 0
    assert _state(store) == _expected_state()
    got = _totals(store)
    exp = _expected_totals()
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][2] == exp[k][2]
        assert got[k][0] == pytest.approx(exp[k][0]) and got[k][1] == pytest.approx(exp[k][1])


def test_every_grouping_of_files_gives_one_state(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    names = ["a.csv", "b.csv", "c.csv"]
    states = []
    for cut in itertools.combinations(names, 2):
        store = ExportUpsertStore(spark, tempfile.mkdtemp(prefix="upsert-"), buckets=2)
        store.merge_rows(df.filter(df.archivo.isin(*cut)), 0)
        store.merge_rows(df.filter(~df.archivo.isin(*cut)), 1)
        states.append(_state(store))
    assert all(s == _expected_state() for s in states)
