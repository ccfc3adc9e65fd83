"""Merged series and version histories against plain-Python versions, over whole tables and on
made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import re
import statistics
from collections import defaultdict

import pytest

from mazorca.operators.history import ExportHistory, as_of, export_version_history
from mazorca.operators.ordering import neighbours
from mazorca.plans import histories
from tests.conftest import _close
from tests.linefiles import grouped, line_frame, line_rows, price_star_py, read_files
from tests.test_upsert import SCHEMA


def same_rows(got, expected):
    order = lambda r: [(v is not None, str(v)) for v in r if not isinstance(v, float)]
    got, expected = sorted(map(tuple, got), key=order), sorted(expected, key=order)
    assert len(got) == len(expected)
    assert not [(g, e) for g, e in zip(got, expected) if not _close(g, e)][:3]


def production_py(path):
    kept = defaultdict(lambda: [[] for _ in range(4)])
    for name, raw in read_files(path).items():
        lines = []
        for i, x in enumerate(raw, 1):
            text = re.sub("\r$", "", x.decode("latin-1"))
            if i > 3 and text:
                lines.append([c or None for c in (text.split(";") + [""] * 7)[:7]])
        last = prov = reg = None
        regions = []
        for c in lines:
            last = c[0] or last
            regions.append(last and last.strip())
        year = re.search("cacao_([0-9]{4})", name)
        for i, c in enumerate(lines):
            if c[1] is not None:
                prov, reg = c[1], c[0] or reg
            edge = i == 0 or i == len(lines) - 1 or regions[i - 1] != regions[i] or regions[i + 1] != regions[i]
            if prov is None or grouped(c[5]) is None or (c[0] is not None and c[1] is None and edge):
                continue
            key = (year and int(year[1]), reg and reg.strip(), prov.strip(), (c[2] or "").strip() or None)
            for values, cell in zip(kept[name, key], c[3:]):
                values += [grouped(cell)] if grouped(cell) is not None else []
    last = {}
    for name, key in kept:
        last[key[:3]] = max(last.get(key[:3], ""), name)
    out = {k: ([sum(v) if v else None for v in values], n) for (n, k), values in kept.items() if last[k[:3]] == n}
    rows = []
    for k, (values, name) in out.items():
        before = out.get((k[0] - 1, *k[1:])) if k[0] else None
        rows.append((*k, *values, name, values[2] / before[0][2] - 1 if before and before[0][2] else None))
    return rows


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_production_series_equals_a_plain_reading(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    same_rows(histories.production_history(spark, base).collect(), production_py(f"{base}/lineas_produccion.parquet"))


def test_neighbours_reach_over_buckets(spark):
    rows = [(f, i * 3, v) for f in "ab" for i, v in enumerate(["x", "x", None, None, "y", "y", "x"])]
    got = neighbours(spark.createDataFrame(rows, "f string, i long, v string"), ["f"], "i", "v", bucket_size=4)
    values = {(r.f, r.i): (r.anterior and tuple(r.anterior), r.siguiente and tuple(r.siguiente)) for r in got.collect()}
    assert len(values) == len(rows)
    for n, (f, i, _) in enumerate(rows):
        near = [rows[m][2:] if 0 <= m < len(rows) and rows[m][0] == f else None for m in (n - 1, n + 1)]
        assert values[f, i] == tuple(near)


def test_merged_headings_and_overlapping_product_reports(spark):
    metrics = "\tPeso (t)\tFOB (USD miles)\tPeso (t)\tFOB (USD miles)"
    old = "Producto\t2019\t\t2020\t\n" + metrics + "\nCafé – oro\t1\t2\t3\t4\nPiña\t1\t1\t5\t6"
    new = "Producto\t2020\t2020\t2021\t \n" + metrics + "\nCAFE  – ORO\t7\t8\t-\t1\npiña\t-\t9\t1.000,5\t2\nPIÑA \t\t\t3\t4"
    lines = line_rows("a.csv", old, "cp1252") + line_rows("b.csv", new, "utf-8")
    got = {(r.producto, r.anio): (float(r.peso), float(r.fob), r.archivo, r.informes)
           for r in histories.product_series(line_frame(spark, lines)).collect()}
    assert got == {("cafe – oro", 2019): (1, 2, "a.csv", 1), ("cafe – oro", 2020): (7, 8, "b.csv", 2),
                   ("pina", 2019): (1, 1, "a.csv", 1), ("pina", 2020): (5, 6, "a.csv", 1), ("pina", 2021): (3, 4, "b.csv", 1)}


def test_supply_balance_keeps_years_of_either_side(spark):
    grown = spark.createDataFrame([(2020, 8.0, 4.0), (2020, 2.0, None), (2021, 0.0, None), (None, 9.0, 9.0)],
                                  "anio int, produccion_tm double, ventas_tm double")
    sold = spark.createDataFrame([("cacao", 2020, 3.0, 1.0), ("licor de cacao", 2020, 2.0, 1.0), ("rosas", 2020, 9.0, 9.0),
                                  ("cacao", 2021, 1.0, 1.0), ("cacao", 2022, 1.0, 2.0)],
                                 "producto string, anio int, peso_toneladas double, valor_fob_miles_usd double")
    assert sorted(map(tuple, histories.supply_balance_of(grown, sold).collect())) == [
        (2020, 10.0, 4.0, 5.0, 2.0, 0.5, 1.25), (2021, 0.0, None, 1.0, 1.0, None, None), (2022, None, None, 1.0, 2.0, None, None)]


DAY = [dt.datetime(2024, 1, d) for d in range(1, 9)]
FEED = [(1, 5, 10, "1", "2", "a", DAY[0]), (1, 5, 10, "1,0", "2", "c", DAY[2]), (1, 5, 10, "1", "9", "b", DAY[1]),
        (1, 6, 10, "1", "9", "d", DAY[3]), (1, 5, 10, "1", "9", "d", DAY[3]), (2, None, 11, "x", None, "a", DAY[0]),
        (2, 0, 11, "0", "n/d", "d", DAY[3]), (3, 1, 1, "1", "1", "b", DAY[1]), (3, 1, 1, "1", "1", "b", DAY[1]),
        (4, 1, 1, "0,12345678901", "7" * 29, "c", DAY[2])]  # longer than an exact amount can be


def versions_py(rows):
    number = lambda s: grouped((s or "").strip()) or 0.0
    best = defaultdict(dict)
    for i, pais, periodo, peso, fob, _, at in rows:
        v = number(fob), number(peso), pais or 0, periodo
        best[i][at] = max(best[i].get(at, v), v)
    out = []
    for i, arrivals in best.items():
        opened = []
        before = None
        for at in sorted(arrivals):
            if arrivals[at] != before:
                opened.append((at, arrivals[at]))
            before = arrivals[at]
        for n, (at, (fob, peso, pais, periodo)) in enumerate(opened, 1):
            until = opened[n][0] if n < len(opened) else None
            out.append((i, n, pais, periodo, peso, fob, at, until, until is None))
    return out


@pytest.mark.parametrize("order,layers", [("abcd", 16), ("dcba", 2), ("cabd", 1)])
def test_late_files_split_versions_whatever_the_order(spark, tmp_path, order, layers):
    feed = spark.createDataFrame(FEED, SCHEMA)
    history = ExportHistory(spark, str(tmp_path), layers)
    for name in order:
        assert history.merge(feed.filter(feed.archivo == name)) == 1
    # a merge that stopped before its commit leaves files that nobody reads
    history.log.write("arrivals", max(history.log.committed()) + 1, history.arrivals().limit(1))
    assert history.merge(feed) == 0
    assert len(history.layers()) <= layers + 1
    same_rows(history.publish().collect(), versions_py(FEED))


def test_all_versions_of_the_feed_equal_a_plain_reading(spark, data_root):
    import pyarrow.parquet as pq

    base = os.path.join(data_root, "odd")
    columns = ["id_exportacion", "id_pais", "id_periodo", "peso", "fob", "archivo", "recibido"]
    rows = [tuple(r[c] for c in columns) for r in pq.read_table(f"{base}/exportaciones_pais.parquet").to_pylist()]
    history = export_version_history(spark, base).cache()
    same_rows(history.collect(), versions_py(rows))
    moment = sorted({r[6] for r in rows})[40]
    valid = as_of(history, moment)
    assert valid.count() == valid.select("id_exportacion").distinct().count() == len({r[0] for r in rows if r[6] <= moment})
