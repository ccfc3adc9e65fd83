"""Audits of the production and product reports, checked against plain Python."""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from mazorca.plans import production_star
from tests.linefiles import grouped


def _latin1_files(path: str) -> dict[str, dict[int, str]]:
    files = defaultdict(dict)
    for r in pq.read_table(path).to_pylist():
        t = r["contenido"].decode("latin-1")
        files[r["archivo"]][r["linea"]] = t[:-1] if t.endswith("\r") else t
    return files


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_production_report_layout_audit(spark, folder):
    expected = {}
    for archivo, lines in _latin1_files(os.path.join(folder, "lineas_produccion.parquet")).items():
        head = len(lines[3].split(";")) if 3 in lines else None
        data = [len(t.split(";")) for n, t in lines.items() if n > 3 and t != ""]
        expected[archivo] = (len(lines), head, len(data), sum(1 for w in data if w < 7),
                             sum(1 for w in data if head is not None and w > head), max(data) if data else None)
    got = {r.archivo: (r.lineas, r.ancho_cabecera, r.lineas_datos, r.lineas_cortas, r.lineas_largas, r.celdas_max)
           for r in production_star.production_report_layout_audit(spark, folder).collect()}
    assert got == expected


def _data_lines(lines: dict[int, str]):
    for n in sorted(lines):
        if n <= 3 or lines[n] == "":
            continue
        cells = lines[n].split(";")
        yield n, [(cells[j] if j < len(cells) and cells[j] != "" else None) for j in range(7)]


def test_production_dropped_rows(spark, folder):
    expected = set()
    for archivo, lines in _latin1_files(os.path.join(folder, "lineas_produccion.parquet")).items():
        prov = None
        for n, cell in _data_lines(lines):
            if cell[1] is not None:
                prov = cell[1]
            if prov is None:
                expected.add((archivo, n, "sin_provincia"))
            elif grouped(cell[5]) is None:
                expected.add((archivo, n, "sin_produccion"))
    got = {(r.archivo, r.linea, r.motivo) for r in production_star.production_dropped_rows(spark, folder).collect()}
    assert got == expected


def test_production_subtotal_check(spark, folder):
    expected = {}
    for archivo, lines in _latin1_files(os.path.join(folder, "lineas_produccion.parquet")).items():
        region = None
        seen = []
        for n, cell in _data_lines(lines):
            if cell[0] is not None and cell[0].strip() != "":
                region = cell[0].strip()
            is_sub = cell[0] is not None and cell[0].strip() not in ("", "TOTAL") and cell[1] is None
            prod = grouped(cell[5])
            if is_sub:
                detail = [p for r, p, sub, has_prov, has_reg in seen
                          if r == region and not sub and (has_prov or not has_reg) and p is not None]
                d = sum(detail) if detail else 0.0
                expected[(archivo, n)] = (region, prod, d, None if prod is None else prod - d)
            seen.append((region, prod, is_sub, cell[1] is not None,
                         cell[0] is not None and cell[0].strip() != ""))
    got = {(r.archivo, r.linea): (r.region, r.subtotal, r.detalle, r.diferencia)
           for r in production_star.production_subtotal_check(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k, (region, sub, det, dif) in expected.items():
        g = got[k]
        assert g[0] == region and (g[1] == pytest.approx(sub) if sub is not None else g[1] is None), (k, g)
        assert g[2] == pytest.approx(det) and (g[3] == pytest.approx(dif) if dif is not None else g[3] is None)


def _normal_form(name: str) -> str:
    t = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    return " ".join(t.split()).strip()
