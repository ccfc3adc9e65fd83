"""Mojibake and product report audits, checked against plain-Python readings of the bytes."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from mazorca.plans import audits, product_star
from tests.linefiles import grouped

SUSPECT = re.compile("[\ufffd\u0080-\u009f]|[\u00c3\u00c2][\u0080-\u00bf]")


def _files(path: str) -> dict[str, dict[int, bytes]]:
    files = defaultdict(dict)
    for r in pq.read_table(path).to_pylist():
        files[r["archivo"]][r["linea"]] = r["contenido"]
    return files


def _label(lines: dict[int, bytes]) -> str:
    first = lines.get(1, b"")
    if first.startswith(b"\xff\xfe"):
        return "UTF-16LE"
    if first.startswith(b"\xef\xbb\xbf"):
        return "UTF-8-BOM"
    try:
        for b in lines.values():
            b.decode("utf-8")
    except UnicodeDecodeError:
        return "ISO-8859-1"
    return "UTF-8"


def _decode(raw: bytes, label: str) -> str:
    if label == "UTF-16LE":
        even = raw[: len(raw) - len(raw) % 2].decode("utf-16-le", errors="replace")
        t = even + ("\ufffd" if len(raw) % 2 else "")
    elif label == "ISO-8859-1":
        t = raw.decode("latin-1")
    else:
        t = raw.decode("utf-8", errors="replace")
    if t.startswith("\ufeff"):
        t = t[1:]
    return t[:-1] if t.endswith("\r") else t


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_encoding_mojibake_audit(spark, folder):
    expected = {}
    for table in ("lineas_precios", "lineas_productos", "lineas_produccion"):
        for archivo, lines in _files(os.path.join(folder, f"{table}.parquet")).items():
            label = _label(lines)
            bad = sorted(n for n, raw in lines.items() if SUSPECT.search(_decode(raw, label)))
            if bad:
                expected[archivo] = (table, label, len(bad), bad[0])
    got = {r.archivo: (r.tabla, r.codificacion, r.sospechosas, r.primera)
           for r in audits.encoding_mojibake_audit(spark, folder).collect()}
    assert got == expected


def _reports(folder: str):
    """Per product report: its non-empty lines as (linea, cells), in line order."""
    out = {}
    for archivo, lines in _files(os.path.join(folder, "lineas_productos.parquet")).items():
        label = _label(lines)
        rows = [(n, _decode(lines[n], label).split("\t")) for n in sorted(lines)]
        out[archivo] = [(n, cells) for n, cells in rows if any(c != "" for c in cells)]
    return out


def _columns(h1, h2):
    return ["Producto"] + [f"{y}_{m}".replace(" ", "_").replace("(", "").replace(")", "")
                           for y, m in zip(h1[1:], h2[1:])]


def test_product_report_header_audit(spark, folder):
    expected = {}
    for archivo, rows in _reports(folder).items():
        if not rows:
            continue
        h1 = rows[0][1]
        h2 = rows[1][1] if len(rows) > 1 else []
        years = [c.strip() for c in h1[1:]]
        cols = _columns(h1, h2) if len(rows) > 1 else ["Producto"]
        loadable = [y for y in range(2021, 2026) if f"{y}_Peso_t" in cols and f"{y}_FOB_USD_miles" in cols]
        expected[archivo] = (sorted({int(y) for y in years if re.fullmatch(r"[0-9]{4}", y)}),
                             sum(1 for y in years if y == ""),
                             sum(1 for m in h2[1:] if m not in ("Peso (t)", "FOB (USD miles)")),
                             loadable, max(len(rows) - 2, 0))
    got = {r.archivo: (list(r.anios), r.celdas_vacias, r.metricas_otras, list(r.anios_cargables), r.lineas_producto)
           for r in product_star.product_report_header_audit(spark, folder).collect()}
    assert got == expected


def test_products_without_valid_year(spark, folder):
    seen = defaultdict(lambda: [set(), 0])
    loaded = set()
    for archivo, rows in _reports(folder).items():
        if len(rows) < 2:
            continue
        cols = _columns(rows[0][1], rows[1][1])
        for _, cells in rows[2:]:
            name = cells[0].strip()
            seen[name][0].add(archivo)
            seen[name][1] += 1
            for y in range(2021, 2026):
                if f"{y}_Peso_t" in cols and f"{y}_FOB_USD_miles" in cols:
                    pi, fi = cols.index(f"{y}_Peso_t"), cols.index(f"{y}_FOB_USD_miles")
                    p = grouped(cells[pi]) if pi < len(cells) else None
                    f = grouped(cells[fi]) if fi < len(cells) else None
                    if p is not None and f is not None:
                        loaded.add(name)
    expected = {n: (len(v[0]), v[1]) for n, v in seen.items() if n not in loaded}
    got = {r.nombre_producto: (r.archivos, r.lineas)
           for r in product_star.products_without_valid_year(spark, folder).collect()}
    assert got == expected
