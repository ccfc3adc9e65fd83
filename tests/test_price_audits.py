"""Price sheet audits and the period calendar, checked against plain Python and SQL."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from mazorca.plans import price_star
from mazorca.plans.common import source

REQUIRED = ["anio", "mes", "semana", "cacao_grado_1", "cacao_grado_2", "cacao_grado_3"]
MONTHS = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre", "octubre",
          "noviembre", "diciembre"]


def _text(raw: bytes) -> str:
    t = raw.decode("utf-8", errors="replace")
    if t.startswith("\ufeff"):
        t = t[1:]
    return t[:-1] if t.endswith("\r") else t


def _norm(name: str) -> str:
    return name.strip().lower().replace(" ", "_").translate(str.maketrans("áéíóú", "aeiou"))


def _sheets(path: str) -> dict[str, dict[int, str]]:
    files = defaultdict(dict)
    for r in pq.read_table(path).to_pylist():
        files[r["archivo"]][r["linea"]] = _text(r["contenido"])
    return files


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_price_sheet_column_audit_matches_plain_python(spark, folder):
    expected = {}
    for archivo, lines in _sheets(os.path.join(folder, "lineas_precios.parquet")).items():
        cols = [_norm(c) for c in lines[1].split(";")] if 1 in lines else []
        expected[archivo] = (cols, [c for c in REQUIRED if c not in cols], [c for c in cols if c not in REQUIRED],
                             sum(1 for n in lines if n > 1))
    got = {r.archivo: (list(r.columnas), list(r.faltantes), list(r.extras), r.lineas_datos)
           for r in price_star.price_sheet_column_audit(spark, folder).collect()}
    assert got == expected


def test_price_week_gaps_match_plain_python(spark, folder):
    expected = {}
    for archivo, lines in _sheets(os.path.join(folder, "lineas_precios.parquet")).items():
        cols = [_norm(c) for c in lines[1].split(";")] if 1 in lines else []
        weeks = Counter()
        if "semana" in cols:
            i = cols.index("semana")
            for n, text in lines.items():
                if n == 1 or text == "":
                    continue
                cells = text.split(";")
                v = cells[i] if i < len(cells) else None
                w = 0 if v in (None, "") else (int(v.strip()) if re.fullmatch(r"[+-]?\d{1,9}", v.strip()) else None)
                if w is not None and w > 0:
                    weeks[w] += 1
        top = max(weeks) if weeks else None
        missing = [w for w in range(1, top + 1) if w not in weeks] if top else []
        expected[archivo] = (top, missing, sorted(w for w, n in weeks.items() if n >= 2))
    got = {r.archivo: (r.semana_max, list(r.faltantes), list(r.repetidas))
           for r in price_star.price_week_gaps(spark, folder).collect()}
    assert got == expected


def _fecha(anio, mes):
    m = None if mes is None else re.sub(r"^\s+|\s+$", "", mes).lower()
    if anio is None or not 1 <= anio <= 9999 or m not in MONTHS:
        return None
    return dt.date(anio, MONTHS.index(m) + 1, 1)
