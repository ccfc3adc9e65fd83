"""Approximate answers checked against exact ones within their stated error, and the
file encoding labels checked against a plain-Python reading of the raw bytes."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from mazorca.plans import audits, exports
from mazorca.plans.common import source
from tests.conftest import duck_for

CURRENT_FOB_SQL = """
WITH parsed AS (
  SELECT *, coalesce(id_pais, 0) AS pais,
    coalesce(CASE WHEN regexp_full_match(replace(trim(fob), '.', ''), '[0-9]+(,[0-9]+)?')
      THEN CAST(replace(replace(trim(fob), '.', ''), ',', '.') AS DECIMAL(24,6)) END, 0) AS fob_v,
    coalesce(CASE WHEN regexp_full_match(replace(trim(peso), '.', ''), '[0-9]+(,[0-9]+)?')
      THEN CAST(replace(replace(trim(peso), '.', ''), ',', '.') AS DECIMAL(24,6)) END, 0) AS peso_v
  FROM exportaciones_pais)
SELECT pais, CAST(fob_v AS DOUBLE) FROM (
  SELECT *, row_number() OVER (PARTITION BY id_exportacion ORDER BY recibido DESC, fob_v DESC, peso_v DESC) AS rn
  FROM parsed) WHERE rn = 1"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_destinations_within_five_percent(spark, base):
    con = duck_for(base)
    exact = dict(con.execute("SELECT id_periodo, count(DISTINCT id_pais) FROM exportaciones_pais "
                             "GROUP BY id_periodo").fetchall())
    got = {r.id_periodo: r.destinos for r in exports.approx_distinct_destinations(spark, base).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def _exact_quantile(values, q):
    # Smallest v with at least q*n values <= v.
    n = len(values)
    need = max(1, math.ceil(q * n - 1e-12))
    return values[need - 1]


def test_approx_fob_quantiles_within_rank_error(spark, base):
    con = duck_for(base)
    per = defaultdict(list)
    for pais, fob in con.execute(CURRENT_FOB_SQL).fetchall():
        per[pais].append(fob)
    got = {r.id_pais: (r.p50, r.p90, r.p99) for r in exports.approx_fob_quantiles(spark, base).collect()}
    assert got.keys() == per.keys()
    for pais, values in per.items():
        values.sort()
        for q, v in zip((0.5, 0.9, 0.99), got[pais]):
            lo = _exact_quantile(values, max(q - 0.01, 0.0))
            hi = _exact_quantile(values, min(q + 0.01, 1.0))
            exact = _exact_quantile(values, q)
            assert lo <= v <= hi or abs(v - exact) <= 0.01 * abs(exact), (pais, q, v, lo, hi)


def _label(lines: dict[int, bytes]) -> str:
    first = lines[min(lines)]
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


def test_file_encodings_match_plain_python(spark, base):
    tables = {t: source(spark, base, t) for t in ("lineas_precios", "lineas_productos", "lineas_produccion")}
    expected = {}
    for name, df in tables.items():
        files = defaultdict(dict)
        for r in df.select("archivo", "linea", "contenido").toLocalIterator():
            files[r.archivo][r.linea] = bytes(r.contenido)
        for archivo, lines in files.items():
            expected[archivo] = (name, _label(lines), len(lines))
    got = {r.archivo: (r.tabla, r.codificacion, r.lineas)
           for r in audits.classify_file_encodings(spark, base).collect()}
    assert got == expected
