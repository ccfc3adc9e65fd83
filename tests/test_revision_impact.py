"""Re-deliveries per delivery file, against a plain-Python walk over each id's arrivals."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from mazorca.plans import exports


def _measure(text):
    if text is None:
        return Decimal(0)
    t = text.strip().replace(".", "")
    return Decimal(t.replace(",", ".")) if re.fullmatch(r"[0-9]+(,[0-9]+)?", t) else Decimal(0)


def _nulls_first(v):
    return (0,) if v is None else (1, v)


def revision_impact_py(rows):
    arrivals = defaultdict(dict)
    for r in rows:
        v = (_measure(r["fob"]), _measure(r["peso"]), r["id_pais"] or 0, r["id_periodo"], r["archivo"],
             r["id_pais"], r["peso"], r["fob"])
        key = tuple(_nulls_first(x) for x in v)
        cur = arrivals[r["id_exportacion"]].get(r["recibido"])
        if cur is None or key > cur[0]:
            arrivals[r["id_exportacion"]][r["recibido"]] = (key, v)
    out = defaultdict(lambda: [0, 0, 0, 0, Decimal(0), Decimal(0)])
    for versions in arrivals.values():
        seq = [versions[t][1] for t in sorted(versions)]
        for before, after in zip(seq, seq[1:]):
            o = out[after[4]]
            o[0] += 1
            o[1] += int(before[:4] != after[:4])
            o[2] += int(before[2] != after[2])
            o[3] += int(before[3] != after[3])
            o[4] += before[0]
            o[5] += after[0]
    return {k: (a, b, c, d, float(e), float(f), float(f - e)) for k, (a, b, c, d, e, f) in out.items()}


def _got(df):
    return {r.archivo: (r.reentregas, r.corregidas, r.cambios_pais, r.cambios_periodo, r.fob_anterior,
                        r.fob_nuevo, r.cambio_fob) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revision_impact_matches_plain_python(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expected = revision_impact_py(pq.read_table(os.path.join(base, "exportaciones_pais.parquet")).to_pylist())
    got = _got(exports.export_revision_impact(spark, base))
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        assert got[k][:4] == e[:4], k
        assert got[k][4:] == pytest.approx(e[4:]), k


def test_revision_impact_small_case(spark):
    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    rows = [
        (1, 5, 10, "1", "10", "a.csv", t1),
        (1, 5, 10, "1", "12", "b.csv", t2),   # corrected FOB
        (2, 6, 11, "1", "3", "a.csv", t1),
        (2, 6, 11, "1", "3", "b.csv", t2),    # delivered again unchanged
        (3, 7, 12, "1", "4", "b.csv", t2),
        (3, 8, 13, "1", "4", "c.csv", t3),    # country and period changed
        (4, 9, 14, "1", "1", "c.csv", t3),    # first arrival only
    ]
    df = spark.createDataFrame(rows, "id_exportacion BIGINT, id_pais BIGINT, id_periodo BIGINT, peso STRING, "
                                     "fob STRING, archivo STRING, recibido TIMESTAMP_NTZ")
    assert _got(exports.export_revision_impact_of(df)) == {
        "b.csv": (2, 1, 0, 0, 13.0, 15.0, 2.0),
        "c.csv": (1, 1, 1, 1, 4.0, 4.0, 0.0),
    }


def test_rows_are_dealt_out_before_they_are_sorted(spark):
    feed = spark.range(0, 4000, 1, 4).selectExpr(
        "id % 1000 id_exportacion", "1L id_pais", "1L id_periodo", "'1' peso", "string(id div 1000) fob", "string(id div 2000) archivo",
        "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, int(id div 2000)) recibido")
    out = exports.export_revision_impact_of(feed)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")  # the last lines come first
    # of the rows of one arrival the larger FOB counts, also if different tasks read them
    assert _got(out) == {"1": (1000, 1000, 0, 0, 1000.0, 3000.0, 2000.0)}
