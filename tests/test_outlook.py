"""Late months, demand, change drivers and the customs queries, against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from mazorca.functions.calendar import MONTHS_ES
from mazorca.plans import customs, outlook, outlook_sql
from tests.conftest import assert_same_rows, duck_for
from tests.test_revision_impact import _measure, _nulls_first

FEED = ("id_exportacion BIGINT, id_pais BIGINT, id_periodo BIGINT, peso STRING, fob STRING, archivo STRING, "
        "recibido TIMESTAMP_NTZ")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (outlook.export_change_drivers, outlook_sql.EXPORT_CHANGE_DRIVERS_SQL),
    (customs.destination_category_exports, outlook_sql.DESTINATION_CATEGORY_EXPORTS_SQL),
    (customs.export_price_index, outlook_sql.EXPORT_PRICE_INDEX_SQL),
], ids=["drivers", "categories", "price_index"])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    base = os.path.join(data_root, folder)
    con = duck_for(base)
    for name in ("partidas_exportacion", "arancel"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    assert_same_rows(query(spark, base), con.execute(sql).fetchall())


def nowcast_py(periods, rows):
    """The development of every month, recounted from all rows for every date."""
    month = {r["id_periodo"]: r["anio"] * 12 + MONTHS_ES.index(r["mes"].lower()) for r in periods}
    last, first = max(month.values()), min(month.values())
    ordered = sorted(rows, key=lambda r: (r["recibido"], _measure(r["fob"]), _measure(r["peso"]), r["id_pais"] or 0,
                                          _nulls_first(r["id_periodo"])))
    arrival = lambda r: r["recibido"].year * 12 + r["recibido"].month - 1
    known, totals, at = {}, defaultdict(Decimal), {}
    due = iter(ordered)
    row = next(due, None)
    for now in range(first, last + 1):
        while row is not None and arrival(row) <= now:
            for r, sign in ((known.get(row["id_exportacion"]), -1), (row, 1)):
                if r is not None:
                    totals[month.get(r["id_periodo"])] += sign * _measure(r["fob"])
            known[row["id_exportacion"]] = row
            row = next(due, None)
        at.update({(p, now - p): totals[p] for p in set(month.values()) if p <= now})
    final, latest = defaultdict(Decimal), {r["id_exportacion"]: r for r in ordered}
    for r in latest.values():
        final[month.get(r["id_periodo"])] += _measure(r["fob"])
    out = []
    for p in sorted(set(month.values())):
        guess = float(at[p, last - p])
        for k in range(last - p, last - first):
            old = [q for q in set(month.values()) if q + k + 1 <= last]
            base = float(sum(at[q, k] for q in old))
            guess = None if guess is None or base == 0 else guess * float(sum(at[q, k + 1] for q in old)) / base
        out.append((dt.date(p // 12, p % 12 + 1, 1), float(at[p, last - p]), guess, float(final[p]),
                    guess / float(final[p]) - 1 if final[p] and guess is not None else None))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nowcast_matches_a_recount(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    periods, rows = (pq.read_table(os.path.join(base, f"{t}.parquet")).to_pylist() for t in ("periodos", "exportaciones_pais"))
    assert_same_rows(outlook.export_fob_nowcast(spark, base), nowcast_py(periods, rows))


def test_nowcast_moves_a_corrected_record_to_its_new_month(spark):
    periods = [(1, "Enero", 2024), (2, "Febrero", 2024), (3, "Marzo", 2024)]
    rows = [
        (1, 5, 1, "1", "100", "a", dt.datetime(2024, 1, 20)),
        (2, 5, 1, "1", "100", "b", dt.datetime(2024, 2, 20)),   # late
        (3, 5, 2, "1", "50", "b", dt.datetime(2024, 2, 20)),
        (1, 5, 2, "1", "80", "c", dt.datetime(2024, 3, 20)),    # belongs to the second month after all
        (4, 5, 3, "1", "10", "d", dt.datetime(2024, 6, 1)),     # after the last month
    ]
    p = spark.createDataFrame(periods, "id_periodo BIGINT, mes STRING, anio INT")
    df = outlook.export_fob_nowcast_of(p, spark.createDataFrame(rows, FEED))
    got = {r.mes_inicio.month: (r.fob_conocido, r.fob_estimado, r.fob_final) for r in df.collect()}
    # Known at delays 0, 1, 2: January 100, 200, 100; February 50, 130; March 0.
    assert got[1] == (100.0, 100.0, 100.0)
    assert got[2] == (130.0, pytest.approx(130.0 * 100 / 200), 130.0)
    assert got[3] == (0.0, 0.0, 10.0)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_repeating_last_year(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = outlook.destination_demand_forecast(spark, base).collect()
    real = {(r.pais, r.mes_inicio): float(r.fob_s) for r in outlook.monthly_country_totals(
        outlook.current_rows(outlook.source(spark, base, "exportaciones_pais"), outlook.KEYS),
        outlook.source(spark, base, "periodos")).collect()}
    tested = [r for r in rows if r.tramo == "prueba"]
    countries = {c for c, _ in real}
    assert len(rows) == 24 * len(countries) and len(tested) == 12 * len(countries)
    assert all(r.pronostico >= 0 and (r.fob_real is None) == (r.tramo == "futuro") for r in rows)
    assert all(r.fob_real == pytest.approx(real.get((r.id_pais, r.mes_inicio), 0.0)) for r in tested)
    year_ago = lambda r: real.get((r.id_pais, r.mes_inicio.replace(year=r.mes_inicio.year - 1)), 0.0)
    assert sum((r.pronostico - r.fob_real) ** 2 for r in tested) < sum((year_ago(r) - r.fob_real) ** 2 for r in tested)


def test_forecast_never_looks_at_the_tested_year(spark):
    periods = [(y * 12 + m, name, 2020 + y) for y in range(3) for m, name in enumerate(MONTHS_ES)]
    rows = [(i, 1, i, "1", "10" if i < 24 else "999", "a", dt.datetime(2023, 1, 1)) for i in range(36)]
    rows.append((99, 2, 30, "1", "5", "a", dt.datetime(2023, 1, 1)))  # a new buyer in the last year
    df = outlook.destination_demand_forecast_of(
        spark.createDataFrame(periods, "id_periodo BIGINT, mes STRING, anio INT"), spark.createDataFrame(rows, FEED))
    got = {(r.id_pais, r.pronostico) for r in df.filter("tramo = 'prueba'").collect()}
    assert got == {(1, 10.0), (2, 0.0)}


def test_empty_tables_give_empty_results(spark):
    p = spark.createDataFrame([], "id_periodo BIGINT, mes STRING, anio INT")
    feed = spark.createDataFrame([], FEED)
    coded = spark.createDataFrame([], "id_exportacion BIGINT, partida STRING")
    headings = spark.createDataFrame([], "codigo STRING, descripcion STRING")
    assert outlook.export_fob_nowcast_of(p, feed).count() == 0
    assert outlook.destination_demand_forecast_of(p, feed).count() == 0
    assert outlook.export_change_drivers_of(p, feed).count() == 0
    assert customs.export_price_index_of(p, feed, coded, headings).count() == 0
