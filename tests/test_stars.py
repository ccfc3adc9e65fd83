"""The four star loads: hand-worked fixtures and plain-Python versions over whole tables."""

from __future__ import annotations

import os

import pytest

from mazorca.plans import price_star, product_star, production_star
from mazorca.sources.tables import MissingColumnError
from tests.conftest import assert_same_rows
from tests.linefiles import (decode_file, grouped, line_frame, line_rows, price_star_py, production_star_py,
                             read_files)

PRODUCT_REPORT = "\n".join([
    "Producto\t2020\t2020\t2021\t2021\t2022\t2022",
    "\tPeso (t)\tFOB (USD miles)\tPeso (t)\tFOB (USD miles)\tPeso (t)\tFOB (USD miles)",
    " Cacao en grano \t1\t2\t1.200,5\t3.400\t10\t20,25",
    "\t\t\t\t\t\t",
    "Piña\t1\t2\t-\t-\t\t5",
    "Café tostado\t1\t2\t7\tn/d\t8\t9",
    "Coliflor\t1\t2\t1.5\t2\t3\t4",
])

PRODUCT_EXPECTED = [
    (1, "P001", "Cacao en grano", "Cacao", "Toneladas", 2021, 1200.5, 3400.0),
    (2, "P001", "Cacao en grano", "Cacao", "Toneladas", 2022, 10.0, 20.25),
    (3, "P002", "Café tostado", "Otros", "Toneladas", 2022, 8.0, 9.0),
    (4, "P003", "Coliflor", "Flores", "Toneladas", 2021, 15.0, 2.0),
    (5, "P003", "Coliflor", "Flores", "Toneladas", 2022, 3.0, 4.0),
]


@pytest.mark.parametrize("encoding,bom", [("utf-8", b""), ("utf-8", b"\xef\xbb\xbf"), ("latin-1", b""),
                                          ("utf-16-le", b"\xff\xfe")])
def test_product_report_fixture(spark, encoding, bom):
    df = line_frame(spark, line_rows("r.csv", PRODUCT_REPORT, encoding, crlf=True, bom=bom))
    out = product_star.product_facts(df).select(*product_star.FACT_COLUMNS)
    assert sorted(out.collect()) == sorted(PRODUCT_EXPECTED)


def test_product_report_without_facts_has_no_rows(spark):
    text = "Producto\t2021\t2021\n\tPeso (t)\tFOB (USD miles)\nPiña\t-\tn/d"
    df = line_frame(spark, line_rows("r.csv", text, "utf-8"))
    assert product_star.product_facts(df).count() == 0


PRODUCTION_REPORT = "\n".join([
    "Informe de prueba;;;;;;",
    "Unidades: ha y t;;;;;;",
    "Región;Provincia;Cultivo;Plantada;Cosechada;Producción;Ventas",
    "TOTAL;;Solo;9.000;8.000;7.000;6.000",
    "Norte ;Alfa ;Solo;1.000;900;450,5;400",
    ";;Asociado;200;-;80;",
    "Sur;;Solo;500;400;300;200",
    ";Beta;Solo;50;40;30;20",
    "Sur;Gama;Solo;10;5;*;1",
    ";Peña;Asociado;7;6;5;4",
])


def test_production_report_fixture(spark):
    df = line_frame(spark, line_rows("s.csv", PRODUCTION_REPORT, "latin-1"))
    out = production_star.production_facts(df).select(*production_star.FACT_COLUMNS)
    assert sorted(out.collect(), key=lambda r: r[0]) == [
        (1, "PRV001", "Alfa", "Norte", "TC001", "Solo", 1000.0, 900.0, 450.5, 400.0),
        (2, "PRV001", "Alfa", "Norte", "TC002", "Asociado", 200.0, None, 80.0, None),
        (3, "PRV001", "Alfa", "Norte", "TC001", "Solo", 500.0, 400.0, 300.0, 200.0),
        (4, "PRV002", "Beta", "Norte", "TC001", "Solo", 50.0, 40.0, 30.0, 20.0),
        (5, "PRV003", "Peña", "Sur", "TC002", "Asociado", 7.0, 6.0, 5.0, 4.0),
    ]


def test_production_fill_crosses_buckets(spark):
    """A province written once must fill lines far below it, across fill buckets."""
    body = ["t;;;;;;", "u;;;;;;", "h;;;;;;", "R;P;Solo;1;1;1;1"] + [";;Solo;1;1;2;1"] * 20000
    df = line_frame(spark, line_rows("big.csv", "\n".join(body), "latin-1"))
    out = production_star.production_facts(df)
    assert out.count() == 20001
    assert out.select("id_provincia").distinct().collect()[0][0] == "PRV001"
    ids = [r[0] for r in out.select("id_registro").collect()]
    assert sorted(ids) == list(range(1, 20002))


def test_price_sheets_fixture(spark):
    a = "Anio;Mes;Semana;Cacao_Grado 3;cacao_grado_2;cacao_grado_1\n2030;MAYO;18;10.5;11.5;12.5\n2030;MAYO;19; 20.1 ;;22.1"
    b = "anio;mes;semana;cacao_grado_1;cacao_grado_2\n2030;MAYO ;20;32.5;31.5"
    rows = line_rows("a.csv", a, "utf-8", crlf=True, bom=b"\xef\xbb\xbf") + line_rows("b.csv", b, "utf-8")
    out = price_star.weekly_price_facts(line_frame(spark, rows)).drop("valor")
    assert sorted(out.collect(), key=lambda r: r[0]) == [
        (1, 1, 2030, "MAYO", 1, "Cacao_Grado_1", 18, 12.5), (2, 1, 2030, "MAYO", 2, "Cacao_Grado_2", 18, 11.5),
        (3, 1, 2030, "MAYO", 3, "Cacao_Grado_3", 18, 10.5), (4, 1, 2030, "MAYO", 1, "Cacao_Grado_1", 19, 22.1),
        (5, 1, 2030, "MAYO", 2, "Cacao_Grado_2", 19, 0.0), (6, 1, 2030, "MAYO", 3, "Cacao_Grado_3", 19, 20.1),
        (7, 2, 2030, "MAYO ", 1, "Cacao_Grado_1", 20, 32.5), (8, 2, 2030, "MAYO ", 2, "Cacao_Grado_2", 20, 31.5),
        (9, 2, 2030, "MAYO ", 3, "Cacao_Grado_3", 20, 0.0),
    ]


def test_price_sheets_missing_column_fails(spark):
    rows = line_rows("a.csv", "anio;mes;cacao_grado_1;cacao_grado_2;cacao_grado_3\n2030;MAYO;1;2;3", "utf-8")
    with pytest.raises(MissingColumnError, match="semana"):
        price_star.weekly_price_facts(line_frame(spark, rows))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_star_holds_what_the_reports_say(spark, data_root, folder):
    path = os.path.join(data_root, folder, "lineas_productos.parquet")
    out = product_star.product_facts(spark.read.parquet(path)).select(
        "id_exportacion", "producto_id", "nombre_producto", "anio", "peso_toneladas", "valor_fob_miles_usd")
    facts = out.collect()
    assert sorted(r[0] for r in facts) == list(range(1, len(facts) + 1))
    names = {r[1]: r[2] for r in facts}
    assert len(names) == len(set(names.values())) == len({(r[1], r[2]) for r in facts})
    # every weight stands in front of its FOB value in some line of that product
    pairs = {}
    for raw in read_files(path).values():
        for line in decode_file(raw):
            cells = line.split("\t")
            values = [grouped(c) for c in cells]
            pairs.setdefault(cells[0].strip(), set()).update(zip(values[1:], values[2:]))
    assert facts and all((r[4], r[5]) in pairs[r[2]] for r in facts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_production_star_matches_plain_python(spark, data_root, folder):
    path = os.path.join(data_root, folder, "lineas_produccion.parquet")
    out = production_star.production_facts(spark.read.parquet(path)).select(*production_star.FACT_COLUMNS)
    assert_same_rows(out, production_star_py(path))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_star_matches_plain_python(spark, data_root, folder):
    import pyarrow.parquet as pq

    path = os.path.join(data_root, folder, "lineas_precios.parquet")
    # Repeated deliveries of a line are copies: the plain version reads each line once.
    out = price_star.weekly_price_facts(spark.read.parquet(path)).drop("valor")
    assert_same_rows(out, price_star_py(path))
    assert pq.read_table(path).num_rows >= out.count() // 3
