"""What the star loads leave in the warehouse, and first arrivals over several micro-batches."""

from __future__ import annotations

import datetime as dt

import pytest

from mazorca.plans import product_star
from tests.linefiles import line_frame, line_rows

HEAD = "Producto\t2021\t2021\n\tPeso (t)\tFOB (USD miles)\n"


def _reports(spark, folder, text):
    line_frame(spark, line_rows("r.csv", text, "utf-8")).write.parquet(f"{folder}/lineas_productos.parquet")
    return str(folder)


def test_header_audit_has_a_row_for_a_blank_report(spark):
    rows = line_rows("blank.csv", "\t\t\n\t", "utf-8") + line_rows("r.csv", HEAD + "Cacao\t1\t2", "utf-8")
    got = {r.archivo: tuple(r)[1:] for r in product_star.product_report_header_audit_of(line_frame(spark, rows)).collect()}
    assert got == {"blank.csv": ([], 0, 0, [], 0), "r.csv": ([2021], 0, 0, [2021], 1)}
