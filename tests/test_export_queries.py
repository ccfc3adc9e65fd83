"""Export-feed queries compared with their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from mazorca.plans import exports


def test_copies_are_counted_across_tasks_that_hold_even_shares(spark):
    feed = spark.range(0, 4000, 1, 4).selectExpr(
        "if(id % 1000 < 900, 7, id) id_exportacion", "nullif(1L, 1L) id_pais", "1L id_periodo", "'1' peso", "'2' fob", "'f' archivo",
        "timestamp_ntz'2024-01-01' recibido")
    out = exports.duplicate_export_rows_of(feed)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")  # no task counts a whole split
    assert [(r.id_exportacion, r.copias) for r in out.collect()] == [(7, 3600)]
