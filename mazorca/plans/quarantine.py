"""Loads that accept the good part of a delivery and set the rest aside in the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mazorca.functions.numbers import comma_decimal
from mazorca.plans.common import source
from mazorca.plans.exports import checked_rows
from mazorca.plans.price_star import by_grade, price_sheet_column_audit_of, price_star_tables, sheet_headers, sheet_lines, typed_rows
from mazorca.plans.warehouse import Warehouse, price_tables_from_long
from mazorca.session import scratch_dir, written

log = logging.getLogger(__name__)


def export_row_quarantine(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write valid export rows to one table and failing ones, with the reason, to another; report
    the rows per reason and return the failing ones."""
    checked = written(checked_rows(*[source(spark, base_dir, t) for t in ("paises", "periodos", "exportaciones_pais")]), "checked-exports")
    wh = Warehouse(spark, warehouse_root or scratch_dir(spark, "warehouse"))
    good = checked.filter("motivo IS NULL").select("id_exportacion", "id_pais", "id_periodo", comma_decimal("peso").alias("peso"),
                                                   comma_decimal("fob").alias("fob"), "archivo", "recibido")
    wh.replace_star({"exportaciones_validas": good, "cuarentena_exportaciones": checked.filter("motivo IS NOT NULL").select(
        "id_exportacion", "archivo", "recibido", "motivo")})
    failing = wh.table("cuarentena_exportaciones")
    for row in failing.groupBy("motivo").count().collect():  # five reasons
        log.info("%s export rows set aside: %s", row["count"], row.motivo)
    return failing


def market_prices(priced: DataFrame) -> DataFrame:
    """The exact median price of each week and grade. Equal prices are counted first and the
    counts summed up in order, so no group has to fit into one row."""
    group = ["anio", "semana", "id_grado"]
    counts = priced.groupBy(*group, "valor").agg(F.count(F.lit(1)).alias("n"))
    one = Window.partitionBy(*group)
    counts = counts.withColumn("upto", F.sum("n").over(one.orderBy("valor"))).withColumn("all", F.sum("n").over(one))
    middle = lambda at: (F.col("upto") >= at) & (F.col("upto") - F.col("n") < at)
    low, high = F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1
    return counts.groupBy(*group).agg(((F.max(F.when(middle(low), F.col("valor"))).cast("double")
                                        + F.max(F.when(middle(high), F.col("valor"))).cast("double")) / 2).alias("mercado"))


def validated_prices_of(sheets: DataFrame, facts: DataFrame) -> DataFrame:
    """Per sheet its state, the columns it lacks, its facts and priced facts, and how far its prices
    stray from the market on average."""
    priced = facts.filter("anio > 0 AND semana > 0 AND valor > 0")
    strays = priced.join(market_prices(priced), ["anio", "semana", "id_grado"]).groupBy("archivo").agg(
        F.count(F.lit(1)).alias("precios"), F.avg(F.col("valor").cast("double") / F.col("mercado") - 1).alias("desviacion"))
    counts = facts.groupBy("archivo").agg(F.count(F.lit(1)).alias("hechos"))
    state = F.when(F.size("faltantes") == 0, "cargada").otherwise("rechazada")
    return sheets.join(counts, "archivo", "left").join(strays, "archivo", "left").select(
        "archivo", state.alias("estado"), "faltantes", F.coalesce("hechos", F.lit(0)).cast("long").alias("hechos"),
        F.coalesce("precios", F.lit(0)).cast("long").alias("precios"), "desviacion")


def validated_price_load(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load the price sheets whose own header is complete and set the others aside. The stored
    tables stay as they were if no sheet can be loaded."""
    lineas = source(spark, base_dir, "lineas_precios")
    sheets = written(price_sheet_column_audit_of(lineas).select("archivo", "faltantes"), "price-sheets")
    good = lineas.join(sheets.filter(F.size("faltantes") == 0), "archivo", "left_semi")
    lines = sheet_lines(good)
    facts = written(typed_rows(lines, sheet_headers(lines)).select("archivo", "anio", "semana", by_grade()), "price-facts")
    if sheets.filter(F.size("faltantes") == 0).isEmpty():
        log.warning("no price sheet has a complete header; the price star stays as it was")
    else:
        wh = Warehouse(spark, warehouse_root or scratch_dir(spark, "warehouse"))
        star = price_star_tables(good)
        wh.replace_star({**price_tables_from_long(wh.stage_facts("precios", star["_long"]), star["dim_grado"]),
                         "cuarentena_precios": sheets.filter(F.size("faltantes") > 0)})
    return validated_prices_of(sheets, facts)
