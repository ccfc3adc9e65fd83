"""Series over many years, merged from reports that overlap.

Yearly production reports become one series per province and crop type, and wide product reports
one series per product. Where reports overlap the last one counts. Both series are stored in the
warehouse, and the supply balance sets cocoa produced beside cocoa exported.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from mazorca.functions.numbers import grouped_number
from mazorca.functions.text import normal_form, strip_unicode
from mazorca.operators.ordering import forward_fill, neighbours
from mazorca.plans.common import source
from mazorca.plans.product_star import product_lines, report_headers
from mazorca.plans.production_star import data_lines
from mazorca.plans.warehouse import Warehouse
from mazorca.session import scratch_dir
from mazorca.sources.raw_lines import decoded_lines, split_cells, windows_1252

log = logging.getLogger(__name__)

MEASURES = ["plantada", "cosechada", "produccion", "ventas"]


def detail_lines(lineas: DataFrame) -> DataFrame:
    """Kept production lines without headings and subtotals. These name a region but no province
    and stand at the beginning or end of the region's lines."""
    lines = forward_fill(data_lines(lineas), ["archivo"], "linea", ["region_c"], suffix="_arriba")
    lines = lines.withColumn("_region", strip_unicode("region_c_arriba"))
    lines = neighbours(lines, ["archivo"], "linea", "_region")
    here = F.struct(F.col("_region").alias("v"))
    edge = ~F.col("anterior").eqNullSafe(here) | ~F.col("siguiente").eqNullSafe(here)
    heading = F.col("region_c").isNotNull() & F.col("provincia_c").isNull() & edge
    return lines.filter(F.col("Provincia").isNotNull() & F.col("produccion").isNotNull() & ~heading)


def production_series(lineas: DataFrame) -> DataFrame:
    """Exact yearly measures per province and crop type, from the last report that covers the
    province, with the change of production on the year before."""
    crop = strip_unicode("cultivo")
    year = F.regexp_extract("archivo", "cacao_([0-9]{4})", 1).try_cast("int")
    place = ["anio", "region", "provincia"]
    per_report = detail_lines(lineas).select(
        "archivo", year.alias("anio"), strip_unicode("Region").alias("region"), strip_unicode("Provincia").alias("provincia"),
        F.when(crop != "", crop).alias("tipo_cultivo"), *MEASURES,
    ).groupBy("archivo", *place, "tipo_cultivo").agg(*[F.sum(m).alias(m) for m in MEASURES])
    last = per_report.groupBy(*place).agg(F.max("archivo").alias("archivo")).alias("u")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"u.{c}")) for c in ["archivo", *place]]
    series = per_report.alias("r").join(last, same, "left_semi")
    before = series.select((F.col("anio") + 1).alias("anio"), "region", "provincia", "tipo_cultivo",
                           F.col("produccion").alias("antes")).filter("anio IS NOT NULL AND antes <> 0").alias("b")
    series = series.alias("s")
    key = [F.col(f"s.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*place, "tipo_cultivo"]]
    change = F.col("s.produccion").cast("double") / F.col("b.antes").cast("double") - 1
    return series.join(before, key, "left").select(
        *[f"s.{c}" for c in [*place, "tipo_cultivo", *MEASURES, "archivo"]], change.alias("var_produccion"))


def product_series(lineas: DataFrame) -> DataFrame:
    """Exact weight and FOB per product and year, from the last report with figures for them."""
    lines = decoded_lines(lineas).withColumn("cells", split_cells(windows_1252("texto", "codificacion"), "\t"))
    lines = lines.filter(F.exists("cells", lambda c: c != ""))
    rows = product_lines(lines, report_headers(lines, years=None)).select(
        "archivo", "linea", normal_form("nombre_producto").alias("producto"), "cells", F.explode("cargables").alias("s"))
    figures = rows.select(
        "archivo", "linea", "producto", F.col("s.anio").alias("anio"),
        grouped_number(F.try_element_at("cells", F.col("s.peso_pos"))).alias("peso"),
        grouped_number(F.try_element_at("cells", F.col("s.fob_pos"))).alias("fob"),
    ).filter("peso IS NOT NULL AND fob IS NOT NULL")
    per_report = figures.groupBy("producto", "anio", "archivo").agg(F.max(F.struct("linea", "peso", "fob")).alias("v"))
    last = per_report.groupBy("producto", "anio").agg(F.max(F.struct("archivo", "v")).alias("w"), F.count(F.lit(1)).alias("informes"))
    return last.select("producto", "anio", "w.v.peso", "w.v.fob", "w.archivo", "informes")


def _stored(wh: Warehouse, table: str, series: DataFrame) -> DataFrame:
    """Replace the stored series, unless the new one has no rows."""
    staged = wh.stage_facts(table, series)
    if staged.isEmpty():
        log.warning("no rows for %s; the stored table stays as it was", table)
    else:
        wh.replace_star({table: staged})
    return wh.table(table)


def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or scratch_dir(spark, "warehouse"))


def production_history(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Store and return the production series of all provinces and crop types."""
    lineas = source(spark, base_dir, "lineas_produccion")
    return _stored(_warehouse(spark, warehouse_root), "historia_produccion", production_series(lineas))


def product_export_history(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Store and return the export series of all products."""
    lineas = source(spark, base_dir, "lineas_productos")
    return _stored(_warehouse(spark, warehouse_root), "historia_productos", product_series(lineas))


def supply_balance_of(production: DataFrame, exports: DataFrame) -> DataFrame:
    """Yearly cocoa produced, sold and exported, with the exported share of both."""
    grown = production.filter("anio IS NOT NULL").groupBy("anio").agg(
        F.sum("produccion_tm").alias("produccion_tm"), F.sum("ventas_tm").alias("ventas_tm"))
    sold = exports.filter(F.col("producto").contains("cacao")).groupBy("anio").agg(
        F.sum("peso_toneladas").alias("exportado_t"), F.sum("valor_fob_miles_usd").alias("fob_miles_usd"))
    share = lambda of: F.try_divide("exportado_t", of)
    return grown.join(sold, "anio", "full_outer").select(
        "anio", "produccion_tm", "ventas_tm", "exportado_t", "fob_miles_usd",
        share("produccion_tm").alias("cuota_exportada"), share("ventas_tm").alias("cuota_de_ventas"))


def cocoa_supply_balance(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """How much of each year's cocoa harvest leaves the country, from both stored series."""
    root = warehouse_root or scratch_dir(spark, "warehouse")
    return supply_balance_of(production_history(spark, base_dir, root), product_export_history(spark, base_dir, root))
