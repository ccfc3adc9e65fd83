"""Production star: ``dim_provincia``, ``dim_tipo_cultivo`` and ``fact_produccion_superficie``.

The reports are Latin-1, ``;``-separated grids: two title lines, a header, then region,
province, crop type and four measures. Blank label cells mean "as above": the province
is filled down from the last line that names one, and the region only from lines that
also name a province (a region heading or subtotal alone does not move it). The fill is
the two-level bucketed fill of :mod:`mazorca.operators.ordering`, partitioned by report,
so it runs before any row is dropped and no report has to fit in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mazorca.functions.numbers import grouped_number
from mazorca.functions.text import strip_unicode
from mazorca.operators.dimensions import first_seen_keys, lookup
from mazorca.operators.ordering import forward_fill, line_buckets, sequence_ids
from mazorca.plans.common import source
from mazorca.session import written
from mazorca.sources.raw_lines import latin1_lines, split_cells

log = logging.getLogger(__name__)

CELL_NAMES = ["region_c", "provincia_c", "cultivo", "plantada_t", "cosechada_t", "produccion_t", "ventas_t"]
HEADER_LINES = 3


def report_lines(lineas: DataFrame) -> DataFrame:
    """Decoded, split lines: (archivo, linea, texto, cells)."""
    return latin1_lines(lineas).withColumn("cells", split_cells(F.col("texto"), ";"))


def _cell(i: int) -> Column:
    c = F.try_element_at(F.col("cells"), F.lit(i))
    return F.when(c != "", c)


def data_lines(lineas: DataFrame) -> DataFrame:
    """Lines after the header that are not empty, with the seven cells (empty -> null),
    the filled ``Provincia`` and ``Region`` and exact measures."""
    lines = report_lines(lineas).filter((F.col("linea") > HEADER_LINES) & (F.col("texto") != ""))
    cells = lines.select("archivo", "linea", *[_cell(i + 1).alias(n) for i, n in enumerate(CELL_NAMES)])
    cells = cells.withColumn("Provincia", F.col("provincia_c")).withColumn(
        "Region", F.when(F.col("provincia_c").isNotNull(), F.col("region_c")))
    filled = forward_fill(cells, ["archivo"], "linea", ["Provincia", "Region"])
    return filled.select(
        "*",
        grouped_number("plantada_t").alias("plantada"), grouped_number("cosechada_t").alias("cosechada"),
        grouped_number("produccion_t").alias("produccion"), grouped_number("ventas_t").alias("ventas"))


def kept_lines(lineas: DataFrame) -> DataFrame:
    """The lines the load keeps, labels trimmed."""
    d = data_lines(lineas).filter(F.col("Provincia").isNotNull() & F.col("produccion").isNotNull())
    return d.withColumn("Provincia", strip_unicode("Provincia")).withColumn("Region", strip_unicode("Region"))


def province_keys(kept: DataFrame) -> DataFrame:
    """(id_provincia, Provincia, Region), numbered by first kept line."""
    return first_seen_keys(kept, ["Provincia", "Region"], ["archivo", "linea"], "id_provincia", prefix="PRV")


def crop_keys(kept: DataFrame) -> DataFrame:
    """(id_tipo_cultivo, cultivo), numbered by first kept line."""
    return first_seen_keys(kept, ["cultivo"], ["archivo", "linea"], "id_tipo_cultivo", prefix="TC")


def production_values(lineas: DataFrame) -> DataFrame:
    """Kept lines with the keys and names of their province and crop type, not numbered."""
    kept = written(kept_lines(lineas), "production-lines")
    keyed = lookup(lookup(kept, province_keys(kept), ["Provincia", "Region"]), crop_keys(kept), ["cultivo"])
    return keyed.select("id_provincia", F.col("Provincia").alias("nombre_provincia"), F.col("Region").alias("region"),
                        "id_tipo_cultivo", F.col("cultivo").alias("nombre_tipo_cultivo"),
                        "plantada", "cosechada", "produccion", "ventas")


def production_star_tables(lineas: DataFrame) -> dict[str, DataFrame]:
    kept = written(kept_lines(lineas), "production-lines")
    provinces, crops = province_keys(kept), crop_keys(kept)
    numbered = sequence_ids(kept, line_buckets(), ["archivo", "linea"], "id_registro")
    fact = lookup(numbered, provinces, ["Provincia", "Region"])
    fact = lookup(fact, crops, ["cultivo"])
    return {
        "dim_provincia": provinces.select("id_provincia", F.col("Provincia").alias("nombre_provincia"),
                                          F.col("Region").alias("region")),
        "dim_tipo_cultivo": crops.select("id_tipo_cultivo", F.col("cultivo").alias("nombre_tipo_cultivo")),
        "fact_produccion_superficie": fact.select(
            F.col("id_registro").cast("long"), "id_provincia", "id_tipo_cultivo",
            F.col("plantada").cast("double").alias("sup_plantada_ha"),
            F.col("cosechada").cast("double").alias("sup_cosechada_ha"),
            F.col("produccion").cast("double").alias("produccion_tm"),
            F.col("ventas").cast("double").alias("ventas_tm")),
        "_wide": fact,
    }


def production_facts(lineas: DataFrame) -> DataFrame:
    """Denormalized production facts; exact measures kept as ``plantada`` .. ``ventas``."""
    f = production_star_tables(lineas)["_wide"]
    return f.select(
        F.col("id_registro").cast("long"), "id_provincia", F.col("Provincia").alias("nombre_provincia"),
        F.col("Region").alias("region"), "id_tipo_cultivo", F.col("cultivo").alias("nombre_tipo_cultivo"),
        F.col("plantada").cast("double").alias("sup_plantada_ha"),
        F.col("cosechada").cast("double").alias("sup_cosechada_ha"),
        F.col("produccion").cast("double").alias("produccion_tm"), F.col("ventas").cast("double").alias("ventas_tm"),
        "plantada", "cosechada", "produccion", "ventas")


FACT_COLUMNS = ["id_registro", "id_provincia", "nombre_provincia", "region", "id_tipo_cultivo", "nombre_tipo_cultivo",
                "sup_plantada_ha", "sup_cosechada_ha", "produccion_tm", "ventas_tm"]


def production_dropped_rows_of(lineas: DataFrame) -> DataFrame:
    d = data_lines(lineas)
    motivo = F.when(F.col("Provincia").isNull(), F.lit("sin_provincia")).when(
        F.col("produccion").isNull(), F.lit("sin_produccion"))
    return d.select("archivo", "linea", motivo.alias("motivo")).filter(F.col("motivo").isNotNull())


def production_dropped_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines of the production reports that the load drops, with the reason."""
    return production_dropped_rows_of(source(spark, base_dir, "lineas_produccion"))


def production_report_layout_audit_of(lineas: DataFrame, expected_cells: int = 7) -> DataFrame:
    lines = report_lines(lineas).withColumn("_n", F.size("cells"))
    header = lines.filter(F.col("linea") == HEADER_LINES).select("archivo", F.col("_n").alias("ancho_cabecera"))
    counted = lines.join(header, "archivo", "left")
    is_data = (F.col("linea") > HEADER_LINES) & (F.col("texto") != "")
    agg = counted.groupBy("archivo").agg(
        F.count(F.lit(1)).alias("lineas"), F.max("ancho_cabecera").alias("ancho_cabecera"),
        F.count(F.when(is_data, 1)).alias("lineas_datos"),
        F.count(F.when(is_data & (F.col("_n") < expected_cells), 1)).alias("lineas_cortas"),
        F.count(F.when(is_data & (F.col("_n") > F.col("ancho_cabecera")), 1)).alias("lineas_largas"),
        F.max(F.when(is_data, F.col("_n"))).alias("celdas_max"))
    return agg.select("archivo", F.col("lineas").cast("long"), F.col("ancho_cabecera").cast("int"),
                      F.col("lineas_datos").cast("long"), F.col("lineas_cortas").cast("long"),
                      F.col("lineas_largas").cast("long"), F.col("celdas_max").cast("int"))


def production_report_layout_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout of each production report: header width, data lines, short and long lines."""
    return production_report_layout_audit_of(source(spark, base_dir, "lineas_produccion"))


def production_subtotal_check_of(lineas: DataFrame) -> DataFrame:
    from mazorca.operators.ordering import running_sum

    lines = report_lines(lineas).filter((F.col("linea") > HEADER_LINES) & (F.col("texto") != ""))
    d = lines.select("archivo", "linea", _cell(1).alias("region_c"), _cell(2).alias("provincia_c"),
                     grouped_number(_cell(6)).alias("produccion"))
    d = d.withColumn("region", F.col("region_c"))
    d = forward_fill(d, ["archivo"], "linea", ["region"])
    d = d.withColumn("region", strip_unicode("region"))
    subtotal = F.col("region_c").isNotNull() & (strip_unicode("region_c") != "TOTAL") & F.col("provincia_c").isNull()
    d = d.withColumn("_sub", subtotal)
    detail = (F.col("provincia_c").isNotNull() | F.col("region_c").isNull()) & ~F.col("_sub")
    d = d.withColumn("_det", F.when(detail, F.col("produccion")))
    d = running_sum(d, ["archivo", "region"], "linea", "_det", "detalle")
    s = d.filter("_sub")
    return s.select("archivo", "linea", "region", F.col("produccion").cast("double").alias("subtotal"),
                    F.col("detalle").cast("double").alias("detalle"),
                    (F.col("produccion") - F.col("detalle")).cast("double").alias("diferencia"))


def production_subtotal_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region subtotal line against the sum of the region's detail lines above it."""
    return production_subtotal_check_of(source(spark, base_dir, "lineas_produccion"))
