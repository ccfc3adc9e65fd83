"""Analytical queries over the production star (area, output, yield, sales).

Sums run over exact decimal measures and ignore nulls; a sum over only nulls is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mazorca.plans.common import source
from mazorca.plans.production_star import production_values

D = "double"


def _div(a, b):
    return F.when(F.col(b) != 0, F.col(a).cast(D) / F.col(b).cast(D))


def production_by_region_of(lineas: DataFrame) -> DataFrame:
    f = production_values(lineas)
    r = f.rollup("region", "id_provincia").agg(
        F.max("nombre_provincia").alias("_np"), F.sum("plantada").alias("plantada"),
        F.sum("cosechada").alias("cosechada"), F.sum("produccion").alias("produccion"),
        F.sum("ventas").alias("ventas"), F.grouping_id().alias("_gid"))
    nivel = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return r.select(
        nivel.cast("int").alias("nivel"), "region", "id_provincia",
        F.when(F.col("_gid") == 0, F.col("_np")).alias("nombre_provincia"),
        *[F.col(c).cast(D).alias(c) for c in ("plantada", "cosechada", "produccion", "ventas")],
        _div("produccion", "cosechada").alias("rendimiento"), _div("ventas", "produccion").alias("vendido"))


def production_by_crop_type_of(lineas: DataFrame) -> DataFrame:
    f = production_values(lineas)
    g = f.groupBy("id_tipo_cultivo").agg(
        F.first("nombre_tipo_cultivo", ignorenulls=True).alias("nombre_tipo_cultivo"),
        F.count(F.lit(1)).alias("filas"), F.sum("produccion").alias("produccion"),
        F.sum("plantada").alias("plantada"), F.sum("cosechada").alias("cosechada"))
    return g.select("id_tipo_cultivo", "nombre_tipo_cultivo", F.col("filas").cast("long"),
                    *[F.col(c).cast(D).alias(c) for c in ("produccion", "plantada", "cosechada")],
                    _div("cosechada", "plantada").alias("ratio_cosecha"))


def province_yield_ranking_of(lineas: DataFrame) -> DataFrame:
    f = production_values(lineas).filter(F.col("produccion").isNotNull() & F.col("cosechada").isNotNull())
    g = f.groupBy("id_provincia").agg(
        F.first("region").alias("region"), F.first("nombre_provincia").alias("nombre_provincia"),
        F.sum("produccion").alias("produccion"), F.sum("cosechada").alias("cosechada"))
    g = g.withColumn("rendimiento", _div("produccion", "cosechada"))
    w = Window.partitionBy("region").orderBy(F.col("rendimiento").desc_nulls_last(), F.col("id_provincia").asc())
    return g.select("region", "id_provincia", "nombre_provincia", F.col("produccion").cast(D),
                    F.col("cosechada").cast(D), "rendimiento", F.row_number().over(w).cast("int").alias("rango"))


def harvest_gap_by_province_of(lineas: DataFrame) -> DataFrame:
    f = production_values(lineas).filter(F.col("plantada").isNotNull() & F.col("cosechada").isNotNull())
    g = f.groupBy("id_provincia").agg(
        F.first("region").alias("region"), F.first("nombre_provincia").alias("nombre_provincia"),
        F.sum("plantada").alias("plantada"), F.sum("cosechada").alias("cosechada"))
    g = g.withColumn("brecha", F.col("plantada") - F.col("cosechada"))
    return g.select("id_provincia", "region", "nombre_provincia", F.col("plantada").cast(D), F.col("cosechada").cast(D),
                    F.col("brecha").cast(D).alias("brecha_ha"), _div("brecha", "plantada").alias("brecha_pct"))


def province_crop_pivot_of(lineas: DataFrame) -> DataFrame:
    f = production_values(lineas)
    crop = F.col("nombre_tipo_cultivo")
    solo = crop.eqNullSafe(F.lit("Solo"))
    asociado = crop.eqNullSafe(F.lit("Asociado"))
    g = f.groupBy("id_provincia").agg(
        F.first("region").alias("region"), F.first("nombre_provincia").alias("nombre_provincia"),
        F.sum(F.when(solo, F.col("produccion"))).alias("solo"),
        F.sum(F.when(asociado, F.col("produccion"))).alias("asociado"),
        F.sum(F.when(~solo & ~asociado, F.col("produccion"))).alias("otros"),
        F.sum("produccion").alias("total"))
    return g.select("id_provincia", "region", "nombre_provincia",
                    *[F.col(c).cast(D).alias(c) for c in ("solo", "asociado", "otros", "total")])



def crop_share_by_region_of(lineas: DataFrame) -> DataFrame:
    """Each crop type's share of its region's production and planted area, with the
    region totals beside it. The region totals are a window over the per-(region, crop)
    sums, one row per pair, so no fact row goes through the window."""
    f = production_values(lineas)
    g = f.groupBy("region", "id_tipo_cultivo").agg(
        F.first("nombre_tipo_cultivo", ignorenulls=True).alias("nombre_tipo_cultivo"),
        F.sum("produccion").alias("produccion"), F.sum("plantada").alias("plantada"))
    per_region = Window.partitionBy("region")
    g = g.withColumn("region_produccion", F.sum("produccion").over(per_region)).withColumn(
        "region_plantada", F.sum("plantada").over(per_region))
    return g.select("region", "id_tipo_cultivo", "nombre_tipo_cultivo",
                    *[F.col(c).cast(D).alias(c) for c in ("produccion", "plantada", "region_produccion",
                                                          "region_plantada")],
                    _div("produccion", "region_produccion").alias("share_produccion"),
                    _div("plantada", "region_plantada").alias("share_plantada"))

def _lp(spark, base_dir):
    return source(spark, base_dir, "lineas_produccion")


def production_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area, production, yield and sold share by region and province, with subtotals."""
    return production_by_region_of(_lp(spark, base_dir))


def production_by_crop_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production and harvested-to-planted ratio per crop type."""
    return production_by_crop_type_of(_lp(spark, base_dir))


def province_yield_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provinces ranked by tonnes per harvested hectare within each region."""
    return province_yield_ranking_of(_lp(spark, base_dir))


def harvest_gap_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planted area not harvested, per province."""
    return harvest_gap_by_province_of(_lp(spark, base_dir))


def province_crop_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production per province split into sole, associated and other crop types."""
    return province_crop_pivot_of(_lp(spark, base_dir))


def crop_share_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each crop type's share of production and planted area within its region."""
    return crop_share_by_region_of(_lp(spark, base_dir))
