"""Shared loading of source tables by name from a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mazorca.sources.tables import read_table

SOURCE_COLUMNS = {
    "paises": ["id_pais", "nombre_pais"],
    "periodos": ["id_periodo", "mes", "anio"],
    "partidas_exportacion": ["id_exportacion", "partida"],
    "arancel": ["codigo", "descripcion"],
    "exportaciones_pais": ["id_exportacion", "id_pais", "id_periodo", "peso", "fob", "archivo", "recibido"],
    "lineas_precios": ["archivo", "linea", "contenido"],
    "lineas_productos": ["archivo", "linea", "contenido"],
    "lineas_produccion": ["archivo", "linea", "contenido"],
}


def source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a source table, checking that it exists and has its required columns."""
    return read_table(spark, base_dir, name, SOURCE_COLUMNS.get(name))
