"""What each destination buys: export records matched to the tariff headings of their customs codes.

Codes are declared with more digits than many headings have, so a record belongs to the longest
heading that its code starts with. Exports are summed per country, year and code before the
headings are looked up, and each distinct code is looked up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mazorca.functions.categories import categorize
from mazorca.operators.feed import current_rows, with_period_month
from mazorca.plans.common import source

D = "double"
KEYS = ["pais", "id_periodo", "fob_v", "peso_v"]
NO_CODE = "Sin partida"


def headings_of(codes: DataFrame, arancel: DataFrame) -> DataFrame:
    """(codigo_declarado, codigo, descripcion) for the codes that some heading fits; the longest
    one wins, and of repeated headings the one with the greater text."""
    longest = arancel.agg(F.max(F.length("codigo"))).first()[0] or 0
    code = F.col("codigo_declarado")
    starts = codes.filter(F.length(code) > 0).select(code, F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.length(code), F.lit(max(1, longest)))),
        lambda n: F.substring(code, F.lit(1), n))).alias("codigo"))
    best = F.max(F.struct(F.length("codigo").alias("n"), "codigo", "descripcion"))
    return starts.join(arancel.select("codigo", "descripcion"), "codigo").groupBy("codigo_declarado").agg(
        best.alias("h")).select("codigo_declarado", "h.codigo", "h.descripcion")


def product_totals(periodos: DataFrame, feed: DataFrame, partidas: DataFrame, arancel: DataFrame) -> DataFrame:
    """Current exports summed per country, year and tariff heading: (pais, anio, codigo, categoria,
    fob_s, peso_s, filas). ``codigo`` is null and ``categoria`` is "Sin partida" where no code was
    declared or no heading fits; ``anio`` is null for unknown periods. Of a record declared twice,
    the greater code counts."""
    digits = partidas.groupBy("id_exportacion").agg(F.max(F.regexp_replace("partida", "[^0-9]", "")).alias("codigo_declarado"))
    rows = current_rows(feed, KEYS).join(digits, "id_exportacion", "left")
    per_code = with_period_month(rows, periodos, "left").groupBy("pais", "anio", "codigo_declarado").agg(
        F.sum("fob_v").alias("fob_s"), F.sum("peso_v").alias("peso_s"), F.count("*").alias("filas"))
    found = headings_of(digits.select("codigo_declarado").distinct(), arancel)
    return per_code.join(found, "codigo_declarado", "left").withColumn(
        "categoria", F.when(F.col("codigo").isNull(), NO_CODE).otherwise(categorize("descripcion"))).groupBy(
        "pais", "anio", "codigo", "categoria").agg(*[F.sum(c).alias(c) for c in ("fob_s", "peso_s", "filas")])


def destination_category_exports_of(paises: DataFrame, periodos: DataFrame, feed: DataFrame, partidas: DataFrame,
                                    arancel: DataFrame) -> DataFrame:
    """FOB, weight and records per country, year and product category, with the category's share
    of the country's FOB in that year."""
    sums = product_totals(periodos, feed, partidas, arancel).groupBy("pais", "anio", "categoria").agg(
        *[F.sum(c).alias(c) for c in ("fob_s", "peso_s", "filas")])
    everything = F.sum("fob_s").over(Window.partitionBy("pais", "anio"))
    sums = sums.withColumn("cuota", F.when(everything != 0, F.col("fob_s").cast(D) / everything.cast(D)))
    return sums.join(paises.select(F.col("id_pais").alias("pais"), "nombre_pais"), "pais", "left").select(
        F.col("pais").alias("id_pais"), "anio", "categoria", "nombre_pais", F.col("fob_s").cast(D).alias("fob_usd_miles"),
        F.col("peso_s").cast(D).alias("peso_t_miles"), F.col("filas").alias("registros"), "cuota")


def export_price_index_of(periodos: DataFrame, feed: DataFrame, partidas: DataFrame, arancel: DataFrame) -> DataFrame:
    """Chained Fisher price index per product category and year.

    An item is one product sold to one country. Each link compares only items sold in both years,
    at the quantities of either year, so a shift to dearer products or buyers is no price change.
    A year without such items starts again at 100."""
    items = product_totals(periodos, feed, partidas, arancel).filter("anio IS NOT NULL AND codigo IS NOT NULL").select(
        "pais", "codigo", "categoria", "anio", F.col("peso_s").cast(D).alias("q1"), F.col("fob_s").cast(D).alias("v1"))
    year_before = Window.partitionBy("pais", "codigo", "categoria").orderBy("anio").rangeBetween(-1, -1)
    items = items.withColumn("q0", F.first("q1").over(year_before)).withColumn("v0", F.first("v1").over(year_before))
    both = (F.col("q0") > 0) & (F.col("v0") > 0) & (F.col("q1") > 0) & (F.col("v1") > 0)
    of_both = lambda c: F.sum(F.when(both, c))
    links = items.groupBy("categoria", "anio").agg(
        F.count_if(both).alias("articulos"),
        F.sqrt(of_both(F.col("v1") / F.col("q1") * F.col("q0")) / of_both(F.col("v0"))
               * of_both(F.col("v1")) / of_both(F.col("v0") / F.col("q0") * F.col("q1"))).alias("enlace"),
        F.coalesce(of_both(F.col("v1")), F.lit(0.0)).alias("v_ambos"), F.sum("v1").alias("v_todos"))
    so_far = Window.partitionBy("categoria").orderBy("anio")
    links = links.withColumn("cadena", F.count_if(F.col("enlace").isNull()).over(so_far))
    chain = Window.partitionBy("categoria", "cadena").orderBy("anio")
    return links.select(
        "categoria", "anio", "articulos", "enlace",
        (100 * F.product(F.coalesce("enlace", F.lit(1.0))).over(chain)).alias("indice"),
        F.when(F.col("v_todos") != 0, F.col("v_ambos") / F.col("v_todos")).alias("cobertura"))


def destination_category_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each destination country buys, by year and product category."""
    return destination_category_exports_of(*[source(spark, base_dir, t) for t in (
        "paises", "periodos", "exportaciones_pais", "partidas_exportacion", "arancel")])


def export_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly export price index of each product category."""
    return export_price_index_of(*[source(spark, base_dir, t) for t in (
        "periodos", "exportaciones_pais", "partidas_exportacion", "arancel")])
