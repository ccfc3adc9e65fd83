"""Product export star: ``dim_producto`` and ``fact_exportaciones``.

Each report is a tab-separated grid in its own encoding (UTF-16LE, UTF-8 with or
without a byte-order mark, or Latin-1) with two stacked header lines: years over
metric names. Column names are ``{year}_{metric}`` with spaces turned into '_' and
parentheses removed, so ``2021`` over ``Peso (t)`` is ``2021_Peso_t``.

Per file, the two header lines are reduced to an array of loadable years with the cell
positions of their weight and FOB columns (one small row per file). Product lines are
joined to it and exploded into one row per year, so the unpivot is a Generate inside
the JVM and the column positions are resolved per file without a driver loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from mazorca.functions.categories import DEFAULT_CATEGORY_RULES, categorize
from mazorca.functions.numbers import grouped_number
from mazorca.functions.text import strip_unicode
from mazorca.operators.dimensions import first_seen_keys, lookup
from mazorca.operators.ordering import line_buckets, sequence_ids
from mazorca.plans.common import source
from mazorca.session import written
from mazorca.sources.raw_lines import decoded_lines, split_cells

DEFAULT_YEARS = tuple(range(2021, 2026))
UNIT = "Toneladas"


class NoFactsError(ValueError):
    """The product reports yield no valid product-year pair; old tables are kept."""


def grid_lines(lineas: DataFrame) -> DataFrame:
    """Decoded non-blank lines of every report: (archivo, linea, codificacion, cells)."""
    lines = decoded_lines(lineas).withColumn("cells", split_cells(F.col("texto"), "\t"))
    return lines.filter(F.exists("cells", lambda c: c != ""))


def _column_name(year: Column, metric: Column) -> Column:
    name = F.regexp_replace(F.concat(year, F.lit("_"), metric), " ", "_")
    return F.regexp_replace(name, r"[()]", "")


def _years_from_left(cells: Column) -> Column:
    """Year cells where a blank one takes the nearest year to its left, as in merged headings."""
    left = lambda i: F.filter(F.slice(cells, F.lit(1), i), lambda c: c.rlike("^[0-9]{4}$"))
    return F.transform(cells, lambda c, i: F.when(
        strip_unicode(c) == "", F.coalesce(F.try_element_at(left(i + 1), F.lit(-1)), c)).otherwise(c))


def report_headers(lines: DataFrame, years: Sequence[int] | None = DEFAULT_YEARS) -> DataFrame:
    """One row per report: header line numbers, year and metric cells, column names and
    ``cargables``, the loadable years with their weight and FOB cell positions. Without ``years``
    every year of the heading can load, and merged headings count for all their columns."""
    place = F.dense_rank().over(Window.partitionBy("archivo").orderBy("linea"))
    top = lines.select("archivo", "linea", "cells", place.alias("_place")).filter("_place <= 2")
    of = lambda n, c: F.max(F.when(F.col("_place") == n, F.col(c)))
    heads = top.groupBy("archivo").agg(of(1, "linea").alias("h1"), of(2, "linea").alias("h2"),
                                       of(1, "cells").alias("year_cells"), of(2, "cells").alias("metric_cells"))
    years_tail = F.slice("year_cells", 2, F.greatest(F.size("year_cells") - 1, F.lit(0)))
    metrics_tail = F.slice(F.coalesce("metric_cells", F.array()), 2,
                           F.greatest(F.size(F.coalesce("metric_cells", F.array())) - 1, F.lit(0)))
    heads = heads.withColumn("_y", years_tail if years is not None else _years_from_left(years_tail)).withColumn("_m", metrics_tail)
    n = F.least(F.size("_y"), F.size("_m"))
    pairs = F.arrays_zip(F.slice("_y", 1, n).alias("y"), F.slice("_m", 1, n).alias("m"))
    names = F.concat(F.array(F.lit("Producto")), F.transform(pairs, lambda z: _column_name(z["y"], z["m"])))
    heads = heads.withColumn("columnas", names)
    at = lambda y, metric: F.array_position("columnas", F.concat(y, F.lit(metric))).cast("int")
    wanted = (F.array(*[F.lit(str(y)) for y in years]) if years is not None
              else F.array_distinct(F.filter("_y", lambda c: c.rlike("^[0-9]{4}$"))))
    slots = F.transform(wanted, lambda y: F.struct(y.cast("int").alias("anio"), at(y, "_Peso_t").alias("peso_pos"),
                                                   at(y, "_FOB_USD_miles").alias("fob_pos")))
    heads = heads.withColumn("cargables", F.filter(slots, lambda s: (s["peso_pos"] > 0) & (s["fob_pos"] > 0)))
    return heads.drop("_y", "_m")


def product_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines after the two headers, with the trimmed product name."""
    meta = headers.select("archivo", "h2", "cargables")
    p = lines.join(meta, "archivo").filter(F.col("h2").isNotNull() & (F.col("linea") > F.col("h2")))
    return p.withColumn("nombre_producto", strip_unicode(F.col("cells")[0]))


def product_facts_raw(lineas: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Valid product-year pairs: (archivo, linea, nombre_producto, anio, peso, fob) with
    exact measures, before keys are assigned."""
    lines = grid_lines(lineas)
    headers = report_headers(lines, years)
    p = product_lines(lines, headers)
    x = p.select("archivo", "linea", "nombre_producto", "cells", F.explode("cargables").alias("s"))
    x = x.select("archivo", "linea", "nombre_producto", F.col("s.anio").alias("anio"),
                 grouped_number(F.try_element_at("cells", F.col("s.peso_pos"))).alias("peso"),
                 grouped_number(F.try_element_at("cells", F.col("s.fob_pos"))).alias("fob"))
    return x.filter(F.col("peso").isNotNull() & F.col("fob").isNotNull())


def product_values(lineas: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Valid product-year pairs with their category, for analyses that show no key."""
    return product_facts_raw(lineas, years).withColumn("categoria", categorize("nombre_producto", DEFAULT_CATEGORY_RULES))


def product_keys(facts: DataFrame) -> DataFrame:
    """(producto_id, nombre_producto), numbered by first fact."""
    return first_seen_keys(facts, ["nombre_producto"], ["archivo", "linea"], "producto_id", prefix="P")


def product_star_tables(lineas: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                        rules=DEFAULT_CATEGORY_RULES, fold_accents: bool = False) -> dict[str, DataFrame]:
    facts = written(product_facts_raw(lineas, years), "product-facts")
    dim = product_keys(facts)
    dim = dim.select("producto_id", "nombre_producto",
                     categorize("nombre_producto", rules, fold=fold_accents).alias("categoria"),
                     F.lit(UNIT).alias("unidad_medida"))
    numbered = sequence_ids(facts, line_buckets(), ["archivo", "linea", "anio"], "id_exportacion")
    wide = lookup(numbered, dim, ["nombre_producto"], "inner")
    return {
        "dim_producto": dim,
        "fact_exportaciones": wide.select(
            F.col("id_exportacion").cast("long"), "producto_id", F.col("anio").cast("int"),
            F.col("peso").cast("double").alias("peso_toneladas"), F.col("fob").cast("double").alias("valor_fob_miles_usd")),
        "_wide": wide,
    }


def product_facts(lineas: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Denormalized product facts, exact measures kept as ``peso`` and ``fob``."""
    w = product_star_tables(lineas, years)["_wide"]
    return w.select(F.col("id_exportacion").cast("long"), "producto_id", "nombre_producto", "categoria",
                    "unidad_medida", F.col("anio").cast("int"),
                    F.col("peso").cast("double").alias("peso_toneladas"),
                    F.col("fob").cast("double").alias("valor_fob_miles_usd"), "peso", "fob")


FACT_COLUMNS = ["id_exportacion", "producto_id", "nombre_producto", "categoria", "unidad_medida", "anio",
                "peso_toneladas", "valor_fob_miles_usd"]


def products_without_valid_year_of(lineas: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    lines = grid_lines(lineas)
    headers = report_headers(lines, years)
    p = product_lines(lines, headers)
    seen = p.groupBy("nombre_producto").agg(F.count_distinct("archivo").alias("archivos"),
                                            F.count(F.lit(1)).alias("lineas"))
    loaded = product_facts_raw(lineas, years).select("nombre_producto").distinct()
    missing = seen.join(loaded, "nombre_producto", "left_anti")
    return missing.select("nombre_producto", F.col("archivos").cast("long"), F.col("lineas").cast("long"))


def products_without_valid_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product names that never yield a valid weight and FOB pair, so get no key."""
    return products_without_valid_year_of(source(spark, base_dir, "lineas_productos"))


def product_name_variants_of(lineas: DataFrame) -> DataFrame:
    from mazorca.functions.text import normal_form

    names = product_facts_raw(lineas).select("nombre_producto").distinct()
    g = names.groupBy(normal_form("nombre_producto").alias("forma_normal")).agg(
        F.array_sort(F.collect_list("nombre_producto")).alias("variantes"))
    g = g.withColumn("n_variantes", F.size("variantes").cast("int"))
    return g.filter(F.col("n_variantes") >= 2)


def product_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded product names that differ only in case, accents or spacing."""
    return product_name_variants_of(source(spark, base_dir, "lineas_productos"))


def product_report_header_audit_of(lineas: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    lines = grid_lines(lineas)
    headers = report_headers(lines, years)
    counts = (lines.join(headers.select("archivo", "h2"), "archivo")
              .filter(F.col("h2").isNotNull() & (F.col("linea") > F.col("h2")))
              .groupBy("archivo").agg(F.count(F.lit(1)).alias("lineas_producto")))
    yc = F.slice("year_cells", 2, F.greatest(F.size("year_cells") - 1, F.lit(0)))
    mc = F.slice(F.coalesce("metric_cells", F.array()), 2,
                 F.greatest(F.size(F.coalesce("metric_cells", F.array())) - 1, F.lit(0)))
    trimmed = F.transform(yc, lambda c: strip_unicode(c))
    anios = F.array_sort(F.array_distinct(F.transform(
        F.filter(trimmed, lambda c: c.rlike(r"^[0-9]{4}$")), lambda c: c.cast("int"))))
    none = F.array().cast("array<int>")
    other = F.filter(mc, lambda c: ~c.isin("Peso (t)", "FOB (USD miles)"))
    files = lineas.select("archivo").distinct()  # a report of blank lines alone has no headers
    out = files.join(headers, "archivo", "left").join(counts, "archivo", "left").select(
        "archivo", F.coalesce(anios, none).alias("anios"),
        F.coalesce(F.size(F.filter(F.coalesce(trimmed, F.array().cast("array<string>")), lambda c: c == "")), F.lit(0))
        .cast("int").alias("celdas_vacias"),
        F.size(other).cast("int").alias("metricas_otras"),
        F.coalesce(F.transform("cargables", lambda s: s["anio"]), none).alias("anios_cargables"),
        F.coalesce(F.col("lineas_producto"), F.lit(0)).cast("long").alias("lineas_producto"))
    return out


def product_report_header_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years, blank year cells and loadable years in the headers of each report."""
    return product_report_header_audit_of(source(spark, base_dir, "lineas_productos"))
