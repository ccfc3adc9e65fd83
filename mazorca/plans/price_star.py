"""Weekly FOB price star: ``dim_periodo_precio``, ``dim_grado`` and ``fact_precios_fob``.

Each price sheet (one ``archivo`` of ``lineas_precios``) has its own header line, and
sheets are stacked by normalized column name: a column missing from a sheet is empty
there. The header of every file is parsed once (a one-row-per-file table) and joined
back to the data lines, so column positions resolve per file inside the JVM; there is
no per-file loop on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mazorca.functions.numbers import MONEY, dot_decimal
from mazorca.functions.text import normalize_header_name, strip_unicode
from mazorca.operators.dimensions import first_seen_keys, lookup
from mazorca.operators.ordering import line_buckets, sequence_ids
from mazorca.plans.common import source
from mazorca.session import written
from mazorca.sources.raw_lines import distinct_lines, split_cells, utf8_lines
from mazorca.sources.tables import MissingColumnError

REQUIRED_COLUMNS = ["anio", "mes", "semana", "cacao_grado_1", "cacao_grado_2", "cacao_grado_3"]
GRADE_NAMES = ["Cacao_Grado_1", "Cacao_Grado_2", "Cacao_Grado_3"]


def sheet_lines(lineas: DataFrame) -> DataFrame:
    """Decoded, split lines: (archivo, linea, texto, cells)."""
    lines = utf8_lines(distinct_lines(lineas))
    return lines.withColumn("cells", split_cells(F.col("texto"), ";"))


def sheet_headers(lines: DataFrame) -> DataFrame:
    """One row per sheet with its normalized column names, in file order."""
    return lines.filter(F.col("linea") == 1).select(
        "archivo", F.transform("cells", lambda c: normalize_header_name(c)).alias("columnas"))


def check_required(headers: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Fail naming the first required column that no sheet has."""
    flags = headers.agg(*[F.max(F.array_contains("columnas", c).cast("int")).alias(c) for c in required]).first()
    for c in required:
        if flags is None or not flags[c]:
            raise MissingColumnError(f"price sheets lack required column {c!r}")


def _cell(name: str) -> Column:
    """The cell of column ``name`` on a data line, null when the sheet lacks the column
    or the line is short."""
    pos = F.array_position(F.col("columnas"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def _int_or_zero(c: Column) -> Column:
    return F.when(_empty(c), F.lit(0)).otherwise(strip_unicode(c).try_cast("int"))


def typed_rows(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines with the six typed columns: anio, mes, semana and exact grade prices
    ``g1``..``g3`` (empty cells 0, unreadable prices null)."""
    data = lines.filter((F.col("linea") > 1) & (F.col("texto") != "")).join(headers, "archivo")
    prices = {}
    for i in (1, 2, 3):
        c = _cell(f"cacao_grado_{i}")
        prices[f"g{i}"] = F.when(_empty(c), F.lit(0).cast(MONEY)).otherwise(dot_decimal(c))
    mes = _cell("mes")
    return data.select(
        "archivo", "linea",
        _int_or_zero(_cell("anio")).alias("anio"),
        F.when(_empty(mes), F.lit("0")).otherwise(mes).alias("mes"),
        _int_or_zero(_cell("semana")).alias("semana"),
        *[v.alias(k) for k, v in prices.items()])


def price_rows(lineas: DataFrame, validate: bool = True) -> DataFrame:
    """The typed data lines of all sheets; with ``validate`` the required columns are checked first."""
    lines = sheet_lines(lineas)
    headers = sheet_headers(lines)
    if validate:
        check_required(headers)
    return typed_rows(lines, headers)


def by_grade() -> Column:
    """One row per grade of a typed data line: id_grado and the exact price ``valor``."""
    return F.inline(F.array(*[F.struct(F.lit(i).alias("id_grado"), F.col(f"g{i}").alias("valor")) for i in (1, 2, 3)]))


def price_periods(rows: DataFrame) -> DataFrame:
    """(id_periodo_precio, anio, mes), numbered by first appearance."""
    return first_seen_keys(rows, ["anio", "mes"], ["archivo", "linea"], "id_periodo_precio")


def price_star_tables(lineas: DataFrame, validate: bool = True) -> dict[str, DataFrame]:
    """Build the three tables; with ``validate`` the required columns are checked first."""
    rows = written(price_rows(lineas, validate), "price-rows")
    periods = price_periods(rows)
    numbered = sequence_ids(rows, line_buckets(), ["archivo", "linea"], "_line_no")
    long = numbered.select("archivo", "_line_no", "anio", "mes", "semana", by_grade())
    long = long.withColumn("id_precio", (F.col("_line_no") - 1) * 3 + F.col("id_grado"))
    fact = lookup(long, periods, ["anio", "mes"], "inner")
    spark = lineas.sparkSession
    dim_grado = spark.createDataFrame([(i + 1, n) for i, n in enumerate(GRADE_NAMES)], "id_grado INT, nombre_grado STRING")
    return {
        "dim_periodo_precio": periods.select("id_periodo_precio", F.col("anio").cast("int"), "mes"),
        "dim_grado": dim_grado,
        "fact_precios_fob": fact.select(
            F.col("id_precio").cast("long"), F.col("id_periodo_precio").cast("int"), F.col("id_grado").cast("int"),
            F.col("semana").cast("int"), F.col("valor").cast("double").alias("valor_fob")),
        "_long": fact,
    }


def weekly_price_facts(lineas: DataFrame, validate: bool = True) -> DataFrame:
    """Denormalized price facts with the exact price kept as ``valor`` (DECIMAL)."""
    t = price_star_tables(lineas, validate)
    names = F.element_at(F.array(*[F.lit(n) for n in GRADE_NAMES]), F.col("id_grado"))
    return t["_long"].select(
        F.col("id_precio").cast("long"), F.col("id_periodo_precio").cast("int"), F.col("anio").cast("int"), "mes",
        F.col("id_grado").cast("int"), names.alias("nombre_grado"), F.col("semana").cast("int"),
        F.col("valor").cast("double").alias("valor_fob"), "valor")


def price_sheet_column_audit_of(lineas: DataFrame) -> DataFrame:
    lines = sheet_lines(lineas)
    headers = sheet_headers(lines)
    data_count = lines.filter(F.col("linea") > 1).groupBy("archivo").agg(F.count(F.lit(1)).alias("lineas_datos"))
    req = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    out = headers.join(data_count, "archivo", "left").select(
        "archivo", "columnas",
        F.filter(req, lambda r: ~F.array_contains(F.col("columnas"), r)).alias("faltantes"),
        F.filter("columnas", lambda c: ~F.array_contains(req, c)).alias("extras"),
        F.coalesce(F.col("lineas_datos"), F.lit(0)).cast("long").alias("lineas_datos"))
    return out


def price_sheet_column_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sheet's normalized header, the required columns it lacks and its extras."""
    return price_sheet_column_audit_of(source(spark, base_dir, "lineas_precios"))


def price_week_gaps_of(lineas: DataFrame) -> DataFrame:
    lines = sheet_lines(lineas)
    headers = sheet_headers(lines)
    data = lines.filter((F.col("linea") > 1) & (F.col("texto") != "")).join(headers, "archivo")
    sem = _int_or_zero(_cell("semana"))
    has_col = F.array_contains(F.col("columnas"), "semana")
    weeks = data.select("archivo", F.when(has_col, sem).alias("semana"), has_col.alias("_has"))
    per_week = weeks.filter(F.col("_has") & (F.col("semana") > 0)).groupBy("archivo", "semana").agg(
        F.count(F.lit(1)).alias("_n"))
    per_file = per_week.groupBy("archivo").agg(
        F.max("semana").alias("semana_max"),
        F.array_sort(F.collect_list("semana")).alias("_listed"),
        F.array_sort(F.collect_list(F.when(F.col("_n") >= 2, F.col("semana")))).alias("repetidas"))
    files = headers.select("archivo").join(per_file, "archivo", "left")
    empty = F.array().cast("array<int>")
    faltantes = F.when(F.col("semana_max").isNull(), empty).otherwise(
        F.array_except(F.sequence(F.lit(1), F.col("semana_max")), F.col("_listed")))
    return files.select("archivo", F.col("semana_max").cast("int"), faltantes.alias("faltantes"),
                        F.coalesce(F.col("repetidas"), empty).alias("repetidas"))


def price_week_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sheet, the weeks missing up to its last week and the weeks listed twice."""
    return price_week_gaps_of(source(spark, base_dir, "lineas_precios"))
