"""Where exports are heading: late months completed, next year's demand, and what drove a change.

Each question reads the feed once and reduces it to sums per country and month, or per month
and delay. Those sums are bounded by the country list and the calendar. Where a question needs
them more than once they are written first, so the feed is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mazorca.functions.calendar import month_index, month_of_index
from mazorca.operators.feed import current_rows, monthly_country_totals, parse_feed, with_period_month
from mazorca.plans.common import source
from mazorca.session import written

D = "double"
KEYS = ["pais", "id_periodo", "fob_v", "peso_v"]
LEVEL_MONTHS = 36  # months whose mean is a country's usual demand


def _months(periodos: DataFrame) -> tuple[DataFrame, int, int]:
    """The calendar months of the period table with the first and the last one (0 and -1 if none)."""
    months = with_period_month(periodos.select("id_periodo"), periodos).select("mes_idx").dropna().distinct()
    first, last = months.agg(F.min("mes_idx"), F.max("mes_idx")).first()
    return months, *((0, -1) if last is None else (first, last))


# ---------------------------------------------------------------- completing recent months

def fob_changes(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    """How each arrival month changed the known FOB of each export month: (mes_idx, llegada, cambio).

    A record that arrives again takes its earlier figures out of the month they counted in and
    adds the new ones, so the changes up to any date add up to what was known then."""
    rows = parse_feed(feed).withColumn("llegada", month_index(F.year("recibido"), F.month("recibido")))
    best = rows.groupBy("id_exportacion", "llegada").agg(
        F.max(F.struct("recibido", "fob_v", "peso_v", "pais", "id_periodo")).alias("v"))
    before = F.lag("v").over(Window.partitionBy("id_exportacion").orderBy("llegada"))
    moves = best.withColumn("antes", before).select("llegada", F.inline(F.array(
        F.struct(F.col("v.id_periodo").alias("id_periodo"), F.col("v.fob_v").alias("fob")),
        F.struct(F.col("antes.id_periodo").alias("id_periodo"), (-F.col("antes.fob_v")).alias("fob")))))
    sums = moves.groupBy("id_periodo", "llegada").agg(F.sum("fob").alias("fob"))
    return with_period_month(sums, periodos).groupBy("mes_idx", "llegada").agg(F.sum("fob").alias("cambio"))


def export_fob_nowcast_of(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per export month: the FOB known at the end of the last month of the period table,
    the final FOB that earlier months suggest, and what it came to in all deliveries.

    Months fill up by delay. The growth from one delay to the next, summed over all months that
    were old enough to show it, is chained up to the longest delay. Deliveries after the last
    month of the period table are only used to measure the error."""
    months, first, last = _months(periodos)
    age = F.lit(last) - F.col("mes_idx")
    # One cell for each delay known by the last month, and one more for everything after it.
    delay = F.least(F.greatest(F.col("llegada") - F.col("mes_idx"), F.lit(0)), age + 1)
    changes = fob_changes(periodos, feed).groupBy("mes_idx", delay.alias("k")).agg(F.sum("cambio").alias("cambio"))
    by_delay = Window.partitionBy("mes_idx").orderBy("k")
    cells = months.select("mes_idx", F.explode(F.sequence(F.lit(0), age + 1)).alias("k")).join(
        changes, ["mes_idx", "k"], "left")
    cells = cells.withColumn("fob", F.coalesce(F.sum("cambio").over(by_delay), F.lit(0))).select(
        "mes_idx", "k", age.alias("edad"), "fob", F.lead("fob").over(by_delay).alias("fob_siguiente"))
    cells = written(cells, "fob-by-delay")

    steps = cells.filter("k < edad").groupBy("k").agg(F.sum("fob").cast(D).alias("de"), F.sum("fob_siguiente").cast(D).alias("a"))
    later = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    growth = steps.withColumn("factor", F.when(F.col("de") != 0, F.col("a") / F.col("de"))).select(
        "k", F.when(F.count_if(F.col("factor").isNull()).over(later) == 0, F.product("factor").over(later)).alias("resto"))
    known = cells.filter("k = edad").join(growth, "k", "left").select(
        month_of_index("mes_idx").alias("mes_inicio"), F.col("fob").cast(D).alias("fob_conocido"),
        F.when(F.col("mes_idx") == first, F.col("fob").cast(D)).otherwise(F.col("fob").cast(D) * F.col("resto")).alias("fob_estimado"),
        F.col("fob_siguiente").cast(D).alias("fob_final"))
    return known.withColumn("error", F.when(F.col("fob_final") != 0, F.col("fob_estimado") / F.col("fob_final") - 1))


# ---------------------------------------------------------------- next year's demand

def seasonal_forecast(monthly: DataFrame, first: int, last: int, level_months: int = LEVEL_MONTHS) -> DataFrame:
    """(pais, mes_idx, pronostico) for the twelve months after ``last``, from the sums ``fob_s`` of
    the months ``first`` to ``last`` alone.

    A country's usual month is its mean over the latest ``level_months``. The season is shared by
    all countries: single ones buy too irregularly to show their own. Countries without earlier
    purchases get 0."""
    used = max(1, min(level_months, last - first + 1))
    recent = F.when(F.col("mes_idx").between(max(first, last - used + 1), last), F.col("fob_s"))
    levels = monthly.groupBy("pais").agg((F.coalesce(F.sum(recent), F.lit(0)).cast(D) / used).alias("nivel"))
    ahead = levels.select("pais", "nivel", F.explode(F.sequence(F.lit(last + 1), F.lit(last + 12))).alias("mes_idx"))
    years = (last - first + 1) // 12
    season = monthly.filter(F.col("mes_idx").between(last - 12 * years + 1, last)).groupBy(
        F.pmod("mes_idx", F.lit(12)).alias("mes")).agg(F.sum("fob_s").cast(D).alias("fob"))
    total = F.sum("fob").over(Window.partitionBy())
    season = season.select("mes", F.when(total > 0, 12 * F.col("fob") / total).alias("indice"))
    unseen = F.lit(0.0 if years else 1.0)  # a calendar month without sales, or less than a year to learn from
    return ahead.withColumn("mes", F.pmod("mes_idx", F.lit(12))).join(F.broadcast(season), "mes", "left").select(
        "pais", "mes_idx", (F.col("nivel") * F.coalesce("indice", unseen)).alias("pronostico"))


def destination_demand_forecast_of(periodos: DataFrame, feed: DataFrame, level_months: int = LEVEL_MONTHS) -> DataFrame:
    """Monthly FOB forecast per country for the last year of the period table (``prueba``, beside
    the real figures, made without them) and for the year after it (``futuro``)."""
    _, first, last = _months(periodos)
    monthly = monthly_country_totals(current_rows(feed, KEYS), periodos).select("pais", "mes_idx", "fob_s")
    monthly = written(monthly, "monthly-demand")
    tested = seasonal_forecast(monthly, first, last - 12, level_months).join(monthly, ["pais", "mes_idx"], "left").select(
        "pais", "mes_idx", F.lit("prueba").alias("tramo"), "pronostico", F.coalesce("fob_s", F.lit(0)).cast(D).alias("fob_real"))
    future = seasonal_forecast(monthly, first, last, level_months).select(
        "pais", "mes_idx", F.lit("futuro").alias("tramo"), "pronostico", F.lit(None).cast(D).alias("fob_real"))
    return tested.unionByName(future).select(
        F.col("pais").alias("id_pais"), month_of_index("mes_idx").alias("mes_inicio"), "tramo", "pronostico", "fob_real")


# ---------------------------------------------------------------- what drove a change

def export_change_drivers_of(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    """Yearly change in FOB per country, split into more or less weight, a higher or lower value per
    unit of weight, and entry or exit, where one of the two years has no weight to compare."""
    rows = with_period_month(current_rows(feed, KEYS), periodos)
    years = rows.groupBy("pais", "anio").agg(F.sum("peso_v").alias("q"), F.sum("fob_v").alias("f"))
    year, none = F.col("anio"), F.lit(0).cast("decimal(38,10)")
    as_current = F.struct(year.alias("anio"), none.alias("q0"), none.alias("f0"), F.col("q").alias("q1"),
                          F.col("f").alias("f1"), F.lit(True).alias("actual"))
    as_previous = F.struct((year + 1).alias("anio"), F.col("q").alias("q0"), F.col("f").alias("f0"), none.alias("q1"),
                           none.alias("f1"), F.lit(False).alias("actual"))
    sides = years.select("pais", F.inline(F.array(as_current, as_previous)))
    pairs = sides.groupBy("pais", "anio").agg(
        *[F.sum(c).cast(D).alias(c) for c in ("q0", "f0", "q1", "f1")],
        F.max("actual").alias("con_actual"), F.min("actual").alias("sin_anterior"))
    same_year = Window.partitionBy("anio")
    pairs = pairs.withColumn("ambos", F.max("con_actual").over(same_year) & ~F.min("sin_anterior").over(same_year))
    pairs = pairs.filter("ambos")
    stays = (F.col("q0") > 0) & (F.col("q1") > 0)
    moved = F.col("q1") * F.col("f0") / F.col("q0")
    effect = lambda c: F.when(stays, c).otherwise(0.0)
    return pairs.select(
        F.col("pais").alias("id_pais"), F.col("anio").cast("int").alias("anio"), F.col("f0").alias("fob_anterior"),
        F.col("f1").alias("fob_actual"), effect((F.col("q1") - F.col("q0")) * F.col("f0") / F.col("q0")).alias("efecto_peso"),
        effect(F.col("f1") - moved).alias("efecto_valor"),
        F.when(stays, 0.0).otherwise(F.col("f1") - F.col("f0")).alias("efecto_entrada"))


def export_fob_nowcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final FOB of each export month, estimated while deliveries are still coming in."""
    return export_fob_nowcast_of(source(spark, base_dir, "periodos"), source(spark, base_dir, "exportaciones_pais"))


def destination_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next year's monthly FOB of each destination country, tested on the last year."""
    return destination_demand_forecast_of(source(spark, base_dir, "periodos"), source(spark, base_dir, "exportaciones_pais"))


def export_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly change in FOB of each destination country by weight, value and entry."""
    return export_change_drivers_of(source(spark, base_dir, "periodos"), source(spark, base_dir, "exportaciones_pais"))
