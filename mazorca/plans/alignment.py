"""Yearly comparisons between the stars: export values against prices, weights against weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mazorca.operators.feed import current_rows, with_period_month
from mazorca.plans.common import source
from mazorca.plans.prices import weekly_series
from mazorca.plans.product_star import product_values

D = "double"


def _ratio(part: Column, whole: Column) -> Column:
    """part / whole in DOUBLE, null when either is missing or the whole is 0."""
    return F.when(whole != 0, part.cast(D) / whole.cast(D))


def product_price_alignment_of(product_lines: DataFrame, price_lines: DataFrame) -> DataFrame:
    """One row per year with cocoa exports or prices. A year is compared with the calendar year
    before it, so a gap in the years gives no change."""
    cocoa = product_values(product_lines).filter(F.col("categoria") == "Cacao").groupBy("anio").agg(
        _ratio(F.sum("fob"), F.sum("peso")).alias("fob"))
    prices = weekly_series(price_lines).groupBy("anio").agg(
        *[F.avg(F.when(F.col("id_grado") == g, F.col("x"))).alias(f"grado_{g}") for g in (1, 2, 3)])
    years = cocoa.join(prices, "anio", "full").withColumn("anio", F.col("anio").cast("int"))
    values = ["fob", "grado_1", "grado_2", "grado_3"]
    # every year also stands as the earlier one of the next year; both meet in one aggregate
    now = years.select("anio", *values, F.lit(True).alias("own"))
    earlier = years.select((F.col("anio") + 1).alias("anio"), *values, F.lit(False).alias("own"))
    pick = lambda c, own: F.max(F.when(F.col("own") == own, F.col(c)))
    both = now.unionByName(earlier).groupBy("anio").agg(
        F.max("own").alias("own"), *[pick(c, True).alias(c) for c in values], *[pick(c, False).alias(f"old_{c}") for c in values])
    return both.filter("own").select(
        "anio", F.col("fob").alias("fob_por_tonelada"), *[F.col(f"grado_{g}").alias(f"precio_grado_{g}") for g in (1, 2, 3)],
        *[(_ratio(F.col(c), F.col(f"old_{c}")) - 1).alias(f"var_{c}") for c in values])


def country_star_weight_reconciliation_of(periods: DataFrame, feed: DataFrame, product_lines: DataFrame) -> DataFrame:
    """One row per year of either star, with exact sums compared before they become DOUBLE."""
    rows = with_period_month(current_rows(feed, ["pais", "id_periodo", "fob_v", "peso_v"]), periods)
    countries = rows.filter(F.col("mes").isNotNull()).groupBy("anio").agg(
        F.sum("peso_v").alias("peso_c"), F.sum("fob_v").alias("fob_c"))
    products = product_values(product_lines).groupBy("anio").agg(F.sum("peso").alias("peso_p"), F.sum("fob").alias("fob_p"))
    return countries.join(products, "anio", "full").select(
        F.col("anio").cast("int"), F.col("peso_c").cast(D).alias("peso_paises"), F.col("peso_p").cast(D).alias("peso_productos"),
        (F.col("peso_c") - F.col("peso_p")).cast(D).alias("diferencia"), _ratio(F.col("peso_c"), F.col("peso_p")).alias("ratio"),
        _ratio(F.col("fob_c"), F.col("fob_p")).alias("ratio_fob"))


def product_price_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each year's cocoa export value per tonne beside the mean weekly price of each grade."""
    return product_price_alignment_of(source(spark, base_dir, "lineas_productos"), source(spark, base_dir, "lineas_precios"))


def country_star_weight_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly export weight of the country star against that of the product star."""
    return country_star_weight_reconciliation_of(
        source(spark, base_dir, "periodos"), source(spark, base_dir, "exportaciones_pais"),
        source(spark, base_dir, "lineas_productos"))
