"""Analytical queries over the country export feed.

Most questions are asked of the *current* rows (one version per export id, see
:mod:`mazorca.operators.feed`), summed exactly per country and calendar month. That
monthly aggregate is tiny compared with the feed (countries x months), so the windows
that follow (growth, ranks, running totals, streaks) run over it, never over raw rows.
Aggregations over the feed itself are hash aggregates with map-side partial sums, so a
country holding a large share of the rows does not skew any task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mazorca.functions.calendar import month_number, month_start
from mazorca.functions.numbers import comma_decimal, comma_decimal_or_zero, is_valid_measure, measure_class
from mazorca.operators.feed import (arrivals, current_rows, monthly_country_totals, parse_feed, spread, together,
                                    with_period_month)
from mazorca.plans.common import source

D = "double"

# Columns of the current version most queries need: country, period and the measures.
KEYS = ["pais", "id_periodo", "fob_v", "peso_v"]
# The same without the period, for queries over whole countries.
COUNTRY_KEYS = ["pais", "fob_v", "peso_v"]


def _ratio(num, den):
    """num / den in DOUBLE, null when den is null or 0."""
    n = F.col(num).cast(D) if isinstance(num, str) else num.cast(D)
    d = F.col(den).cast(D) if isinstance(den, str) else den.cast(D)
    return F.when(d != 0, n / d)


def _growth(cur, prev):
    return F.when(F.col(prev).cast(D) != 0, F.col(cur).cast(D) / F.col(prev).cast(D) - 1)


# ---------------------------------------------------------------- rankings and shares

def top_destinations_of(paises: DataFrame, feed: DataFrame, k: int = 10) -> DataFrame:
    cur = current_rows(feed, COUNTRY_KEYS)
    per = cur.groupBy("pais").agg(F.sum("peso_v").alias("peso_s"), F.sum("fob_v").alias("fob_s"))
    everything = Window.partitionBy()
    per = per.withColumn("_total", F.sum("fob_s").over(everything))
    ranked = per.withColumn("rango", F.row_number().over(
        Window.orderBy(F.col("fob_s").desc(), F.col("pais").asc())).cast("int")).filter(F.col("rango") <= k)
    names = paises.select(F.col("id_pais").alias("_pid"), "nombre_pais")
    out = ranked.join(names, ranked["pais"] == names["_pid"], "left")
    return out.select(
        "rango", F.col("pais").alias("id_pais"), "nombre_pais",
        F.col("peso_s").cast(D).alias("peso_total"), F.col("fob_s").cast(D).alias("fob_total"),
        _ratio("fob_s", "_total").alias("share"))


def pareto_destinations_of(feed: DataFrame, threshold: float = 0.8) -> DataFrame:
    cur = current_rows(feed, COUNTRY_KEYS)
    per = cur.groupBy("pais").agg(F.sum("fob_v").alias("fob_s"))
    order = Window.orderBy(F.col("fob_s").desc(), F.col("pais").asc())
    per = (per.withColumn("_total", F.sum("fob_s").over(Window.partitionBy()))
           .withColumn("rango", F.row_number().over(order).cast("int"))
           .withColumn("_cum", F.sum("fob_s").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    keep = (F.col("_total") != 0) & (((F.col("_cum") - F.col("fob_s")).cast(D) / F.col("_total").cast(D)) < threshold)
    return per.filter(keep).select(
        "rango", F.col("pais").alias("id_pais"), F.col("fob_s").cast(D).alias("fob_total"),
        _ratio("fob_s", "_total").alias("share"), _ratio("_cum", "_total").alias("share_acumulada"))


def top_destination_per_month_of(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    m = monthly_country_totals(current_rows(feed, KEYS), periodos)
    w = Window.partitionBy("mes_idx")
    m = m.withColumn("_mes_s", F.sum("fob_s").over(w)).withColumn(
        "_rn", F.row_number().over(w.orderBy(F.col("fob_s").desc(), F.col("pais").asc())))
    return m.filter("_rn = 1").select(
        "mes_inicio", F.col("pais").alias("id_pais"), F.col("fob_s").cast(D).alias("fob_pais"),
        F.col("_mes_s").cast(D).alias("fob_mes"), _ratio("fob_s", "_mes_s").alias("share"))


def country_rank_movers_of(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    m = with_period_month(current_rows(feed, KEYS), periodos).filter(F.col("mes").isNotNull())
    y = m.groupBy("pais", "anio").agg(F.sum("fob_v").alias("fob_s"))
    y = y.withColumn("rango", F.row_number().over(
        Window.partitionBy("anio").orderBy(F.col("fob_s").desc(), F.col("pais").asc())).cast("int"))
    prev = Window.partitionBy("pais").orderBy("anio").rangeBetween(-1, -1)
    y = y.withColumn("rango_anterior", F.first("rango").over(prev).cast("int"))
    return y.select("anio", F.col("pais").alias("id_pais"), F.col("fob_s").cast(D).alias("fob_total"),
                    "rango", "rango_anterior",
                    (F.col("rango_anterior") - F.col("rango")).cast("int").alias("cambio"))


def destination_concentration_of(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    m = monthly_country_totals(current_rows(feed, KEYS), periodos)
    w = Window.partitionBy("mes_idx")
    m = m.withColumn("_mes_s", F.sum("fob_s").over(w))
    m = m.withColumn("_share", _ratio("fob_s", "_mes_s")).withColumn(
        "_rn", F.row_number().over(w.orderBy(F.col("fob_s").desc(), F.col("pais").asc())))
    agg = m.groupBy("mes_inicio", "mes_idx").agg(
        F.sum(F.when(F.col("fob_s") > 0, 1).otherwise(0)).cast("long").alias("n_paises"),
        F.max("_mes_s").alias("_mes_s"),
        F.sum(F.col("_share") * F.col("_share")).alias("hhi"),
        F.max("_share").alias("top1"),
        F.sum(F.when(F.col("_rn") <= 5, F.col("_share"))).alias("top5"))
    nz = F.col("_mes_s") != 0
    return agg.select("mes_inicio", "n_paises", F.when(nz, F.col("hhi")).alias("hhi"),
                      F.when(nz, F.col("top1")).alias("top1"), F.when(nz, F.col("top5")).alias("top5"))


# ---------------------------------------------------------------- trends over time

def monthly_export_trend_of(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    m = monthly_country_totals(current_rows(feed, KEYS), periodos)
    t = m.groupBy("mes_inicio", "mes_idx").agg(F.sum("peso_s").alias("peso_s"), F.sum("fob_s").alias("fob_s"))
    over = Window.orderBy("mes_idx")
    t = (t.withColumn("_prev", F.first("fob_s").over(over.rangeBetween(-1, -1)))
         .withColumn("_prev_y", F.first("fob_s").over(over.rangeBetween(-12, -12))))
    return t.select("mes_inicio", F.col("peso_s").cast(D).alias("peso_total"),
                    F.col("fob_s").cast(D).alias("fob_total"), _ratio("fob_s", "peso_s").alias("valor_unitario"),
                    _growth("fob_s", "_prev").alias("var_mes"), _growth("fob_s", "_prev_y").alias("var_anio"))


def country_yoy_growth_of(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    m = with_period_month(current_rows(feed, KEYS), periodos).filter(F.col("mes").isNotNull())
    y = m.groupBy("pais", "anio").agg(F.sum("fob_v").alias("fob_s"), F.sum("peso_v").alias("peso_s"))
    prev = Window.partitionBy("pais").orderBy("anio").rangeBetween(-1, -1)
    y = y.withColumn("_prev", F.first("fob_s").over(prev))
    return y.select(F.col("pais").alias("id_pais"), "anio", F.col("fob_s").cast(D).alias("fob_total"),
                    F.col("peso_s").cast(D).alias("peso_total"), F.col("_prev").cast(D).alias("fob_anterior"),
                    _growth("fob_s", "_prev").alias("crecimiento"))


def country_unit_value_of(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    m = with_period_month(current_rows(feed, KEYS), periodos).filter(F.col("mes").isNotNull())
    y = m.groupBy("pais", "anio").agg(
        F.sum("peso_v").alias("peso_s"), F.sum("fob_v").alias("fob_s"),
        F.count(F.when(F.col("peso_v") == 0, 1)).alias("filas_sin_peso"),
        F.sum(F.when(F.col("peso_v") > 0, F.col("fob_v"))).alias("_fob_pos"))
    return y.select(F.col("pais").alias("id_pais"), "anio", F.col("peso_s").cast(D).alias("peso_total"),
                    F.col("fob_s").cast(D).alias("fob_total"), F.col("filas_sin_peso").cast("long"),
                    F.when(F.col("peso_s") != 0, F.coalesce(F.col("_fob_pos"), F.lit(0)).cast(D) / F.col("peso_s").cast(D))
                    .alias("valor_unitario"))


def cumulative_ytd_exports_of(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    m = monthly_country_totals(current_rows(feed, KEYS), periodos)
    run = Window.partitionBy("pais", "anio").orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    return m.select(F.col("pais").alias("id_pais"), "anio", "mes",
                    F.col("fob_s").cast(D).alias("fob_mes"), F.col("peso_s").cast(D).alias("peso_mes"),
                    F.sum("fob_s").over(run).cast(D).alias("fob_acumulado"),
                    F.sum("peso_s").over(run).cast(D).alias("peso_acumulado"))


def rolling_three_month_exports_of(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    m = monthly_country_totals(current_rows(feed, KEYS), periodos)
    frame = Window.partitionBy("pais").orderBy("mes_idx").rangeBetween(-2, 0)
    return m.select(F.col("pais").alias("id_pais"), "mes_inicio", F.col("fob_s").cast(D).alias("fob_mes"),
                    F.sum("fob_s").over(frame).cast(D).alias("fob_3m"),
                    F.count(F.lit(1)).over(frame).cast("int").alias("meses_con_datos"))


def month_of_year_seasonality_of(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    m = monthly_country_totals(current_rows(feed, KEYS), periodos)
    per_month = m.groupBy("anio", "mes").agg(F.sum("fob_s").alias("f"))
    s = per_month.groupBy("mes").agg(F.count(F.lit(1)).alias("anios"), F.sum("f").alias("_sum"))
    s = s.withColumn("fob_medio", F.col("_sum").cast(D) / F.col("anios"))
    s = s.withColumn("_avg", F.avg("fob_medio").over(Window.partitionBy()))
    return s.select(F.col("mes").cast("int"), F.col("anios").cast("long"), "fob_medio",
                    F.when(F.col("_avg") != 0, F.col("fob_medio") / F.col("_avg")).alias("indice"))


def country_month_pivot_of(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    m = with_period_month(current_rows(feed, KEYS), periodos).filter(F.col("mes").isNotNull())
    wide = m.groupBy("pais", "anio").pivot("mes", list(range(1, 13))).agg(F.sum("fob_v"))
    months = [F.col(str(i)).cast(D).alias(f"m{i:02d}") for i in range(1, 13)]
    total = None
    for i in range(1, 13):
        term = F.coalesce(F.col(str(i)), F.lit(0))
        total = term if total is None else total + term
    return wide.select(F.col("pais").alias("id_pais"), "anio", *months, total.cast(D).alias("total"))


def export_rollup_year_month_country_of(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    m = with_period_month(current_rows(feed, KEYS), periodos).filter(F.col("mes").isNotNull())
    r = m.rollup("anio", "mes", "pais").agg(
        F.sum("fob_v").alias("fob_s"), F.sum("peso_v").alias("peso_s"), F.count(F.lit(1)).alias("filas"),
        F.grouping_id().alias("_gid"))
    nivel = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3))
    return r.select(nivel.cast("int").alias("nivel"), "anio", F.col("mes").cast("int"),
                    F.col("pais").alias("id_pais"), F.col("fob_s").cast(D).alias("fob_total"),
                    F.col("peso_s").cast(D).alias("peso_total"), F.col("filas").cast("long"))


def export_anomaly_flags_of(periodos: DataFrame, feed: DataFrame, min_months: int = 12,
                            threshold: float = 3.5) -> DataFrame:
    m = monthly_country_totals(current_rows(feed, KEYS), periodos).withColumn("x", F.col("fob_s").cast(D))
    med = m.groupBy("pais").agg(F.count(F.lit(1)).alias("_n"), F.percentile("x", 0.5).alias("mediana"))
    med = med.filter(F.col("_n") >= min_months)
    j = m.join(med, "pais").withColumn("_dev", F.abs(F.col("x") - F.col("mediana")))
    mad = j.groupBy("pais").agg(F.percentile("_dev", 0.5).alias("mad"))
    j = j.join(mad, "pais").filter(F.col("mad") > 0)
    j = j.withColumn("z", (F.col("x") - F.col("mediana")) / (F.lit(1.4826) * F.col("mad")))
    return j.filter(F.abs("z") > threshold).select(
        F.col("pais").alias("id_pais"), "anio", F.col("mes").cast("int"), F.col("x").alias("fob_mes"),
        "mediana", "mad", "z")


# ---------------------------------------------------------------- destinations over time

def _active_months(periodos: DataFrame, feed: DataFrame, drop_null_country: bool = False) -> DataFrame:
    cur = current_rows(feed, KEYS + ["id_pais"] if drop_null_country else KEYS)
    if drop_null_country:
        cur = cur.filter(F.col("id_pais").isNotNull())
    m = monthly_country_totals(cur, periodos)
    return m


def new_and_lost_destinations_of(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    m = _active_months(periodos, feed, drop_null_country=True)
    months = m.select("mes_idx").distinct()
    active = m.filter(F.col("fob_s") > 0).select("pais", "mes_idx")
    shifted = active.select("pais", (F.col("mes_idx") + 1).alias("mes_idx"))
    nuevo = active.join(shifted, ["pais", "mes_idx"], "left_anti").withColumn("estado", F.lit("nuevo"))
    perdido = (shifted.join(active, ["pais", "mes_idx"], "left_anti")
               .join(months, "mes_idx", "left_semi").withColumn("estado", F.lit("perdido")))
    both = nuevo.unionByName(perdido)
    start = F.make_date((F.floor(F.col("mes_idx") / 12)).cast("int"), (F.col("mes_idx") % 12 + 1).cast("int"), F.lit(1))
    return both.select(start.alias("mes_inicio"), F.col("pais").alias("id_pais"), "estado")


def export_streaks_of(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    m = _active_months(periodos, feed).filter(F.col("fob_s") > 0)
    m = m.withColumn("_grp", F.col("mes_idx") - F.row_number().over(Window.partitionBy("pais").orderBy("mes_idx")))
    runs = m.groupBy("pais", "_grp").agg(F.count(F.lit(1)).alias("racha"), F.min("mes_inicio").alias("inicio"),
                                         F.max("mes_inicio").alias("fin"))
    best = runs.withColumn("_rn", F.row_number().over(
        Window.partitionBy("pais").orderBy(F.col("racha").desc(), F.col("inicio").asc())))
    return best.filter("_rn = 1").select(F.col("pais").alias("id_pais"), F.col("racha").cast("int").alias("racha_meses"),
                                          "inicio", "fin")


def first_last_export_by_country_of(paises: DataFrame, periodos: DataFrame, feed: DataFrame) -> DataFrame:
    m = _active_months(periodos, feed)
    per = m.groupBy("pais").agg(F.min("mes_inicio").alias("primer_mes"), F.max("mes_inicio").alias("ultimo_mes"),
                                F.count(F.lit(1)).alias("meses_activos"), F.sum("fob_s").alias("fob_s"))
    names = paises.select(F.col("id_pais").alias("_pid"), "nombre_pais")
    out = per.join(names, per["pais"] == names["_pid"], "left")
    return out.select(F.col("pais").alias("id_pais"), "nombre_pais", "primer_mes", "ultimo_mes",
                      F.col("meses_activos").cast("long"), F.col("fob_s").cast(D).alias("fob_total"))


def inactive_destinations_of(paises: DataFrame, periodos: DataFrame, feed: DataFrame, months: int = 12) -> DataFrame:
    m = with_period_month(current_rows(feed, KEYS + ["id_pais"]), periodos).filter(F.col("mes").isNotNull())
    last = m.groupBy("id_pais").agg(F.max("mes_idx").alias("_last"))
    # The newest month of the data, carried on the one-row-per-country aggregate.
    last = last.withColumn("_newest", F.max("_last").over(Window.partitionBy()))
    by_country = paises.select("id_pais", "nombre_pais").join(last, "id_pais", "left")
    inactive = by_country.filter(F.col("_last").isNull() | (F.col("_last") <= F.col("_newest") - months))
    start = F.when(F.col("_last").isNotNull(), F.make_date(
        F.floor(F.col("_last") / 12).cast("int"), (F.col("_last") % 12 + 1).cast("int"), F.lit(1)))
    return inactive.select("id_pais", "nombre_pais", start.alias("ultimo_mes"))


# ---------------------------------------------------------------- feed-level audits

def late_arriving_exports_of(periodos: DataFrame, feed: DataFrame) -> DataFrame:
    rows = with_period_month(parse_feed(feed), periodos).filter(F.col("mes").isNotNull())
    retraso = (F.year("recibido") * 12 + F.month("recibido")) - (F.col("anio") * 12 + F.col("mes"))
    rows = rows.withColumn("retraso", retraso.cast("int"))
    late = F.col("retraso") > 1
    agg = rows.groupBy("anio", "mes").agg(
        F.count(F.lit(1)).alias("filas"), F.count(F.when(late, 1)).alias("filas_tardias"),
        F.sum(F.when(late, F.col("fob_v")).otherwise(F.lit(0))).alias("_fob"), F.max("retraso").alias("retraso_max"))
    return agg.select(F.col("anio").cast("int"), F.col("mes").cast("int"), F.col("filas").cast("long"),
                      F.col("filas_tardias").cast("long"), F.col("_fob").cast(D).alias("fob_tardio"),
                      F.col("retraso_max").cast("int"))


def checked_rows(paises: DataFrame, periodos: DataFrame, feed: DataFrame) -> DataFrame:
    """Every export row with ``motivo``, the first check that it fails, or null."""
    known_p = paises.select(F.col("id_pais").alias("_kp"), F.lit(True).alias("_pais_ok"))
    known_t = periodos.select(F.col("id_periodo").alias("_kt"), F.lit(True).alias("_per_ok"))
    j = feed.join(known_p, feed["id_pais"] == known_p["_kp"], "left")
    j = j.join(known_t, j["id_periodo"] == known_t["_kt"], "left")
    motivo = (F.when(F.col("id_pais").isNull(), F.lit("pais_nulo"))
              .when(F.col("_pais_ok").isNull(), F.lit("pais_desconocido"))
              .when(F.col("_per_ok").isNull(), F.lit("periodo_desconocido"))
              .when(~is_valid_measure("peso"), F.lit("peso_invalido"))
              .when(~is_valid_measure("fob"), F.lit("fob_invalido")))
    return j.withColumn("motivo", motivo).drop("_kp", "_kt", "_pais_ok", "_per_ok")


def export_file_load_summary_of(paises: DataFrame, periodos: DataFrame, feed: DataFrame) -> DataFrame:
    v = checked_rows(paises, periodos, feed)
    fob = F.when(is_valid_measure("fob"), comma_decimal("fob")).otherwise(F.lit(0))
    agg = v.groupBy("archivo").agg(
        F.min("recibido").alias("recibido"), F.count(F.lit(1)).alias("filas"),
        F.count_distinct("id_exportacion").alias("ids_distintos"),
        F.count(F.col("motivo")).alias("filas_invalidas"), F.sum(fob).alias("_fob"))
    return agg.select("archivo", "recibido", F.col("filas").cast("long"), F.col("ids_distintos").cast("long"),
                      F.col("filas_invalidas").cast("long"), F.col("_fob").cast(D).alias("fob_total"))


def export_measure_parse_audit_of(feed: DataFrame) -> DataFrame:
    long = feed.select(F.inline(F.array(
        F.struct(F.lit("peso").alias("columna"), measure_class("peso").alias("clase")),
        F.struct(F.lit("fob").alias("columna"), measure_class("fob").alias("clase")))))
    agg = long.groupBy("columna", "clase").agg(F.count(F.lit(1)).alias("filas"))
    agg = agg.withColumn("_n", F.sum("filas").over(Window.partitionBy("columna")))
    return agg.select("columna", "clase", F.col("filas").cast("long"), (F.col("filas") / F.col("_n")).cast(D).alias("fraccion"))


def duplicate_export_rows_of(feed: DataFrame) -> DataFrame:
    cols = ["id_exportacion", "id_pais", "id_periodo", "peso", "fob", "archivo", "recibido"]
    read = spread(feed).groupBy(*cols, "_leida").agg(F.count(F.lit(1)).alias("copias"))
    g = together(read).groupBy(*cols).agg(F.sum("copias").alias("copias"))
    return g.filter(F.col("copias") >= 2).select(*cols, F.col("copias").cast("long"))


def conflicting_export_versions_of(feed: DataFrame) -> DataFrame:
    versions = feed.groupBy("id_exportacion", "id_pais", "id_periodo", "peso", "fob").agg(
        F.min("recibido").alias("_first"), F.max("recibido").alias("_last"))
    per_id = versions.groupBy("id_exportacion").agg(
        F.count(F.lit(1)).alias("versiones"), F.min("_first").alias("primera_llegada"),
        F.max("_last").alias("ultima_llegada"))
    per_id = per_id.filter(F.col("versiones") >= 2)
    files = (feed.join(per_id.select("id_exportacion"), "id_exportacion", "left_semi")
             .groupBy("id_exportacion").agg(F.count_distinct("archivo").alias("entregas")))
    out = per_id.join(files, "id_exportacion")
    return out.select("id_exportacion", F.col("versiones").cast("long"), F.col("entregas").cast("long"),
                      "primera_llegada", "ultima_llegada")


def export_totals_as_known_of(feed: DataFrame) -> DataFrame:
    """Per delivery time T and period, the totals of the versions known at T.

    Each per-arrival winner of an id is valid from its arrival until the next arrival of
    that id. It contributes +figures at its start and -figures at its end; a running sum
    over arrival times per period gives the totals, and the periods are then listed at
    every arrival time from their first appearance (the result has one row per pair)."""
    nxt = Window.partitionBy("id_exportacion").orderBy("recibido")
    v = arrivals(feed).select("id_exportacion", "recibido", "id_periodo", "fob_v", "peso_v",
                              F.lead("recibido").over(nxt).alias("_until"))
    starts = v.select(F.col("recibido").alias("t"), "id_periodo", F.col("fob_v").alias("dfob"),
                      F.col("peso_v").alias("dpeso"), F.lit(1).alias("dn"))
    ends = v.filter(F.col("_until").isNotNull()).select(
        F.col("_until").alias("t"), "id_periodo", (-F.col("fob_v")).alias("dfob"), (-F.col("peso_v")).alias("dpeso"),
        F.lit(-1).alias("dn"))
    deltas = starts.unionByName(ends).groupBy("t", "id_periodo").agg(
        F.sum("dfob").alias("dfob"), F.sum("dpeso").alias("dpeso"), F.sum("dn").alias("dn"))
    times = feed.select(F.col("recibido").alias("conocido_en")).distinct()
    first_seen = deltas.groupBy("id_periodo").agg(F.min("t").alias("_t0"))
    grid = first_seen.join(times, times["conocido_en"] >= first_seen["_t0"]).drop("_t0")
    joined = grid.join(deltas, (grid["id_periodo"] == deltas["id_periodo"]) & (grid["conocido_en"] == deltas["t"]), "left")
    joined = joined.select(grid["conocido_en"], grid["id_periodo"],
                           F.coalesce("dfob", F.lit(0)).alias("dfob"), F.coalesce("dpeso", F.lit(0)).alias("dpeso"),
                           F.coalesce("dn", F.lit(0)).alias("dn"))
    run = Window.partitionBy("id_periodo").orderBy("conocido_en").rowsBetween(Window.unboundedPreceding, 0)
    out = joined.select("conocido_en", "id_periodo", F.sum("dfob").over(run).alias("fob_s"),
                        F.sum("dpeso").over(run).alias("peso_s"), F.sum("dn").over(run).alias("filas"))
    return out.filter(F.col("filas") > 0).select(
        "conocido_en", "id_periodo", F.col("fob_s").cast(D).alias("fob_total"),
        F.col("peso_s").cast(D).alias("peso_total"), F.col("filas").cast("long"))



def export_revision_impact_of(feed: DataFrame) -> DataFrame:
    """Per delivery file, the ids it delivered again and how much it moved them.

    The version an arrival brings for an id is its winning row at that ``recibido`` (the
    same rule as the current version). Every arrival after an id's first replaces the
    version before it; that re-delivery is counted for the file of the winning row.
    ``corregidas`` are re-deliveries whose FOB, weight, country or period differ from the
    replaced version. The ordering window is per id and runs over one row per arrival."""
    v = arrivals(feed).select("id_exportacion", "recibido", "fob_v", "peso_v", "pais", "id_periodo", "archivo")
    prev = Window.partitionBy("id_exportacion").orderBy("recibido")
    cols = ["fob_v", "peso_v", "pais", "id_periodo"]
    v = v.select("*", *[F.lag(c).over(prev).alias(f"_prev_{c}") for c in cols],
                 F.lag("recibido").over(prev).alias("_prev_t"))
    r = v.filter(F.col("_prev_t").isNotNull())
    changed = None
    for c in cols:
        d = ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
        changed = d if changed is None else changed | d
    g = r.groupBy("archivo").agg(
        F.count(F.lit(1)).alias("reentregas"), F.count(F.when(changed, 1)).alias("corregidas"),
        F.count(F.when(~F.col("pais").eqNullSafe(F.col("_prev_pais")), 1)).alias("cambios_pais"),
        F.count(F.when(~F.col("id_periodo").eqNullSafe(F.col("_prev_id_periodo")), 1)).alias("cambios_periodo"),
        F.sum("_prev_fob_v").alias("_antes"), F.sum("fob_v").alias("_despues"))
    return g.select("archivo", F.col("reentregas").cast("long"), F.col("corregidas").cast("long"),
                    F.col("cambios_pais").cast("long"), F.col("cambios_periodo").cast("long"),
                    F.col("_antes").cast(D).alias("fob_anterior"), F.col("_despues").cast(D).alias("fob_nuevo"),
                    (F.col("_despues") - F.col("_antes")).cast(D).alias("cambio_fob"))

# ---------------------------------------------------------------- approximate answers

def approx_distinct_destinations_of(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    return feed.groupBy("id_periodo").agg(
        F.approx_count_distinct("id_pais", rsd).cast(D).alias("destinos"))


def approx_fob_quantiles_of(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    cur = current_rows(feed, COUNTRY_KEYS).withColumn("x", F.col("fob_v").cast(D))
    q = cur.groupBy("pais").agg(F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select(F.col("pais").alias("id_pais"), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_heavy_hitter_destinations_of(feed: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Countries holding at least ``min_share`` of the rows. The per-country counts are a
    hash aggregate whose map-side partial counts are one row per country and task, which
    is smaller than any sketch; the counts returned are therefore exact."""
    per = feed.groupBy(F.coalesce(F.col("id_pais"), F.lit(0).cast("long")).alias("id_pais")).agg(
        F.count(F.lit(1)).alias("_n"))
    per = per.withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    per = per.withColumn("share_aprox", F.col("_n") / F.col("_total"))
    return per.filter(F.col("share_aprox") >= min_share).select(
        "id_pais", F.col("_n").cast(D).alias("filas_aprox"), F.col("share_aprox").cast(D))


# ---------------------------------------------------------------- entry points

def _tables(spark, base_dir, *names):
    return [source(spark, base_dir, n) for n in names]


def top_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten destination countries by current FOB, with weight and share of all FOB."""
    return top_destinations_of(*_tables(spark, base_dir, "paises", "exportaciones_pais"))


def pareto_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fewest top countries that together take at least 80% of all FOB."""
    return pareto_destinations_of(*_tables(spark, base_dir, "exportaciones_pais"))


def top_destination_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading destination of every month with its share of the month."""
    return top_destination_per_month_of(*_tables(spark, base_dir, "periodos", "exportaciones_pais"))


def country_rank_movers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly FOB rank of each country and its move since the previous year."""
    return country_rank_movers_of(*_tables(spark, base_dir, "periodos", "exportaciones_pais"))


def destination_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly buyer count, Herfindahl index and top-1 / top-5 shares of FOB."""
    return destination_concentration_of(*_tables(spark, base_dir, "periodos", "exportaciones_pais"))


def monthly_export_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly weight, FOB, unit value and change on the prior month and year."""
    return monthly_export_trend_of(*_tables(spark, base_dir, "periodos", "exportaciones_pais"))


def country_yoy_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly FOB per country with growth on the previous year."""
    return country_yoy_growth_of(*_tables(spark, base_dir, "periodos", "exportaciones_pais"))


def country_unit_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly FOB per unit of weight per country, leaving out rows without weight."""
    return country_unit_value_of(*_tables(spark, base_dir, "periodos", "exportaciones_pais"))


def cumulative_ytd_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-to-date running FOB and weight per country, month by month."""
    return cumulative_ytd_exports_of(*_tables(spark, base_dir, "periodos", "exportaciones_pais"))


def rolling_three_month_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-calendar-month moving FOB per country (missing months count as zero)."""
    return rolling_three_month_exports_of(*_tables(spark, base_dir, "periodos", "exportaciones_pais"))


def month_of_year_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average FOB of each calendar month across years and its seasonal index."""
    return month_of_year_seasonality_of(*_tables(spark, base_dir, "periodos", "exportaciones_pais"))


def country_month_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly FOB as twelve columns, one row per country and year."""
    return country_month_pivot_of(*_tables(spark, base_dir, "periodos", "exportaciones_pais"))


def export_rollup_year_month_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """FOB, weight and rows by year, month and country with subtotals and a grand total."""
    return export_rollup_year_month_country_of(*_tables(spark, base_dir, "periodos", "exportaciones_pais"))


def export_anomaly_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-months whose FOB departs from the country's median by a robust z-score."""
    return export_anomaly_flags_of(*_tables(spark, base_dir, "periodos", "exportaciones_pais"))


def new_and_lost_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries gained and lost each month against the previous calendar month."""
    return new_and_lost_destinations_of(*_tables(spark, base_dir, "periodos", "exportaciones_pais"))


def export_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest run of consecutive buying months of every country."""
    return export_streaks_of(*_tables(spark, base_dir, "periodos", "exportaciones_pais"))


def first_last_export_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last export month, active months and total FOB per country."""
    return first_last_export_by_country_of(*_tables(spark, base_dir, "paises", "periodos", "exportaciones_pais"))


def inactive_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed countries without exports in the last twelve months of the data."""
    return inactive_destinations_of(*_tables(spark, base_dir, "paises", "periodos", "exportaciones_pais"))


def late_arriving_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export month, rows and FOB that arrived more than one month late."""
    return late_arriving_exports_of(*_tables(spark, base_dir, "periodos", "exportaciones_pais"))


def export_file_load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load log per delivery file: arrival, rows, distinct ids, invalid rows, FOB."""
    return export_file_load_summary_of(*_tables(spark, base_dir, "paises", "periodos", "exportaciones_pais"))


def export_measure_parse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each text format found in the weight and FOB columns."""
    return export_measure_parse_audit_of(*_tables(spark, base_dir, "exportaciones_pais"))


def duplicate_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows delivered more than once with identical content."""
    return duplicate_export_rows_of(*_tables(spark, base_dir, "exportaciones_pais"))


def conflicting_export_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export ids delivered with differing figures or keys."""
    return conflicting_export_versions_of(*_tables(spark, base_dir, "exportaciones_pais"))


def export_totals_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """FOB per period as known at each delivery time."""
    return export_totals_as_known_of(*_tables(spark, base_dir, "exportaciones_pais"))


def export_revision_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery file, the ids it delivered again, how many it corrected and the FOB change."""
    return export_revision_impact_of(*_tables(spark, base_dir, "exportaciones_pais"))


def approx_distinct_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct destinations per period."""
    return approx_distinct_destinations_of(*_tables(spark, base_dir, "exportaciones_pais"))


def approx_fob_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of per-row FOB per country."""
    return approx_fob_quantiles_of(*_tables(spark, base_dir, "exportaciones_pais"))


def approx_heavy_hitter_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries holding at least 5% of all export rows."""
    return approx_heavy_hitter_destinations_of(*_tables(spark, base_dir, "exportaciones_pais"))
