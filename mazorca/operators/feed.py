"""The keyed export feed (``exportaciones_pais``): parsing, current versions, months.

The feed carries re-deliveries: an export id can arrive again in a later file with
corrected figures, and some rows are exact copies. The *current* version of an id is
the row with the latest ``recibido``; among rows with that arrival, the larger parsed
FOB and then the larger parsed weight wins, and identical rows count once.

The current version is taken with one aggregation, ``max(struct(ordering..., payload...))``
per id: it is partially aggregated on the map side, so even an id repeated across a
third of the table is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from mazorca.functions.calendar import month_index, month_number, month_start
from mazorca.functions.numbers import comma_decimal_or_zero

FEED_COLUMNS = ["id_exportacion", "id_pais", "id_periodo", "peso", "fob", "archivo", "recibido"]


def parse_feed(feed: DataFrame, *kept: str) -> DataFrame:
    """Add exact measures (unreadable or missing read as 0) and the zero-filled country:
    ``peso_v``, ``fob_v`` (DECIMAL) and ``pais`` (null id_pais as 0). Of further columns only
    ``kept`` stay."""
    return feed.select(
        *FEED_COLUMNS, *kept,
        F.coalesce(F.col("id_pais"), F.lit(0).cast("long")).alias("pais"),
        comma_decimal_or_zero("peso").alias("peso_v"),
        comma_decimal_or_zero("fob").alias("fob_v"),
    )


VERSION_ORDER = ["recibido", "fob_v", "peso_v", "pais", "id_periodo", "archivo", "id_pais", "peso", "fob"]
CURRENT_COLUMNS = ["id_exportacion", "id_pais", "id_periodo", "peso", "fob", "archivo", "recibido",
                   "pais", "peso_v", "fob_v"]


def latest_versions(parsed: DataFrame, needed: list[str] | None = None) -> DataFrame:
    """Reduce parsed rows (see :func:`parse_feed`) to the current version of each id.

    The rule is a maximum, so it is associative and idempotent: merging batches in any
    order, or merging a batch twice, gives the same result. With ``needed``, only the
    shortest prefix of the version order holding those columns is carried through the
    aggregate (a prefix of a lexicographic maximum is the maximum of the prefixes)."""
    order = VERSION_ORDER
    if needed is not None:
        last = max(VERSION_ORDER.index(c) for c in needed if c in VERSION_ORDER)
        order = VERSION_ORDER[:max(last, 2) + 1]
    best = parsed.groupBy("id_exportacion").agg(F.max(F.struct(*order)).alias("_w"))
    cols = [c for c in CURRENT_COLUMNS if c == "id_exportacion" or c in order]
    return best.select("id_exportacion", "_w.*").select(*cols)


def current_rows(feed: DataFrame, needed: list[str] | None = None) -> DataFrame:
    """One row per id_exportacion: its current version, with the parsed columns of
    :func:`parse_feed` (only those up to ``needed`` when given)."""
    return latest_versions(parse_feed(feed), needed)


def spread(feed: DataFrame) -> DataFrame:
    """``feed`` dealt out by id and by the task that read the row (``_leida``), for aggregations
    that keep nearly every row. Parquet is so compact that one split can hold more rows than a
    task should sort or hash; here all tasks get an even share. Of a very frequent id, no task
    gets more than one split's rows; group by ``_leida`` too, then by id alone."""
    return feed.withColumn("_leida", F.spark_partition_id()).repartition(_width(feed), "id_exportacion", "_leida")


def together(rows: DataFrame) -> DataFrame:
    """``rows`` with all of an id in one task."""
    return rows.repartition(_width(rows), "id_exportacion")


def _width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def arrivals(feed: DataFrame) -> DataFrame:
    """The version that each arrival (``recibido``) brings for an id: of its rows, the winning one
    by the rule of the current version. All rows of an id are in one task."""
    version = F.struct("fob_v", "peso_v", "pais", "id_periodo", "archivo", "id_pais", "peso", "fob")
    best = parse_feed(spread(feed), "_leida").groupBy("id_exportacion", "recibido", "_leida").agg(F.max(version).alias("_w"))
    best = together(best).groupBy("id_exportacion", "recibido").agg(F.max("_w").alias("_w"))
    return best.select("id_exportacion", "recibido", "_w.*")


def with_period_month(df: DataFrame, periodos: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the calendar month of ``id_periodo``: ``anio``, ``mes`` (1-12), ``mes_inicio``
    and ``mes_idx`` (months since year 0). Rows without a period row are left out.

    ``periodos`` holds one row per period (120 per decade), so the join is a broadcast
    chosen from the scan's size."""
    months = periodos.select(
        F.col("id_periodo").alias("_pid"), F.col("anio").cast("int").alias("anio"),
        month_number("mes").alias("mes"))
    joined = df.join(months, df["id_periodo"] == months["_pid"], how).drop("_pid")
    return joined.withColumn("mes_inicio", month_start("anio", "mes")).withColumn(
        "mes_idx", month_index("anio", "mes"))


def monthly_country_totals(current: DataFrame, periodos: DataFrame) -> DataFrame:
    """Current rows summed per (pais, calendar month): exact ``fob_s``, ``peso_s`` and ``filas``.

    Rows whose period has no month name match keep a null month and are dropped."""
    m = with_period_month(current, periodos).filter(F.col("mes").isNotNull())
    return m.groupBy("pais", "anio", "mes", "mes_inicio", "mes_idx").agg(
        F.sum("fob_v").alias("fob_s"), F.sum("peso_v").alias("peso_s"),
        F.count(F.lit(1)).alias("filas"))
