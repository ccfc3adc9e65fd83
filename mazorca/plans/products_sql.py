"""Reference SQL (DuckDB dialect) for the product analytics, used by the tests.

Each statement reads a view ``productos`` holding the denormalized product star (the
output of ``product_export_star``). Measures are cast back to the exact DECIMAL they
were parsed to and summed exactly, as the DataFrame queries do.
"""

from mazorca.plans.exports_sql import CURRENT_MONTHLY_SQL

PRODUCT_FACTS = """
f AS (SELECT anio, producto_id, nombre_producto, categoria,
        CAST(valor_fob_miles_usd AS DECIMAL(24,6)) AS fob, CAST(peso_toneladas AS DECIMAL(24,6)) AS peso
      FROM productos)"""

PRODUCT_RANKING_SQL = "WITH " + PRODUCT_FACTS + """,
g AS (SELECT anio, producto_id, min(nombre_producto) AS nombre_producto, sum(fob) AS fob FROM f GROUP BY ALL)
SELECT CAST(g.anio AS INT) AS anio, g.producto_id, g.nombre_producto, CAST(g.fob AS DOUBLE) AS fob_total,
  CAST(row_number() OVER (PARTITION BY g.anio ORDER BY g.fob DESC, g.producto_id) AS INT) AS rango,
  CAST(p.fob AS DOUBLE) AS fob_anterior,
  CASE WHEN p.fob <> 0 THEN CAST(g.fob AS DOUBLE) / CAST(p.fob AS DOUBLE) - 1 END AS crecimiento
FROM g LEFT JOIN g p ON p.producto_id = g.producto_id AND p.anio = g.anio - 1"""

CATEGORY_SHARE_BY_YEAR_SQL = "WITH " + PRODUCT_FACTS + """,
g AS (SELECT anio, categoria, sum(fob) AS fob, sum(peso) AS peso FROM f GROUP BY ALL),
y AS (SELECT anio, sum(fob) AS t FROM g GROUP BY anio)
SELECT CAST(g.anio AS INT) AS anio, categoria, CAST(fob AS DOUBLE) AS fob_total, CAST(peso AS DOUBLE) AS peso_total,
  CASE WHEN t <> 0 THEN CAST(fob AS DOUBLE) / CAST(t AS DOUBLE) END AS share
FROM g JOIN y ON g.anio = y.anio"""

PRODUCT_CATEGORY_TREND_SQL = "WITH " + PRODUCT_FACTS + """,
g AS (SELECT categoria, anio, sum(fob) AS fob, sum(peso) AS peso FROM f GROUP BY ALL)
SELECT g.categoria, CAST(g.anio AS INT) AS anio, CAST(g.fob AS DOUBLE) AS fob_total,
  CAST(g.peso AS DOUBLE) AS peso_total,
  CASE WHEN g.peso <> 0 THEN CAST(g.fob AS DOUBLE) / CAST(g.peso AS DOUBLE) END AS valor_unitario,
  CASE WHEN p.fob <> 0 THEN CAST(g.fob AS DOUBLE) / CAST(p.fob AS DOUBLE) - 1 END AS crecimiento
FROM g LEFT JOIN g p ON p.categoria IS NOT DISTINCT FROM g.categoria AND p.anio = g.anio - 1"""

PRODUCT_CONCENTRATION_SQL = "WITH " + PRODUCT_FACTS + """,
g AS (SELECT anio, producto_id, sum(fob) AS fob FROM f GROUP BY ALL),
s AS (SELECT *, sum(fob) OVER (PARTITION BY anio) AS y,
        row_number() OVER (PARTITION BY anio ORDER BY fob DESC, producto_id) AS rn FROM g),
h AS (SELECT *, CASE WHEN y <> 0 THEN CAST(fob AS DOUBLE) / CAST(y AS DOUBLE) END AS sh FROM s)
SELECT CAST(anio AS INT) AS anio, count(*) AS n_productos,
  CASE WHEN max(y) <> 0 THEN sum(sh * sh) END AS hhi,
  CASE WHEN max(y) <> 0 THEN sum(sh) FILTER (WHERE rn <= 5) END AS top5
FROM h GROUP BY anio"""

# Also reads the views periodos and exportaciones_pais (the source tables).
STAR_FOB_RECONCILIATION_SQL = "WITH " + CURRENT_MONTHLY_SQL + ", " + PRODUCT_FACTS + """,
a AS (SELECT anio, sum(fob_s) AS fp FROM mc GROUP BY anio),
b AS (SELECT anio, sum(fob) AS fq FROM f GROUP BY anio)
SELECT CAST(coalesce(a.anio, b.anio) AS INT) AS anio, CAST(fp AS DOUBLE) AS fob_paises,
  CAST(fq AS DOUBLE) AS fob_productos, CAST(fp - fq AS DOUBLE) AS diferencia,
  CASE WHEN fq <> 0 THEN CAST(fp AS DOUBLE) / CAST(fq AS DOUBLE) END AS ratio
FROM a FULL JOIN b ON a.anio = b.anio"""
