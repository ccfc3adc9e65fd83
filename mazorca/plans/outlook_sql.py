"""Reference SQL (DuckDB dialect) for the outlook and customs queries, used by the test suite."""

from mazorca.plans.exports_sql import CURRENT_EXPORTS_SQL

EXPORT_CHANGE_DRIVERS_SQL = "WITH " + CURRENT_EXPORTS_SQL + """,
y AS (SELECT pais, CAST(anio AS INT) AS anio, CAST(sum(peso_v) AS DOUBLE) AS q, CAST(sum(fob_v) AS DOUBLE) AS f
      FROM cur JOIN periodos USING (id_periodo) GROUP BY ALL),
keys AS (SELECT pais, anio FROM y UNION SELECT pais, anio + 1 FROM y),
p AS (SELECT k.pais, k.anio, coalesce(a.q, 0) AS q0, coalesce(a.f, 0) AS f0, coalesce(b.q, 0) AS q1, coalesce(b.f, 0) AS f1
      FROM keys k LEFT JOIN y a ON a.pais = k.pais AND a.anio = k.anio - 1 LEFT JOIN y b ON b.pais = k.pais AND b.anio = k.anio
      WHERE k.anio IN (SELECT anio FROM y) AND k.anio - 1 IN (SELECT anio FROM y))
SELECT pais AS id_pais, anio, f0 AS fob_anterior, f1 AS fob_actual,
  CASE WHEN q0 > 0 AND q1 > 0 THEN (q1 - q0) * f0 / q0 ELSE 0 END AS efecto_peso,
  CASE WHEN q0 > 0 AND q1 > 0 THEN f1 - q1 * f0 / q0 ELSE 0 END AS efecto_valor,
  CASE WHEN q0 > 0 AND q1 > 0 THEN 0 ELSE f1 - f0 END AS efecto_entrada
FROM p"""

_CODED_EXPORTS_SQL = CURRENT_EXPORTS_SQL + """,
coded AS (
  SELECT c.*, CAST(p.anio AS INT) AS anio, regexp_replace(t.partida, '[^0-9]', '', 'g') AS code
  FROM cur c LEFT JOIN periodos p USING (id_periodo) LEFT JOIN partidas_exportacion t USING (id_exportacion)),
fits AS (
  SELECT code, arg_max(codigo, length(codigo)) AS codigo, arg_max(descripcion, length(codigo)) AS descripcion
  FROM (SELECT DISTINCT code FROM coded) JOIN arancel ON starts_with(code, codigo) GROUP BY code),
sold AS (
  SELECT coded.*, codigo, CASE WHEN codigo IS NULL THEN 'Sin partida' WHEN lower(descripcion) LIKE '%cacao%' THEN 'Cacao'
    WHEN lower(descripcion) LIKE '%banano%' THEN 'Banano' WHEN lower(descripcion) LIKE '%cafe%' THEN 'Café'
    WHEN lower(descripcion) LIKE '%madera%' THEN 'Madera' WHEN lower(descripcion) LIKE '%palma%' THEN 'Aceite de Palma'
    WHEN regexp_matches(lower(descripcion), 'rosa|flor') THEN 'Flores' ELSE 'Otros' END AS categoria
  FROM coded LEFT JOIN fits USING (code))"""

DESTINATION_CATEGORY_EXPORTS_SQL = "WITH " + _CODED_EXPORTS_SQL + """,
s AS (SELECT pais, anio, categoria, sum(fob_v) AS f, sum(peso_v) AS q, count(*) AS n FROM sold GROUP BY ALL)
SELECT pais AS id_pais, anio, categoria, nombre_pais, CAST(f AS DOUBLE) AS fob_usd_miles, CAST(q AS DOUBLE) AS peso_t_miles,
  n AS registros, CAST(f AS DOUBLE) / nullif(CAST(sum(f) OVER (PARTITION BY pais, anio) AS DOUBLE), 0) AS cuota
FROM s LEFT JOIN paises ON id_pais = pais"""

EXPORT_PRICE_INDEX_SQL = "WITH RECURSIVE " + _CODED_EXPORTS_SQL + """,
i AS (SELECT categoria, anio, pais, codigo, CAST(sum(peso_v) AS DOUBLE) AS q, CAST(sum(fob_v) AS DOUBLE) AS v
      FROM sold WHERE anio IS NOT NULL AND codigo IS NOT NULL GROUP BY ALL),
m AS (SELECT b.categoria, b.anio, a.q AS q0, a.v / a.q AS p0, b.q AS q1, b.v / b.q AS p1, b.v
      FROM i a JOIN i b ON a.pais = b.pais AND a.codigo = b.codigo AND a.anio = b.anio - 1
      WHERE a.q > 0 AND a.v > 0 AND b.q > 0 AND b.v > 0),
l AS (SELECT categoria, anio, count(*) AS n, sum(v) AS v,
        sqrt((sum(p1 * q0) / sum(p0 * q0)) * (sum(p1 * q1) / sum(p0 * q1))) AS enlace FROM m GROUP BY ALL),
t AS (SELECT i.categoria, i.anio, coalesce(any_value(n), 0) AS n, any_value(enlace) AS enlace,
        coalesce(any_value(l.v), 0) / nullif(sum(i.v), 0) AS cobertura
      FROM i LEFT JOIN l ON l.categoria = i.categoria AND l.anio = i.anio GROUP BY ALL),
c AS (SELECT *, CAST(100 AS DOUBLE) AS indice FROM t WHERE enlace IS NULL
      UNION ALL SELECT t.*, c.indice * t.enlace FROM c JOIN t ON t.categoria = c.categoria AND t.anio = c.anio + 1
      WHERE t.enlace IS NOT NULL)
SELECT categoria, anio, n AS articulos, enlace, indice, cobertura FROM c"""
