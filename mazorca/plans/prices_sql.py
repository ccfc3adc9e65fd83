"""Reference SQL (DuckDB dialect) for the price analytics, used by the tests.

Each statement reads a view ``precios`` holding the denormalized weekly price star
(the output of ``weekly_price_star``) and states the analysis directly, with self-joins
and a recursive CTE where the Spark plans use running windows or a per-grade pass.
"""

# Weekly price rows: star rows with a year, a positive price and a real month name.
PRICE_ROWS = """
filas AS (
  SELECT anio, semana, id_grado, valor_fob AS valor,
    list_position(['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre',
                   'octubre', 'noviembre', 'diciembre'],
                  lower(regexp_replace(mes, '^\\s+|\\s+$', '', 'g'))) AS mes_num
  FROM precios WHERE anio > 0 AND valor_fob > 0),
filas_ok AS (SELECT * FROM filas WHERE mes_num IS NOT NULL),
semanal AS (SELECT anio, semana, id_grado, avg(valor) AS x FROM filas_ok GROUP BY ALL)"""

PRICE_TREND_BY_GRADE_SQL = "WITH " + PRICE_ROWS + """
SELECT CAST(anio AS INT) AS anio, CAST(mes_num AS INT) AS mes, CAST(id_grado AS INT) AS id_grado,
  min(valor) AS minimo, avg(valor) AS media, max(valor) AS maximo, count(DISTINCT semana) AS semanas,
  count(*) AS cotizaciones
FROM filas_ok GROUP BY anio, mes_num, id_grado"""

GRADE_SPREAD_SQL = "WITH " + PRICE_ROWS + """,
w AS (SELECT anio, semana, max(x) FILTER (WHERE id_grado = 1) AS p1, max(x) FILTER (WHERE id_grado = 2) AS p2,
        max(x) FILTER (WHERE id_grado = 3) AS p3 FROM semanal GROUP BY anio, semana)
SELECT CAST(anio AS INT) AS anio, CAST(semana AS INT) AS semana, p1, p2, p3, p1 - p2 AS prima_1_2,
  p1 - p3 AS prima_1_3 FROM w"""

WEEKLY_PRICE_MOVING_AVERAGE_SQL = "WITH " + PRICE_ROWS + """
SELECT CAST(anio AS INT) AS anio, CAST(semana AS INT) AS semana, CAST(id_grado AS INT) AS id_grado, x AS precio,
  avg(x) OVER w AS media_4s, CAST(count(*) OVER w AS INT) AS n_semanas
FROM semanal
WINDOW w AS (PARTITION BY id_grado ORDER BY anio, semana ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""

PRICE_WEEK_OVER_WEEK_CHANGE_SQL = "WITH " + PRICE_ROWS + """,
l AS (SELECT *, lag(x) OVER (PARTITION BY id_grado ORDER BY anio, semana) AS prev FROM semanal)
SELECT CAST(anio AS INT) AS anio, CAST(semana AS INT) AS semana, CAST(id_grado AS INT) AS id_grado, x AS precio,
  prev AS precio_anterior, x - prev AS cambio, x / prev - 1 AS cambio_pct FROM l"""

PRICE_VOLATILITY_BY_MONTH_SQL = "WITH " + PRICE_ROWS + """,
w AS (SELECT anio, mes_num, semana, id_grado, avg(valor) AS w FROM filas_ok GROUP BY ALL),
g AS (SELECT anio, mes_num, id_grado, count(*) AS semanas, avg(w) AS media,
        CASE WHEN count(*) >= 2 THEN stddev_samp(w) END AS desviacion FROM w GROUP BY anio, mes_num, id_grado)
SELECT CAST(anio AS INT) AS anio, CAST(mes_num AS INT) AS mes, CAST(id_grado AS INT) AS id_grado, semanas, media,
  desviacion, desviacion / media AS coef_variacion FROM g"""

PRICE_SEASONALITY_BY_MONTH_SQL = "WITH " + PRICE_ROWS + """,
m AS (SELECT anio, mes_num, id_grado, avg(valor) AS m FROM filas_ok GROUP BY ALL),
s AS (SELECT mes_num, id_grado, count(*) AS anios, avg(m) AS precio_medio FROM m GROUP BY mes_num, id_grado)
SELECT CAST(mes_num AS INT) AS mes, CAST(id_grado AS INT) AS id_grado, anios, precio_medio,
  precio_medio / avg(precio_medio) OVER (PARTITION BY id_grado) AS indice FROM s"""

PRICE_MAX_DRAWDOWN_SQL = "WITH " + PRICE_ROWS + """,
pares AS (
  SELECT a.anio, a.id_grado, a.semana AS s, b.semana AS t, a.x AS xs, b.x AS xt, (a.x - b.x) / a.x AS caida
  FROM semanal a JOIN semanal b ON a.anio = b.anio AND a.id_grado = b.id_grado AND a.semana <= b.semana),
r AS (SELECT *, row_number() OVER (PARTITION BY anio, id_grado ORDER BY caida DESC, t, s) AS rn FROM pares)
SELECT CAST(anio AS INT) AS anio, CAST(id_grado AS INT) AS id_grado, caida, CAST(s AS INT) AS semana_pico,
  CAST(t AS INT) AS semana_valle, xs AS pico, xt AS valle FROM r WHERE rn = 1"""

PRICE_GRADE_CORRELATION_SQL = "WITH " + PRICE_ROWS + """,
w AS (SELECT anio, semana, max(x) FILTER (WHERE id_grado = 1) AS g1, max(x) FILTER (WHERE id_grado = 2) AS g2,
        max(x) FILTER (WHERE id_grado = 3) AS g3 FROM semanal GROUP BY anio, semana),
p AS (SELECT anio, '1-2' AS par, g1 AS a, g2 AS b FROM w UNION ALL SELECT anio, '1-3', g1, g3 FROM w
      UNION ALL SELECT anio, '2-3', g2, g3 FROM w)
SELECT CAST(anio AS INT) AS anio, par, count(*) AS semanas,
  CASE WHEN count(*) >= 3 AND min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlacion
FROM p WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY anio, par"""

PRICE_QUOTE_DISPERSION_SQL = "WITH " + PRICE_ROWS + """
SELECT CAST(anio AS INT) AS anio, CAST(semana AS INT) AS semana, CAST(id_grado AS INT) AS id_grado,
  count(*) AS cotizaciones, min(valor) AS minimo, max(valor) AS maximo, avg(valor) AS media,
  (max(valor) - min(valor)) / avg(valor) AS rango_rel
FROM filas_ok GROUP BY anio, semana, id_grado HAVING count(*) >= 2"""

PRICE_EXPONENTIAL_SMOOTHING_SQL = "WITH RECURSIVE " + PRICE_ROWS + """,
o AS (SELECT *, row_number() OVER (PARTITION BY id_grado ORDER BY anio, semana) AS posicion FROM semanal),
r AS (SELECT anio, semana, id_grado, x, x AS s, posicion FROM o WHERE posicion = 1
      UNION ALL
      SELECT o.anio, o.semana, o.id_grado, o.x, 0.3 * o.x + (1 - 0.3) * r.s, o.posicion
      FROM r JOIN o ON o.id_grado = r.id_grado AND o.posicion = r.posicion + 1)
SELECT CAST(anio AS INT) AS anio, CAST(semana AS INT) AS semana, CAST(id_grado AS INT) AS id_grado, x AS precio,
  CAST(s AS DOUBLE) AS suavizado, posicion FROM r"""

PRICE_LINEAR_TREND_FORECAST_SQL = "WITH " + PRICE_ROWS + """,
t AS (SELECT id_grado, x, anio * 52 + semana AS t FROM semanal),
g AS (SELECT id_grado, count(*) AS semanas, max(t) AS tmax, regr_slope(x, t) AS pendiente,
        regr_intercept(x, t) AS intercepto FROM t GROUP BY id_grado HAVING count(DISTINCT t) >= 2)
SELECT CAST(id_grado AS INT) AS id_grado, CAST(h AS INT) AS h, CAST(tmax + h AS BIGINT) AS t,
  intercepto + pendiente * (tmax + h) AS pronostico, pendiente, intercepto, semanas
FROM g, range(1, 5) AS hs(h)"""
